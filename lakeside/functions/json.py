"""Reading the JSON text of event ``props`` with Spark's VARIANT type.

``try_parse_json`` accepts only standard JSON (double quotes, complete text)
and keeps each number's kind, so integers, fractions and strings can be told
apart without a Python parser.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def parse_object(c) -> Column:
    """The text parsed as a VARIANT when it is one JSON object, else null."""
    text = F.btrim(_col(c), F.lit(" \t\r\n"))
    # The parser ignores what follows a complete value.  Put into an array
    # before an end mark, the text is one value only if the mark comes second.
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"<end>"]')))
    one = _once(listed, lambda v: F.when(F.try_variant_get(v, "$[1]", "string") == "<end>", F.variant_get(v, "$[0]", "variant")))
    # Nothing can follow an object whose first closing brace ends the text.
    flat = F.instr(text, "}") == F.length(text)
    return F.when(text.startswith("{"), F.when(flat, F.try_parse_json(text)).otherwise(one))


def is_json_object(c) -> Column:
    """True when the text is one JSON object; false for null or other text."""
    return F.coalesce(parse_object(c).isNotNull(), F.lit(False))


def integer_field(obj: Column, key: str) -> Column:
    """Value of a top-level key when it is a JSON integer, else null."""
    return _once(F.variant_get(obj, f"$.{key}", "variant"),
                 lambda v: F.when(F.schema_of_variant(v) == "BIGINT", F.try_variant_get(v, "$", "bigint")))


def string_field(obj: Column, key: str) -> Column:
    """Value of a top-level key when it is a JSON string, else null."""
    return _once(F.variant_get(obj, f"$.{key}", "variant"),
                 lambda v: F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string")))


def value_type(variant_value: Column) -> Column:
    """JSON kind of a VARIANT value: string, integer, number, boolean,
    object, array or null.

    An integer beyond 64 bits is held as a decimal of at least 19 digits
    without a fraction; shorter ones were written with a fraction, like 7.0.
    """
    schema = F.schema_of_variant(variant_value)
    return (F.when(schema == "VOID", "null")
            .when(schema == "STRING", "string")
            .when(schema.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), "integer")
            .when(schema.rlike(r"^DECIMAL\((19|[23]\d),0\)$"), "integer")
            .when(schema == "BOOLEAN", "boolean")
            .when(schema.startswith("OBJECT"), "object")
            .when(schema.startswith("ARRAY"), "array")
            .otherwise("number"))
