from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakeside.functions.json import integer_field, is_json_object, parse_object, string_field, value_type
from lakeside.functions.money import line_revenue
from lakeside.functions.text import clean_category, normalize_whitespace, word_count
from lakeside.functions.time import utc_date, utc_hour_start, utc_month_start, utc_year

# Made-up props texts for the test, valid and broken.
PROPS = [
    ('{"k": 7, "src": "web"}', True, 7, "web"),
    ('{"k": "7", "src": "ios"}', True, None, "ios"),
    ('{"k": 7.0}', True, None, None),
    ("{'k': 3}", False, None, None),
    ('{"k": 1, "src', False, None, None),
    ('{"k": 1} trailing', False, None, None),
    ('{"k": 1}}', False, None, None),
    ('{"k": 1} {"a": 2}', False, None, None),
    ('{"k": 1}, {"a": 2}', False, None, None),
    ('\t{"k": 4}\n', True, 4, None),
    ("[1, 2]", False, None, None),
    ("5", False, None, None),
    ("", False, None, None),
    (None, False, None, None),
    ('  {"src": 5, "k": -2}  ', True, -2, None),
    ('{"note": "a long note", "k": null}', True, None, None),
]


def test_props_parsing(spark):
    df = spark.createDataFrame([(p,) for p, *_ in PROPS], "props string")
    obj = parse_object("props")
    rows = df.select(is_json_object("props").alias("ok"), integer_field(obj, "k").alias("k"),
                     string_field(obj, "src").alias("src")).collect()
    for (text, ok, k, src), row in zip(PROPS, rows):
        assert (row.ok, row.k, row.src) == (ok, k, src), text


def test_json_number_kinds(spark):
    kinds = {"7": "integer", "7.0": "number", "7.5": "number", "1e3": "number", "12345678901234567890123": "integer"}
    df = spark.createDataFrame([(f'{{"k": {n}}}',) for n in kinds], "props string")
    rows = df.select(value_type(F.variant_get(parse_object("props"), "$.k", "variant"))).collect()
    assert [r[0] for r in rows] == list(kinds.values())


@pytest.mark.parametrize("tz", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_calendar_helpers_ignore_session_time_zone(spark, tz):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        instants = [datetime(2023, 12, 31, 23, 30, tzinfo=timezone.utc),
                    datetime(2024, 3, 1, 0, 0, tzinfo=timezone.utc),
                    datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=timezone.utc)]
        df = spark.createDataFrame([(t,) for t in instants], "ts timestamp")
        rows = df.select(utc_date("ts").alias("d"), utc_month_start("ts").alias("m"), utc_year("ts").alias("y"),
                         F.unix_micros(utc_hour_start("ts")).alias("h")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    got = [(r.d.isoformat(), r.m.isoformat(), r.y, r.h) for r in rows]
    assert got == [("2023-12-31", "2023-12-01", 2023, 1704063600 * 10**6),
                   ("2024-03-01", "2024-03-01", 2024, 1709251200 * 10**6),
                   ("1969-12-31", "1969-12-01", 1969, -3600 * 10**6)]


def test_text_cleaning(spark):
    # Made-up text for the test.
    df = spark.createDataFrame([(" \tHome  &\nGarden ", "Ça  va,\tbien?\n Oui!  42")], "c string, b string")
    row = df.select(clean_category("c").alias("c"), normalize_whitespace("b").alias("b"),
                    word_count("b").alias("n")).first()
    assert (row.c, row.b, row.n) == ("home & garden", "Ça va, bien? Oui! 42", 5)


def test_line_revenue_is_exact(spark):
    df = spark.createDataFrame([(3, Decimal("19.99"), Decimal("0.15")), (-2, Decimal("5.00"), None),
                                (0, Decimal("1.00"), Decimal("0.50"))],
                               "quantity int, unit_price decimal(12,2), discount decimal(4,2)")
    vals = [r[0] for r in df.select(line_revenue().alias("r")).collect()]
    assert vals == [Decimal("50.9745"), Decimal("-10.0000"), Decimal("0.0000")]


def test_labels_lose_edge_white_space_of_any_kind(spark):
    from lakeside.functions.text import clean_label

    df = spark.createDataFrame([("\tVIEW \n",), ("  Add_To_Cart  ",), (None,), ("a b",)], "t string")
    assert [r[0] for r in df.select(clean_label("t")).collect()] == ["view", "add_to_cart", None, "a b"]
