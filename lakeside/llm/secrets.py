"""Secret scans with a trigram inverted index.

Every rule's pattern implies trigrams that any match must contain.  The index
lists, for each of those trigrams, the documents that hold it; intersecting the
lists leaves few candidates, and only they are searched with the pattern.
Rules whose pattern implies no trigram search every document.  All work on
documents is done with built-in column expressions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret.  Matches are taken leftmost first without overlap;
    then those whose ``group`` has fewer than ``least`` characters are dropped.
    ``pattern`` must mean the same in Java and in Python."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    SecretRule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    # A run of the allowed characters is matched whole, so its least length can
    # stand in the pattern.
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
MORE_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    SecretRule("code_host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("map_key", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("payment_key", r"sk_live_[A-Za-z0-9]{24,}"),
)
#: More literal variants than this are not told apart when trigrams are derived.
MOST_VARIANTS = 16


def _literals(items) -> tuple[set[str] | None, list[set[str]]]:
    """The exact strings a pattern part can match, if few, and otherwise the
    sets of strings of which one must occur in any match."""
    required: list[set[str]] = []
    current: set[str] = {""}
    exact = True

    def extend(found: set[str] | None, optional: bool = False) -> None:
        nonlocal current, exact
        longer = {a + b for a in current for b in found} if found is not None else set()
        longer |= current if optional else set()
        if found is None or len(longer) > MOST_VARIANTS:
            required.append(current)
            current, exact = (found if found is not None and not optional else {""}), False
        else:
            current = longer

    for op, arg in items:
        name = str(op)
        if name == "LITERAL":
            extend({chr(arg)})
        elif name == "IN" and all(str(o) == "LITERAL" for o, _ in arg) and len(arg) <= MOST_VARIANTS:
            extend({chr(a) for _, a in arg})
        elif name == "SUBPATTERN":
            inner, more = _literals(arg[-1])
            required += more
            extend(inner)
        elif name == "BRANCH":
            found = [_literals(branch)[0] for branch in arg[1]]
            extend(None if None in found else set().union(*found))
        elif name == "MAX_REPEAT" and arg[:2] == (0, 1):
            extend(_literals(arg[2])[0], optional=True)
        elif name == "MAX_REPEAT" and arg[0] >= 1:
            extend(_literals(arg[2])[0])
            if arg[:2] != (1, 1):
                extend(None)
        else:
            extend(None)
    if exact:
        return current, required
    return None, [*required, current]


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """The trigrams that any match implies, in lower case.

    Every clause must hold; a clause holds if all trigrams of one of its
    alternatives occur.  Empty if the pattern implies none.
    """
    strings, required = _literals(re._parser.parse(pattern))
    clauses = []
    for found in [*required, *([strings] if strings is not None else [])]:
        lowered = {s.lower() for s in found}
        if min(map(len, lowered)) >= 3:
            clauses.append(sorted({frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in lowered}, key=sorted))
    return clauses


def trigram_postings(documents: DataFrame, key: str, text: str, trigrams: Sequence[str]) -> DataFrame:
    """One row (key, trigram) for each of the trigrams that a text holds, in any case."""
    folded = documents.select(key, F.lower(text).alias("__folded"))
    held = F.array_compact(F.array(*(F.when(F.contains("__folded", F.lit(t)), F.lit(i)) for i, t in enumerate(trigrams))))
    return folded.select(key, F.explode(held).alias("trigram"))


def candidates(documents: DataFrame, key: str, text: str, rules: Sequence[SecretRule]) -> DataFrame:
    """Per document key, a bit for each rule whose trigram query the text satisfies.

    Documents without candidate rules, and rules without a query, are absent.
    """
    queries = {i: trigram_query(rule.pattern) for i, rule in enumerate(rules)}
    trigrams = sorted({t for query in queries.values() for clause in query for option in clause for t in option})
    terms = [(i, c, o, trigrams.index(t), len(option), len(query)) for i, query in queries.items()
             for c, clause in enumerate(query) for o, option in enumerate(clause) for t in sorted(option)]
    names = ("rule", "clause", "option", "trigram", "size", "clauses")
    wanted = documents.sparkSession.range(1).select(F.inline(F.array(
        *(F.struct(*(F.lit(v).alias(n) for n, v in zip(names, term))) for term in terms))))
    # All groupings contain the key, so one exchange serves them all.
    postings = trigram_postings(documents, key, text, trigrams).repartition(key)
    options = (postings.join(F.broadcast(wanted), "trigram")
               .groupBy(key, "rule", "clauses", "clause", "option", "size").agg(F.count_distinct("trigram").alias("held"))
               .filter("held = size"))
    return (options.groupBy(key, "rule", "clauses").agg(F.count_distinct("clause").alias("held")).filter("held = clauses")
            .groupBy(key).agg(F.bit_or(F.call_function("shiftleft", F.lit(1), F.col("rule"))).alias("rules")))


def _spans(text: Column, rule: SecretRule, order: int) -> Column:
    """Spans of a rule's matches in code points, the end exclusive."""
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    between = F.split(text, rule.pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,order:int,end:int,text:string>>").alias("spans"))
    walked = F.aggregate(
        F.arrays_zip(F.slice(between, 1, F.size(found)).alias("gap"), found.alias("match")), start,
        lambda acc, x: F.struct(
            (acc["at"] + F.length(x["gap"]) + F.length(x["match"])).alias("at"),
            F.concat(acc["spans"], F.array(F.struct(
                (acc["at"] + F.length(x["gap"])).alias("start"), F.lit(order).alias("order"),
                (acc["at"] + F.length(x["gap"]) + F.length(x["match"])).alias("end"), x["match"].alias("text")))).alias("spans")))
    spans = walked["spans"]
    if rule.least:
        spans = F.filter(spans, lambda s: F.length(F.regexp_extract(s["text"], rule.pattern, rule.group)) >= rule.least)
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["order"].alias("order"), s["end"].alias("end")))


def find_secrets(documents: DataFrame, rules: Sequence[SecretRule] = BASE_RULES + MORE_RULES, text: str = "text") -> DataFrame:
    """Add ``secrets``: an array of (start, order, end) by position.

    ``order`` is the rule's place in ``rules``.  Null and empty texts have an
    empty array.  Rows are matched with their candidates by a hash of all that
    identifies them; a clash of hashes only adds a text to search.  An input
    column named ``secrets`` is replaced.
    """
    documents = documents.drop("secrets")
    columns = documents.columns
    identity = [c for c in columns if c == "doc_id"]
    keyed = documents.withColumn("__key", F.xxhash64(*identity, text))
    keyed = keyed.join(candidates(keyed, "__key", text, rules).withColumnRenamed("rules", "__rules"), "__key", "left")
    none = F.array().cast("array<struct<start:int,order:int,end:int>>")
    spans = []
    for order, rule in enumerate(rules):
        if trigram_query(rule.pattern):
            suspect = F.coalesce(F.col("__rules").bitwiseAND(F.lit(1 << order)) != 0, F.lit(False))
        else:
            suspect = F.coalesce(F.col(text).rlike(rule.pattern), F.lit(False))
        spans.append(F.when(suspect, _spans(F.col(text), rule, order)).otherwise(none))
    return keyed.select(*columns, F.array_sort(F.concat(*spans)).alias("secrets"))


def describe(spans: Column, rules: Sequence[SecretRule]) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    kinds = F.array(*(F.lit(r.kind) for r in rules))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["order"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(documents: DataFrame, rules: Sequence[SecretRule] = BASE_RULES + MORE_RULES, text: str = "text") -> DataFrame:
    """Replace each secret in the text by its kind in brackets.

    Where secrets overlap, the first is named and the rest of the others is cut.
    """
    found = find_secrets(documents, rules, text)
    kinds = F.array(*(F.lit(f"[{r.kind}]") for r in rules))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate("secrets", start, lambda acc, s: F.struct(
        F.greatest(acc["at"], s["end"]).alias("at"),
        F.when(s["start"] >= acc["at"], F.concat(acc["out"], F.substring(F.col(text), acc["at"] + 1, s["start"] - acc["at"]),
                                                 F.get(kinds, s["order"]))).otherwise(acc["out"]).alias("out")))
    rest = F.concat(clean["out"], F.substring(F.col(text), clean["at"] + 1, F.length(text)))
    return found.withColumn(text, F.when(F.size("secrets") > 0, rest).otherwise(F.col(text))).drop("secrets")
