"""URL filters: host and path rules, and a list of unwanted URLs.

The list is held as a blocked Bloom filter of bounded size.  URLs that miss it
are certainly not listed; the few that may be are joined with the list itself,
so false positives never reach the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeside.llm.bloom import mark_possible

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Allows or blocks a host with its subdomains, below a path prefix."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def _rest(url: Column) -> Column:
    start = F.instr(url, "://")
    return F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z
    lower-cased; empty for null and for text without ``://``."""
    return F.translate(F.regexp_extract(_rest(url), r"^[^/?#]*", 0), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; may be empty."""
    return F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1)


def canonical_url(url: Column) -> Column:
    """Host without ``www.`` or ``m.`` and path without a last slash or file
    extension ``.html``; scheme, query and fragment do not count.  Null if
    there is no host."""
    host = F.regexp_replace(host_of(url), r"^(www|m)\.", "")
    return F.when(host != "", F.concat(host, F.regexp_replace(path_of(url), r"(\.html?)?/?$", "")))


def match_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits; nulls if none does."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        name, verdict = F.when(fits, rule.name).otherwise(name), F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[Rule], url: str = "url") -> DataFrame:
    """Add host, path, rule and verdict (``allow`` or ``block``) to each row.

    The longest fitting rule decides.  Without one, a URL is blocked if its
    canonical form is in ``listed`` (one column, ``canonical``, of canonical
    URLs; nulls and repeats have no effect), and allowed otherwise, as are null
    and malformed URLs.  Columns of those names in ``pages`` are replaced.
    """
    pages = pages.drop("host", "path", "rule", "verdict")
    columns = pages.columns
    name, verdict = match_rule(F.col("host"), F.col("path"), rules)
    judged = (pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
              .withColumns({"rule": name, "verdict": verdict}))
    listed = listed.select(F.col("canonical").alias("__url")).filter("__url is not null").distinct()
    open_ = judged.withColumn("__url", F.when(F.col("verdict").isNull(), canonical_url(F.col(url))))
    tested = mark_possible(open_, "__url", listed, "__hit")
    out = [*columns, "host", "path", "rule"]
    missed = tested.filter(~F.col("__hit")).select(*out, F.coalesce("verdict", F.lit("allow")).alias("verdict"))
    hits = (tested.filter("__hit").join(listed.withColumn("__listed", F.lit(True)), "__url", "left")
            .select(*out, F.when(F.col("__listed"), "block").otherwise("allow").alias("verdict")))
    return missed.unionByName(hits)
