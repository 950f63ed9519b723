"""Text cleaning and word splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters or decimal digits.
WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters removed from both ends by ``trim_ws``: space, tab, line feed,
# carriage return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\x0b"


def trim_ws(c) -> Column:
    """Strip leading and trailing white space, not only spaces."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def clean_label(c) -> Column:
    """Trim leading and trailing white space and lower-case; null stays null."""
    return F.lower(trim_ws(c))


def clean_category(c) -> Column:
    """Trim, collapse inner runs of white space to one space, lower-case."""
    return F.lower(F.regexp_replace(trim_ws(c), r"\s+", " "))


def normalize_whitespace(c) -> Column:
    """Replace every run of white space by one space, then trim."""
    return trim_ws(F.regexp_replace(_col(c), r"\s+", " "))


def words(c) -> Column:
    """Array of the lower-cased words of a text, in order."""
    return F.transform(F.regexp_extract_all(_col(c), F.lit(WORD_PATTERN), 0), F.lower)


def word_count(c) -> Column:
    """Number of words in a text."""
    return F.regexp_count(_col(c), F.lit(WORD_PATTERN))
