"""Text helpers that keep work inside Spark's JVM expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: ASCII controls \t-\r and
# \x1c-\x1f, space, NEL, no-break space and the Unicode space separators.
WHITESPACE_CLASS = (
    r"[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
)

_STRIP = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def strip(col: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _STRIP, "")


def empty_to_null(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c != "", c)


def strip_or_empty(col: Column | str) -> Column:
    """Stripped text, with NULL read as ''."""
    c = F.col(col) if isinstance(col, str) else col
    return strip(F.coalesce(c, F.lit("")))


def contains_ignore_case(col: Column | str, text: str) -> Column:
    """``col ILIKE '%text%'``: ``%`` and ``_`` in ``text`` act as wildcards."""
    c = F.col(col) if isinstance(col, str) else col
    escaped = text.replace("\\", "\\\\")
    return c.ilike(f"%{escaped}%")


def word_pattern(keyword: Column) -> Column:
    """Regex matching ``keyword`` with no letter, digit or underscore beside it."""
    return F.concat(F.lit(r"(?U)(?<![\w])\Q"), keyword, F.lit(r"\E(?![\w])"))
