"""Text tests with the NULL rules the buyer policies use.

"Contains" is a case-insensitive substring test in which NULL never matches.
Policies that treat NULL as empty text use :func:`blank_if_null` first.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space (blanks, tabs, line breaks)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def blank_if_null(c: str | Column) -> Column:
    return F.coalesce(col(c), F.lit(""))


def upper_text(c: str | Column) -> Column:
    """Upper-cased text with NULL as empty."""
    return F.upper(blank_if_null(c))


def lower_text(c: str | Column) -> Column:
    return F.lower(blank_if_null(c))


def contains_any(c: Column, words: Iterable[str]) -> Column:
    """True when ``c`` contains any of ``words``; NULL when ``c`` is NULL."""
    result = None
    for word in words:
        test = c.contains(word)
        result = test if result is None else (result | test)
    return result


def starts_with_any(c: Column, prefixes: Iterable[str]) -> Column:
    result = None
    for prefix in prefixes:
        test = c.startswith(prefix)
        result = test if result is None else (result | test)
    return result


def is_true(c: Column) -> Column:
    """A NULL condition counts as false."""
    return F.coalesce(c, F.lit(False))


def spread_missing(key: str | Column, by: str | Column) -> Column:
    """A join key in which each missing or blank value is replaced by one of its own that matches nothing.

    Missing keys are often most of a column; left as they are, a join would send
    all their rows to one task. ``by`` tells the rows apart.
    """
    key, by = (F.col(c) if isinstance(c, str) else c for c in (key, by))
    return F.when(F.trim(key) != "", key).otherwise(F.concat(F.lit("\0"), F.coalesce(by.cast("string"), F.lit(""))))
