"""Reading numbers out of export text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends before a value is read: space, tab, line feed, carriage
# return, form feed and vertical tab.
OUTER_WHITESPACE = " \t\n\r\f\x0b"

# A plain decimal number: optional sign, digits, at most one '.' as the decimal mark.
PLAIN_DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def strip_outer(c: Column | str) -> Column:
    """``c`` with outer white space removed."""
    return F.trim(F.col(c) if isinstance(c, str) else c, F.lit(OUTER_WHITESPACE))


def is_plain_decimal(c: Column | str) -> Column:
    """True when the text, outer white space removed, is a plain decimal number; null for null."""
    return strip_outer(c).rlike(PLAIN_DECIMAL_PATTERN)


def plain_decimal(c: Column | str) -> Column:
    """Text read as a double: outer white space removed, '.' as the mark.

    Blank text, junk, a comma as the mark and values that overflow to infinity give null; this
    holds whether or not ANSI mode is on.
    """
    text = strip_outer(c)
    value = text.try_cast("double")
    return F.when(text.rlike(PLAIN_DECIMAL_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value)


def nan_to_null(c: Column | str) -> Column:
    """A double with NaN replaced by null, so aggregates and comparisons skip it."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)
