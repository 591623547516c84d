"""Word splitting of outlet types and similar labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_words(c: Column | str, separator: str = " ") -> Column:
    """Split at every single separator; empty pieces stay, so a doubled space gives ''."""
    return F.split(_c(c), separator, -1)


def first_word(c: Column | str, separator: str = " ") -> Column:
    """The text before the first separator, or all of it; null for null."""
    return F.get(split_words(c, separator), 0)


def has_word(c: Column | str, word: str, separator: str = " ") -> Column:
    """Whether one piece equals ``word`` exactly; null for null text."""
    return F.array_contains(split_words(c, separator), F.lit(word))


def capitalise_words(c: Column | str) -> Column:
    """Upper-case the first letter of each space-separated word and lower-case the rest."""
    return F.initcap(_c(c))
