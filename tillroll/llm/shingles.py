"""Words and word shingles of texts as columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\u000b\f\r"


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for an empty text."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def shingle_hashes(name: str, size: int) -> Column:
    """Hashes of all runs of ``size`` words in the array column ``name``, in order; none if it is shorter."""
    held = F.col(name)
    runs = F.transform(F.sequence(F.lit(0), F.size(held) - size), lambda i: F.xxhash64(*(F.get(held, i + k) for k in range(size))))
    return F.when(F.size(held) >= size, runs).otherwise(F.array().cast("array<bigint>"))
