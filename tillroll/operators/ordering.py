"""Sorting whole tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sort_rows(df: DataFrame, order: list[Column], spread: list[str] | None = None) -> DataFrame:
    """Sort by ``order``; rows equal on it come in an open order.

    ``spread`` columns (such as a file and row locator) are appended to the sort keys only to
    break ties, so that one very frequent value is split across range partitions instead of
    landing in one task; they are dropped from the result.
    """
    keys = list(order)
    if spread:
        keys.append(F.xxhash64(*[F.col(c) for c in spread]).asc())
    out = df.orderBy(*keys)
    return out.drop(*spread) if spread else out
