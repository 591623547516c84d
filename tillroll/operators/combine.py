"""Stacking two tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stack_by_position(first: DataFrame, second: DataFrame) -> DataFrame:
    """UNION ALL by column position; names come from ``first``."""
    return first.union(second)


def stack_by_name(first: DataFrame, second: DataFrame, source_col: str | None = None, labels=("first", "second")) -> DataFrame:
    """UNION ALL aligning columns by name (ignoring case), in ``first``'s column order.

    With ``source_col``, each row also says which input it came from.
    """
    lookup = {c.lower(): c for c in second.columns}
    aligned = second.select(*[F.col(lookup[c.lower()]).alias(c) for c in first.columns])
    if source_col is None:
        return first.unionByName(aligned)
    return first.withColumn(source_col, F.lit(labels[0])).unionByName(aligned.withColumn(source_col, F.lit(labels[1])))
