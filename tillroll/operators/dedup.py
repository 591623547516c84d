"""Removing repeated rows and resolving several versions of one record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Share of the rows that is looked at to plan the removal of repeated rows.
PLANNED_BY = 0.01
#: Copies of one row that are worth reducing before they move to another task.
MANY_COPIES = 100_000


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct combination of all values; nulls equal nulls and NaN equals NaN.

    Rows are dealt to tasks by their values first and compared there, so a task's memory holds only a
    small part of the table. Rows with very many copies shrink to one per task before they move.

    A sample, for which ``df`` is computed once more, tells how many tasks to deal to and which rows have
    that many copies. The result doesn't depend on it.
    """
    names = [f"c{i}" for i in range(len(df.columns))]  # the given ones may repeat or hold dots
    rows, digest = df.toDF(*names), F.xxhash64(*names)
    seen = rows.sample(PLANNED_BY, seed=0).groupBy(digest.alias("digest")).count()
    many = F.when(F.col("count") >= MANY_COPIES * PLANNED_BY, F.col("digest"))
    sampled, copied = seen.agg(F.coalesce(F.sum("count"), F.lit(0)), F.collect_list(many)).first()
    rare = rows.where(~digest.isin(copied)) if copied else rows
    out = rare.repartition(_parts(int(sampled / PLANNED_BY)), *names).distinct()
    if copied:
        out = out.union(rows.where(digest.isin(copied)).distinct())
    return out.toDF(*df.columns)


def _parts(rows: int) -> int:
    """Parts of 100,000 rows, up to 200 of them; then of up to a million rows.

    Up to 200 parts, Spark writes rows for other tasks straight to disk; beyond, it gathers them in memory.
    """
    return max(1, min(200, rows // 100_000 + 1), rows // 1_000_000)


def one_row_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One whole input row per distinct key (null a key of its own).

    The row kept is the smallest by its remaining columns, so repeated runs agree; the choice
    is a max/min aggregate over one struct, which keeps all values from the same row and is
    combined map-side.
    """
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.select(*keys).distinct()
    picked = df.groupBy(*keys).agg(F.min(F.struct(*others)).alias("_row"))
    return picked.select(*[F.col(c) if c in keys else F.col("_row").getField(c).alias(c) for c in df.columns])


def latest_per_key(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    extra_aggs: dict[str, Column] | None = None,
) -> DataFrame:
    """One row per key: the row that is greatest by ``order`` (earlier names first; null lowest).

    Ties on ``order`` go to the greatest remaining values, so the result does not depend on the
    input's row order. ``extra_aggs`` are further aggregates over each key's rows, computed in the
    same pass. The whole row rides in a struct through one max aggregate, which Spark combines
    before the shuffle.
    """
    others = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*order, *others)).alias("_best")
    aggs = [best] + [c.alias(n) for n, c in (extra_aggs or {}).items()]
    picked = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(c) if c in keys else F.col("_best").getField(c).alias(c) for c in df.columns]
    return picked.select(*cols, *(extra_aggs or {}).keys())
