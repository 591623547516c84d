"""Joins whose frequent keys are spread over many tasks.

A shuffle join brings all rows of a key to one task. Spark splits such a task at run time only if both
sides arrive straight from a shuffle, which an aggregated or windowed side doesn't. Here frequent keys
are cut into parts before the shuffle: their rows on the large side are dealt to the parts, and the other
side's few rows for them are copied once per part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most frequent keys that a plan tells apart; the table of them is sent to every task.
MAX_HOT_KEYS = 100_000
#: Fewest rows of a key in one part.
MIN_ROWS_PER_PART = 200_000


def hot_keys(rows: DataFrame, keys: list[str], rows_per_part: int | None = None) -> DataFrame:
    """Keys with more than ``rows_per_part`` rows, and into how many ``parts`` they are cut.

    By default a part holds 200,000 rows, or as many as keep the table under 100,000 lines. A null key
    counts like any other. Counting needs only the key columns, so a raw table is the cheapest ``rows``.
    """
    if rows_per_part is None:
        total = rows.select(F.count(F.lit(1))).scalar()
        each = F.greatest(F.lit(MIN_ROWS_PER_PART), F.ceil(total / F.lit(MAX_HOT_KEYS)))
    else:
        each = F.lit(rows_per_part)
    counted = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("parts"))
    return counted.where(F.col("parts") > each).withColumn("parts", F.ceil(F.col("parts") / each).cast("int"))


def sent_to_tasks(df: DataFrame) -> bool:
    """Whether Spark, by its own estimate of the size, would send ``df`` to every task in a join."""
    plan = df._jdf.queryExecution().optimizedPlan()
    limit = df._jdf.sparkSession().sessionState().conf().autoBroadcastJoinThreshold()
    return plan.stats().sizeInBytes() <= limit


def join_spread(
    left: DataFrame,
    right: DataFrame,
    on: list[str],
    how: str = "left",
    hot: DataFrame | None = None,
    condition: Column | None = None,
) -> DataFrame:
    """``left`` joined with a smaller ``right`` on equal values of ``on``, frequent keys spread over tasks.

    ``how`` is 'inner', 'left' or 'anti'; null keys match nothing. ``hot`` comes from ``hot_keys`` (by
    default of ``left``). ``condition`` is a further condition on both sides' other columns, whose
    names must differ. A right side small enough to be sent to every task is joined as it is, since no
    row of ``left`` moves then.
    """
    if how not in ("inner", "left", "anti"):
        raise ValueError(f"rows of the right side are copied, so a {how} join would repeat them")
    columns = [*left.columns, *(c for c in right.columns if c not in on)] if how != "anti" else left.columns
    if not sent_to_tasks(right):
        hot = F.broadcast(hot_keys(left, on) if hot is None else hot)
        part = F.coalesce("parts", F.lit(1))
        # The map task's number tells copies of one row apart and stays the same when the task is repeated.
        number = F.pmod(F.xxhash64(*left.columns, F.spark_partition_id()), part).cast("int")
        left = _with_parts(left, hot, on).withColumn("_part", number).drop("parts")
        right = _with_parts(right, hot, on).withColumn("_part", F.explode(F.sequence(F.lit(0), part - 1))).drop("parts")
        on = [*on, "_part"]
    right = right.withColumnsRenamed({k: f"_right_{k}" for k in on})
    match = [F.col(k) == F.col(f"_right_{k}") for k in on] + ([] if condition is None else [condition])
    return left.join(right, match, {"anti": "left_anti"}.get(how, how)).select(*columns)


def _with_parts(rows: DataFrame, hot: DataFrame, on: list[str]) -> DataFrame:
    """``rows`` with the number of ``parts`` of their key, null if it isn't frequent; a null key counts as one."""
    names = {k: f"_hot_{k}" for k in on}
    same = [F.col(k).eqNullSafe(F.col(name)) for k, name in names.items()]
    return rows.join(hot.withColumnsRenamed(names), same, "left").drop(*names.values())
