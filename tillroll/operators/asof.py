"""Looking up the version of a slowly changing record that was valid at a point in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.skew import join_spread

def validity_intervals(versions: DataFrame, key: str, changed_at: str, start: str = "valid_from", end: str = "valid_to") -> DataFrame:
    """One line per distinct version: valid from its ``changed_at`` until the next one of its key.

    Exact repeated rows count once. The window is partitioned by ``key``, so it needs only the
    versions of one record at a time.
    """
    distinct = versions.distinct()
    w = Window.partitionBy(key).orderBy(F.col(changed_at).asc())
    return distinct.withColumns(
        {start: F.col(changed_at), end: F.lead(changed_at).over(w)}
    )


def attach_as_of(
    facts: DataFrame,
    intervals: DataFrame,
    key: str,
    at: str,
    columns: list[str],
    start: str = "valid_from",
    end: str = "valid_to",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Each fact with ``columns`` of the interval of its ``key`` that holds time ``at``.

    An interval holds ``at`` when ``start <= at`` and (``end`` is null or ``at < end``); facts with
    no such interval get nulls. This is an equi-join on the key plus a range condition, so each
    fact meets only the few versions of its own key. Where the intervals are too large to be sent to
    every task, the facts of ``hot`` keys (see ``hot_keys``) are spread over several tasks.
    """
    names = {c: f"_iv_{c}" for c in columns}
    versions = intervals.select(key, F.col(start).alias("_start"), F.col(end).alias("_end"), *(F.col(c).alias(n) for c, n in names.items()))
    holds = (F.col("_start") <= F.col(at)) & (F.col("_end").isNull() | (F.col(at) < F.col("_end")))
    joined = join_spread(facts, versions, [key], "left", hot, holds)
    return joined.select(*facts.columns, *(F.col(n).alias(c) for c, n in names.items()))
