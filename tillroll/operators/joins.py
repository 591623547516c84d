"""Equi-joins that keep both key columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def _suffixed(left: DataFrame, right: DataFrame, suffix: str) -> DataFrame:
    taken = {c.lower() for c in left.columns}
    return right.withColumnsRenamed({c: c + suffix for c in right.columns if c.lower() in taken})


def join_keep_keys(
    left: DataFrame,
    right: DataFrame,
    on: list[str],
    how: str = "inner",
    suffix: str = "_right",
    broadcast_right: bool = False,
) -> DataFrame:
    """Join on equal values of ``on`` (null never matches), keeping both sides' columns.

    Right-hand columns whose names clash with the left get ``suffix``, so the result can be
    written to Parquet. ``how`` is 'inner', 'left', 'right' or 'anti' (left rows without a match,
    left columns only). Spark chooses the join by the sides' sizes in bytes; ``broadcast_right``
    is for right sides that cannot grow.

    A right join with a broadcast right side is planned as the inner join plus the right rows
    that matched nothing, so the large left side is never shuffled.
    """
    if how in ("anti", "left_anti"):
        small = F.broadcast(right) if broadcast_right else right
        cond = [left[k] == small[k] for k in on]
        return left.join(small, cond, "left_anti")
    r = _suffixed(left, right, suffix)
    rkeys = [k + suffix if k.lower() in {c.lower() for c in left.columns} else k for k in on]
    small = F.broadcast(r) if broadcast_right else r
    cond = [left[k] == small[rk] for k, rk in zip(on, rkeys)]
    if how == "right" and broadcast_right:
        inner = left.join(small, cond, "inner")
        matched = inner.select(*[F.col(rk).alias(rk) for rk in rkeys]).distinct()
        unmatched = r.join(F.broadcast(matched), rkeys, "left_anti")
        padded = unmatched.select(
            *[F.lit(None).cast(left.schema[c].dataType).alias(c) for c in left.columns], *r.columns
        )
        return inner.select(*left.columns, *r.columns).unionByName(padded)
    return left.join(small, cond, how).select(*left.columns, *r.columns)
