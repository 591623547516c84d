"""Windows over a whole table, with no partition key, computed without a single-partition task.

A window with an ORDER BY and no PARTITION BY runs in Spark as one task over all rows. Here the
same numbers come from a plan whose every shuffle is split:

**Results that differ from row to row** (row numbers, ROWS sums): the rows are range-partitioned by
the order key and the ``tiebreak`` columns, sorted, and written out once. Each row keeps its place in its
range, so all that is missing is what lies in earlier ranges: one line per range, sent to every task. A
frequent key spreads over several ranges, since the tiebreak tells its rows apart.

**Results that all rows of a key share** (rank, dense rank, RANGE sums): the rows are first aggregated
to one line per key. That small table is range-partitioned and written out, and takes prefix totals
inside each partition and across them. The rows then meet it in a broadcast join when its size in bytes
allows (no shuffle of the rows), or else in a shuffle join that spreads frequent keys, those with more
than ``rows_per_segment`` rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.skew import hot_keys, join_spread, sent_to_tasks
from tillroll.session import written

@dataclass(frozen=True)
class OrderKey:
    """One ORDER BY term: a column, its direction and where nulls go (Spark's defaults if None)."""

    name: str
    descending: bool = False
    nulls_first: bool | None = None

    def sort(self, col: Column | None = None) -> Column:
        c = F.col(self.name) if col is None else col
        nulls_first = (not self.descending) if self.nulls_first is None else self.nulls_first
        if self.descending:
            return c.desc_nulls_first() if nulls_first else c.desc_nulls_last()
        return c.asc_nulls_first() if nulls_first else c.asc_nulls_last()


def _keys(order_by) -> list[OrderKey]:
    if isinstance(order_by, (str, OrderKey)):
        order_by = [order_by]
    return [k if isinstance(k, OrderKey) else OrderKey(k) for k in order_by]


def _key_prefix(
    df: DataFrame,
    keys: list[OrderKey],
    value: str | None,
    rows_per_segment: int | None,
    range_partitions: int | None,
) -> DataFrame:
    """Rows of ``df`` (keys folded into the struct ``_sk``) with the prefix totals of their key.

    Keys travel as one struct column so that equal keys, nulls included, match in plain equi-joins.
    """
    spark = df.sparkSession
    key_names = [k.name for k in keys]
    others = [c for c in df.columns if c not in key_names]
    rows = df.select(F.struct(*key_names).alias("_sk"), *others)
    val = F.col(value) if value is not None else F.lit(None).cast("double")

    # 1. One line per key.
    seg = rows.groupBy("_sk").agg(F.count(F.lit(1)).alias("_n"), F.sum(val).alias("_s"), F.count(val).alias("_c"))

    # 2. Range partitions of the key table, frozen so every branch agrees on _pid.
    parts = range_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = [k.sort(F.col("_sk").getField(k.name)) for k in keys]
    ranged = seg.repartitionByRange(parts, *sort_keys).withColumn("_pid", F.spark_partition_id())
    ranged = written(ranged, "key-totals")

    in_part_keys = Window.partitionBy("_pid").orderBy(*sort_keys).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    same_key = Window.partitionBy("_pid", "_sk")
    local = ranged.select(
        "_sk",
        "_pid",
        "_n",
        "_s",
        "_c",
        (F.sum("_n").over(in_part_keys) - F.sum("_n").over(same_key)).alias("_key_rows_before"),
        F.coalesce(F.sum("_s").over(in_part_keys), F.lit(0.0)).alias("_key_sum_incl"),
        F.sum("_c").over(in_part_keys).alias("_key_cnt_incl"),
        (F.dense_rank().over(Window.partitionBy("_pid").orderBy(*sort_keys)) - 1).alias("_keys_before"),
    )

    # 3. Totals of earlier partitions: one line per partition, so a single small window.
    part_totals = local.groupBy("_pid").agg(
        F.sum("_n").alias("_p_rows"),
        F.coalesce(F.sum("_s"), F.lit(0.0)).alias("_p_sum"),
        F.sum("_c").alias("_p_cnt"),
        F.max(F.col("_keys_before") + 1).alias("_p_keys"),
    )
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_totals.select(
        "_pid",
        F.coalesce(F.sum("_p_rows").over(earlier), F.lit(0)).alias("_o_rows"),
        F.coalesce(F.sum("_p_sum").over(earlier), F.lit(0.0)).alias("_o_sum"),
        F.coalesce(F.sum("_p_cnt").over(earlier), F.lit(0)).alias("_o_cnt"),
        F.coalesce(F.sum("_p_keys").over(earlier), F.lit(0)).alias("_o_keys"),
    )
    seg_totals = local.join(F.broadcast(offsets), "_pid").select(
        "_sk",
        (F.col("_o_rows") + F.col("_key_rows_before")).alias("_key_rows_before"),
        (F.col("_o_sum") + F.col("_key_sum_incl")).alias("_key_sum_incl"),
        (F.col("_o_cnt") + F.col("_key_cnt_incl")).alias("_key_cnt_incl"),
        (F.col("_o_keys") + F.col("_keys_before")).alias("_keys_before"),
    )

    # 4. Back to the rows.
    if sent_to_tasks(ranged):
        return rows.join(F.broadcast(seg_totals), "_sk", "inner")
    return join_spread(rows, seg_totals, ["_sk"], "inner", hot_keys(rows, ["_sk"], rows_per_segment))


def _finish(df: DataFrame, out: DataFrame, keys: list[OrderKey], name: str) -> DataFrame:
    key_names = {k.name for k in keys}
    return out.select(
        *[F.col("_sk").getField(c).alias(c) if c in key_names else F.col(c) for c in df.columns], name
    )


def global_rank(df, order_by, name="rank", *, rows_per_segment=None, range_partitions=None) -> DataFrame:
    """``rank() OVER (ORDER BY order_by)`` over the whole table, as a bigint."""
    keys = _keys(order_by)
    joined = _key_prefix(df, keys, None, rows_per_segment, range_partitions)
    out = joined.withColumn(name, (F.col("_key_rows_before") + 1).cast("bigint"))
    return _finish(df, out, keys, name)


def global_dense_rank(df, order_by, name="dense_rank", *, rows_per_segment=None, range_partitions=None) -> DataFrame:
    """``dense_rank() OVER (ORDER BY order_by)`` over the whole table, as a bigint."""
    keys = _keys(order_by)
    joined = _key_prefix(df, keys, None, rows_per_segment, range_partitions)
    out = joined.withColumn(name, (F.col("_keys_before") + 1).cast("bigint"))
    return _finish(df, out, keys, name)


def global_running_sum_range(
    df, order_by, value, name="cumsum", *, rows_per_segment=None, range_partitions=None
) -> DataFrame:
    """``sum(value) OVER (ORDER BY order_by RANGE UNBOUNDED PRECEDING)``: tied keys share a total.

    Null until the first non-null value, as Spark's window gives.
    """
    keys = _keys(order_by)
    joined = _key_prefix(df, keys, value, rows_per_segment, range_partitions)
    out = joined.withColumn(name, F.when(F.col("_key_cnt_incl") > 0, F.col("_key_sum_incl")))
    return _finish(df, out, keys, name)


def _in_order(df: DataFrame, keys: list[OrderKey], tiebreak: Sequence[str], range_partitions: int | None, value: str | None = None) -> DataFrame:
    """Rows of ``df`` in the order of ``keys``, then ``tiebreak``, with their place and totals before their range.

    ``_place`` counts from 0 in the row's range, ``_rows_before`` the rows of earlier ranges. With a
    ``value`` come its running sum and count in the range (``_sum``, ``_count``) and those of earlier ranges.
    """
    ties = [F.col(c).asc_nulls_first() for c in tiebreak] or [F.xxhash64(*df.columns)]
    order = [*(k.sort() for k in keys), *ties]
    ranged = df.repartitionByRange(*([range_partitions] if range_partitions else []), *order).sortWithinPartitions(*order)
    if value is not None:
        ranged = _with_running_totals(ranged, value)
    # The number holds the partition above its 33rd bit and the row's place in the partition below.
    ranged = written(ranged.withColumn("_place", F.monotonically_increasing_id()), "ordered-rows")
    span = F.shiftright("_place", 33)
    number = F.lit(0.0) if value is None else F.col(value)
    totals = ranged.groupBy(span.alias("_range")).agg(F.count(F.lit(1)).alias("_n"), F.sum(number).alias("_s"), F.count(number).alias("_c"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    named = {"_rows_before": "_n", "_sum_before": "_s", "_count_before": "_c"}
    before = totals.select("_range", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(n) for n, c in named.items()))
    joined = ranged.join(F.broadcast(before), span == F.col("_range"))
    return joined.withColumn("_place", F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)))


def _with_running_totals(ranged: DataFrame, value: str) -> DataFrame:
    """``_sum`` and ``_count`` of the non-null values up to each row of a partition, in its order."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = 0.0, 0
        for batch in batches:
            held = batch[value].cast(pa.float64())
            sums = np.cumsum(np.r_[total, held.fill_null(0.0)])[1:]
            counts = count + np.cumsum(held.is_valid())
            if len(batch):
                total, count = sums[-1], counts[-1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sums), pa.array(counts, pa.int64())], [*batch.schema.names, "_sum", "_count"])

    fields = [*ranged.schema.fields, T.StructField("_sum", T.DoubleType()), T.StructField("_count", T.LongType())]
    return ranged.mapInArrow(add_up, T.StructType(fields))


def global_row_number(df, order_by, name="row_number", *, tiebreak=(), range_partitions=None) -> DataFrame:
    """``row_number() OVER (ORDER BY order_by, tiebreak)``: 1..n, each once, as a bigint.

    A file and row locator as ``tiebreak`` makes the order repeatable and lets even identical rows of a
    frequent key spread over tasks; without one, rows with equal keys follow a hash of the whole row.
    """
    rows = _in_order(df, _keys(order_by), tiebreak, range_partitions)
    return rows.select(*df.columns, (F.col("_rows_before") + F.col("_place") + 1).alias(name))


def global_running_sum_rows(df, order_by, value, name="cumsum", *, tiebreak=(), range_partitions=None) -> DataFrame:
    """``sum(value) OVER (ORDER BY order_by, tiebreak ROWS UNBOUNDED PRECEDING)``, as a double.

    Advances row by row in the order described for ``global_row_number``; null until the first
    non-null value.
    """
    rows = _in_order(df, _keys(order_by), tiebreak, range_partitions, value)
    held = F.col("_count_before") + F.col("_count") > 0
    return rows.select(*df.columns, F.when(held, F.col("_sum_before") + F.col("_sum")).alias(name))


def with_grand_total(df: DataFrame, value: str, name: str = "total") -> DataFrame:
    """Put ``sum(value)`` over the whole table on every row.

    The total is a scalar subquery: one partial aggregate, then its single value is read into the
    projection, so no task ever holds more than its own partition.
    """
    total = df.select(F.sum(F.col(value))).scalar()
    return df.withColumn(name, total)
