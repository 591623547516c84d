"""Rankings and running totals: over the whole table and per outlet.

The whole-table windows have no partition key; they run on the segmented plan of
``tillroll.operators.windows`` instead of Spark's single-task window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators import windows
from tillroll.plans.common import CURRENT_FIGURES_SQL, MRP_SQL, WINDOW_COLUMNS, current_figures, located_window_input

_LOCATOR = ["_src_file", "_src_row"]
WINDOW_COLUMNS_SQL = f"item_identifier, outlet_identifier, item_type, {MRP_SQL} AS item_mrp, recorded_at, loaded_at"


def _report(df: DataFrame, name: str) -> DataFrame:
    return df.select(*WINDOW_COLUMNS, name)


def row_number(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sales row numbered 1 to n in item identifier order (nulls first, byte order)."""
    df = located_window_input(spark, base_dir)
    return _report(windows.global_row_number(df, "item_identifier", "rowCol", tiebreak=_LOCATOR), "rowCol")


def rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank of every sales row by item identifier; ties share a rank, gaps follow."""
    df = located_window_input(spark, base_dir).drop(*_LOCATOR)
    return _report(windows.global_rank(df, "item_identifier", "rank"), "rank")


RANK_SQL = f"""SELECT {WINDOW_COLUMNS_SQL},
  CAST(rank() OVER (ORDER BY item_identifier ASC NULLS FIRST) AS BIGINT) AS rank FROM outlet_sales"""


def dense_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense rank of every sales row by item identifier, descending, nulls last."""
    df = located_window_input(spark, base_dir).drop(*_LOCATOR)
    key = windows.OrderKey("item_identifier", descending=True, nulls_first=False)
    return _report(windows.global_dense_rank(df, key, "denserank"), "denserank")


DENSE_RANK_SQL = f"""SELECT {WINDOW_COLUMNS_SQL},
  CAST(dense_rank() OVER (ORDER BY item_identifier DESC NULLS LAST) AS BIGINT) AS denserank FROM outlet_sales"""


def running_sum_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running total of list price in item type order; all rows of a type share one total."""
    df = located_window_input(spark, base_dir).drop(*_LOCATOR)
    return _report(windows.global_running_sum_range(df, "item_type", "item_mrp", "cumsum"), "cumsum")


RUNNING_SUM_RANGE_SQL = f"""SELECT {WINDOW_COLUMNS_SQL},
  sum({MRP_SQL}) OVER (ORDER BY item_type ASC NULLS FIRST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumsum
FROM outlet_sales"""


def running_sum_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row-by-row running total of list price in item type order (ties in an open order)."""
    df = located_window_input(spark, base_dir)
    out = windows.global_running_sum_rows(df, "item_type", "item_mrp", "cumsum", tiebreak=_LOCATOR)
    return _report(out, "cumsum")


def window_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """The grand total of list price on every sales row."""
    df = located_window_input(spark, base_dir).drop(*_LOCATOR)
    return _report(windows.with_grand_total(df, "item_mrp", "totalsum"), "totalsum")


WINDOW_TOTAL_SQL = f"""SELECT {WINDOW_COLUMNS_SQL}, sum({MRP_SQL}) OVER () AS totalsum FROM outlet_sales"""


def top_items_per_outlet(spark: SparkSession, base_dir: str, top: int = 3) -> DataFrame:
    """The ``top`` best-selling items of each outlet over the whole span, ties included.

    Items are summed per outlet first; the rank filter lets Spark keep only each task's leading
    items per outlet before the shuffle, so the hot outlet sends little.
    """
    cur = current_figures(spark, base_dir).filter(F.col("item_outlet_sales").isNotNull())
    totals = cur.groupBy("outlet_identifier", "item_identifier").agg(F.sum("item_outlet_sales").alias("total"))
    w = Window.partitionBy("outlet_identifier").orderBy(F.col("total").desc())
    ranked = totals.withColumn("item_rank", F.rank().over(w).cast("bigint"))
    return ranked.filter(F.col("item_rank") <= top)


TOP_ITEMS_PER_OUTLET_SQL = f"""SELECT * FROM (
  SELECT outlet_identifier, item_identifier, total,
         CAST(rank() OVER (PARTITION BY outlet_identifier ORDER BY total DESC) AS BIGINT) AS item_rank
  FROM (SELECT outlet_identifier, item_identifier, sum(item_outlet_sales) AS total
        FROM ({CURRENT_FIGURES_SQL}) WHERE item_outlet_sales IS NOT NULL GROUP BY 1, 2))
WHERE item_rank <= 3"""


def running_sales_per_outlet(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly sales of each outlet from current figures and their running total through the span.

    The window is partitioned by outlet over weekly lines, at most one per outlet and week.
    """
    cur = current_figures(spark, base_dir)
    weekly = cur.groupBy("outlet_identifier", "recorded_at").agg(
        F.coalesce(F.sum("item_outlet_sales"), F.lit(0.0)).alias("week_total")
    )
    w = Window.partitionBy("outlet_identifier").orderBy("recorded_at").rowsBetween(Window.unboundedPreceding, 0)
    return weekly.withColumn("running_total", F.sum("week_total").over(w))


RUNNING_SALES_PER_OUTLET_SQL = f"""SELECT outlet_identifier, recorded_at, week_total,
  sum(week_total) OVER (PARTITION BY outlet_identifier ORDER BY recorded_at) AS running_total
FROM (SELECT outlet_identifier, recorded_at, coalesce(sum(item_outlet_sales), 0.0) AS week_total
      FROM ({CURRENT_FIGURES_SQL}) GROUP BY 1, 2)"""
