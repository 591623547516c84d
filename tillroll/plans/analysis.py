"""Analyses of the sales history: item classes, outlet rollups, year on year, gaps, and both store systems compared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import nan_to_null
from tillroll.operators.dedup import latest_per_key
from tillroll.operators.windows import OrderKey, global_running_sum_range
from tillroll.plans.common import CURRENT_FIGURES_SQL, KEY_COLUMNS, current_figures, raw_sales
from tillroll.session import ensure_checkpoint_dir
from tillroll.sources.tables import read_table

SALES_SQL = "CASE WHEN isnan(item_outlet_sales) THEN NULL ELSE item_outlet_sales END"


def item_abc_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items by their part in total sales: A makes up the first 80 %, B the next 15 %, C the rest.

    The totals are checkpointed, since sums of doubles may differ in their last digits when they
    are computed again, and items of equal totals have to meet.
    """
    ensure_checkpoint_dir(spark)
    sales = current_figures(spark, base_dir).groupBy("item_identifier").agg(F.sum(nan_to_null("item_outlet_sales")).alias("_sum"))
    totals = sales.select("item_identifier", F.coalesce("_sum", F.lit(0.0)).alias("total_sales")).checkpoint()
    totals = totals.withColumn("_positive", F.greatest("total_sales", F.lit(0.0)))
    whole = totals.select(F.sum("_positive")).scalar()
    running = global_running_sum_range(totals, OrderKey("total_sales", descending=True), "_positive", "_running")
    share = F.when(F.col("total_sales") > 0, F.col("_running") / whole).when(whole > 0, 1.0)
    classed = running.withColumn("cumulative_share", share)
    abc = F.when(F.col("cumulative_share") <= 0.80, "A").when(F.col("cumulative_share") <= 0.95, "B").otherwise("C")
    return classed.select("item_identifier", "total_sales", "cumulative_share", abc.alias("abc_class"))


ITEM_ABC_CLASSES_SQL = f"""WITH t AS (
  SELECT item_identifier, coalesce(sum({SALES_SQL}), 0) AS total_sales FROM ({CURRENT_FIGURES_SQL}) GROUP BY 1),
s AS (SELECT *, CASE WHEN total_sales > 0
    THEN sum(greatest(total_sales, 0)) OVER (ORDER BY total_sales DESC) / sum(greatest(total_sales, 0)) OVER ()
    WHEN max(total_sales) OVER () > 0 THEN 1.0 END AS cumulative_share FROM t)
SELECT *, CASE WHEN cumulative_share <= 0.80 THEN 'A' WHEN cumulative_share <= 0.95 THEN 'B' ELSE 'C' END AS abc_class FROM s"""


def outlet_sales_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current figures summed per outlet, outlet type within tier, tier, and over everything.

    Figures are summed per outlet before they meet the outlet master, so the levels are built from
    one line per outlet.
    """
    per_outlet = current_figures(spark, base_dir).groupBy("outlet_identifier").agg(
        F.count(F.lit(1)).alias("n"), F.sum(nan_to_null("item_outlet_sales")).alias("total")
    )
    places = latest_per_key(read_table(spark, base_dir, "outlets"), ["outlet_identifier"], ["updated_at"])
    places = places.select("outlet_identifier", "outlet_location_type", "outlet_type")
    levels = per_outlet.join(places, "outlet_identifier", "left").rollup("outlet_location_type", "outlet_type", "outlet_identifier")
    level = F.lit(3) - F.bit_count(F.grouping_id())
    summed = levels.agg(level.cast("int").alias("level"), F.sum("n").alias("n_figures"), F.sum("total").alias("total_sales"))
    return summed.select("level", "outlet_location_type", "outlet_type", "outlet_identifier", "n_figures", "total_sales")


OUTLET_SALES_ROLLUP_SQL = f"""WITH m AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY outlet_identifier ORDER BY updated_at DESC) AS n_ FROM outlets) WHERE n_ = 1)
SELECT CAST(3 - bit_count(grouping(m.outlet_location_type, m.outlet_type, c.outlet_identifier)) AS INT) AS level,
  m.outlet_location_type, m.outlet_type, c.outlet_identifier, count(*) AS n_figures, sum({SALES_SQL}) AS total_sales
FROM ({CURRENT_FIGURES_SQL}) c LEFT JOIN m ON c.outlet_identifier = m.outlet_identifier
GROUP BY ROLLUP (m.outlet_location_type, m.outlet_type, c.outlet_identifier)"""


def outlet_year_on_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each outlet's weekly sales beside those of the week 364 days earlier, where it has both."""
    weeks = current_figures(spark, base_dir).groupBy("outlet_identifier", "recorded_at").agg(
        F.sum(nan_to_null("item_outlet_sales")).alias("week_sales")
    )
    before = weeks.select(
        "outlet_identifier",
        (F.col("recorded_at") + F.expr("INTERVAL '364' DAY")).alias("recorded_at"),
        F.col("week_sales").alias("year_before_sales"),
    )
    ratio = F.when(F.col("year_before_sales") != 0, F.col("week_sales") / F.col("year_before_sales"))
    return weeks.join(before, ["outlet_identifier", "recorded_at"]).withColumn("ratio", ratio)


OUTLET_YEAR_ON_YEAR_SQL = f"""WITH w AS (
  SELECT outlet_identifier, recorded_at, sum({SALES_SQL}) AS week_sales FROM ({CURRENT_FIGURES_SQL}) GROUP BY 1, 2)
SELECT a.outlet_identifier, a.recorded_at, a.week_sales, b.week_sales AS year_before_sales,
  CASE WHEN b.week_sales <> 0 THEN a.week_sales / b.week_sales END AS ratio
FROM w a JOIN w b ON a.outlet_identifier = b.outlet_identifier AND a.recorded_at = b.recorded_at + INTERVAL 364 DAY"""


def outlet_reporting_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unbroken runs of weeks for which an outlet sent no sales, up to the latest week of any outlet."""
    weeks = raw_sales(spark, base_dir).select("outlet_identifier", "recorded_at").distinct()
    latest = weeks.select(F.max("recorded_at")).scalar()
    following = F.lead("recorded_at").over(Window.partitionBy("outlet_identifier").orderBy("recorded_at"))
    runs = weeks.withColumn("resumed", following).withColumn("_latest", latest)
    # A run that lasts to the end includes the latest week itself.
    until = F.when(F.col("resumed").isNull(), F.datediff("_latest", "recorded_at")).otherwise(F.datediff("resumed", "recorded_at") - 7)
    runs = runs.withColumn("n_weeks", F.floor(until / 7)).where("n_weeks > 0")
    return runs.select("outlet_identifier", F.col("recorded_at").alias("last_reported"), "resumed", "n_weeks")


OUTLET_REPORTING_GAPS_SQL = """WITH all_weeks AS (
  SELECT unnest(generate_series(min(recorded_at), max(recorded_at), INTERVAL 7 DAY)) AS week FROM outlet_sales),
seen AS (SELECT DISTINCT outlet_identifier, recorded_at FROM outlet_sales),
missing AS (
  SELECT o.outlet_identifier, w.week FROM (SELECT outlet_identifier, min(recorded_at) AS first FROM seen GROUP BY 1) o
  JOIN all_weeks w ON w.week > o.first ANTI JOIN seen s ON s.outlet_identifier = o.outlet_identifier AND s.recorded_at = w.week)
SELECT outlet_identifier,
  (SELECT max(recorded_at) FROM seen s WHERE s.outlet_identifier = m.outlet_identifier AND s.recorded_at < m.week) AS last_reported,
  (SELECT min(recorded_at) FROM seen s WHERE s.outlet_identifier = m.outlet_identifier AND s.recorded_at > m.week) AS resumed,
  count(*) AS n_weeks
FROM missing m GROUP BY ALL"""


def double_reported_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records that both store systems report, with both current figures and their difference.

    Either side is reduced to one line per record first, which also leaves both split by the
    record key, so the join needs no further shuffle.
    """

    def figures(table: str, name: str) -> DataFrame:
        rows = read_table(spark, base_dir, table).select(*KEY_COLUMNS, "loaded_at", "item_outlet_sales")
        return latest_per_key(rows, KEY_COLUMNS, ["loaded_at", "item_outlet_sales"]).select(*KEY_COLUMNS, F.col("item_outlet_sales").alias(name))

    both = figures("outlet_sales", "outlet_figure").join(figures("franchise_sales", "franchise_figure"), KEY_COLUMNS)
    return both.withColumn("difference", F.col("outlet_figure") - F.col("franchise_figure"))


DOUBLE_REPORTED_SALES_SQL = f"""SELECT a.item_identifier, a.outlet_identifier, a.recorded_at, a.item_outlet_sales AS outlet_figure,
  b.item_outlet_sales AS franchise_figure, a.item_outlet_sales - b.item_outlet_sales AS difference
FROM ({CURRENT_FIGURES_SQL}) a JOIN ({CURRENT_FIGURES_SQL.replace('outlet_sales)', 'franchise_sales)')}) b
  USING (item_identifier, outlet_identifier, recorded_at)"""


def sales_prediction(spark: SparkSession, base_dir: str, test_from: str = "2024-10-01") -> DataFrame:
    """Weekly sales from ``test_from`` on, predicted from earlier weeks: list price times the outlet's usual units.

    Units are the median of sales divided by list price over the outlet's training rows, or over
    all of them for a new outlet. A missing price is replaced by the item's median price, else by
    the overall one. Prices are picked by arrival alone, so test sales can't reach a prediction.
    """
    price = F.max(F.struct("loaded_at", nan_to_null("item_mrp").alias("price"))).alias("_priced")
    rows = raw_sales(spark, base_dir).select(*KEY_COLUMNS, "loaded_at", "item_outlet_sales", "item_mrp")
    best = F.max(F.struct("loaded_at", "item_outlet_sales"))["item_outlet_sales"].alias("sales")
    current = rows.groupBy(*KEY_COLUMNS).agg(best, price).select(*KEY_COLUMNS, nan_to_null("sales").alias("sales"), "_priced.price")
    current = current.where("sales IS NOT NULL")
    split = F.lit(test_from).cast("timestamp_ntz")
    past, test = current.where(F.col("recorded_at") < split), current.where(F.col("recorded_at") >= split)

    units = F.percentile_approx(F.when(F.col("price") > 0, F.col("sales") / F.col("price")), 0.5)
    prices = F.percentile_approx("price", 0.5)
    usual_units, usual_price = past.select(units).scalar(), past.select(prices).scalar()
    guess = test.join(past.groupBy("outlet_identifier").agg(units.alias("_units")), "outlet_identifier", "left")
    guess = guess.join(past.groupBy("item_identifier").agg(prices.alias("_price")), "item_identifier", "left")
    predicted = F.coalesce("price", "_price", usual_price, F.lit(0.0)) * F.coalesce("_units", usual_units, F.lit(0.0))
    return guess.select(*KEY_COLUMNS, F.col("sales").alias("actual_sales"), predicted.alias("predicted_sales"))
