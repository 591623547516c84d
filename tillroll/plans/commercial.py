"""Questions of the commercial team: implausible figures, late corrections, price response, missing items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import nan_to_null
from tillroll.operators.dedup import latest_per_key
from tillroll.operators.skew import hot_keys, join_spread
from tillroll.operators.windows import OrderKey, global_row_number
from tillroll.plans.common import CURRENT_FIGURES_SQL, KEY_COLUMNS, current_figures, raw_sales
from tillroll.sources.tables import read_table


def sales_outliers(spark: SparkSession, base_dir: str, times: float = 10.0) -> DataFrame:
    """Current figures more than ``times`` the median of the item's positive figures, to be checked."""
    current = current_figures(spark, base_dir).select(*KEY_COLUMNS, nan_to_null("item_outlet_sales").alias("item_outlet_sales"))
    positive = current.where("item_outlet_sales > 0")
    typical = positive.groupBy("item_identifier").agg(F.median("item_outlet_sales").alias("typical_sales"))
    both = join_spread(positive, typical, ["item_identifier"], "inner", hot_keys(raw_sales(spark, base_dir), ["item_identifier"]))
    found = both.where(F.col("item_outlet_sales") > times * F.col("typical_sales"))
    return found.withColumn("times_typical", F.col("item_outlet_sales") / F.col("typical_sales"))


SALES_OUTLIERS_SQL = f"""WITH c AS (SELECT * FROM ({CURRENT_FIGURES_SQL}) WHERE item_outlet_sales > 0 AND NOT isnan(item_outlet_sales)),
m AS (SELECT item_identifier, median(item_outlet_sales) AS typical_sales FROM c GROUP BY 1)
SELECT item_identifier, outlet_identifier, recorded_at, item_outlet_sales, typical_sales,
  item_outlet_sales / typical_sales AS times_typical
FROM c JOIN m USING (item_identifier) WHERE item_outlet_sales > 10 * typical_sales"""


def outlet_month_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each outlet's monthly sales as known when the month was closed, and as known now.

    A month closes at the start of the 15th of the next one. Counted are records that had not arrived
    by then, and records whose figure has changed since.
    """
    figure = F.struct("loaded_at", "item_outlet_sales")
    month = F.date_trunc("month", F.col("recorded_at")).cast("date")
    close = (F.add_months(month, 1) + F.expr("INTERVAL 14 DAYS")).cast("timestamp_ntz")
    records = raw_sales(spark, base_dir).groupBy(*KEY_COLUMNS).agg(
        F.max(figure)["item_outlet_sales"].alias("now"), F.max(F.when(F.col("loaded_at") < close, figure)).alias("closing")
    )
    then, late = F.col("closing")["item_outlet_sales"], F.col("closing").isNull()
    return records.groupBy("outlet_identifier", month.alias("month")).agg(
        F.sum(F.nanvl(then, F.lit(None))).alias("closing_sales"),
        F.sum(nan_to_null("now")).alias("current_sales"),
        F.count_if(late).alias("n_late"),
        F.count_if(~late & ~F.col("now").eqNullSafe(then)).alias("n_revised"),
    )


OUTLET_MONTH_RESTATEMENTS_SQL = """WITH r AS (
  SELECT *, loaded_at < date_trunc('month', recorded_at) + INTERVAL 1 MONTH + INTERVAL 14 DAY AS in_time FROM outlet_sales),
k AS (SELECT item_identifier, outlet_identifier, recorded_at, bool_or(in_time) AS closed,
    first(item_outlet_sales ORDER BY loaded_at DESC, item_outlet_sales DESC NULLS LAST) AS now,
    first(item_outlet_sales ORDER BY loaded_at DESC, item_outlet_sales DESC NULLS LAST) FILTER (in_time) AS closing
  FROM r GROUP BY 1, 2, 3)
SELECT outlet_identifier, CAST(date_trunc('month', recorded_at) AS DATE) AS month,
  sum(closing) FILTER (NOT isnan(closing)) AS closing_sales, sum(now) FILTER (NOT isnan(now)) AS current_sales,
  count(*) FILTER (NOT closed) AS n_late, count(*) FILTER (closed AND now IS DISTINCT FROM closing) AS n_revised
FROM k GROUP BY 1, 2"""


def price_response(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per item type, by how many percent the quantity sold changes with one percent of list price.

    A line fitted through the logarithms of price and quantity, each measured from its mean over the
    weeks of one item in one outlet, so differences between items and outlets don't count.
    """
    figures = raw_sales(spark, base_dir).select(*KEY_COLUMNS, "loaded_at", "item_outlet_sales", "item_mrp")
    figures = latest_per_key(figures, KEY_COLUMNS, ["loaded_at", "item_outlet_sales", "item_mrp"])
    for c in ("item_outlet_sales", "item_mrp"):
        figures = figures.where((F.col(c) > 0) & (F.col(c) < float("inf")))
    price, quantity = F.log("item_mrp"), F.log(F.col("item_outlet_sales") / F.col("item_mrp"))
    series = figures.groupBy("item_identifier", "outlet_identifier").agg(
        F.count(F.lit(1)).alias("n"), F.regr_sxx(quantity, price).alias("sxx"), F.regr_sxy(quantity, price).alias("sxy"),
        (F.min("item_mrp") < F.max("item_mrp")).alias("moves"),
    )
    kinds = read_table(spark, base_dir, "item_catalog").select("item_identifier", "item_type")
    return series.where("moves").join(kinds, "item_identifier").groupBy("item_type").agg(
        F.count(F.lit(1)).alias("n_series"), F.sum("n").alias("n_figures"), F.try_divide(F.sum("sxy"), F.sum("sxx")).alias("elasticity")
    )


PRICE_RESPONSE_SQL = """WITH c AS (SELECT item_identifier, outlet_identifier, item_mrp, ln(item_mrp) AS x, ln(item_outlet_sales / item_mrp) AS y FROM (
    SELECT *, row_number() OVER (PARTITION BY item_identifier, outlet_identifier, recorded_at
      ORDER BY loaded_at DESC, item_outlet_sales DESC NULLS LAST, item_mrp DESC NULLS LAST) AS n_ FROM outlet_sales)
  WHERE n_ = 1 AND item_outlet_sales > 0 AND isfinite(item_outlet_sales) AND item_mrp > 0 AND isfinite(item_mrp)),
d AS (SELECT *, x - avg(x) OVER s AS dx, y - avg(y) OVER s AS dy, min(item_mrp) OVER s < max(item_mrp) OVER s AS moves
  FROM c WINDOW s AS (PARTITION BY item_identifier, outlet_identifier))
SELECT i.item_type, count(DISTINCT (d.item_identifier, outlet_identifier)) AS n_series, count(*) AS n_figures,
  sum(dx * dy) / sum(dx * dx) AS elasticity
FROM d JOIN item_catalog i USING (item_identifier) WHERE moves GROUP BY i.item_type"""


def assortment_gaps(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """For every outlet the ``top`` best-selling items of its outlet type that it doesn't sell.

    An outlet that sells n items finds its gaps among the first n + ``top`` of its type, so only those
    places are looked up: no more lines than items sold, not every item for every outlet.
    """
    types = latest_per_key(read_table(spark, base_dir, "outlets"), ["outlet_identifier"], ["updated_at"]).select("outlet_identifier", "outlet_type")
    sales = current_figures(spark, base_dir).groupBy("outlet_identifier", "item_identifier").agg(F.sum(nan_to_null("item_outlet_sales")).alias("sales"))
    totals = sales.join(types, "outlet_identifier").groupBy("outlet_type", "item_identifier").agg(F.sum("sales").alias("type_sales"))
    order = [OrderKey("outlet_type"), OrderKey("type_sales", descending=True), OrderKey("item_identifier")]
    numbered = global_row_number(totals.where("type_sales > 0"), order, "place")
    first = numbered.groupBy("outlet_type").agg(F.min("place").alias("first"))
    ranked = numbered.join(F.broadcast(first), "outlet_type").withColumn("place", F.col("place") - F.col("first")).drop("first")

    sold = sales.select("outlet_identifier", "item_identifier")
    looked_up = F.explode(F.sequence(F.lit(0), F.coalesce("n", F.lit(0)) + top - 1)).alias("place")
    places = types.join(sold.groupBy("outlet_identifier").agg(F.count(F.lit(1)).alias("n")), "outlet_identifier", "left")
    places = places.select("outlet_identifier", "outlet_type", looked_up)
    lacking = places.join(ranked, ["outlet_type", "place"]).join(sold, ["outlet_identifier", "item_identifier"], "left_anti")
    best = Window.partitionBy("outlet_identifier").orderBy("place")
    found = lacking.withColumn("gap_rank", F.row_number().over(best)).where(F.col("gap_rank") <= top)
    return found.select("outlet_identifier", F.col("gap_rank").cast("long").alias("gap_rank"), "item_identifier", "type_sales")


ASSORTMENT_GAPS_SQL = f"""WITH o AS (SELECT outlet_identifier, max_by(outlet_type, updated_at) AS outlet_type FROM outlets GROUP BY 1),
t AS (SELECT o.outlet_type, item_identifier, sum(item_outlet_sales) AS type_sales FROM ({CURRENT_FIGURES_SQL}) JOIN o USING (outlet_identifier)
  WHERE NOT isnan(item_outlet_sales) GROUP BY 1, 2 HAVING type_sales > 0)
SELECT outlet_identifier, gap_rank, item_identifier, type_sales FROM (
  SELECT o.outlet_identifier, t.item_identifier, t.type_sales,
    row_number() OVER (PARTITION BY o.outlet_identifier ORDER BY t.type_sales DESC, t.item_identifier) AS gap_rank
  FROM o JOIN t USING (outlet_type)
  ANTI JOIN (SELECT DISTINCT outlet_identifier, item_identifier FROM outlet_sales) s
    ON s.outlet_identifier = o.outlet_identifier AND s.item_identifier = t.item_identifier) WHERE gap_rank <= 10"""
