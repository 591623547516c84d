"""Grouped reports: totals, means, cross-tabs, lists, shares, arrival and repeat reports, sketches.

Every aggregate here is a hash aggregate with a map-side partial step, so a hot key (one outlet
holds about a tenth of all rows) is combined inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import whole_days_between
from tillroll.functions.numbers import nan_to_null, strip_outer
from tillroll.operators.aggregates import collect_per_key, pivot_table, pivot_values
from tillroll.plans.common import MRP_SQL, RAW_COLUMNS_SQL, TYPED_SALES_SQL, raw_sales, typed_sales
from tillroll.sources.tables import read_table



def _price():
    """List price with NaN as null."""
    return nan_to_null("item_mrp")


def group_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total list price per item type; NaN prices skipped like nulls."""
    return raw_sales(spark, base_dir).groupBy("item_type").agg(F.sum(_price()).alias("total_price"))


GROUP_SUM_SQL = f"SELECT item_type, sum({MRP_SQL}) AS total_price FROM outlet_sales GROUP BY item_type"


def group_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean list price per item type."""
    return raw_sales(spark, base_dir).groupBy("item_type").agg(F.avg(_price()).alias("Average_value"))


GROUP_AVG_SQL = f"SELECT item_type, avg({MRP_SQL}) AS Average_value FROM outlet_sales GROUP BY item_type"


def group_multi_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total list price per item type and outlet size."""
    df = raw_sales(spark, base_dir)
    return df.groupBy("item_type", "outlet_size").agg(F.sum(_price()).alias("total_price"))


GROUP_MULTI_KEY_SQL = f"""SELECT item_type, outlet_size, sum({MRP_SQL}) AS total_price
FROM outlet_sales GROUP BY item_type, outlet_size"""


def group_multi_agg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total and mean list price per item type and outlet size, in one aggregate."""
    df = raw_sales(spark, base_dir)
    return df.groupBy("item_type", "outlet_size").agg(F.sum(_price()).alias("sum_mrp"), F.avg(_price()).alias("avg_mrp"))


GROUP_MULTI_AGG_SQL = f"""SELECT item_type, outlet_size, sum({MRP_SQL}) AS sum_mrp, avg({MRP_SQL}) AS avg_mrp
FROM outlet_sales GROUP BY item_type, outlet_size"""


def collect_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's books as a sorted list, repeats kept, with its length."""
    log = read_table(spark, base_dir, "reading_log")
    return collect_per_key(log, "user_id", "book", "books", "n_books")


COLLECT_LIST_SQL = """SELECT user_id, coalesce(list_sort(list(book) FILTER (WHERE book IS NOT NULL)), []) AS books,
  count(book) AS n_books FROM reading_log GROUP BY user_id"""


SIZE_COLUMNS = {"avg_small": "Small", "avg_medium": "Medium", "avg_high": "High", "avg_unknown": None}


def pivot_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean list price with item types down and outlet sizes (Small, Medium, High, unknown) across."""
    return pivot_table(raw_sales(spark, base_dir), ["item_type"], "outlet_size", SIZE_COLUMNS, _price(), F.avg)


PIVOT_AVG_SQL = f"""SELECT item_type,
  avg(CASE WHEN outlet_size = 'Small' THEN {MRP_SQL} END) AS avg_small,
  avg(CASE WHEN outlet_size = 'Medium' THEN {MRP_SQL} END) AS avg_medium,
  avg(CASE WHEN outlet_size = 'High' THEN {MRP_SQL} END) AS avg_high,
  avg(CASE WHEN outlet_size IS NULL THEN {MRP_SQL} END) AS avg_unknown
FROM outlet_sales GROUP BY item_type"""


TIER_COLUMNS = {"tier_1": "Tier 1", "tier_2": "Tier 2", "tier_3": "Tier 3"}


def pivot_found_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean list price per item type and outlet size, from a cross-tab with a column for every size found.

    One row per cell, empty ones included, so a size never seen before shows up without a change.
    """
    df = raw_sales(spark, base_dir).select("item_type", "outlet_size", "item_mrp")
    sizes = pivot_values(df, "outlet_size")
    wide = pivot_table(df, ["item_type"], "outlet_size", sizes, _price(), F.avg)
    names = ["`{}`".format(name.replace("`", "``")) for name in sizes]
    cells = [F.struct(F.lit(size).cast("string").alias("outlet_size"), F.col(name).alias("avg_mrp")) for name, size in zip(names, sizes.values())]
    return wide.select("item_type", F.inline(F.array(*cells))) if cells else df.select("item_type", "outlet_size", F.col("item_mrp").alias("avg_mrp"))


PIVOT_FOUND_SIZES_SQL = f"""SELECT t.item_type, s.outlet_size, avg({MRP_SQL}) AS avg_mrp
FROM (SELECT DISTINCT item_type FROM outlet_sales) t CROSS JOIN (SELECT DISTINCT outlet_size FROM outlet_sales) s
LEFT JOIN outlet_sales o ON o.item_type IS NOT DISTINCT FROM t.item_type AND o.outlet_size IS NOT DISTINCT FROM s.outlet_size
GROUP BY t.item_type, s.outlet_size"""


def type_tier_sales_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales totals with item types down and location tiers across."""
    df = raw_sales(spark, base_dir)
    return pivot_table(df, ["item_type"], "outlet_location_type", TIER_COLUMNS, F.col("item_outlet_sales"), F.sum)


TYPE_TIER_SALES_PIVOT_SQL = """SELECT item_type,
  sum(CASE WHEN outlet_location_type = 'Tier 1' THEN item_outlet_sales END) AS tier_1,
  sum(CASE WHEN outlet_location_type = 'Tier 2' THEN item_outlet_sales END) AS tier_2,
  sum(CASE WHEN outlet_location_type = 'Tier 3' THEN item_outlet_sales END) AS tier_3
FROM outlet_sales GROUP BY item_type"""


def low_fat_type_size_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Among low-fat items heavier than 10: item type and outlet size groups ranked by total price.

    The filter runs in the scan's stage and the aggregate is partial then final. The rank sees
    only the grouped lines (one per item type and size, a few dozen), so a plain window suffices.
    """
    df = typed_sales(spark, base_dir).filter((F.col("item_weight") > 10) & (F.col("item_fat_content") == "Low Fat"))
    groups = df.groupBy("item_type", F.coalesce(F.col("outlet_size"), F.lit("Unknown")).alias("outlet_size")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(_price()).alias("total_mrp")
    )
    groups = groups.withColumn("avg_mrp", F.col("total_mrp") / F.col("n_rows"))
    ranked = groups.withColumn(
        "mrp_rank", F.rank().over(Window.orderBy(F.col("total_mrp").desc_nulls_last())).cast("bigint")
    )
    return ranked.select("item_type", "outlet_size", "n_rows", "total_mrp", "avg_mrp", "mrp_rank")


LOW_FAT_TYPE_SIZE_RANK_SQL = f"""
WITH g AS (
  SELECT item_type, coalesce(outlet_size, 'Unknown') AS outlet_size, count(*) AS n_rows,
         sum({MRP_SQL}) AS total_mrp
  FROM ({TYPED_SALES_SQL}) WHERE item_weight > 10 AND item_fat_content = 'Low Fat'
  GROUP BY 1, 2)
SELECT item_type, outlet_size, n_rows, total_mrp, total_mrp / n_rows AS avg_mrp,
       CAST(rank() OVER (ORDER BY total_mrp DESC NULLS LAST) AS BIGINT) AS mrp_rank
FROM g"""


def outlet_sales_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each outlet's total sales, the grand total and the outlet's share of it.

    The grand total is a scalar subquery over the per-outlet totals, so the hot outlet is just
    one more line of an already combined table.
    """
    per_outlet = raw_sales(spark, base_dir).groupBy("outlet_identifier").agg(
        F.sum("item_outlet_sales").alias("outlet_total")
    )
    grand = per_outlet.select(F.sum("outlet_total")).scalar()
    return per_outlet.select(
        "outlet_identifier", "outlet_total", grand.alias("grand_total"), (F.col("outlet_total") / grand).alias("share")
    )


OUTLET_SALES_SHARE_SQL = """WITH o AS (SELECT outlet_identifier, sum(item_outlet_sales) AS outlet_total
  FROM outlet_sales GROUP BY 1), g AS (SELECT sum(item_outlet_sales) AS grand_total FROM outlet_sales)
SELECT outlet_identifier, outlet_total, grand_total, outlet_total / grand_total AS share FROM o, g"""


def late_arrival_report(spark: SparkSession, base_dir: str, late_after_days: int = 14) -> DataFrame:
    """Per sales week: rows, rows that arrived more than ``late_after_days`` late, largest delay in days."""
    df = raw_sales(spark, base_dir)
    late = F.col("loaded_at") > F.timestamp_add("DAY", F.lit(late_after_days), F.col("recorded_at"))
    return df.groupBy("recorded_at").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(late).alias("n_late"),
        F.max(whole_days_between("recorded_at", "loaded_at")).alias("max_delay_days"),
    )


LATE_ARRIVAL_REPORT_SQL = """SELECT recorded_at, count(*) AS n_rows,
  count(*) FILTER (WHERE loaded_at > recorded_at + INTERVAL 14 DAY) AS n_late,
  max(CAST(floor(epoch_us(loaded_at) / 86400000000.0 - epoch_us(recorded_at) / 86400000000.0) AS BIGINT)) AS max_delay_days
FROM outlet_sales GROUP BY recorded_at"""


def repeat_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per outlet: rows, exact resent copies, records (item and week) and corrected records.

    One chain of aggregates, each combined map-side: copies per distinct row, rows per record,
    records per outlet. A large group of copies costs one line per task.
    """
    df = raw_sales(spark, base_dir)
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    records = copies.groupBy("outlet_identifier", "item_identifier", "recorded_at").agg(
        F.sum("_copies").alias("_n_rows"),
        F.sum(F.col("_copies") - 1).alias("_n_repeats"),
        (F.min("loaded_at") < F.max("loaded_at")).alias("_corrected"),
    )
    return records.groupBy("outlet_identifier").agg(
        F.sum("_n_rows").alias("n_rows"),
        F.sum("_n_repeats").alias("n_exact_repeats"),
        F.count(F.lit(1)).alias("n_records"),
        F.count_if("_corrected").alias("n_corrected"),
    )


REPEAT_REPORT_SQL = f"""WITH r AS (SELECT outlet_identifier, count(*) AS n_rows FROM outlet_sales GROUP BY 1),
d AS (SELECT outlet_identifier, count(*) AS n_distinct FROM (SELECT DISTINCT {RAW_COLUMNS_SQL} FROM outlet_sales) GROUP BY 1),
k AS (SELECT outlet_identifier, count(*) AS n_records, count(*) FILTER (WHERE n_loads > 1) AS n_corrected
      FROM (SELECT outlet_identifier, item_identifier, recorded_at, count(DISTINCT loaded_at) AS n_loads
            FROM outlet_sales GROUP BY 1, 2, 3) GROUP BY 1)
SELECT r.outlet_identifier, n_rows, n_rows - n_distinct AS n_exact_repeats, n_records, n_corrected
FROM r JOIN d ON r.outlet_identifier IS NOT DISTINCT FROM d.outlet_identifier
JOIN k ON r.outlet_identifier IS NOT DISTINCT FROM k.outlet_identifier"""


def approx_distinct_items_per_outlet(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Rows and an estimate of distinct items per outlet (HyperLogLog++, relative error ``rsd``).

    Each task keeps one fixed-size sketch per outlet, so memory does not grow with the data.
    """
    df = raw_sales(spark, base_dir)
    return df.groupBy("outlet_identifier").agg(
        F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct("item_identifier", rsd).alias("approx_items")
    )


def approx_sales_quantiles_per_type(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of weekly sales per item type, from a mergeable quantile sketch.

    Null and NaN figures are ignored; rank error is at most about 1 / ``accuracy`` of the values.
    """
    df = raw_sales(spark, base_dir).withColumn("_v", nan_to_null("item_outlet_sales")).filter(F.col("_v").isNotNull())
    q = F.percentile_approx("_v", [0.5, 0.9], accuracy)
    return df.groupBy("item_type").agg(F.count(F.lit(1)).alias("n_values"), q.alias("_q")).select(
        "item_type", "n_values", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def tag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many catalog items carry each tag, tags compared trimmed and in lower case."""
    cat = read_table(spark, base_dir, "item_catalog")
    tags = cat.select(
        "item_identifier", F.explode(F.array_distinct(F.transform("tags", lambda t: F.lower(strip_outer(t))))).alias("tag")
    )
    return tags.filter(F.col("tag").isNotNull()).groupBy("tag").agg(F.count(F.lit(1)).alias("n_items"))


TAG_COUNTS_SQL = """SELECT tag, count(DISTINCT item_identifier) AS n_items FROM (
  SELECT item_identifier, lower(trim(unnest(tags))) AS tag FROM item_catalog) WHERE tag IS NOT NULL GROUP BY tag"""


def catalog_price_drift(spark: SparkSession, base_dir: str, tolerance: float = 0.05) -> DataFrame:
    """Per catalog item: its sales rows and those priced more than ``tolerance`` away from the catalog.

    Sales are reduced to (item, price, rows) before the join, and the catalog side is broadcast
    when it passes the size check.
    """
    sales = raw_sales(spark, base_dir).select("item_identifier", _price().alias("p"))
    per_price = sales.groupBy("item_identifier", "p").agg(F.count(F.lit(1)).alias("_n"))
    cat = read_table(spark, base_dir, "item_catalog").select("item_identifier", F.col("item_mrp").alias("_cat"))
    joined = per_price.join(cat, "item_identifier")
    drift = F.col("p").isNotNull() & (F.abs(F.col("p") - F.col("_cat")) > F.lit(tolerance) * F.col("_cat"))
    return joined.groupBy("item_identifier").agg(
        F.sum("_n").alias("n_rows"), F.coalesce(F.sum(F.when(drift, F.col("_n"))), F.lit(0)).alias("n_drift")
    )


CATALOG_PRICE_DRIFT_SQL = f"""SELECT s.item_identifier, count(*) AS n_rows,
  count(*) FILTER (WHERE p IS NOT NULL AND abs(p - c.item_mrp) > 0.05 * c.item_mrp) AS n_drift
FROM (SELECT item_identifier, {MRP_SQL} AS p FROM outlet_sales) s JOIN item_catalog c USING (item_identifier)
GROUP BY s.item_identifier"""


def quarantine_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per outlet and reject reason: rejected sales rows and their share of the outlet's rows.

    Uses the same validation rules as the quarantine job; one aggregate per outlet and reason,
    so the hot outlet is combined in each task before the shuffle.
    """
    from tillroll.operators.cleaning import sales_reject_reason

    df = raw_sales(spark, base_dir).withColumn("reject_reason", sales_reject_reason())
    per_reason = df.groupBy("outlet_identifier", "reject_reason").agg(F.count(F.lit(1)).alias("n_rows"))
    w = Window.partitionBy("outlet_identifier")
    with_share = per_reason.withColumn("share", F.col("n_rows") / F.sum("n_rows").over(w))
    return with_share.filter(F.col("reject_reason").isNotNull())


_PLAIN = "regexp_full_match(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')"
QUARANTINE_SUMMARY_SQL = f"""SELECT outlet_identifier, reject_reason, n_rows, share FROM (
  SELECT outlet_identifier, reject_reason, count(*) AS n_rows,
         count(*) / sum(count(*)) OVER (PARTITION BY outlet_identifier) AS share
  FROM (SELECT outlet_identifier,
          CASE WHEN item_mrp IS NULL OR isnan(item_mrp) THEN 'bad_price'
               WHEN item_weight IS NOT NULL AND NOT {_PLAIN.format(c='item_weight')} THEN 'bad_weight'
               WHEN item_visibility IS NOT NULL AND NOT {_PLAIN.format(c='item_visibility')} THEN 'bad_visibility'
               WHEN item_outlet_sales IS NULL THEN 'no_sales' END AS reject_reason
        FROM outlet_sales)
  GROUP BY 1, 2) WHERE reject_reason IS NOT NULL"""
