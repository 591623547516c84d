"""Record keeping: current figures from resent and corrected rows, outlet versions, batch loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.numbers import nan_to_null
from tillroll.operators.asof import attach_as_of, validity_intervals
from tillroll.operators.cleaning import type_sales
from tillroll.operators.dedup import latest_per_key
from tillroll.operators.skew import hot_keys
from tillroll.plans.common import CURRENT_FIGURES_SQL, KEY_COLUMNS, TYPED_SALES_SQL, current_figures, raw_sales
from tillroll.session import run_folder
from tillroll.sinks import batches
from tillroll.sinks.files import write_files
from tillroll.sources.tables import SALES_TYPED_SCHEMA, read_table
from pyspark.sql import types as T


def sales_latest_figures(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current figure per (item, outlet, week): the latest arrival, ties to the greatest sales.

    Also counts the distinct arrival times seen for the record. Rerunning on the input plus any
    of its own rows gives the same answer, since the pick is a max over the record's rows.
    """
    df = raw_sales(spark, base_dir).select(
        *KEY_COLUMNS, "loaded_at", "item_outlet_sales", nan_to_null("item_mrp").alias("item_mrp")
    )
    picked = latest_per_key(
        df, KEY_COLUMNS, ["loaded_at", "item_outlet_sales"], {"n_versions": F.count_distinct("loaded_at")}
    )
    return picked.select(*KEY_COLUMNS, "item_outlet_sales", "item_mrp", "loaded_at", "n_versions")


SALES_LATEST_FIGURES_SQL = f"""WITH v AS (SELECT item_identifier, outlet_identifier, recorded_at,
    count(DISTINCT loaded_at) AS n_versions FROM outlet_sales GROUP BY 1, 2, 3)
SELECT c.item_identifier, c.outlet_identifier, c.recorded_at, c.item_outlet_sales,
       CASE WHEN isnan(c.item_mrp) THEN NULL ELSE c.item_mrp END AS item_mrp, c.loaded_at, v.n_versions
FROM (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY item_identifier, outlet_identifier, recorded_at
      ORDER BY loaded_at DESC, item_outlet_sales DESC NULLS LAST,
               CASE WHEN isnan(item_mrp) THEN NULL ELSE item_mrp END DESC NULLS LAST) AS rn_
  FROM outlet_sales) WHERE rn_ = 1) c
JOIN v USING (item_identifier, outlet_identifier, recorded_at)"""


def outlet_weekly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per outlet and week, from current figures: distinct items and total sales.

    There is one current figure per item, outlet and week, so a plain count gives the distinct items.
    """
    cur = current_figures(spark, base_dir)
    return cur.groupBy("outlet_identifier", "recorded_at").agg(
        F.count("item_identifier").alias("n_items"), F.sum("item_outlet_sales").alias("total_sales")
    )


OUTLET_WEEKLY_SALES_SQL = f"""SELECT outlet_identifier, recorded_at, count(DISTINCT item_identifier) AS n_items,
  sum(item_outlet_sales) AS total_sales FROM ({CURRENT_FIGURES_SQL}) GROUP BY 1, 2"""


def sales_with_outlet_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each current figure with size, type and city of the outlet version valid in its week."""
    cur = current_figures(spark, base_dir).select(*KEY_COLUMNS, "item_outlet_sales")
    versions = validity_intervals(read_table(spark, base_dir, "outlets"), "outlet_identifier", "updated_at")
    hot = hot_keys(raw_sales(spark, base_dir), ["outlet_identifier"])
    return attach_as_of(cur, versions, "outlet_identifier", "recorded_at", ["outlet_size", "outlet_type", "city"], hot=hot)


SALES_WITH_OUTLET_ASOF_SQL = f"""WITH c AS ({CURRENT_FIGURES_SQL}),
o AS (SELECT DISTINCT * FROM outlets)
SELECT c.item_identifier, c.outlet_identifier, c.recorded_at, c.item_outlet_sales, o.outlet_size, o.outlet_type, o.city
FROM c ASOF LEFT JOIN o ON c.outlet_identifier = o.outlet_identifier AND c.recorded_at >= o.updated_at"""


def outlet_master_latest(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """The current version of each outlet (latest change), name trimmed, written as a table.

    The table at ``target`` (a fresh folder under the shared root by default) is replaced.
    """
    outlets = read_table(spark, base_dir, "outlets")
    latest = latest_per_key(outlets, ["outlet_identifier"], ["updated_at"])
    latest = latest.withColumn("outlet_name", F.trim(F.col("outlet_name"), F.lit(" \t\n\r\f\x0b")))
    target = target or run_folder(spark, "outlet_master_latest")
    write_files(latest, target, "parquet", "overwrite")
    return spark.read.parquet(target)


OUTLET_MASTER_LATEST_SQL = """SELECT outlet_identifier, regexp_replace(outlet_name, '^\\s+|\\s+$', '', 'g') AS outlet_name,
  outlet_establishment_year, outlet_size, outlet_location_type, outlet_type, city, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY outlet_identifier ORDER BY updated_at DESC) AS rn_ FROM outlets)
WHERE rn_ = 1"""


def outlet_history_versions(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Validity intervals of each outlet's versions, the latest marked current, written as a table."""
    outlets = read_table(spark, base_dir, "outlets")
    versions = validity_intervals(outlets, "outlet_identifier", "updated_at")
    versions = versions.withColumn("is_current", F.col("valid_to").isNull())
    target = target or run_folder(spark, "outlet_history_versions")
    write_files(versions, target, "parquet", "errorifexists")
    return spark.read.parquet(target)


OUTLET_HISTORY_VERSIONS_SQL = """SELECT *, updated_at AS valid_from,
  lead(updated_at) OVER (PARTITION BY outlet_identifier ORDER BY updated_at) AS valid_to,
  lead(updated_at) OVER (PARTITION BY outlet_identifier ORDER BY updated_at) IS NULL AS is_current
FROM (SELECT DISTINCT * FROM outlets)"""


APPENDED_SCHEMA = T.StructType(SALES_TYPED_SCHEMA.fields + [T.StructField("load_date", T.DateType())])


def arrival_days(first, last):
    """Rows that arrived on the calendar days ``first`` to ``last``, as a range on ``loaded_at``."""
    start = F.lit(f"{first.isoformat()} 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{(last + dt.timedelta(days=1)).isoformat()} 00:00:00").cast("timestamp_ntz")
    return (F.col("loaded_at") >= start) & (F.col("loaded_at") < end)


def sales_append_batches(spark: SparkSession, base_dir: str, target: str | None = None, days_per_job: int | None = None) -> DataFrame:
    """Typed sales appended to a dataset, one commit per load day; then the dataset's content.

    Committed days are skipped, so a rerun or a restart after a stop adds nothing twice; a day for
    which more rows have arrived since is replaced. ``days_per_job`` splits a very long backlog into
    several jobs, which then read only the row groups of their days.
    """
    typed = type_sales(raw_sales(spark, base_dir)).withColumn("load_date", F.to_date("loaded_at"))
    target = target or run_folder(spark, "sales_append_batches")
    batches.append_batches(typed, "load_date", target, days_per_job, batch_bounds=arrival_days)
    return batches.read_appended(spark, target, APPENDED_SCHEMA)


SALES_APPEND_BATCHES_SQL = f"SELECT *, CAST(loaded_at AS DATE) AS load_date FROM ({TYPED_SALES_SQL})"


#: The later arrival of a record counts, then the greater sales.
ARRIVAL_ORDER = ["loaded_at", "item_outlet_sales"]


def sales_merge_into_table(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Each load day's arrivals upserted into a table keyed by (item, outlet, week); its final content.

    Every day is committed by itself, so a stopped run resumes at the first day that isn't merged. The
    table is split by the month of the sales week, and only the months that the new arrivals touch
    are rewritten.
    """
    typed = type_sales(raw_sales(spark, base_dir)).withColumn("load_date", F.to_date("loaded_at"))
    target = target or run_folder(spark, "sales_merge_into_table")
    batches.merge_batches(typed, KEY_COLUMNS, ARRIVAL_ORDER, "load_date", target, part=F.date_format("recorded_at", "yyyy-MM"))
    return batches.read_merged(spark, target, SALES_TYPED_SCHEMA, KEY_COLUMNS, ARRIVAL_ORDER)


# Rows tied on arrival and sales are told apart by their other columns, greatest first.
_REST_DESC = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in ["item_weight", "item_fat_content", "item_visibility", "item_type", "item_mrp",
              "outlet_establishment_year", "outlet_size", "outlet_location_type", "outlet_type"]
)
SALES_MERGE_INTO_TABLE_SQL = f"""SELECT * EXCLUDE (rn_) FROM (
  SELECT *, row_number() OVER (PARTITION BY item_identifier, outlet_identifier, recorded_at
      ORDER BY loaded_at DESC, item_outlet_sales DESC NULLS LAST, {_REST_DESC}) AS rn_
  FROM ({TYPED_SALES_SQL})) WHERE rn_ = 1"""
