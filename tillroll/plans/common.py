"""Inputs shared by the jobs, and the SQL fragments that state them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.numbers import nan_to_null
from tillroll.operators.cleaning import type_sales
from tillroll.operators.dedup import latest_per_key
from tillroll.sources.tables import read_sales, read_table, with_row_locator

KEY_COLUMNS = ["item_identifier", "outlet_identifier", "recorded_at"]
WINDOW_COLUMNS = ["item_identifier", "outlet_identifier", "item_type", "item_mrp", "recorded_at", "loaded_at"]


def raw_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """``outlet_sales`` as stored."""
    return read_sales(spark, base_dir)


def typed_sales(spark: SparkSession, base_dir: str, table: str = "outlet_sales") -> DataFrame:
    """A sales export with weight and visibility read as numbers."""
    return type_sales(read_sales(spark, base_dir, table))


def located_window_input(spark: SparkSession, base_dir: str) -> DataFrame:
    """The columns the whole-table windows report, price NaN as null, plus a per-row locator."""
    src = with_row_locator(read_table(spark, base_dir, "outlet_sales"))
    return src.select(*WINDOW_COLUMNS, "_src_file", "_src_row").withColumn("item_mrp", nan_to_null("item_mrp"))


# SQL (DuckDB) of the typed sales export, for the statements below.
def typed_number_sql(col: str) -> str:
    stripped = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"CASE WHEN regexp_full_match({stripped}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
        f"THEN CAST({stripped} AS DOUBLE) END"
    )


TYPED_SALES_SQL = f"""
SELECT item_identifier, {typed_number_sql('item_weight')} AS item_weight, item_fat_content,
       {typed_number_sql('item_visibility')} AS item_visibility, item_type, item_mrp, outlet_identifier,
       outlet_establishment_year, outlet_size, outlet_location_type, outlet_type, item_outlet_sales,
       recorded_at, loaded_at
FROM outlet_sales
"""

MRP_SQL = "CASE WHEN isnan(item_mrp) THEN NULL ELSE item_mrp END"

RAW_COLUMNS_SQL = (
    "item_identifier, item_weight, item_fat_content, item_visibility, item_type, item_mrp, outlet_identifier, "
    "outlet_establishment_year, outlet_size, outlet_location_type, outlet_type, item_outlet_sales, recorded_at, loaded_at"
)

# Current figures: per record key, the row with the latest arrival, ties to the greatest sales.
CURRENT_FIGURES_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (
      PARTITION BY item_identifier, outlet_identifier, recorded_at
      ORDER BY loaded_at DESC, item_outlet_sales DESC NULLS LAST) AS rn_
  FROM outlet_sales) WHERE rn_ = 1
"""


def current_figures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per record key, the current sales figure: latest arrival, ties to the greatest sales."""
    src = raw_sales(spark, base_dir).select(*KEY_COLUMNS, "loaded_at", "item_outlet_sales")
    return latest_per_key(src, KEY_COLUMNS, ["loaded_at", "item_outlet_sales"])
