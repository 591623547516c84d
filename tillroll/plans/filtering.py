"""Row selection: filters, missing values, repeated rows, sorts and limits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.cleaning import drop_missing, fill_missing_text
from tillroll.operators.dedup import distinct_rows as distinct_of
from tillroll.operators.dedup import one_row_per_key
from tillroll.operators.ordering import sort_rows
from tillroll.plans.common import RAW_COLUMNS_SQL, TYPED_SALES_SQL, raw_sales, typed_sales
from tillroll.sources.tables import read_table, with_row_locator
from tillroll.operators.cleaning import type_sales


def filter_regular(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales rows whose fat content is exactly 'Regular'; the equality reaches the Parquet scan."""
    return raw_sales(spark, base_dir).filter(F.col("item_fat_content") == "Regular")


FILTER_REGULAR_SQL = "SELECT * FROM outlet_sales WHERE item_fat_content = 'Regular'"


def filter_soft_drinks_light(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed soft-drink rows weighing less than 10."""
    df = typed_sales(spark, base_dir)
    return df.filter((F.col("item_type") == "Soft Drinks") & (F.col("item_weight") < 10))


FILTER_SOFT_DRINKS_LIGHT_SQL = f"SELECT * FROM ({TYPED_SALES_SQL}) WHERE item_type = 'Soft Drinks' AND item_weight < 10"


def filter_tier_no_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows from Tier 1 or Tier 2 locations whose outlet size is unknown."""
    df = raw_sales(spark, base_dir)
    return df.filter(F.col("outlet_location_type").isin("Tier 1", "Tier 2") & F.col("outlet_size").isNull())


FILTER_TIER_NO_SIZE_SQL = (
    "SELECT * FROM outlet_sales WHERE outlet_location_type IN ('Tier 1', 'Tier 2') AND outlet_size IS NULL"
)


def dropna_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows (identifier, weight, visibility, size) in which not all of the three measures are missing."""
    df = raw_sales(spark, base_dir).select("item_identifier", "item_weight", "item_visibility", "outlet_size")
    return drop_missing(df, how="all", subset=["item_weight", "item_visibility", "outlet_size"])


DROPNA_ALL_SQL = """SELECT item_identifier, item_weight, item_visibility, outlet_size FROM outlet_sales
WHERE item_weight IS NOT NULL OR item_visibility IS NOT NULL OR outlet_size IS NOT NULL"""


def dropna_any(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows with no null in any column and no NaN in a double column."""
    return drop_missing(raw_sales(spark, base_dir), how="any")


DROPNA_ANY_SQL = f"""SELECT * FROM outlet_sales WHERE {' AND '.join(c.strip() + ' IS NOT NULL' for c in RAW_COLUMNS_SQL.split(','))}
  AND NOT isnan(item_mrp) AND NOT isnan(item_outlet_sales)"""


def dropna_subset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose weight text is present (blank and junk count as present)."""
    return drop_missing(raw_sales(spark, base_dir), how="any", subset=["item_weight"])


DROPNA_SUBSET_SQL = "SELECT * FROM outlet_sales WHERE item_weight IS NOT NULL"


def fillna_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every null text value replaced by 'NotAvailable'; numbers and times keep their nulls."""
    return fill_missing_text(raw_sales(spark, base_dir), "NotAvailable")


_TEXT_COLUMNS = {
    "item_identifier", "item_weight", "item_fat_content", "item_visibility", "item_type", "outlet_identifier",
    "outlet_size", "outlet_location_type", "outlet_type",
}
FILLNA_ALL_SQL = "SELECT " + ", ".join(
    f"coalesce({c}, 'NotAvailable') AS {c}" if c in _TEXT_COLUMNS else c
    for c in (x.strip() for x in RAW_COLUMNS_SQL.split(","))
) + " FROM outlet_sales"


def fillna_subset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing outlet sizes replaced by 'NotAvailable'."""
    return fill_missing_text(raw_sales(spark, base_dir), "NotAvailable", subset=["outlet_size"])


FILLNA_SUBSET_SQL = "SELECT " + ", ".join(
    f"coalesce({c}, 'NotAvailable') AS {c}" if c == "outlet_size" else c
    for c in (x.strip() for x in RAW_COLUMNS_SQL.split(","))
) + " FROM outlet_sales"


def distinct_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact repeated sales rows removed."""
    return distinct_of(raw_sales(spark, base_dir))


DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM outlet_sales"


def dedup_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """One whole sales row per item type (null a type of its own)."""
    return one_row_per_key(raw_sales(spark, base_dir), ["item_type"])


# The row kept per item type is the smallest by the other columns in stored order, nulls first.
DEDUP_BY_KEY_SQL = f"""SELECT {RAW_COLUMNS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY item_type ORDER BY {', '.join(
      c.strip() + ' ASC NULLS FIRST' for c in RAW_COLUMNS_SQL.split(',') if c.strip() != 'item_type')}) AS rn_
  FROM outlet_sales) WHERE rn_ = 1"""


def limit_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """At most 4000 sales rows, any of them; Spark stops reading once it has them."""
    return raw_sales(spark, base_dir).limit(4000)


def _typed_located(spark: SparkSession, base_dir: str) -> DataFrame:
    return type_sales(with_row_locator(read_table(spark, base_dir, "outlet_sales")))


def _sorted_typed(spark: SparkSession, base_dir: str, order) -> DataFrame:
    df = _typed_located(spark, base_dir)
    cols = [c for c in df.columns if not c.startswith("_src_")]
    return sort_rows(df, order, spread=["_src_file", "_src_row"]).select(*cols)


def sort_desc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows by weight, heaviest first, unknown weights last."""
    return _sorted_typed(spark, base_dir, [F.col("item_weight").desc_nulls_last()])


SORT_DESC_SQL = f"SELECT * FROM ({TYPED_SALES_SQL}) ORDER BY item_weight DESC NULLS LAST"


def sort_asc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows by visibility, lowest first, unknown visibility first."""
    return _sorted_typed(spark, base_dir, [F.col("item_visibility").asc_nulls_first()])


SORT_ASC_SQL = f"SELECT * FROM ({TYPED_SALES_SQL}) ORDER BY item_visibility ASC NULLS FIRST"


def sort_multi_desc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows by weight, then visibility, both descending, nulls last."""
    return _sorted_typed(
        spark, base_dir, [F.col("item_weight").desc_nulls_last(), F.col("item_visibility").desc_nulls_last()]
    )


SORT_MULTI_DESC_SQL = (
    f"SELECT * FROM ({TYPED_SALES_SQL}) ORDER BY item_weight DESC NULLS LAST, item_visibility DESC NULLS LAST"
)


def sort_mixed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows by weight descending (nulls last), then visibility ascending (nulls first)."""
    return _sorted_typed(
        spark, base_dir, [F.col("item_weight").desc_nulls_last(), F.col("item_visibility").asc_nulls_first()]
    )


SORT_MIXED_SQL = (
    f"SELECT * FROM ({TYPED_SALES_SQL}) ORDER BY item_weight DESC NULLS LAST, item_visibility ASC NULLS FIRST"
)


# The low-fat heavy items filter, as SQL text over a named view of the typed rows.
LOW_FAT_HEAVY_ITEMS_QUERY = "SELECT * FROM {view} WHERE item_weight > 10 AND item_fat_content = 'Low Fat'"


def low_fat_heavy_items_sql(spark: SparkSession, base_dir: str, view: str = "typed_sales") -> DataFrame:
    """Typed rows of low-fat items heavier than 10, selected by SQL text over a temporary view."""
    typed_sales(spark, base_dir).createOrReplaceTempView(view)
    return spark.sql(LOW_FAT_HEAVY_ITEMS_QUERY.format(view=view))


LOW_FAT_HEAVY_ITEMS_SQL_SQL = f"SELECT * FROM ({TYPED_SALES_SQL}) WHERE item_weight > 10 AND item_fat_content = 'Low Fat'"
