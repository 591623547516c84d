"""Loading, validating, combining and writing the sales exports.

Jobs that write return what they wrote, read back from storage, so the result shows what a later
reader of the folder or table would get. Folders are fresh ones under the shared root unless the
caller names a target.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.labels import shorten_fat_labels, veg_flag, veg_price_band
from tillroll.operators.cleaning import sales_reject_reason, split_valid, type_sales
from tillroll.operators.combine import stack_by_name, stack_by_position
from tillroll.plans.common import RAW_COLUMNS_SQL, TYPED_SALES_SQL, raw_sales, typed_sales
from tillroll.session import run_folder, shared_root
from tillroll.sinks.files import ensure_database, read_csv_roundtrip, write_csv_roundtrip, write_files
from tillroll.sinks.versions import read_dataset, replace_dataset, replace_table
from tillroll.sources.describe import file_inventory as list_files
from tillroll.sources.describe import schema_report as describe_schema
from tillroll.sources.tables import SALES_TYPED_SCHEMA, read_sales, table_path


def sales_typed_load(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """The export read with its declared schema, typed, written as Parquet and read back."""
    target = target or run_folder(spark, "sales_typed_load")
    write_files(typed_sales(spark, base_dir), target, "parquet", "errorifexists")
    return spark.read.schema(SALES_TYPED_SCHEMA).parquet(target)


SALES_TYPED_LOAD_SQL = TYPED_SALES_SQL


def sales_quarantine(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Validate the export: typed clean rows to ``target/clean``, rejected rows with reasons to
    ``target/quarantine``; returns the quarantine read back.

    Accepted and rejected rows together are exactly the input. The counts of both are in
    ``target/counts``.
    """
    accepted, rejected = split_valid(raw_sales(spark, base_dir), sales_reject_reason())
    target = target or run_folder(spark, "sales_quarantine")
    write_files(type_sales(accepted), f"{target}/clean", "parquet", "errorifexists")
    write_files(rejected, f"{target}/quarantine", "parquet", "errorifexists")
    clean = spark.read.parquet(f"{target}/clean")
    quarantine = spark.read.parquet(f"{target}/quarantine")
    counts = clean.select(F.lit("accepted").alias("outcome"), F.count(F.lit(1)).alias("rows")).unionByName(
        quarantine.select(F.lit("rejected").alias("outcome"), F.count(F.lit(1)).alias("rows"))
    )
    write_files(counts, f"{target}/counts", "parquet", "errorifexists")
    return quarantine


_PLAIN = "regexp_full_match(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')"
SALES_QUARANTINE_SQL = f"""SELECT * FROM (SELECT {RAW_COLUMNS_SQL},
  CASE WHEN item_mrp IS NULL OR isnan(item_mrp) THEN 'bad_price'
       WHEN item_weight IS NOT NULL AND NOT {_PLAIN.format(c='item_weight')} THEN 'bad_weight'
       WHEN item_visibility IS NOT NULL AND NOT {_PLAIN.format(c='item_visibility')} THEN 'bad_visibility'
       WHEN item_outlet_sales IS NULL THEN 'no_sales' END AS reject_reason
FROM outlet_sales) WHERE reject_reason IS NOT NULL"""


def clean_standardize(typed: DataFrame) -> DataFrame:
    """The cleaning chain: constant flag, short fat labels, filled size, veg flag and price band."""
    out = typed.withColumns(
        {
            "flag": F.lit("new"),
            "item_fat_content": shorten_fat_labels("item_fat_content"),
            "outlet_size": F.coalesce(F.col("outlet_size"), F.lit("NotAvailable")),
            "veg_flag": veg_flag("item_type"),
        }
    )
    return out.withColumn("veg_exp_flag", veg_price_band("item_type", "item_mrp"))


def sales_clean_standardize(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Typed sales through the cleaning chain, written as Parquet and read back."""
    target = target or run_folder(spark, "sales_clean_standardize")
    write_files(clean_standardize(typed_sales(spark, base_dir)), target, "parquet", "errorifexists")
    return spark.read.parquet(target)


SALES_CLEAN_STANDARDIZE_SQL = f"""SELECT item_identifier, item_weight,
  replace(replace(item_fat_content, 'Regular', 'Reg'), 'Low Fat', 'lf') AS item_fat_content,
  item_visibility, item_type, item_mrp, outlet_identifier, outlet_establishment_year,
  coalesce(outlet_size, 'NotAvailable') AS outlet_size, outlet_location_type, outlet_type, item_outlet_sales,
  recorded_at, loaded_at, 'new' AS flag,
  CASE WHEN item_type = 'Meat' THEN 'None-veg' ELSE 'veg' END AS veg_flag,
  CASE WHEN item_type IS DISTINCT FROM 'Meat' AND p < 100 THEN 'veg-inexpensive'
       WHEN item_type IS DISTINCT FROM 'Meat' AND p > 100 THEN 'veg-expensive' ELSE 'none-veg' END AS veg_exp_flag
FROM (SELECT *, CASE WHEN isnan(item_mrp) THEN NULL ELSE item_mrp END AS p FROM ({TYPED_SALES_SQL}))"""


def sales_csv_export(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Typed sales as CSV with a header, read back with the declared schema: the same rows.

    Null and empty text stay apart, outer white space stays, times keep microseconds.
    """
    target = target or run_folder(spark, "sales_csv_export")
    write_csv_roundtrip(typed_sales(spark, base_dir), target)
    return read_csv_roundtrip(spark, target, SALES_TYPED_SCHEMA)


SALES_CSV_EXPORT_SQL = TYPED_SALES_SQL


def sales_catalog_table(spark: SparkSession, base_dir: str, table: str = "sales_clean", database: str = "retail") -> DataFrame:
    """Typed sales saved as the managed Parquet table ``database.table`` and read by name.

    Each run replaces what the one before it saved; readers never find the name missing. The database is created under the shared root
    when the catalog doesn't know it. A view over the table makes it reachable from SQL by its
    short name; the result is read from a new session.
    """
    ensure_database(spark, database, f"{shared_root(spark)}/tillroll/warehouse")
    name = f"{database}.{table}"
    replace_table(typed_sales(spark, base_dir), name)
    spark.table(name).createOrReplaceTempView(table)
    return spark.newSession().table(name)


SALES_CATALOG_TABLE_SQL = TYPED_SALES_SQL


def feeds_union_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both store systems' exports in one dataset, columns matched by name, with their source."""
    outlet = spark.read.parquet(table_path(base_dir, "outlet_sales"))
    franchise = spark.read.parquet(table_path(base_dir, "franchise_sales"))
    return stack_by_name(outlet, franchise, "source", ("outlet", "franchise"))


FEEDS_UNION_BY_NAME_SQL = f"""SELECT {RAW_COLUMNS_SQL}, 'outlet' AS source FROM outlet_sales
UNION ALL SELECT {RAW_COLUMNS_SQL}, 'franchise' AS source FROM franchise_sales"""


def union_positional(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two feeds' key columns and sales stacked by position."""
    cols = ["item_identifier", "outlet_identifier", "recorded_at", "item_outlet_sales"]
    first = read_sales(spark, base_dir, "outlet_sales").select(*cols)
    second = read_sales(spark, base_dir, "franchise_sales").select(*cols)
    return stack_by_position(first, second)


UNION_POSITIONAL_SQL = """SELECT item_identifier, outlet_identifier, recorded_at, item_outlet_sales FROM outlet_sales
UNION ALL SELECT item_identifier, outlet_identifier, recorded_at, item_outlet_sales FROM franchise_sales"""


def schema_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names, positions, types, nullability and null counts of the sales export's columns."""
    return describe_schema(spark.read.parquet(table_path(base_dir, "outlet_sales")))


_TYPES = [
    ("item_identifier", "string"), ("item_weight", "string"), ("item_fat_content", "string"),
    ("item_visibility", "string"), ("item_type", "string"), ("item_mrp", "double"),
    ("outlet_identifier", "string"), ("outlet_establishment_year", "int"), ("outlet_size", "string"),
    ("outlet_location_type", "string"), ("outlet_type", "string"), ("item_outlet_sales", "double"),
    ("recorded_at", "timestamp_ntz"), ("loaded_at", "timestamp_ntz"),
]
SCHEMA_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, '{t}' AS data_type, true AS nullable, "
    f"count(*) - count({c}) AS null_count FROM outlet_sales"
    for i, (c, t) in enumerate(_TYPES)
)


def file_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Path, size and modification time of every file in the data folder."""
    return list_files(spark, base_dir)


def write_csv(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Typed sales written as CSV with default options to a new folder, read back by position."""
    target = target or run_folder(spark, "write_csv")
    write_files(typed_sales(spark, base_dir), target, "csv", "errorifexists")
    return spark.read.schema(SALES_TYPED_SCHEMA).csv(target)


# Default CSV options trim outer spaces on write; text of spaces only then reads back as null.
_TRIMMED_TEXT = "CASE WHEN {c} = '' THEN '' WHEN trim({c}) = '' THEN NULL ELSE trim({c}) END AS {c}"
WRITE_CSV_SQL = "SELECT " + ", ".join(
    _TRIMMED_TEXT.format(c=c) if c in {"item_identifier", "item_fat_content", "item_type", "outlet_identifier",
                                      "outlet_size", "outlet_location_type", "outlet_type"} else c
    for c in (x.strip() for x in RAW_COLUMNS_SQL.split(","))
) + f" FROM ({TYPED_SALES_SQL})"


def write_append(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Typed sales written once, then appended twice (path argument, then path option)."""
    target = target or run_folder(spark, "write_append")
    typed = typed_sales(spark, base_dir)
    write_files(typed, target, "parquet", "errorifexists")
    write_files(typed, target, "parquet", "append")
    write_files(typed, target, "parquet", "append", via_option=True)
    return spark.read.schema(SALES_TYPED_SCHEMA).parquet(target)


WRITE_APPEND_SQL = f"SELECT t.* FROM ({TYPED_SALES_SQL}) t, range(3) copies"


def write_overwrite(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Franchise sales written to a dataset, then replaced by outlet sales.

    The new rows are complete before they count, so a stopped job leaves the earlier ones readable. A
    replacement by rows that are read from the same dataset is refused.
    """
    target = target or run_folder(spark, "write_overwrite")
    replace_dataset(typed_sales(spark, base_dir, "franchise_sales"), target)
    replace_dataset(typed_sales(spark, base_dir), target, remove_replaced=True)
    return read_dataset(spark, target, SALES_TYPED_SCHEMA)


WRITE_OVERWRITE_SQL = TYPED_SALES_SQL


def write_error_if_exists(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Outlet sales written to a new folder; a second write there in error mode must fail."""
    target = target or run_folder(spark, "write_error_if_exists")
    write_files(typed_sales(spark, base_dir), target, "parquet", "errorifexists")
    try:
        write_files(typed_sales(spark, base_dir, "franchise_sales"), target, "parquet", "errorifexists")
    except AnalysisException as err:
        if "PATH_ALREADY_EXISTS" not in str(err) and "already exists" not in str(err):
            raise
    else:
        raise RuntimeError(f"a write in error mode to the existing folder {target} succeeded")
    return spark.read.schema(SALES_TYPED_SCHEMA).parquet(target)


WRITE_ERROR_IF_EXISTS_SQL = TYPED_SALES_SQL


def write_ignore(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Outlet sales written to a new folder; a second write there in ignore mode does nothing."""
    target = target or run_folder(spark, "write_ignore")
    write_files(typed_sales(spark, base_dir), target, "parquet", "errorifexists")
    write_files(typed_sales(spark, base_dir, "franchise_sales"), target, "parquet", "ignore")
    return spark.read.schema(SALES_TYPED_SCHEMA).parquet(target)


WRITE_IGNORE_SQL = TYPED_SALES_SQL


def write_parquet(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """A dataset of CSV parts replaced by typed sales as Parquet; no CSV part remains."""
    target = target or run_folder(spark, "write_parquet")
    typed = typed_sales(spark, base_dir)
    replace_dataset(typed, target, "csv")
    replace_dataset(typed, target, "parquet", remove_replaced=True)
    return read_dataset(spark, target, SALES_TYPED_SCHEMA)


WRITE_PARQUET_SQL = TYPED_SALES_SQL
