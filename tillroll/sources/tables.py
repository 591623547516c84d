"""Declared schemas of the retail exports and readers for their Parquet tables.

Every reader declares the schema instead of inferring it: a declared schema costs no extra pass,
selects columns by name (so the two store systems' different column orders line up), and fails
loudly when an export changes shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The weekly sales export, column for column, in the order the store system writes it.
SALES_RAW_SCHEMA = T.StructType(
    [
        T.StructField("item_identifier", T.StringType()),
        T.StructField("item_weight", T.StringType()),
        T.StructField("item_fat_content", T.StringType()),
        T.StructField("item_visibility", T.StringType()),
        T.StructField("item_type", T.StringType()),
        T.StructField("item_mrp", T.DoubleType()),
        T.StructField("outlet_identifier", T.StringType()),
        T.StructField("outlet_establishment_year", T.IntegerType()),
        T.StructField("outlet_size", T.StringType()),
        T.StructField("outlet_location_type", T.StringType()),
        T.StructField("outlet_type", T.StringType()),
        T.StructField("item_outlet_sales", T.DoubleType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

SALES_COLUMNS = [f.name for f in SALES_RAW_SCHEMA.fields]

# The same export after typing: weight and visibility become numbers.
SALES_TYPED_SCHEMA = T.StructType(
    [
        T.StructField(f.name, T.DoubleType() if f.name in ("item_weight", "item_visibility") else f.dataType)
        for f in SALES_RAW_SCHEMA.fields
    ]
)

# The record key of a weekly sales figure.
SALES_RECORD_KEY = ["item_identifier", "outlet_identifier", "recorded_at"]

OUTLETS_SCHEMA = T.StructType(
    [
        T.StructField("outlet_identifier", T.StringType()),
        T.StructField("outlet_name", T.StringType()),
        T.StructField("outlet_establishment_year", T.IntegerType()),
        T.StructField("outlet_size", T.StringType()),
        T.StructField("outlet_location_type", T.StringType()),
        T.StructField("outlet_type", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

ITEM_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("item_identifier", T.StringType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("item_type", T.StringType()),
        T.StructField("item_fat_content", T.StringType()),
        T.StructField("item_weight", T.DoubleType()),
        T.StructField("item_mrp", T.DoubleType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("description", T.StringType()),
        T.StructField("listed_on", T.DateType()),
    ]
)

DRIVER_FEED_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

STAFF_SCHEMA = T.StructType(
    [
        T.StructField("emp_id", T.StringType()),
        T.StructField("emp_name", T.StringType()),
        T.StructField("dept_id", T.StringType()),
        T.StructField("outlet_identifier", T.StringType()),
        T.StructField("hired_on", T.StringType()),
    ]
)

DEPARTMENTS_SCHEMA = T.StructType(
    [T.StructField("dept_id", T.StringType()), T.StructField("department", T.StringType())]
)

READING_LOG_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("book", T.StringType()),
        T.StructField("added_at", T.TimestampNTZType()),
    ]
)

SCHEMAS = {
    "outlet_sales": SALES_RAW_SCHEMA,
    "franchise_sales": SALES_RAW_SCHEMA,
    "outlets": OUTLETS_SCHEMA,
    "item_catalog": ITEM_CATALOG_SCHEMA,
    "driver_feed": DRIVER_FEED_SCHEMA,
    "staff": STAFF_SCHEMA,
    "departments": DEPARTMENTS_SCHEMA,
    "reading_log": READING_LOG_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table under ``base_dir``, with its declared schema when it has one."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def read_sales(spark: SparkSession, base_dir: str, name: str = "outlet_sales") -> DataFrame:
    """The raw weekly sales export (``outlet_sales`` or ``franchise_sales``) in export column order."""
    return read_table(spark, base_dir, name).select(*SALES_COLUMNS)


def with_row_locator(df: DataFrame) -> DataFrame:
    """Add ``_src_file`` and ``_src_row``: the file and row position each row was read from.

    The pair is unique per input row and the same every time the scan is recomputed, so it can
    split groups of identical rows deterministically. ``df`` must come straight from a file scan.
    """
    from pyspark.sql import functions as F

    return df.withColumns(
        {"_src_file": F.col("_metadata.file_path"), "_src_row": F.col("_metadata.row_index")}
    )


def literal_table(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    """A small table from literal rows and a DDL schema, for lookups joined to larger tables."""
    return spark.createDataFrame(rows, ddl)
