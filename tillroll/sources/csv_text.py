"""Reading sales exports that arrive as CSV text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll.sinks.files import CSV_READ_OPTIONS

# The export as a DDL string, applied by position: numbers as text where the export has text.
SALES_EXPORT_DDL = (
    "item_identifier STRING, item_weight STRING, item_fat_content STRING, item_visibility STRING, "
    "item_type STRING, item_mrp DOUBLE, outlet_identifier STRING, outlet_establishment_year INT, "
    "outlet_size STRING, outlet_location_type STRING, outlet_type STRING, item_outlet_sales DOUBLE, "
    "recorded_at TIMESTAMP_NTZ, loaded_at TIMESTAMP_NTZ"
)

SALES_COLUMN_NAMES = [
    "item_identifier",
    "item_weight",
    "item_fat_content",
    "item_visibility",
    "item_type",
    "item_mrp",
    "outlet_identifier",
    "outlet_establishment_year",
    "outlet_size",
    "outlet_location_type",
    "outlet_type",
    "item_outlet_sales",
    "recorded_at",
    "loaded_at",
]

# Every column as nullable text: nothing is lost to a failed conversion.
SALES_ALL_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in SALES_COLUMN_NAMES])


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Names from the header line, types inferred in an extra pass over the text.

    Empty fields read as null; a column of numbers with one junk value stays text.
    """
    return spark.read.options(header="true", inferSchema="true").csv(path)


def read_csv_declared(spark: SparkSession, path: str, schema: str | T.StructType = SALES_EXPORT_DDL) -> DataFrame:
    """Apply a declared schema by position, skipping the header line without checking its names.

    Unquoted empty fields read as null, quoted empty fields as empty text, outer white space is
    kept, and a value that does not convert to its declared type becomes null.
    """
    return (
        spark.read.schema(schema)
        .options(**CSV_READ_OPTIONS)
        .option("enforceSchema", "true")
        .csv(path)
    )
