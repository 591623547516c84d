"""File writes: save modes, safe overwrite, round-trip-safe CSV and managed catalog tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.sinks.versions import refuse_own_source

# CSV options under which writing then reading with the same schema returns the same rows: a
# header line, null as an unquoted empty field, empty text as a quoted empty field, no trimming,
# and times with all six fraction digits.
CSV_ROUNDTRIP_OPTIONS = {
    "header": "true",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}
# Reading: an unquoted empty field turns into the null marker and so into null, a quoted empty
# field into empty text. One record per line, so large files split across tasks.
CSV_NULL_MARKER = "\u0000"
CSV_READ_OPTIONS = {
    **CSV_ROUNDTRIP_OPTIONS,
    "nullValue": CSV_NULL_MARKER,
    "emptyValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "mode": "PERMISSIVE",
}
# Most rows of one CSV file. A file is read whole by one task, so this bounds what the task reads.
CSV_ROWS_PER_FILE = 200_000


def write_files(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists", options=None, via_option=False) -> None:
    """Write ``df`` as ``fmt`` files at ``path`` with a Spark save mode.

    Modes: 'errorifexists' (raise if the path exists), 'append' (add part files), 'overwrite'
    (replace the folder's content, refused when ``df`` reads from it), 'ignore' (do nothing if
    the path exists). With ``via_option`` the folder is passed as the 'path' option instead of
    an argument, which Spark treats the same way.
    """
    if mode == "overwrite":
        refuse_own_source(df, path)
    writer = df.write.format(fmt).mode(mode).options(**(options or {}))
    if via_option:
        writer.option("path", path).save()
    else:
        writer.save(path)


def csv_ready(df: DataFrame) -> DataFrame:
    """Arrays and structs turned into JSON text, since CSV holds only flat values."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_csv_roundtrip(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write CSV with a header that ``read_csv_roundtrip`` turns back into the same rows.

    A task starts a new file, with a header of its own, after every 200,000 rows.
    """
    write_files(csv_ready(df), path, "csv", mode, {**CSV_ROUNDTRIP_OPTIONS, "maxRecordsPerFile": CSV_ROWS_PER_FILE})


def read_csv_roundtrip(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by ``write_csv_roundtrip`` with its declared schema.

    Quoted values may hold line breaks, so each file is read whole by one task; the writer
    keeps the files small, so the read stays parallel however large the table is.
    """
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).option("multiLine", "true").csv(path)


def ensure_database(spark: SparkSession, name: str, location_root: str) -> None:
    """Create the database ``name`` unless the catalog has it.

    Its folder under ``location_root`` has a name of its own, so a catalog that forgets its
    databases at the end of a session never meets the files of an earlier one.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location_root}/{name}-{uuid.uuid4().hex}.db'")
