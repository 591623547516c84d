"""Descriptive scans: a data folder's file list and a table's schema with null counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def file_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Every non-empty, non-hidden file under ``path`` (subfolders included): path, size, time.

    The listing is a distributed read of file metadata; file contents are not loaded.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select(
        F.col("path"), F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at")
    )


def schema_report(df: DataFrame) -> DataFrame:
    """One row per column: name, 1-based position, simple type name, nullability, null count.

    All null counts come from one aggregate over the table; NaN and empty text are not null.
    """
    fields = df.schema.fields
    counts = df.agg(*[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"c{i}") for i, f in enumerate(fields)])
    stack = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.lit(f.nullable).alias("nullable"),
                F.col(f"c{i}").alias("null_count"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.inline(stack))
