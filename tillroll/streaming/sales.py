"""Streaming jobs over sales export files landing in a folder.

Each job reads the folder with a declared schema, keeps its progress in a checkpoint folder and
writes each micro-batch exactly once, so it can be stopped at any point and started again.
Runs use the available-now trigger: process what has landed, in as many batches as the rate
limit asks for, then stop.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.dates import whole_days_between
from tillroll.operators.cleaning import type_sales
from tillroll.operators.dedup import distinct_rows
from tillroll.sources.tables import SALES_COLUMNS, SALES_RAW_SCHEMA


def sales_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder (subfolders included) as a stream of raw sales rows.

    A micro-batch takes all files that have landed, or ``max_files_per_trigger`` of them at most.
    """
    reader = spark.readStream.schema(SALES_RAW_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing).select(*SALES_COLUMNS)


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def ingest_typed(spark: SparkSession, landing: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Append the typed rows of every landed file to the Parquet folder ``sink``.

    The file sink records each committed batch in its own log, and readers of ``sink`` see only
    committed files, so a restart neither loses nor repeats a row.
    """
    stream = type_sales(sales_stream(spark, landing, max_files_per_trigger))
    _run(stream.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint))


def route_late(
    spark: SparkSession,
    landing: str,
    main_sink: str,
    late_sink: str,
    checkpoint: str,
    late_after_days: int = 30,
    max_files_per_trigger: int | None = None,
) -> None:
    """Send rows that arrived more than ``late_after_days`` after their week to ``late_sink``.

    Late rows carry ``delay_days``, whole days from the week's start to arrival, rounded down;
    the others go to ``main_sink``. Each micro-batch writes into a folder named by its batch id
    with overwrite, so a batch replayed after a crash replaces its first attempt.
    """
    stream = sales_stream(spark, landing, max_files_per_trigger)
    delay = whole_days_between("recorded_at", "loaded_at")
    late_cond = F.col("loaded_at") > F.timestamp_add("DAY", F.lit(late_after_days), F.col("recorded_at"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.filter(~late_cond).write.mode("overwrite").parquet(f"{main_sink}/batch={batch_id}")
        batch.filter(late_cond).withColumn("delay_days", delay).write.mode("overwrite").parquet(
            f"{late_sink}/batch={batch_id}"
        )
        batch.unpersist()

    _run(stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint))


def drop_resent(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Write each distinct raw row once, however many times and however late it is resent.

    The sink itself is the memory of seen rows. Resent copies are identical, arrival time included,
    so a micro-batch is compared only with the stored arrival days that it touches; files may land
    in any order. Each micro-batch writes its new rows into a folder named by its batch id with
    overwrite and leaves that folder out of the comparison, so a replayed batch gives the same rows.
    """
    stream = sales_stream(spark, landing, max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new = distinct_rows(batch).withColumn("arrival_day", F.to_date("loaded_at"))
        new.persist()
        days = [r[0] for r in new.select("arrival_day").distinct().collect()]
        seen = _seen_rows(spark, sink)
        if seen is not None:
            stored = seen.where((F.col("batch") != batch_id) & F.col("arrival_day").isin(days))
            same = [new[c].eqNullSafe(stored[c]) for c in SALES_COLUMNS]
            rows = new.join(stored, same, "left_anti")
        else:
            rows = new
        rows.repartition("arrival_day").write.mode("overwrite").partitionBy("arrival_day").parquet(f"{sink}/batch={batch_id}")
        new.unpersist()

    _run(stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint))


def _seen_rows(spark: SparkSession, sink: str) -> DataFrame | None:
    """What ``drop_resent`` has stored so far; None before its first batch."""
    folders = T.StructType([T.StructField("batch", T.LongType()), T.StructField("arrival_day", T.DateType())])
    try:
        return spark.read.schema(T.StructType(SALES_RAW_SCHEMA.fields + folders.fields)).parquet(sink)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def read_unique(spark: SparkSession, sink: str) -> DataFrame:
    """The distinct rows that ``drop_resent`` has written."""
    return spark.read.schema(SALES_RAW_SCHEMA).parquet(sink).select(*SALES_COLUMNS)


def type_week_totals(
    spark: SparkSession, landing: str, result: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Keep row count and sales total per item type and sales week, late rows included.

    The running totals live in the checkpoint's state store; no watermark is set, so no row is
    ever too late to count. Each batch writes the complete, small table of totals into a
    folder of its own under ``result``, so readers (``read_totals``) always find a whole table.
    """
    stream = sales_stream(spark, landing, max_files_per_trigger)
    totals = stream.groupBy("item_type", "recorded_at").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("item_outlet_sales").alias("total_sales")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{result}/batch={batch_id}")

    _run(totals.writeStream.outputMode("complete").foreachBatch(write_batch).option("checkpointLocation", checkpoint))


def read_totals(spark: SparkSession, result: str) -> DataFrame:
    """The latest totals that ``type_week_totals`` has written."""
    totals = spark.read.parquet(result)
    return totals.where(F.col("batch") == totals.agg(F.max("batch")).first()[0]).drop("batch")
