"""The delivery drivers feed: parse and quarantine, current record per driver, drivers per outlet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.numbers import nan_to_null
from tillroll.operators.dedup import latest_per_key
from tillroll.session import run_folder
from tillroll.sinks.files import write_files
from tillroll.sources.json_feed import json_object, parse_driver_lines
from tillroll.sources.json_schema import field_kinds
from tillroll.sources.tables import read_table


def drivers_json_ingest(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Parse the JSON Lines feed into typed driver rows; malformed and empty lines to a quarantine.

    Writes ``target/parsed`` (Parquet) and ``target/quarantine`` (file, line number, text,
    reason) and returns the parsed table read back.
    """
    parsed, rejected = parse_driver_lines(read_table(spark, base_dir, "driver_feed"))
    target = target or run_folder(spark, "drivers_json_ingest")
    write_files(parsed, f"{target}/parsed", "parquet", "errorifexists")
    write_files(rejected, f"{target}/quarantine", "parquet", "errorifexists")
    return spark.read.parquet(f"{target}/parsed")


def parsed_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Well-formed driver lines that name a driver."""
    parsed, _ = parse_driver_lines(read_table(spark, base_dir, "driver_feed"))
    return parsed.filter(F.col("driver_id").isNotNull())


def driver_feed_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every field that the feed's lines hold, with its JSON types, their number of lines and first line.

    Lines of the same shape are counted together in one pass, so only the few distinct shapes are
    taken apart into fields.
    """
    shape = F.schema_of_variant(json_object(F.col("line"))).alias("shape")
    shapes = read_table(spark, base_dir, "driver_feed").select("line_no", shape).where("shape IS NOT NULL")
    shapes = shapes.groupBy("shape").agg(F.count(F.lit(1)).alias("n"), F.min("line_no").alias("first"))
    kinds = F.udf(field_kinds, "array<struct<field_path: string, value_type: string>>", useArrow=False)
    fields = shapes.select(F.explode(kinds("shape")).alias("field"), "n", "first").select("field.*", "n", "first")
    return fields.groupBy("field_path", "value_type").agg(F.sum("n").alias("n_lines"), F.min("first").alias("first_line_no"))


def drivers_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """One record per driver, from its line with the greatest line number, and its line count."""
    df = parsed_drivers(spark, base_dir).select("driver_id", "line_no", "forename", "surname", "outlet_id", "rating")
    return latest_per_key(df, ["driver_id"], ["line_no"], {"n_lines": F.count(F.lit(1))})


def drivers_per_outlet(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct drivers per outlet named in the feed, and whether the outlet master knows it."""
    parsed, _ = parse_driver_lines(read_table(spark, base_dir, "driver_feed"))
    counts = parsed.filter(F.col("outlet_id").isNotNull()).groupBy("outlet_id").agg(
        F.count_distinct("driver_id").alias("n_drivers")
    )
    known = read_table(spark, base_dir, "outlets").select(F.col("outlet_identifier").alias("outlet_id")).distinct()
    known = known.withColumn("known_outlet", F.lit(True))
    return counts.join(known, "outlet_id", "left").select(
        "outlet_id", "n_drivers", F.coalesce(F.col("known_outlet"), F.lit(False)).alias("known_outlet")
    )


def driver_rating_by_outlet(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and spread of current driver ratings per outlet; drivers without a rating are counted apart."""
    rating = nan_to_null("rating")
    return drivers_current(spark, base_dir).groupBy("outlet_id").agg(
        F.count(rating).alias("n_rated"),
        F.count_if(rating.isNull()).alias("n_unrated"),
        F.avg(rating).alias("mean_rating"),
        F.stddev_samp(rating).alias("stddev_rating"),
    )


# The parsed feed in DuckDB SQL: well-formed JSON objects only, fields as typed columns.
_PARSED_SQL = """SELECT line_no, file_name, CAST(json_extract(line, '$.driverId') AS BIGINT) AS driver_id,
  json_extract_string(line, '$.driverRef') AS driver_ref, CAST(json_extract(line, '$.number') AS BIGINT) AS number,
  json_extract_string(line, '$.code') AS code, json_extract_string(line, '$.name.forename') AS forename,
  json_extract_string(line, '$.name.surname') AS surname,
  CASE WHEN regexp_full_match(json_extract_string(line, '$.dob'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN TRY_CAST(json_extract_string(line, '$.dob') AS DATE) END AS dob,
  json_extract_string(line, '$.nationality') AS nationality, json_extract_string(line, '$.outlet_id') AS outlet_id,
  TRY_CAST(json_extract_string(line, '$.rating') AS DOUBLE) AS rating
FROM driver_feed WHERE trim(line) <> '' AND json_valid(line) AND json_type(line) = 'OBJECT'"""

DRIVERS_JSON_INGEST_SQL = _PARSED_SQL

DRIVERS_CURRENT_SQL = f"""WITH p AS ({_PARSED_SQL}), n AS (SELECT driver_id, count(*) AS n_lines FROM p
  WHERE driver_id IS NOT NULL GROUP BY 1)
SELECT p.driver_id, p.line_no, p.forename, p.surname, p.outlet_id, p.rating, n.n_lines
FROM p JOIN n USING (driver_id)
WHERE p.line_no = (SELECT max(line_no) FROM p q WHERE q.driver_id = p.driver_id)"""

DRIVERS_PER_OUTLET_SQL = f"""WITH p AS ({_PARSED_SQL})
SELECT outlet_id, count(DISTINCT driver_id) AS n_drivers,
  outlet_id IN (SELECT outlet_identifier FROM outlets) AS known_outlet
FROM p WHERE outlet_id IS NOT NULL GROUP BY outlet_id"""

DRIVER_RATING_BY_OUTLET_SQL = f"""SELECT outlet_id, count(rating) AS n_rated, count(*) - count(rating) AS n_unrated,
  avg(rating) AS mean_rating, stddev_samp(rating) AS stddev_rating FROM ({DRIVERS_CURRENT_SQL}) GROUP BY 1"""
