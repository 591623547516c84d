"""The delivery drivers feed: JSON Lines text read into typed columns.

A line is parsed as a whole first, whatever the types of its fields, and each field is then taken
with the type it should have. A field of another type is null; it never costs the rest of its line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import ISO_DATE_PATTERN
from tillroll.sources.json_schema import infer_schema, quoted_ddl

DRIVER_COLUMNS = [
    "line_no",
    "file_name",
    "driver_id",
    "driver_ref",
    "number",
    "code",
    "forename",
    "surname",
    "dob",
    "nationality",
    "outlet_id",
    "rating",
]


def json_object(text: Column) -> Column:
    """``text`` as a variant if it is one well-formed JSON object and nothing else, or else null.

    The parser stops behind the first value, so the text is also parsed inside an array and inside
    an object: what follows a value can close one of the two at most.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"line":'), text, F.lit("}")))
    whole = F.try_variant_get(listed, "$[0]", "map<string,variant>").isNotNull() & named.isNotNull()
    return F.when(whole, F.try_parse_json(text))


def _driver_fields(record: Column) -> list[Column]:
    """The typed columns of a driver record, the nested name flattened."""

    def field(path: str, kind: str = "string") -> Column:
        return F.try_variant_get(record, f"$.{path}", kind)

    def whole(path: str) -> Column:
        return F.when(field(path, "double") == field(path, "bigint"), field(path, "bigint"))

    dob = field("dob")
    return [
        whole("driverId").alias("driver_id"),
        field("driverRef").alias("driver_ref"),
        whole("number").alias("number"),
        field("code").alias("code"),
        field("name.forename").alias("forename"),
        field("name.surname").alias("surname"),
        F.when(dob.rlike(ISO_DATE_PATTERN), F.try_to_date(dob, "yyyy-MM-dd")).alias("dob"),
        field("nationality").alias("nationality"),
        field("outlet_id").alias("outlet_id"),
        field("rating").try_cast("double").alias("rating"),
    ]


def parse_driver_lines(feed: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Split the feed into (parsed, rejected) rows.

    Parsed rows are well-formed JSON objects flattened into typed columns; unknown fields are
    ignored and a missing field gives null. Rejected rows are the empty and malformed lines with
    their file, line number and reason. Parsing is a per-row expression, so it runs in the scan's
    tasks with no shuffle.
    """
    text = F.col(line_col)
    tagged = feed.withColumn("_record", json_object(text))
    blank = text.isNull() | (F.trim(text) == "")
    reason = F.when(blank, F.lit("empty")).otherwise(F.lit("malformed")).alias("reason")
    rejected = tagged.filter(F.col("_record").isNull()).select("line_no", "file_name", text.alias("line"), reason)
    parsed = tagged.filter(F.col("_record").isNotNull()).select("line_no", "file_name", *_driver_fields(F.col("_record")))
    return parsed, rejected


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Typed driver records of JSON Lines files (one object per line); other lines are left out."""
    records = spark.read.text(path).select(json_object(F.col("value")).alias("_record"))
    return records.where("_record IS NOT NULL").select(*_driver_fields(F.col("_record")))


def read_json_inferred(spark: SparkSession, path: str, corrupt_column: str = "_corrupt_record") -> DataFrame:
    """JSON Lines files with every field that any line holds, nested objects as structs.

    Types are merged over all lines in one pass, so a field that a single line holds gets its column; a
    field whose types don't agree is text. A line that isn't one well-formed object stays as it is in
    ``corrupt_column``, its other columns null. Blank lines are no rows. A line that repeats a name
    within an object counts as malformed, unless ``spark.sql.variant.allowDuplicateKeys`` is set.
    """
    lines = spark.read.text(path).where(F.trim("value") != "")
    records = lines.select("value", json_object(F.col("value")).alias("record"))
    schema = infer_schema(records, "record")
    corrupt = F.when(F.col("record").isNull(), F.col("value")).alias(corrupt_column)
    if not schema.fields:
        return records.select(corrupt)
    fields = F.try_variant_get("record", F.lit("$"), quoted_ddl(schema)).alias("record")
    return records.select(fields, corrupt).select("record.*", corrupt_column)
