"""JSON Lines without a declared schema: Spark's own JSON reader and Python's parser give the expected rows."""

import json
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.plans.drivers import driver_feed_fields
from tillroll.sources.json_feed import read_json_inferred
from tillroll.sources.json_schema import infer_schema, parse_schema
from tillroll.sources.tables import read_table

# Made-up lines: nested and rare fields, mixed types, names that look like types, and broken lines.
LINES = [
    '{"id": 1, "name": {"first": "Ada", "last": null}, "score": 4}',
    '{"id": 2, "name": {"first": "Bo", "middle": "x"}, "score": 4.5, "tags": ["a", "b"]}',
    '{"id": 3, "rating": "n/a", "OBJECT<": {"a b": true}, "we`ird": null, "empty": {}}',
    '{"id": 4, "rating": 3, "rare": {"deep": {"er": [1, 2]}}}',
    '{"id": 5, "name": {"fir',
    '[{"id": 6}]',
    '{"id": 7} {"id": 8}',
    "not json",
    "",
    "   ",
]


@pytest.fixture()
def folder(scratch) -> str:
    Path(scratch, "part-0.json").write_text("\n".join(LINES[:4]) + "\n")
    Path(scratch, "part-1.json").write_text("\n".join(LINES[4:]) + "\n")
    return scratch


def test_every_field_gets_a_column_and_bad_lines_stay(spark, folder):
    df = read_json_inferred(spark, folder)
    kinds = {f.name: f.dataType for f in df.schema}
    assert set(kinds) == {"id", "name", "score", "tags", "rating", "OBJECT<", "we`ird", "empty", "rare", "_corrupt_record"}
    assert kinds["id"] == T.LongType() and kinds["score"] == T.DoubleType() and kinds["rating"] == T.StringType()
    assert {f.name for f in kinds["name"]} == {"first", "last", "middle"}
    rows = {r["id"]: r.asDict(recursive=True) for r in df.where("id IS NOT NULL").collect()}
    assert set(rows) == {1, 2, 3, 4}
    assert rows[2]["name"] == {"first": "Bo", "last": None, "middle": "x"} and rows[2]["tags"] == ["a", "b"]
    assert rows[3]["OBJECT<"] == {"a b": True} and rows[4]["rating"] == "3" and rows[4]["rare"] == {"deep": {"er": [1, 2]}}
    corrupt = [r["_corrupt_record"] for r in df.where("_corrupt_record IS NOT NULL").collect()]
    assert sorted(corrupt) == sorted(LINES[4:8])


def test_agrees_with_the_built_in_reader_on_the_feed(spark, data_dir, scratch):
    path = f"{scratch}/feed"
    read_table(spark, f"{data_dir}/sf0.001", "driver_feed").select("line").write.text(path)
    ours, native = read_json_inferred(spark, path), spark.read.json(path).cache()
    assert set(ours.columns) == set(native.columns)
    assert {f.name: f.dataType for f in ours.schema}["name"] == native.schema["name"].dataType
    columns = [F.to_json(F.struct("code", "dob", "driverId", "driverRef", "name", "nationality", "number", "outlet_id", "team")), "_corrupt_record"]
    assert sorted(map(str, ours.select(columns).collect())) == sorted(map(str, native.select(columns).collect()))


@pytest.mark.parametrize("lines", [[], ["broken {"], ["{}"]])
def test_files_without_fields(spark, scratch, lines):
    Path(scratch, "part.json").write_text("\n".join(lines))
    df = read_json_inferred(spark, scratch)
    assert df.columns == ["_corrupt_record"] and df.count() == len(lines)


def test_schema_text_is_read_back():
    assert parse_schema("OBJECT<``: BIGINT, `a``b`: ARRAY<OBJECT<x: DECIMAL(3,1)>>, `>`: VOID>") == T.StructType(
        [T.StructField("", T.LongType()), T.StructField("a`b", T.ArrayType(T.StructType([T.StructField("x", T.DoubleType())]))), T.StructField(">", T.NullType())]
    )


def test_no_rows_have_no_schema(spark):
    assert infer_schema(spark.createDataFrame([], "v string").select(F.try_parse_json("v").alias("v")), "v") == T.StructType([])


def plain_fields(lines):
    def kind(value):
        names = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
        return names.get(type(value), "number")

    found = defaultdict(set)

    def walk(number, before, record):
        for name, value in record.items():
            found[before + name, kind(value)].add(number)
            if isinstance(value, dict):
                walk(number, f"{before}{name}.", value)

    for number, line in lines:
        try:
            record = json.loads(line or "")
        except ValueError:
            continue
        if isinstance(record, dict):
            walk(number, "", record)
    return {(*key, len(numbers), min(numbers)) for key, numbers in found.items()}


@pytest.mark.parametrize("table", ["made up", "sf0.001", "odd"])
def test_feed_fields_equal_a_walk_through_every_line(spark, data_dir, scratch, table):
    if table == "made up":
        rows = [(k, "f", line) for k, line in enumerate([*LINES, '{"name.first": "x", "name": {"first": "y"}}', '{"name": "only text"}', None])]
        spark.createDataFrame(rows, "line_no long, file_name string, line string").write.parquet(f"{scratch}/driver_feed.parquet")
        base = scratch
    else:
        base = f"{data_dir}/{table}"
    lines = [(r["line_no"], r["line"]) for r in read_table(spark, base, "driver_feed").collect()]
    assert {tuple(r) for r in driver_feed_fields(spark, base).collect()} == plain_fields(lines)
