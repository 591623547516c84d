"""Readers and writers: CSV round trips, save modes, the drivers feed, batch loads and merges."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.sinks.batches import append_batches, merge_batches, read_appended, read_merged
from tillroll.sinks.files import read_csv_roundtrip, write_csv_roundtrip, write_files
from tillroll.sources.csv_text import SALES_ALL_TEXT_SCHEMA, read_csv_declared, read_csv_inferred
from tillroll.sources.describe import file_inventory, schema_report
from tillroll.sources.json_feed import parse_driver_lines, read_json_lines

SCHEMA = T.StructType(
    [
        T.StructField("s", T.StringType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("n", T.IntegerType()),
        T.StructField("t", T.TimestampNTZType()),
    ]
)
ODD_TEXT_ROWS = [
    ('has "quotes"', 1.5, 1, dt.datetime(2023, 1, 2, 0, 0, 0, 123456)),
    ("comma, inside", float("nan"), None, dt.datetime(2024, 2, 29, 23, 59, 59)),
    ("  outer spaces  ", None, -3, None),
    ("", 1e20, 0, dt.datetime(2023, 1, 2)),
    (None, -0.25, 7, dt.datetime(2023, 1, 2)),
    ("line\nbreak", 2.0, 2, dt.datetime(2023, 1, 2)),
]


def _multiset(rows):
    return Counter(tuple("nan" if isinstance(v, float) and v != v else v for v in r) for r in rows)


def test_csv_round_trip_keeps_rows(spark, scratch):
    df = spark.createDataFrame(ODD_TEXT_ROWS, SCHEMA)
    path = os.path.join(scratch, "out")
    write_csv_roundtrip(df, path)
    back = read_csv_roundtrip(spark, path, SCHEMA)
    assert _multiset(back.collect()) == _multiset(ODD_TEXT_ROWS)
    first_lines = [open(os.path.join(path, f)).readline() for f in os.listdir(path) if f.endswith(".csv")]
    assert all(line.startswith("s,x,n,t") for line in first_lines if line)


def test_csv_of_one_large_task_is_read_by_several(spark, scratch):
    path = os.path.join(scratch, "out")
    text = F.when(F.col("id") % 1000 == 0, F.lit("line\nbreak")).otherwise(F.lit(""))
    rows = spark.range(0, 450_000, 1, 1).withColumn("s", text)
    write_csv_roundtrip(rows, path)
    back = read_csv_roundtrip(spark, path, rows.schema)
    per_file = [r[0] for r in back.groupBy(F.input_file_name()).count().select("count").collect()]
    assert sum(per_file) == 450_000 and max(per_file) <= 200_000
    assert back.exceptAll(rows).isEmpty() and rows.exceptAll(back).isEmpty()


def test_declared_csv_read_by_position(spark, scratch):
    path = os.path.join(scratch, "in.csv")
    with open(path, "w") as f:
        # header names differ from the schema on purpose; values include junk and blanks
        f.write('A,B,C\n"x",,12\n,"",abc\n" y ",3.5,\n')
    schema = "s STRING, t STRING, n INT"
    got = [tuple(r) for r in read_csv_declared(spark, path, schema).collect()]
    assert got == [("x", None, 12), (None, "", None), (" y ", "3.5", None)]
    inferred = read_csv_inferred(spark, path)
    assert inferred.columns == ["A", "B", "C"]


def test_write_modes(spark, scratch):
    a = spark.createDataFrame([(1,)], "v int")
    b = spark.createDataFrame([(2,)], "v int")
    path = os.path.join(scratch, "folder")
    write_files(a, path, "parquet", "errorifexists")
    with pytest.raises(AnalysisException):
        write_files(b, path, "parquet", "errorifexists")
    write_files(b, path, "parquet", "ignore")
    assert [r[0] for r in spark.read.parquet(path).collect()] == [1]
    write_files(b, path, "parquet", "append")
    write_files(b, path, "parquet", "append", via_option=True)
    assert sorted(r[0] for r in spark.read.parquet(path).collect()) == [1, 2, 2]
    with pytest.raises(ValueError):
        write_files(spark.read.parquet(path), path, "parquet", "overwrite")
    write_files(b, path, "parquet", "overwrite")
    assert [r[0] for r in spark.read.parquet(path).collect()] == [2]


def test_describe(spark, scratch):
    df = spark.createDataFrame(ODD_TEXT_ROWS, SCHEMA)
    rep = {r["column_name"]: (r["position"], r["data_type"], r["null_count"]) for r in schema_report(df).collect()}
    assert rep == {"s": (1, "string", 1), "x": (2, "double", 1), "n": (3, "int", 1), "t": (4, "timestamp_ntz", 1)}
    path = os.path.join(scratch, "inv")
    write_files(df, os.path.join(path, "a"), "parquet")
    write_files(df, os.path.join(path, "b", "c"), "parquet")
    inv = file_inventory(spark, path).collect()
    assert inv and all(r["size_bytes"] > 0 for r in inv)
    assert {os.path.basename(os.path.dirname(r["path"])) for r in inv} == {"a", "c"}


# Made-up feed lines for the test: well-formed, malformed, empty and odd records.
FEED = [
    (1, "f1", '{"driverId": 7, "driverRef": "ab", "number": 3, "code": "ABC", "name": {"forename": "Åsa", "surname": "Lind"}, "dob": "1990-02-28", "nationality": "X", "outlet_id": "OUT000001", "rating": 4.5}'),
    (2, "f1", '{"driverId": 7, "driverRef": "ab", "code": "ABC", "name": {"forename": "Åsa", "surname": "Lind"}, "dob": "28/02/1990", "outlet_id": "OUT000002", "rating": "n/a", "team": {"id": 1}}'),
    (3, "f1", '{"driverId": 8, "driverRef": "cd", "number": null'),
    (4, "f2", ""),
    (5, "f2", "   "),
    (6, "f2", '{"driverRef": "nobody"}'),
]


def test_driver_feed(spark):
    feed = spark.createDataFrame(FEED, "line_no bigint, file_name string, line string")
    parsed, rejected = parse_driver_lines(feed)
    got = {r["line_no"]: r for r in parsed.collect()}
    assert set(got) == {1, 2, 6}
    assert got[1]["forename"] == "Åsa" and got[1]["dob"] == dt.date(1990, 2, 28) and got[1]["rating"] == 4.5
    assert got[2]["number"] is None and got[2]["dob"] is None and got[2]["rating"] is None
    assert got[6]["driver_id"] is None
    assert {(r["line_no"], r["reason"]) for r in rejected.collect()} == {(3, "malformed"), (4, "empty"), (5, "empty")}


def test_fields_of_other_types_keep_their_line(spark, scratch):
    # Made-up lines: odd field types, then text that is more or less than one object.
    good = ['{"driverId":2,"number":"n/a"}', '{"driverId":3,"number":7.5}', '{"driverId":4,"name":"Jo"}', ' {"driverId":6,"number":7} ']
    bad = ['{"driverId":5} junk', '{"driverId":5}] x', '{"driverId":5}} x', '{"a":1},{"b":2}', "[1]", "7", "{", ""]
    feed = spark.createDataFrame([(k, "f", line) for k, line in enumerate(good + bad)], "line_no long, file_name string, line string")
    parsed, rejected = parse_driver_lines(feed)
    assert [(r["driver_id"], r["number"], r["forename"]) for r in parsed.orderBy("line_no").collect()] == [(2, None, None), (3, None, None), (4, None, None), (6, 7, None)]
    assert rejected.count() == len(bad)
    feed.select("line").write.text(os.path.join(scratch, "lines"))
    records = read_json_lines(spark, os.path.join(scratch, "lines"))
    assert records.count() == len(records.select("driver_id").collect()) == len(records.collect()) == len(good)


def _batches_df(spark):
    d = dt.date
    rows = [("k1", d(2023, 1, 1), 1.0), ("k2", d(2023, 1, 1), 2.0), ("k1", d(2023, 1, 2), 3.0), ("k1", d(2023, 1, 2), 3.0), ("k3", d(2023, 1, 3), None)]
    return spark.createDataFrame(rows, "k string, day date, v double")


def test_append_batches_restart(spark, scratch):
    df = _batches_df(spark)
    target = os.path.join(scratch, "appended")
    first = append_batches(df.filter(F.col("day") < dt.date(2023, 1, 2)), "day", target)
    assert first == [dt.date(2023, 1, 1)]
    rest = append_batches(df, "day", target, batches_per_job=1)
    assert rest == [dt.date(2023, 1, 2), dt.date(2023, 1, 3)]
    assert append_batches(df, "day", target) == []
    back = read_appended(spark, target, df.schema)
    assert _multiset(back.collect()) == _multiset(df.collect())


def test_merge_batches_is_idempotent(spark, scratch):
    t = dt.datetime
    rows = [
        ("k1", t(2023, 1, 1, 5), 1.0, dt.date(2023, 1, 1)),
        ("k1", t(2023, 1, 2, 5), 9.0, dt.date(2023, 1, 2)),
        ("k2", t(2023, 1, 1, 6), None, dt.date(2023, 1, 1)),
        ("k2", t(2023, 1, 1, 6), 4.0, dt.date(2023, 1, 1)),
        ("k3", t(2023, 1, 3, 1), 2.0, dt.date(2023, 1, 3)),
    ]
    df = spark.createDataFrame(rows, "k string, loaded timestamp_ntz, v double, day date")
    target = os.path.join(scratch, "merged")

    def merge(rows, **kw):
        return merge_batches(rows, ["k", "week"], ["loaded", "v"], "day", target, part=F.col("week"), **kw)

    df = df.withColumn("week", F.when(F.col("k") == "k3", F.lit("2023-01-02 00:00:00")).otherwise(F.lit("w:1")))
    assert len(merge(df.filter(F.col("day") == dt.date(2023, 1, 1)))) == 1
    assert len(merge(df, batches_per_job=1)) == 2
    assert merge(df) == []
    got = {r["k"]: r["v"] for r in read_merged(spark, target, df.drop("day").schema, ["k", "week"], ["loaded", "v"]).collect()}
    assert got == {"k1": 9.0, "k2": 4.0, "k3": 2.0}


def test_all_text_schema_names():
    assert SALES_ALL_TEXT_SCHEMA.fieldNames()[0] == "item_identifier"
