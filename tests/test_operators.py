"""Joins, deduplication, aggregates, pivots, as-of lookups and sorts on hand-made rows."""

import datetime as dt
import math
from collections import Counter

from pyspark.sql import functions as F

from tillroll.operators.aggregates import collect_per_key, pivot_table
from tillroll.operators import skew
from tillroll.operators.asof import attach_as_of, validity_intervals
from tillroll.operators.cleaning import drop_missing, fill_missing_text, sales_reject_reason, split_valid
from tillroll.operators.combine import stack_by_name, stack_by_position
from tillroll.operators.dedup import distinct_rows, latest_per_key, one_row_per_key
from tillroll.operators.joins import join_keep_keys
from tillroll.operators.ordering import sort_rows

STAFF = [("1", "d01"), ("2", "d02"), ("3", "d03"), ("4", "d03"), ("5", None), ("6", "d06"), ("6", "d06"), ("7", " d01"), ("8", "")]
DEPTS = [("d01", "Sales"), ("d02", "Stock"), ("d03", "Tills"), ("d04", "Empty")]


def _frames(spark):
    return (
        spark.createDataFrame(STAFF, "emp_id string, dept_id string"),
        spark.createDataFrame(DEPTS, "dept_id string, department string"),
    )


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_join_types(spark):
    staff, depts = _frames(spark)
    for broadcast in (True, False):
        inner = join_keep_keys(staff, depts, ["dept_id"], "inner", broadcast_right=broadcast)
        left = join_keep_keys(staff, depts, ["dept_id"], "left", broadcast_right=broadcast)
        right = join_keep_keys(staff, depts, ["dept_id"], "right", broadcast_right=broadcast)
        anti = join_keep_keys(staff, depts, ["dept_id"], "anti", broadcast_right=broadcast)
        assert inner.columns == ["emp_id", "dept_id", "dept_id_right", "department"]
        assert _rows(inner) == Counter(
            {("1", "d01", "d01", "Sales"): 1, ("2", "d02", "d02", "Stock"): 1, ("3", "d03", "d03", "Tills"): 1, ("4", "d03", "d03", "Tills"): 1}
        )
        assert left.count() == len(STAFF) == inner.count() + anti.count()
        assert _rows(right) == _rows(inner) + Counter({(None, None, "d04", "Empty"): 1})
        assert _rows(anti) == Counter({("5", None): 1, ("6", "d06"): 2, ("7", " d01"): 1, ("8", ""): 1})


def test_distinct_rows_nan_and_null(spark):
    df = spark.createDataFrame([(1.0, None), (float("nan"), "a"), (float("nan"), "a"), (None, None), (None, None)], "x double, s string")
    out = distinct_rows(df).collect()
    assert len(out) == 3


def test_distinct_rows_meet_before_they_are_kept_in_memory(spark):
    rows = spark.range(1000).selectExpr("id", "cast(id % 7 AS string) AS s")
    plan = distinct_rows(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("HashAggregate") < plan.index("Exchange"), plan


def test_distinct_rows_with_very_many_copies(spark):
    copies = spark.range(0, 300_000, 1, 4).selectExpr("if(id % 2 = 0, 0.0D, -0.0D) AS x", "cast(null AS string) AS s")
    others = spark.range(0, 2000, 1, 2).selectExpr("double(id % 1000 + 1) AS x", "'a' AS s")
    out = distinct_rows(copies.union(others).toDF("a.b", "a.b"))
    assert out.columns == ["a.b", "a.b"]
    # the copies shrink where they are: an aggregate of their own stands below a shuffle
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("HashAggregate") > plan.rindex("Exchange")
    assert Counter(tuple(r) for r in out.collect()) == Counter([(0.0, None), *((float(i), "a") for i in range(1, 1001))])


def test_one_row_per_key_keeps_whole_rows(spark):
    df = spark.createDataFrame([("t", 1, "x"), ("t", 2, "y"), (None, 3, "z"), (None, 4, None), ("u", 5, None)], "k string, a int, b string")
    out = {r["k"]: (r["a"], r["b"]) for r in one_row_per_key(df, ["k"]).collect()}
    src = {(k, a, b) for k, a, b in df.collect()}
    assert set(out) == {"t", None, "u"}
    assert all((k, *v) in src for k, v in out.items())


def test_latest_per_key(spark):
    t = dt.datetime
    df = spark.createDataFrame(
        [
            ("i", t(2023, 1, 9), 5.0, "a"),
            ("i", t(2023, 1, 10), None, "b"),
            ("i", t(2023, 1, 10), 3.0, "c"),
            ("j", t(2023, 1, 1), None, "d"),
            ("j", t(2023, 1, 1), None, "d"),
        ],
        "k string, loaded timestamp_ntz, sales double, tag string",
    )
    out = latest_per_key(df, ["k"], ["loaded", "sales"], {"n": F.count(F.lit(1))})
    got = {r["k"]: (r["sales"], r["tag"], r["n"]) for r in out.collect()}
    assert got == {"i": (3.0, "c", 3), "j": (None, "d", 2)}


def test_collect_per_key(spark):
    df = spark.createDataFrame([("u1", "b1"), ("u1", "b2"), ("u1", "b1"), ("u2", None), ("u3", "b4"), ("u3", None)], "user string, book string")
    got = {r["user"]: (r["books"], r["n"]) for r in collect_per_key(df, "user", "book", "books", "n").collect()}
    assert got == {"u1": (["b1", "b1", "b2"], 3), "u2": ([], 0), "u3": (["b4"], 1)}


def test_pivot_table(spark):
    df = spark.createDataFrame(
        [("t", "Small", 1.0), ("t", "Small", 3.0), ("t", None, 5.0), ("t", "Other", 9.0), ("u", "High", None), (None, "High", 2.0)],
        "t string, size string, p double",
    )
    cols = {"small": "Small", "high": "High", "unknown": None}
    got = {r["t"]: (r["small"], r["high"], r["unknown"]) for r in pivot_table(df, ["t"], "size", cols, F.col("p"), F.avg).collect()}
    assert got == {"t": (2.0, None, 5.0), "u": (None, None, None), None: (None, 2.0, None)}


def test_as_of(spark, monkeypatch):
    t = dt.datetime
    versions = spark.createDataFrame(
        [("o1", t(2020, 1, 1), "Small"), ("o1", t(2023, 6, 1), "High"), ("o1", t(2023, 6, 1), "High"), ("o2", t(2024, 1, 1), "Medium")],
        "o string, updated timestamp_ntz, size string",
    )
    facts = spark.createDataFrame(
        [("o1", t(2023, 5, 29)), ("o1", t(2023, 6, 1)), ("o2", t(2023, 12, 25)), ("o3", t(2023, 1, 2)), ("o2", t(2024, 1, 1))],
        "o string, week timestamp_ntz",
    )
    iv = validity_intervals(versions, "o", "updated")
    assert iv.count() == 3
    want = Counter(
        {("o1", t(2023, 5, 29), "Small"): 1, ("o1", t(2023, 6, 1), "High"): 1, ("o2", t(2023, 12, 25), None): 1, ("o3", t(2023, 1, 2), None): 1, ("o2", t(2024, 1, 1), "Medium"): 1}
    )
    got = Counter((r["o"], r["week"], r["size"]) for r in attach_as_of(facts, iv, "o", "week", ["size"]).collect())
    assert got == want
    # intervals too large for every task: the hot outlet o1 is spread
    monkeypatch.setattr(skew, "sent_to_tasks", lambda df: False)
    salted = attach_as_of(facts, iv, "o", "week", ["size"], hot=skew.hot_keys(facts, ["o"], 1))
    assert Counter((r["o"], r["week"], r["size"]) for r in salted.collect()) == want


def test_missing_values(spark):
    df = spark.createDataFrame([("a", None, 1.0), (None, None, None), ("", "x", float("nan")), (None, "y", 2.0)], "s string, t string, x double")
    assert drop_missing(df, "any").count() == 0
    assert drop_missing(df, "all").count() == 3
    assert drop_missing(df, "any", ["s"]).count() == 2
    filled = fill_missing_text(df, "NotAvailable").collect()
    assert [r["s"] for r in filled] == ["a", "NotAvailable", "", "NotAvailable"]
    assert filled[1]["x"] is None and math.isnan(filled[2]["x"])


def test_reject_reasons_partition_the_input(spark):
    rows = [
        ("10.5", "0.1", 100.0, 5.0),
        ("10.5", "0.1", None, 5.0),
        ("10.5", "0.1", float("nan"), 5.0),
        ("12,85", "0.1", 1.0, 5.0),
        (None, "abc", 1.0, 5.0),
        (" 9 ", None, 1.0, None),
        ("", "0", 1.0, 1.0),
    ]
    df = spark.createDataFrame(rows, "item_weight string, item_visibility string, item_mrp double, item_outlet_sales double")
    ok, bad = split_valid(df, sales_reject_reason())
    assert ok.count() == 1
    assert [r["reject_reason"] for r in bad.collect()] == ["bad_price", "bad_price", "bad_weight", "bad_visibility", "no_sales", "bad_weight"]


def test_unions(spark):
    a = spark.createDataFrame([("1", "x")], "id string, name string")
    b = spark.createDataFrame([("y", "2")], "name string, id string")
    assert [tuple(r) for r in stack_by_position(a, b).collect()] == [("1", "x"), ("y", "2")]
    assert [tuple(r) for r in stack_by_name(a, b.toDF("NAME", "Id")).collect()] == [("1", "x"), ("2", "y")]
    tagged = stack_by_name(a, b, "src", ("a", "b"))
    assert tagged.columns == ["id", "name", "src"]


def test_sort_rows_with_spread(spark):
    df = spark.createDataFrame([(float(i % 3) if i % 4 else None, i) for i in range(50)], "w double, id int")
    out = sort_rows(df, [F.col("w").desc_nulls_last()], spread=["id"]).collect()
    ws = [r["w"] for r in out]
    non_null = [w for w in ws if w is not None]
    assert non_null == sorted(non_null, reverse=True)
    assert ws[len(non_null):] == [None] * (len(ws) - len(non_null))
    assert out[0].asDict().keys() == {"w"}
