"""Whole-table windows: the segmented plan equals Spark's single-task window on hand-made rows."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators import skew
from tillroll.operators import windows as W

ROWS = (
    [("a", 1, 2.0), ("a", 2, None), ("b", 3, 1.5), (None, 4, 7.0), (None, 5, None), ("c", 6, -3.0), ("b", 7, 2.5)]
    # one dominant key: a third of the rows or more
    + [("hot", 100 + i, float(i % 5) if i % 7 else None) for i in range(60)]
    + [("z", 500, None), ("Z", 501, 1.0), (" a", 502, 4.0), ("é", 503, 2.0)]
)


@pytest.fixture(scope="module")
def df(spark):
    return spark.createDataFrame(ROWS, "k string, id int, v double")


def _by_id(df, col):
    return {r["id"]: r[col] for r in df.collect()}


@pytest.mark.parametrize("rows_per_segment", [None, 5])
def test_rank_dense_rank_range_sum(spark, df, rows_per_segment):
    asc = F.col("k").asc_nulls_first()
    native = df.select(
        "id",
        F.rank().over(Window.orderBy(asc)).alias("r"),
        F.dense_rank().over(Window.orderBy(F.col("k").desc_nulls_last())).alias("d"),
        F.sum("v").over(Window.orderBy(asc)).alias("s"),
    )
    want_r, want_d, want_s = _by_id(native, "r"), _by_id(native, "d"), _by_id(native, "s")
    got_r = _by_id(W.global_rank(df, "k", "r", rows_per_segment=rows_per_segment, range_partitions=3), "r")
    key = W.OrderKey("k", descending=True, nulls_first=False)
    got_d = _by_id(W.global_dense_rank(df, key, "d", rows_per_segment=rows_per_segment, range_partitions=3), "d")
    got_s = _by_id(W.global_running_sum_range(df, "k", "v", "s", rows_per_segment=rows_per_segment, range_partitions=3), "s")
    assert got_r == want_r
    assert got_d == want_d
    assert got_s.keys() == want_s.keys()
    for i in want_s:
        assert (got_s[i] is None) == (want_s[i] is None)
        if want_s[i] is not None:
            assert got_s[i] == pytest.approx(want_s[i])


def test_row_number_is_a_permutation_in_key_order(spark, df):
    out = W.global_row_number(df, "k", "n", tiebreak=["id"], range_partitions=3).collect()
    assert sorted(r["n"] for r in out) == list(range(1, len(ROWS) + 1))
    ordered = sorted(out, key=lambda r: r["n"])
    keys = [r["k"] for r in ordered]
    assert keys == sorted(keys, key=lambda k: (k is not None, (k or "").encode()))


def test_row_number_without_split_follows_the_tiebreak(spark, df):
    out = W.global_row_number(df, "k", "n", tiebreak=["id"], range_partitions=3)
    native = df.select("id", F.row_number().over(Window.orderBy(F.col("k").asc_nulls_first(), "id")).alias("n"))
    assert _by_id(out, "n") == _by_id(native, "n")


def test_running_sum_rows(spark, df):
    out = W.global_running_sum_rows(df, "k", "v", "s", tiebreak=["id"], range_partitions=3)
    numbered = W.global_row_number(df, "k", "n", tiebreak=["id"], range_partitions=3)
    s, n = _by_id(out, "s"), _by_id(numbered, "n")
    values = {r["id"]: r["v"] for r in df.collect()}
    running, seen = 0.0, False
    for i in sorted(n, key=n.get):
        if values[i] is not None:
            running += values[i]
            seen = True
        assert (s[i] is None) == (not seen)
        if seen:
            assert s[i] == pytest.approx(running)


def test_grand_total(spark, df):
    got = {r["t"] for r in W.with_grand_total(df, "v", "t").collect()}
    assert len(got) == 1
    assert got.pop() == pytest.approx(sum(v for _, _, v in ROWS if v is not None))


def test_empty_input(spark):
    empty = spark.createDataFrame([], "k string, v double")
    assert W.global_rank(empty, "k", "r").count() == 0
    assert W.global_running_sum_rows(empty, "k", "v", "s").count() == 0


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_are_shuffled_once_and_a_frequent_key_spreads(spark, df):
    numbered = W.global_row_number(df, "k", "n", tiebreak=["id"], range_partitions=4)
    # What is left after the one written shuffle: a join with one line per range, sent to every task.
    assert "SortMergeJoin" not in plan_of(numbered) and "ShuffledHashJoin" not in plan_of(numbered)
    ordered = W._in_order(df, W._keys("k"), ["id"], 4)
    assert ordered.where("k = 'hot'").select("_range").distinct().count() > 1


def test_rows_per_key_counter(spark, df):
    out = W.global_rank(df, "k", "r", rows_per_segment=5)
    assert Counter(r["k"] for r in out.collect()) == Counter(k for k, _, _ in ROWS)


def test_key_level_windows_without_broadcast(spark, df, monkeypatch):
    for module in (W, skew):
        monkeypatch.setattr(module, "sent_to_tasks", lambda table: False)
    asc = F.col("k").asc_nulls_first()
    native = df.select("id", F.rank().over(Window.orderBy(asc)).alias("r"), F.sum("v").over(Window.orderBy(asc)).alias("s"))
    got_r = _by_id(W.global_rank(df, "k", "r", rows_per_segment=5, range_partitions=3), "r")
    got_s = _by_id(W.global_running_sum_range(df, "k", "v", "s", rows_per_segment=5, range_partitions=3), "s")
    assert got_r == _by_id(native, "r")
    want_s = _by_id(native, "s")
    assert all((got_s[i] is None) == (want_s[i] is None) for i in want_s)
    assert all(got_s[i] == pytest.approx(want_s[i]) for i in want_s if want_s[i] is not None)
    assert "_part" in plan_of(W.global_rank(df, "k", "r", rows_per_segment=5))
