"""Random tables: the whole-table windows agree with a brute-force computation in Python."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillroll.operators import windows as W

keys = st.one_of(st.none(), st.sampled_from(["a", "b", "B", " a", "hot", "é", ""]))
values = st.one_of(st.none(), st.floats(min_value=-100, max_value=100, allow_nan=False).map(lambda x: round(x, 2)))
tables = st.lists(st.tuples(keys, values), min_size=0, max_size=40)


def _sort_key(k):
    return (k is not None, (k or "").encode())


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=tables)
def test_rank_and_running_sums_match_brute_force(spark, rows):
    data = [(k, i, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, id int, v double")
    rank = {r["id"]: r["r"] for r in W.global_rank(df, "k", "r", range_partitions=3).collect()}
    dense = {r["id"]: r["d"] for r in W.global_dense_rank(df, "k", "d", range_partitions=3).collect()}
    rsum = {r["id"]: r["s"] for r in W.global_running_sum_range(df, "k", "v", "s", range_partitions=3).collect()}
    rows_sum = W.global_running_sum_rows(df, "k", "v", "s", tiebreak=["id"], range_partitions=3)
    numbers = W.global_row_number(df, "k", "n", tiebreak=["id"], range_partitions=3)
    n = {r["id"]: r["n"] for r in numbers.collect()}
    srows = {r["id"]: r["s"] for r in rows_sum.collect()}
    distinct = sorted({k for k, _, _ in data}, key=_sort_key)
    for k, i, _ in data:
        before = [x for x in data if _sort_key(x[0]) < _sort_key(k)]
        upto = [x for x in data if _sort_key(x[0]) <= _sort_key(k)]
        assert rank[i] == len(before) + 1
        assert dense[i] == distinct.index(k) + 1
        vals = [x[2] for x in upto if x[2] is not None]
        assert (rsum[i] is None) == (not vals)
        if vals:
            assert abs(rsum[i] - sum(vals)) < 1e-6
    assert sorted(n.values()) == list(range(1, len(data) + 1))
    by_position = sorted(data, key=lambda x: n[x[1]])
    assert [x[0] for x in by_position] == sorted([x[0] for x in data], key=_sort_key)
    running, seen = 0.0, False
    for _, i, v in by_position:
        if v is not None:
            running, seen = running + v, True
        assert (srows[i] is None) == (not seen)
        if seen:
            assert abs(srows[i] - running) < 1e-6
