"""Random tables: record resolution and repeat removal agree with brute force in Python."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.operators.aggregates import collect_per_key
from tillroll.operators.dedup import distinct_rows, latest_per_key

rows = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", None]),
        st.integers(min_value=0, max_value=3),
        st.one_of(st.none(), st.sampled_from([1.0, 2.5, -1.0])),
        st.sampled_from(["x", "y"]),
    ),
    max_size=30,
)


def _null_low(v):
    return (v is not None, v if v is not None else 0)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(data=rows)
def test_latest_per_key_matches_brute_force(spark, data):
    df = spark.createDataFrame(data, "k string, loaded int, sales double, tag string")
    out = latest_per_key(df, ["k"], ["loaded", "sales"], {"n": F.count(F.lit(1))})
    got = {r["k"]: (r["loaded"], r["sales"], r["tag"], r["n"]) for r in out.collect()}
    want = {}
    for k in {r[0] for r in data}:
        group = [r for r in data if r[0] == k]
        best = max(group, key=lambda r: (r[1], _null_low(r[2]), r[3]))
        want[k] = (best[1], best[2], best[3], len(group))
    assert got == want


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(data=rows)
def test_distinct_and_lists_match_brute_force(spark, data):
    df = spark.createDataFrame(data, "k string, loaded int, sales double, tag string")
    assert Counter(tuple(r) for r in distinct_rows(df).collect()) == Counter(set(data))
    lists = {r["k"]: (r["tags"], r["n"]) for r in collect_per_key(df, "k", "tag", "tags", "n").collect()}
    assert lists == {k: (sorted(r[3] for r in data if r[0] == k), sum(1 for r in data if r[0] == k)) for k in {r[0] for r in data}}
