"""Results that a comparison of row sets can't judge: sort order, limits, estimates, and lists in parts."""

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tillroll.operators.aggregates import collect_in_parts, pivot_table, pivot_values
from tillroll.plans import filtering, reports
from tillroll.plans.common import raw_sales


@pytest.fixture()
def base(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


def falling(value):
    """Sorts greatest first, null last."""
    return (value is None, -(value or 0))


def rising(value):
    """Sorts null first, then smallest first."""
    return (value is not None, value or 0)


@pytest.mark.parametrize(
    "job, key",
    [
        (filtering.sort_desc, lambda r: falling(r["item_weight"])),
        (filtering.sort_asc, lambda r: rising(r["item_visibility"])),
        (filtering.sort_multi_desc, lambda r: (falling(r["item_weight"]), falling(r["item_visibility"]))),
        (filtering.sort_mixed, lambda r: (falling(r["item_weight"]), rising(r["item_visibility"]))),
    ],
)
def test_rows_come_in_order(spark, base, job, key):
    keys = [key(r) for r in job(spark, base).collect()]
    assert keys == sorted(keys) and len(set(keys)) > 100


def test_limit_takes_that_many_rows_of_the_table(spark, base, data_dir):
    rows = filtering.limit_rows(spark, base)
    assert rows.count() == 4000
    assert rows.exceptAll(raw_sales(spark, base)).count() == 0
    small = os.path.join(data_dir, "sf0.001")
    assert filtering.limit_rows(spark, small).count() == min(4000, raw_sales(spark, small).count())


def test_distinct_estimates_are_close(spark, base):
    exact = raw_sales(spark, base).groupBy("outlet_identifier").agg(F.count("*").alias("n"), F.count_distinct("item_identifier").alias("items"))
    exact = {r[0]: (r["n"], r["items"]) for r in exact.collect()}
    found = reports.approx_distinct_items_per_outlet(spark, base).collect()
    assert {r[0]: r["n_rows"] for r in found} == {k: n for k, (n, _) in exact.items()}
    assert all(abs(r["approx_items"] - exact[r[0]][1]) <= max(1, 0.05 * exact[r[0]][1]) for r in found)


def test_quantile_estimates_have_the_right_rank(spark, base):
    values = defaultdict(list)
    for r in raw_sales(spark, base).where("item_outlet_sales IS NOT NULL AND NOT isnan(item_outlet_sales)").collect():
        values[r["item_type"]].append(r["item_outlet_sales"])
    found = {r["item_type"]: r for r in reports.approx_sales_quantiles_per_type(spark, base).collect()}
    assert set(found) == set(values)
    for kind, held in values.items():
        assert found[kind]["n_values"] == len(held)
        for name, part in (("p50", 0.5), ("p90", 0.9)):
            below, upto = sum(v < found[kind][name] for v in held), sum(v <= found[kind][name] for v in held)
            assert below - 1 <= part * len(held) <= upto + 1


def test_lists_in_parts_make_up_whole_lists(spark):
    rows = [("often", f"b{k % 37:02}") for k in range(500)] + [("rare", "x"), ("rare", None), ("none", None), ("none", None), (None, "y")]
    df = spark.createDataFrame(rows, "user string, book string").repartition(5)
    whole = defaultdict(list)
    parts = collect_in_parts(df, "user", "book", "books", 60).orderBy("part").collect()
    for r in parts:
        assert len(r["books"]) <= 60
        whole[r["user"]] += r["books"]
    expected = defaultdict(list)
    for user, book in sorted(rows, key=str):
        expected[user] += [book] * (book is not None)
    assert whole == {user: sorted(books) for user, books in expected.items()}
    assert Counter(r["user"] for r in parts)["often"] >= 9


def test_columns_are_made_for_the_values_found(spark):
    sizes = ["Small", "small", None, "null", "", "a.b`c", "Small"]
    df = spark.createDataFrame([("t", s, float(k)) for k, s in enumerate(sizes)], "kind string, size string, price double")
    columns = pivot_values(df, "size")
    assert set(columns.values()) == set(sizes) and len({c.lower() for c in columns}) == 6
    row = pivot_table(df, ["kind"], "size", columns, F.col("price")).first()
    assert {value: row[name] for name, value in columns.items()} == {"Small": 3.0, "small": 1.0, None: 2.0, "null": 3.0, "": 4.0, "a.b`c": 5.0}
    with pytest.raises(ValueError):
        pivot_values(df, "size", most=5)


def test_a_new_size_gets_its_cells(spark, base, scratch):
    raw_sales(spark, base).withColumn("outlet_size", F.when(F.col("item_type") == "Meat", "Huge").otherwise(F.col("outlet_size"))).write.parquet(f"{scratch}/outlet_sales.parquet")
    cells = reports.pivot_found_sizes(spark, scratch).collect()
    kinds, found = {r["item_type"] for r in cells}, {r["outlet_size"] for r in cells}
    assert "Huge" in found and None in found and len(cells) == len(kinds) * len(found)
    assert [r["item_type"] for r in cells if r["outlet_size"] == "Huge" and r["avg_mrp"] is not None] == ["Meat"]
