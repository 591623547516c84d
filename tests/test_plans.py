"""Physical plans: filters reach the scan, Python runs only in the user function, no job puts
all rows into one task, and answers do not depend on ANSI mode or on input partitioning."""

import inspect
import os
import re
from collections import Counter

import pytest

from tillroll.operators.dedup import latest_per_key
from tillroll.plans import columns, filtering, loading, ranking, records, reports, staff

READ_ONLY_MODULES = [columns, filtering, ranking, reports, staff]


def _bag(df) -> Counter:
    return Counter(tuple("nan" if isinstance(v, float) and v != v else v for v in r) for r in df.collect())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _jobs():
    for mod in READ_ONLY_MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_"):
                yield pytest.param(fn, id=name)


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_equality_filter_reaches_the_scan(spark, base):
    plan = _plan(filtering.filter_regular(spark, base))
    assert "PushedFilters: [IsNotNull(item_fat_content), EqualTo(item_fat_content,Regular)]" in plan


def test_in_filter_reaches_the_scan(spark, base):
    plan = _plan(filtering.filter_tier_no_size(spark, base))
    assert "In(outlet_location_type" in plan and "IsNull(outlet_size)" in plan


def test_projection_prunes_columns(spark, base):
    plan = _plan(reports.group_sum(spark, base))
    assert "ReadSchema: struct<item_type:string,item_mrp:double>" in plan


@pytest.mark.parametrize("fn", list(_jobs()))
def test_python_only_in_the_user_function(spark, base, fn):
    plan = _plan(fn(spark, base))
    uses_python = "EvalPython" in plan or "PythonUDF" in plan
    assert uses_python == (fn is columns.scalar_udf)


@pytest.mark.parametrize(
    "fn", [ranking.row_number, ranking.rank, ranking.dense_rank, ranking.running_sum_range, ranking.running_sum_rows, ranking.window_total]
)
def test_whole_table_windows_never_gather_rows(spark, base, fn):
    plan = _plan(fn(spark, base))
    for line in plan.splitlines():
        if "Window [" in line:
            spec = line.split("windowspecdefinition(", 1)[1]
            # the only unpartitioned windows run over one line per range partition
            assert spec.startswith(("_sk", "_pid", "_range")), line
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # only aggregated lines reach a single partition: one per range partition, or one
            # partial total per task for the grand total
            assert re.search(r"HashAggregate\(keys=\[(_pid|_groupingexpression|\])", lines[i + 1]), lines[i + 1]


def test_right_join_keeps_staff_in_place(spark, base):
    plan = _plan(staff.join_right(spark, base))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_top_items_limits_before_the_shuffle(spark, base):
    plan = _plan(ranking.top_items_per_outlet(spark, base))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_same_answers_with_ansi_off(spark, base):
    jobs = [columns.cast_weight, filtering.filter_soft_drinks_light, reports.low_fat_type_size_rank, columns.to_date, loading.union_positional]
    on = [_bag(fn(spark, base)) for fn in jobs]
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        off = [_bag(fn(spark, base)) for fn in jobs]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert on == off


def test_latest_figures_ignore_partitioning(spark, base):
    df = records.raw_sales(spark, base).select("item_identifier", "outlet_identifier", "recorded_at", "loaded_at", "item_outlet_sales")
    keys = ["item_identifier", "outlet_identifier", "recorded_at"]
    a = latest_per_key(df, keys, ["loaded_at", "item_outlet_sales"])
    b = latest_per_key(df.repartition(7, "loaded_at").union(df.limit(100)), keys, ["loaded_at", "item_outlet_sales"])
    assert _bag(a) == _bag(b)
