"""Laws of the writing jobs on the smallest tables: nothing lost, nothing doubled, reruns idle."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from oracle import compare
from tillroll.plans import analysis, loading, records
from tillroll.plans.common import KEY_COLUMNS, raw_sales, typed_sales
from tillroll.sinks import batches
from tillroll.sinks.batches import append_batches, merge_batches, read_appended, read_merged
from tillroll.sources.tables import SALES_TYPED_SCHEMA


def test_quarantine_partitions_the_input(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.001")
    target = os.path.join(scratch, "q")
    rejected = loading.sales_quarantine(spark, base, target)
    clean = spark.read.parquet(os.path.join(target, "clean"))
    counts = {r["outcome"]: r["rows"] for r in spark.read.parquet(os.path.join(target, "counts")).collect()}
    n = raw_sales(spark, base).count()
    assert clean.count() + rejected.count() == n
    assert counts == {"accepted": clean.count(), "rejected": rejected.count()}


def test_append_restart_gives_the_same_content(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.001")
    typed = typed_sales(spark, base).withColumn("load_date", F.to_date("loaded_at"))
    days = sorted(r[0] for r in typed.select("load_date").distinct().collect())
    stopped = os.path.join(scratch, "stopped")
    append_batches(typed.filter(F.col("load_date") <= days[len(days) // 2]), "load_date", stopped, batches_per_job=50)
    append_batches(typed, "load_date", stopped, batches_per_job=50)
    assert append_batches(typed, "load_date", stopped) == []
    once = records.sales_append_batches(spark, base, os.path.join(scratch, "once"))
    again = read_appended(spark, stopped, records.APPENDED_SCHEMA)
    assert once.exceptAll(again).count() == 0 and again.exceptAll(once).count() == 0
    assert again.count() == typed.count()


def test_merge_rerun_changes_nothing(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.001")
    target = os.path.join(scratch, "merged")
    first = records.sales_merge_into_table(spark, base, target)
    rows = first.count()
    second = records.sales_merge_into_table(spark, base, target)
    assert second.count() == rows
    assert first.exceptAll(second).count() == 0


@pytest.mark.parametrize("job", [records.sales_append_batches, records.sales_merge_into_table])
def test_a_stop_after_some_days_resumes_at_the_next(spark, data_dir, scratch, monkeypatch, job):
    base = os.path.join(data_dir, "sf0.001")
    days = sorted(str(r[0]) for r in raw_sales(spark, base).select(F.to_date("loaded_at")).distinct().collect())
    committer, committed = batches._committer, []

    def stopping_after(most):
        def made(spark, target):
            commit = committer(spark, target)

            def stopping(seq, batch, n_rows, run):
                if len(committed) == most:
                    raise InterruptedError("made up for the test: the job is stopped")
                committed.append(batch)
                commit(seq, batch, n_rows, run)

            return stopping

        return made

    monkeypatch.setattr(batches, "_committer", stopping_after(40))
    with pytest.raises(InterruptedError):
        job(spark, base, scratch)
    assert committed == days[:40]
    # What is committed can be read before the rest follows.
    until = typed_sales(spark, base).where(F.to_date("loaded_at") <= days[39])
    if job is records.sales_merge_into_table:
        held = read_merged(spark, scratch, SALES_TYPED_SCHEMA, KEY_COLUMNS, records.ARRIVAL_ORDER)
        assert held.count() == until.select(*KEY_COLUMNS).distinct().count()
    else:
        assert read_appended(spark, scratch, records.APPENDED_SCHEMA).count() == until.count()
    monkeypatch.setattr(batches, "_committer", stopping_after(None))
    assert compare(job(spark, base, scratch), base, getattr(records, job.__name__.upper() + "_SQL")) is None
    assert committed == days


def test_rows_without_a_day_are_not_lost_silently(spark, scratch):
    with pytest.raises(ValueError):
        append_batches(spark.createDataFrame([("a", None)], "k string, day date"), "day", scratch)


def test_rows_arriving_later_on_a_loaded_day_are_taken_once(spark, scratch):
    day = dt.date(2023, 1, 2)
    rows = [("a", day, dt.datetime(2023, 1, 2, 1), 1.0), ("b", day, dt.datetime(2023, 1, 2, 2), 2.0), ("c", day, dt.datetime(2023, 1, 2, 3), 3.0)]
    df = spark.createDataFrame(rows, "k string, day date, loaded timestamp_ntz, v double")
    for n in (1, 3, 3):
        part = df.where(F.col("v") <= n)
        append_batches(part, "day", os.path.join(scratch, "appended"))
        merge_batches(part, ["k"], ["loaded"], "day", os.path.join(scratch, "merged"), part=F.lit("all"))
    appended = read_appended(spark, os.path.join(scratch, "appended"), df.schema)
    merged = read_merged(spark, os.path.join(scratch, "merged"), df.drop("day").schema, ["k"], ["loaded"])
    assert sorted(r["k"] for r in appended.collect()) == sorted(r["k"] for r in merged.collect()) == ["a", "b", "c"]


def test_catalog_table_is_replaced_by_the_next_version(spark, data_dir):
    first, second = (os.path.join(data_dir, scale) for scale in ("sf0.01", "sf0.001"))
    loading.sales_catalog_table(spark, first, "replaced_sales")
    loading.sales_catalog_table(spark, second, "replaced_sales")
    assert spark.newSession().table("retail.replaced_sales").count() == raw_sales(spark, second).count()


def test_inventory_lists_every_table(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    names = "\n".join(r["path"] for r in loading.file_inventory(spark, base).collect())
    assert all(t in names for t in os.listdir(base) if t.endswith(".parquet"))


def test_predictions_beat_the_median_and_see_no_later_sales(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.01")
    rows = analysis.sales_prediction(spark, base).collect()
    sales = analysis.current_figures(spark, base).where("item_outlet_sales IS NOT NULL AND NOT isnan(item_outlet_sales)")
    median = sales.where("recorded_at < '2024-10-01'").agg(F.median("item_outlet_sales")).first()[0]
    assert len(rows) == sales.where("recorded_at >= '2024-10-01'").count()
    error = sum(abs(r["predicted_sales"] - r["actual_sales"]) for r in rows)
    assert error <= 0.7 * sum(abs(median - r["actual_sales"]) for r in rows)

    later = F.col("recorded_at") >= F.lit("2024-10-01").cast("timestamp_ntz")
    changed = raw_sales(spark, base).withColumn("item_outlet_sales", F.when(later, -3 * F.col("item_outlet_sales")).otherwise(F.col("item_outlet_sales")))
    changed.write.parquet(os.path.join(scratch, "outlet_sales.parquet"))
    again = {tuple(r)[:3]: r["predicted_sales"] for r in analysis.sales_prediction(spark, scratch).collect()}
    assert again == {tuple(r)[:3]: r["predicted_sales"] for r in rows}
