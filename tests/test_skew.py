"""Joins that spread frequent keys: the same rows as a plain join, and no task with a whole frequent key."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillroll.operators import skew
from tillroll.plans import completeness, records


@pytest.fixture()
def no_broadcasts(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("how", ["inner", "left", "anti"])
def test_same_rows_as_a_plain_join(spark, no_broadcasts, how):
    rows = [("hot", k % 3) for k in range(300)] + [("b", 1), ("b", 5), ("gone", 2)] + [(None, k) for k in range(40)]
    left = spark.createDataFrame(rows, "k string, v int").repartition(4)
    right = spark.createDataFrame([("hot", "x"), ("hot", "y"), ("b", "z"), (None, "n"), ("other", "o")], "k string, w string")
    plain = left.join(right, "k", {"anti": "left_anti"}.get(how, how))
    spread = skew.join_spread(left, right, ["k"], how, skew.hot_keys(left, ["k"], 10))
    assert spread.columns == plain.columns
    assert Counter(map(tuple, spread.collect())) == Counter(map(tuple, plain.collect()))


def test_null_keys_and_copies_spread_too(spark, no_broadcasts):
    rows = spark.range(4000, numPartitions=8).select(F.when(F.col("id") % 2 == 0, "hot").alias("k"), F.lit(1).alias("v"))
    right = spark.createDataFrame([("hot", 1)], "k string, w int")
    joined = skew.join_spread(rows, right, ["k"], "left", skew.hot_keys(rows, ["k"], 100))
    for key in (F.col("k") == "hot", F.col("k").isNull()):
        shares = [r["count"] for r in joined.where(key).groupBy(F.spark_partition_id()).count().collect()]
        assert sum(shares) == 2000 and max(shares) < 1200


def test_other_joins_are_refused(spark):
    with pytest.raises(ValueError):
        skew.join_spread(spark.range(1), spark.range(1), ["id"], "right")


@pytest.mark.parametrize("job", [records.sales_with_outlet_asof, completeness.sales_fill_missing])
def test_no_task_gets_the_whole_frequent_outlet(spark, no_broadcasts, data_dir, monkeypatch, job):
    monkeypatch.setattr(skew, "MIN_ROWS_PER_PART", 100)
    base = f"{data_dir}/sf0.01"
    rows = job(spark, base).where("outlet_identifier = 'OUT000001'")
    # A written table keeps one file per task; other results still stand in the tasks of the join.
    task = F.input_file_name() if job is completeness.sales_fill_missing else F.spark_partition_id()
    shares = [r["count"] for r in rows.groupBy(task).count().collect()]
    assert sum(shares) > 1000 and max(shares) < sum(shares) / 3
