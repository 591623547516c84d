"""Replacing datasets and tables: earlier rows stay readable until the new ones are complete."""

import os
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tillroll.plans import loading
from tillroll.sinks import versions
from tillroll.sinks.files import ensure_database


def numbers(df):
    return sorted(r[0] for r in df.collect())


def failing(spark):
    """Rows whose last task fails after others have been written."""

    def check(n: int) -> int:
        if n == 99:
            raise ValueError("made up for the test: a task dies")
        return n

    return spark.range(100, numPartitions=4).select(F.udf(check, "long", useArrow=False)("id").alias("id"))


def test_a_job_that_dies_leaves_the_earlier_rows(spark, scratch):
    path = f"{scratch}/numbers"
    with pytest.raises(FileNotFoundError):
        versions.read_dataset(spark, path)
    versions.replace_dataset(spark.range(3), path)
    with pytest.raises(PythonException):
        versions.replace_dataset(failing(spark), path)
    assert numbers(versions.read_dataset(spark, path)) == [0, 1, 2]
    versions.replace_dataset(spark.range(5, 7), path, "json")
    assert numbers(versions.read_dataset(spark, path)) == [5, 6]


def test_replaced_rows_go_only_when_asked(spark, scratch):
    path = f"{scratch}/numbers"
    first = versions.replace_dataset(spark.range(3), path)
    second = versions.replace_dataset(spark.range(4), path)
    assert Path(first).exists()
    versions.replace_dataset(spark.range(5), path, remove_replaced=True)
    assert Path(first).exists() and not Path(second).exists()


def test_versions_of_other_runs_stay(spark, scratch, monkeypatch):
    path = f"{scratch}/numbers"
    first = versions.replace_dataset(spark.range(3), path)
    monkeypatch.setattr(versions, "_made", {})
    versions.replace_dataset(spark.range(4), path, remove_replaced=True)
    assert Path(first).exists()


def test_own_source_is_refused_without_listing_files(spark, scratch):
    path = f"{scratch}/numbers"
    versions.replace_dataset(spark.range(3), path)
    for source in (versions.read_dataset(spark, path), spark.range(1).union(versions.read_dataset(spark, path).distinct())):
        with pytest.raises(ValueError):
            versions.replace_dataset(source, path)
    versions.replace_dataset(versions.read_dataset(spark, path), f"{path}-copy")
    assert numbers(versions.read_dataset(spark, f"{path}-copy")) == [0, 1, 2]


def test_table_name_is_never_missing(spark, scratch):
    ensure_database(spark, "replacing", scratch)
    name = "replacing.numbers"
    versions.replace_table(spark.range(3), name)
    earlier = spark.table(name)
    with pytest.raises(PythonException):
        versions.replace_table(failing(spark), name)
    assert numbers(spark.newSession().table(name)) == [0, 1, 2]
    versions.replace_table(spark.range(4), name)
    assert numbers(earlier) == [0, 1, 2]  # a query planned before the switch still finds its rows
    versions.replace_table(spark.range(5), name)
    assert numbers(spark.table(name)) == [0, 1, 2, 3, 4]


def test_no_csv_part_remains(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.001")
    loading.write_parquet(spark, base, f"{scratch}/sales")
    kinds = {p.suffix for p in Path(scratch).rglob("part-*")}
    assert kinds == {".parquet"}
