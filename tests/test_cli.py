"""The command-line runner finds every job and writes a result."""

import os

from tillroll.__main__ import jobs, main


def test_every_job_is_listed():
    names = jobs()
    assert {"rank", "sales_latest_figures", "join_right", "pivot_avg", "sales_merge_into_table"} <= set(names)
    assert len(names) >= 90


def test_runs_a_job(spark, data_dir, scratch):
    out = os.path.join(scratch, "group_avg")
    main(["group_avg", os.path.join(data_dir, "sf0.001"), out])
    assert spark.read.parquet(out).columns == ["item_type", "Average_value"]
