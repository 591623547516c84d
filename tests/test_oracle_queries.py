"""Every job that has a SQL statement of its result agrees with DuckDB running that statement."""

import inspect
import os

import pytest

from oracle import compare
from tillroll.plans import analysis, columns, commercial, completeness, curated, drivers, filtering, loading, ranking, records, reports, staff

MODULES = [analysis, columns, commercial, completeness, curated, drivers, filtering, loading, ranking, records, reports, staff]


def _pairs():
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            sql = getattr(mod, name.upper() + "_SQL", None)
            if sql is not None:
                yield pytest.param(fn, sql, id=name)


PAIRS = list(_pairs())


def test_most_jobs_have_a_statement():
    assert len(PAIRS) >= 70


@pytest.mark.parametrize("fn,sql", PAIRS)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_dir, fn, sql, scale):
    base = os.path.join(data_dir, scale)
    if not os.path.isdir(base):
        base = os.path.join(os.path.dirname(data_dir.rstrip("/")), scale)
    if not os.path.isdir(base):
        pytest.skip(f"no {scale} tables")
    assert compare(fn(spark, base), base, sql) is None
