"""The named jobs. Each is a function of ``(spark, base_dir)`` that reads the tables it needs
from ``base_dir`` and returns its result as a DataFrame.

Where a job's result can be stated in SQL, the module keeps that statement beside the job as a
constant ending in ``_SQL``, written for DuckDB over the same tables; the test suite runs both
and compares them.
"""
