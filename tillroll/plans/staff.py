"""Staff and departments: the four join types, headcounts and hires.

The departments of a company are a few dozen and don't grow with its sales; they are broadcast, so
the staff table is never shuffled, not even for the right join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import strict_date
from tillroll.functions.numbers import strip_outer
from tillroll.operators.dedup import one_row_per_key
from tillroll.operators.joins import join_keep_keys
from tillroll.sources.tables import read_table

STAFF_COLUMNS_SQL = "s.emp_id, s.emp_name, s.dept_id, s.outlet_identifier, s.hired_on"


def _tables(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "staff"), read_table(spark, base_dir, "departments")


def join_inner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each staff row paired with its department; both dept_id columns kept."""
    staff, depts = _tables(spark, base_dir)
    return join_keep_keys(staff, depts, ["dept_id"], "inner", broadcast_right=True)


JOIN_INNER_SQL = f"""SELECT {STAFF_COLUMNS_SQL}, d.dept_id AS dept_id_right, d.department
FROM staff s JOIN departments d ON s.dept_id = d.dept_id"""


def join_left(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every staff row with its department, or nulls when the department is unknown."""
    staff, depts = _tables(spark, base_dir)
    return join_keep_keys(staff, depts, ["dept_id"], "left", broadcast_right=True)


JOIN_LEFT_SQL = f"""SELECT {STAFF_COLUMNS_SQL}, d.dept_id AS dept_id_right, d.department
FROM staff s LEFT JOIN departments d ON s.dept_id = d.dept_id"""


def join_right(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every department with its staff, departments without staff padded with nulls."""
    staff, depts = _tables(spark, base_dir)
    return join_keep_keys(staff, depts, ["dept_id"], "right", broadcast_right=True)


JOIN_RIGHT_SQL = f"""SELECT {STAFF_COLUMNS_SQL}, d.dept_id AS dept_id_right, d.department
FROM staff s RIGHT JOIN departments d ON s.dept_id = d.dept_id"""


def join_anti(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staff rows whose department does not exist (a null department never matches)."""
    staff, depts = _tables(spark, base_dir)
    return join_keep_keys(staff, depts, ["dept_id"], "anti", broadcast_right=True)


JOIN_ANTI_SQL = """SELECT * FROM staff s WHERE NOT EXISTS (SELECT 1 FROM departments d WHERE d.dept_id = s.dept_id)"""


def staff_by_department(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct staff per department, zero for empty ones, and one line for unknown departments.

    Staff are first reduced to distinct (dept_id, emp_id) pairs by a partial aggregate, then the
    department names come from the broadcast dimension.
    """
    staff, depts = _tables(spark, base_dir)
    pairs = staff.select("dept_id", "emp_id").distinct()
    known = pairs.join(F.broadcast(depts), "dept_id", "left").withColumn(
        "_bucket", F.when(F.col("department").isNotNull(), F.col("dept_id"))
    )
    counts = known.groupBy("_bucket").agg(F.count_distinct("emp_id").alias("headcount"))
    named = depts.select(F.col("dept_id").alias("_bucket"), "dept_id", "department").unionByName(
        depts.sparkSession.createDataFrame([(None, None, None)], "_bucket string, dept_id string, department string")
    )
    return named.join(F.broadcast(counts), named["_bucket"].eqNullSafe(counts["_bucket"]), "left").select(
        "dept_id", "department", F.coalesce(F.col("headcount"), F.lit(0)).cast("bigint").alias("headcount")
    )


STAFF_BY_DEPARTMENT_SQL = """WITH m AS (SELECT s.emp_id, d.dept_id, d.department
  FROM staff s LEFT JOIN departments d ON s.dept_id = d.dept_id)
SELECT d.dept_id, d.department, (SELECT count(DISTINCT emp_id) FROM m WHERE m.dept_id = d.dept_id) AS headcount
FROM departments d
UNION ALL
SELECT NULL, NULL, count(DISTINCT emp_id) FROM m WHERE m.dept_id IS NULL"""


def staff_hire_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staff per department and year of hire; missing and unparsable hire dates are counted apart."""
    staff, depts = _tables(spark, base_dir)
    hired = strict_date("hired_on")
    blank = F.coalesce(strip_outer("hired_on") == "", F.lit(True))
    status = F.when(hired.isNotNull(), "parsed").when(blank, "missing").otherwise("unparsable")
    people = one_row_per_key(staff.select("emp_id", "dept_id", "hired_on"), ["emp_id"])
    people = people.select(F.col("dept_id").alias("_dept"), status.alias("date_status"), F.year(hired).alias("hire_year"))
    known = people.join(F.broadcast(depts), people["_dept"] == depts["dept_id"], "left")
    return known.groupBy("dept_id", "department", "date_status", "hire_year").agg(F.count(F.lit(1)).alias("n_staff"))


STAFF_HIRE_COHORTS_SQL = """WITH p AS (SELECT DISTINCT emp_id, dept_id, hired_on,
    CASE WHEN regexp_full_match(hired_on, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(hired_on, '%d-%m-%Y') END AS day
  FROM staff)
SELECT d.dept_id, d.department,
  CASE WHEN day IS NOT NULL THEN 'parsed' WHEN coalesce(trim(hired_on), '') = '' THEN 'missing' ELSE 'unparsable' END AS date_status,
  CAST(year(day) AS INT) AS hire_year, count(*) AS n_staff
FROM p LEFT JOIN departments d ON p.dept_id = d.dept_id GROUP BY ALL"""
