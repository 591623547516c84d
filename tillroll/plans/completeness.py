"""Completeness of the tables: references without a master row, and missing sales attributes filled in."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.dedup import latest_per_key
from tillroll.operators.skew import hot_keys, join_spread
from tillroll.plans.common import TYPED_SALES_SQL, raw_sales, typed_sales
from tillroll.session import run_folder
from tillroll.sinks.files import write_files
from tillroll.sources.tables import read_table

#: Source table, column, and the master table that holds the column's values.
REFERENCES = (
    ("outlet_sales", "item_identifier", "item_catalog"),
    ("outlet_sales", "outlet_identifier", "outlets"),
    ("franchise_sales", "item_identifier", "item_catalog"),
    ("franchise_sales", "outlet_identifier", "outlets"),
    ("staff", "outlet_identifier", "outlets"),
    ("staff", "dept_id", "departments"),
)


def broken_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reference: rows, rows without a value, and rows and values that the master table lacks.

    Sources are counted per value before they meet the master table, so a frequent value is one line.
    """

    def check(source: str, column: str, master: str) -> DataFrame:
        values = read_table(spark, base_dir, source).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        known = read_table(spark, base_dir, master).select(F.col(column).alias("value")).distinct().withColumn("known", F.lit(True))
        broken = F.col("value").isNotNull() & F.col("known").isNull()

        def rows(which: Column) -> Column:
            return F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0))

        return values.join(known, "value", "left").agg(
            F.lit(source).alias("source_table"),
            F.lit(column).alias("column_name"),
            F.lit(master).alias("master_table"),
            rows(F.lit(True)).alias("n_rows"),
            rows(F.col("value").isNull()).alias("n_null"),
            rows(broken).alias("n_broken"),
            F.count_if(broken).alias("n_broken_values"),
        )

    return reduce(DataFrame.union, (check(*r) for r in REFERENCES))


BROKEN_REFERENCES_SQL = " UNION ALL ".join(
    f"""SELECT '{s}' AS source_table, '{c}' AS column_name, '{m}' AS master_table, count(*) AS n_rows,
  count(*) FILTER (WHERE {c} IS NULL) AS n_null,
  count(*) FILTER (WHERE {c} NOT IN (SELECT {c} FROM {m} WHERE {c} IS NOT NULL)) AS n_broken,
  count(DISTINCT {c}) FILTER (WHERE {c} NOT IN (SELECT {c} FROM {m} WHERE {c} IS NOT NULL)) AS n_broken_values FROM {s}"""
    for s, c, m in REFERENCES
)


def sales_fill_missing(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Sales with missing weights, visibilities and outlet sizes completed, written as a table.

    Weights come from the catalog, visibilities from the item's own mean, sizes from the outlet's
    latest master row. What a row has itself never changes; three flags tell what it lacked.
    """
    sales = typed_sales(spark, base_dir)
    measured = F.when(F.col("item_visibility") != 0, F.col("item_visibility"))
    weights = read_table(spark, base_dir, "item_catalog").select("item_identifier", F.col("item_weight").alias("_weight"))
    items = sales.groupBy("item_identifier").agg(F.avg(measured).alias("_visibility")).join(weights, "item_identifier", "left")
    sizes = latest_per_key(read_table(spark, base_dir, "outlets"), ["outlet_identifier"], ["updated_at"])
    sizes = sizes.select("outlet_identifier", F.col("outlet_size").alias("_size"))

    def lacks(column: str) -> Column:
        return F.coalesce(F.col(column) == 0, F.lit(True))

    filled = {
        "item_weight": F.when(lacks("item_weight"), F.col("_weight")).otherwise(F.col("item_weight")),
        "item_visibility": F.when(lacks("item_visibility"), F.col("_visibility")).otherwise(F.col("item_visibility")),
        "outlet_size": F.coalesce("outlet_size", "_size", F.lit("NotAvailable")),
    }
    keyed = raw_sales(spark, base_dir)
    rows = join_spread(sales, items, ["item_identifier"], hot=hot_keys(keyed, ["item_identifier"]))
    rows = join_spread(rows, sizes, ["outlet_identifier"], hot=hot_keys(keyed, ["outlet_identifier"]))
    rows = rows.select(
        *(filled[c].alias(c) if c in filled else F.col(c) for c in sales.columns),
        lacks("item_weight").alias("weight_missing"),
        lacks("item_visibility").alias("visibility_missing"),
        F.col("outlet_size").isNull().alias("size_missing"),
    )
    target = target or run_folder(spark, "sales_fill_missing")
    write_files(rows, target, "parquet", "errorifexists")
    return spark.read.parquet(target)


SALES_FILL_MISSING_SQL = f"""WITH s AS ({TYPED_SALES_SQL}),
v AS (SELECT item_identifier, avg(item_visibility) AS v FROM s WHERE item_visibility <> 0 GROUP BY 1),
o AS (SELECT outlet_identifier, outlet_size FROM (
  SELECT *, row_number() OVER (PARTITION BY outlet_identifier ORDER BY updated_at DESC) AS n_ FROM outlets) WHERE n_ = 1)
SELECT s.* REPLACE (
    CASE WHEN coalesce(s.item_weight, 0) = 0 THEN c.item_weight ELSE s.item_weight END AS item_weight,
    CASE WHEN coalesce(s.item_visibility, 0) = 0 THEN v.v ELSE s.item_visibility END AS item_visibility,
    coalesce(s.outlet_size, o.outlet_size, 'NotAvailable') AS outlet_size),
  coalesce(s.item_weight, 0) = 0 AS weight_missing, coalesce(s.item_visibility, 0) = 0 AS visibility_missing,
  s.outlet_size IS NULL AS size_missing
FROM s LEFT JOIN item_catalog c USING (item_identifier) LEFT JOIN v USING (item_identifier) LEFT JOIN o USING (outlet_identifier)"""
