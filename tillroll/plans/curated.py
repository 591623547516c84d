"""Curated tables built on the cleaning rules: the analysis-ready fact table and the outlet
attribute conflicts between the sales exports and the outlet master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.labels import canonical_fat_content
from tillroll.functions.numbers import OUTER_WHITESPACE, nan_to_null
from tillroll.operators.asof import attach_as_of, validity_intervals
from tillroll.operators.cleaning import type_sales
from tillroll.operators.dedup import latest_per_key
from tillroll.operators.skew import hot_keys
from tillroll.plans.common import KEY_COLUMNS, raw_sales, typed_number_sql
from tillroll.sources.tables import read_table


def _single_spaced(c: str):
    return F.regexp_replace(F.trim(F.col(c), F.lit(OUTER_WHITESPACE)), r"\s+", " ")


def sales_analysis_ready(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current figure per record with typed numbers and canonical labels.

    The figure is the latest arrival of the record (ties to the greatest sales); weight and
    visibility are numbers; fat content is one of the two canonical labels; the item type comes
    from the item catalog (the export's own spelling, trimmed, when the catalog lacks the item);
    outlet type has single spaces; a NaN price is null.
    """
    current = latest_per_key(raw_sales(spark, base_dir), KEY_COLUMNS, ["loaded_at", "item_outlet_sales"])
    typed = type_sales(current)
    catalog = read_table(spark, base_dir, "item_catalog").select(
        "item_identifier", F.col("item_type").alias("_catalog_type")
    )
    joined = typed.join(catalog, "item_identifier", "left")
    return joined.select(
        *KEY_COLUMNS,
        "item_weight",
        "item_visibility",
        canonical_fat_content("item_fat_content").alias("fat_content"),
        F.coalesce(F.col("_catalog_type"), F.trim(F.col("item_type"), F.lit(OUTER_WHITESPACE))).alias("item_type"),
        nan_to_null("item_mrp").alias("item_mrp"),
        "outlet_size",
        "outlet_location_type",
        _single_spaced("outlet_type").alias("outlet_type"),
        "item_outlet_sales",
        "loaded_at",
    )


_REST_DESC = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in ["item_weight", "item_fat_content", "item_visibility", "item_type", "item_mrp",
              "outlet_establishment_year", "outlet_size", "outlet_location_type", "outlet_type"]
)
SALES_ANALYSIS_READY_SQL = f"""
WITH c AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY item_identifier, outlet_identifier, recorded_at
      ORDER BY loaded_at DESC, item_outlet_sales DESC NULLS LAST, {_REST_DESC}) AS rn_
  FROM outlet_sales) WHERE rn_ = 1)
SELECT c.item_identifier, c.outlet_identifier, c.recorded_at,
  {typed_number_sql('c.item_weight')} AS item_weight, {typed_number_sql('c.item_visibility')} AS item_visibility,
  CASE lower(regexp_replace(c.item_fat_content, '^\\s+|\\s+$', '', 'g'))
       WHEN 'low fat' THEN 'Low Fat' WHEN 'lf' THEN 'Low Fat'
       WHEN 'regular' THEN 'Regular' WHEN 'reg' THEN 'Regular' END AS fat_content,
  coalesce(k.item_type, regexp_replace(c.item_type, '^\\s+|\\s+$', '', 'g')) AS item_type,
  CASE WHEN isnan(c.item_mrp) THEN NULL ELSE c.item_mrp END AS item_mrp,
  c.outlet_size, c.outlet_location_type,
  regexp_replace(regexp_replace(c.outlet_type, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g') AS outlet_type,
  c.item_outlet_sales, c.loaded_at
FROM c LEFT JOIN item_catalog k USING (item_identifier)"""


OUTLET_ATTRIBUTES = ["outlet_size", "outlet_type", "outlet_location_type"]


def outlet_attribute_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current figures whose outlet attributes disagree with the outlet version valid that week.

    One row per figure and disagreeing attribute (size, type or location tier): the export's
    value and the master's. Types are compared with single spaces; null equals only null. Figures
    of weeks before an outlet's first version are not compared.
    """
    current = latest_per_key(
        raw_sales(spark, base_dir).select(*KEY_COLUMNS, "loaded_at", "item_outlet_sales", *OUTLET_ATTRIBUTES),
        KEY_COLUMNS,
        ["loaded_at", "item_outlet_sales"],
    ).drop("loaded_at", "item_outlet_sales")
    exported = current.select(*KEY_COLUMNS, *[F.col(c).alias(f"export_{c}") for c in OUTLET_ATTRIBUTES])
    versions = validity_intervals(read_table(spark, base_dir, "outlets"), "outlet_identifier", "updated_at")
    versions = versions.withColumn("_known", F.lit(True))
    hot = hot_keys(raw_sales(spark, base_dir), ["outlet_identifier"])
    both = attach_as_of(exported, versions, "outlet_identifier", "recorded_at", [*OUTLET_ATTRIBUTES, "_known"], hot=hot)
    both = both.filter(F.col("_known"))
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("attribute"),
                F.col(f"export_{c}").alias("export_value"),
                F.col(c).alias("master_value"),
                (
                    ~_single_spaced(f"export_{c}").eqNullSafe(_single_spaced(c))
                    if c == "outlet_type"
                    else ~F.col(f"export_{c}").eqNullSafe(F.col(c))
                ).alias("_differs"),
            )
            for c in OUTLET_ATTRIBUTES
        ]
    )
    flat = both.select(*KEY_COLUMNS, F.inline(pairs))
    return flat.filter(F.col("_differs")).drop("_differs")


OUTLET_ATTRIBUTE_CONFLICTS_SQL = f"""WITH c AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY item_identifier, outlet_identifier, recorded_at
      ORDER BY loaded_at DESC, item_outlet_sales DESC NULLS LAST, outlet_size DESC NULLS LAST,
               outlet_type DESC NULLS LAST, outlet_location_type DESC NULLS LAST) AS rn_
  FROM outlet_sales) WHERE rn_ = 1),
o AS (SELECT DISTINCT * FROM outlets),
j AS (SELECT c.item_identifier, c.outlet_identifier, c.recorded_at,
        c.outlet_size AS e_size, c.outlet_type AS e_type, c.outlet_location_type AS e_loc,
        o.outlet_size AS m_size, o.outlet_type AS m_type, o.outlet_location_type AS m_loc
      FROM c ASOF JOIN o ON c.outlet_identifier = o.outlet_identifier AND c.recorded_at >= o.updated_at)
SELECT item_identifier, outlet_identifier, recorded_at, 'outlet_size' AS attribute, e_size AS export_value, m_size AS master_value
FROM j WHERE e_size IS DISTINCT FROM m_size
UNION ALL
SELECT item_identifier, outlet_identifier, recorded_at, 'outlet_type', e_type, m_type FROM j
WHERE regexp_replace(trim(e_type), '\\s+', ' ', 'g') IS DISTINCT FROM regexp_replace(trim(m_type), '\\s+', ' ', 'g')
UNION ALL
SELECT item_identifier, outlet_identifier, recorded_at, 'outlet_location_type', e_loc, m_loc FROM j
WHERE e_loc IS DISTINCT FROM m_loc"""


def item_type_spellings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every spelling of item type in the sales export with its canonical label and row count.

    A spelling matches a catalog item type when both agree after removing outer white space and
    ignoring case; spellings with no catalog match keep a null label. The sales side is counted
    per spelling before the join, so only one line per spelling meets the catalog's types.
    """
    spellings = raw_sales(spark, base_dir).groupBy("item_type").agg(F.count(F.lit(1)).alias("n_rows"))
    canonical = (
        read_table(spark, base_dir, "item_catalog")
        .select(F.col("item_type").alias("canonical_type"))
        .distinct()
        .withColumn("_match", F.lower(F.trim(F.col("canonical_type"), F.lit(OUTER_WHITESPACE))))
        .groupBy("_match")
        .agg(F.min("canonical_type").alias("canonical_type"))
    )
    keyed = spellings.withColumn("_match", F.lower(F.trim(F.col("item_type"), F.lit(OUTER_WHITESPACE))))
    return keyed.join(canonical, "_match", "left").select("item_type", "canonical_type", "n_rows")


ITEM_TYPE_SPELLINGS_SQL = """WITH s AS (SELECT item_type, count(*) AS n_rows FROM outlet_sales GROUP BY item_type),
c AS (SELECT lower(regexp_replace(item_type, '^\\s+|\\s+$', '', 'g')) AS m, min(item_type) AS canonical_type
      FROM item_catalog GROUP BY 1)
SELECT s.item_type, c.canonical_type, s.n_rows
FROM s LEFT JOIN c ON lower(regexp_replace(s.item_type, '^\\s+|\\s+$', '', 'g')) = c.m"""
