"""Row-by-row jobs: projections, renames, derived columns, labels, text, dates and arrays.

Each is one projection over the scan, so Spark runs it as a single stage with no shuffle and
reads only the columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import dates, labels, text
from tillroll.functions.numbers import nan_to_null, plain_decimal, strip_outer
from tillroll.functions.udfs import square_udf
from tillroll.plans.common import KEY_COLUMNS, MRP_SQL, RAW_COLUMNS_SQL, raw_sales, typed_number_sql, typed_sales
from tillroll.sources.tables import literal_table, read_table

KEYS_SQL = "item_identifier, outlet_identifier, recorded_at"


def select_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item identifier, weight (still text) and fat content of every sales row."""
    return raw_sales(spark, base_dir).select("Item_Identifier", "Item_Weight", "Item_Fat_Content").toDF(
        "item_identifier", "item_weight", "item_fat_content"
    )


SELECT_COLUMNS_SQL = "SELECT item_identifier, item_weight, item_fat_content FROM outlet_sales"


def alias_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """The item identifier under the name Item_ID."""
    return raw_sales(spark, base_dir).select(F.col("item_identifier").alias("Item_ID"))


ALIAS_COLUMN_SQL = "SELECT item_identifier AS Item_ID FROM outlet_sales"


def rename_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales rows with item_weight renamed item_wt in place."""
    return raw_sales(spark, base_dir).withColumnsRenamed({"item_weight": "item_wt", "no_such_column": "ignored"})


RENAME_COLUMN_SQL = f"SELECT {RAW_COLUMNS_SQL.replace('item_weight,', 'item_weight AS item_wt,')} FROM outlet_sales"


def add_constant(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales rows with the constant flag 'new' appended."""
    return raw_sales(spark, base_dir).withColumn("flag", F.lit("new"))


ADD_CONSTANT_SQL = f"SELECT {RAW_COLUMNS_SQL}, 'new' AS flag FROM outlet_sales"


def multiply_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weight times list price per sales row; null when either is missing (NaN price counts as missing)."""
    df = typed_sales(spark, base_dir).select(*KEY_COLUMNS, "item_weight", nan_to_null("item_mrp").alias("item_mrp"))
    return df.withColumn("multiply", F.col("item_weight") * F.col("item_mrp"))


MULTIPLY_COLUMNS_SQL = f"""
SELECT {KEYS_SQL}, w AS item_weight, p AS item_mrp, w * p AS multiply
FROM (SELECT *, {typed_number_sql('item_weight')} AS w, {MRP_SQL} AS p FROM outlet_sales)
"""


def replace_fat_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fat content with every 'Regular' shortened to 'Reg', then every 'Low Fat' to 'lf'."""
    return raw_sales(spark, base_dir).withColumn("item_fat_content", labels.shorten_fat_labels("item_fat_content"))


REPLACE_FAT_LABELS_SQL = f"""SELECT {RAW_COLUMNS_SQL.replace('item_fat_content,',
    "replace(replace(item_fat_content, 'Regular', 'Reg'), 'Low Fat', 'lf') AS item_fat_content,")} FROM outlet_sales"""


def cast_weight(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales rows with the weight column read as a number."""
    return raw_sales(spark, base_dir).withColumn("item_weight", plain_decimal("item_weight"))


CAST_WEIGHT_SQL = f"""SELECT {RAW_COLUMNS_SQL.replace('item_weight,', typed_number_sql('item_weight') + ' AS item_weight,')}
FROM outlet_sales"""


def drop_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales rows without the visibility and item type columns."""
    return raw_sales(spark, base_dir).drop("Item_Visibility", "item_type", "no_such_column")


DROP_COLUMNS_SQL = f"""SELECT {RAW_COLUMNS_SQL.replace('item_visibility, item_type, ', '')} FROM outlet_sales"""


def veg_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """'None-veg' for meat rows, 'veg' for the rest."""
    return raw_sales(spark, base_dir).select(*KEY_COLUMNS, "item_type", labels.veg_flag("item_type").alias("veg_flag"))


VEG_FLAG_SQL = f"""SELECT {KEYS_SQL}, item_type,
  CASE WHEN item_type = 'Meat' THEN 'None-veg' ELSE 'veg' END AS veg_flag FROM outlet_sales"""


def veg_price_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vegetarian rows banded as inexpensive (< 100) or expensive (> 100); everything else 'none-veg'."""
    df = raw_sales(spark, base_dir)
    return df.select(
        *KEY_COLUMNS,
        "item_type",
        nan_to_null("item_mrp").alias("item_mrp"),
        labels.veg_price_band("item_type", "item_mrp").alias("veg_exp_flag"),
    )


VEG_PRICE_BAND_SQL = f"""SELECT {KEYS_SQL}, item_type, p AS item_mrp,
  CASE WHEN item_type IS DISTINCT FROM 'Meat' AND p < 100 THEN 'veg-inexpensive'
       WHEN item_type IS DISTINCT FROM 'Meat' AND p > 100 THEN 'veg-expensive'
       ELSE 'none-veg' END AS veg_exp_flag
FROM (SELECT *, {MRP_SQL} AS p FROM outlet_sales)"""


def fat_label_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """The canonical fat label of each row's spelling, through a literal lookup table.

    The lookup has four literal rows, so it is broadcast and each task joins its rows locally.
    """
    lookup = literal_table(spark, list(labels.FAT_CONTENT_SPELLINGS.items()), "_spelling string, fat_content string")
    df = raw_sales(spark, base_dir).withColumn("_spelling", F.lower(strip_outer("item_fat_content")))
    joined = df.join(F.broadcast(lookup), "_spelling", "left")
    return joined.select(*KEY_COLUMNS, "item_fat_content", "fat_content")


FAT_LABEL_NORMALIZE_SQL = f"""SELECT {KEYS_SQL}, item_fat_content,
  CASE lower(regexp_replace(item_fat_content, '^\\s+|\\s+$', '', 'g'))
       WHEN 'low fat' THEN 'Low Fat' WHEN 'lf' THEN 'Low Fat'
       WHEN 'regular' THEN 'Regular' WHEN 'reg' THEN 'Regular' END AS fat_content
FROM outlet_sales"""


def initcap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item types with each space-separated word capitalised."""
    return raw_sales(spark, base_dir).select("item_type", text.capitalise_words("item_type").alias("Item_T"))


INITCAP_SQL = """SELECT item_type,
  array_to_string(list_transform(string_split(item_type, ' '),
      lambda w: concat(upper(w[1:1]), lower(w[2:]))), ' ') AS Item_T
FROM outlet_sales"""


def lower(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item types in lower case."""
    return raw_sales(spark, base_dir).select("item_type", F.lower("item_type").alias("item_type_lower"))


LOWER_SQL = "SELECT item_type, lower(item_type) AS item_type_lower FROM outlet_sales"


def upper(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item types in upper case."""
    return raw_sales(spark, base_dir).select("item_type", F.upper("item_type").alias("item_type_upper"))


UPPER_SQL = "SELECT item_type, upper(item_type) AS item_type_upper FROM outlet_sales"


def current_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row stamped with the run date (one value per query) and its age in days."""
    today = F.current_date()
    return raw_sales(spark, base_dir).select(
        *KEY_COLUMNS, today.alias("curr_date"), F.datediff(today, F.to_date("recorded_at")).alias("age_days")
    )


CURRENT_DATE_SQL = f"""SELECT {KEYS_SQL}, current_date AS curr_date,
  CAST(current_date - CAST(recorded_at AS DATE) AS INTEGER) AS age_days FROM outlet_sales"""


def date_add(spark: SparkSession, base_dir: str) -> DataFrame:
    """The date one week after each sales week starts."""
    week = F.to_date("recorded_at")
    return raw_sales(spark, base_dir).select(*KEY_COLUMNS, week.alias("week_date"), F.date_add(week, 7).alias("week_after"))


DATE_ADD_SQL = f"""SELECT {KEYS_SQL}, CAST(recorded_at AS DATE) AS week_date,
  CAST(recorded_at AS DATE) + 7 AS week_after FROM outlet_sales"""


def date_sub(spark: SparkSession, base_dir: str) -> DataFrame:
    """The date one week before each sales week starts."""
    week = F.to_date("recorded_at")
    return raw_sales(spark, base_dir).select(*KEY_COLUMNS, week.alias("week_date"), F.date_sub(week, 7).alias("week_before"))


DATE_SUB_SQL = f"""SELECT {KEYS_SQL}, CAST(recorded_at AS DATE) AS week_date,
  CAST(recorded_at AS DATE) - 7 AS week_before FROM outlet_sales"""


def date_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar days from the start of the sales week to the row's arrival, end first."""
    return raw_sales(spark, base_dir).select(
        *KEY_COLUMNS, "loaded_at", F.datediff(F.to_date("loaded_at"), F.to_date("recorded_at")).alias("days_to_load")
    )


DATE_DIFF_SQL = f"""SELECT {KEYS_SQL}, loaded_at,
  CAST(date_diff('day', CAST(recorded_at AS DATE), CAST(loaded_at AS DATE)) AS INTEGER) AS days_to_load
FROM outlet_sales"""


def date_format(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sales week's start date as dd-MM-yyyy text."""
    return raw_sales(spark, base_dir).select(*KEY_COLUMNS, F.date_format("recorded_at", dates.DAY_MONTH_YEAR).alias("week_text"))


DATE_FORMAT_SQL = f"SELECT {KEYS_SQL}, strftime(recorded_at, '%d-%m-%Y') AS week_text FROM outlet_sales"


def split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each outlet type split at every single space, empty pieces kept."""
    return raw_sales(spark, base_dir).select("outlet_identifier", "outlet_type", text.split_words("outlet_type").alias("words"))


SPLIT_SQL = "SELECT outlet_identifier, outlet_type, string_split(outlet_type, ' ') AS words FROM outlet_sales"


def array_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first word of each outlet type."""
    return raw_sales(spark, base_dir).select("outlet_identifier", "outlet_type", text.first_word("outlet_type").alias("first_word"))


ARRAY_INDEX_SQL = "SELECT outlet_identifier, outlet_type, string_split(outlet_type, ' ')[1] AS first_word FROM outlet_sales"


def explode(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per word of each outlet type; a null type gives no row."""
    return raw_sales(spark, base_dir).select(
        "outlet_identifier", "outlet_type", F.explode(text.split_words("outlet_type")).alias("word")
    )


EXPLODE_SQL = """SELECT outlet_identifier, outlet_type, unnest(string_split(outlet_type, ' ')) AS word
FROM outlet_sales WHERE outlet_type IS NOT NULL"""


def array_contains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the outlet type has the word 'Type1'."""
    return raw_sales(spark, base_dir).select(
        "outlet_identifier", "outlet_type", text.has_word("outlet_type", "Type1").alias("Type1_flag")
    )


ARRAY_CONTAINS_SQL = """SELECT outlet_identifier, outlet_type,
  list_contains(string_split(outlet_type, ' '), 'Type1') AS Type1_flag FROM outlet_sales"""


def scalar_udf(spark: SparkSession, base_dir: str) -> DataFrame:
    """The square of each list price, computed by a user function over Arrow batches."""
    return raw_sales(spark, base_dir).select(*KEY_COLUMNS, "item_mrp", square_udf()("item_mrp").alias("newcol"))


SCALAR_UDF_SQL = f"SELECT {KEYS_SQL}, item_mrp, item_mrp * item_mrp AS newcol FROM outlet_sales"


def to_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staff hire dates parsed from dd-MM-yyyy text; other forms and impossible days give null."""
    staff = read_table(spark, base_dir, "staff")
    return staff.select("emp_id", "hired_on", dates.strict_date("hired_on").alias("hired_date"))


TO_DATE_SQL = """SELECT emp_id, hired_on,
  CASE WHEN regexp_full_match(hired_on, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
       THEN CAST(try_strptime(hired_on, '%d-%m-%Y') AS DATE) END AS hired_date
FROM staff"""
