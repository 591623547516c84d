"""Column rules on small hand-made rows, odd values included."""

import datetime as dt
import math


from tillroll.functions import dates, labels, text
from tillroll.functions.numbers import nan_to_null, plain_decimal
from tillroll.functions.udfs import square_udf


def _one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_plain_decimal(spark):
    values = ["9.5", "10", "10.5", " 9.3 ", "\t7\n", "12,85", "abc", "", "  ", "n/a", "?", "-", "NaN", "Infinity", "1e5", None, "0", ".5"]
    got = [r[0] for r in _one_col(spark, values).select(plain_decimal("v")).collect()]
    assert got == [9.5, 10.0, 10.5, 9.3, 7.0, None, None, None, None, None, None, None, None, None, None, None, 0.0, 0.5]


def test_plain_decimal_same_with_ansi_off(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        got = [r[0] for r in _one_col(spark, ["abc", "10.5", None]).select(plain_decimal("v")).collect()]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert got == [None, 10.5, None]


def test_nan_to_null(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x double")
    assert [r[0] for r in df.select(nan_to_null("x")).collect()] == [1.0, None, None]


def test_fat_label_rules(spark):
    df = _one_col(spark, ["Low Fat", "LF", " low fat ", "LOW FAT", "reg", "Regular ", "Regular", "other", None])
    rows = df.select(labels.shorten_fat_labels("v"), labels.canonical_fat_content("v")).collect()
    assert [r[0] for r in rows] == ["lf", "LF", " low fat ", "LOW FAT", "reg", "Reg ", "Reg", "other", None]
    assert [r[1] for r in rows] == ["Low Fat", "Low Fat", "Low Fat", "Low Fat", "Regular", "Regular", "Regular", None, None]


def test_veg_rules(spark):
    df = spark.createDataFrame(
        [("Meat", 50.0), ("Dairy", 99.99), ("Dairy", 100.0), ("Dairy", 100.01), (None, 20.0), ("meat", 20.0), ("Dairy", None), ("Dairy", float("nan"))],
        "t string, p double",
    )
    rows = df.select(labels.veg_flag("t"), labels.veg_price_band("t", "p")).collect()
    assert [r[0] for r in rows] == ["None-veg", "veg", "veg", "veg", "veg", "veg", "veg", "veg"]
    assert [r[1] for r in rows] == [
        "none-veg", "veg-inexpensive", "none-veg", "veg-expensive", "veg-inexpensive", "veg-inexpensive", "none-veg", "none-veg",
    ]


def test_words(spark):
    df = _one_col(spark, ["Supermarket Type1", "Supermarket  Type1", "Grocery Store", "Type1", "", None])
    rows = df.select(text.split_words("v"), text.first_word("v"), text.has_word("v", "Type1")).collect()
    assert [r[0] for r in rows] == [["Supermarket", "Type1"], ["Supermarket", "", "Type1"], ["Grocery", "Store"], ["Type1"], [""], None]
    assert [r[1] for r in rows] == ["Supermarket", "Supermarket", "Grocery", "Type1", "", None]
    assert [r[2] for r in rows] == [True, True, False, True, False, None]


def test_capitalise_words(spark):
    df = _one_col(spark, ["snack FOODS", "fruits and vegetables", "ready-made_meal x", " leading", None])
    got = [r[0] for r in df.select(text.capitalise_words("v")).collect()]
    assert got == ["Snack Foods", "Fruits And Vegetables", "Ready-made_meal X", " Leading", None]


def test_strict_date(spark):
    df = _one_col(spark, ["29-02-2020", "31-12-2023", "31-02-2020", "2021-05-03", "1-2-2020", "", None, "29-02-2021"])
    got = [r[0] for r in df.select(dates.strict_date("v")).collect()]
    assert got == [dt.date(2020, 2, 29), dt.date(2023, 12, 31), None, None, None, None, None, None]


def test_whole_days_between(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2023, 1, 2), dt.datetime(2023, 1, 9, 23, 59)), (dt.datetime(2023, 1, 2), dt.datetime(2023, 1, 1, 12)), (None, dt.datetime(2023, 1, 1))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert [r[0] for r in df.select(dates.whole_days_between("a", "b")).collect()] == [7, -1, None]


def test_square_udf_keeps_null_and_nan(spark):
    df = spark.createDataFrame([(3.0,), (None,), (float("nan"),), (-1.5,)], "x double")
    got = [r[0] for r in df.select(square_udf()("x")).collect()]
    assert got[0] == 9.0 and got[1] is None and math.isnan(got[2]) and got[3] == 2.25
