"""Typing, validation and missing-value handling of the sales export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import is_plain_decimal, plain_decimal

# Text columns of the export that hold numbers.
NUMERIC_TEXT_COLUMNS = ("item_weight", "item_visibility")


def type_sales(df: DataFrame) -> DataFrame:
    """Weight and visibility read as numbers; every other column and every row kept as stored."""
    return df.withColumns({c: plain_decimal(c) for c in NUMERIC_TEXT_COLUMNS if c in df.columns})


def sales_reject_reason() -> Column:
    """Why a raw sales row is rejected, the first rule that applies, or null when it passes.

    The rules, in order: 'bad_price' (price null or NaN), 'bad_weight' and 'bad_visibility' (text
    present but not a plain decimal number), 'no_sales' (sales figure null).
    """
    price = F.col("item_mrp")
    return (
        F.when(price.isNull() | F.isnan(price), F.lit("bad_price"))
        .when(F.col("item_weight").isNotNull() & ~is_plain_decimal("item_weight"), F.lit("bad_weight"))
        .when(F.col("item_visibility").isNotNull() & ~is_plain_decimal("item_visibility"), F.lit("bad_visibility"))
        .when(F.col("item_outlet_sales").isNull(), F.lit("no_sales"))
    )


def split_valid(df: DataFrame, reason: Column, reason_col: str = "reject_reason") -> tuple[DataFrame, DataFrame]:
    """Split rows into (accepted, rejected); rejected rows carry their reason in ``reason_col``.

    The two sides partition the input: every row lands in exactly one of them.
    """
    tagged = df.withColumn(reason_col, reason)
    accepted = tagged.filter(F.col(reason_col).isNull()).drop(reason_col)
    rejected = tagged.filter(F.col(reason_col).isNotNull())
    return accepted, rejected


def drop_missing(df: DataFrame, how: str = "any", subset: list[str] | None = None) -> DataFrame:
    """Drop rows with missing values: null anywhere, or NaN in a floating-point column.

    ``how='any'`` drops a row with one missing value, ``how='all'`` only a row with nothing but
    missing values among ``subset`` (all columns by default).
    """
    return df.na.drop(how=how, subset=subset)


def fill_missing_text(df: DataFrame, value: str, subset: list[str] | None = None) -> DataFrame:
    """Replace null in string columns (of ``subset``, or all) with ``value``; other types keep their nulls."""
    return df.na.fill(value, subset=subset)
