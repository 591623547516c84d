"""Label rules of the sales reports: fat content spellings, vegetarian flag, price band."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.numbers import OUTER_WHITESPACE, nan_to_null

# Spellings of fat content seen in the exports, lower case, and the canonical label of each.
FAT_CONTENT_SPELLINGS = {
    "low fat": "Low Fat",
    "lf": "Low Fat",
    "regular": "Regular",
    "reg": "Regular",
}


def shorten_fat_labels(c: Column | str) -> Column:
    """Every 'Regular' becomes 'Reg', then every 'Low Fat' becomes 'lf'; case-sensitive."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.regexp_replace(col, "Regular", "Reg"), "Low Fat", "lf")


def canonical_fat_content(c: Column | str) -> Column:
    """The canonical fat label of a spelling, ignoring case and outer white space; null if unknown."""
    col = F.col(c) if isinstance(c, str) else c
    lookup = F.create_map(*[F.lit(x) for pair in FAT_CONTENT_SPELLINGS.items() for x in pair])
    return F.try_element_at(lookup, F.lower(F.trim(col, F.lit(OUTER_WHITESPACE))))


def veg_flag(item_type: Column | str) -> Column:
    """'None-veg' for the exact type 'Meat', otherwise 'veg' (a null type counts as not meat)."""
    col = F.col(item_type) if isinstance(item_type, str) else item_type
    return F.when(col == F.lit("Meat"), F.lit("None-veg")).otherwise(F.lit("veg"))


def veg_price_band(item_type: Column | str, price: Column | str) -> Column:
    """'veg-inexpensive' below 100, 'veg-expensive' above 100, otherwise 'none-veg'.

    Meat, a price of exactly 100, a null price and NaN all fall to 'none-veg'.
    """
    t = F.col(item_type) if isinstance(item_type, str) else item_type
    p = nan_to_null(price)
    not_meat = t.isNull() | (t != F.lit("Meat"))
    return (
        F.when(not_meat & (p < 100), F.lit("veg-inexpensive"))
        .when(not_meat & (p > 100), F.lit("veg-expensive"))
        .otherwise(F.lit("none-veg"))
    )
