"""Grouped aggregates, cross-tabs and per-key lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.windows import global_row_number

#: Most columns that a cross-tab makes from values it finds.
MAX_PIVOT_VALUES = 10_000


def pivot_values(df: DataFrame, pivot: str, most: int = MAX_PIVOT_VALUES) -> dict[str, object]:
    """A column name for every distinct value of ``pivot``, in order, null last; for ``pivot_table``.

    More than ``most`` values raise an error instead of a table too wide to use. Names are the values'
    text, with a number where they would clash: Spark's names ignore case, and null is no text.
    """
    values = [r[0] for r in df.select(pivot).distinct().limit(most + 1).collect()]
    if len(values) > most:
        raise ValueError(f"{pivot} has more than {most} values, too many for columns")
    columns, taken = {}, set()
    for value in sorted((v for v in values if v is not None), key=lambda v: (str(v), repr(v))) + [None] * (None in values):
        name = base = "null" if value is None else str(value) or "blank"
        n = 1
        while name.lower() in taken:
            n += 1
            name = f"{base}_{n}"
        taken.add(name.lower())
        columns[name] = value
    return columns


def pivot_table(
    df: DataFrame,
    index: list[str],
    pivot: str,
    columns: dict[str, object],
    measure: Column,
    agg=F.avg,
) -> DataFrame:
    """Cross-tab: one row per ``index`` value, one column per entry of ``columns``.

    ``columns`` maps each output column name to the pivot value it collects (``None`` collects
    rows whose pivot value is null). Given values need no job to discover them; ``pivot_values``
    finds those of a table. Each cell is a conditional aggregate, so the whole table is one partial and one final
    aggregate around a single shuffle. Values not listed are not shown.
    """
    p = F.col(pivot)
    cells = []
    for name, value in columns.items():
        hit = p.isNull() if value is None else (p == F.lit(value))
        cells.append(agg(F.when(hit, measure)).alias(name))
    return df.groupBy(*index).agg(*cells)


def collect_per_key(df: DataFrame, key: str, value: str, list_col: str, count_col: str) -> DataFrame:
    """Each key's non-null values as a sorted list, repeats kept, with the list's length.

    Repeated (key, value) pairs are first counted map-side, so the shuffle carries one line per
    distinct pair; a key whose values are all null gets an empty list and 0. The list of one key
    is built in one task and must fit in memory.
    """
    pairs = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_times"))
    per_key = pairs.groupBy(key).agg(
        F.sort_array(F.collect_list(F.when(F.col(value).isNotNull(), F.struct(value, "_times")))).alias("_pairs"),
        F.sum(F.when(F.col(value).isNotNull(), F.col("_times")).otherwise(0)).alias(count_col),
    )
    expanded = F.flatten(F.transform("_pairs", lambda p: F.array_repeat(p.getField(value), p.getField("_times").cast("int"))))
    return per_key.select(key, expanded.alias(list_col), F.col(count_col).cast("bigint").alias(count_col))


def collect_in_parts(df: DataFrame, key: str, value: str, list_col: str, rows_per_part: int) -> DataFrame:
    """Each key's non-null values as sorted lists of at most ``rows_per_part`` entries.

    For keys too frequent for one list. The rows are ordered by key and value over all tasks and cut into
    stretches of ``rows_per_part``, so no task has to hold more than one list. A key's lists in the order
    of their number ``part`` make up its whole list, repeats kept; a key without values has one empty list.
    """
    rows = df.select(key, value)
    ordered = global_row_number(rows.where(F.col(value).isNotNull()), [key, value], "part")
    stretch = F.floor((F.col("part") - 1) / rows_per_part).alias("part")
    lists = ordered.groupBy(key, stretch).agg(F.sort_array(F.collect_list(value)).alias(list_col))
    empty = rows.groupBy(key).agg(F.count(value).alias("part")).where("part = 0")
    return lists.unionByName(empty.withColumn(list_col, F.array().cast(lists.schema[list_col].dataType)))
