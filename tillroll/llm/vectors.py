"""Vectors held as lists: which rows can take part, and dense blocks for numpy."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import saved

#: Vectors that one packed block holds at most.
BLOCK = 4096


def on_grid(vectors: DataFrame, column: str, scale: int, shift: int = 0) -> DataFrame:
    """``vec_id`` and ``x``: every entry c of ``column`` as the whole number floor(scale * c) + shift.

    Left out are rows whose vector is null, empty, or holds a null or an entry that isn't finite, and
    rows whose vector is not as long as most in the table (of equally frequent lengths, the greater counts).
    """
    held = F.col(column)
    finite = vectors.where(F.forall(held, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf"))) & (F.size(held) > 0))
    lengths = finite.groupBy(F.size(held).alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    kept = finite.where(F.size(held) == (usual["length"] if usual else 0))
    return kept.select("vec_id", F.transform(held, lambda c: F.floor(c.cast("double") * scale) + shift).alias("x"))


def as_matrix(column: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of a matrix of 64-bit whole numbers."""
    flat = np.asarray(column.flatten(), np.int64)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def packed(grid: DataFrame, name: str) -> DataFrame:
    """The vectors ``x`` written as blocks of up to ``BLOCK`` rows (``data``, ``rows``), which later passes read without parsing."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = as_matrix(batch["x"])
            for a in range(0, len(x), BLOCK):
                part = x[a : a + BLOCK]
                yield pa.RecordBatch.from_arrays([pa.array([part.tobytes()], pa.binary()), pa.array([len(part)], pa.int64())], ["data", "rows"])

    return saved(grid.select("x").mapInArrow(pack, "data binary, rows long"), name)


def summed(blocks: DataFrame, measure: Callable[[np.ndarray], np.ndarray], width: int, kind: str = "double") -> np.ndarray:
    """The sum of the matrices (``width`` columns) that ``measure`` gives for all packed blocks; no rows without blocks.

    Each task adds up its own blocks, Spark adds up the tasks entry by entry, and the driver gets one matrix.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for data, rows in zip(batch["data"], batch["rows"]):
                part = measure(np.frombuffer(data.as_buffer(), np.int64).reshape(rows.as_py(), -1))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "entry"])

    parts = blocks.mapInArrow(add, f"place long, entry {kind}")
    entries = parts.groupBy("place").agg(F.sum("entry").alias("entry")).toArrow().sort_by("place")
    return np.asarray(entries["entry"]).reshape(-1, width)
