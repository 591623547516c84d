"""Exact search for the largest inner products, longest vectors first.

Candidates are stored in blocks by falling length, so a block whose longest vector can't reach a
query's threshold is skipped unread by that query. All vectors are turned into the axes of a singular
value decomposition, where the first coordinates hold most of a vector: their partial sum, and by
Cauchy-Schwarz the product of what is left of both lengths, bound the inner product from above. Only
pairs whose bound reaches the threshold are multiplied out, in whole numbers. A query's threshold
starts at its k-th best product with the very longest vectors and rises as better ones turn up.

Queries go to the tasks in waves of bounded size, so any number of them meets any number of candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import saved
from tillroll.llm.vectors import as_matrix, on_grid, summed
from tillroll.session import run_folder

#: Entries of all vectors in one block of candidates.
BLOCK_ENTRIES = 1 << 19
#: Entries of all queries sent to the tasks in one wave.
WAVE_ENTRIES = 1 << 22
#: Queries that a task compares with a block at once.
AT_ONCE = 512
#: Part of the vectors' squared lengths that the partial sums cover.
COVERED = 0.75
#: Part of surviving pairs from which on all pairs are multiplied out together.
DENSE = 0.02
#: Stands for a missing id, behind all others.
NO_ID = np.iinfo(np.int64).max


def _ids(column: pa.Array) -> np.ndarray:
    return np.asarray(column.cast(pa.int64()).fill_null(NO_ID))


@dataclass(frozen=True)
class Axes:
    """The turn into singular directions and the number of leading ones for partial sums."""

    turn: np.ndarray
    head: int


class Turned:
    """Whole-number vectors with their lengths, leading coordinates and the length of the rest."""

    def __init__(self, ids: np.ndarray, x: np.ndarray, axes: Axes) -> None:
        turned = x @ axes.turn
        self.ids, self.x = ids, x
        self.length = np.sqrt((x.astype(np.float64) ** 2).sum(axis=1))
        self.head = turned[:, : axes.head]
        self.rest = np.linalg.norm(turned[:, axes.head :], axis=1)


class Best:
    """The k best candidates so far of some queries, and the threshold (score, id) that others must reach."""

    def __init__(self, queries: Turned, k: int, score: np.ndarray, last: np.ndarray) -> None:
        self.queries, self.k, self.score, self.last = queries, k, score.copy(), last.copy()
        self.held = np.zeros((3, 0), np.int64)  # query, score, candidate id

    def meet(self, others: Turned) -> None:
        q = self.queries
        active = np.flatnonzero(q.length * others.length.max() * (1 + 1e-9) >= self.score)
        if not len(active):
            return
        slack = 1e-9 * others.length.max() * q.length[active]
        bound = q.head[active] @ others.head.T + np.outer(q.rest[active], others.rest)
        row, column = np.nonzero(bound >= (self.score[active] - slack)[:, None])
        exact = q.length.max() * others.length.max() < 2**53  # then doubles hold every partial sum
        if len(row) > DENSE * bound.size:
            left, right = q.x[active], others.x
            scores = (left.astype(float) @ right.T.astype(float)).astype(np.int64) if exact else left @ right.T
            scores = scores[row, column]
        else:
            scores = np.einsum("ij,ij->i", q.x[active[row]], others.x[column])
        row, ids = active[row], others.ids[column]
        good = (scores > self.score[row]) | ((scores == self.score[row]) & (ids <= self.last[row]))
        good &= (ids != q.ids[row]) | (ids == NO_ID)
        if good.any():
            self._keep(np.column_stack([self.held, np.stack([row[good], scores[good], ids[good]])]))

    def _keep(self, found: np.ndarray) -> None:
        found = found[:, np.lexsort((found[2], -found[1], found[0]))]
        first = np.searchsorted(found[0], found[0])
        rank = np.arange(found.shape[1]) - first
        self.held = found[:, rank < self.k]
        query, score, last = found[:, rank == self.k - 1]
        self.score[query], self.last[query] = score, last


def _least(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Thresholds that every candidate reaches."""
    return np.full(n, np.iinfo(np.int64).min), np.full(n, NO_ID)


def _blocks(candidates: DataFrame) -> DataFrame:
    """Candidates packed by falling length: ``data``, ``ids``, ``rows`` and the ``longest`` length of each block."""
    squares = F.aggregate("x", F.lit(0.0), lambda total, c: total + c.cast("double") * c)
    measured = candidates.select("vec_id", "x", squares.alias("squares"))
    size = candidates.agg(F.count("*").alias("n"), F.max(F.size("x")).alias("length")).first()
    parts = max(1, min(10_000, (size["n"] or 0) * (size["length"] or 0) // BLOCK_ENTRIES))
    # Equal lengths are told apart by id, so a very frequent vector spreads over several ranges.
    order = [F.desc("squares"), F.asc_nulls_last("vec_id")]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, ids = as_matrix(batch["x"]), _ids(batch["vec_id"])
            each = max(1, BLOCK_ENTRIES // max(1, x.shape[1]))
            for a in range(0, len(x), each):
                part = [x[a : a + each].tobytes()], [ids[a : a + each].tobytes()]
                longest = np.sqrt(batch["squares"][a].as_py())
                columns = [*(pa.array(p, pa.binary()) for p in part), pa.array([len(ids[a : a + each])]), pa.array([longest])]
                yield pa.RecordBatch.from_arrays(columns, ["data", "ids", "rows", "longest"])

    ordered = measured.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    return saved(ordered.mapInArrow(pack, "data binary, ids binary, rows long, longest double"), "vectors-by-length")


def _unpacked(batch: pa.RecordBatch, axes: Axes) -> Iterator[Turned]:
    for data, ids in zip(batch["data"], batch["ids"]):
        ids = np.frombuffer(ids.as_buffer(), np.int64)
        yield Turned(ids, np.frombuffer(data.as_buffer(), np.int64).reshape(len(ids), -1), axes)


def _axes(blocks: DataFrame, length: int) -> Axes:
    moments = summed(blocks.select("data", "rows"), lambda x: x.T.astype(float) @ x.astype(float), length)
    energy, turn = np.linalg.eigh(moments)
    energy, turn = np.maximum(energy[::-1], 0), turn[:, ::-1]
    return Axes(turn, int(np.searchsorted(np.cumsum(energy), COVERED * energy.sum())) + 1)


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """For each of ``queries`` the ``k`` candidates of largest inner product, ties to the smaller id.

    Both tables hold whole-number vectors ``x`` of one length under ``vec_id``; a candidate with the
    query's own id is left out. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; fewer rows
    where there are fewer candidates, none for an empty table. Repeated query rows count once, repeated
    candidates each. A candidate without an id comes after its ties. Scores must fit 64 bits.
    """
    spark = queries.sparkSession
    blocks = _blocks(candidates)
    longest = blocks.orderBy(F.desc("longest")).limit(1).toArrow().combine_chunks()
    fields = "query long, query_id long, vec_id long, score long"
    path = run_folder(spark, "inner-products")
    spark.createDataFrame([], fields).write.parquet(path)
    if len(longest):
        rows = longest["rows"][0].as_py()
        length = len(longest["data"][0].as_py()) // 8 // rows
        axes = _axes(blocks, length)
        for wave in _waves(queries, longest.to_batches()[0], axes, k, length):
            _search(blocks, wave, axes, k, fields).write.mode("append").parquet(path)
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"))
    found = spark.read.schema(fields).parquet(path).withColumn("rank", F.row_number().over(best))
    return found.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _waves(queries: DataFrame, longest: pa.RecordBatch, axes: Axes, k: int, length: int) -> Iterator[pa.Table]:
    """The queries with their first thresholds, in tables of at most about ``WAVE_ENTRIES`` vector entries."""

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (others,) = _unpacked(longest, axes)
        for batch in batches:
            for a in range(0, len(batch), AT_ONCE):
                part = batch.slice(a, AT_ONCE)
                asked = Turned(_ids(part["query_id"]), as_matrix(part["x"]), axes)
                best = Best(asked, k, *_least(len(part)))
                best.meet(others)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(best.score), pa.array(best.last)], [*part.schema.names, "least", "last"])

    asked = queries.where(F.size("x") == length).select(F.col("vec_id").cast("long").alias("query_id"), "x").distinct()
    asked = asked.withColumn("query", F.monotonically_increasing_id())
    asked = saved(asked.mapInArrow(start, "query_id long, x array<long>, query long, least long, last long"), "queries")
    waves = -(-asked.count() * length // WAVE_ENTRIES)
    for wave in range(waves):
        yield asked.where(F.pmod(F.xxhash64("query"), F.lit(waves)) == wave).toArrow()


def _search(blocks: DataFrame, wave: pa.Table, axes: Axes, k: int, fields: str) -> DataFrame:
    """Per task, the best candidates of every query in ``wave`` that reach its first threshold."""
    sent = blocks.sparkSession.sparkContext.broadcast(wave.combine_chunks())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in sent.value.to_batches(AT_ONCE):
            asked = Turned(_ids(batch["query_id"]), as_matrix(batch["x"]), axes)
            parts.append((np.asarray(batch["query"]), Best(asked, k, np.asarray(batch["least"]), np.asarray(batch["last"]))))
        for batch in batches:
            for others in _unpacked(batch, axes):
                for _, best in parts:
                    best.meet(others)
        for number, best in parts:
            query, score, ids = best.held
            columns = [number[query], best.queries.ids[query], ids, score]
            arrays = [pa.array(column, mask=column == NO_ID if c in (1, 2) else None) for c, column in enumerate(columns)]
            yield pa.RecordBatch.from_arrays(arrays, ["query", "query_id", "vec_id", "score"])

    return blocks.select("data", "ids").mapInArrow(search, fields)


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten embeddings of largest inner product for every hundredth one, entries on a grid of 1/1024."""
    grid = on_grid(spark.read.parquet(f"{base_dir}/embeddings.parquet"), "embedding", 1024)
    return top_inner_products(grid.where(F.col("vec_id") % 100 == 0), grid)
