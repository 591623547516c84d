"""Finding passages of benchmark items in training documents by spaced seeds.

A seed is a hash of some words of a short window; the masks fix which positions count, so a
changed word at an ignored position does no harm. Seeds of the benchmark are looked up in every
document. Each hit sets document and item side by side, and the words around it are compared one by
one: the documents that share a long enough stretch with few changed words are contaminated.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import blocks, documents, id_and_text, mixed, prefix_hash, span_hash, text_bytes, word_spans

#: Word positions that count in a window, and the shortest and longest items in words (None: any) that
#: a mask is for. However the changed words lie that the comparison accepts, one seed stays whole; items
#: of up to four words must stand unchanged.
MASKS = (
    *(("1" * n, n, n) for n in (1, 2, 3)),
    ("1111", 4, 10),
    *((mask, 5, 10) for mask in ("10111", "11011", "11101")),
    *((mask, 11, None) for mask in ("1101011", "1011101", "11111")),
)
#: Shortest item, in words, for which a document is removed; shorter ones stand in any text by chance.
LEAST_WORDS = 5
#: Words of benchmark items that one pass over the documents looks for.
PASS_WORDS = 2_000_000
#: Bytes of text that a task searches at once; its arrays take about a hundred times as much.
_BLOCK = 1 << 20
_HITS = 1 << 14


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of lower-cased texts, and the first word of every text; only letters and digits count."""
    kind = np.zeros(256, np.uint8)  # what a byte becomes: 0 falls away, 1 parts words
    kind[128:] = np.arange(128, 256)
    for low, high in (b"09", b"az"):
        kind[low : high + 1] = np.arange(low, high + 1)
    kind[list(b" \t\n\v\f\r")] = 1
    plain = kind[data]
    used = plain != 0
    at = np.r_[0, np.cumsum(used)][offsets]
    plain = plain[used]
    starts, ends, text = word_spans(plain == 1, at)
    return span_hash(prefix_hash(plain), starts, ends), np.searchsorted(text, np.arange(len(offsets)))


def _seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """Seed of the window that starts at each word, windows across texts included."""
    n = max(0, len(words) - len(mask) + 1)
    seed = np.full(n, len(mask), np.uint64)
    for k, used in enumerate(mask):
        if used == "1":
            seed = (seed ^ words[k : k + n]) * np.uint64(0x9E3779B97F4A7C15 + 2 * k)
    return mixed(seed)


@dataclass(frozen=True)
class Benchmark:
    """Words and seeds of benchmark items."""

    ids: np.ndarray
    words: np.ndarray
    first: np.ndarray  # first word of each item, and the end
    seeds: tuple[tuple[str, np.ndarray, np.ndarray], ...]  # mask, sorted seeds, their word positions
    least: int
    share: float

    @classmethod
    def of(cls, ids: np.ndarray, texts: pa.Array, least: int, share: float, shortest: int) -> Benchmark:
        """The items of at least ``shortest`` words."""
        words, first = word_hashes(*text_bytes(texts))
        held = np.diff(first) >= shortest
        words, ids, first = words[np.repeat(held, np.diff(first))], ids[held], np.r_[0, np.cumsum(np.diff(first)[held])]
        item = np.repeat(np.arange(len(ids)), np.diff(first))
        size = np.diff(first)
        seeds = []
        for mask, low, high in MASKS:
            at = np.arange(max(0, len(words) - len(mask) + 1))
            at = at[(at + len(mask) <= first[item[at] + 1]) & (size[item[at]] >= low) & (size[item[at]] <= (high or len(words)))]
            seed = _seeds(words, mask)[at]
            order = np.argsort(seed, kind="stable")
            seeds.append((mask, seed[order], at[order]))
        return cls(ids, words, first, tuple(seeds), least, share)

    def _hits(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions in ``words`` and in the benchmark that share a seed."""
        for mask, seeds, places in self.seeds:
            if not len(seeds):
                continue
            # A bit table far larger than the number of seeds spares most searches.
            bits = max(16, int(len(seeds)).bit_length() + 5)
            held = np.zeros(1 << bits, bool)
            held[seeds >> np.uint64(64 - bits)] = True
            found = _seeds(words, mask)
            at = np.flatnonzero(held[found >> np.uint64(64 - bits)])
            low, high = (np.searchsorted(seeds, found[at], side) for side in ("left", "right"))
            n = high - low
            # Frequent seeds meet in portions, so that memory stays bounded.
            ends = np.cumsum(n)
            for a, b in blocks(np.r_[0, ends], _HITS):
                own = np.repeat(np.arange(a, b), n[a:b])
                if len(own):
                    nth = np.arange(len(own)) - np.repeat(ends[a:b] - n[a:b] - (ends[a] - n[a]), n[a:b])
                    yield at[own], places[low[own] + nth]

    def matches(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Rows (text, item, matching words of the best stretch) of the texts that share a stretch with an item."""
        found = [np.zeros((0, 3), np.int64)]
        longest = int(np.diff(self.first).max(initial=0))
        for at, place in self._hits(words):
            text, item = np.searchsorted(first, at, "right") - 1, np.searchsorted(self.first, place, "right") - 1
            # One row for each way to lay an item beside a text.
            _, one = np.unique(np.stack([at - place, item, text]), axis=1, return_index=True)
            for k in range(0, len(one), max(1, _BLOCK // 4 // max(1, longest))):
                rows = one[k : k + max(1, _BLOCK // 4 // max(1, longest))]
                t, i, shift = text[rows], item[rows], (at - place)[rows]
                size = self.first[i + 1] - self.first[i]
                own = self.first[i][:, None] + np.arange(size.max())
                there = own + shift[:, None]
                inside = (np.arange(size.max()) < size[:, None]) & (there >= first[t][:, None]) & (there < first[t + 1][:, None])
                same = inside & (self.words[np.where(inside, own, 0)] == words[np.where(inside, there, 0)])
                sums = np.concatenate([np.zeros((len(rows), 1), np.int64), np.cumsum(same, axis=1)], axis=1)
                need = np.minimum(self.least, size)
                begin = np.minimum(np.arange(size.max())[None, :], (size - need)[:, None])
                best = (np.take_along_axis(sums, begin + need[:, None], 1) - np.take_along_axis(sums, begin, 1)).max(axis=1)
                good = best >= np.ceil(self.share * need - 1e-9)
                found.append(np.stack([t, i, best], axis=1)[good])
        return np.concatenate(found)


def _passes(benchmark: DataFrame, least: int, share: float, shortest: int) -> Iterator[Benchmark]:
    """The benchmark in portions of at most about PASS_WORDS words, so that any number of items can be searched for."""
    items = benchmark.select(F.col("item_id").cast("long"), F.lower(F.coalesce("text", F.lit(""))).alias("text")).distinct()
    held = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    n = 1 + held // (4 * PASS_WORDS)
    for k in range(n):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(n)) == k).toArrow()
        yield Benchmark.of(np.asarray(rows["item_id"].fill_null(-1)), rows["text"], least, share, shortest)


def contaminated(docs: DataFrame, benchmark: DataFrame, least_words: int = 13, share: float = 0.8) -> DataFrame:
    """``doc_id``, ``item_id`` and ``matching_words`` for every item found in a document.

    An item is found where some ``least_words`` successive words (or all, if it has fewer) stand in
    the document with at least ``share`` of them unchanged. Null and empty texts match nothing. Repeated rows of ``docs`` give repeated results; an item
    without an id counts as -1.
    """
    texts, out = id_and_text(docs).withColumn("text", F.lower("text")), None
    doc_id = texts.schema["doc_id"].dataType.simpleString()
    for part in _passes(benchmark, least_words, share, 1):
        sent = docs.sparkSession.sparkContext.broadcast(part)

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for a, rows in _found(batch["text"], sent.value):
                    best: dict[tuple[int, int], int] = {}
                    for t, i, n in rows.tolist():
                        best[a + t, i] = max(n, best.get((a + t, i), 0))
                    where = pa.array([t for t, _ in best], pa.int64())
                    items = pa.array(sent.value.ids[[i for _, i in best]], pa.int64()) if best else pa.array([], pa.int64())
                    yield pa.RecordBatch.from_arrays([batch["doc_id"].take(where), items, pa.array(best.values(), pa.int64())], ["doc_id", "item_id", "matching_words"])

        found = texts.mapInArrow(search, f"doc_id {doc_id}, item_id long, matching_words long")
        out = found if out is None else out.union(found)
    return out


def _found(texts: pa.Array, benchmark: Benchmark) -> Iterator[tuple[int, np.ndarray]]:
    data, offsets = text_bytes(texts)
    for a, b in blocks(offsets, _BLOCK):
        yield a, benchmark.matches(*word_hashes(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, least_words: int = 13, share: float = 0.8) -> DataFrame:
    """``docs`` without the rows in which ``contaminated`` finds an item of five words or more; each row is judged by itself."""
    for part in _passes(benchmark, least_words, share, LEAST_WORDS):
        docs = docs.where(_clean(docs.sparkSession.sparkContext.broadcast(part)))
    return docs


def _clean(sent: Broadcast[Benchmark]) -> Column:
    @F.arrow_udf("boolean")
    def clean(texts: pa.Array) -> pa.Array:
        keep = np.ones(len(texts), bool)
        for a, rows in _found(texts, sent.value):
            keep[a + rows[:, 0]] = False
        return pa.array(keep)

    return clean(F.lower("text"))


def benchmark_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with the number of matching words."""
    return contaminated(documents(spark, base_dir), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
