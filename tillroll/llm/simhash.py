"""Near-duplicate texts by SimHash fingerprints, found through Golay-code keys.

Every text gets a 64-bit fingerprint; texts whose fingerprints differ in few bits are linked, and
linked texts form groups. To find close fingerprints without comparing all pairs, the 64 bits are
cut into six blocks. Four errors leave at least two blocks whole, and some two of the other blocks
hold at most two errors together. So each of the 15 pairs of blocks serves once as an exact part,
joined to a tolerant part of two further blocks. The tolerant part is decoded with the binary Golay
code, in which every 23-bit word has one codeword within distance 3: a word's keys are the
codewords within distance 4 (one or six), and two words at distance 2 or less always share one,
the codeword nearest to a word between them. Fingerprints that share a key are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import documents, id_and_text, saved
from tillroll.llm.components import connected_components

SEED = 42
#: Most differing bits that the keys are sure to find.
MAX_BITS = 4
#: Fingerprints of one key that a task compares with each other at once.
CELL = 4096
#: Keys that the table of frequent keys holds at most.
MAX_FREQUENT = 100_000
_CHUNK = 1 << 15

#: Widths of the six blocks, from the lowest bit.
BLOCKS = (11, 11, 11, 11, 10, 10)
#: The Golay code's generator polynomial: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of a text's word shingles, A-Z lower-cased and repeats counted, as an unsigned number.

    A text with fewer words than a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(size + 1) - 1
    last = min(shingle_words, len(words)) - 1
    starts, ends = (ends - size)[: len(words) - last].tolist(), ends[last:].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for k in range(0, len(starts), _CHUNK):
        some = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[k : k + _CHUNK], ends[k : k + _CHUNK])], "<u8")
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed long) of every document."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(values.view(np.int64))], ["doc_id", "bits"])

    texts = id_and_text(docs)
    return texts.mapInArrow(of_batches, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, bits long")


def _remainders(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit polynomials modulo the generator."""
    words = words.copy()
    for shift in range(11, -1, -1):
        words ^= np.where(words >> (shift + 11) & 1, GENERATOR << shift, 0)
    return words


def _steps_to_codewords() -> np.ndarray:
    """For each remainder, six error patterns that lead to the codewords within distance 4; a single one is repeated."""
    steps = np.full((2048, 6), -1, np.int64)
    for weight in range(5):
        errors = np.array([sum(1 << b for b in bits) for bits in combinations(range(23), weight)], np.int64)
        for left, error in zip(_remainders(errors).tolist(), errors.tolist()):
            free = int(np.argmax(steps[left] < 0))
            steps[left, free] = error
    return np.where(steps < 0, steps[:, :1], steps)


class Keys:
    """Makes the keys of fingerprints; the tables are built once per process."""

    def __init__(self) -> None:
        self.steps = _steps_to_codewords()
        self.high = _remainders(np.arange(4096, dtype=np.int64) << 11)
        self.single = self.steps[:, 1] == self.steps[:, 0]

    def codewords(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and indices of the codewords within distance 4 of 23-bit ``words``."""
        left = self.high[words >> 11] ^ (words & 2047)
        near = (words[:, None] ^ self.steps[left]) >> 11
        use = np.ones(near.shape, bool)
        use[self.single[left], 1:] = False
        rows, _ = np.nonzero(use)
        return rows, near[use]

    def of(self, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and keys (under 2**38) of unsigned fingerprints."""
        at = np.cumsum((0, *BLOCKS))
        block = [(bits >> np.uint64(at[k])).astype(np.int64) & ((1 << w) - 1) for k, w in enumerate(BLOCKS)]
        rows, keys = [], []
        for n, (a, b) in enumerate(combinations(range(6), 2)):
            c, d = [k % 6 for k in range(a + 1, a + 6) if k % 6 != b][:2]
            row, codeword = self.codewords(block[c] | block[d] << BLOCKS[c])
            rows.append(row)
            keys.append((n << 34) | (block[a] << 23 | block[b] << 12)[row] | codeword)
        return np.concatenate(rows), np.concatenate(keys)


def _spanning_links(bits: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever ``bits`` connect at ``max_bits`` or less, one fewer than members at most."""
    found, todo, reached = [], bits, []
    while len(todo):
        if not reached:
            reached, todo = [todo[:1]], todo[1:]
            continue
        x = reached.pop()
        if len(x) > 1:
            reached.append(x[1:])
        near = np.bitwise_count(todo ^ x[0]) <= max_bits
        if near.any():
            reached.append(todo[near])
            found.append((np.broadcast_to(x[:1], near.sum()), todo[near]))
            todo = todo[~near]
    return found


def _links_of_runs(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links between fingerprints of equal keys; rows come sorted by key."""
    keys, bits = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    for batch in _and_end(batches):
        if batch is not None:
            keys = np.concatenate([keys, np.asarray(batch["key"])])
            bits = np.concatenate([bits, np.asarray(batch["bits"]).view(np.uint64)])
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        else:
            whole = len(keys)
        if not whole:
            continue
        k, b, keys, bits = keys[:whole], bits[:whole], keys[whole:], bits[whole:]
        starts = np.flatnonzero(np.r_[True, k[1:] != k[:-1]])
        sizes = np.diff(np.r_[starts, whole])
        pairs = starts[sizes == 2]
        pairs = pairs[np.bitwise_count(b[pairs] ^ b[pairs + 1]) <= max_bits]
        found = [(b[pairs], b[pairs + 1])]
        for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            found += _spanning_links(b[start : start + size], max_bits)
        a, z = (np.concatenate(x).view(np.int64) for x in zip(*found))
        if len(a):
            # Each link turns up under several keys.
            links = np.unique(np.stack([np.minimum(a, z), np.maximum(a, z)]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(links[0]), pa.array(links[1])], ["a", "b"])


def _and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS, cell: int = CELL) -> DataFrame:
    """Links ``a``, ``b`` that join the distinct fingerprints ``bits`` as all pairs at ``max_bits`` or less would.

    Keys shared by more than ``cell`` fingerprints are split: their fingerprints are dealt to
    parts, and every two parts meet in a task of their own. Which keys are frequent is estimated
    from a sixteenth of the fingerprints; that only decides where comparisons run, not which.
    """
    if max_bits > MAX_BITS:
        raise ValueError(f"keys are sure to find at most {MAX_BITS} differing bits")
    spark = distinct.sparkSession

    def keyed(frequent: dict[int, int]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            make = Keys()
            hot = np.array(sorted(frequent), np.int64)
            parts = np.array([frequent[k] for k in hot.tolist()], np.int64)
            for batch in batches:
                everything = np.asarray(batch["bits"]).view(np.uint64)
                for k in range(0, len(everything), 1 << 14):
                    bits = everything[k : k + (1 << 14)]
                    rows, keys = make.of(bits)
                    cells = np.zeros(len(keys), np.int64)
                    if len(hot):
                        at = np.minimum(np.searchsorted(hot, keys), len(hot) - 1)
                        split = hot[at] == keys
                        n = np.where(split, parts[at], 1)
                        own = (bits[rows] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64) % n
                        again = np.repeat(np.arange(len(keys)), n)
                        other = np.arange(len(again)) - np.repeat(np.cumsum(n) - n, n)
                        rows, keys, own, n = rows[again], keys[again], own[again], n[again]
                        cells = np.minimum(own, other) * n + np.maximum(own, other)
                    yield pa.RecordBatch.from_arrays([pa.array(keys << 25 | cells), pa.array(bits[rows].view(np.int64))], ["key", "bits"])

        return run

    sample = distinct.where("pmod(xxhash64(bits), 16) = 0").mapInArrow(keyed({}), "key long, bits long")
    total = distinct.count()
    # At most MAX_FREQUENT keys can have this many fingerprints, since each has at most 90 keys.
    least = max(cell, 90 * total // MAX_FREQUENT)
    counts = sample.groupBy("key").count().where(F.col("count") * 16 > least).collect()
    frequent = {r["key"] >> 25: min(5000, -(-16 * r["count"] // cell)) for r in counts}
    dealt = distinct.mapInArrow(keyed(frequent), "key long, bits long").repartition("key").sortWithinPartitions("key")
    return dealt.mapInArrow(lambda batches: _links_of_runs(batches, max_bits), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``bits`` and ``component_id`` of every document.

    The component is named by the smallest ``doc_id`` that can be reached over links of at most
    ``max_bits`` differing bits. Null and empty texts have fingerprint 0 and are linked like any
    other; repeated rows stay repeated; an empty table gives no rows. Only a null ``doc_id`` can
    have a null component, namely where no document linked to it has an id.
    """
    marked = saved(fingerprints(docs, shingle_words), "fingerprints")
    distinct = saved(marked.groupBy("bits").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    members = connected_components(fingerprint_links(distinct.select("bits"), max_bits))
    linked = distinct.join(members, distinct["bits"] == members["node"]).select("bits", "root", "first")
    named = linked.join(linked.groupBy("root").agg(F.min("first").alias("least")), "root").select("bits", "least")
    groups = distinct.join(named, "bits", "left").select("bits", F.coalesce("least", "first").alias("component_id"))
    # Read from a table, both sides of the join are shuffled for it, so that Spark can split a frequent fingerprint.
    groups = saved(groups, "fingerprint-groups")
    return marked.join(groups, "bits").select("doc_id", "bits", "component_id")


def one_per_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document kept of each group of near-duplicates, the one with the smallest ``doc_id``.

    Rows that repeat that ``doc_id`` stay; so do rows without an id, which nothing can name.
    """
    groups = near_duplicates(docs, shingle_words, max_bits)
    gone = groups.where("doc_id != component_id").select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(documents(spark, base_dir), shingle_words=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
