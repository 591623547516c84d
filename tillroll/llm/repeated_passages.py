"""Removing passages that stand in more than one place, by a growing family of suffix arrays.

A byte goes if some string of ``length`` bytes that covers it also starts anywhere else. Suffixes of
all positions would be many times the corpus, so texts are first cut into runs of start positions
whose strings share an anchor (see ``anchors``): equal strings always have equal anchors, and most
anchors occur once. Of the rest, runs that are equal as a whole repeat in full. Only what differs
somewhere, such as an edited copy or the edge of a quoted passage, goes to the suffix arrays.

Each task there owns some anchors. A new batch of runs gets a suffix array, which is scanned against
every existing level for suffixes that agree over ``length`` bytes; then it becomes a level itself,
and levels of about equal size are merged, so their number grows with the logarithm of the runs.
Suffixes stand in the order of a 64-bit digest of their first ``length`` bytes, which is all that
brings equal ones together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.anchors import anchored_runs
from tillroll.llm.common import blocks, documents, id_and_text, prefix_hash, saved, span_hash, text_bytes

LENGTH = 200
GRAM = 48
#: Runs of one anchor that a task takes; more are split by their suffixes.
SHARE = 20_000
#: Runs of one anchor that a task gives their role; more are dealt to several tasks.
PART = 5_000
#: Anchors that the table of frequent anchors holds at most.
MAX_FREQUENT = 100_000
_BLOCK = 1 << 22
RUN_FIELDS = "anchor long, digest long, row long, first int, last int, part int"

#: What a run is for: it repeats as a whole; it does and also stands in the suffix arrays for all its
#: equals; or it is the only one of its kind and must be looked up there.
WHOLE, MODEL, SINGLE = 0, 1, 2


def _runs(batches: Iterator[pa.RecordBatch], length: int, gram: int, ways: dict[int, int]) -> Iterator[pa.RecordBatch]:
    """Anchor, digest, row and start positions of every run, and its part if ``ways`` splits the anchor, else -1."""
    split = np.array(sorted(ways), np.int64)
    parts = np.array([ways[a] for a in split.tolist()], np.int64)
    for batch in batches:
        data, offsets = text_bytes(batch["text"])
        rows = np.asarray(batch["row"])
        found = []
        for k in np.flatnonzero(np.diff(offsets) >= length).tolist():
            text = data[offsets[k] : offsets[k + 1]]
            # A very long text is read in parts that overlap by all but one byte of a string.
            for low in range(0, len(text) - length + 1, _BLOCK):
                part = text[low : low + _BLOCK + length - 1]
                first, last, _, anchor = anchored_runs(part, length, gram)
                digest = span_hash(prefix_hash(part), first, last + length)
                found.append((anchor.view(np.int64), digest.view(np.int64), np.full(len(first), rows[k]), first + low, last + low))
            if len(found) >= 1000:
                yield _batch(found, split, parts)
                found = []
        if found:
            yield _batch(found, split, parts)


def _batch(found: list[tuple[np.ndarray, ...]], split: np.ndarray, parts: np.ndarray) -> pa.RecordBatch:
    anchor, digest, row, first, last = (np.concatenate(c) for c in zip(*found))
    part = np.full(len(anchor), -1, np.int32)
    if len(split):
        at = np.minimum(np.searchsorted(split, anchor), len(split) - 1)
        # The start deals out the runs of a text that repeats itself.
        part = np.where(split[at] == anchor, (row + first) % parts[at], -1)
    columns = [pa.array(c) for c in (anchor, digest, row, *(c.astype(np.int32) for c in (first, last, part)))]
    return pa.RecordBatch.from_arrays(columns, ["anchor", "digest", "row", "first", "last", "part"])


def _roles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs whose anchor repeats, with their role. Rows come sorted by anchor and digest.

    Of a split anchor other runs may stand in other tasks, so each part sends a model or single run
    of every kind to the suffix arrays, where the parts meet.
    """
    held, before, earlier = None, None, False  # the last row so far, the one before it, and whether other digests precede
    for batch in _and_end(batches):
        rows = [np.asarray(c) for c in batch.columns] if batch is not None else [np.zeros(0, np.int64)] * 6
        if held is not None:
            rows = [np.r_[h, c] for h, c in zip(held, rows)]
        n = len(rows[0]) - (batch is not None)
        if n < 1:
            held = rows if len(rows[0]) else held
            continue
        anchor, digest = rows[0], rows[1]
        same_anchor = np.r_[before is not None and before[0] == anchor[0], anchor[1:] == anchor[:-1], False]
        same = same_anchor & np.r_[before is not None and before[1] == digest[0], digest[1:] == digest[:-1], False]
        # Whether other digests of the anchor come before a row's own digest.
        starts = np.where(same[:-1], -1, np.arange(len(anchor)))
        start = np.maximum.accumulate(starts)
        preceded = np.where(start < 0, earlier, same_anchor[np.maximum(start, 0)])
        repeats, last_of_kind = same[:-1] | same[1:], ~same[1:]
        mixed = preceded | same_anchor[1:] | (rows[5] >= 0)
        role = np.where(repeats, np.where(last_of_kind & mixed, MODEL, WHOLE), SINGLE)
        keep = (repeats | mixed)[:n]
        before, earlier = (anchor[n - 1], digest[n - 1]), bool(preceded[n - 1])
        held = [c[n:] for c in rows]
        out = [pa.array(c[:n][keep]) for c in (*(rows[k] for k in (0, 2)), *(rows[k].astype(np.int32) for k in (3, 4)), role.astype(np.int32))]
        yield pa.RecordBatch.from_arrays(out, ["anchor", "row", "first", "last", "role"])


def _and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


class SuffixLevels:
    """Sorted arrays of suffixes, each about twice as large as the next or more."""

    def __init__(self) -> None:
        self.levels: list[list[np.ndarray]] = []  # digest, row, start (-1: found already, or nobody asks)

    def add(self, digests: np.ndarray, rows: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Take in a batch of suffixes; returns row and start of those now known to repeat, each once."""
        order = np.argsort(digests, kind="stable")
        digests, rows, starts = digests[order], rows[order], starts[order]
        new = np.r_[True, digests[1:] != digests[:-1]][: len(digests)]
        group = np.cumsum(new) - 1
        repeats = np.bincount(group, minlength=1)[group] > 1 if len(group) else np.zeros(0, bool)
        known = np.zeros(len(digests), bool)
        out = []
        for held in self.levels:
            at = np.minimum(np.searchsorted(held[0], digests), len(held[0]) - 1)
            match = held[0][at] == digests
            known |= match
            at = np.unique(at[match])
            at = at[held[2][at] >= 0]
            out.append((held[1][at], held[2][at]))
            held[2][at] = -1
        repeats |= known
        asked = repeats & (starts >= 0)
        out.append((rows[asked], starts[asked]))
        fresh = new & ~known
        if fresh.any():
            self.levels.append([digests[fresh], rows[fresh], np.where(repeats, -1, starts)[fresh]])
            while len(self.levels) > 1 and len(self.levels[-2][0]) < 2 * len(self.levels[-1][0]):
                a, b = self.levels.pop(), self.levels.pop()
                merged = [np.concatenate(c) for c in zip(b, a)]
                order = np.argsort(merged[0], kind="stable")  # merges the two sorted halves
                self.levels.append([c[order] for c in merged])
        return np.concatenate([r for r, _ in out]), np.concatenate([s for _, s in out])


def _search(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Spans of single runs that repeat, from the runs' bytes."""
    levels = SuffixLevels()
    for batch in batches:
        data, offsets = text_bytes(batch["bytes"])
        row, first, role, share, shares = (np.asarray(batch[c]) for c in ("row", "first", "role", "share", "shares"))
        for a, b in blocks(offsets, _BLOCK):
            part, at = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
            n = np.diff(at) - length + 1
            own = np.repeat(np.arange(b - a), n)
            nth = np.arange(len(own)) - np.repeat(np.cumsum(n) - n, n)
            start = at[own] + nth
            digests = span_hash(prefix_hash(part), start, start + length)
            mine = (digests % shares[a:b][own].astype(np.uint64)) == share[a:b][own].astype(np.uint64)
            starts = np.where(role[a:b] == SINGLE, first[a:b], -1)[own]
            rows, found = levels.add(digests[mine], row[a:b][own][mine], np.where(starts < 0, -1, starts + nth)[mine])
            if len(rows):
                order = np.lexsort((found, rows))
                rows, found = rows[order], found[order]
                begin = np.flatnonzero(np.r_[True, (rows[1:] != rows[:-1]) | (found[1:] != found[:-1] + 1)])
                end = found[np.r_[begin[1:], len(rows)] - 1] + length
                yield pa.RecordBatch.from_arrays([pa.array(rows[begin]), pa.array(found[begin]), pa.array(end)], ["row", "start", "end"])


def _ways(texts: DataFrame, length: int, gram: int) -> dict[int, int]:
    """Into how many parts the runs of frequent anchors are dealt, estimated from a sixteenth of the texts.

    That only decides which task sees a run first, not what is found.
    """
    sample = texts.where("pmod(row, 16) = 0").select("row", "text").mapInArrow(lambda b: _runs(b, length, gram, {}), RUN_FIELDS)
    counts = sample.groupBy("anchor").count().where(F.col("count") * 16 > PART)
    return {r["anchor"]: -(-16 * r["count"] // PART) for r in counts.orderBy(F.desc("count")).limit(MAX_FREQUENT).collect()}


def repeated_spans(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """Every document with the byte spans to remove: ``doc_id``, ``text`` and ``spans`` (start, end), in any order, overlapping.

    ``text`` is null where there are no spans, and ``sha256`` and ``n_bytes`` then describe the whole text.
    Null texts are empty. Repeated rows are repeated texts, so they lose all that is long enough.
    """
    # Names a text within the job; equal rows share it, which gives each the same spans.
    texts = id_and_text(docs).withColumn("row", F.xxhash64("doc_id", "text"))
    ways = _ways(texts, length, gram)
    runs = texts.select("row", "text").mapInArrow(lambda b: _runs(b, length, gram, ways), RUN_FIELDS)
    runs = runs.repartition("anchor", "part").sortWithinPartitions("anchor", "digest")
    marks = saved(runs.mapInArrow(_roles, "anchor long, row long, first int, last int, role int"), "repeated-runs")

    by_text = marks.distinct().groupBy("row").agg(F.collect_list(F.struct("anchor", "first", "last", "role")).alias("marks"))
    marked = texts.join(by_text, "row", "left")
    marked = saved(marked.select("doc_id", "row", "marks", F.when(F.col("marks").isNotNull(), F.col("text")).alias("text"),
                                 F.when(F.col("marks").isNull(), F.sha2("text", 256)).alias("sha256"), F.octet_length("text").cast("long").alias("n_bytes")), "marked-texts")  # fmt: off

    searched = marks.where(F.col("role") != WHOLE)
    least = max(SHARE, searched.count() // MAX_FREQUENT)
    frequent = {r["anchor"]: -(-r["count"] // SHARE) for r in searched.groupBy("anchor").count().where(F.col("count") > least).collect()}

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row, text, own in zip(*(batch[c].to_pylist() for c in ("row", "text", "marks"))):
                raw = text.encode()
                for m in own:
                    if m["role"] != WHOLE:
                        shares = frequent.get(m["anchor"], 1)
                        out += [(m["anchor"], row, m["first"], m["role"], k, shares, raw[m["first"] : m["last"] + length]) for k in range(shares)]
                if len(out) > 20_000:
                    yield _content_batch(out)
                    out = []
            if out:
                yield _content_batch(out)

    fields = "anchor long, row long, first int, role int, share int, shares int, bytes binary"
    dealt = marked.where("exists(marks, m -> m.role != 0)").select("row", "text", "marks").mapInArrow(contents, fields)
    found = dealt.repartition("anchor", "share").mapInArrow(lambda b: _search(b, length), "row long, start long, end long")
    found = found.distinct().groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("found"))
    whole = F.transform(F.filter("marks", lambda m: m["role"] != SINGLE), lambda m: F.struct(m["first"].cast("long").alias("start"), (m["last"] + length).cast("long").alias("end")))
    none = F.array().cast("array<struct<start: bigint, end: bigint>>")
    spans = F.concat(F.coalesce(whole, none), F.coalesce("found", none))
    return marked.join(found, "row", "left").select("doc_id", "text", "sha256", "n_bytes", spans.alias("spans"))


def _content_batch(out: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.binary())
    names = ["anchor", "row", "first", "role", "share", "shares", "bytes"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)


def without_repeats(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """Per document ``n_bytes``, ``n_removed``, ``n_spans`` (maximal runs of removed bytes) and ``kept_sha256``."""
    spans = repeated_spans(docs, length, gram)
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, runs, digests = [], [], []
            for text, digest, own in zip(*(batch[c] for c in ("text", "sha256", "spans"))):
                if not text.is_valid:
                    removed.append(0), runs.append(0), digests.append(digest.as_py())
                    continue
                raw = np.frombuffer(text.as_py().encode(), np.uint8)
                edges = np.zeros(len(raw) + 1, np.int64)
                for span in own.as_py():
                    edges[span["start"]] += 1
                    edges[span["end"]] -= 1
                gone = np.cumsum(edges[:-1]) > 0
                removed.append(int(gone.sum()))
                runs.append(int(np.count_nonzero(gone & ~np.r_[False, gone[:-1]])))
                digests.append(hashlib.sha256(raw[~gone].tobytes()).hexdigest())
            columns = [pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(digests, pa.string())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], *columns], names)

    doc_id = spans.schema["doc_id"].dataType.simpleString()
    return spans.mapInArrow(cut, f"doc_id {doc_id}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def passage_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that also stand elsewhere."""
    return without_repeats(documents(spark, base_dir), LENGTH)
