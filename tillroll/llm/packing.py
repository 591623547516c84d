"""Packing documents into training sequences of a fixed length by minimum bin slack.

Sequences are planned on the table of piece lengths alone, which has at most one line per length
whatever the number of documents. For each sequence the longest piece left is taken, and a subset
sum over the other lengths, with one bit per reachable total, finds the combination that fills the
rest best. The combination is then removed as often as the pieces allow, so the plan is short too.
Pieces take their places in the plan by their running number among the pieces of equal length.
"""

from __future__ import annotations

import json
import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import documents, id_and_text, saved

#: Words whose ids each task remembers at most.
REMEMBERED = 1_000_000

#: How the vocabulary's pieces are found in a text: contractions, then runs of letters, digits or
#: other signs with at most one space before them, then white space.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_signs() -> dict[str, int]:
    """The printable sign that stands for each byte in a byte-level vocabulary, and the byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    signs = {chr(b): b for b in shown}
    return signs | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in shown)}


class WordIds(dict):
    """Token ids, as little-endian 32-bit numbers, of texts' words by a byte-level BPE file.

    A token never holds a single space or line feed between two words except as its first sign, so
    words can be encoded apart and remembered. The encoder takes its vocabulary from the
    ``tokenizers`` file and gives the ids that library gives.
    """

    def __init__(self, path: str) -> None:
        import tiktoken

        with open(path, encoding="utf-8") as f:
            held = json.load(f)
        signs = _byte_signs()
        special = {t["content"]: t["id"] for t in held["added_tokens"]}
        ranks = {bytes(signs[c] for c in t): n for t, n in held["model"]["vocab"].items() if t not in special}
        self.special = list(special)
        self.encoder = tiktoken.Encoding("file", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> bytes:
        return np.array(self.encoder.encode(text, allowed_special="all"), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[word] = self.encode(word if word.startswith("\n") else " " + word)
        return ids

    def of_text(self, text: str) -> bytes:
        words = text.split()
        if not words or len(text) != sum(map(len, words)) + len(words) - 1:
            return self.encode(text)  # white space at an end, or several signs of it together
        first, *rest = text.replace("\n", " \n").split(" ")
        return self.encode(first) + b"".join(map(self.__getitem__, rest))


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Every document's pieces: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``ids``-free.

    ``task`` and ``nth`` number the pieces of equal length that one task made. A document is its
    token ids and ``end_id``; longer ones are cut so that all pieces but the first are full.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, seen, words = TaskContext.get().partitionId(), Counter(), WordIds(tokenizer)
        for batch in batches:
            rows, out = [], []
            for k, text in enumerate(batch["text"]):
                ids = words.of_text(text.as_py()) + np.array([end_id], "<u4").tobytes()
                n = len(ids) // 4
                at, end, piece = 0, n % capacity or capacity, 0
                while at < n:
                    nth = seen[end - at]
                    seen[end - at] += 1
                    rows.append(k)
                    out.append((piece, at, end - at, zlib.crc32(ids[4 * at : 4 * end]), task, nth))
                    at, end, piece = end, end + capacity, piece + 1
            numbers = np.array(out, np.int64).reshape(-1, 6)
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
            columns = [pa.array(numbers[:, c]).cast(kind) for c, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(rows, pa.int64())), *columns], ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"])

    texts = id_and_text(docs)
    doc_id = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(cut, f"doc_id {doc_id}, piece int, start long, length long, ids_crc32 long, task int, nth long")


def fullest(available: list[tuple[int, int]], room: int) -> Counter:
    """Of ``available`` (length, count), longest first, the lengths whose sum comes closest to ``room`` from below.

    Among equally full combinations it takes one that uses long pieces.
    """
    reachable, steps, mask = 1, [], (2 << room) - 1
    for length, count in available:
        left, times = min(count, room // length), 1
        while left:
            take = min(times, left)
            steps.append((length, take, reachable))
            reachable |= (reachable << length * take) & mask
            left, times = left - take, times * 2
        if reachable >> room:
            break
    total, chosen = reachable.bit_length() - 1, Counter()
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += take
            total -= length * take
    return chosen


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Sequences that hold all pieces of ``counts`` (length: pieces): how often, and which (length, pieces)."""
    left, sequences = dict(sorted(counts.items(), reverse=True)), []
    while left:
        longest = next(iter(left))
        left[longest] -= 1
        chosen = fullest([(n, c) for n, c in left.items() if c and n <= capacity - longest], capacity - longest)
        left[longest] += 1
        chosen[longest] += 1
        times = min(left[n] // c for n, c in chosen.items())
        sequences.append((times, sorted(chosen.items(), reverse=True)))
        for n, c in chosen.items():
            left[n] -= times * c
            if not left[n]:
                del left[n]
    return sequences


def _places(sequences: list[tuple[int, list[tuple[int, int]]]]) -> np.ndarray:
    """Rows (length, first, per sequence, sequence, offset): where the pieces of a length go from number ``first`` on."""
    used, rows, sequence = Counter(), [], 0
    for times, chosen in sequences:
        offset = 0
        for length, count in chosen:
            rows.append((length, used[length], count, sequence, offset))
            used[length] += times * count
            offset += length * count
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Place of every piece of every document: ``sequence_id`` and ``offset`` beside the piece's own columns.

    Null and empty texts hold the end id alone. Repeated rows are packed once each. An empty table
    gives no rows. The lengths (at most ``capacity`` of them) pass through the driver, the pieces don't.
    """
    pieces = saved(token_pieces(docs, tokenizer, capacity), "pieces")
    made = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in made.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = _places(plan(counts, capacity))
    starts = places[:, 0] << 40 | places[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (np.asarray(batch[c]) for c in ("length", "number"))
            _, first, each, sequence, offset = places[np.searchsorted(starts, length << 40 | number, "right") - 1].T
            sequence, offset = sequence + (number - first) // each, offset + (number - first) % each * length
            keep = batch.select(names)
            yield pa.RecordBatch.from_arrays([*keep.columns, pa.array(sequence), pa.array(offset)], [*names, "sequence_id", "offset"])

    # One line per length and task: small beside the pieces.
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    made = made.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    numbered = pieces.join(made, ["length", "task"]).withColumn("number", F.col("before") + F.col("nth"))
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in numbered.select(names).schema)
    return numbered.select(*names, "number").mapInArrow(place, f"{fields}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack(documents(spark, base_dir), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2048)
