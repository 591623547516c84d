"""Document quality by votes of the nearest labelled documents in a latent-semantic space.

A text's terms are the triples of neighbouring character classes (lower case, capital, digit, line
end, each group of signs) and repeats of recent words. They tell prose from tables, shouting,
symbol noise and stuttering in any language. Labelled texts give term weights and, by a singular
value decomposition, the latent directions. Every document is compared by cosine with every
labelled vector, in blocks, and the labels of the closest ones are averaged by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import blocks, documents, id_and_text, prefix_hash, span_hash, text_bytes, word_spans

#: Characters of each class but lower case (class 0, with all bytes beyond ASCII) and control signs (15).
CLASSES = {1: "ABCDEFGHIJKLMNOPQRSTUVWXYZ", 2: "0123456789", 3: " ", 4: "\n\r\t\v\f", 5: ".", 6: ",", 7: "!?", 8: "|",
           9: "#*$%&<>", 10: "\"'`", 11: "-_", 12: "@+=~^", 13: "/\\:;", 14: "()[]{}"}  # fmt: off
_END = 4
TRIPLES = 16**3
#: Distances at which a word's repeat counts as a term.
REPEATS = (1, 2, 3)
TERMS = TRIPLES + len(REPEATS)
#: Score from which a document counts as good.
LEAST_SCORE = 0.3
_BLOCK = 1 << 22


def _classes() -> np.ndarray:
    table = np.zeros(256, np.int16)
    table[:32] = table[127] = 15
    for number, signs in CLASSES.items():
        table[list(signs.encode())] = number
    return table


def term_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Counts of every term (columns) in every text (rows). Each text counts as if line ends stood around it."""
    n = len(offsets) - 1
    padded = np.full(len(data) + 2 * n, _END, np.int16)
    text_of = np.repeat(np.arange(n), np.diff(offsets))
    padded[np.arange(len(data)) + 2 * text_of + 1] = _classes()[data]
    padded = np.r_[padded, np.full(2, _END, np.int16)]
    triples = padded[:-2].astype(np.int64) * 256 + padded[1:-1] * 16 + padded[2:]
    owner = np.repeat(np.arange(n), np.diff(offsets) + 2)
    counts = np.bincount(owner * TERMS + triples, minlength=n * TERMS).reshape(n, TERMS)
    starts, ends, text = word_spans(np.isin(data, np.frombuffer(b" \t\n\v\f\r", np.uint8)), offsets)
    words = span_hash(prefix_hash(data), starts, ends)
    for k, back in enumerate(REPEATS):
        same = (words[back:] == words[:-back]) & (text[back:] == text[:-back])
        counts[:, TRIPLES + k] = np.bincount(text[back:][same], minlength=n)
    return counts


@dataclass(frozen=True)
class Votes:
    """Labelled vectors and what it takes to bring other texts into their space."""

    terms: np.ndarray  # the terms that labelled texts hold
    weights: np.ndarray  # from weighted terms to latent directions
    vectors: np.ndarray  # unit vectors of labelled texts
    labels: np.ndarray
    neighbours: int
    prior: float

    def vectors_of(self, counts: np.ndarray) -> np.ndarray:
        return _unit(_unit(np.log1p(counts[:, self.terms]).astype(np.float32)) @ self.weights)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Mean label of the nearest labelled texts, weighted by similarity; between 0 and 1."""
        if not len(self.labels):
            return np.full(len(counts), self.prior)
        near = self.vectors_of(counts) @ self.vectors.T
        k = min(self.neighbours, len(self.labels))
        best = np.argpartition(near, -k, axis=1)[:, -k:]
        # A high power lets a close neighbour outvote several distant ones.
        votes = np.maximum(np.take_along_axis(near, best, axis=1), 1e-3).astype(np.float64) ** 16
        return (votes * self.labels[best]).sum(axis=1) / votes.sum(axis=1)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = 1500, dimensions: int = 48, neighbours: int = 15) -> Votes:
    """Votes of at most ``per_class`` labelled documents of each class, chosen by a hash of their ids.

    ``labels`` holds ``doc_id`` and the 0/1 column ``label``; rows with a null in either are left out.
    The bound fixes the size of everything that passes through the driver or is sent to tasks.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
    chosen = None
    for value in (0, 1):
        some = known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        chosen = some if chosen is None else chosen.union(some)
    texts = id_and_text(docs).join(F.broadcast(chosen), "doc_id").select("label", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            for a, b in blocks(offsets, _BLOCK):
                counts = term_counts(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                held = [np.flatnonzero(row) for row in counts]
                terms = pa.array(held, pa.list_(pa.int32()))
                numbers = pa.array([row[at] for row, at in zip(counts, held)], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([batch["label"][a:b], terms, numbers], ["label", "terms", "numbers"])

    rows = texts.mapInArrow(count, "label int, terms array<int>, numbers array<long>").toArrow().sort_by("label")
    y = np.asarray(rows["label"], np.float64)
    counts = np.zeros((len(y), TERMS), np.float32)
    for k in range(len(y)):
        counts[k, rows["terms"][k].as_py()] = rows["numbers"][k].as_py()
    terms = np.flatnonzero(counts.any(axis=0))
    if not len(y):
        return Votes(terms, np.zeros((0, 0), np.float32), np.zeros((0, 0), np.float32), y, neighbours, 0.5)
    rarity = np.log(1 + len(y) / (counts[:, terms] > 0).sum(axis=0)).astype(np.float32)
    weighted = _unit(np.log1p(counts[:, terms])) * rarity
    _, _, directions = np.linalg.svd(weighted, full_matrices=False)
    weights = (rarity[:, None] * directions[:dimensions].T).astype(np.float32)
    votes = Votes(terms, weights, np.zeros((0, 0), np.float32), y, neighbours, float(y.mean()))
    return Votes(terms, weights, votes.vectors_of(counts), y, neighbours, votes.prior)


def _score(sent: Broadcast[Votes]) -> Column:
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        found = [np.zeros(0)]
        for a, b in blocks(offsets, _BLOCK):
            for c in range(a, b, 256):
                d = min(c + 256, b)
                found.append(sent.value.score(term_counts(data[offsets[c] : offsets[d]], offsets[c : d + 1] - offsets[c])))
        return pa.array(np.concatenate(found), pa.float64())

    return score("text")


def scores(docs: DataFrame, votes: Votes) -> DataFrame:
    """``doc_id`` and ``score`` of every document.

    Null and empty texts are scored like any other (by the line ends around them). Repeated rows
    stay repeated, an empty table gives no rows. Without labelled documents every score is 0.5.
    """
    return docs.select("doc_id", _score(docs.sparkSession.sparkContext.broadcast(votes)).alias("score"))


def good_documents(docs: DataFrame, votes: Votes, least: float = LEAST_SCORE) -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more."""
    return docs.where(_score(docs.sparkSession.sparkContext.broadcast(votes)) >= least)


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learned without a fifth of the labels."""
    docs, labels = documents(spark, base_dir), spark.read.parquet(f"{base_dir}/labels.parquet")
    scored = scores(docs, fit(docs, labels.where(~_held_out())))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))
