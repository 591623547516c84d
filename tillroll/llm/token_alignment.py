"""Aligning the tokens of two tokenizers by pointer jumping.

Both tokenizers cut the same bytes, at different places. Every token points to the token farthest to
the right that it overlaps. Following the pointers of all tokens at once, and doubling the distance
with every step, soon brings each of them to the last token of its connected stretch of text. That
token labels the group: the smallest stretch that both tokenizers cut out whole.

Tokens that end together are linked. How often each pair of ids is linked in all texts shows which
token of one vocabulary stands for which of the other.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import documents, id_and_text, saved
from tillroll.llm.packing import WordIds

#: Bytes of text aligned at once; a longer text stands alone.
BLOCK = 1 << 20
#: The most frequent pairs, sent to every task; rarer pairs meet their counts in a join.
FREQUENT = 1 << 18
#: What may stand before an id in a written group: nothing, or the end of an id, a side or a group.
BEFORE = ("", ",", "|", ";")


class PlainWordIds(WordIds):
    """Byte-level ids of a text behind one space; special tokens' strings in it are plain text."""

    def encode(self, text: str) -> bytes:
        return np.array(self.encoder.encode_ordinary(text), "<u4").tobytes()

    def behind_space(self, text: str) -> np.ndarray:
        words = text.split()
        if not words or len(text) != sum(map(len, words)) + len(words) - 1:
            ids = self.encode(" " + text)
        else:
            ids = b"".join(map(self.__getitem__, text.replace("\n", " \n").split(" ")))
        return np.frombuffer(ids, "<u4").astype(np.int64)


class PieceIds:
    """Ids by a piece model, which puts a space before the text, and the bytes that each id stands for."""

    def __init__(self, path: str) -> None:
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(self.model.vocab_size())
        self.bytes = [bytes([int(p[3:-1], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, self.model.id_to_piece(i)) for i in ids)]

    def of_text(self, text: str) -> np.ndarray | None:
        """None if the tokens don't spell a space and the text."""
        ids = self.model.encode(text)
        if b"".join(map(self.bytes.__getitem__, ids)) != b" " + text.encode():
            return None
        return np.array(ids, np.int64)


def terminals(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """The last token of every token's group; tokens are numbered from 0, those of ``b`` behind those of ``a``.

    Both arrays hold rising byte positions after each token and end with the same one.
    """
    to_b = np.searchsorted(b_ends, a_ends)
    to_a = np.searchsorted(a_ends, b_ends)
    own = np.arange(len(b_ends)) + len(a_ends)
    after = np.r_[to_b + len(a_ends), np.where(a_ends[to_a] == b_ends, own, to_a)]
    while True:
        farther = after[after]
        if np.array_equal(farther, after):
            return after
        after = farther


class Aligner:
    """Groups and links of texts under a byte-level vocabulary (a) and a piece model (b)."""

    def __init__(self, byte_level: str, pieces: str) -> None:
        self.a, self.b = PlainWordIds(byte_level), PieceIds(pieces)
        self.a_sizes = np.zeros(self.a.encoder.n_vocab, np.int64)
        for token in self.a.encoder.token_byte_values():
            self.a_sizes[self.a.encoder.encode_single_token(token)] = len(token)
        self.b_sizes = np.array([len(b) for b in self.b.bytes])
        self.ids = max(len(self.a_sizes), len(self.b_sizes))
        self.written = [before + str(i) for before in BEFORE for i in range(self.ids)]

    def align(self, texts: list[str]) -> Iterator[tuple[int, int, int, str, np.ndarray, np.ndarray]]:
        """Per text: tokens of a, tokens of b, groups, their digest, linked pairs (a << 32 | b), and how often each."""
        nothing = np.zeros(0, np.int64)
        cut = [(self.a.behind_space(t), self.b.of_text(t)) if t else (nothing, None) for t in texts]
        cut = [(nothing, nothing) if b is None else (a, b) for a, b in cut]
        a, b = (np.concatenate([c[side] for c in cut] or [nothing]) for side in (0, 1))
        if not len(a):
            yield from ((0, 0, 0, "", nothing, nothing) for _ in texts)
            return
        group = terminals(np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])) - len(a)
        # Written order: by group, a's tokens first. Group numbers rise with the text.
        side = np.repeat([0, 1], [len(a), len(b)])
        order = np.argsort(group * 2 + side, kind="stable")
        ids, group, side = np.r_[a, b][order], group[order], side[order]
        new_group = np.r_[True, group[1:] != group[:-1]]
        new_side = np.r_[True, side[1:] != side[:-1]]
        codes = np.where(new_group, 3, np.where(new_side, 2, 1)) * self.ids + ids
        last_a, last_b = np.flatnonzero(np.r_[new_side[1:], True] & (side == 0)), np.flatnonzero(np.r_[new_group[1:], True])
        pairs = ids[last_a] << 32 | ids[last_b]
        at = made = 0
        for (x, y), end in zip(cut, accumulate(len(x) + len(y) for x, y in cut)):
            if end == at:
                yield 0, 0, 0, "", nothing, nothing
                continue
            codes[at] = ids[at]
            digest = hashlib.sha256("".join(map(self.written.__getitem__, codes[at:end].tolist())).encode()).hexdigest()
            groups = int(new_group[at:end].sum())
            yield len(x), len(y), groups, digest, *np.unique(pairs[made : made + groups], return_counts=True)
            at, made = end, made + groups


def aligned(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Tokens, groups and linked pairs of every document, with a number ``row`` of its own."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_level, pieces)
        for batch in batches:
            sizes = np.cumsum([len(t.as_py()) for t in batch["text"]])
            first = 0
            while first < len(batch):
                last = max(first + 1, int(np.searchsorted(sizes, (sizes[first - 1] if first else 0) + BLOCK, "right")))
                part = batch.slice(first, last - first)
                n_a, n_b, n_groups, digests, pairs, times = zip(*aligner.align(part["text"].to_pylist()))
                numbers = [pa.array(n, pa.int64()) for n in (n_a, n_b, n_groups)]
                lists = [pa.array(v, pa.list_(pa.int64())) for v in (pairs, times)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["row"], *numbers, pa.array(digests), *lists], names)
                first = last

    names = ["doc_id", "row", "n_a", "n_b", "n_groups", "groups_sha256", "pairs", "times"]
    texts = id_and_text(docs).withColumn("row", F.monotonically_increasing_id())
    doc_id = texts.schema["doc_id"].dataType.simpleString()
    fields = f"doc_id {doc_id}, row long, n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<long>, times array<long>"
    return saved(texts.mapInArrow(align, fields), "aligned-tokens")


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, frequent: int = FREQUENT) -> DataFrame:
    """How the tokens of every document align, and how usual its links are in all of ``docs``.

    ``n_best`` links hold the pair that links their piece most often, ties included; ``count_sum`` adds up
    over the links how often their pair is linked anywhere. Documents whose text is null, empty or not
    spelled by its tokens have zeros and an empty digest. Repeated rows count and stay repeated.
    """
    rows = aligned(docs, byte_level, pieces)
    links = rows.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.pairs", "link.times")
    counted = links.groupBy("pairs").agg(F.sum("times").alias("linked"))
    highest = F.max("linked").over(Window.partitionBy(F.col("pairs").bitwiseAND(F.lit((1 << 32) - 1))))
    counted = saved(counted.withColumn("best", F.col("linked") == highest), "linked-pairs")
    usual = counted.orderBy(F.desc("linked"), "pairs").limit(frequent)
    met = links.join(F.broadcast(usual), "pairs", "left")
    # A pair outside the frequent ones is linked too rarely to weigh on one task.
    rare = met.where("linked is null").select("pairs", "row", "times").join(counted, "pairs")
    scores = met.where("linked is not null").unionByName(rare).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("linked")).alias("count_sum")
    )
    scored = rows.drop("pairs", "times").join(scores, "row", "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    return scored.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), *counts, "groups_sha256")


def aligned_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents' tokens by the byte-level vocabulary aligned with those by the piece model."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokens(documents(spark, base_dir), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
