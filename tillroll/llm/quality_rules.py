"""Rules that keep or reject documents by their words, without any model of meaning.

Beside plain counts (words, symbols, repeated lines and passages), every text is scored by the
log-likelihood ratio of two multinomials over hashed n-grams: one of texts known to be good, one of
the whole corpus. The n-grams are pairs of successive word endings, which follow grammar and
punctuation more than topic. Divided by their number, the ratio tells texts that read like the
corpus's noise from those that read like the good ones, at any length.
"""

from __future__ import annotations

import json
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import documents, id_and_text, saved
from tillroll.llm.shingles import shingle_hashes, words

#: Cells that n-grams are hashed to.
CELLS = 1 << 14
#: Words of the passages whose repetition counts.
PASSAGE = 5
#: Mean log-likelihood ratio from which a text is kept.
LEAST_RATIO = -0.15


def _pairs(endings: str) -> Column:
    """Cell of every pair of successive word endings, the text's start and end included."""
    edge = F.array(F.lit(""))
    return F.zip_with(F.concat(edge, endings), F.concat(endings, edge), lambda a, b: F.xxhash64(a, b).bitwiseAND(F.lit(CELLS - 1)).cast("int"))


def text_measures(docs: DataFrame) -> DataFrame:
    """Per document the counts that the rules use, and ``pairs``, the cells of its n-grams.

    Null texts are empty. Repeated rows stay repeated, an empty table gives no rows.
    """
    texts = id_and_text(docs).withColumn("words", words(F.col("text")))
    texts = texts.withColumn("passages", shingle_hashes("words", PASSAGE)).withColumn("endings", F.transform("words", lambda w: F.substring(w, -2, 2)))
    lines = F.filter(F.split("text", "\n"), lambda x: F.rlike(x, F.lit(r"[^\x20\x09-\x0D]")))
    # Sorting costs more than telling whether any passage repeats, which most texts don't.
    repeats = F.size(F.array_distinct("passages")) < F.size("passages")
    placed = F.transform("passages", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    counted = texts.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        F.when(repeats, F.sort_array(placed)).alias("sorted"),
        _pairs("endings").alias("pairs"),
    )

    def same(a: Column, b: Column) -> Column:
        return F.coalesce(F.get("sorted", a)["h"] == F.get("sorted", b)["h"], F.lit(False))

    repeated = F.transform("sorted", lambda s, k: F.when(same(k, k - 1) | same(k, k + 1), s["i"]))
    covered = F.aggregate(
        F.sort_array(F.filter(repeated, lambda i: i.isNotNull())),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda a, i: F.struct((i + PASSAGE).alias("end"), (a["n"] + i + PASSAGE - F.greatest(i, a["end"])).alias("n")),
        lambda a: a["n"],
    )
    return counted.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        "pairs",
    )


def ratios(measures: DataFrame, trusted: DataFrame) -> list[float]:
    """Log-likelihood ratio of every cell: how much likelier it is in ``trusted`` documents than in all.

    ``trusted`` holds ``doc_id`` and must be small enough to send to every task. Counts cover all
    documents. The corpus's own shares smooth the smaller counts, so that rare cells say little.
    """
    good = F.broadcast(trusted.select("doc_id", F.lit(1).alias("good")).distinct())
    cells = measures.select("doc_id", F.explode("pairs").alias("cell")).join(good, "doc_id", "left")
    rows = cells.groupBy("cell").agg(F.count("*").alias("raw"), F.count("good").alias("good")).collect()
    raw, seen = {r["cell"]: r["raw"] for r in rows}, {r["cell"]: r["good"] for r in rows}
    if not sum(seen.values()):
        return [0.0] * CELLS
    share = [(raw.get(c, 0) + 1) / (sum(raw.values()) + CELLS) for c in range(CELLS)]
    total = sum(seen.values()) + CELLS
    return [log((seen.get(c, 0) + CELLS * p) / total / p) for c, p in enumerate(share)]


def verdicts(measures: DataFrame, ratio: list[float], least_ratio: float = LEAST_RATIO) -> DataFrame:
    """``measures`` with the mean ``ratio`` of each text, ``base_failed`` by the plain rules, and ``kept``."""
    table = F.from_json(F.lit(json.dumps(ratio)), "array<double>")
    mean = F.aggregate("pairs", F.lit(0.0), lambda a, c: a + F.get(table, c)) / F.size("pairs")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rows = measures.withColumn("ratio", mean).withColumn("base_failed", failed).drop("pairs")
    return rows.withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= least_ratio))


def good_sample(labels: DataFrame, most: int = 20_000) -> DataFrame:
    """At most ``most`` ids of documents labelled as good, chosen by a hash of the id."""
    return labels.where("quality = 1").select("doc_id").dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs, labels = documents(spark, base_dir), spark.read.parquet(f"{base_dir}/labels.parquet")
    measures = saved(text_measures(docs), "text-measures")
    return verdicts(measures, ratios(measures, good_sample(labels)))
