"""Finding license notices in documents by MinHash bands over overlapping windows.

A notice may be a few words in a long text, so texts are compared window by window. Windows come in
lengths of powers of two, each twice as long as the notices it is for, and overlap by half: a notice
always lies whole in one of them and makes up over a quarter of it. With BANDS bands of one MinHash
each, a window that holds four fifths of a notice shares a band with it with a probability of over
0.999. Notices retrieved that way are then checked by the exact share of their shingles in the window.

Declarations of fewer words than a shingle, such as SPDX tags, are a single shingle of their own length.
A window of one shingle has that shingle as its smallest in every band, so they are looked up directly.
"""

from __future__ import annotations

import json
from functools import reduce
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import documents, id_and_text, saved
from tillroll.llm.shingles import shingle_hashes, words

WORDS = 5
BANDS = 40
#: Share of a notice's shingles that a window must hold.
LEAST_SHARE = 0.8
#: Shingles, at about, that one pass over the documents looks for; they are sent to every task.
MOST_SHINGLES = 200_000

#: Short notices by which texts declare their license.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
}

#: Names by which short wordings call a license.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License"],
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    **{
        f"{short}-{version}": [f"GNU {kind}General Public License{form}{version.removesuffix('.0')}" for form in (", version ", " v")]
        + [f"GNU {kind}General Public License v{version}", f"GNU {short} v{version.removesuffix('.0')}", f"GNU {short} version {version.removesuffix('.0')}", f"{short}v{version.removesuffix('.0')} License", f"{short}-{version} License"]
        for short, kind, version in (("GPL", "", "2.0"), ("GPL", "", "3.0"), ("LGPL", "Lesser ", "2.1"), ("LGPL", "Lesser ", "3.0"), ("AGPL", "Affero ", "3.0"))
    },
}
#: What short names follow, so that a wording has five words.
STARTS = ("terms of", *(f"{verb} under" for verb in ("licensed", "released", "distributed", "available", "published", "provided", "is", "are")))

#: Kinds of Creative Commons licenses, with the words for them.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def declarations() -> list[tuple[str, str]]:
    """License and text of short declarations: SPDX tags, license fields and Creative Commons names."""
    out = []
    for license in [*NAMES, "CC0-1.0", *(f"CC-{kind}-4.0" for kind in CREATIVE_COMMONS)]:
        forms = [license]
        if "GPL" in license:
            forms += [f"{license}-only", f"{license}-or-later", license.replace("-", "v").removesuffix(".0")]
        out += [(license, f"{start} {form}") for form in forms for start in ("SPDX-License-Identifier:", "License:", "Licence:", "licensed under", "released under")]
    for kind, name in CREATIVE_COMMONS.items():
        out += [(f"CC-{kind}-4.0", text) for text in (f"CC {kind} 4.0", f"CC-{kind}-4.0", f"Creative Commons {name} 4.0")]
    return [*out, ("CC0-1.0", "CC0 1.0")]


def templates() -> list[tuple[str, str]]:
    """License and text of the common licenses' full texts, standard headers and short wordings."""
    texts = [(f.name.removesuffix(".txt").removesuffix(".header"), f.read_text("utf-8")) for f in files("tillroll.llm").joinpath("license_texts").iterdir()]
    texts += [*declarations(), *NOTICES.items(), ("GPL-2.0", NOTICES["GPL-3.0"].replace("version 3", "version 2"))]
    for license, names in NAMES.items():
        for name in names:
            # Of up to eight words, none may differ; so another version is never taken for this one.
            n = len(name.split())
            texts += [(license, f"{start} the {name}") for start in STARTS] if n < 3 else [(license, f"{'under ' if n < 7 else ''}the {name}")]
    return sorted(set(texts))


def _plain(text: Column) -> Column:
    """Lower case, with signs other than letters, digits and white space left out."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\x20\x09-\x0D]+", "")


def _bands(shingles: Column) -> Column:
    """The smallest of the shingles' hashes under each of the bands' hash functions."""
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda b: F.array_min(F.transform(shingles, lambda h: F.xxhash64(h, b))))


def notice_table(spark: SparkSession, notices: dict[str, str] | list[tuple[str, str]]) -> DataFrame:
    rows = [{"license": k, "text": v} for k, v in (notices.items() if isinstance(notices, dict) else notices)]
    return spark.sql("SELECT inline(from_json(:notices, 'array<struct<license: string, text: string>>'))", args={"notices": json.dumps(rows)})


def _among(value: Column, held: list[int]) -> Column:
    """Whether ``value`` is one of ``held``, by a constant hash table; ``isin`` takes far too long to plan for so many."""
    table = [[] for _ in range(1 << len(held).bit_length())]
    for h in held:
        table[h % len(table)].append(h)
    own = F.get(F.from_json(F.lit(json.dumps(table)), "array<array<bigint>>"), value.bitwiseAND(F.lit(len(table) - 1)).cast("int"))
    return F.array_contains(own, value)


def find_licenses(docs: DataFrame, notices: DataFrame) -> DataFrame:
    """``doc_id``, ``license``, ``word`` (the first window's first word) and ``share`` for every license in a document.

    ``notices`` holds ``license`` and ``text``, any number of texts for a license; notices of fewer
    than five words must stand unchanged. Null and empty texts hold none. Rows that repeat a ``doc_id``
    count as one document. ``share`` is the largest share of a notice's shingles in one window. Of
    licenses with similar texts, only those count whose own words are there too. Very many notices are
    searched for in several passes over ``docs``.
    """
    # The number also keeps the words from being split again for every shingle.
    known = notices.select("license", words(_plain(F.col("text"))).alias("words"), F.monotonically_increasing_id().alias("number")).where(F.size("words") > 0)
    whole = F.array(_run(F.lit(0), WORDS - 1))
    known = known.withColumn("notice", F.when(F.size("words") < WORDS, whole).otherwise(F.array_distinct(shingle_hashes("words", WORDS))))
    # Half the window's length: the smallest power of two that holds the notice.
    known = known.withColumn("half", F.pow(F.lit(2), F.ceil(F.log2(F.size("notice")))).cast("int"))
    known = saved(known, "license-notices")
    passes = 1 + (known.agg(F.sum(F.size("notice"))).first()[0] or 0) // MOST_SHINGLES
    found = [_found(docs, known.where(F.pmod(F.xxhash64("number"), F.lit(passes)) == k)) for k in range(passes)]
    best = reduce(DataFrame.union, found).groupBy("doc_id").agg(F.collect_list("held").alias("all"))
    return best.select("doc_id", F.inline(F.filter("all", _has_own_words))).groupBy("doc_id", "license").agg(F.min("word").alias("word"), F.max("share").alias("share"))


def _run(start: Column, size: int) -> Column:
    """Hash of the ``size`` entries of ``words`` from ``start`` on, or of those that there are."""
    return F.xxhash64(*(F.get(F.col("words"), (start + k).cast("int")) for k in range(size)))


def _found(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id`` and the notice ``held``, with the place and share found, for every notice of ``known``."""
    short = known.where(F.size("words") < WORDS).select("number", "license", F.size("words").alias("size"), F.col("words")[0].alias("start"), F.col("notice")[0].alias("sign"))
    brief = short.collect()
    known = known.where(F.size("words") >= WORDS).drop("words")
    rows = known.select("notice", "half").collect()
    held = sorted({h for r in rows for h in r["notice"]})

    texts = id_and_text(docs).select("doc_id", words(_plain(F.col("text"))).alias("words"))
    # The row number keeps the filter below from being moved here, where it would hash every text again.
    starts, signs = sorted({r["start"] for r in brief}), sorted({r["sign"] for r in brief})
    places = F.array_compact(F.transform("words", lambda w, i: F.when(w.isin(starts), i)))
    tags = F.flatten(F.transform(places, lambda i: F.array(*(F.struct(i.alias("word"), _run(i, n).alias("sign")) for n in sorted({r["size"] for r in brief} or {1})))))
    tags = F.filter(tags, lambda t: _among(t["sign"], signs))
    texts = texts.select("doc_id", shingle_hashes("words", WORDS).alias("shingles"), tags.alias("tags"), F.monotonically_increasing_id().alias("row"))
    # Shingles of no notice become null: they say nothing about one.
    texts = texts.select("doc_id", F.transform("shingles", lambda h: F.when(_among(h, held), h)).alias("shingles"), "tags", "row")
    texts = saved(texts.where(F.exists("shingles", lambda h: h.isNotNull()) | (F.size("tags") > 0)), "license-candidates")
    tagged = texts.select("doc_id", F.inline("tags")).join(F.broadcast(short), "sign").groupBy("doc_id", "license", "sign").agg(F.min("word").alias("word"))
    tagged = tagged.select("doc_id", F.struct("license", "word", F.lit(1.0).alias("share"), F.array("sign").alias("found"), F.array("sign").alias("notice")).alias("held"))

    def of_length(half: int) -> Column:
        """Length, the fewest shingles that a window must hold, and the places of shingles of its notices."""
        own = [r["notice"] for r in rows if r["half"] == half]
        here = F.transform("shingles", lambda h, i: F.when(_among(h, sorted({h for n in own for h in n})), i))
        return F.struct(F.lit(half).alias("half"), F.lit(LEAST_SHARE * min(map(len, own))).alias("least"), F.array_compact(here).alias("places"))

    lengths = F.array(*(of_length(half) for half in sorted({r["half"] for r in rows}))) if rows else F.expr("CAST(array() AS array<struct<half: int, least: double, places: array<int>>>)")
    windows = texts.select("doc_id", "shingles", F.inline(lengths)).where("size(places) >= least")
    starts = F.expr("array_distinct(flatten(transform(places, p -> array(greatest(p div half - 1, 0), p div half))))")
    # Windows are cut before they become rows, so that no row carries the whole text.
    cut = F.transform(starts, lambda n: F.struct((n * F.col("half")).cast("int").alias("start"), F.array_distinct(F.array_compact(F.slice("shingles", (n * F.col("half") + 1).cast("int"), F.col("half") * 2))).alias("window")))
    windows = windows.select("doc_id", "half", "least", F.inline(cut)).where("size(window) >= least")

    bands = windows.select("*", F.posexplode(_bands(F.col("window"))).alias("band", "smallest"))
    signs = known.select("number", "half", F.posexplode(_bands(F.col("notice"))).alias("band", "smallest"))
    pairs = bands.join(F.broadcast(signs), ["half", "band", "smallest"]).join(F.broadcast(known.drop("half")), "number")
    pairs = pairs.withColumn("found", F.array_intersect("window", "notice")).withColumn("share", F.size("found") / F.size("notice"))
    best = pairs.where(F.col("share") >= LEAST_SHARE).groupBy("doc_id", "number").agg(F.min("start").alias("word"), F.max(F.struct("share", "found")).alias("best"))
    best = best.join(F.broadcast(known.drop("half")), "number").select("doc_id", F.struct("license", "word", "best.*", "notice").alias("held"))
    return best.union(tagged)


def _has_own_words(one: Column) -> Column:
    """Whether no other license in ``all`` fits better and leaves ``one`` without words of its own."""

    def fit(held: Column) -> Column:
        return 2 * F.size(held["found"]) - F.size(held["notice"])

    def covers(other: Column) -> Column:
        own = F.array_except(one["notice"], other["notice"])
        there = F.size(F.array_intersect(own, one["found"])) >= F.greatest(F.lit(1), LEAST_SHARE * F.size(own))
        return (other["license"] != one["license"]) & (fit(other) > fit(one)) & ~there

    return ~F.exists("all", covers)


def license_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licenses that documents name or quote."""
    return find_licenses(documents(spark, base_dir), notice_table(spark, templates()))
