"""Token alignment against both tokenizers' own output, matched position by position."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from tillroll.llm import token_alignment
from tillroll.llm.common import documents


@pytest.fixture(scope="module")
def pieces() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def plain_alignment(texts, byte_level, pieces):
    """(n_a, n_b, n_groups, n_links, n_best, count_sum, digest) of every text, by the tokenizers' libraries alone."""
    import sentencepiece
    from tokenizers import Tokenizer, decoders

    a_model, b_model = Tokenizer.from_file(byte_level), sentencepiece.SentencePieceProcessor(model_file=pieces)
    a_model.encode_special_tokens = True
    found, links = [], []
    for text in texts:
        found.append((0, 0, 0, 0, ""))
        links.append([])
        if not text:
            continue
        whole = (" " + text).encode()
        a = a_model.encode(" " + text, add_special_tokens=False)
        assert decoders.ByteLevel().decode(a.tokens).encode() == whole
        # Characters cut in the middle have the same offsets in all their tokens, so sizes come from the signs: one per byte.
        a_ends = np.cumsum([len(t) for t in a.tokens]).tolist()
        b = b_model.encode(text)
        spelled = [bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if b"".join(spelled) != whole:
            continue
        b_ends = np.cumsum([len(s) for s in spelled]).tolist()
        groups, start = [], (0, 0)
        for end in sorted(set(a_ends) & set(b_ends)):
            stop = a_ends.index(end) + 1, b_ends.index(end) + 1
            groups.append("|".join(",".join(map(str, ids[x:y])) for ids, x, y in zip((a.ids, b), start, stop)))
            links[-1].append((a.ids[stop[0] - 1], b[stop[1] - 1]))
            start = stop
        found[-1] = (len(a.ids), len(b), len(groups), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest())
    counts = Counter(pair for held in links for pair in held)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(*f[:4], sum(counts[p] == best[p[1]] for p in held), sum(counts[p] for p in held), f[4]) for f, held in zip(found, links)]


@pytest.mark.parametrize("frequent", [token_alignment.FREQUENT, 5])
@pytest.mark.parametrize("table", ["odd_docs", "signs", "sf0.001"])
def test_alignment_equals_the_tokenizers_output(spark, request, data_dir, tokenizer, pieces, table, frequent):
    if table == "odd_docs":
        df = request.getfixturevalue(table).where("length(text) < 20000 or text is null")  # the plain version is slow on long texts
    elif table == "signs":
        # Made up: special tokens' strings, signs that only bytes spell, and one that stands for a space.
        texts = ["<|endoftext|> a <s>", "x▁y", "👩‍👩‍👧 ok", "\x00\x01", " two  spaces ", "\n", "é \xa0 ﬁ", "tab\tand\r\nmore", "中文字 текст", "a" * 3000]
        df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    else:
        df = documents(spark, f"{data_dir}/{table}")
    rows = [(r["doc_id"], r["text"]) for r in df.select("doc_id", "text").collect()]
    expected = plain_alignment([t for _, t in rows], tokenizer, pieces)
    got = [tuple(r) for r in token_alignment.align_tokens(df, tokenizer, pieces, frequent).collect()]
    assert Counter(got) == Counter((i, *e) for (i, _), e in zip(rows, expected))


def test_empty_table_and_very_long_text(spark, no_docs, odd_docs, tokenizer, pieces):
    assert token_alignment.align_tokens(no_docs, tokenizer, pieces).count() == 0
    long = token_alignment.align_tokens(odd_docs.where("length(text) > 100000"), tokenizer, pieces).first()
    assert long["n_a"] == 30_001 and long["n_links"] == long["n_groups"]


def test_pointers_reach_the_end_of_each_overlapping_run():
    a, b = np.array([2, 4, 6, 8, 9, 20]), np.array([3, 5, 7, 8, 12, 20])
    assert token_alignment.terminals(a, b).tolist() == [9, 9, 9, 9, 11, 11, 9, 9, 9, 9, 11, 11]
