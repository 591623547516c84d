import os
import random

import pytest


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: nulls, empties, repeats, a very long text, and columns named like working columns."""
    rng = random.Random(5)
    words = ["and", "The", "house,", "water", "über", "été", "stone.", "river", "x1", "---"]
    texts = [" ".join(rng.choice(words) for _ in range(n)) for n in (1, 3, 12, 40, 200, 200, 900)]
    texts += [None, None, "", " \n\t ", texts[4], texts[4] + " end", "word " * 30_000, "a\n\nb  c", texts[5].upper()]
    rows = [(k, t, None if k % 3 else "en", "src0", k, "x", 7) for k, t in enumerate(texts)]
    rows += [rows[3], (None, "no id here", None, None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row string, score int").cache()


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
