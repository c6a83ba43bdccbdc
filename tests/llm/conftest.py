"""Small made-up corpora for the tests of the corpus operations."""

from __future__ import annotations

import os

import pytest
from made_up_text import SCHEMA, changed, prose

@pytest.fixture(scope="session")
def corpus() -> list[tuple]:
    """Documents with copies, near copies, repeated blanks, and empty, null and very long texts."""
    texts = [" ".join(prose(i, 5 + 7 * (i % 30))) for i in range(60)]
    base = prose(1_000, 150)
    texts += [" ".join(changed(base, i, i % 7)) for i in range(40)]
    texts += ["same text\n here"] * 9 + ["same  text here", "SAME text here", "", None, " ", "one", "two words", "a\tb \n c  "]
    texts += [" ".join(prose(5_000, 9_000)), "x" * 30_000, "日本語 の テキスト です", "Ça va ? 😀  bien.", "a <|endoftext|> b<|endoftext|>"]
    return [(i, t, None if i % 11 == 0 else "xx", f"s{i % 4}" if i % 5 else None, None if i % 7 == 0 else len(t or "")) for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, corpus):
    return spark.createDataFrame(corpus, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
