"""Small document tables with every kind of odd row."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, target double, key string, row long"


@pytest.fixture(scope="session")
def make_documents(spark):
    """Build a documents table, with extra columns named like ones that operators use themselves."""

    def make(texts, langs=None, sources=None):
        count = len(texts)
        langs, sources = langs or ["en"] * count, sources or ["web"] * count
        rows = [(i, text, lang, source, None, 7, 0.5, "x", 1) for i, (text, lang, source) in enumerate(zip(texts, langs, sources, strict=True))]
        return spark.createDataFrame(rows, SCHEMA)

    return make


@pytest.fixture(scope="session")
def prose():
    """Made-up prose: a function from a seed and a number of words to a text."""

    def make(seed: int, count: int, words: str = "river stone cloud letter garden window paper silver morning market") -> str:
        pick = random.Random(seed)
        return " ".join(pick.choice(words.split()) + pick.choice(["", "s", "ly", "er"]) for _ in range(count))

    return make


@pytest.fixture(scope="session")
def odd_texts(prose):
    """Texts without words, repeated ones, odd characters and one very long text, all made up for the tests."""
    long_text = prose(1, 60_000)
    return [None, "", " ", "\n\t ", "a", "ÄÖ ß", "▁▁ ▁x", "\x00\x1f", "😀 12345 😀", "word " * 50, prose(2, 80), prose(2, 80), long_text, long_text, "x" * 200_000]
