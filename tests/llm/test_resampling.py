"""Weights and draws against plain sums over features."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from paysentry.llm import resampling


def _features(text: str | None) -> list[int]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


@pytest.fixture(scope="module")
def texts(odd_texts, prose):
    return [*odd_texts, "A-b c's d9 É_é", *(prose(i, 19 + i % 40) for i in range(200))]


def test_draw_equals_plain_sums(make_documents, texts, prose):
    wanted = [prose(i, 30, "river stone") for i in range(20)] + [None, ""]
    found = {row["doc_id"]: row for row in resampling.resample(make_documents(texts), make_documents(wanted), percent=10).collect()}
    corpus, target = (Counter(bucket for text in some for bucket in _features(text)) for some in (texts, wanted))
    sums = corpus.total() + 10_000, target.total() + 10_000
    gain = [math.floor(1000 * math.log((target[i] + 1) * sums[0] / ((corpus[i] + 1) * sums[1]))) for i in range(10_000)]
    order = []
    for i, text in enumerate(texts):
        features = _features(text)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[bucket] for bucket in features)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        assert (found[i]["n_features"], found[i]["weight"], found[i]["score"]) == (len(features), weight, score)
        if len(features) >= 3 * 20 - 3:
            order.append((-score, i))
    drawn = sorted(order)[: len(order) * 10 // 100]
    assert {i: row["rank"] for i, row in found.items() if row["rank"]} == {i: place for place, (_, i) in enumerate(drawn, 1)}


def test_sliced_sums_are_exact():
    draw = np.random.default_rng(1)
    gains, counts = draw.integers(-9000, 9000, 10_000), draw.integers(0, 5, (7, 10_000))
    counts[3, :50] = 1_000_000
    counts[5] = 0
    assert (resampling.GainPlanes(gains).weights(counts) == counts @ gains).all()
    assert (resampling.GainPlanes(0 * gains).weights(counts) == 0).all()


def test_empty_tables(make_documents):
    documents = make_documents(["one two " * 30] * 40)
    assert resampling.resample(documents.limit(0), documents).collect() == []
    rows = resampling.resample(documents.union(documents), documents.limit(0)).collect()
    assert sorted(row["rank"] for row in rows if row["rank"]) == [1, 2, 3, 4]
