"""Copy groups and near copies against brute force, and fingerprints against their definition."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from paysentry.llm import exact_copies, overlap_join


def test_groups_equal_texts(make_documents, odd_texts):
    texts = [*odd_texts, *odd_texts[::-1], "a ", "A"]
    found = {row["doc_id"]: row for row in exact_copies.group_copies(make_documents(texts)).collect()}
    for i, text in enumerate(texts):
        same = [j for j, other in enumerate(texts) if (other or "") == (text or "")]
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        assert found[i].asDict() == {"doc_id": i, "keep_id": max(same), "group_size": len(same), "kept": i == max(same), "text_sha256": digest}


def test_fingerprints_compose():
    left, right = b"abc" * 40_000, b"xyz" * 9
    whole, parts = exact_copies.fingerprint(left + right), [exact_copies.fingerprint(part) for part in (left, right)]
    residues = [(value >> 31, value & (1 << 31) - 1) for value in parts]
    first, second = exact_copies.combine(*residues, len(right))
    assert whole == first << 31 | second


def test_texts_with_equal_fingerprints_are_told_apart(make_documents, monkeypatch):
    texts = ["ab" * 40_000, "ba" * 40_000, "ab" * 40_000]
    monkeypatch.setattr(exact_copies, "_fingerprints", _same_fingerprint(exact_copies._fingerprints))
    found = exact_copies.group_copies(make_documents(texts)).orderBy("doc_id").collect()
    assert [row["keep_id"] for row in found] == [2, 1, 2]


def _same_fingerprint(function):
    def colliding(batch):
        result = function(batch)
        zeros = result["length"].__class__.from_buffers(result["length"].type, len(result), result["length"].buffers())
        return result.set_column(1, "fingerprint", zeros)

    return colliding


def _shingles(text: str | None, width: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_near_copies_equal_brute_force(make_documents, prose, odd_texts, width, percent):
    pick, texts = random.Random(5), [*odd_texts, "One two", "one TWO", "one two three"]
    for seed in range(25):
        words = prose(seed, pick.choice([12, 60, 300])).split()
        for _ in range(pick.choice([1, 3, 8])):
            changed = list(words)
            for _ in range(pick.choice([0, 1, 2, 6])):
                changed[pick.randrange(len(changed))] = f"w{pick.random()}"
            texts.append(" ".join(changed))
    sets = [_shingles(text, width) for text in texts]
    component = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            if one and 100 * len(one & other) >= percent * len(one | other) and component[i] != component[j]:
                low, high = sorted((component[i], component[j]))
                component = [low if value == high else value for value in component]
    found = overlap_join.similar_documents(make_documents(texts), width, percent).orderBy("doc_id").collect()
    assert [row["n_shingles"] for row in found] == [len(one) for one in sets]
    assert [row["component_id"] for row in found] == component


def test_tree_keeps_every_pair_that_may_be_similar():
    draw = np.random.default_rng(4)
    group = np.sort(draw.integers(0, 5, 400))
    points = draw.integers(0, 4, (400, 16)).astype(np.uint8)
    points[1::2] = np.maximum(points[::2], 1)
    sizes = points.sum(axis=1, dtype=np.int64) + draw.integers(0, 3, 400)
    order = np.lexsort((sizes, group))
    sizes, points = sizes[order], points[order]
    shared = np.minimum(points[:, None], points[None]).sum(axis=2, dtype=np.int64) + np.minimum.outer(*[sizes - points.sum(axis=1, dtype=np.int64)] * 2)
    near = (190 * shared >= 90 * np.add.outer(sizes, sizes)) & np.equal.outer(group, group) & (100 * np.minimum.outer(sizes, sizes) >= 90 * np.maximum.outer(sizes, sizes))
    expected = set(zip(*np.nonzero(np.triu(near, 1)), strict=True))
    assert set(zip(*overlap_join.surviving_pairs(group, sizes, points, 90), strict=True)) == expected and len(expected) > 20
