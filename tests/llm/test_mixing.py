"""Targets of sources and what the mix takes of them."""

from __future__ import annotations

import pytest

from paysentry.llm import mixing


def _expected_targets(sizes: dict, weights=(3, 1, 2), share=1.5, passes=2) -> dict:
    order = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(order)}
    left, target, rising = sum(sizes.values()) * share, {}, set(order)
    while rising:
        total = sum(weight[name] for name in rising)
        full = {name for name in rising if left * weight[name] / total > passes * sizes[name]}
        if not full:
            return target | {name: left * weight[name] / total for name in rising}
        target |= {name: passes * sizes[name] for name in full}
        left -= sum(passes * sizes[name] for name in full)
        rising -= full
    return target


def test_takes_each_source_up_to_its_target(make_documents, prose):
    sources = ["a"] * 60 + ["b"] * 25 + [None] * 10 + ["Z"] * 5
    documents = make_documents([prose(i, 5 + i) for i in range(100)], sources=sources)
    found = mixing.mix_sources(documents).collect()
    sizes = {name: sum(5 + i for i in range(100) if sources[i] == name) for name in set(sources)}
    expected = _expected_targets(sizes)
    taken = dict.fromkeys(sizes, 0)
    for row in found:
        name = sources[row["doc_id"]]
        assert (row["size"], row["source_size"]) == (5 + row["doc_id"], sizes[name])
        assert row["target"] == pytest.approx(expected[name])
        assert 0 <= row["taken"] <= 2 * row["size"]
        taken[name] += row["taken"]
    assert all(taken[name] == pytest.approx(expected[name], abs=1) for name in sizes)
    assert found == mixing.mix_sources(documents.repartition(5)).collect()
    finish = [row["finish"] for row in found]
    assert finish == sorted(finish)


def test_mixed_rows_repeat_documents(make_documents, prose):
    documents = make_documents([prose(i, 20) for i in range(40)], sources=["a"] * 10 + ["b"] * 30)
    rows = mixing.mixed_rows(documents).collect()
    assert len([row for row in rows if row["source"] == "a"]) == 20
    assert len([row for row in rows if row["source"] == "b"]) == 40


def test_sources_without_words(make_documents):
    rows = mixing.mix_sources(make_documents(["", None, "one two"], sources=["a", "a", "b"])).collect()
    assert {row["doc_id"]: row["taken"] for row in rows} == {0: 0, 1: 0, 2: 3} | {2: rows[0]["taken"]}
    assert rows[0]["taken"] in (3, 4)
