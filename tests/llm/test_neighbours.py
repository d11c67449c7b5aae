"""Nearest neighbours against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from paysentry.llm import neighbours


@pytest.mark.parametrize("scaled", [False, True])
def test_recall_and_scores(spark, scaled):
    draw = np.random.default_rng(6)
    vectors = draw.normal(size=(3000, 16))
    vectors[:1000] = vectors[0] + 0.01 * draw.normal(size=(1000, 16))
    vectors[50:90] = vectors[50]
    vectors /= 1 if scaled else np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    odd = [(3000, None), (3001, [0.0] * 16), (3002, [float("nan")] * 16), (3003, [1.0, None] * 8), (3004, [1.0]), (3005, [float("inf")] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>")
    found = {}
    for row in neighbours.nearest(table, table.where("vec_id % 20 = 0"), lists=16).collect():
        found.setdefault(row["query_id"], []).append(row)
    assert sorted(found) == list(range(0, 3000, 20))
    hits = 0
    for query, near in found.items():
        products = vectors @ vectors[query]
        products[query] = -np.inf
        near.sort(key=lambda row: row["rank"])
        assert [row["rank"] for row in near] == list(range(1, 21))
        assert np.allclose([row["score"] for row in near], products[[row["vec_id"] for row in near]], rtol=0, atol=1e-12)
        hits += sum(products[row["vec_id"]] >= np.sort(products)[-20] - 1e-12 for row in near)
    assert hits / (20 * len(found)) >= 0.9


def test_few_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.5, 0.0])], "vec_id long, vector array<double>")
    rows = neighbours.nearest(table, table).orderBy("query_id", "rank").collect()
    assert [(row["query_id"], row["vec_id"]) for row in rows] == [(1, 2), (1, 3), (2, 1), (2, 3), (3, 1), (3, 2)]
    assert neighbours.nearest(table.limit(0), table).collect() == []


@pytest.mark.parametrize("count", [10, 21, 90])
def test_every_query_gets_all_it_can(spark, count):
    vectors = np.random.default_rng(count).normal(size=(count, 8))
    table = spark.createDataFrame([(i, vector.tolist()) for i, vector in enumerate(vectors)], "vec_id long, vector array<double>")
    found = {row["query_id"]: row["count"] for row in neighbours.nearest(table, table).groupBy("query_id").count().collect()}
    assert found == dict.fromkeys(range(count), min(20, count - 1))


def test_clustered_vectors_are_found_in_few_lists(spark):
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(60, 24))
    vectors = centres[draw.integers(0, 60, 12_000)] + 0.2 * draw.normal(size=(12_000, 24))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    asked = np.arange(0, 12_000, 40)
    lists = neighbours.list_count(12_000)
    assert neighbours.list_count(2_000) < lists < neighbours.list_count(1_000_000)
    index = neighbours.fit_index(vectors, 1.0, lists)
    row, held = index.lists_of(vectors)
    sizes = np.bincount(held, minlength=len(index.centres))
    _, searched = neighbours.replace(index, sizes=sizes, enough=42).lists_for(vectors[asked])
    assert sizes[searched].sum() < 0.2 * len(asked) * len(vectors)
    table = spark.createDataFrame([(i, vector.tolist()) for i, vector in enumerate(vectors)], "vec_id long, vector array<float>")
    hits = 0
    for row in neighbours.nearest(table, table.where("vec_id % 40 = 0")).collect():
        products = vectors @ vectors[row["query_id"]]
        hits += products[row["vec_id"]] >= np.sort(products)[-21] - 1e-6
    assert hits / (20 * len(asked)) >= 0.9
