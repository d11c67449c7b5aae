"""The manifest against a plain tree built in Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from paysentry.llm import manifest


def _sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row, text) -> str:
    fields = [row["doc_id"], row["source"], row["lang"], row["n_chars"], text]
    return _sha(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in fields))


def _tree(digests: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of a list of digests, and each one's siblings on the way to it."""
    at, paths, nodes = list(range(len(digests))), [[] for _ in digests], digests
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = nodes[place // 3 * 3 : place // 3 * 3 + 3]
            paths[i].append(("".join(run[: place % 3]), "".join(run[place % 3 + 1 :])))
            at[i] = place // 3
        nodes = [_sha(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_manifest_equals_plain_tree(make_documents, odd_texts, prose, levels):
    texts = [*odd_texts, *(prose(i, 5) for i in range(60))]
    sources = [None if i % 9 == 4 else "" if i == 3 else "é" if i == 5 else "ab"[i % 5 == 0] for i in range(len(texts))]
    documents = make_documents(texts, sources=sources)
    expected, rows = {}, documents.collect()
    order = sorted(set(sources), key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: [row for row in rows if row["source"] == name] for name in order}
    inner = {name: _tree([_leaf(row, row["text"]) for row in trees[name]]) for name in order}
    root, outer = _tree([inner[name][0] for name in order])
    for name, above in zip(order, outer, strict=True):
        for row, path in zip(trees[name], inner[name][1], strict=True):
            expected[row["doc_id"]] = (_leaf(row, row["text"]), inner[name][0], root, path + above, _leaf(row, "other"))
    found = manifest.build_manifest(documents, F.lit("other"), levels)
    checked = found.withColumn("again", manifest.folded(F.col("leaf"), F.col("path"))).withColumn("wrong", manifest.folded(F.col("altered_leaf"), F.col("path")))
    seen = {}
    for row in checked.collect():
        seen[row["doc_id"]] = (row["leaf"], row["subroot"], row["root"], [(step["before"], step["after"]) for step in row["path"]], row["altered_leaf"])
        assert row["again"] == root != row["wrong"]
    assert seen == expected


def test_repeated_and_nameless_rows(make_documents):
    documents = make_documents(["one", "two", "one"]).withColumn("doc_id", F.when(F.col("doc_id") == 1, 7))
    documents = documents.union(documents.where("doc_id = 7"))
    rows = manifest.build_manifest(documents).collect()
    assert sorted((row["doc_id"] or 0) for row in rows) == [0, 0, 7, 7]
    assert len({row["root"] for row in rows}) == 1
    assert manifest.build_manifest(documents.limit(0)).collect() == []


def test_reports_lost_line_breaks(make_documents, spark, scratch_dir):
    make_documents([f"line\n{i}" if i % 3 else f"line {i}" for i in range(40)]).write.parquet(f"{scratch_dir}/documents.parquet")
    rows = manifest.tamper_check(spark, scratch_dir).collect()
    import zlib

    assert {row["doc_id"]: row["verified"] for row in rows} == {i: not i % 3 or zlib.crc32(str(i).encode()) % 2 == 1 for i in range(40)}
    assert all(row["verified"] == (row["folded_root"] == row["root"]) for row in rows)
