"""The fixed-size filter keeps every row that a join needs, and rows get numbers of their own."""

from __future__ import annotations

from paysentry.llm import tables
from paysentry.llm.tables import ROW, numbered, roughly_among, texts_of


def test_filter_keeps_all_wanted_rows(make_documents, spark):
    texts = texts_of(make_documents([f"text {i}" for i in range(500)]))
    keys = spark.range(0, 500, 7).withColumnRenamed("id", "doc_id")
    found = {row["doc_id"]: row["text"] for row in roughly_among(texts, keys, "doc_id").collect()}
    assert set(range(0, 500, 7)) <= set(found) and len(found) < 80
    assert all(text == f"text {i}" for i, text in found.items())
    assert roughly_among(texts, keys.limit(0), "doc_id").count() == 0


def test_rows_of_stored_tables_are_numbered_without_writing_them_again(make_documents, spark, scratch_dir, monkeypatch):
    documents = make_documents([f"text {i % 40}" for i in range(100)])
    documents.repartition(3).write.parquet(f"{scratch_dir}/some words.parquet")
    stored, written = spark.read.parquet(f"{scratch_dir}/some words.parquet"), []
    monkeypatch.setattr(tables, "run_folder", lambda _, purpose: written.append(purpose) or f"{scratch_dir}/{len(written)}")
    # Each row twice, from one place in a file: only written rows can be told apart.
    twice = stored.join(spark.range(2).withColumnRenamed("id", "turn"))
    for rows, count, times in ((stored, 100, 0), (twice, 200, 1), (stored.where("doc_id > 9"), 90, 2), (documents, 100, 3)):
        found = numbered(rows)
        assert found.columns == [*rows.columns, ROW]
        first, again = ({row[ROW]: row["doc_id"] for row in some.select(ROW, "doc_id").collect()} for some in (found, found.repartition(7)))
        assert len(first) == count and first == again and len(written) == times
