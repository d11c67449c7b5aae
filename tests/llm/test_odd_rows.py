"""Every operator gives one defined row per document, whatever the documents are."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from paysentry.llm import exact_copies, languages, mixing, overlap_join, personal, pieces, quality, secrets, toxicity


def _labels(documents):
    return documents.select("doc_id", (F.col("doc_id") % 2).alias("toxic"), (F.col("doc_id") % 3 > 0).cast("int").alias("quality"))


OPERATORS = {
    "secrets": lambda d: secrets.find_secrets(d, secrets.learn_tagger(d)),
    "severity": lambda d: toxicity.score_severity(d, toxicity.learn_severity(d, _labels(d))),
    "quality": lambda d: quality.score_quality(d, quality.learn_quality(d, _labels(d))),
    "near copies": overlap_join.similar_documents,
    "mixing": mixing.mix_sources,
    "languages": lambda d: languages.identify_languages(d, languages.learn_languages(d)),
    "personal data": personal.find_personal_data,
    "exact copies": exact_copies.group_copies,
    "pieces": lambda d: pieces.decode_ids(pieces.encode_texts(d)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_repeated_rows(name, make_documents, odd_texts):
    documents = make_documents(odd_texts, langs=[None, "en", "de"] * 5, sources=[None, "a", "b"] * 5)
    documents = documents.union(documents.where("doc_id = 10"))
    found = OPERATORS[name](documents).collect()
    assert sorted(row["doc_id"] for row in found) == sorted([*range(len(odd_texts)), 10])
    repeated = [row for row in found if row["doc_id"] == 10]
    if name != "mixing":
        assert repeated[0] == repeated[1]


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(name, make_documents):
    assert OPERATORS[name](make_documents([])).collect() == []


def test_stages_keep_the_columns_of_documents(make_documents, odd_texts, spark, scratch_dir):
    documents = make_documents(odd_texts)
    _labels(documents).write.parquet(f"{scratch_dir}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        for rows in (documents, documents.limit(0)):
            assert stage(spark, rows, scratch_dir).columns == documents.columns


def test_pipeline_drops_toxic_and_copied_documents(make_documents, prose, spark, scratch_dir):
    clean = [prose(seed, 120) for seed in range(60)]
    toxic = [f"{prose(seed, 60)} vilefool {prose(seed + 1, 60)}" for seed in range(100, 130)]
    documents = make_documents([*clean, *toxic, clean[0], clean[1] + " end"])
    documents.write.parquet(f"{scratch_dir}/documents.parquet")
    documents.select("doc_id", F.col("text").contains("vilefool").cast("int").alias("toxic")).write.parquet(f"{scratch_dir}/labels.parquet")
    left = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        left = stage(spark, left, scratch_dir)
    ids = {row["doc_id"] for row in left.select("doc_id").collect()}
    assert ids == {*range(1, 60), 90}
    texts = {row["text"] for row in corpus_pipeline.run(spark, scratch_dir).collect()}
    assert texts == {row["text"] for row in left.collect()}


def test_pipeline_decides_by_row(prose, spark, scratch_dir):
    # The insult is made up for this test.
    clean = [prose(seed, 120) for seed in range(40)]
    toxic = [f"{prose(seed, 60)} vilefool {prose(seed + 1, 60)}" for seed in range(100, 130)]
    rows = [*enumerate(clean + toxic), (None, prose(200, 120)), (None, prose(201, 120)), (5, clean[5]), (6, toxic[0]), (7, prose(202, 120))]
    documents = spark.createDataFrame([(i, text, "web") for i, text in rows], "doc_id long, text string, source string")
    marked = [(i, int("vilefool" in text)) for i, text in enumerate(clean + toxic)]
    spark.createDataFrame(marked, "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    wanted = sorted([*clean, *(prose(seed, 120) for seed in (200, 201, 202))])
    for _, stage in corpus_pipeline.STAGES[:3]:
        documents = stage(spark, documents, scratch_dir)
    assert sorted(row["text"] for row in documents.collect()) == wanted
    assert {row["text"] for row in corpus_pipeline.mix(spark, documents, scratch_dir).collect()} <= set(wanted)
    repeated = spark.createDataFrame([(1, clean[0], "web"), (1, clean[0], "web"), (None, clean[1], "web")], documents.schema)
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        assert sorted(row["text"] for row in stage(spark, repeated, scratch_dir).collect()) == sorted(clean[:2])
    mixed = corpus_pipeline.mix(spark, repeated.where("doc_id is null"), scratch_dir)
    assert {row["text"] for row in mixed.collect()} == {clean[1]}
