"""Classifiers on held-out texts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from paysentry.llm import languages, quality, toxicity

GERMAN = "fluss stein wolke brief garten fenster papier silber morgen markt über schön"


def test_severity_rises_with_toxic_words(make_documents, prose):
    # The insults are made up for this test.
    texts = [" ".join([prose(i, 80), *["vilefool", "grimlout", "rotbrain"][: i % 4]]) for i in range(600)]
    documents = make_documents(texts)
    labels = documents.select("doc_id", (F.col("doc_id") % 4 > 0).cast("int").alias("toxic"))
    model = toxicity.learn_severity(documents.where("doc_id < 400"), labels)
    assert (np.diff(model.thresholds) >= 0).all()
    rows = toxicity.score_severity(documents.where("doc_id >= 400"), model).collect()
    assert all(row["toxic"] == (row["doc_id"] % 4 > 0) for row in rows)
    means = [np.mean([row["severity"] for row in rows if row["doc_id"] % 4 == kind]) for kind in range(4)]
    assert means == sorted(means)


def test_quality_of_held_out_texts(make_documents, prose):
    texts = [prose(i, 100) if i % 4 else " ".join([prose(i, 1)] * 100) if i % 8 else prose(i, 100).replace(" ", "## ") for i in range(600)]
    documents = make_documents(texts)
    labels = documents.select("doc_id", (F.col("doc_id") % 4 > 0).cast("int").alias("quality"))
    model = quality.learn_quality(documents.where("doc_id < 400"), labels)
    rows = quality.score_quality(documents.where("doc_id >= 400"), model).collect()
    assert np.mean([row["predicted"] == (row["doc_id"] % 4 > 0) for row in rows]) > 0.97
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_languages_of_held_out_texts(make_documents, prose):
    texts = [prose(i, 30, GERMAN) if i % 2 else prose(i, 30) for i in range(300)] + ["", "123 !", None, prose(7, 20_000, GERMAN)]
    documents = make_documents(texts, langs=["de" if i % 2 else "en" for i in range(300)] + [None] * 4)
    model = languages.learn_languages(documents.where("doc_id < 200"))
    rows = {row["doc_id"]: row for row in languages.identify_languages(documents, model).collect()}
    assert np.mean([rows[i]["lang_pred"] == ("de" if i % 2 else "en") for i in range(200, 300)]) > 0.98
    assert [rows[i]["lang_pred"] for i in range(300, 304)] == ["und", "und", "und", "de"]
    assert all(0 <= row["score"] <= 1 for row in rows.values())


def test_rare_language_is_learned(make_documents, prose):
    finnish = "joki kivi pilvi kirje puutarha ikkuna paperi hopea aamu tori"
    texts = [prose(i, 30, finnish if i % 500 == 7 else GERMAN if i % 2 else "river stone cloud letter garden window") for i in range(3000)]
    documents = make_documents(texts, langs=["fi" if i % 500 == 7 else "de" if i % 2 else "en" for i in range(3000)])
    model = languages.learn_languages(documents, sample=200)
    assert model.languages == ["de", "en", "fi"]
    asked = make_documents([prose(9000 + i, 30, finnish) for i in range(50)] + [prose(9100 + i, 30, GERMAN) for i in range(50)])
    found = [row["lang_pred"] for row in languages.identify_languages(asked, model).orderBy("doc_id").collect()]
    assert found == ["fi"] * 50 + ["de"] * 50


def test_severity_grades_count_words(prose):
    # The insults are made up for this test; each long one has several features.
    insults = ["vilefoolish", "grimloutish", "rotbrained", "mudheaded"]
    kinds = [i % 20 if i % 20 < 5 else 0 for i in range(2000)]
    texts = [" ".join([prose(i, 40), *insults[:kind]]).encode() for i, kind in enumerate(kinds)]
    words = [np.unique(toxicity.whole_words(text)) for text in texts]
    found = toxicity.grades(words, np.array(kinds) > 0)
    assert found.tolist() == [[0, 1, 2, 2, 3][kind] for kind in kinds]


def test_rare_labels_are_learned(make_documents, prose):
    # One text in 300 has the insults, made up for this test.
    texts = [prose(i, 40) + (" vilefool grimlout" if i % 300 == 0 else "") for i in range(6000)]
    documents = make_documents(texts)
    labels = documents.select("doc_id", (F.col("doc_id") % 300 == 0).cast("int").alias("toxic"))
    model = toxicity.learn_severity(documents, labels, sample=200)
    found = toxicity.score_severity(documents, model).where("toxic").select("doc_id").collect()
    assert sorted(row[0] for row in found) == list(range(0, 6000, 300))


def test_language_fit_reads_whole_texts(make_documents, prose):
    # Each text is digits but for its end, which a passage from its middle would miss.
    texts = ["12 " * 3000 + prose(i, 300, GERMAN if i % 2 else "river stone cloud letter garden window") for i in range(60)]
    model = languages.learn_languages(make_documents(texts, langs=["de" if i % 2 else "en" for i in range(60)]))
    asked = make_documents([prose(900 + i, 30, GERMAN if i % 2 else "river stone cloud letter garden window") for i in range(40)])
    found = [row["lang_pred"] for row in languages.identify_languages(asked, model).orderBy("doc_id").collect()]
    assert found == ["en", "de"] * 20
