"""Severity of toxic language by cumulative-link ordinal regression.

A text's features are its distinct words and the beginnings of its longer words,
so that inflected forms of a word share what is learned. All grades share one
weight for each feature and differ in a threshold only: the chance of grade k or
more is ``logistic(weights . features - threshold k)``. The severity of a text is
the grade to be expected, the sum of these chances.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.llm.tables import map_batches, read_table, sampled_by_label, texts_of, utf8
from paysentry.llm.words import LETTERS, word_hashes

#: Bits of a feature's hash that name its weight.
BITS = 20
#: Whole words, and beginnings of this many bytes.
LENGTHS = (None, 5, 6, 7, 8)
#: Labelled documents that a fit looks at, at most.
SAMPLE = 10_000
#: Log odds, two standard errors below the estimate, from which a feature speaks for toxic text and gets a weight.
LEAST_LEANING = 1.5
#: Chance of grade 1 or more from which a text is called toxic.
CUT = 0.3
#: Distinct typical words of toxic texts from which a toxic text has the second and the third grade.
GRADE_STEPS = (2, 4)


def text_features(text: bytes) -> np.ndarray:
    """Numbers of the weights that a text's features use; some repeat."""
    return (word_hashes(text, LETTERS, LENGTHS) >> np.uint64(64 - BITS)).astype(np.int32)


def whole_words(text: bytes) -> np.ndarray:
    """Those of ``text_features`` that stand for whole words."""
    return (word_hashes(text, LETTERS) >> np.uint64(64 - BITS)).astype(np.int32)


@dataclass(frozen=True)
class SeverityModel:
    """Weights by feature number and the rising thresholds of grades 1, 2, ..."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def chances(self, texts: list[bytes]) -> np.ndarray:
        """For each text, the chances of grade 1 or more, grade 2 or more, ..."""
        table = np.zeros(1 << BITS, dtype=np.float64)
        table[self.features] = self.weights
        sums = np.zeros(len(texts))
        for i, text in enumerate(texts):
            found = text_features(text)
            sums[i] = table[np.unique(found[table[found] != 0])].sum()
        return _logistic(sums[:, None] - self.thresholds)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _leaning(rows: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """For each feature, a careful estimate of the log odds that a text with it is toxic, over those of any text."""
    counts = [np.full(1 << BITS, 0.5), np.full(1 << BITS, 0.5)]
    for row, label in zip(rows, toxic, strict=True):
        counts[int(label)][row] += 1
    odds = np.log(counts[1] / counts[0]) - np.log((toxic.sum() + 1) / ((~toxic).sum() + 1))
    return odds - 2 * np.sqrt(1 / counts[0] + 1 / counts[1])


def grades(words: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Grades 0 to 3 derived from yes-or-no labels: a toxic text's grade rises with its distinct words that are typical of toxic texts."""
    typical = _leaning(words, toxic) > LEAST_LEANING
    count = np.array([typical[row].sum() for row in words], dtype=np.int64)
    return np.where(toxic, 1 + sum((count >= step).astype(np.int64) for step in GRADE_STEPS), 0)


def fit_severity(rows: list[np.ndarray], grade: np.ndarray, steps: int = 400, penalty: float = 0.1) -> SeverityModel:
    """Fit weights and thresholds to texts (distinct feature numbers) with grades 0, 1, 2, ... by gradient steps.

    Without toxic texts, or without others, every text gets the chances that the labels have.
    """
    top = max(1, int(grade.max(initial=0)))
    shares = np.array([(np.sum(grade >= k) + 0.01) / (len(grade) + 1) for k in range(1, top + 1)])
    thresholds = -np.log(shares / (1 - shares))
    toxic = grade > 0
    if toxic.all() or not toxic.any():
        return SeverityModel(np.empty(0, dtype=np.int32), np.empty(0), thresholds)
    features = np.flatnonzero(_leaning(rows, toxic) > LEAST_LEANING).astype(np.int32)
    place = np.full(1 << BITS, -1, dtype=np.int32)
    place[features] = np.arange(len(features))
    columns = [place[row][place[row] >= 0] for row in rows]
    owner = np.repeat(np.arange(len(rows)), [len(column) for column in columns])
    column = np.concatenate(columns)
    values = np.concatenate([np.zeros(len(features)), thresholds])
    first, second = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        weights, thresholds = values[: len(features)], values[len(features) :]
        sums = np.bincount(owner, weights[column], minlength=len(rows))
        over = _logistic(sums[:, None] - thresholds)
        # Grade k lies between two thresholds; its chance is the difference of two logistic curves.
        edges = np.hstack([np.ones((len(rows), 1)), over, np.zeros((len(rows), 1))])
        slopes = edges * (1 - edges)
        pick = np.arange(len(rows))
        chance = np.maximum(edges[pick, grade] - edges[pick, grade + 1], 1e-12)
        lower, upper = slopes[pick, grade] / chance, slopes[pick, grade + 1] / chance
        by_sum = upper - lower
        by_threshold = [lower[grade == k + 1].sum() - upper[grade == k].sum() for k in range(top)]
        gradient = np.concatenate([np.bincount(column, by_sum[owner], minlength=len(features)), by_threshold]) / len(rows)
        gradient[: len(features)] += penalty * weights / len(rows)
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        values = values - 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        values[len(features) :] = np.maximum.accumulate(values[len(features) :] + np.arange(top) * 1e-6)
    return SeverityModel(features, values[: len(features)], values[len(features) :])


def learn_severity(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> SeverityModel:
    """Fit a model to a bounded sample of the documents that ``labels`` (doc_id, toxic) marks.

    Both labels have a fixed part of the sample, however rare one of them is. The
    labels say yes or no only, so ``grades`` derives the severity of toxic texts.
    """
    marked = labels.where("doc_id is not null and toxic is not null").select(F.col("doc_id").cast("long"), (F.col("toxic") > 0).alias("toxic"))

    def features(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = utf8(batch["text"])
        found = [pa.array([np.unique(take(text)).tobytes() for text in texts], pa.binary()) for take in (text_features, whole_words)]
        return pa.record_batch([batch["toxic"], *found], ["toxic", "features", "words"])

    texts = texts_of(documents).join(F.broadcast(sampled_by_label(marked, "toxic", sample)), "doc_id")
    rows = map_batches(texts, features, "toxic boolean, features binary, words binary").toArrow()
    found, words = ([np.frombuffer(row, dtype=np.int32) for row in rows[name].to_pylist()] for name in ("features", "words"))
    toxic = np.array(rows["toxic"].to_pylist(), dtype=bool)
    return fit_severity(found, grades(words, toxic))


def score_severity(documents: DataFrame, model: SeverityModel, cut: float = CUT) -> DataFrame:
    """``doc_id``, ``severity`` (expected grade), ``toxic_chance`` and ``toxic`` for every document.

    A null text counts as empty. Empty texts get what a text without features gets.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        chances = shared.value.chances(utf8(batch["text"]))
        columns = [batch["doc_id"], pa.array(chances.sum(axis=1)), pa.array(chances[:, 0]), pa.array(chances[:, 0] >= cut)]
        return pa.record_batch(columns, ["doc_id", "severity", "toxic_chance", "toxic"])

    return map_batches(texts_of(documents), score, "doc_id long, severity double, toxic_chance double, toxic boolean")


def without_toxic(documents: DataFrame, model: SeverityModel, cut: float = CUT) -> DataFrame:
    """The documents that aren't toxic, with all their columns; each row is judged by its own text."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def keep(batch: pa.RecordBatch) -> pa.RecordBatch:
        chances = shared.value.chances([text or b"" for text in utf8(batch["text"])])
        return batch.filter(pa.array(chances[:, 0] < cut))

    return map_batches(documents, keep, documents.schema)


def document_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity of every document, learned from the labelled ones."""
    documents = read_table(spark, data_dir, "documents")
    return score_severity(documents, learn_severity(documents, read_table(spark, data_dir, "labels")))
