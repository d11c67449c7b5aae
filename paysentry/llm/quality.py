"""Text quality by regularised quadratic discriminant analysis.

A text is described by a few statistics of its characters and words, transformed
so that each class is close to a normal distribution. Each class has its own
covariance, shrunk towards its diagonal and towards the covariance of all texts,
and kept as a Cholesky factor. The difference of the two log densities is turned
into the chance of good quality by a logistic curve fitted to the same texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.llm.tables import map_batches, read_table, sampled_by_label, texts_of, utf8
from paysentry.llm.words import mix, word_hashes

#: Labelled documents that a fit looks at, at most.
SAMPLE = 20_000
#: Chance of good quality from which a text is predicted to be good.
CUT = 0.3

_KINDS = [
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    b".,;:'\"-()",
    bytes(i for i in range(33, 127) if not chr(i).isalnum() and chr(i) not in ".,;:'\"-()"),
    b"\n",
    bytes(range(128, 256)),
]
_KIND = np.zeros((256, len(_KINDS)))
for _number, _members in enumerate(_KINDS):
    _KIND[list(_members), _number] = 1


def statistics(text: bytes) -> np.ndarray:
    """Transformed statistics of a whole text; an empty text has those of no characters and no words."""
    size = len(text)
    shares = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256) @ _KIND / max(size, 1)
    words = word_hashes(text)
    count = len(words)
    pairs = mix(words[1:] + np.uint64(3) * words[:-1])
    once = len(np.unique(words)) / max(count, 1)
    pairs_once = len(np.unique(pairs)) / max(len(pairs), 1)
    doubled = np.count_nonzero(words[1:] == words[:-1]) / max(count - 1, 1)
    return np.array([*np.sqrt(shares), np.log1p(count), np.log1p(size / max(count, 1)), once, pairs_once, np.sqrt(doubled)])


@dataclass(frozen=True)
class QualityModel:
    """For classes 0 and 1: means, inverted Cholesky factors and log determinants; then the logistic curve."""

    means: np.ndarray
    factors: np.ndarray
    log_determinants: np.ndarray
    slope: float
    offset: float

    def differences(self, rows: np.ndarray) -> np.ndarray:
        """Log density of class 1 less that of class 0."""
        distances = [np.sum(((rows - mean) @ factor.T) ** 2, axis=1) for mean, factor in zip(self.means, self.factors, strict=True)]
        logs = [-(distance + determinant) / 2 for distance, determinant in zip(distances, self.log_determinants, strict=True)]
        return logs[1] - logs[0]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return _logistic(self.slope * _dampened(self.differences(rows)) + self.offset)


def _dampened(differences: np.ndarray) -> np.ndarray:
    return np.sign(differences) * np.log1p(np.abs(differences))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_quality(rows: np.ndarray, good: np.ndarray, to_all: float = 0.01, to_diagonal: float = 0.2) -> QualityModel:
    """Fit both classes; with fewer than two texts in one of them, scores are the share of good texts."""
    width = rows.shape[1]
    share = (good.sum() + 0.5) / (len(good) + 1)
    if min(good.sum(), (~good).sum()) < 2:
        same = np.zeros((2, width)), np.stack([np.eye(width)] * 2), np.zeros(2)
        return QualityModel(*same, 0.0, float(np.log(share / (1 - share))))
    everything = np.cov(rows.T)
    means, factors, determinants = [], [], []
    for kind in (~good, good):
        own = np.cov(rows[kind].T)
        own = (1 - to_all - to_diagonal) * own + to_all * everything + to_diagonal * np.diag(np.diag(own)) + 1e-6 * np.eye(width)
        lower = np.linalg.cholesky(own)
        means.append(rows[kind].mean(axis=0))
        factors.append(np.linalg.inv(lower))
        determinants.append(2 * np.log(np.diag(lower)).sum())
    model = QualityModel(np.array(means), np.array(factors), np.array(determinants), 1.0, 0.0)
    inputs = np.stack([_dampened(model.differences(rows)), np.ones(len(rows))], axis=1)
    curve = np.array([0.0, np.log(share / (1 - share))])
    for _ in range(30):
        chance = _logistic(inputs @ curve)
        weight = chance * (1 - chance)
        hessian = (inputs * weight[:, None]).T @ inputs + 0.01 * np.eye(2)
        curve = curve + np.linalg.solve(hessian, inputs.T @ (good - chance) - 0.01 * curve)
    return QualityModel(model.means, model.factors, model.log_determinants, float(curve[0]), float(curve[1]))


def learn_quality(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Fit a model to a bounded sample of the documents that ``labels`` (doc_id, quality) marks.

    Both labels have a fixed part of the sample, however rare one of them is.
    """
    marked = labels.where("doc_id is not null and quality is not null").select(F.col("doc_id").cast("long"), (F.col("quality") > 0).alias("good"))

    def describe(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [statistics(text) for text in utf8(batch["text"])]
        return pa.record_batch([batch["good"], pa.array(found, pa.list_(pa.float64()))], ["good", "statistics"])

    texts = texts_of(documents).join(F.broadcast(sampled_by_label(marked, "good", sample)), "doc_id")
    rows = map_batches(texts, describe, "good boolean, statistics array<double>").toArrow()
    width = len(statistics(b""))
    return fit_quality(np.array(rows["statistics"].to_pylist()).reshape(-1, width), np.array(rows["good"].to_pylist(), dtype=bool))


def score_quality(documents: DataFrame, model: QualityModel, cut: float = CUT) -> DataFrame:
    """``doc_id``, ``score`` (chance of good quality) and ``predicted`` (1 from ``cut`` on) for every document.

    Null texts count as empty, which are scored like any other text.
    """

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = model.scores(np.array([statistics(text) for text in utf8(batch["text"])]))
        columns = [batch["doc_id"], pa.array(scores), pa.array((scores >= cut).astype(np.int32))]
        return pa.record_batch(columns, ["doc_id", "score", "predicted"])

    return map_batches(texts_of(documents), score, "doc_id long, score double, predicted int")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones and marked where held out."""
    documents, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return score_quality(documents, learn_quality(documents, labels.where(~held_out))).withColumn("held_out", held_out)
