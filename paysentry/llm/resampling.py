"""Importance resampling of documents towards a target distribution.

A text's features are its runs of one to three words, hashed into buckets. A bucket's
gain is the log ratio of its share in the target texts to that in all documents, as
an integer. A document's weight is the sum of gains over its features, and adding
Gumbel noise to it turns "the highest scores" into a weighted draw without replacement.

Weights are summed bit by bit: the counts of 64 buckets share a machine word in each
bit plane, and so do the gains. Two planes' common bits are counted and weighed by
their powers of two, which gives exact integer sums however often a feature occurs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.llm.tables import positioned, read_table, texts_of, utf8

BUCKETS = 10_000
#: Gains are multiplied by this before they are rounded down; so is the noise.
SCALE = 1000
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
#: Documents whose counts are sliced at once.
SLICE = 64
#: Words are runs of letters and digits, where every character outside ASCII counts as a letter.
_WORD_BYTES = bytes(i + 32 if 65 <= i <= 90 else i if i >= 128 or chr(i).isalnum() else 32 for i in range(256))


def feature_buckets(text: bytes) -> tuple[np.ndarray, int]:
    """The bucket of every run of one, two and three words, repeats included, and the number of words."""
    words = text.translate(_WORD_BYTES).split()
    following = [b" " + word for word in words]
    one = list(map(crc32, words))
    # A checksum goes on from that of the run without its last word.
    two = list(map(crc32, following[1:], one))
    three = list(map(crc32, following[2:], two))
    return np.array(one + two + three, dtype=np.int64) % BUCKETS, len(words)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in utf8(batch["text"]):
                counts += np.bincount(feature_buckets(text)[0], minlength=BUCKETS)
        at = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(at), pa.array(counts[at])], ["bucket", "features"])

    found = texts.select("text").mapInArrow(run, "bucket long, features long").groupBy("bucket").agg(F.sum("features").alias("features")).toArrow()
    counts = np.zeros(BUCKETS, dtype=np.int64)
    counts[found["bucket"].to_numpy()] = found["features"].to_numpy()
    return counts


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Each bucket's gain from the counts of target texts and of all documents, with one added to every count."""
    all_target, all_corpus = float(target.sum() + len(target)), float(corpus.sum() + len(corpus))
    ratios = ((t + 1.0) * all_corpus / ((s + 1.0) * all_target) for t, s in zip(target.tolist(), corpus.tolist(), strict=True))
    return np.array([math.floor(SCALE * math.log(ratio)) for ratio in ratios], dtype=np.int64)


def bit_planes(numbers: np.ndarray) -> np.ndarray:
    """Planes by bit, lowest first: for each row of numbers, a bit of all of them packed into machine words."""
    planes = []
    for bit in range(int(numbers.max(initial=0)).bit_length()):
        packed = np.packbits((numbers >> bit & 1).astype(np.uint8), axis=1)
        planes.append(np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64))
    return np.array(planes)


class GainPlanes:
    """Gains cut into bit planes, positive and negative ones apart."""

    def __init__(self, gains: np.ndarray) -> None:
        self.signed = [(sign, bit, plane[0]) for sign in (1, -1) for bit, plane in enumerate(bit_planes(np.maximum(sign * gains, 0)[None]))]

    def weights(self, counts: np.ndarray) -> np.ndarray:
        """The sum of count times gain for each row of ``counts``."""
        total = np.zeros(len(counts), dtype=np.int64)
        for bit, plane in enumerate(bit_planes(counts)):
            for sign, gain_bit, gains in self.signed:
                total += sign * (np.bitwise_count(plane & gains).sum(axis=1, dtype=np.int64) << (bit + gain_bit))
        return total


def weigh(texts: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of every text."""
    shared = texts.sparkSession.sparkContext.broadcast(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = GainPlanes(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                part = batch.slice(start, SLICE)
                found = [feature_buckets(text) for text in utf8(part["text"])]
                counts = np.stack([np.bincount(buckets, minlength=BUCKETS) for buckets, _ in found])
                columns = [pa.array([words for _, words in found], pa.int64()), pa.array([len(buckets) for buckets, _ in found], pa.int64()), pa.array(planes.weights(counts))]
                yield pa.record_batch([part["doc_id"], *columns], ["doc_id", "n_words", "n_features", "weight"])

    return texts.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Noise that depends on the seed and the doc_id alone, rounded down after scaling."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(text.cast("binary"), 256), 1, 8), 16, 10).cast("long") + 0.5) / F.lit(4294967296.0)
    return F.floor(-SCALE * F.log(-F.log(uniform))).cast("long")


def resample(documents: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``LEAST_WORDS`` words, so that they look like ``target`` texts.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` (from 1,
    highest score first, ties to the smaller doc_id; null for documents not drawn) for
    every document. Null texts count as empty; these have no features and weight 0. Rows
    with equal doc_ids get the same noise and are drawn on their own.
    """
    texts = texts_of(documents)
    gains = bucket_gains(bucket_counts(target.select(F.coalesce("text", F.lit("")).alias("text"))), bucket_counts(texts))
    scored = weigh(texts, gains).withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
    able = F.col("n_words") >= LEAST_WORDS
    placed = positioned(scored, able.desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last(), "n_features")
    drawn = F.floor(placed.agg(F.count_if(able)).scalar() * percent / 100)
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("position") < drawn, F.col("position") + 1).alias("rank"))


def towards_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A twentieth of all documents, drawn to look like the benchmark's texts."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
