"""Exact duplicates by composable polynomial fingerprints.

A text's fingerprint is a polynomial in its UTF-8 bytes, modulo two primes.
Chunks are hashed on their own and combined by shifting the earlier part by the
later one's length, so a text of any size needs one chunk in memory beyond
itself. Texts with equal fingerprints are then compared chunk by chunk: in a
group of equal texts the smallest and the largest chunk at each position agree.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.llm.tables import map_batches, read_table, roughly_among, saved, texts_of, utf8

PRIMES = (2147483647, 2147483629)
BASES = (1_000_003, 998_244_353)
CHUNK = 1 << 15


def _descending_powers(base: int, prime: int) -> np.ndarray:
    powers = [1]
    for _ in range(CHUNK - 1):
        powers.append(powers[-1] * base % prime)
    return np.array(powers[::-1], dtype=np.uint64)


_POWERS = [_descending_powers(base, prime) for base, prime in zip(BASES, PRIMES, strict=True)]


def combine(left: tuple[int, ...], right: tuple[int, ...], right_length: int) -> tuple[int, ...]:
    """The fingerprint of two texts joined, from theirs and the length of the second."""
    return tuple(
        (a * pow(base, right_length, prime) + b) % prime
        for a, b, base, prime in zip(left, right, BASES, PRIMES, strict=True)
    )


def fingerprint(text: bytes) -> int:
    """Both residues of a text in one 62-bit number."""
    data = np.frombuffer(text, dtype=np.uint8)
    total = (0, 0)
    for start in range(0, len(data), CHUNK):
        chunk = data[start : start + CHUNK].astype(np.uint64) + np.uint64(1)
        part = tuple(int(chunk @ powers[-len(chunk) :]) % prime for powers, prime in zip(_POWERS, PRIMES, strict=True))
        total = combine(total, part, len(chunk)) if start else part
    return total[0] << 31 | total[1]


def _fingerprints(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = utf8(batch["text"])
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "fingerprint": pa.array([fingerprint(text) for text in texts], pa.int64()),
            "length": pa.array([len(text) for text in texts], pa.int64()),
            "text_sha256": pa.array([hashlib.sha256(text).hexdigest() for text in texts]),
        }
    )


def _differing(texts: DataFrame, prints: DataFrame) -> DataFrame:
    """Fingerprints and lengths that texts with different contents share."""
    repeated = prints.groupBy("fingerprint", "length").count().where("count > 1 and length > 0")
    members = prints.join(repeated, ["fingerprint", "length"], "left_semi").select("doc_id", "fingerprint", "length")
    chunks = roughly_among(texts, members, "doc_id").join(members, "doc_id").select(
        "fingerprint",
        "length",
        F.col("text").cast("binary").alias("bytes"),
        F.explode(F.sequence(F.lit(0), F.floor((F.col("length") - 1) / CHUNK).cast("int"))).alias("position"),
    )
    chunk = F.substring("bytes", F.col("position") * CHUNK + 1, F.lit(CHUNK))
    return (
        chunks.select("fingerprint", "length", "position", chunk.alias("chunk"))
        .groupBy("fingerprint", "length", "position")
        .agg(F.min("chunk").alias("least"), F.max("chunk").alias("most"))
        .where("least != most")
        .select("fingerprint", "length", F.lit(True).alias("differing"))
        .distinct()
    )


def group_copies(documents: DataFrame) -> DataFrame:
    """For every document, the copy that stays and the size of its group.

    Returns ``doc_id``, ``keep_id`` (the largest doc_id of the group),
    ``group_size``, ``kept`` and ``text_sha256``. A null text counts as empty;
    empty texts are copies of each other.
    """
    texts = texts_of(documents)
    schema = "doc_id long, fingerprint long, length long, text_sha256 string"
    prints = saved(map_batches(texts, _fingerprints, schema))
    key = ["fingerprint", "length", "part"]
    parted = (
        prints.join(_differing(texts, prints), ["fingerprint", "length"], "left")
        .withColumn("part", F.when(F.col("differing"), F.col("text_sha256")).otherwise(""))
        .drop("differing")
    )
    groups = parted.groupBy(key).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return parted.join(groups, key).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy groups over the whole documents table."""
    return group_copies(read_table(spark, data_dir, "documents"))
