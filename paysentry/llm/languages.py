"""Language identification with string kernels.

Two texts are as alike as the sets of short letter sequences that occur in them
(a blended spectrum, presence only). Passages of a few training texts serve as landmarks;
Nyström's method turns the kernel values with them into features, on which one
ridge regression per language is fitted against the rest. Scoring a batch is two
matrix products. Long texts are scored in blocks, and the blocks' scores averaged.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysentry.llm.tables import map_batches, read_table, saved, texts_of, utf8
from paysentry.llm.words import LETTERS

#: Texts that a fit looks at, at most, and those of them that are landmarks.
SAMPLE, LANDMARKS = 4_000, 128
#: Sequences of up to this many bytes, each length with as many hash slots.
LONGEST, SLOTS = 4, 1 << 12
#: Bytes in a block, and blocks of one text scored at once.
BLOCK, RUN = 2048, 8
UNKNOWN = "und"

_CODE = np.where(LETTERS.gaps, 0, np.arange(256)).astype(np.uint32)
_CODE[65:91] = _CODE[97:123]


def spectra(text: bytes) -> np.ndarray:
    """Which sequences occur in each block of the text, one row per block, scaled to length 1."""
    data = _CODE[np.frombuffer(b" " + text + b" ", dtype=np.uint8)]
    rows = np.zeros((-(-len(data) // BLOCK), LONGEST * SLOTS), dtype=np.float32)
    first = np.arange(len(data)) // BLOCK
    code = data
    for length in range(1, LONGEST + 1):
        if length > 1:
            code = code[:-1] * np.uint32(0x01000193) + data[length - 1 :]
        slot = (code * np.uint32(0x9E3779B1)) >> np.uint32(20)
        rows[first[: len(code)], slot + np.uint32((length - 1) * SLOTS)] = 1
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


@dataclass(frozen=True)
class LanguageModel:
    """Landmark spectra and, for each of them, its part in every language's score."""

    languages: list[str]
    landmarks: np.ndarray
    parts: np.ndarray
    offsets: np.ndarray

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Each text's score for each language, about 1 for its own and 0 for others."""
        return likeness(texts, self.landmarks) @ self.parts + self.offsets


def likeness(texts: list[bytes], landmarks: np.ndarray) -> np.ndarray:
    """Kernel values of each whole text with every landmark, averaged over the text's blocks."""
    step = RUN * BLOCK - 2
    runs = ((i, text[start : start + step]) for i, text in enumerate(texts) for start in range(0, max(len(text), 1), step))
    total, blocks = np.zeros((len(texts), len(landmarks))), np.zeros((len(texts), 1))
    for group in batched(runs, 16):
        rows = [spectra(run) for _, run in group]
        owner = np.repeat([i for i, _ in group], [len(row) for row in rows])
        np.add.at(total, owner, np.concatenate(rows) @ landmarks.T)
        np.add.at(blocks, owner, 1)
    return total / blocks


def fit_languages(likenesses: np.ndarray, names: list[str], chosen: np.ndarray, ridge: float = 0.1) -> LanguageModel:
    """Fit to texts with known languages, given their ``likeness`` to the ``chosen`` landmarks."""
    languages = sorted(set(names))
    if not languages:
        return LanguageModel([], np.zeros((0, LONGEST * SLOTS), dtype=np.float32), np.zeros((0, 0)), np.zeros(0))
    values, vectors = np.linalg.eigh((chosen @ chosen.T).astype(np.float64))
    kept = values > 1e-4
    whitened = vectors[:, kept] / np.sqrt(values[kept])
    features = likenesses @ whitened
    targets = np.array([[name == language for language in languages] for name in names], dtype=np.float64)
    offsets, centre = targets.mean(axis=0), features.mean(axis=0)
    features = features - centre
    weights = np.linalg.solve(features.T @ features + ridge * np.eye(features.shape[1]), features.T @ (targets - offsets))
    return LanguageModel(languages, chosen, (whitened @ weights).astype(np.float32), offsets - centre @ weights)


def sampled_by_language(known: DataFrame, size: int) -> DataFrame:
    """At most ``size`` rows (``doc_id``, ``lang``) with distinct doc_ids, dealt to the languages in turn.

    ``turn`` counts a language's rows, so rare languages are in the sample with all they have.
    """
    drawn = F.xxhash64(F.lit("sample"), "doc_id")
    counts = known.groupBy("lang").agg(F.count("*").alias("rows"))
    # No language can need many more rows than the whole sample; the rest is left out before rows are ranked.
    part = (F.shiftrightunsigned(drawn, 11) / F.lit(float(1 << 53))) * F.col("rows") < 1.5 * size + 50
    few = known.join(F.broadcast(counts), "lang").where(part).groupBy("doc_id").agg(F.max("lang").alias("lang"))
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(drawn, "doc_id"))
    return few.withColumn("turn", turn).orderBy("turn", drawn, "doc_id").limit(size)


def learn_languages(documents: DataFrame, sample: int = SAMPLE, landmarks: int = LANDMARKS) -> LanguageModel:
    """Fit a model to whole texts from a bounded sample of every known language's documents.

    One passage each of the first ``landmarks`` texts, dealt to the languages in turn,
    is a landmark. Long texts are compared with these where they lie; only a row
    of kernel values for each comes back.
    """
    known = documents.where("doc_id is not null and text is not null and lang is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang")
    )
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - BLOCK // 2, F.lit(0)) + 1).cast("int") + 1
    passage = F.substring("text", start, F.lit(BLOCK // 2)).alias("text")
    drawn = saved(sampled_by_language(known, sample))
    first = drawn.orderBy("turn", F.xxhash64("doc_id"), "doc_id").limit(landmarks)
    passages = texts_of(documents).join(F.broadcast(first), "doc_id").select("turn", "doc_id", passage).orderBy("turn", F.xxhash64("doc_id"), "doc_id", "text")
    chosen = [spectra(text)[:1] for text in utf8(passages.limit(landmarks).toArrow()["text"].combine_chunks())]
    shared = documents.sparkSession.sparkContext.broadcast(np.concatenate([np.zeros((0, LONGEST * SLOTS), dtype=np.float32), *chosen]))

    def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = likeness(utf8(batch["text"]), shared.value)
        return pa.record_batch([batch["lang"], pa.array(list(values), pa.list_(pa.float64()))], ["lang", "likeness"])

    texts = texts_of(documents).join(F.broadcast(drawn.select("doc_id", "lang")), "doc_id")
    rows = map_batches(texts, compare, "lang string, likeness array<double>").orderBy("lang", "likeness").toArrow()
    return fit_languages(np.array(rows["likeness"].to_pylist()), rows["lang"].to_pylist(), shared.value)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for every document.

    A text that is null or has no letter, and every text if no language was
    learned, is ``und`` with score 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def identify(batch: pa.RecordBatch) -> pa.RecordBatch:
        model = shared.value
        scores = model.scores(utf8(batch["text"])) if model.languages else np.zeros((batch.num_rows, 1))
        lettered = [bool(model.languages) and any(map(str.isalpha, text)) for text in batch["text"].to_pylist()]
        names = [model.languages[best] if known else UNKNOWN for best, known in zip(scores.argmax(axis=1), lettered, strict=True)]
        columns = [batch["doc_id"], pa.array(names), pa.array(np.where(lettered, scores.max(axis=1).clip(0, 1).round(5), 0.0))]
        return pa.record_batch(columns, ["doc_id", "lang_pred", "score"])

    return map_batches(texts_of(documents), identify, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them and marked where held out."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    return identify_languages(documents, learn_languages(documents.where(~held_out))).withColumn("held_out", held_out)
