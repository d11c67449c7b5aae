"""SentencePiece encoding and decoding with a table of distinct chunks.

The library writes a space as a marker, and no piece of the vocabularies used
here has a marker after another character. A text therefore falls into chunks,
each a run of markers with the word behind it, that never influence each other.
Every distinct chunk is segmented once by the library and its ids are put back
by position, which gives the ids of the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.llm.tables import read_table, texts_of

MARKER = "▁"
#: Chunks that a worker's table holds before it is begun anew.
TABLE_SIZE = 100_000
_CHUNK = re.compile(" +[^ ]*")


def default_model() -> str:
    """The 32,000-piece vocabulary in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class ChunkTable:
    """Ids of each distinct chunk of the texts seen so far, a chunk's first marker left out."""

    def __init__(self, model: bytes) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = (self.library.id_to_piece(i) for i in range(self.library.get_piece_size()))
        if any(MARKER in piece.lstrip(MARKER) for piece in pieces) or self.library.encode("a") == self.library.encode(" a"):
            raise ValueError("this vocabulary has pieces that cross a marker, or drops white space")
        self.ids: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as 32-bit integers in native order."""
        chunks = [_chunks(text) for text in texts]
        if len(self.ids) > TABLE_SIZE:
            self.ids.clear()
        new = list(set().union(*chunks).difference(self.ids))
        # The library itself puts one marker before whatever it is given, except before nothing.
        found = self.library.encode(new, num_threads=1)
        flat, start = np.fromiter(chain.from_iterable(found), dtype=np.int32).tobytes(), 0
        for chunk, ids in zip(new, found, strict=True):
            end = start + 4 * len(ids)
            self.ids[chunk] = flat[start:end]
            start = end
        if "" in self.ids:
            self.ids[""] = np.array([self.library.piece_to_id(MARKER)], dtype=np.int32).tobytes()
        return [b"".join(map(self.ids.__getitem__, one)) for one in chunks]


def _chunks(text: str) -> list[str]:
    if not text:
        return []
    if MARKER in text:
        text = text.replace(MARKER, " ")
    if text[0] != " " and "  " not in text:
        return text.split(" ")
    return [chunk[1:] for chunk in _CHUNK.findall(" " + text)]


class PieceTable:
    """Bytes of all pieces in a row, to put texts together again."""

    def __init__(self, model: bytes) -> None:
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        count = library.get_piece_size()
        pieces = [bytes([int(library.id_to_piece(i)[3:5], 16)]) if library.is_byte(i) else library.id_to_piece(i).replace(MARKER, " ").encode() for i in range(count)]
        self.special = np.array([library.is_control(i) or library.is_unknown(i) or library.is_unused(i) for i in range(count)])
        self.bytes = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        self.lengths = np.array([len(piece) for piece in pieces])
        self.starts = np.cumsum(self.lengths) - self.lengths

    def decode(self, ids: np.ndarray) -> str:
        if not self.special[ids].any():
            lengths = self.lengths[ids]
            ends = np.cumsum(lengths)
            source = np.repeat(self.starts[ids] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)
            try:
                return self.bytes[source].tobytes().decode().removeprefix(" ")
            except UnicodeDecodeError:
                pass
        return self.library.decode(ids.tolist())


@cache
def chunk_table(model: bytes) -> ChunkTable:
    """One table for each Python worker, kept from task to task."""
    return ChunkTable(model)


@cache
def piece_table(model: bytes) -> PieceTable:
    """One table for each Python worker, kept from task to task."""
    return PieceTable(model)


def _encoded(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    table = chunk_table(model)
    for batch in batches:
        for part in _parts(batch):
            found = table.encode(part["text"].to_pylist())
            offsets = np.cumsum([0, *(len(ids) // 4 for ids in found)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(found), dtype=np.int32)))
            yield pa.record_batch([part["doc_id"], ids], ["doc_id", "ids"])


def _decoded(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    table = piece_table(model)
    for batch in batches:
        for part in _parts(batch):
            ids = part["ids"]
            values, ends = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
            texts = [table.decode(values[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.record_batch([part["doc_id"], ids, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])


def encode_texts(documents: DataFrame, model_path: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids``, the whole text's piece ids without begin and end ids.

    Null and empty texts have no ids. Repeated rows stay repeated.
    """
    model = broadcast_model(documents.sparkSession, model_path)
    return texts_of(documents).mapInArrow(lambda batches: _encoded(batches, model.value), "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` and ``text``, decoded from each row's ids as the library does."""
    model = broadcast_model(encoded.sparkSession, model_path)
    rows = encoded.select("doc_id", F.coalesce("ids", F.array().cast("array<int>")).alias("ids"))
    return rows.mapInArrow(lambda batches: _decoded(batches, model.value), "doc_id long, ids array<int>, text string")


def round_trip(documents: DataFrame, model_path: str | None = None) -> DataFrame:
    """What ``decode_ids`` makes of ``encode_texts``, with one Python worker for each task instead of two."""
    model = broadcast_model(documents.sparkSession, model_path)
    return texts_of(documents).mapInArrow(lambda batches: _decoded(_encoded(batches, model.value), model.value), "doc_id long, ids array<int>, text string")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document."""
    decoded = round_trip(read_table(spark, data_dir, "documents"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def _parts(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    return (batch.slice(start, rows) for start in range(0, batch.num_rows, rows))


def broadcast_model(spark: SparkSession, path: str | None) -> Broadcast:
    """A vocabulary's file, by default the one in TOKENIZER_DIR, for all tasks."""
    with open(path or default_model(), "rb") as file:
        return spark.sparkContext.broadcast(file.read())
