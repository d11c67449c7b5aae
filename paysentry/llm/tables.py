"""Reading the corpus tables and moving texts between Spark and Arrow."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paysentry.session import checkpoint_root, prepare_session, run_folder

#: Bits of a hash value that the filter of ``roughly_among`` tells apart.
FILTER_BITS = 24
#: Rows that Python functions see at once.
SLICE = 500
#: Column that numbers rows, and bits of it that number those of one file.
ROW, FILE_ROW_BITS = "_row_number", 36


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare_session(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def texts_of(documents: DataFrame) -> DataFrame:
    """The two columns text operators read; a null text counts as empty."""
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))


def sampled(rows: DataFrame, size: int) -> DataFrame:
    """At most ``size`` rows with distinct doc_ids, the same ones each time: those whose ids hash lowest.

    Fits are made on such a sample, so what they hold in memory doesn't grow with the corpus.
    """
    single = rows.groupBy("doc_id").agg(F.count("*").alias("rows"), *(F.max(name).alias(name) for name in rows.columns if name != "doc_id")).drop("rows")
    return single.orderBy(F.xxhash64(F.lit("sample"), "doc_id"), "doc_id").limit(size)


def sampled_by_label(rows: DataFrame, label: str, size: int) -> DataFrame:
    """At most ``size`` rows (``doc_id`` and the boolean ``label``) with distinct doc_ids, a tenth of them for each label however rare it is."""
    single = rows.groupBy("doc_id").agg(F.max(label).alias(label))
    share = size // 10
    parts = [sampled(single.where(F.col(label)), share), sampled(single.where(~F.col(label)), share), sampled(single, size - 2 * share)]
    return reduce(DataFrame.unionByName, parts).distinct()


def utf8(column: pa.Array) -> list[bytes | None]:
    """The texts of a string column as UTF-8 bytes."""
    return column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()).to_pylist()


def map_batches(frame: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str | StructType) -> DataFrame:
    """Apply a function to every Arrow batch, ``SLICE`` rows at a time, which limits what it holds in memory."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (function(batch.slice(start, SLICE)) for batch in batches for start in range(0, batch.num_rows, SLICE))

    return frame.mapInArrow(run, schema)


def saved(frame: DataFrame) -> DataFrame:
    """The same rows, written once to the shared checkpoint folder and read from there."""
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def numbered(documents: DataFrame) -> DataFrame:
    """The rows with a number of their own in ``ROW``, whatever their doc_ids; every reading sees the same numbers.

    Rows of a stored table are numbered by file and place there, so they aren't written
    again. Others are first written to the shared checkpoint folder.
    """
    if not _is_stored_table(documents):
        path = run_folder(documents.sparkSession, "rows")
        documents.write.parquet(path)
        documents = documents.sparkSession.read.parquet(path)
    file, place = F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place")
    names = sorted(row["_file"] for row in documents.select(file).distinct().collect())
    files = documents.sparkSession.createDataFrame(list(enumerate(names)), "_number long, _file string")
    number = F.shiftleft("_number", FILE_ROW_BITS) + F.col("_place")
    return documents.select("*", file, place).join(F.broadcast(files), "_file").select(*documents.columns, number.alias(ROW))


def _is_stored_table(rows: DataFrame) -> bool:
    """Whether ``rows`` are those of files as they are: a join or generator after reading could repeat a place in a file."""
    return bool(rows.inputFiles()) and rows._jdf.queryExecution().analyzed().children().isEmpty()


def positioned(rows: DataFrame, *order: str | Column) -> DataFrame:
    """The rows with their ``position`` from 0 on when sorted by ``order``.

    They are sorted by ranges and written to the shared checkpoint folder; positions
    follow from the ranges' sizes, so no task sees more than one range. Finding the
    ranges takes a reading of its own, so the rows are written once before, too.
    """
    part, index = F.spark_partition_id(), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    placed = saved(saved(rows).orderBy(*order)).select("*", part.alias("_part"), index.alias("_index"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_part").agg(F.count("*").alias("rows")).select("_part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("_start"))
    return placed.join(F.broadcast(starts), "_part").select(*rows.columns, (F.col("_start") + F.col("_index")).alias("position"))


def roughly_among(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """The rows whose ``name`` is in ``keys``, and a few others; saves a later join from shuffling the rest.

    The filter has one bit for each of ``2**FILTER_BITS`` hash values, so its size is
    fixed. With very many keys it lets more rows pass, which that join then drops.
    """
    slot = F.shiftrightunsigned(F.xxhash64(name), 64 - FILTER_BITS).cast("int").alias("slot")
    wanted = np.zeros(1 << FILTER_BITS, dtype=bool)
    wanted[keys.select(slot).distinct().toArrow()["slot"].to_numpy()] = True
    bits = rows.sparkSession.sparkContext.broadcast(np.packbits(wanted))

    def keep(batch: pa.RecordBatch) -> pa.RecordBatch:
        slots = batch["slot"].to_numpy()
        found = bits.value[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8) & 1
        return batch.drop_columns("slot").filter(pa.array(found.astype(bool)))

    return map_batches(rows.select("*", slot), keep, rows.schema.simpleString()[7:-1].replace(":", " "))


def whole_groups(batches: Iterator[pa.RecordBatch], key: list[str], rows: int = 20_000) -> Iterator[pa.Table]:
    """Join sorted batches into tables of about ``rows`` rows that never end within a group of equal keys."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(part.num_rows for part in held) < rows:
            continue
        table = pa.Table.from_batches(held)
        last = [table[name][-1] for name in key]
        same = reduce(pc.and_, (pc.equal(table[name], value) for name, value in zip(key, last, strict=True)))
        cut = pc.index(same, True).as_py()
        if cut:
            yield table.slice(0, cut).combine_chunks()
        held = table.slice(cut).to_batches()
    if held:
        yield pa.Table.from_batches(held).combine_chunks()
