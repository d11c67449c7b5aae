"""From raw documents to token ids: a corpus for training, stage by stage.

Each stage takes the session, the documents left so far and the folder of the
corpus tables. What it returns is written as Parquet, and the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.llm import exact_copies, mixing, overlap_join, pieces, toxicity
from paysentry.llm.tables import ROW, numbered, read_table
from paysentry.operators.joins import bounded_broadcast
from paysentry.session import run_folder


def _by_row(rows: DataFrame) -> DataFrame:
    """The texts with their row numbers as doc_ids, so that an operator tells all rows apart."""
    return rows.select(F.col(ROW).alias("doc_id"), "text")


def _one_of_each(rows: DataFrame, groups: DataFrame, last: bool) -> DataFrame:
    """One row of each group (``ROW``, ``group``): that with the last or the first doc_id, and one without only if none has any."""
    doc_id = F.col("doc_id").cast("long")
    order = F.struct(doc_id.isNotNull() if last else doc_id.isNull(), doc_id, ROW)
    members = groups.join(rows.select(ROW, order.alias("order")), ROW)
    picked = members.groupBy("group").agg((F.max if last else F.min)("order").alias("order")).select(f"order.{ROW}")
    # Only the numbers travel while they are few enough, not the texts.
    return rows.join(bounded_broadcast(picked), ROW, "left_semi").drop(ROW)


def drop_toxic(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents that aren't called toxic, as learned from the labelled ones among them."""
    return toxicity.without_toxic(documents, toxicity.learn_severity(documents, read_table(spark, data_dir, "labels")))


def drop_exact_copies(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    rows = numbered(documents)
    copies = exact_copies.group_copies(_by_row(rows))
    return _one_of_each(rows, copies.select(F.col("doc_id").alias(ROW), F.col("keep_id").alias("group")), last=True)


def drop_near_copies(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group linked by four fifths of their five-word shingles."""
    rows = numbered(documents)
    similar = overlap_join.similar_documents(_by_row(rows))
    return _one_of_each(rows, similar.select(F.col("doc_id").alias(ROW), F.col("component_id").alias("group")), last=False)


def mix(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_rows(documents)


def tokenize(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    return pieces.round_trip(documents)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources", mix),
    ("SentencePiece", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    documents, folder = read_table(spark, data_dir, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, documents, data_dir).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
