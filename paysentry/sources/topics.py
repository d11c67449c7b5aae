"""Topics: reading raw message dumps and topic folders, batch and streaming.

A topic is stored as rows of ``partition, offset, broker_time, key, value``,
the layout of a Kafka export. ``(partition, offset)`` identifies a message;
an export may hold exact copies of a row, which :func:`distinct_messages`
folds back into one message before any rule sees it.

Streaming jobs read a topic folder with :func:`read_topic_stream`; with a
Kafka cluster, :func:`read_kafka_stream` gives the same columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.functions.json_codec import decode_payload
from paysentry.operators.positions import with_positions
from paysentry.schemas import TOPIC_SCHEMA
from paysentry.sources.tables import if_present

MESSAGE_COLUMNS = ["partition", "offset", "broker_time", "value"]


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread an input read as fewer splits than the session's task slots over all of them.

    A large table is read split by split, one task per split, with no
    shuffle. A table whose files give fewer splits than there are task slots
    (a small export in one file) would otherwise leave most cores idle for
    the heavy per-row work (JSON parsing), so it is redistributed round-robin.
    """
    try:
        slots = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        return df
    return df.repartition(slots) if splits < slots else df


def read_topic_table(spark: SparkSession, path: str) -> DataFrame:
    """A stored topic dump (parquet) as a batch DataFrame, copies included."""
    return spark.read.parquet(path).select(*MESSAGE_COLUMNS)


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message: exact copies of a ``(partition, offset)`` row are folded together.

    Copies are equal in every column, so a distinct over the message columns
    is exact; it runs as a hash aggregate with map-side combining.
    """
    return messages.select(*MESSAGE_COLUMNS).distinct()


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """A topic dump read as one row per message."""
    return distinct_messages(read_topic_table(spark, path))


def write_topic(messages: DataFrame, folder: str, mode: str = "append") -> None:
    """Write messages (``partition, offset, broker_time, value``) to a topic folder as parquet."""
    messages.select(*MESSAGE_COLUMNS).write.mode(mode).parquet(folder)


def publish(values: DataFrame, folder: str) -> DataFrame:
    """Append ``key`` and ``value`` rows to a topic folder as new messages, and return these.

    They are dealt to the partitions that the topic has, or to partition 0 of a new one,
    and take the offsets behind each partition's last. Positions are fixed in the shared
    checkpoint folder before anything is written.
    """
    spark = values.sparkSession
    old = if_present(lambda: spark.read.parquet(folder).groupBy("partition").agg(F.max("offset").alias("last")))
    ends = [tuple(row) for row in old.orderBy("partition").collect()] if old is not None else []
    partitions, lasts = zip(*(ends or [(0, -1)]), strict=True)
    number = F.col("position") % len(partitions)
    placed = with_positions(values.checkpoint()).select(
        F.get(F.lit(list(partitions)), number.cast("int")).alias("partition"),
        (F.get(F.lit(list(lasts)).cast("array<bigint>"), number.cast("int")) + F.floor(F.col("position") / len(partitions)) + 1).alias("offset"),
        F.current_timestamp().alias("broker_time"),
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
    )
    messages = placed.checkpoint()
    messages.write.mode("append").parquet(folder)
    return messages


def read_topic_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a topic folder as a stream with the fixed topic schema."""
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder).select(*MESSAGE_COLUMNS)


def read_records(
    spark: SparkSession, folder: str, fields: Sequence[tuple[str, str]], max_files_per_trigger: int | None = None
) -> DataFrame:
    """Subscribe to a topic folder and decode its payloads into typed fields (see ``decode_payload``).

    Each consumer of a topic is its own streaming query with its own
    checkpoint, which keeps its own position in the topic.
    """
    return decode_payload(read_topic_stream(spark, folder, max_files_per_trigger), fields)


def read_kafka_stream(
    spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "latest"
) -> DataFrame:
    """Subscribe to a Kafka topic; needs the Spark Kafka connector on the classpath."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
        .select("partition", "offset", F.col("timestamp").alias("broker_time"), "value")
    )
