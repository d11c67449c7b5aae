"""Running streaming queries to completion over a topic folder.

A finite run uses the ``availableNow`` trigger: every message present when the
query starts is processed, the watermark advances, windows it closes are
emitted, and the query stops. A later run on the same checkpoint resumes from
the recorded offsets and window state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysentry.config import DEFAULT_RULES, Rules
from paysentry.sources.topics import read_topic_stream
from paysentry.streaming.detector import decoded_stream, velocity_alerts


def run_to_folder(
    frame: DataFrame, out_path: str, checkpoint: str, name: str | None = None, mode: str = "append"
) -> list[dict]:
    """Run a streaming DataFrame with ``availableNow`` into a parquet folder, wait for it, and return its progress reports."""
    writer = (
        frame.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode(mode)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
    return [dict(progress) for progress in query.recentProgress]


def rows_dropped_by_watermark(progress: list[dict]) -> int:
    """Late input dropped by the stateful operators over a run's progress reports.

    Spark counts dropped rows after partial aggregation, so several late rows of
    one window and user count once.
    """
    return sum(
        int(op.get("numRowsDroppedByWatermark", 0)) for report in progress for op in report.get("stateOperators", [])
    )


def run_velocity_stream(
    spark: SparkSession, topic_folder: str, out_path: str, checkpoint: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run the velocity query over everything in the topic folder; returns the alerts written so far."""
    alerts = velocity_alerts(decoded_stream(read_topic_stream(spark, topic_folder)), rules)
    run_to_folder(alerts, out_path, checkpoint, name=None)
    return spark.read.parquet(out_path)


def run_velocity_stream_with_drops(
    spark: SparkSession, topic_folder: str, out_path: str, checkpoint: str, rules: Rules = DEFAULT_RULES
) -> tuple[DataFrame, int]:
    """As :func:`run_velocity_stream`, also returning the rows this run dropped as late."""
    alerts = velocity_alerts(decoded_stream(read_topic_stream(spark, topic_folder)), rules)
    progress = run_to_folder(alerts, out_path, checkpoint, name=None)
    return spark.read.parquet(out_path), rows_dropped_by_watermark(progress)
