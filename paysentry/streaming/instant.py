"""Velocity alerts on the very message that takes a user over the limit.

Messages are judged in order of arrival. What later ones need, the last half hour
and the alerts raised in it, is written with each micro-batch's alerts. So a batch
that is replayed after a stop rewrites its own files and changes nothing, and how
the stream is cut into batches doesn't matter as long as they come in order.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.config import DEFAULT_RULES, Rules
from paysentry.operators.records import decode_transactions, with_event_time
from paysentry.sources.tables import if_present

WIDTH = 15 * 60 * 1_000_000
JUDGED = "user_id bigint, arrived bigint, partition int, offset bigint, transaction_id bigint, event bigint, txn_count bigint, raised boolean, fresh boolean"


class UserTimes:
    """Event times of one user's latest messages, in order, and when the last alert was raised."""

    def __init__(self) -> None:
        self.events: list[int] = []
        self.alerted: int | None = None

    def add(self, arrived: int, event: int) -> int:
        """Take in a message, and return its event time's place. Those too old for any later message are forgotten."""
        del self.events[: bisect_right(self.events, arrived - 2 * WIDTH)]
        place = bisect_right(self.events, event)
        self.events.insert(place, event)
        return place

    def judge(self, arrived: int, event: int, max_count: int) -> int | None:
        """Take in a new message; if it raises an alert, return the size of the largest group around it."""
        events, place = self.events, self.add(arrived, event)
        if self.alerted is not None and arrived - self.alerted < WIDTH:
            return None
        # Groups over the limit show among the nearest neighbours; the largest is only looked for then.
        if not any(events[i + max_count] - events[i] < WIDTH for i in range(max(0, place - max_count), min(place, len(events) - max_count - 1) + 1)):
            return None
        self.alerted = arrived
        return max(bisect_left(events, events[i] + WIDTH) - i for i in range(bisect_right(events, event - WIDTH), place + 1))


def judge_messages(rows: DataFrame, newest: int, max_count: int) -> DataFrame:
    """Judge fresh rows behind those known from before; returns new alerts and what later messages need.

    Each task reads its users' messages in order, and holds half an hour of one user.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        user, times, position = None, UserTimes(), None
        for batch in batches:
            counts, raised, kept = batch["txn_count"].to_pylist(), batch["raised"].to_pylist(), []
            columns = (batch[name].to_pylist() for name in ("user_id", "arrived", "partition", "offset", "event", "fresh"))
            for i, (owner, arrived, partition, offset, event, fresh) in enumerate(zip(*columns, strict=True)):
                if owner != user:
                    user, times, position = owner, UserTimes(), None
                repeated = (arrived, partition, offset) == position
                position = (arrived, partition, offset)
                if fresh and not repeated:
                    counts[i] = times.judge(arrived, event, max_count)
                    raised[i] = counts[i] is not None
                elif not repeated:
                    times.add(arrived, event)
                    times.alerted = arrived if raised[i] else times.alerted
                needed = event > newest - 2 * WIDTH or (raised[i] and arrived > newest - WIDTH)
                kept.append(not repeated and (needed or (fresh and raised[i])))
            for name, values in (("txn_count", pa.array(counts, pa.int64())), ("raised", pa.array(raised, pa.bool_()))):
                batch = batch.set_column(batch.schema.get_field_index(name), name, values)
            yield batch.filter(pa.array(kept, pa.bool_()))

    order = ["user_id", "arrived", "partition", "offset", "fresh"]
    return rows.repartition("user_id").sortWithinPartitions(*order).mapInArrow(judge, JUDGED)


def alert_writer(folder: str, rules: Rules = DEFAULT_RULES) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that judges a micro-batch of the topic and records it in ``folder``.

    Messages without a user or an event time, or whose event time is more than 15
    minutes away from their arrival, are left out.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        newest = batch.agg(F.unix_micros(F.max("broker_time"))).first()[0]
        if newest is None:
            return
        timed = with_event_time(decode_transactions(batch)).select(
            "user_id", F.unix_micros("broker_time").alias("arrived"), "partition", "offset", "transaction_id", F.unix_micros("event_time").alias("event"),
            F.lit(None).cast("bigint").alias("txn_count"), F.lit(False).alias("raised"), F.lit(True).alias("fresh"),
        )
        rows = timed.where("user_id is not null and event is not null").where(F.abs(F.col("arrived") - F.col("event")) <= WIDTH)
        judged = if_present(lambda: batch.sparkSession.read.parquet(folder))
        earlier = judged.where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0] if judged is not None else None
        if earlier is not None:
            rows = rows.unionByName(judged.where(F.col("batch_id") == earlier).drop("batch_id").withColumn("fresh", F.lit(False)))
        judge_messages(rows, newest, rules.max_count).write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")

    return write


def raised_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Every alert recorded in ``folder``, at the time when its message arrived."""
    judged = if_present(lambda: spark.read.parquet(folder))
    judged = judged if judged is not None else spark.createDataFrame([], JUDGED)
    return judged.where("fresh and raised").select("partition", "offset", "user_id", "transaction_id", "txn_count", F.timestamp_micros("arrived").alias("alert_time"))
