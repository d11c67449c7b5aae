"""Watermark semantics computed in batch, for audits and replays of a stored topic.

Structured Streaming decides lateness per micro-batch: the watermark used by
batch k is the greatest event time seen before it, minus the delay, and a row
counts only if its window ends after that watermark. When a topic is replayed
in fixed batches (for example one batch per broker-time hour), those rules
are a function of the data alone, so they can be computed in one distributed
pass instead of hundreds of sequential micro-batches.

Each job reads the topic once: rows are aggregated per (batch, user, window)
with their count and greatest event time, and that aggregate is checkpointed.
Everything else — per-batch maxima, the running watermark, late groups, the
final watermark — is derived from the checkpointed aggregate, whose size is
bounded by users x windows, not by the number of messages.

The tests check these results against real streaming runs with the same batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysentry.config import DEFAULT_RULES, Rules, interval_seconds
from paysentry.operators.joins import bounded_broadcast
from paysentry.operators.keyed import ARRIVAL_ORDER
from paysentry.operators.rules import velocity_alert_rows


def _delay(rules: Rules) -> Column:
    return F.make_dt_interval(secs=F.lit(interval_seconds(rules.watermark_delay)))


def window_aggregate(rows: DataFrame, rules: Rules = DEFAULT_RULES, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Per (extra keys, user, stream window): row count and greatest event time; null times left out."""
    return (
        rows.where(F.col("event_time").isNotNull())
        .groupBy(*extra_keys, F.col("user_id"), F.window("event_time", rules.stream_window).alias("w"))
        .agg(F.count(F.lit(1)).alias("txn_count"), F.max("event_time").alias("max_event"))
        .select(
            *extra_keys,
            "user_id",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "txn_count",
            "max_event",
        )
    )


def _final_watermark(aggregate: DataFrame, rules: Rules, column: str = "max_event") -> Column:
    """Greatest event time minus the delay, as a scalar subquery over an (already checkpointed) aggregate."""
    return aggregate.agg((F.max(column) - _delay(rules)).alias("watermark")).scalar()


def _closed(counts: DataFrame, watermark: Column) -> DataFrame:
    return counts.select(
        "user_id",
        "window_start",
        "window_end",
        "txn_count",
        F.coalesce(F.col("window_end") <= watermark, F.lit(False)).alias("closed"),
    )


def closed_window_counts(decoded: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """All per-user stream-window counts, each marked closed when its end is at or before the final watermark."""
    counts = window_aggregate(decoded, rules).checkpoint(eager=True)
    return _closed(counts, _final_watermark(counts, rules))


def emitted_velocity_alerts(counts_with_closed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Alerts a stream emits: closed windows over the limit."""
    over = counts_with_closed.where(F.col("closed") & (F.col("txn_count") > F.lit(rules.max_count)))
    return velocity_alert_rows(over)


def single_batch_velocity_alerts(decoded: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """What the velocity stream emits when the whole input is one micro-batch."""
    return emitted_velocity_alerts(closed_window_counts(decoded, rules), rules)


def _batched_aggregate(decoded: DataFrame, rules: Rules) -> DataFrame:
    rows = decoded.withColumn("batch", F.date_trunc("hour", F.col("broker_time")))
    return window_aggregate(rows, rules, extra_keys=("batch",)).checkpoint(eager=True)


def batch_watermarks(aggregate: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per replay batch: the watermark in force while it runs (null before any event).

    One row per batch, so the running maximum over batches is a small
    single-partition window whose size follows the replayed time span.
    """
    per_batch = aggregate.groupBy("batch").agg(F.max("max_event").alias("batch_max"))
    before = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    return per_batch.select("batch", (F.max("batch_max").over(before) - _delay(rules)).alias("watermark_before"))


def _with_lateness(aggregate: DataFrame, rules: Rules) -> DataFrame:
    marks = bounded_broadcast(batch_watermarks(aggregate, rules))
    late = F.col("watermark_before").isNotNull() & (F.col("window_end") <= F.col("watermark_before"))
    return aggregate.join(marks, "batch", "left").withColumn("late", late)


def replay_velocity_alerts(decoded: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Velocity alerts of an hour-by-hour replay: late rows dropped, windows closed by the final watermark emitted."""
    aggregate = _batched_aggregate(decoded, rules)
    kept = _with_lateness(aggregate, rules).where(~F.col("late"))
    counts = kept.groupBy("user_id", "window_start", "window_end").agg(
        F.sum("txn_count").cast("bigint").alias("txn_count")
    )
    return emitted_velocity_alerts(_closed(counts, _final_watermark(aggregate, rules)), rules)


def late_rows_dropped(decoded: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row: how many rows the hour-by-hour replay drops as late."""
    marked = _with_lateness(_batched_aggregate(decoded, rules), rules)
    return marked.agg(
        F.coalesce(F.sum(F.when(F.col("late"), F.col("txn_count"))), F.lit(0)).cast("bigint").alias("late_rows")
    )


def distinct_id_velocity_alerts(decoded: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Single-batch velocity alerts counting each transaction id once; closing uses every message's event time.

    One grouping by transaction id gives each id's first delivery and the
    greatest event time of all its messages (messages without an id form one
    group, which only feeds the watermark). It is checkpointed, and both the
    counts and the watermark are read from it.
    """
    timed = decoded.where(F.col("event_time").isNotNull())
    first = F.min(F.struct(*[F.col(c) for c in ARRIVAL_ORDER], F.col("user_id"), F.col("event_time")))
    per_id = (
        timed.groupBy("transaction_id")
        .agg(first.alias("first"), F.max("event_time").alias("max_event"))
        .select("transaction_id", "first.user_id", "first.event_time", "max_event")
        .checkpoint(eager=True)
    )
    counts = window_aggregate(per_id.where(F.col("transaction_id").isNotNull()), rules)
    return emitted_velocity_alerts(_closed(counts, _final_watermark(per_id, rules)), rules)
