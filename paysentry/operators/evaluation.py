"""Labelling ledger transactions with rule truth and detector predictions.

Truth labels restate the batch rules on the ledger:

* ``is_fraud_amount``: amount above the threshold;
* ``is_fraud_hf``: the transaction's user and batch window (``time_window``)
  hold more than ``max_count`` ledger rows; every row of such a window is 1.

Predictions come from the four detectors' alert tables. Two ways of matching
velocity alerts to transactions are offered:

* ``"alert_time"``: a stream alert flags the rows of the user whose batch
  window equals the alert's window end floored to the batch window; a batch
  alert flags every row of its user, at any time.
* ``"window"``: a stream alert flags the rows whose own stream window ends at
  the alert's time; a batch alert flags the rows of its own window.

The plan scans the ledger, counts user windows with a partial aggregate, and
attaches the flags with key-table joins whose broadcast is size-checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysentry.config import DEFAULT_RULES, Rules, interval_seconds
from paysentry.functions.amounts import stored_threshold
from paysentry.functions.timefmt import bucket_end, time_bucket
from paysentry.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast, flag_join
from paysentry.operators.rules import batch_amount_alerts, batch_velocity_alerts, over_limit, window_counts
from paysentry.schemas import LEDGER_COLUMNS

LABEL_COLUMNS = [
    *LEDGER_COLUMNS,
    "time_window",
    "is_fraud_amount",
    "is_fraud_hf",
    "stream_pred_amount",
    "stream_pred_hf",
    "batch_pred_amount",
    "batch_pred_hf",
]

MATCHING_MODES = ("alert_time", "window")


def with_time_window(ledger: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``time_window``: the timestamp floored to the batch window (null for a null time)."""
    return ledger.withColumn("time_window", time_bucket(F.col("timestamp"), interval_seconds(rules.batch_window)))


def label_amount(ledger: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``is_fraud_amount``: 1 when the stored amount is above the threshold, else 0."""
    above = F.col("amount") > stored_threshold(rules.amount_threshold)
    return ledger.withColumn("is_fraud_amount", F.when(above, 1).otherwise(0))


def over_limit_windows(ledger: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct (user, batch window start) pairs over the limit, with non-null users."""
    counts = over_limit(window_counts(ledger.where(F.col("user_id").isNotNull()), rules.batch_window), rules)
    return counts.select("user_id", F.col("window_start").alias("time_window"))


def label_velocity(ledger: DataFrame, rules: Rules = DEFAULT_RULES, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Add ``time_window`` and ``is_fraud_hf``: every row of an over-limit user window gets 1."""
    keys = over_limit_windows(ledger, rules).withColumn("is_fraud_hf", F.lit(1))
    return flag_join(with_time_window(ledger, rules), keys, ["user_id", "time_window"], ["is_fraud_hf"], max_rows)


def stream_amount_ids(stream_amount: DataFrame) -> DataFrame:
    """Distinct transaction ids of the stored stream amount alerts."""
    return stream_amount.where(F.col("transaction_id").isNotNull()).select("transaction_id").distinct()


def batch_amount_ids(batch_amount: DataFrame) -> DataFrame:
    """Distinct transaction ids of the batch amount alerts."""
    return batch_amount.where(F.col("transaction_id").isNotNull()).select("transaction_id").distinct()


def stream_velocity_buckets(stream_velocity: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct (user, alert time floored to the batch window) pairs of stored stream velocity alerts."""
    width = interval_seconds(rules.batch_window)
    return (
        stream_velocity.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
        .select("user_id", time_bucket(F.col("timestamp"), width).alias("time_window"))
        .distinct()
    )


def stream_velocity_window_ends(stream_velocity: DataFrame) -> DataFrame:
    """Distinct (user, alert time) pairs of stored stream velocity alerts."""
    return (
        stream_velocity.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
        .select("user_id", F.col("timestamp").alias("stream_window_end"))
        .distinct()
    )


def batch_velocity_users(batch_velocity: DataFrame) -> DataFrame:
    """Distinct non-null users with a batch velocity alert."""
    return batch_velocity.where(F.col("user_id").isNotNull()).select("user_id").distinct()


def batch_velocity_windows(batch_velocity: DataFrame) -> DataFrame:
    """Distinct (user, window start) pairs of batch velocity alerts with non-null users."""
    return (
        batch_velocity.where(F.col("user_id").isNotNull())
        .select("user_id", F.col("window_start").alias("time_window"))
        .distinct()
    )


def label_transactions(
    ledger: DataFrame,
    stream_amount: DataFrame,
    stream_velocity: DataFrame,
    batch_amount: DataFrame | None = None,
    batch_velocity: DataFrame | None = None,
    rules: Rules = DEFAULT_RULES,
    matching: str = "alert_time",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """One row per ledger transaction with ``time_window``, two truth labels and four predictions.

    ``stream_amount`` and ``stream_velocity`` are the stored stream alert
    tables. ``batch_amount`` and ``batch_velocity`` are the batch detector's
    tables; when omitted they are the batch rules applied to this same ledger
    snapshot, computed inside the plan (the amount prediction then needs no join).
    """
    if matching not in MATCHING_MODES:
        raise ValueError(f"matching must be one of {MATCHING_MODES}")
    stream_width = interval_seconds(rules.stream_window)

    labeled = label_amount(with_time_window(ledger, rules), rules)

    # Amount predictions, keyed by transaction id.
    labeled = flag_join(
        labeled,
        stream_amount_ids(stream_amount).withColumn("stream_pred_amount", F.lit(1)),
        ["transaction_id"],
        ["stream_pred_amount"],
        max_rows,
    )
    if batch_amount is None:
        labeled = labeled.withColumn("batch_pred_amount", F.col("is_fraud_amount"))
    else:
        labeled = flag_join(
            labeled,
            batch_amount_ids(batch_amount).withColumn("batch_pred_amount", F.lit(1)),
            ["transaction_id"],
            ["batch_pred_amount"],
            max_rows,
        )

    # Over-limit user windows, computed once and size-checked once; truth and
    # the batch detector's user flags both come from it.
    over = bounded_broadcast(over_limit_windows(ledger, rules), max_rows)

    # Truth and window-keyed predictions, keyed by (user, batch window): one join.
    def keyed(frame: DataFrame, flag: str) -> DataFrame:
        flags = [F.lit(1 if f == flag else 0).alias(f) for f in ("is_fraud_hf", "stream_pred_hf", "batch_pred_hf")]
        return frame.select("user_id", "time_window", *flags)

    window_keys = keyed(over, "is_fraud_hf")
    window_flags = ["is_fraud_hf"]
    if matching == "alert_time":
        window_keys = window_keys.unionByName(keyed(stream_velocity_buckets(stream_velocity, rules), "stream_pred_hf"))
        window_flags.append("stream_pred_hf")
    elif batch_velocity is not None:
        window_keys = window_keys.unionByName(keyed(batch_velocity_windows(batch_velocity), "batch_pred_hf"))
        window_flags.append("batch_pred_hf")
    window_keys = window_keys.groupBy("user_id", "time_window").agg(*[F.max(f).alias(f) for f in window_flags])
    labeled = flag_join(labeled, window_keys, ["user_id", "time_window"], window_flags, max_rows)

    if matching == "alert_time":
        users = batch_velocity_users(batch_velocity if batch_velocity is not None else over)
        labeled = flag_join(labeled, users.withColumn("batch_pred_hf", F.lit(1)), ["user_id"], ["batch_pred_hf"], max_rows)
    else:
        ends = stream_velocity_window_ends(stream_velocity).withColumn("stream_pred_hf", F.lit(1))
        labeled = labeled.withColumn("stream_window_end", bucket_end(F.col("timestamp"), stream_width))
        labeled = flag_join(labeled, ends, ["user_id", "stream_window_end"], ["stream_pred_hf"], max_rows)
        if batch_velocity is None:
            labeled = labeled.withColumn("batch_pred_hf", F.col("is_fraud_hf"))
    return labeled.select(*LABEL_COLUMNS)


def alert_keys(
    ledger: DataFrame,
    stream_amount: DataFrame,
    stream_velocity: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Distinct alerted keys of each detector (unused key columns null)."""
    null_id = F.lit(None).cast("bigint")
    null_user = F.lit(None).cast("bigint")
    null_window = F.lit(None).cast("timestamp")
    parts = [
        stream_amount_ids(stream_amount).select(
            F.lit("stream_amount").alias("detector"), "transaction_id", null_user.alias("user_id"),
            null_window.alias("time_window"),
        ),
        batch_amount_ids(batch_amount_alerts(ledger, rules)).select(
            F.lit("batch_amount").alias("detector"), "transaction_id", null_user.alias("user_id"),
            null_window.alias("time_window"),
        ),
        stream_velocity_buckets(stream_velocity, rules).select(
            F.lit("stream_hf").alias("detector"), null_id.alias("transaction_id"), "user_id", "time_window"
        ),
        batch_velocity_users(batch_velocity_alerts(ledger, rules)).select(
            F.lit("batch_hf").alias("detector"), null_id.alias("transaction_id"), "user_id",
            null_window.alias("time_window"),
        ),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def chronological(ledger: DataFrame) -> DataFrame:
    """Ledger transactions numbered 1..N by time (nulls last), ties by id; output in position order.

    The global sort is a range-partitioned shuffle. The sorted table is
    checkpointed so its partitions are fixed; each partition's row count then
    gives its starting position (a table with one row per partition), and a
    row's position is that start plus its index within the partition. No task
    ever sees more than its own partition.
    """
    ordered = (
        ledger.select("transaction_id", "timestamp")
        .orderBy(F.asc_nulls_last("timestamp"), F.asc("transaction_id"))
        .checkpoint(eager=True)
    )
    indexed = ordered.select(
        "transaction_id",
        "timestamp",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    sizes = indexed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    starts = sizes.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_start"),
    ).fillna(0, ["_start"])
    numbered = indexed.join(F.broadcast(starts), "_part")
    local_index = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return numbered.select(
        "transaction_id", "timestamp", (F.col("_start") + local_index + F.lit(1)).alias("position")
    ).sortWithinPartitions("position")


def event_span(ledger: DataFrame) -> DataFrame:
    """Row count, first and last time, span in seconds and seconds per transaction (event time, not run time)."""
    span = (F.unix_micros(F.max("timestamp")) - F.unix_micros(F.min("timestamp"))) / F.lit(1_000_000.0)
    return ledger.agg(
        F.count(F.lit(1)).alias("total_txns"),
        F.min("timestamp").alias("start_time"),
        F.max("timestamp").alias("end_time"),
        span.alias("span_seconds"),
    ).withColumn("seconds_per_txn", F.try_divide(F.col("span_seconds"), F.col("total_txns").cast("double")))
