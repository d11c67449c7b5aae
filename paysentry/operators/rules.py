"""The two fraud rules, written once and used by batch and streaming jobs.

* Amount rule: an amount strictly above the threshold is an alert; an amount
  at or below it is valid. A null amount is neither.
* Velocity rule: more than ``max_count`` transactions by one user in one
  epoch-aligned tumbling window is an alert.

Filters compare the bare column so they push down to the scan; window counts
are a grouped count, which Spark runs as a partial (map-side) aggregate, so a
hot user is combined before the shuffle and spread over its many windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentry.config import AMOUNT_REASON, DEFAULT_RULES, VELOCITY_REASON, Rules
from paysentry.functions.amounts import stored_threshold
from paysentry.functions.timefmt import format_timestamp


def amount_alerts(decoded: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Stream amount rule on decoded messages: amount above the threshold as a double (NaN included)."""
    return decoded.where(F.col("amount") > F.lit(float(rules.amount_threshold))).select(
        "partition",
        "offset",
        "user_id",
        "transaction_id",
        "amount",
        "location",
        "timestamp",
        F.lit(AMOUNT_REASON).alias("reason"),
    )


def stream_valid_transactions(decoded: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Stream valid rule: amount at most the threshold as a double; NaN and null are excluded."""
    return decoded.where(F.col("amount") <= F.lit(float(rules.amount_threshold)))


def batch_amount_alerts(ledger: DataFrame, rules: Rules = DEFAULT_RULES, more: Sequence[str] = ()) -> DataFrame:
    """Batch amount rule on stored rows: user, id, amount and reason of amounts above the threshold, and columns in ``more``."""
    return ledger.where(F.col("amount") > stored_threshold(rules.amount_threshold)).select(
        "user_id", "transaction_id", "amount", F.lit(AMOUNT_REASON).alias("reason"), *more
    )


def valid_transactions(ledger: DataFrame, rules: Rules = DEFAULT_RULES, more: Sequence[str] = ()) -> DataFrame:
    """Batch valid rule on stored rows: amount at most the threshold, plus ``event_time`` and columns in ``more``."""
    return ledger.where(F.col("amount") <= stored_threshold(rules.amount_threshold)).select(
        "transaction_id", "user_id", "amount", "timestamp", "location", F.col("timestamp").alias("event_time"), *more
    )


def window_counts(
    df: DataFrame, window: str = DEFAULT_RULES.batch_window, time_col: str = "timestamp", user_col: str = "user_id"
) -> DataFrame:
    """Rows per user and epoch-aligned tumbling window; null times left out, null users one group."""
    return (
        df.where(F.col(time_col).isNotNull())
        .groupBy(F.col(user_col).alias("user_id"), F.window(F.col(time_col), window).alias("w"))
        .agg(F.count(F.lit(1)).alias("txn_count"))
        .select("user_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "txn_count")
    )


def over_limit(counts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Windows whose count is above the rule's maximum."""
    return counts.where(F.col("txn_count") > F.lit(rules.max_count))


def batch_velocity_alerts(ledger: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Batch velocity rule: one row per over-limit user window, so a user can repeat."""
    counts = window_counts(ledger, rules.batch_window)
    return over_limit(counts, rules).withColumn("reason", F.lit(VELOCITY_REASON))


def velocity_alert_rows(closed_counts: DataFrame) -> DataFrame:
    """Velocity alerts as published: user, count, window end as text, and reason."""
    return closed_counts.select(
        "user_id",
        "txn_count",
        format_timestamp(F.col("window_end")).alias("timestamp"),
        F.lit(VELOCITY_REASON).alias("reason"),
    )


def user_velocity_profile(ledger: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per user: timed transactions, active batch windows, windows over the limit and the busiest window's count.

    Built on the window counts (a partial aggregate), then grouped per user,
    so even a house account with a large share of all rows is reduced before
    its final group.
    """
    counts = window_counts(ledger, rules.batch_window)
    return counts.groupBy("user_id").agg(
        F.sum("txn_count").cast("bigint").alias("transactions"),
        F.count(F.lit(1)).alias("windows"),
        F.count_if(F.col("txn_count") > F.lit(rules.max_count)).alias("over_limit_windows"),
        F.max("txn_count").alias("peak_count"),
    )
