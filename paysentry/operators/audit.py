"""Data-quality audits of the transaction topic and the alert feeds.

They answer the questions a team running the detectors asks every day: which
ids were delivered more than once and changed on the way, which messages the
amount rule treats differently from the stored two-decimal amount, which
messages have no usable amount, and how the alert feeds compare with the rules
recomputed on the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentry.config import DEFAULT_RULES, Rules, interval_seconds
from paysentry.functions.amounts import is_finite, stored_threshold, to_cents
from paysentry.functions.json_codec import MISSING, JSON_NULL, NOT_OBJECT, WRONG_TYPE
from paysentry.functions.timefmt import bucket_end, parse_event_time, parse_plain_time, seconds_between
from paysentry.operators.joins import bounded_broadcast
from paysentry.operators.records import decode_velocity_alerts


def redelivery_audit(decoded: DataFrame) -> DataFrame:
    """Transaction ids carried by two or more messages, how many versions of the content, first and last arrival.

    Versions compare (user, amount, time text, location) with null equal to
    null and NaN equal to NaN, as grouping does. Counting distinct versions is
    a two-level aggregate, so a hot id is reduced before its final group.
    """
    keyed = decoded.where(F.col("transaction_id").isNotNull())
    per_version = keyed.groupBy("transaction_id", "user_id", "amount", "timestamp", "location").agg(
        F.count(F.lit(1)).alias("_n"), F.min("broker_time").alias("_first"), F.max("broker_time").alias("_last")
    )
    return (
        per_version.groupBy("transaction_id")
        .agg(
            F.sum("_n").cast("bigint").alias("deliveries"),
            F.count(F.lit(1)).alias("versions"),
            F.min("_first").alias("first_broker_time"),
            F.max("_last").alias("last_broker_time"),
        )
        .where(F.col("deliveries") >= 2)
    )


def amount_precision_disagreements(decoded: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Messages the double-precision amount rule alerts on whose stored two-decimal amount does not exceed the threshold."""
    amount = F.col("amount")
    cents = to_cents(amount)
    return decoded.where(
        amount.isNotNull()
        & is_finite(amount)
        & (amount > F.lit(float(rules.amount_threshold)))
        & cents.isNotNull()
        & (cents <= stored_threshold(rules.amount_threshold))
    ).select("partition", "offset", "transaction_id", "amount", cents.alias("stored_amount"))


def amount_class_counts(decoded: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Alerts, valid messages and messages without an amount; the three add up to all messages."""
    amount = F.col("amount")
    threshold = F.lit(float(rules.amount_threshold))
    return decoded.agg(
        F.count_if(amount > threshold).alias("alerts"),
        F.count_if(amount <= threshold).alias("valid"),
        F.count_if(amount.isNull()).alias("null_amount"),
        F.count(F.lit(1)).alias("total"),
    )


def null_amount_report(decoded: DataFrame) -> DataFrame:
    """Messages without a usable amount and why: not an object, missing key, JSON null or wrong type."""
    state = F.col("amount_state")
    cause = (
        F.when(state == NOT_OBJECT, F.lit("not_object"))
        .when(state == MISSING, F.lit("missing"))
        .when(state == JSON_NULL, F.lit("json_null"))
        .when(state == WRONG_TYPE, F.lit("wrong_type"))
    )
    return decoded.where(F.col("amount").isNull()).select("partition", "offset", "transaction_id", cause.alias("cause"))


def amount_feed_ids(decoded_alerts: DataFrame) -> DataFrame:
    """Per alerted transaction id in the amount feed: the number of feed messages naming it."""
    return (
        decoded_alerts.where(F.col("is_object") & F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.count(F.lit(1)).alias("feed_messages"))
    )


def amount_alert_reconciliation(ledger: DataFrame, decoded_alerts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Ids the amount rule flags on the ledger but the feed lacks ('missed'), and feed ids the rule does not flag ('extra').

    The rule side is a pushed-down filter of the ledger. Amounts of 'extra'
    ids are looked up by scanning the ledger against the (size-checked,
    usually broadcast) set of extra ids, so the ledger is never shuffled
    when the feed is small.
    """
    feed = amount_feed_ids(decoded_alerts)
    rule = ledger.where(F.col("amount") > stored_threshold(rules.amount_threshold)).select(
        "transaction_id", F.col("amount").alias("ledger_amount")
    )
    missed = rule.join(feed, "transaction_id", "left_anti").select(
        "transaction_id", F.lit("missed").alias("status"), F.lit(0).cast("bigint").alias("feed_messages"), "ledger_amount"
    )
    extra_ids = feed.join(rule, "transaction_id", "left_anti")
    found = ledger.join(bounded_broadcast(extra_ids.select("transaction_id")), "transaction_id", "inner").select(
        "transaction_id", F.col("amount").alias("ledger_amount")
    )
    extra = extra_ids.join(found, "transaction_id", "left").select(
        "transaction_id", F.lit("extra").alias("status"), F.col("feed_messages").cast("bigint"), "ledger_amount"
    )
    return missed.unionByName(extra)


def velocity_feed_counts(alert_messages: DataFrame) -> DataFrame:
    """Distinct (user, window end, reported count) triples of usable velocity feed messages."""
    decoded = decode_velocity_alerts(alert_messages)
    end = parse_event_time(F.col("timestamp"))
    usable = decoded.where(F.col("is_object") & F.col("user_id").isNotNull() & end.isNotNull())
    return usable.select("user_id", end.alias("window_end"), "txn_count").distinct()


def velocity_alert_reconciliation(
    ledger: DataFrame, alert_messages: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare the velocity feed with stream-window counts over the ledger.

    'missed': an over-limit window without a feed alert; 'extra': a feed alert
    for a window that is not over the limit; 'count_mismatch': both, but no
    feed count equals the ledger count.

    Ledger counts are a partial aggregate per (user, window end). The feed's
    windows are a small, size-checked key set: the ledger counts are joined
    against it (kept windows for the feed side, anti join for missed windows)
    without shuffling the counts again. Nothing is collected, so replays of
    one window cannot pile up anywhere.
    """
    keys = ["user_id", "window_end"]
    width = interval_seconds(rules.stream_window)
    counts = (
        ledger.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("user_id", bucket_end(F.col("timestamp"), width).alias("window_end"))
        .agg(F.count(F.lit(1)).alias("ledger_count"))
    )
    feed = velocity_feed_counts(alert_messages)
    feed_windows = bounded_broadcast(feed.select(*keys).distinct())
    named = counts.join(feed_windows, keys, "inner")
    ledger_count = F.coalesce(F.col("ledger_count"), F.lit(0)).cast("bigint")
    feed_side = (
        feed.join(named, keys, "left")
        .groupBy(*keys)
        .agg(
            F.max(ledger_count).alias("ledger_count"),
            F.max("txn_count").alias("feed_count"),
            F.max(F.coalesce(F.col("txn_count") == ledger_count, F.lit(False))).alias("_count_matches"),
        )
    )
    expected = F.col("ledger_count") > F.lit(rules.max_count)
    status = F.when(~expected, F.lit("extra")).when(~F.col("_count_matches"), F.lit("count_mismatch"))
    reported = feed_side.select(*keys, status.alias("status"), "ledger_count", "feed_count").where(
        F.col("status").isNotNull()
    )
    missed = (
        counts.where(F.col("ledger_count") > F.lit(rules.max_count))
        .join(feed_windows, keys, "left_anti")
        .select(
            *keys,
            F.lit("missed").alias("status"),
            F.col("ledger_count").cast("bigint"),
            F.lit(None).cast("bigint").alias("feed_count"),
        )
    )
    return reported.unionByName(missed)


def velocity_alert_latency(alert_messages: DataFrame) -> DataFrame:
    """How long after its window end each velocity alert reached the topic (seconds, replays included)."""
    decoded = decode_velocity_alerts(alert_messages)
    end = parse_plain_time(F.col("timestamp"))
    lag = seconds_between(F.col("broker_time"), end)
    usable = decoded.where(F.col("is_object") & end.isNotNull())
    return usable.agg(
        F.count(F.lit(1)).alias("alerts"),
        F.min(lag).alias("min_lag"),
        F.avg(lag).alias("avg_lag"),
        F.max(lag).alias("max_lag"),
    )


__all__ = [
    "redelivery_audit",
    "amount_precision_disagreements",
    "amount_class_counts",
    "null_amount_report",
    "amount_alert_reconciliation",
    "velocity_alert_reconciliation",
    "velocity_alert_latency",
]
