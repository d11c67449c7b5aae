"""Rules of the stored tables: which arrival wins, defaults and rejects.

* The ledger keeps the **last** arrival per transaction id; it replaces all
  four other fields, nulls included.
* The valid-transaction and amount-alert tables keep the **first** arrival
  per transaction id; later ones are skipped.
* The velocity-alert table keeps one row per (user, window end), the first.

Each rule is a grouped pick (see :mod:`paysentry.operators.keyed`), so
applying the same messages again, in any batches, cannot change a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentry.config import AMOUNT_REASON, DEFAULT_RULES, VELOCITY_STORE_DEFAULT_REASON, Rules
from paysentry.functions.amounts import is_finite, to_cents
from paysentry.functions.json_codec import payload_text
from paysentry.functions.timefmt import parse_event_time
from paysentry.operators.keyed import ARRIVAL_ORDER, first_per_key, last_per_key
from paysentry.operators.records import decode_amount_alerts, decode_velocity_alerts, split_storable
from paysentry.schemas import LEDGER_COLUMNS, MAX_LOCATION_CHARS

LEDGER_VALUES = [c for c in LEDGER_COLUMNS if c != "transaction_id"]


def storable_updates(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Conformed transaction updates (with arrival order) and the quarantined rejects."""
    good, bad = split_storable(decoded)
    return good.select(*ARRIVAL_ORDER, *LEDGER_COLUMNS), bad


def rebuild_last_wins(updates: DataFrame) -> DataFrame:
    """A keyed table built from updates alone: the last update per id."""
    return last_per_key(updates, ["transaction_id"], LEDGER_VALUES).select(*LEDGER_COLUMNS)


def valid_candidates(decoded: DataFrame, rules: Rules = DEFAULT_RULES) -> tuple[DataFrame, DataFrame]:
    """Storable messages whose wire amount is at most the threshold, and all messages that can't be stored."""
    good, bad = split_storable(decoded.withColumn("wire_amount", F.col("amount")))
    valid = good.where(F.col("wire_amount") <= F.lit(float(rules.amount_threshold)))
    return valid.select(*ARRIVAL_ORDER, *LEDGER_COLUMNS), bad


def mark_amount_alerts(decoded: DataFrame) -> DataFrame:
    """Add ``reject_reason`` to decoded amount alert messages (null for storable ones).

    Non-objects and null ids are rejected before any default. Then NaN or
    out-of-range amounts, unparsable times and long locations are rejected.
    """
    amount = F.coalesce(F.col("amount"), F.lit(0.0))
    text = F.col("timestamp")
    reason = (
        F.when(~F.col("is_object"), F.lit("not_object"))
        .when(F.col("transaction_id").isNull(), F.lit("null_id"))
        .when(~is_finite(amount) | to_cents(amount).isNull(), F.lit("bad_amount"))
        .when(text.isNotNull() & parse_event_time(text).isNull(), F.lit("bad_timestamp"))
        .when(F.char_length(F.col("location")) > F.lit(MAX_LOCATION_CHARS), F.lit("long_location"))
    )
    return decoded.withColumn("reject_reason", reason)


def amount_alert_store_rows(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decoded amount alert messages split into storable rows and rejects with reasons.

    In storable rows a null amount becomes 0.0 and a null reason the amount reason.
    """
    marked = mark_amount_alerts(decoded)
    good = marked.where(F.col("reject_reason").isNull()).select(
        *ARRIVAL_ORDER,
        "transaction_id",
        "user_id",
        to_cents(F.coalesce(F.col("amount"), F.lit(0.0))).alias("amount"),
        F.date_trunc("second", parse_event_time(F.col("timestamp"))).alias("timestamp"),
        "location",
        F.coalesce(F.col("reason"), F.lit(AMOUNT_REASON)).alias("reason"),
    )
    bad = marked.where(F.col("reject_reason").isNotNull()).select(
        "partition", "offset", "broker_time", "reject_reason", payload_text(F.col("value")).alias("raw")
    )
    return good, bad


def raised_amount_alerts(decoded: DataFrame, rules: Rules = DEFAULT_RULES) -> tuple[DataFrame, DataFrame]:
    """Amount alerts straight from decoded transaction messages, as the alert table stores them, and rejects."""
    alerts = decoded.where(F.col("amount") > F.lit(float(rules.amount_threshold)))
    return amount_alert_store_rows(alerts.withColumn("reason", F.lit(AMOUNT_REASON)))


AMOUNT_ALERT_VALUES = ["user_id", "amount", "timestamp", "location", "reason"]


def store_amount_alerts(messages: DataFrame) -> DataFrame:
    """The stored amount alert table: first storable alert per transaction id."""
    good, _ = amount_alert_store_rows(decode_amount_alerts(messages))
    return first_per_key(good, ["transaction_id"], AMOUNT_ALERT_VALUES).select(
        "transaction_id", *AMOUNT_ALERT_VALUES
    )


def mark_velocity_alerts(decoded: DataFrame) -> DataFrame:
    """Add ``reject_reason`` to decoded velocity alert messages: non-objects and unparsable window ends."""
    text = F.col("timestamp")
    reason = F.when(~F.col("is_object"), F.lit("not_object")).when(
        text.isNotNull() & parse_event_time(text).isNull(), F.lit("bad_timestamp")
    )
    return decoded.withColumn("reject_reason", reason)


def velocity_alert_store_rows(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decoded velocity alert messages split into storable rows and rejects.

    In storable rows a null count becomes 0 and a null reason the store's default;
    user and time may stay null.
    """
    marked = mark_velocity_alerts(decoded)
    good = marked.where(F.col("reject_reason").isNull()).select(
        *ARRIVAL_ORDER,
        "user_id",
        F.coalesce(F.col("txn_count"), F.lit(0).cast("bigint")).alias("txn_count"),
        parse_event_time(F.col("timestamp")).alias("timestamp"),
        F.coalesce(F.col("reason"), F.lit(VELOCITY_STORE_DEFAULT_REASON)).alias("reason"),
    )
    bad = marked.where(F.col("reject_reason").isNotNull()).select(
        "partition", "offset", "broker_time", "reject_reason", payload_text(F.col("value")).alias("raw")
    )
    return good, bad


def store_velocity_alerts(messages: DataFrame) -> DataFrame:
    """The stored velocity alert table: one row per (user, window end), the first to arrive."""
    good, _ = velocity_alert_store_rows(decode_velocity_alerts(messages))
    return first_per_key(good, ["user_id", "timestamp"], ["txn_count", "reason"]).select(
        "user_id", "txn_count", "timestamp", "reason"
    )
