"""Decoding, conforming and normalising payment records.

These are narrow, per-row operators: they never shuffle and they run inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentry.config import AMOUNT_REASON, VELOCITY_STORE_DEFAULT_REASON
from paysentry.functions.amounts import is_finite, to_cents
from paysentry.functions.json_codec import any_wrong_type, decode_payload, payload_text
from paysentry.functions.timefmt import normalize_timestamp_text, parse_event_time
from paysentry.schemas import (
    AMOUNT_ALERT_FIELDS,
    MAX_LOCATION_CHARS,
    TRANSACTION_FIELDS,
    VELOCITY_ALERT_FIELDS,
)

TRANSACTION_VALUES = [name for name, _ in TRANSACTION_FIELDS]

# Reject reasons of the stored-table contract, in the order they are tested.
REJECT_REASONS = ("not_object", "bad_type", "null_id", "bad_amount", "bad_timestamp", "long_location")


def decode_transactions(messages: DataFrame) -> DataFrame:
    """Decode transaction payloads: message columns, ``is_object``, five typed fields and their states."""
    return decode_payload(messages, TRANSACTION_FIELDS)


def transaction_fields(decoded: DataFrame) -> DataFrame:
    """The message key and the five decoded fields."""
    return decoded.select("partition", "offset", *TRANSACTION_VALUES)


def with_event_time(df: DataFrame, text_col: str = "timestamp", out_col: str = "event_time") -> DataFrame:
    """Add the parsed UTC event time of the payload time text, keeping the text."""
    return df.withColumn(out_col, parse_event_time(F.col(text_col)))


def with_normalized_timestamp(df: DataFrame) -> DataFrame:
    """Add the time text as the valid-transaction store writes it (``T`` to space, fraction cut)."""
    return df.withColumn("normalized", normalize_timestamp_text(F.col("timestamp")))


def reject_reason(fields=TRANSACTION_FIELDS) -> F.Column:
    """The first reason a decoded transaction cannot be stored, or null when it can."""
    amount = F.col("amount")
    text = F.col("timestamp")
    return (
        F.when(~F.col("is_object"), F.lit("not_object"))
        .when(any_wrong_type(fields), F.lit("bad_type"))
        .when(F.col("transaction_id").isNull(), F.lit("null_id"))
        .when(amount.isNotNull() & (~is_finite(amount) | to_cents(amount).isNull()), F.lit("bad_amount"))
        .when(text.isNotNull() & parse_event_time(text).isNull(), F.lit("bad_timestamp"))
        .when(F.char_length(F.col("location")) > F.lit(MAX_LOCATION_CHARS), F.lit("long_location"))
    )


def with_reject_reason(decoded: DataFrame) -> DataFrame:
    """Add ``reject_reason`` (null for rows the ledger can store)."""
    return decoded.withColumn("reject_reason", reject_reason())


def conformed_values(df: DataFrame) -> DataFrame:
    """Replace the wire fields of storable rows by their stored form.

    Amount becomes DECIMAL(10,2) rounded half up, the time text becomes a UTC
    timestamp truncated to whole seconds, and the location stays verbatim.
    """
    return df.withColumns(
        {
            "amount": to_cents(F.col("amount")),
            "timestamp": F.date_trunc("second", parse_event_time(F.col("timestamp"))),
        }
    )


def conform_transactions(decoded: DataFrame) -> DataFrame:
    """Storable transaction messages in stored form; the rest go to :func:`split_rejects`."""
    passing = with_reject_reason(decoded).where(F.col("reject_reason").isNull())
    return conformed_values(passing).select(
        "partition", "offset", "transaction_id", "user_id", "amount", "timestamp", "location"
    )


def split_rejects(decoded: DataFrame) -> DataFrame:
    """Messages that cannot be stored, with the first reason and the raw payload text."""
    return (
        with_reject_reason(decoded)
        .where(F.col("reject_reason").isNotNull())
        .select("partition", "offset", "reject_reason", payload_text(F.col("value")).alias("raw"))
    )


def split_storable(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both halves at once: conformed rows (with arrival order columns) and rejected rows."""
    marked = with_reject_reason(decoded)
    good = conformed_values(marked.where(F.col("reject_reason").isNull()))
    bad = marked.where(F.col("reject_reason").isNotNull()).select(
        "partition", "offset", "broker_time", "reject_reason", payload_text(F.col("value")).alias("raw")
    )
    return good, bad


def decode_amount_alerts(messages: DataFrame) -> DataFrame:
    """Decode amount alert payloads (user, id, amount, location, time text, reason)."""
    return decode_payload(messages, AMOUNT_ALERT_FIELDS)


def decode_velocity_alerts(messages: DataFrame) -> DataFrame:
    """Decode velocity alert payloads (user, count, window-end text, reason)."""
    return decode_payload(messages, VELOCITY_ALERT_FIELDS)


def normalize_amount_alerts(decoded: DataFrame) -> DataFrame:
    """Fill the store's defaults into absent amount alert fields, keeping every message.

    A null id becomes 0, a null amount 0.0 and a null reason the amount reason;
    user, location and time stay null.
    """
    return decoded.select(
        "partition",
        "offset",
        "user_id",
        F.coalesce("transaction_id", F.lit(0).cast("bigint")).alias("transaction_id"),
        F.coalesce("amount", F.lit(0.0)).alias("amount"),
        "location",
        "timestamp",
        F.coalesce("reason", F.lit(AMOUNT_REASON)).alias("reason"),
    )


def normalize_velocity_alerts(decoded: DataFrame) -> DataFrame:
    """Fill the store's defaults into absent velocity alert fields, keeping every message.

    A null count becomes 0 and a null reason the store's default reason; user
    and time text stay null.
    """
    return decoded.select(
        "partition",
        "offset",
        "user_id",
        F.coalesce("txn_count", F.lit(0).cast("bigint")).alias("txn_count"),
        "timestamp",
        F.coalesce("reason", F.lit(VELOCITY_STORE_DEFAULT_REASON)).alias("reason"),
    )
