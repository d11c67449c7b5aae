"""Locating and loading the engine's input tables from a data folder.

A data folder holds one parquet table per name: the transaction topic dump
``txn_messages``, the ledger snapshot ``txn_ledger`` and the two alert feeds
``amount_alert_messages`` and ``velocity_alert_messages``.

Topic readers fold export copies into one row per message by default. Jobs
whose result cannot change when a message appears twice — a first or last
pick per key, a set of distinct keys — pass ``fold_copies=False`` and skip
that shuffle: an exact copy has the same arrival position and values, so it
can neither win nor change a pick.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysentry.operators.records import decode_transactions, with_event_time
from paysentry.session import prepare_session
from paysentry.sources.ledger import read_ledger
from paysentry.sources.topics import read_messages, read_topic_table, spread_small_input

TRANSACTION_TOPIC = "txn_messages"
LEDGER = "txn_ledger"
AMOUNT_ALERT_FEED = "amount_alert_messages"
VELOCITY_ALERT_FEED = "velocity_alert_messages"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def topic_path(data_dir: str, name: str) -> str:
    """A stored topic as a stream source, which takes a plain path for a folder but finds single files by pattern."""
    return f"{table_path(data_dir, name)[:-1]}[t]"


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_ledger(spark, table_path(data_dir, LEDGER))


def transaction_messages(spark: SparkSession, data_dir: str, fold_copies: bool = True) -> DataFrame:
    """One row per transaction message (export copies folded)."""
    prepare_session(spark)
    path = table_path(data_dir, TRANSACTION_TOPIC)
    return read_messages(spark, path) if fold_copies else spread_small_input(read_topic_table(spark, path))


def decoded_transactions(spark: SparkSession, data_dir: str, fold_copies: bool = True) -> DataFrame:
    """Transaction messages with decoded payload fields and states."""
    return decode_transactions(transaction_messages(spark, data_dir, fold_copies))


def decoded_with_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_event_time(decoded_transactions(spark, data_dir))


def amount_alert_messages(spark: SparkSession, data_dir: str, fold_copies: bool = True) -> DataFrame:
    prepare_session(spark)
    path = table_path(data_dir, AMOUNT_ALERT_FEED)
    return read_messages(spark, path) if fold_copies else spread_small_input(read_topic_table(spark, path))


def velocity_alert_messages(spark: SparkSession, data_dir: str, fold_copies: bool = True) -> DataFrame:
    prepare_session(spark)
    path = table_path(data_dir, VELOCITY_ALERT_FEED)
    return read_messages(spark, path) if fold_copies else spread_small_input(read_topic_table(spark, path))
