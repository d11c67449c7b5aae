"""Keeping the ledger and the alert tables from their topics.

The stores run as streaming queries over a topic folder with ``foreachBatch``
into keyed tables (see :mod:`paysentry.sinks.keyed_store`): storable rows are
recorded per micro-batch, rejects are quarantined with their reason, a replayed
batch rewrites only its own files, and a restart resumes from the checkpoint.
"""

from __future__ import annotations

from functools import partial, reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.config import DEFAULT_RULES, Rules
from paysentry.functions.json_codec import encode_json
from paysentry.functions.timefmt import format_timestamp
from paysentry.operators import records, store
from paysentry.operators.keyed import ARRIVAL_ORDER, last_per_key
from paysentry.plans import inputs
from paysentry.plans.sql_checks import CONFORMED_CTE, LEDGER_CTE, STORED_AMOUNT_ALERTS_CTE, STORED_VELOCITY_ALERTS_CTE
from paysentry.schemas import LEDGER_COLUMNS
from paysentry.session import prepare_session, run_folder
from paysentry.sinks.keyed_store import Decoder, KeyedTable, Splitter, start_keyed_store
from paysentry.sources.topics import publish, read_topic_stream

LEDGER_KEYS = ("transaction_id",)
LEDGER_VALUES = tuple(c for c in LEDGER_COLUMNS if c != "transaction_id")
#: Topic files that a store takes in one micro-batch, so that a long backlog is worked off in steps.
FILES_PER_BATCH = 200


def keep_table(
    spark: SparkSession,
    topic: str,
    table: KeyedTable,
    decode: Decoder,
    split: Splitter,
    checkpoint: str,
    max_files_per_batch: int = FILES_PER_BATCH,
) -> KeyedTable:
    """Bring ``table`` up to date with the topic stored at ``topic`` and return it.

    The checkpoint remembers which files of the topic are done, so a stopped or
    repeated call takes up only what is new.
    """
    messages = read_topic_stream(spark, topic, max_files_per_batch)
    query = start_keyed_store(messages, table, decode, split, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return table


def kept_ledger(spark: SparkSession, data_dir: str, folder: str | None = None) -> KeyedTable:
    """Run the ledger stream over the transaction topic onto the stored ledger; returns the kept table.

    The stored ledger is the table's base; updates, rejects and the stream's
    position are kept in ``folder``, a new one unless given.
    """
    prepare_session(spark)
    folder = folder or run_folder(spark, "ledger")
    table = KeyedTable(f"{folder}/table", LEDGER_KEYS, LEDGER_VALUES, last_wins=True, base=inputs.table_path(data_dir, inputs.LEDGER))
    topic = inputs.topic_path(data_dir, inputs.TRANSACTION_TOPIC)
    return keep_table(spark, topic, table, records.decode_transactions, store.storable_updates, f"{folder}/checkpoint")


def ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every storable transaction message into the ledger, the last arrival per id winning."""
    return kept_ledger(spark, data_dir).current(spark).select(*LEDGER_COLUMNS)


def ledger_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the ledger from the topic, then fold its change log into a snapshot and report the sizes.

    One row: the last batch folded in, rows recorded in the change log, and
    rows of the compacted table (which later reads start from).
    """
    table = kept_ledger(spark, data_dir)
    upto = table.compact(spark)
    changes = spark.read.parquet(table.changes_path).agg(F.count(F.lit(1))).scalar()
    rows = spark.read.parquet(f"{table.snapshots_path}/upto={upto}").agg(F.count(F.lit(1))).scalar()
    return spark.range(1).select(
        F.lit(upto).cast("bigint").alias("upto_batch"), changes.alias("change_rows"), rows.alias("table_rows")
    )


def ledger_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the ledger from the transaction topic alone and write it as a table."""
    messages = inputs.transaction_messages(spark, data_dir, fold_copies=False)
    updates, _ = store.storable_updates(records.decode_transactions(messages))
    rebuilt = store.rebuild_last_wins(updates)
    path = f"{run_folder(spark, 'ledger_rebuild')}/txn_ledger"
    rebuilt.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def ledger_merge_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of what merging the topic into the ledger does: inserts, updates, unchanged ids, rejects."""
    decoded = records.decode_transactions(inputs.transaction_messages(spark, data_dir, fold_copies=False))
    marked = records.conformed_values(records.with_reject_reason(decoded))
    # One grouping does both: the last update of every id, and every rejected message once.
    rejected = F.col("reject_reason").isNotNull()
    arrivals = marked.select(
        *ARRIVAL_ORDER,
        *LEDGER_VALUES,
        rejected.alias("rejected"),
        F.when(rejected, F.col("partition")).alias("rejected_from"),
        F.when(rejected, F.col("offset")).otherwise(F.col("transaction_id")).alias("id"),
    )
    finals = last_per_key(arrivals, ["rejected", "rejected_from", "id"], LEDGER_VALUES)
    stored_values = [F.col(c).alias(f"stored_{c}") for c in LEDGER_VALUES]
    current = inputs.ledger(spark, data_dir).select(F.col("transaction_id"), *stored_values)
    joined = finals.join(current, ~F.col("rejected") & (F.col("id") == F.col("transaction_id")), "left")
    stored = F.col("transaction_id").isNotNull()
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"stored_{c}")) for c in LEDGER_VALUES))
    return joined.agg(
        F.count_if(~F.col("rejected") & ~stored).alias("inserted"),
        F.count_if(stored & ~same).alias("updated"),
        F.count_if(stored & same).alias("unchanged"),
        F.count_if("rejected").alias("rejected"),
    )


def store_valid_transactions(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES, folder: str | None = None
) -> DataFrame:
    """Keep the valid-transaction table from the topic: the first valid arrival per id."""
    prepare_session(spark)
    folder = folder or run_folder(spark, "valid_store")
    table = KeyedTable(f"{folder}/table", LEDGER_KEYS, LEDGER_VALUES, last_wins=False)
    topic = inputs.topic_path(data_dir, inputs.TRANSACTION_TOPIC)
    split = partial(store.valid_candidates, rules=rules)
    keep_table(spark, topic, table, records.decode_transactions, split, f"{folder}/checkpoint")
    return table.current(spark).select(*LEDGER_COLUMNS)


def store_amount_alerts(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Keep the amount alert table from its feed: defaults applied, first alert per id."""
    prepare_session(spark)
    folder = folder or run_folder(spark, "amount_alert_store")
    table = KeyedTable(f"{folder}/table", ("transaction_id",), tuple(store.AMOUNT_ALERT_VALUES), last_wins=False)
    topic = inputs.topic_path(data_dir, inputs.AMOUNT_ALERT_FEED)
    keep_table(spark, topic, table, records.decode_amount_alerts, store.amount_alert_store_rows, f"{folder}/checkpoint")
    return table.current(spark).select("transaction_id", *store.AMOUNT_ALERT_VALUES)


def store_velocity_alerts(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Keep the velocity alert table from its feed: defaults applied, once per user and window end."""
    prepare_session(spark)
    folder = folder or run_folder(spark, "velocity_alert_store")
    table = KeyedTable(f"{folder}/table", ("user_id", "timestamp"), ("txn_count", "reason"), last_wins=False)
    topic = inputs.topic_path(data_dir, inputs.VELOCITY_ALERT_FEED)
    keep_table(spark, topic, table, records.decode_velocity_alerts, store.velocity_alert_store_rows, f"{folder}/checkpoint")
    return table.current(spark).select("user_id", "txn_count", "timestamp", "reason")


def ledger_payloads(ledger: DataFrame) -> DataFrame:
    """Ledger rows as messages of the transaction topic: ``key`` (the id as text) and JSON ``value``."""
    fields = ["transaction_id", "user_id", "amount", format_timestamp(F.col("timestamp")).alias("timestamp"), "location"]
    return ledger.select(F.col("transaction_id").cast("string").alias("key"), encode_json(fields).alias("value"))


def republish_ledger(spark: SparkSession, data_dir: str, topic: str | None = None) -> DataFrame:
    """Publish ledger rows as JSON messages keyed by transaction id, and return what ``topic`` holds then.

    ``topic`` is a folder that topic readers can subscribe to, a new one unless given.
    """
    values = ledger_payloads(inputs.ledger(spark, data_dir))
    path = topic or f"{run_folder(spark, 'republish')}/topic"
    publish(values, path)
    published = spark.read.parquet(path)
    return published.select(
        F.col("key").cast("string").cast("bigint").alias("transaction_id"), F.col("value").cast("string").alias("value")
    )


# DuckDB statements restating the results of the jobs above.
_LAST_UPDATES = f"""{CONFORMED_CTE}, {LEDGER_CTE}, last_updates AS (
  SELECT transaction_id, user_id, amount, timestamp, location FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id
                                 ORDER BY broker_time DESC, "partition" DESC, "offset" DESC) AS rn
    FROM conformed) WHERE rn = 1
)"""

LEDGER_UPSERT_SQL = f"""WITH {_LAST_UPDATES}
SELECT * FROM last_updates
UNION ALL SELECT l.* FROM ledger l WHERE l.transaction_id NOT IN (SELECT transaction_id FROM last_updates)"""

LEDGER_REBUILD_SQL = f"""WITH {_LAST_UPDATES}
SELECT * FROM last_updates"""

LEDGER_MERGE_STATS_SQL = f"""WITH {_LAST_UPDATES}, compared AS (
  SELECT u.transaction_id, l.transaction_id IS NOT NULL AS stored,
    (u.user_id IS NOT DISTINCT FROM l.user_id AND u.amount IS NOT DISTINCT FROM l.amount
     AND u.timestamp IS NOT DISTINCT FROM l.timestamp AND u.location IS NOT DISTINCT FROM l.location) AS same
  FROM last_updates u LEFT JOIN ledger l ON l.transaction_id = u.transaction_id
)
SELECT CAST(count(*) FILTER (WHERE NOT stored) AS BIGINT) AS inserted,
  CAST(count(*) FILTER (WHERE stored AND NOT same) AS BIGINT) AS updated,
  CAST(count(*) FILTER (WHERE stored AND same) AS BIGINT) AS unchanged,
  (SELECT CAST(count(*) AS BIGINT) FROM marked WHERE reject_reason IS NOT NULL) AS rejected
FROM compared"""

STORE_VALID_TRANSACTIONS_SQL = f"""WITH {CONFORMED_CTE}
SELECT transaction_id, user_id, amount, timestamp, location FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY broker_time, "partition", "offset") AS rn
  FROM conformed WHERE wire_amount <= 90000) WHERE rn = 1"""

STORE_AMOUNT_ALERTS_SQL = f"""WITH {STORED_AMOUNT_ALERTS_CTE}
SELECT transaction_id, user_id, amount, timestamp, location, reason FROM stored_amount_alerts"""

STORE_VELOCITY_ALERTS_SQL = f"""WITH {STORED_VELOCITY_ALERTS_CTE}
SELECT user_id, txn_count, timestamp, reason FROM stored_velocity_alerts"""

LEDGER_COMPACTION_SQL = f"""WITH {_LAST_UPDATES}
SELECT CAST(0 AS BIGINT) AS upto_batch,
  (SELECT CAST(count(*) AS BIGINT) FROM conformed) AS change_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM last_updates)
    + (SELECT CAST(count(*) AS BIGINT) FROM ledger WHERE transaction_id NOT IN (SELECT transaction_id FROM last_updates))
    AS table_rows"""
