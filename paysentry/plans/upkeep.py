"""Jobs that keep the ledger, its history, its topic and the batch tables in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.config import DEFAULT_RULES, Rules
from paysentry.operators import history, records, recovery, store
from paysentry.operators.joins import bounded_broadcast
from paysentry.operators.keyed import ARRIVAL_ORDER
from paysentry.plans import inputs
from paysentry.plans.detection import run_batch_detector
from paysentry.plans.ledger import LEDGER_UPSERT_SQL, kept_ledger, ledger_payloads
from paysentry.plans.sql_checks import CONFORMED_CTE, LEDGER_CTE, bucket_sql, cents_sql, parse_time_sql
from paysentry.schemas import LEDGER_COLUMNS
from paysentry.session import run_folder
from paysentry.sinks.keyed_store import KeyedTable
from paysentry.sources.topics import publish, read_topic_table


def ledger_history(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every version of each ledger transaction with the time it held, written as a table."""
    table = kept_ledger(spark, data_dir)
    path = f"{folder or run_folder(spark, 'ledger_history')}/ledger_history"
    history.ledger_versions(inputs.ledger(spark, data_dir), table.changes(spark)).write.parquet(path)
    return spark.read.parquet(path)


def recover_quarantine(spark: SparkSession, table: KeyedTable) -> DataFrame:
    """Merge what can be repaired of a ledger's quarantine into it, and report on every quarantined message.

    The rest stays in quarantine. Running again finds the same messages and changes nothing.
    """
    messages = table.quarantine(spark, with_repaired=True)
    found = recovery.repair_transactions(messages).checkpoint()
    recovered = found.where("reject_reason is null")
    table.write_repaired(recovered)
    arrival = F.struct(*ARRIVAL_ORDER)
    ids = bounded_broadcast(recovered.select("transaction_id").distinct())
    arrived = table.changes(spark).select("transaction_id", *ARRIVAL_ORDER).unionByName(recovered.select("transaction_id", *ARRIVAL_ORDER))
    last = arrived.join(ids, "transaction_id", "left_semi").groupBy("transaction_id").agg(F.max(arrival).alias("last"))
    stored = F.col("reject_reason").isNull()
    return found.join(last, "transaction_id", "left").select(
        "partition", "offset", F.when(stored, "recovered").otherwise("rejected").alias("status"), "reject_reason", *LEDGER_COLUMNS,
        (stored & F.coalesce(F.col("last") == arrival, F.lit(False))).alias("applied"),
    )


def quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair numbers sent as text among the messages that the ledger could not store."""
    return recover_quarantine(spark, kept_ledger(spark, data_dir))


def batch_detection_refresh(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES, tables: str | None = None) -> DataFrame:
    """Alerts that appear, vanish or change when the ledger takes in the topic; the batch tables follow."""
    folder = run_folder(spark, "refresh")
    kept_ledger(spark, data_dir, folder).current(spark).select(*LEDGER_COLUMNS).write.parquet(f"{folder}/txn_ledger")
    merged = spark.read.parquet(f"{folder}/txn_ledger")
    run_batch_detector(merged, tables or f"{folder}/tables", rules)
    return history.alert_changes(inputs.ledger(spark, data_dir), merged, rules)


def uncarried(ledger: DataFrame, messages: DataFrame) -> DataFrame:
    """Ledger rows whose id is in no storable message.

    A topic may carry as many ids as it has messages, so they are shuffled, never broadcast.
    """
    carried, _ = store.storable_updates(records.decode_transactions(messages))
    return ledger.join(carried.select("transaction_id").distinct().hint("merge"), "transaction_id", "left_anti")


def backfill_topic(spark: SparkSession, ledger: DataFrame, topic: str) -> DataFrame:
    """Publish the ledger rows that no storable message of the topic carries, and return their messages."""
    missing = ledger_payloads(uncarried(ledger, read_topic_table(spark, topic)))
    values = missing.withColumn("value", F.col("value").cast("binary")).select("key", "value")
    fit = records.with_reject_reason(records.decode_transactions(values)).where("reject_reason is null")
    return publish(fit.select("key", "value"), topic)


def topic_backfill(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Complete a copy of the transaction topic so that the ledger can be rebuilt from it alone."""
    topic = f"{folder or run_folder(spark, 'backfill')}/topic"
    ledger = inputs.ledger(spark, data_dir)
    inputs.transaction_messages(spark, data_dir, fold_copies=False).write.parquet(topic)
    return records.conform_transactions(records.decode_transactions(backfill_topic(spark, ledger, topic)))


# DuckDB statements restating the results of the jobs above.
_ARRIVAL = 'broker_time, "partition", "offset"'

LEDGER_HISTORY_SQL = f"""WITH {CONFORMED_CTE}, {LEDGER_CTE}, arrivals AS (
  SELECT transaction_id, user_id, amount, timestamp, location, NULL::TIMESTAMP AS broker_time, NULL::INT AS "partition", NULL::BIGINT AS "offset" FROM ledger
  UNION ALL SELECT transaction_id, user_id, amount, timestamp, location, broker_time, "partition", "offset" FROM conformed
), compared AS (
  SELECT *, row_number() OVER w AS place,
    lag(row(user_id, amount, timestamp, location)) OVER w IS NOT DISTINCT FROM row(user_id, amount, timestamp, location) AS same
  FROM arrivals WINDOW w AS (PARTITION BY transaction_id ORDER BY broker_time NULLS FIRST, "partition", "offset")
)
SELECT transaction_id, row_number() OVER v AS version, user_id, amount, timestamp, location, broker_time AS valid_from, lead(broker_time) OVER v AS valid_to
FROM compared WHERE place = 1 OR NOT same
WINDOW v AS (PARTITION BY transaction_id ORDER BY broker_time NULLS FIRST, "partition", "offset")"""


def _repaired(name: str, pattern: str, kind: str) -> str:
    text = f"try(json_extract_string(t, '$.{name}'))"
    fits = f"{name}_state = 'wrong_type' AND {name}_type = 'VARCHAR' AND regexp_full_match({text}, '{pattern}') AND try_cast({text} AS {kind}) IS NOT NULL"
    return f"CASE WHEN {fits} THEN try_cast({text} AS {kind}) ELSE {name} END AS {name}, CASE WHEN {fits} THEN 'ok' ELSE {name}_state END AS {name}_state"


QUARANTINE_RECOVERY_SQL = f"""WITH {CONFORMED_CTE}, repaired AS (
  SELECT "partition", "offset", broker_time, is_object, timestamp, timestamp_state, location, location_state,
    {_repaired("transaction_id", "-?[0-9]+", "BIGINT")}, {_repaired("user_id", "-?[0-9]+", "BIGINT")}, {_repaired("amount", "-?[0-9]+([.][0-9]+)?", "DOUBLE")}
  FROM marked WHERE reject_reason IS NOT NULL
), judged AS (
  SELECT *, CASE
    WHEN NOT is_object THEN 'not_object'
    WHEN 'wrong_type' IN (transaction_id_state, user_id_state, amount_state, timestamp_state, location_state) THEN 'bad_type'
    WHEN transaction_id IS NULL THEN 'null_id'
    WHEN amount IS NOT NULL AND {cents_sql("amount")} IS NULL THEN 'bad_amount'
    WHEN timestamp IS NOT NULL AND ({parse_time_sql("timestamp")}) IS NULL THEN 'bad_timestamp'
    WHEN length(location) > 10 THEN 'long_location' END AS remains
  FROM repaired
), latest AS (
  SELECT transaction_id, max(row({_ARRIVAL})) AS last FROM (
    SELECT transaction_id, {_ARRIVAL} FROM conformed UNION ALL SELECT transaction_id, {_ARRIVAL} FROM judged WHERE remains IS NULL)
  GROUP BY transaction_id
)
SELECT "partition", "offset", CASE WHEN remains IS NULL THEN 'recovered' ELSE 'rejected' END AS status, remains AS reject_reason,
  CASE WHEN remains IS NULL THEN j.transaction_id END AS transaction_id, CASE WHEN remains IS NULL THEN user_id END AS user_id,
  CASE WHEN remains IS NULL THEN {cents_sql("amount")} END AS amount,
  CASE WHEN remains IS NULL THEN date_trunc('second', {parse_time_sql("timestamp")}) END AS timestamp,
  CASE WHEN remains IS NULL THEN location END AS location,
  remains IS NULL AND coalesce(l.last = row({_ARRIVAL}), false) AS applied
FROM judged j LEFT JOIN latest l ON l.transaction_id = j.transaction_id"""

BATCH_DETECTION_REFRESH_SQL = f"""WITH before AS (
  SELECT transaction_id, user_id, amount, timestamp AT TIME ZONE 'UTC' AS timestamp FROM txn_ledger
), after AS (
  SELECT transaction_id, user_id, amount, timestamp FROM ({LEDGER_UPSERT_SQL})
), amounts AS (
  SELECT transaction_id, b.transaction_id IS NOT NULL AS had, a.transaction_id IS NOT NULL AS has, b.user_id AS old_user, a.user_id AS new_user,
    b.amount AS old_value, a.amount AS new_value
  FROM (SELECT * FROM before WHERE amount > 90000) b FULL JOIN (SELECT * FROM after WHERE amount > 90000) a USING (transaction_id)
), old_windows AS (
  SELECT user_id, {bucket_sql("timestamp", 300)} AS window_start, count(*) AS n FROM before WHERE timestamp IS NOT NULL GROUP BY ALL HAVING count(*) > 3
), new_windows AS (
  SELECT user_id, {bucket_sql("timestamp", 300)} AS window_start, count(*) AS n FROM after WHERE timestamp IS NOT NULL GROUP BY ALL HAVING count(*) > 3
)
SELECT 'amount' AS rule, transaction_id, CASE WHEN has THEN new_user ELSE old_user END AS user_id, NULL::TIMESTAMP AS window_start,
  CASE WHEN NOT had THEN 'added' WHEN NOT has THEN 'withdrawn' ELSE 'changed' END AS change, old_value, new_value
FROM amounts WHERE NOT (had AND has AND old_user IS NOT DISTINCT FROM new_user AND old_value = new_value)
UNION ALL SELECT 'velocity', NULL, coalesce(n.user_id, o.user_id), coalesce(n.window_start, o.window_start),
  CASE WHEN o.n IS NULL THEN 'added' WHEN n.n IS NULL THEN 'withdrawn' ELSE 'changed' END, o.n, n.n
FROM old_windows o FULL JOIN new_windows n ON o.user_id IS NOT DISTINCT FROM n.user_id AND o.window_start = n.window_start
WHERE o.n IS DISTINCT FROM n.n"""

# Positions of backfilled messages are free, so only the rows are restated.
TOPIC_BACKFILL_SQL = f"""WITH {CONFORMED_CTE}, {LEDGER_CTE}
SELECT transaction_id, user_id, amount, timestamp, location FROM ledger
WHERE transaction_id NOT IN (SELECT transaction_id FROM conformed) AND coalesce(length(location), 0) <= 10"""
