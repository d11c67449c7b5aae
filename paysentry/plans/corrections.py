"""Jobs that follow the ledger as it changes: corrected stores, and a batch detector that runs every night."""

from __future__ import annotations

import datetime as dt
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.config import DEFAULT_RULES, Rules
from paysentry.operators import corrections, periods, records, store
from paysentry.operators.joins import bounded_broadcast
from paysentry.operators.periods import held_at
from paysentry.plans import inputs
from paysentry.plans.detection import BATCH_TABLES, batch_table_versions, read_batch_table, run_batch_detector
from paysentry.plans.ledger import LEDGER_KEYS, LEDGER_REBUILD_SQL, LEDGER_VALUES, STORE_VALID_TRANSACTIONS_SQL, keep_table
from paysentry.plans.sql_checks import CONFORMED_CTE, LEDGER_CTE, bucket_sql, cents_sql, parse_time_sql
from paysentry.schemas import LEDGER_COLUMNS
from paysentry.session import prepare_session, run_folder
from paysentry.sinks.keyed_store import KeyedTable, batch_writer
from paysentry.sources.tables import if_present


def correct_stores(spark: SparkSession, ledger: KeyedTable, valid: KeyedTable, alerts: KeyedTable, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Put both stores into line with the ledger and return what was corrected; running again corrects nothing."""
    current = [table.current(spark) for table in (ledger, valid, alerts)]
    found = corrections.store_corrections(*current, rules).checkpoint()
    for table, name in ((valid, corrections.VALID_STORE), (alerts, corrections.ALERT_STORE)):
        table.overrule(corrections.overruling_rows(found, name))
    return found.drop("row")


def store_correction(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES, folder: str | None = None) -> DataFrame:
    """Keep the ledger and the stores of valid transactions and amount alerts from the topic, then correct the stores."""
    prepare_session(spark)
    folder = folder or run_folder(spark, "store_correction")
    topic = inputs.topic_path(data_dir, inputs.TRANSACTION_TOPIC)
    kept = []
    for name, values, last_wins, split in (
        ("ledger", LEDGER_VALUES, True, store.storable_updates),
        ("valid", LEDGER_VALUES, False, partial(store.valid_candidates, rules=rules)),
        ("alerts", tuple(store.AMOUNT_ALERT_VALUES), False, partial(store.raised_amount_alerts, rules=rules)),
    ):
        table = KeyedTable(f"{folder}/{name}", LEDGER_KEYS, values, last_wins)
        kept.append(keep_table(spark, topic, table, records.decode_transactions, split, f"{folder}/checkpoints/{name}"))
    return correct_stores(spark, *kept, rules)


def detect_nightly(spark: SparkSession, ledger: KeyedTable, messages: DataFrame, night: dt.date, tables: str, rules: Rules = DEFAULT_RULES) -> None:
    """Merge a day's messages into the ledger, run the batch detector on it, and report what changed."""
    detect_nights(spark, ledger, {night: messages}, tables, rules)


def detect_nights(spark: SparkSession, ledger: KeyedTable, days: dict[dt.date, DataFrame], tables: str, rules: Rules = DEFAULT_RULES) -> None:
    """Do the nightly work for each of the ``days``, given in date order with their messages.

    Every night has its version of the three tables in ``tables``, which come into force
    together, and its report in the folder ``nights``. All nights take one pass over the
    ledger, so catching up on many costs little more than one. For the first night, only rows whose ids
    changed since the last reported night are compared with the tables in force. Nights
    that broke off can be run again, and running them twice changes no table.
    """
    numbers = [night.toordinal() for night in days]
    for number, messages in zip(numbers, days.values(), strict=True):
        batch_writer(ledger, records.decode_transactions, store.storable_updates)(messages, number)
    reports = if_present(lambda: spark.read.parquet(f"{tables}/nights"))
    last = reports.where(F.col("night") < numbers[0]).agg(F.max("night")).first()[0] if reports is not None else None
    recent = ledger.changes(spark).where(F.col("batch_id") > (last or 0))
    if len(numbers) > 1:
        recent = recent.where(F.col("batch_id") <= numbers[0])
    ids = bounded_broadcast(recent.select("transaction_id").distinct())
    before = {name: read_batch_table(spark, tables, name) for name in BATCH_TABLES}
    paths = run_batch_detector(ledger.states(spark, numbers), tables, rules, numbers)
    rows = []
    for name in BATCH_TABLES:
        table = spark.read.parquet(paths[name])
        sides = [side.join(ids, "transaction_id", "left_semi") if "transaction_id" in side.columns else side for side in (before[name], table.where(held_at(numbers[0])))]
        changes = periods.changes_by_batch(table, *sides, numbers)
        rows.append(changes.select(F.date_add(F.lit(dt.date(1970, 1, 1)), F.col("batch") - dt.date(1970, 1, 1).toordinal()).alias("run_date"), F.lit(name).alias("table_name"), "rows", "added", "removed", F.col("batch").alias("night")))
    report = reduce(DataFrame.unionByName, rows).coalesce(1)
    report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("night").parquet(f"{tables}/nights")


def nightly_batch_detection(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES, folder: str | None = None) -> DataFrame:
    """Run the batch detector for every day of the topic, starting from the stored ledger, and report each night."""
    prepare_session(spark)
    folder = folder or run_folder(spark, "nightly")
    ledger = KeyedTable(f"{folder}/ledger", LEDGER_KEYS, LEDGER_VALUES, last_wins=True, base=inputs.table_path(data_dir, inputs.LEDGER))
    tables = f"{folder}/tables"
    if not batch_table_versions(spark, tables):
        run_batch_detector(inputs.ledger(spark, data_dir), tables, rules)
    messages = inputs.transaction_messages(spark, data_dir, fold_copies=False)
    days = {}
    for (night,) in messages.select(F.to_date("broker_time").alias("night")).distinct().orderBy("night").collect():
        start = F.lit(night).cast("timestamp")
        days[night] = messages.where((F.col("broker_time") >= start) & (F.col("broker_time") < start + F.expr("interval 1 day")))
    if days:
        detect_nights(spark, ledger, days, tables, rules)
    return spark.read.parquet(f"{tables}/nights").drop("night")


# DuckDB statements restating the results of the jobs above.
STORE_CORRECTION_SQL = f"""WITH {CONFORMED_CTE}, held AS ({LEDGER_REBUILD_SQL}), raised AS (
  SELECT transaction_id, user_id, {cents_sql("amount")} AS amount, date_trunc('second', {parse_time_sql("timestamp")}) AS timestamp, location,
    row_number() OVER (PARTITION BY transaction_id ORDER BY broker_time, "partition", "offset") AS place
  FROM tx_decoded
  WHERE amount > 90000 AND transaction_id IS NOT NULL AND {cents_sql("amount")} IS NOT NULL
    AND (timestamp IS NULL OR ({parse_time_sql("timestamp")}) IS NOT NULL) AND coalesce(length(location), 0) <= 10
), stored AS (
  SELECT 'transactions' AS store, * FROM ({STORE_VALID_TRANSACTIONS_SQL})
  UNION ALL SELECT 'frauds', transaction_id, user_id, amount, timestamp, location FROM raised WHERE place = 1
), wanted AS (
  SELECT CASE WHEN amount > 90000 THEN 'frauds' ELSE 'transactions' END AS store, * FROM held WHERE amount IS NOT NULL
)
SELECT coalesce(w.store, s.store) AS store, coalesce(w.transaction_id, s.transaction_id) AS transaction_id,
  CASE WHEN s.store IS NULL THEN 'add' WHEN w.store IS NULL THEN 'remove' ELSE 'replace' END AS action, s.amount AS old_amount, w.amount AS new_amount
FROM wanted w FULL JOIN stored s ON s.store = w.store AND s.transaction_id = w.transaction_id
WHERE coalesce(w.transaction_id, s.transaction_id) IN (SELECT transaction_id FROM held)
  AND (w.store IS NULL OR s.store IS NULL OR row(w.user_id, w.amount, w.timestamp, w.location) IS DISTINCT FROM row(s.user_id, s.amount, s.timestamp, s.location))"""

NIGHTLY_BATCH_DETECTION_SQL = f"""WITH {CONFORMED_CTE}, {LEDGER_CTE}, nights AS (
  SELECT night, row_number() OVER (ORDER BY night) AS run FROM (SELECT DISTINCT CAST(broker_time AS DATE) AS night FROM tx_messages)
), runs AS (SELECT * FROM nights UNION ALL SELECT NULL, 0), arrivals AS (
  SELECT run, c.* FROM runs r JOIN conformed c ON CAST(c.broker_time AS DATE) <= r.night
), states AS (
  SELECT run, transaction_id, user_id, amount, timestamp, location FROM arrivals
  QUALIFY row_number() OVER (PARTITION BY run, transaction_id ORDER BY broker_time DESC, "partition" DESC, "offset" DESC) = 1
  UNION ALL SELECT run, l.* FROM runs r, ledger l WHERE NOT EXISTS (SELECT 1 FROM arrivals a WHERE a.run = r.run AND a.transaction_id = l.transaction_id)
), contents AS (
  SELECT run, 'batch_fraud_amount' AS table_name, row(transaction_id, user_id, amount, NULL::TIMESTAMP, NULL::VARCHAR) AS content FROM states WHERE amount > 90000
  UNION ALL SELECT run, 'batch_valid_transactions', row(transaction_id, user_id, amount, timestamp, location) FROM states WHERE amount <= 90000
  UNION ALL SELECT run, 'batch_fraud_highfreq', row(NULL, user_id, NULL, NULL, NULL) FROM states
    WHERE timestamp IS NOT NULL GROUP BY run, user_id, {bucket_sql("timestamp", 300)} HAVING count(*) > 3
), compared AS (
  SELECT run, table_name, content, sum(now) AS now, sum(now) - sum(was) AS change FROM (
    SELECT run, table_name, content, 1 AS now, 0 AS was FROM contents UNION ALL SELECT run + 1, table_name, content, 0, 1 FROM contents)
  GROUP BY ALL
)
SELECT n.night AS run_date, t.table_name, CAST(coalesce(sum(now), 0) AS BIGINT) AS rows,
  CAST(coalesce(sum(greatest(change, 0)), 0) AS BIGINT) AS added, CAST(coalesce(sum(greatest(-change, 0)), 0) AS BIGINT) AS removed
FROM nights n CROSS JOIN (VALUES ('batch_fraud_highfreq'), ('batch_fraud_amount'), ('batch_valid_transactions')) t(table_name)
LEFT JOIN compared c ON c.run = n.run AND c.table_name = t.table_name
GROUP BY n.night, t.table_name"""
