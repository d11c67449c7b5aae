"""Jobs over the raw transaction topic: decoding, conforming, encoding and audits.

Every job takes a Spark session and the data folder, folds export copies into
one row per message, and decodes each payload once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.config import DEFAULT_RULES, Rules
from paysentry.functions.timefmt import format_timestamp, parse_event_time, time_bucket
from paysentry.operators import audit, records, rules as rule_ops, store
from paysentry.plans import inputs
from paysentry.plans.sql_checks import (
    AMOUNT_ALERTS_CTE,
    CONFORMED_CTE,
    EVENT_TIMES_CTE,
    LEDGER_CTE,
    STORED_AMOUNT_ALERTS_CTE,
    STORED_VELOCITY_ALERTS_CTE,
    TRANSACTIONS_CTE,
    VELOCITY_ALERTS_CTE,
    bucket_sql,
    cents_sql,
    parse_time_sql,
)
from paysentry.session import prepare_session, run_folder
from paysentry.sources.topics import MESSAGE_COLUMNS, read_topic_table
from paysentry.streaming.detector import encode_amount_alerts, encode_transactions


def once_each(rows: DataFrame) -> DataFrame:
    """One row per message, for rows already filtered and cut down to the columns of a result."""
    return rows.dropDuplicates(["partition", "offset"])


def decoded_transaction_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's five typed payload fields (null when absent or of the wrong JSON type)."""
    return records.transaction_fields(inputs.decoded_transactions(spark, data_dir))


def parsed_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's time text and its parsed UTC event time."""
    decoded = inputs.decoded_with_event_time(spark, data_dir)
    return decoded.select("partition", "offset", "timestamp", "event_time")


def normalized_timestamp_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time text as the valid-transaction store writes it, for messages carrying a time text."""
    decoded = inputs.decoded_transactions(spark, data_dir).where(F.col("timestamp").isNotNull())
    return records.with_normalized_timestamp(decoded).select("partition", "offset", "timestamp", "normalized")


def conformed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages the ledger can store, in stored form."""
    return records.conform_transactions(inputs.decoded_transactions(spark, data_dir))


def quarantined_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages the ledger cannot store, with the first failing reason and raw text.

    The rejects are written to a quarantine table (a fresh folder under the
    checkpoint root) and returned as read back from it; the storable rows are
    unaffected.
    """
    rejects = once_each(records.split_rejects(inputs.decoded_transactions(spark, data_dir, fold_copies=False)))
    folder = run_folder(spark, "quarantine")
    rejects.write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined transaction messages per reject reason and UTC broker day."""
    _, rejects = records.split_storable(inputs.decoded_transactions(spark, data_dir, fold_copies=False))
    rejects = once_each(rejects.select("partition", "offset", "reject_reason", "broker_time"))
    return rejects.groupBy("reject_reason", F.to_date("broker_time").alias("broker_day")).agg(
        F.count(F.lit(1)).alias("messages")
    )


def alert_feed_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per alert feed: rows, messages, export copies, replayed payloads, and the stored rows replays would have doubled.

    ``export_copies`` are extra rows of one (partition, offset); ``replays``
    are messages whose exact payload already arrived at another offset;
    ``duplicate_store_rows`` are storable alerts the keyed store folds into an
    earlier one (same transaction id, or same user and window end).
    """
    prepare_session(spark)

    def figures(feed: str, table: str, marked: Callable[[DataFrame], DataFrame], key: Column) -> DataFrame:
        raw = read_topic_table(spark, inputs.table_path(data_dir, table))
        messages = marked(raw.groupBy(*MESSAGE_COLUMNS).agg(F.count(F.lit(1)).alias("copies")))
        storable = F.col("reject_reason").isNull()
        rows = F.coalesce(F.sum("copies"), F.lit(0))
        return messages.agg(
            F.lit(feed).alias("feed"),
            rows.alias("rows"),
            F.count(F.lit(1)).alias("messages"),
            (rows - F.count(F.lit(1))).alias("export_copies"),
            (F.count("value") - F.count_distinct("value")).alias("replays"),
            (F.count_if(storable) - F.count_distinct(F.when(storable, key))).alias("duplicate_store_rows"),
        )

    amount = figures(
        "amount_alerts",
        inputs.AMOUNT_ALERT_FEED,
        lambda messages: store.mark_amount_alerts(records.decode_amount_alerts(messages)),
        F.col("transaction_id"),
    )
    velocity = figures(
        "velocity_alerts",
        inputs.VELOCITY_ALERT_FEED,
        lambda messages: store.mark_velocity_alerts(records.decode_velocity_alerts(messages)),
        F.struct("user_id", parse_event_time(F.col("timestamp"))),
    )
    return amount.unionByName(velocity)


def stream_amount_alerts(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Amount rule on every message: amount above the threshold as a double, NaN included."""
    return once_each(rule_ops.amount_alerts(inputs.decoded_transactions(spark, data_dir, fold_copies=False), rules))


def stream_valid_rows(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Valid rule on every message: amount at most the threshold, whatever the velocity."""
    decoded = inputs.decoded_with_event_time(spark, data_dir)
    return rule_ops.stream_valid_transactions(decoded, rules).select(
        "partition", "offset", "transaction_id", "user_id", "amount", "timestamp", "location", "event_time"
    )


def encoded_transactions(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Valid messages as JSON values for the valid-transaction topic."""
    return encode_transactions(rule_ops.stream_valid_transactions(inputs.decoded_transactions(spark, data_dir), rules))


def encoded_amount_alerts(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Amount alerts as JSON values, time text included."""
    return encode_amount_alerts(stream_amount_alerts(spark, data_dir, rules), with_timestamp=True)


def encoded_amount_alerts_original(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Amount alerts as JSON values in the original payload form, without the time."""
    return encode_amount_alerts(stream_amount_alerts(spark, data_dir, rules), with_timestamp=False)


def normalized_amount_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every amount alert message with the store's defaults filled in."""
    decoded = records.decode_amount_alerts(inputs.amount_alert_messages(spark, data_dir))
    return records.normalize_amount_alerts(decoded)


def normalized_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every velocity alert message with the store's defaults filled in."""
    decoded = records.decode_velocity_alerts(inputs.velocity_alert_messages(spark, data_dir))
    return records.normalize_velocity_alerts(decoded)


def formatted_ledger_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger times rendered as ``yyyy-MM-dd HH:mm:ss`` UTC text."""
    ledger = inputs.ledger(spark, data_dir)
    return ledger.select("transaction_id", format_timestamp(F.col("timestamp")).alias("timestamp_text"))


def ledger_time_buckets(spark: SparkSession, data_dir: str, seconds: int = 300) -> DataFrame:
    """Ledger times floored to epoch-aligned buckets (5 minutes by default)."""
    ledger = inputs.ledger(spark, data_dir)
    return ledger.select("transaction_id", time_bucket(F.col("timestamp"), seconds).alias("bucket_start"))


def redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids delivered more than once, with how many distinct contents they carried."""
    return audit.redelivery_audit(inputs.decoded_transactions(spark, data_dir))


def precision_disagreements(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Messages alerting as doubles but not once stored with two decimals."""
    return once_each(audit.amount_precision_disagreements(inputs.decoded_transactions(spark, data_dir, fold_copies=False), rules))


def amount_classes(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Counts of alert, valid and amount-less messages."""
    return audit.amount_class_counts(inputs.decoded_transactions(spark, data_dir), rules)


def amountless_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages without a usable amount, with the cause."""
    return once_each(audit.null_amount_report(inputs.decoded_transactions(spark, data_dir, fold_copies=False)))


def amount_feed_reconciliation(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Missed and extra ids of the amount alert feed against the ledger."""
    decoded = records.decode_amount_alerts(inputs.amount_alert_messages(spark, data_dir))
    return audit.amount_alert_reconciliation(inputs.ledger(spark, data_dir), decoded, rules)


def velocity_feed_reconciliation(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Missed, extra and miscounted windows of the velocity alert feed against the ledger."""
    return audit.velocity_alert_reconciliation(
        inputs.ledger(spark, data_dir), inputs.velocity_alert_messages(spark, data_dir, fold_copies=False), rules
    )


def velocity_feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay between window end and arrival of velocity alerts."""
    return audit.velocity_alert_latency(inputs.velocity_alert_messages(spark, data_dir))


# DuckDB statements restating the results of the jobs above.

DECODED_TRANSACTION_FIELDS_SQL = f"""WITH {TRANSACTIONS_CTE}
SELECT "partition", "offset", transaction_id, user_id, amount, timestamp, location FROM tx_decoded"""

PARSED_EVENT_TIMES_SQL = f"""WITH {EVENT_TIMES_CTE}
SELECT "partition", "offset", timestamp, event_time FROM tx_events"""

NORMALIZED_TIMESTAMP_TEXTS_SQL = f"""WITH {TRANSACTIONS_CTE}
SELECT "partition", "offset", timestamp, split_part(replace(timestamp, 'T', ' '), '.', 1) AS normalized
FROM tx_decoded WHERE timestamp IS NOT NULL"""

CONFORMED_TRANSACTIONS_SQL = f"""WITH {CONFORMED_CTE}
SELECT "partition", "offset", transaction_id, user_id, amount, timestamp, location FROM conformed"""

QUARANTINED_TRANSACTIONS_SQL = f"""WITH {CONFORMED_CTE}
SELECT "partition", "offset", reject_reason, try(decode(value)) AS raw FROM marked WHERE reject_reason IS NOT NULL"""

REJECT_REASON_COUNTS_SQL = f"""WITH {CONFORMED_CTE}
SELECT reject_reason, CAST(broker_time AS DATE) AS broker_day, CAST(count(*) AS BIGINT) AS messages
FROM marked WHERE reject_reason IS NOT NULL GROUP BY ALL"""

ALERT_FEED_DUPLICATES_SQL = f"""WITH {STORED_AMOUNT_ALERTS_CTE}, {STORED_VELOCITY_ALERTS_CTE}
SELECT 'amount_alerts' AS feed,
  (SELECT CAST(count(*) AS BIGINT) FROM amount_alert_messages) AS rows,
  (SELECT CAST(count(*) AS BIGINT) FROM aa_messages) AS messages,
  (SELECT CAST(count(*) AS BIGINT) FROM amount_alert_messages) - (SELECT count(*) FROM aa_messages) AS export_copies,
  (SELECT CAST(count(value) - count(DISTINCT value) AS BIGINT) FROM aa_messages) AS replays,
  (SELECT count(*) FROM amount_ok) - (SELECT count(*) FROM stored_amount_alerts) AS duplicate_store_rows
UNION ALL
SELECT 'velocity_alerts',
  (SELECT CAST(count(*) AS BIGINT) FROM velocity_alert_messages),
  (SELECT CAST(count(*) AS BIGINT) FROM va_messages),
  (SELECT CAST(count(*) AS BIGINT) FROM velocity_alert_messages) - (SELECT count(*) FROM va_messages),
  (SELECT CAST(count(value) - count(DISTINCT value) AS BIGINT) FROM va_messages),
  (SELECT count(*) FROM velocity_rows) - (SELECT count(*) FROM stored_velocity_alerts)"""

STREAM_AMOUNT_ALERTS_SQL = f"""WITH {TRANSACTIONS_CTE}
SELECT "partition", "offset", user_id, transaction_id, amount, location, timestamp, 'Unusual Amount Detected' AS reason
FROM tx_decoded WHERE amount > 90000"""

STREAM_VALID_ROWS_SQL = f"""WITH {EVENT_TIMES_CTE}
SELECT "partition", "offset", transaction_id, user_id, amount, timestamp, location, event_time
FROM tx_events WHERE amount <= 90000"""

NORMALIZED_AMOUNT_ALERTS_SQL = f"""WITH {AMOUNT_ALERTS_CTE}
SELECT "partition", "offset", user_id, coalesce(transaction_id, 0) AS transaction_id, coalesce(amount, 0.0) AS amount,
  location, timestamp, coalesce(reason, 'Unusual Amount Detected') AS reason
FROM aa_decoded"""

NORMALIZED_VELOCITY_ALERTS_SQL = f"""WITH {VELOCITY_ALERTS_CTE}
SELECT "partition", "offset", user_id, coalesce(txn_count, 0) AS txn_count, timestamp,
  coalesce(reason, 'High Frequency Transactions Detected') AS reason
FROM va_decoded"""

FORMATTED_LEDGER_TIMES_SQL = f"""WITH {LEDGER_CTE}
SELECT transaction_id, strftime(timestamp, '%Y-%m-%d %H:%M:%S') AS timestamp_text FROM ledger"""

LEDGER_TIME_BUCKETS_SQL = f"""WITH {LEDGER_CTE}
SELECT transaction_id, time_window AS bucket_start FROM ledger_w"""

REDELIVERIES_SQL = f"""WITH {TRANSACTIONS_CTE}
SELECT transaction_id, CAST(count(*) AS BIGINT) AS deliveries,
  CAST(count(DISTINCT {{'u': user_id, 'a': amount, 't': timestamp, 'l': location}}) AS BIGINT) AS versions,
  min(broker_time) AS first_broker_time, max(broker_time) AS last_broker_time
FROM tx_decoded WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING count(*) >= 2"""

PRECISION_DISAGREEMENTS_SQL = f"""WITH {TRANSACTIONS_CTE}
SELECT "partition", "offset", transaction_id, amount, {cents_sql('amount')} AS stored_amount
FROM tx_decoded
WHERE isfinite(amount) AND amount > 90000 AND {cents_sql('amount')} <= 90000"""

AMOUNT_CLASSES_SQL = f"""WITH {TRANSACTIONS_CTE}
SELECT CAST(count(*) FILTER (WHERE amount > 90000) AS BIGINT) AS alerts,
  CAST(count(*) FILTER (WHERE amount <= 90000) AS BIGINT) AS valid,
  CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT) AS null_amount,
  CAST(count(*) AS BIGINT) AS total
FROM tx_decoded"""

AMOUNTLESS_MESSAGES_SQL = f"""WITH {TRANSACTIONS_CTE}
SELECT "partition", "offset", transaction_id,
  CASE amount_state WHEN 'not_object' THEN 'not_object' WHEN 'missing' THEN 'missing'
    WHEN 'json_null' THEN 'json_null' ELSE 'wrong_type' END AS cause
FROM tx_decoded WHERE amount IS NULL"""

AMOUNT_FEED_RECONCILIATION_SQL = f"""WITH {LEDGER_CTE}, {AMOUNT_ALERTS_CTE}, feed AS (
  SELECT transaction_id, count(*) AS feed_messages FROM aa_decoded
  WHERE is_object AND transaction_id IS NOT NULL GROUP BY transaction_id
), rule AS (
  SELECT transaction_id FROM ledger WHERE amount > 90000
)
SELECT r.transaction_id, 'missed' AS status, CAST(0 AS BIGINT) AS feed_messages, l.amount AS ledger_amount
FROM rule r LEFT JOIN ledger l USING (transaction_id)
WHERE r.transaction_id NOT IN (SELECT transaction_id FROM feed)
UNION ALL
SELECT f.transaction_id, 'extra', CAST(f.feed_messages AS BIGINT), l.amount
FROM feed f LEFT JOIN ledger l USING (transaction_id)
WHERE f.transaction_id NOT IN (SELECT transaction_id FROM rule)"""

VELOCITY_FEED_RECONCILIATION_SQL = f"""WITH {LEDGER_CTE}, {VELOCITY_ALERTS_CTE}, counts AS (
  SELECT user_id, {bucket_sql('timestamp', 900)} + INTERVAL 15 MINUTE AS window_end, count(*) AS ledger_count
  FROM ledger WHERE user_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL
), feed_rows AS (
  SELECT user_id, {parse_time_sql('timestamp')} AS window_end, txn_count FROM va_decoded
  WHERE is_object AND user_id IS NOT NULL AND ({parse_time_sql('timestamp')}) IS NOT NULL
), feed AS (
  SELECT f.user_id, f.window_end, max(f.txn_count) AS feed_count,
    bool_or(coalesce(f.txn_count = coalesce(c.ledger_count, 0), false)) AS matches
  FROM feed_rows f LEFT JOIN counts c ON c.user_id = f.user_id AND c.window_end = f.window_end
  GROUP BY f.user_id, f.window_end
), expected AS (
  SELECT user_id, window_end FROM counts WHERE ledger_count > 3
), pairs AS (
  SELECT coalesce(e.user_id, f.user_id) AS user_id, coalesce(e.window_end, f.window_end) AS window_end,
    e.user_id IS NOT NULL AS is_expected, f.user_id IS NOT NULL AS in_feed, f.feed_count, f.matches
  FROM expected e FULL OUTER JOIN feed f ON e.user_id = f.user_id AND e.window_end = f.window_end
)
SELECT p.user_id, p.window_end,
  CASE WHEN p.is_expected AND NOT p.in_feed THEN 'missed' WHEN NOT p.is_expected THEN 'extra' ELSE 'count_mismatch' END AS status,
  CAST(coalesce(c.ledger_count, 0) AS BIGINT) AS ledger_count, p.feed_count
FROM pairs p LEFT JOIN counts c ON c.user_id = p.user_id AND c.window_end = p.window_end
WHERE NOT (p.is_expected AND p.in_feed AND p.matches)"""

VELOCITY_FEED_LATENCY_SQL = f"""WITH {VELOCITY_ALERTS_CTE}, lags AS (
  SELECT (epoch_us(broker_time) - epoch_us(try_cast(timestamp || 'Z' AS TIMESTAMPTZ) AT TIME ZONE 'UTC')) / 1e6 AS lag
  FROM va_decoded
  WHERE is_object AND regexp_full_match(timestamp, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
    AND (try_cast(timestamp || 'Z' AS TIMESTAMPTZ)) IS NOT NULL
)
SELECT CAST(count(*) AS BIGINT) AS alerts, min(lag) AS min_lag, avg(lag) AS avg_lag, max(lag) AS max_lag FROM lags"""
