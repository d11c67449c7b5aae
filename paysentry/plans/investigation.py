"""Jobs for investigators: bursts, what alerts point to and what their delay costs, and unusual amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.config import DEFAULT_RULES, Rules
from paysentry.operators import bursts, exposure, store
from paysentry.operators.keyed import first_per_key
from paysentry.operators.records import decode_velocity_alerts
from paysentry.plans import inputs
from paysentry.plans.sql_checks import LEDGER_CTE, STORED_VELOCITY_ALERTS_CTE, labels_cte


def velocity_bursts(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every burst of one user's payments, also those that straddle two fixed windows."""
    return bursts.velocity_bursts(inputs.ledger(spark, data_dir), rules)


def velocity_alert_exposure(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """What each stored velocity alert's delay costs: payments made after the limit was broken."""
    good, _ = store.velocity_alert_store_rows(decode_velocity_alerts(inputs.velocity_alert_messages(spark, data_dir, fold_copies=False)))
    alerts = first_per_key(good, ["user_id", "timestamp"], ["broker_time"])
    alerts = alerts.withColumnsRenamed({"timestamp": "window_end", "broker_time": "alert_time"})
    return exposure.alert_exposure(inputs.ledger(spark, data_dir), alerts, rules)


def flagged_users(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The users with stored alerts, with the payments and money that these point to."""
    amount = store.store_amount_alerts(inputs.amount_alert_messages(spark, data_dir, fold_copies=False)).checkpoint()
    velocity = store.store_velocity_alerts(inputs.velocity_alert_messages(spark, data_dir, fold_copies=False)).checkpoint()
    return exposure.flagged_users(inputs.ledger(spark, data_dir), amount, velocity, rules)


def unusual_amounts(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Payments that are large for their own user, whatever the fixed threshold says."""
    return exposure.unusual_amounts(inputs.ledger(spark, data_dir), rules)


# DuckDB statements restating the results of the jobs above.
VELOCITY_BURSTS_SQL = f"""WITH {LEDGER_CTE}, timed AS (
  SELECT l.user_id, l.timestamp, l.transaction_id, coalesce(c.txn_count > 3, false) AS in_alert
  FROM ledger_w l LEFT JOIN ledger_counts c ON c.user_id = l.user_id AND c.time_window = l.time_window
  WHERE l.user_id IS NOT NULL AND l.timestamp IS NOT NULL
), clusters AS (
  SELECT *, count(*) OVER (PARTITION BY user_id ORDER BY timestamp
    RANGE BETWEEN CURRENT ROW AND INTERVAL '299.999999 seconds' FOLLOWING) AS size FROM timed
), reach AS (
  SELECT *, max(CASE WHEN size > 3 THEN timestamp + INTERVAL 5 MINUTE END) OVER (
    PARTITION BY user_id ORDER BY timestamp) AS until_now,
    max(CASE WHEN size > 3 THEN timestamp + INTERVAL 5 MINUTE END) OVER (
      PARTITION BY user_id ORDER BY timestamp, transaction_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS until_before
  FROM clusters
), members AS (
  SELECT *, CASE WHEN until_before > timestamp THEN 0 ELSE 1 END AS begins FROM reach WHERE until_now > timestamp
), numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY timestamp, transaction_id ROWS UNBOUNDED PRECEDING) AS burst FROM members
)
SELECT user_id, min(timestamp) AS burst_start, max(timestamp) AS burst_end, CAST(count(*) AS BIGINT) AS txn_count,
  CAST(max(size) AS BIGINT) AS peak_count, bool_or(in_alert) AS caught
FROM numbered GROUP BY user_id, burst"""

VELOCITY_ALERT_EXPOSURE_SQL = f"""WITH {LEDGER_CTE}, {STORED_VELOCITY_ALERTS_CTE}, alerts AS (
  SELECT user_id, timestamp AS window_end, min(broker_time) AS alert_time FROM velocity_rows
  WHERE user_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL
), fourth AS (
  SELECT a.*, (SELECT l.timestamp FROM ledger l WHERE l.user_id = a.user_id AND l.timestamp >= a.window_end - INTERVAL 15 MINUTE
      AND l.timestamp < a.window_end ORDER BY l.timestamp LIMIT 1 OFFSET 3) AS breach_time
  FROM alerts a
)
SELECT f.user_id, f.window_end, f.breach_time, f.alert_time, (epoch_us(f.alert_time) - epoch_us(f.breach_time)) / 1e6 AS delay_seconds,
  CAST(count(l.transaction_id) AS BIGINT) AS later_txns, coalesce(sum(l.amount), 0) AS later_amount
FROM fourth f LEFT JOIN ledger l ON l.user_id = f.user_id AND l.timestamp > f.breach_time AND l.timestamp <= f.alert_time
WHERE f.breach_time IS NOT NULL GROUP BY ALL"""

FLAGGED_USERS_SQL = f"""WITH {labels_cte("window")}, owned AS (
  SELECT coalesce(l.user_id, a.user_id) AS user_id, 1 AS amount_alert FROM stored_amount_alerts a LEFT JOIN ledger l USING (transaction_id)
  UNION ALL SELECT user_id, 0 FROM stored_velocity_alerts
), users AS (
  SELECT user_id, sum(amount_alert) AS amount_alerts, count(*) - sum(amount_alert) AS velocity_alerts FROM owned
  WHERE user_id IS NOT NULL GROUP BY user_id
), totals AS (
  SELECT user_id, count(*) AS total_txns, count(*) FILTER (WHERE stream_pred_amount + stream_pred_hf > 0) AS flagged_txns,
    sum(amount) FILTER (WHERE stream_pred_amount + stream_pred_hf > 0) AS flagged_amount
  FROM labels GROUP BY user_id
)
SELECT user_id, CAST(amount_alerts AS BIGINT) AS amount_alerts, CAST(velocity_alerts AS BIGINT) AS velocity_alerts,
  coalesce(flagged_txns, 0) AS flagged_txns, coalesce(flagged_amount, 0) AS flagged_amount, coalesce(total_txns, 0) AS total_txns
FROM users LEFT JOIN totals USING (user_id)"""

UNUSUAL_AMOUNTS_SQL = f"""WITH {LEDGER_CTE}, paid AS (
  SELECT * FROM ledger WHERE user_id IS NOT NULL AND timestamp IS NOT NULL AND amount > 0
), history AS (
  SELECT *, count(*) OVER earlier AS history_txns, sum(amount) OVER earlier AS history_money FROM paid
  WINDOW earlier AS (PARTITION BY user_id ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
SELECT transaction_id, user_id, timestamp, amount, CAST(history_txns AS BIGINT) AS history_txns,
  CAST(history_money AS DOUBLE) / history_txns AS usual_amount, amount > 90000 AS over_threshold
FROM history WHERE history_txns >= 10 AND amount * history_txns > 10 * history_money"""
