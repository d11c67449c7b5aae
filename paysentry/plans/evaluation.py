"""Scoring the streaming detector against the batch detector over the ledger.

Inputs: the ledger, the stored stream alert tables (built from the two alert
feeds by the alert stores) and the batch detector's tables (the batch rules on
the same ledger snapshot). Every transaction is labelled in one distributed
plan; the confusion cells come from one aggregation and are checkpointed, so
the small metric tables built on them never recompute the labelling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.config import DEFAULT_RULES, Rules
from paysentry.operators import evaluation, metrics, rules as rule_ops, store
from paysentry.operators.joins import flag_join
from paysentry.plans import inputs
from paysentry.plans.detection import read_batch_table
from paysentry.plans.sql_checks import LABEL_COLUMNS_SQL, labels_cte, metrics_cte


def _stream_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    amount = store.store_amount_alerts(inputs.amount_alert_messages(spark, data_dir, fold_copies=False))
    velocity = store.store_velocity_alerts(inputs.velocity_alert_messages(spark, data_dir, fold_copies=False))
    return amount, velocity


def labeled_transactions(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES, matching: str = "alert_time"
) -> DataFrame:
    """Every ledger transaction with its truth labels and the four detectors' predictions."""
    amount, velocity = _stream_tables(spark, data_dir)
    ledger = inputs.ledger(spark, data_dir)
    batch = rule_ops.batch_amount_alerts(ledger, rules), rule_ops.batch_velocity_alerts(ledger, rules)
    return evaluation.label_transactions(ledger, amount, velocity, *batch, rules=rules, matching=matching)


def labeled_transactions_window(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Labels with velocity predictions matched on each transaction's own detector window."""
    return labeled_transactions(spark, data_dir, rules, matching="window")


def amount_labels(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Amount truth label of every ledger transaction."""
    return evaluation.label_amount(inputs.ledger(spark, data_dir), rules).select("transaction_id", "is_fraud_amount")


def velocity_labels(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Velocity truth label of every ledger transaction, with its batch window."""
    labeled = evaluation.label_velocity(inputs.ledger(spark, data_dir), rules)
    return labeled.select("transaction_id", "user_id", "time_window", "is_fraud_hf")


def amount_flags(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Stream and batch amount predictions of every ledger transaction."""
    ledger = inputs.ledger(spark, data_dir).select("transaction_id", "user_id", "amount")
    alerts = store.store_amount_alerts(inputs.amount_alert_messages(spark, data_dir, fold_copies=False))
    stream = evaluation.stream_amount_ids(alerts).withColumn("stream_pred_amount", F.lit(1))
    batch = evaluation.batch_amount_ids(rule_ops.batch_amount_alerts(ledger, rules)).withColumn("batch_pred_amount", F.lit(1))
    flagged = flag_join(ledger.select("transaction_id"), stream, ["transaction_id"], ["stream_pred_amount"])
    return flag_join(flagged, batch, ["transaction_id"], ["batch_pred_amount"])


def stream_velocity_flags(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Stream velocity prediction of every ledger transaction, matched on the floored alert time."""
    alerts = store.store_velocity_alerts(inputs.velocity_alert_messages(spark, data_dir, fold_copies=False))
    keys = evaluation.stream_velocity_buckets(alerts, rules).withColumn("stream_pred_hf", F.lit(1))
    ledger = evaluation.with_time_window(inputs.ledger(spark, data_dir), rules)
    flagged = flag_join(ledger.select("transaction_id", "user_id", "time_window"), keys, ["user_id", "time_window"], ["stream_pred_hf"])
    return flagged.select("transaction_id", "time_window", "stream_pred_hf")


def batch_velocity_flags(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Batch velocity prediction of every ledger transaction, matched on the user."""
    ledger = inputs.ledger(spark, data_dir)
    users = evaluation.batch_velocity_users(rule_ops.batch_velocity_alerts(ledger, rules)).withColumn("batch_pred_hf", F.lit(1))
    return flag_join(ledger.select("transaction_id", "user_id"), users, ["user_id"], ["batch_pred_hf"]).select("transaction_id", "batch_pred_hf")


def detector_alert_keys(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct alerted keys of each detector: ids, users, or user and window pairs."""
    amount, velocity = _stream_tables(spark, data_dir)
    return evaluation.alert_keys(inputs.ledger(spark, data_dir), amount, velocity, rules)


def confusion_cells(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES, matching: str = "alert_time"
) -> DataFrame:
    """The sixteen confusion cells, computed once and checkpointed."""
    labeled = labeled_transactions(spark, data_dir, rules, matching)
    return metrics.confusion_matrix(labeled).checkpoint(eager=True)


def confusion_matrix(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Actual-by-predicted counts of the four detectors (16 cells)."""
    return confusion_cells(spark, data_dir, rules)


def classification_report(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Precision, recall, F1 and support per detector and class."""
    return metrics.classification_report(confusion_cells(spark, data_dir, rules))


def report_summary(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Accuracy, macro and support-weighted averages per detector."""
    return metrics.report_summary(confusion_cells(spark, data_dir, rules))


def f1_comparison(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Fraud-class F1 of each rule, stream beside batch."""
    return metrics.f1_comparison(metrics.classification_report(confusion_cells(spark, data_dir, rules)))


def evaluation_report(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES, matching: str = "alert_time"
) -> DataFrame:
    """Per detector and class: metrics, confusion counts and summary figures."""
    return metrics.evaluation_report(confusion_cells(spark, data_dir, rules, matching))


def evaluate(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES, matching: str = "alert_time"
) -> dict[str, DataFrame]:
    """Score stream against batch detection and return every metric table, built on one set of confusion cells."""
    cells = confusion_cells(spark, data_dir, rules, matching)
    report = metrics.classification_report(cells)
    return {
        "confusion_matrix": cells,
        "classification_report": report,
        "report_summary": metrics.report_summary(cells),
        "evaluation_report": metrics.evaluation_report(cells),
        "f1_comparison": metrics.f1_comparison(report),
        "event_span": evaluation.event_span(inputs.ledger(spark, data_dir)),
    }


# Table names of a results folder: the ledger, the two stream alert stores and the batch detector's tables.
RESULT_TABLES = ("all_transactions", "frauds", "frauds_hf", "batch_fraud_amount", "batch_fraud_highfreq")


def load_results(spark: SparkSession, results_dir: str) -> dict[str, DataFrame]:
    """The five stored tables the evaluator scores, from a results folder with one folder each.

    Of tables that the batch detector wrote several times, the newest version counts.
    """
    return {name: read_batch_table(spark, results_dir.rstrip("/"), name) for name in RESULT_TABLES}


def score_stored_results(
    spark: SparkSession, results_dir: str, rules: Rules = DEFAULT_RULES, matching: str = "alert_time"
) -> DataFrame:
    """The evaluation report over stored tables: the ledger, both stream alert tables and both batch tables.

    The stored batch velocity table keeps only users, so only the
    ``"alert_time"`` matching can use it; ``"window"`` matching recomputes the
    batch windows from the ledger.
    """
    tables = load_results(spark, results_dir)
    batch_velocity = tables["batch_fraud_highfreq"] if matching == "alert_time" else None
    labeled = evaluation.label_transactions(
        tables["all_transactions"],
        tables["frauds"],
        tables["frauds_hf"],
        batch_amount=tables["batch_fraud_amount"],
        batch_velocity=batch_velocity,
        rules=rules,
        matching=matching,
    )
    return metrics.evaluation_report(metrics.confusion_matrix(labeled).checkpoint(eager=True))


def evaluation_report_window(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The evaluation report with velocity predictions matched on each transaction's own windows."""
    return evaluation_report(spark, data_dir, rules, matching="window")


# DuckDB statements restating the results of the jobs above.
LABELED_TRANSACTIONS_SQL = f"""WITH {labels_cte("alert_time")}
SELECT {LABEL_COLUMNS_SQL} FROM labels"""

LABELED_TRANSACTIONS_WINDOW_SQL = f"""WITH {labels_cte("window")}
SELECT {LABEL_COLUMNS_SQL} FROM labels"""

AMOUNT_LABELS_SQL = f"""WITH {labels_cte("alert_time")}
SELECT transaction_id, is_fraud_amount FROM labels"""

VELOCITY_LABELS_SQL = f"""WITH {labels_cte("alert_time")}
SELECT transaction_id, user_id, time_window, is_fraud_hf FROM labels"""

AMOUNT_FLAGS_SQL = f"""WITH {labels_cte("alert_time")}
SELECT transaction_id, stream_pred_amount, batch_pred_amount FROM labels"""

STREAM_VELOCITY_FLAGS_SQL = f"""WITH {labels_cte("alert_time")}
SELECT transaction_id, time_window, stream_pred_hf FROM labels"""

BATCH_VELOCITY_FLAGS_SQL = f"""WITH {labels_cte("alert_time")}
SELECT transaction_id, batch_pred_hf FROM labels"""

DETECTOR_ALERT_KEYS_SQL = f"""WITH {labels_cte("alert_time")}
SELECT DISTINCT 'stream_amount' AS detector, transaction_id, CAST(NULL AS BIGINT) AS user_id,
  CAST(NULL AS TIMESTAMP) AS time_window FROM stored_amount_alerts
UNION ALL SELECT DISTINCT 'batch_amount', transaction_id, NULL, NULL FROM ledger WHERE amount > 90000
UNION ALL SELECT DISTINCT 'stream_hf', NULL, user_id, make_timestamp((epoch_us(timestamp) // 300000000) * 300000000)
  FROM stored_velocity_alerts WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
UNION ALL SELECT DISTINCT 'batch_hf', NULL, user_id, NULL FROM ledger_counts WHERE txn_count > 3 AND user_id IS NOT NULL"""

CONFUSION_MATRIX_SQL = f"""WITH {metrics_cte("alert_time")}
SELECT detector, actual, predicted, txns FROM cm"""

CLASSIFICATION_REPORT_SQL = f"""WITH {metrics_cte("alert_time")}
SELECT detector, class, precision, recall, f1, support FROM report"""

REPORT_SUMMARY_SQL = f"""WITH {metrics_cte("alert_time")}
SELECT detector, accuracy, macro_precision, macro_recall, macro_f1, weighted_precision, weighted_recall,
  weighted_f1, total FROM summary"""

F1_COMPARISON_SQL = f"""WITH {metrics_cte("alert_time")}
SELECT 'amount' AS rule,
  coalesce((SELECT f1 FROM report WHERE detector = 'stream_amount' AND class = 1), 0.0) AS stream_f1,
  coalesce((SELECT f1 FROM report WHERE detector = 'batch_amount' AND class = 1), 0.0) AS batch_f1
UNION ALL SELECT 'hf',
  coalesce((SELECT f1 FROM report WHERE detector = 'stream_hf' AND class = 1), 0.0),
  coalesce((SELECT f1 FROM report WHERE detector = 'batch_hf' AND class = 1), 0.0)"""


def _evaluation_report_sql(matching: str) -> str:
    return f"""WITH {metrics_cte(matching)}
SELECT r.detector, r.class, r.precision, r.recall, r.f1, r.support, r.tp, r.fp, r.fn, r.tn,
  s.accuracy, s.macro_f1, s.weighted_f1
FROM report r JOIN summary s ON s.detector = r.detector"""


EVALUATION_REPORT_SQL = _evaluation_report_sql("alert_time")
EVALUATION_REPORT_WINDOW_SQL = _evaluation_report_sql("window")
