"""DuckDB statements that restate what the queries return, gathered by query name.

Each statement runs over the input tables registered as DuckDB views under
their own names; the statements themselves live beside the jobs they check.
"""

from __future__ import annotations

from paysentry.plans import corrections, evaluation, investigation, ledger, records, upkeep

ORACLE_SQL: dict[str, str] = {
    "labeled_transactions": evaluation.LABELED_TRANSACTIONS_SQL,
    "labeled_transactions_window": evaluation.LABELED_TRANSACTIONS_WINDOW_SQL,
    "label_amount": evaluation.AMOUNT_LABELS_SQL,
    "label_velocity": evaluation.VELOCITY_LABELS_SQL,
    "flag_by_transaction": evaluation.AMOUNT_FLAGS_SQL,
    "flag_by_user_bucket": evaluation.STREAM_VELOCITY_FLAGS_SQL,
    "flag_by_user": evaluation.BATCH_VELOCITY_FLAGS_SQL,
    "alert_keys": evaluation.DETECTOR_ALERT_KEYS_SQL,
    "confusion_matrix": evaluation.CONFUSION_MATRIX_SQL,
    "classification_report": evaluation.CLASSIFICATION_REPORT_SQL,
    "report_summary": evaluation.REPORT_SUMMARY_SQL,
    "f1_comparison": evaluation.F1_COMPARISON_SQL,
    "evaluation_report": evaluation.EVALUATION_REPORT_SQL,
    "evaluation_report_window": evaluation.EVALUATION_REPORT_WINDOW_SQL,
    "decode_transactions": records.DECODED_TRANSACTION_FIELDS_SQL,
    "event_time_parse": records.PARSED_EVENT_TIMES_SQL,
    "normalize_timestamp_text": records.NORMALIZED_TIMESTAMP_TEXTS_SQL,
    "conform_transactions": records.CONFORMED_TRANSACTIONS_SQL,
    "split_rejects": records.QUARANTINED_TRANSACTIONS_SQL,
    "amount_alerts": records.STREAM_AMOUNT_ALERTS_SQL,
    "reject_reason_counts": records.REJECT_REASON_COUNTS_SQL,
    "alert_feed_duplicates": records.ALERT_FEED_DUPLICATES_SQL,
    "stream_valid_transactions": records.STREAM_VALID_ROWS_SQL,
    "normalize_amount_alerts": records.NORMALIZED_AMOUNT_ALERTS_SQL,
    "normalize_velocity_alerts": records.NORMALIZED_VELOCITY_ALERTS_SQL,
    "format_event_time": records.FORMATTED_LEDGER_TIMES_SQL,
    "time_buckets": records.LEDGER_TIME_BUCKETS_SQL,
    "redelivery_audit": records.REDELIVERIES_SQL,
    "amount_precision_disagreements": records.PRECISION_DISAGREEMENTS_SQL,
    "amount_class_counts": records.AMOUNT_CLASSES_SQL,
    "null_amount_report": records.AMOUNTLESS_MESSAGES_SQL,
    "amount_alert_reconciliation": records.AMOUNT_FEED_RECONCILIATION_SQL,
    "velocity_alert_reconciliation": records.VELOCITY_FEED_RECONCILIATION_SQL,
    "velocity_alert_latency": records.VELOCITY_FEED_LATENCY_SQL,
    "ledger_upsert": ledger.LEDGER_UPSERT_SQL,
    "ledger_rebuild": ledger.LEDGER_REBUILD_SQL,
    "ledger_merge_stats": ledger.LEDGER_MERGE_STATS_SQL,
    "ledger_compaction": ledger.LEDGER_COMPACTION_SQL,
    "store_valid_transactions": ledger.STORE_VALID_TRANSACTIONS_SQL,
    "store_amount_alerts": ledger.STORE_AMOUNT_ALERTS_SQL,
    "store_velocity_alerts": ledger.STORE_VELOCITY_ALERTS_SQL,
    "quarantine_recovery": upkeep.QUARANTINE_RECOVERY_SQL,
    "ledger_history": upkeep.LEDGER_HISTORY_SQL,
    "batch_detection_refresh": upkeep.BATCH_DETECTION_REFRESH_SQL,
    "store_correction": corrections.STORE_CORRECTION_SQL,
    "nightly_batch_detection": corrections.NIGHTLY_BATCH_DETECTION_SQL,
    "velocity_bursts": investigation.VELOCITY_BURSTS_SQL,
    "velocity_alert_exposure": investigation.VELOCITY_ALERT_EXPOSURE_SQL,
    "flagged_users": investigation.FLAGGED_USERS_SQL,
    "unusual_amounts": investigation.UNUSUAL_AMOUNTS_SQL,
}
