"""Command line: run one job over a data folder and write its result as parquet.

    python -m paysentry evaluation_report --data /data/payments --out /results/eval
    python -m paysentry --list

The session comes from ``spark-submit`` (or a local one with ``--master``);
``spark.checkpoint.dir`` must name shared storage on a cluster.
"""

from __future__ import annotations

import argparse
import sys

from paysentry.plans import comparison, detection, evaluation, investigation, ledger, records, streaming, upkeep
from paysentry.session import build_session

JOBS = {
    "batch_fraud_detection": detection.batch_fraud_detection,
    "batch_amount_alerts": detection.batch_amount_alerts,
    "batch_velocity_alerts": detection.batch_velocity_alerts,
    "valid_transactions": detection.valid_transactions,
    "window_counts": detection.window_counts,
    "user_velocity_profile": detection.user_velocity_profile,
    "chronological_transactions": detection.chronological_transactions,
    "event_span": detection.event_span,
    "ledger_scan": detection.ledger_scan,
    "labeled_transactions": evaluation.labeled_transactions,
    "labeled_transactions_window": evaluation.labeled_transactions_window,
    "confusion_matrix": evaluation.confusion_matrix,
    "classification_report": evaluation.classification_report,
    "report_summary": evaluation.report_summary,
    "f1_comparison": evaluation.f1_comparison,
    "evaluation_report": evaluation.evaluation_report,
    "evaluation_report_window": evaluation.evaluation_report_window,
    "score_stored_results": evaluation.score_stored_results,
    "alert_keys": evaluation.detector_alert_keys,
    "decode_transactions": records.decoded_transaction_fields,
    "conform_transactions": records.conformed_transactions,
    "split_rejects": records.quarantined_transactions,
    "reject_reason_counts": records.reject_reason_counts,
    "redelivery_audit": records.redeliveries,
    "amount_alert_reconciliation": records.amount_feed_reconciliation,
    "velocity_alert_reconciliation": records.velocity_feed_reconciliation,
    "velocity_alert_latency": records.velocity_feed_latency,
    "ledger_upsert": ledger.ledger_upsert,
    "ledger_rebuild": ledger.ledger_rebuild,
    "ledger_merge_stats": ledger.ledger_merge_stats,
    "ledger_compaction": ledger.ledger_compaction,
    "alert_feed_duplicates": records.alert_feed_duplicates,
    "store_valid_transactions": ledger.store_valid_transactions,
    "store_amount_alerts": ledger.store_amount_alerts,
    "store_velocity_alerts": ledger.store_velocity_alerts,
    "republish_ledger": ledger.republish_ledger,
    "stream_fraud_detection": streaming.stream_fraud_detection,
    "stream_velocity_alerts": streaming.stream_velocity_alerts,
    "stream_late_drop": streaming.stream_late_drop,
    "stream_restart_recovery": streaming.stream_restart_recovery,
    "stream_batch_comparison": comparison.stream_batch_comparison,
    "quarantine_recovery": upkeep.quarantine_recovery,
    "ledger_history": upkeep.ledger_history,
    "batch_detection_refresh": upkeep.batch_detection_refresh,
    "topic_backfill": upkeep.topic_backfill,
    "velocity_bursts": investigation.velocity_bursts,
    "velocity_alert_exposure": investigation.velocity_alert_exposure,
    "flagged_users": investigation.flagged_users,
    "unusual_amounts": investigation.unusual_amounts,
    "watermark_tuning": streaming.watermark_tuning,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="paysentry", description="Run one payment screening job.")
    parser.add_argument("job", nargs="?", choices=sorted(JOBS))
    parser.add_argument("--data", help="folder holding the input tables")
    parser.add_argument("--out", help="folder to write the result to (parquet)")
    parser.add_argument("--master", default=None, help="Spark master when not run through spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(JOBS):
            print(f"{name}: {(JOBS[name].__doc__ or '').strip().splitlines()[0] if JOBS[name].__doc__ else ''}")
        return 0
    if not args.data or not args.out:
        parser.error("--data and --out are required")
    spark = build_session(args.master, f"paysentry-{args.job}")
    JOBS[args.job](spark, args.data).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
