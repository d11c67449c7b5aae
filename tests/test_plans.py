"""Physical plans: pushed-down filters, pruned scans, no Python in the hot path, one parse per payload."""

from __future__ import annotations

import os
import re

import pytest

from paysentry.functions.json_codec import OBJECT_END
from paysentry.operators.joins import bounded_broadcast
from paysentry.operators.lateness import watermark_costs
from paysentry.plans import evaluation, inputs, ledger, records, upkeep


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_payload_parsed_once_per_message(spark, folder):
    for job in (records.conformed_transactions, records.quarantined_transactions, records.amountless_messages):
        plan = _plan(job(spark, folder))
        assert plan.count("from_json(") <= 2, job.__name__
        assert plan.count(OBJECT_END) <= 1, job.__name__


@pytest.mark.parametrize(
    "job",
    [
        evaluation.labeled_transactions,
        evaluation.evaluation_report,
        records.conformed_transactions,
        records.redeliveries,
    ],
)
def test_no_python_evaluation(spark, folder, job):
    plan = _plan(job(spark, folder))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_labels_use_size_checked_broadcasts(spark, folder):
    plan = _plan(evaluation.labeled_transactions(spark, folder))
    assert "SortMergeJoin" not in plan
    assert "BroadcastHashJoin" in plan


def test_range_scans_push_id_bounds(spark, data_root):
    from paysentry.sources.ledger import scan_ledger_ranges

    path = os.path.join(data_root, "sf0.001", "txn_ledger.parquet")
    plan = _plan(scan_ledger_ranges(spark, path, 4, 0, 100))
    assert "GreaterThanOrEqual(transaction_id,25)" in plan
    assert "LessThan(transaction_id,25)" in plan
    assert "IsNull(transaction_id)" in plan


@pytest.mark.parametrize("job", [ledger.ledger_merge_stats, records.alert_feed_duplicates])
def test_each_of_two_tables_is_read_once(spark, folder, job):
    assert _plan(job(spark, folder)).count("ReadSchema") == 2


def test_ids_that_a_topic_carries_are_not_broadcast(spark, folder):
    messages = inputs.transaction_messages(spark, folder, fold_copies=False)
    plan = _plan(upkeep.uncarried(inputs.ledger(spark, folder), messages))
    assert "SortMergeJoin" in plan
    assert "Broadcast" not in plan


def test_keys_over_the_bound_are_not_broadcast(spark):
    keys = spark.range(20)
    plans = [_plan(spark.range(50).join(bounded_broadcast(keys, most), "id", "left_semi")) for most in (19, 20)]
    assert ["Broadcast" in plan for plan in plans] == [False, True]


def test_watermark_costs_broadcast_minutes_whatever_sizes_are_estimated(spark):
    timed = spark.sql("select timestamp_seconds(id) broker_time, 0 partition, id offset, id user_id, timestamp_seconds(id) event_time from range(5)")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(threshold, "-1")
    try:
        plan = _plan(watermark_costs(timed, [0]))
    finally:
        spark.conf.unset(threshold)
    assert re.search(r"BroadcastHashJoin \[minute#\d+\], \[minute#\d+\], Inner, BuildRight", plan)
