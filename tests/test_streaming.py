"""Watermark behaviour of the velocity stream over fixed micro-batches, restarts, and the batch replay."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from paysentry.operators.records import decode_transactions, with_event_time
from paysentry.sources.topics import write_topic
from paysentry.streaming.replay import late_rows_dropped, replay_velocity_alerts, single_batch_velocity_alerts
from paysentry.streaming.runs import run_velocity_stream

DAY = dt.datetime(2025, 4, 20)
BURST = ["10:00:00", "10:01:00", "10:02:00", "10:03:00"]


def _t(hms):
    h, m, s = (int(x) for x in hms.split(":"))
    return DAY.replace(hour=h, minute=m, second=s)


def _batches(spec):
    """Micro-batches of (user, time): 'B' is the four-row burst of user 1, other times one row of user 2."""
    out = []
    for item in spec:
        out.append([(1, t) for t in BURST] if item == "B" else [(2, item)])
    return out


def _messages(spark, batches):
    # Payloads made up for the test; batch k arrives in broker hour k.
    rows, offset = [], 0
    for k, batch in enumerate(batches):
        for user, hms in batch:
            payload = {"transaction_id": offset, "user_id": user, "amount": 1.0, "timestamp": f"2025-04-20 {hms}"}
            rows.append((k, 0, offset, dt.datetime(2030, 1, 1, k), json.dumps(payload).encode()))
            offset += 1
    return spark.createDataFrame(rows, "batch int, partition int, offset bigint, broker_time timestamp, value binary")


def _run_stream(spark, folder, batches):
    messages = _messages(spark, batches)
    out = None
    for k in range(len(batches)):
        write_topic(messages.where(f"batch = {k}"), f"{folder}/topic")
        out = run_velocity_stream(spark, f"{folder}/topic", f"{folder}/out", f"{folder}/chk")
    return sorted((r.user_id, r.txn_count, r.timestamp) for r in out.collect())


def _replay(spark, batches):
    decoded = with_event_time(decode_transactions(_messages(spark, batches)))
    return sorted((r.user_id, r.txn_count, r.timestamp) for r in replay_velocity_alerts(decoded).collect())


ALERT = [(1, 4, "2025-04-20 10:15:00")]

# Each run processes one batch and then lets the watermark advance, so a batch
# is judged late against the watermark left by all earlier batches.
SCENARIOS = [
    (["B", "10:29:59"], []),
    (["B", "10:30:00"], ALERT),
    (["10:40:00", "B"], []),
    (["10:40:00", "10:41:00", "B"], []),
    (["10:25:00", "10:26:00", "B", "11:00:00"], ALERT),
    (["10:29:00", "B", "10:30:00"], ALERT),
]


@pytest.mark.parametrize("spec, expected", SCENARIOS)
def test_stream_micro_batches(spark, scratch_dir, spec, expected):
    assert _run_stream(spark, scratch_dir, _batches(spec)) == expected


@pytest.mark.parametrize("spec, expected", SCENARIOS)
def test_batch_replay_matches_stream(spark, spec, expected):
    assert _replay(spark, _batches(spec)) == expected


def test_late_rows_are_counted(spark):
    decoded = with_event_time(decode_transactions(_messages(spark, _batches(["10:40:00", "B"]))))
    assert late_rows_dropped(decoded).first()["late_rows"] == 4


def test_restart_resumes_state(spark, scratch_dir):
    first = [[(1, t) for t in BURST[:2]]]
    second = [[(1, t) for t in BURST[2:]] + [(2, "10:30:00")]]
    messages = _messages(spark, first + second)
    write_topic(messages.where("batch = 0"), f"{scratch_dir}/topic")
    run_velocity_stream(spark, f"{scratch_dir}/topic", f"{scratch_dir}/out", f"{scratch_dir}/chk")
    write_topic(messages.where("batch = 1"), f"{scratch_dir}/topic")
    out = run_velocity_stream(spark, f"{scratch_dir}/topic", f"{scratch_dir}/out", f"{scratch_dir}/chk")
    assert sorted((r.user_id, r.txn_count, r.timestamp) for r in out.collect()) == ALERT


def test_single_batch_equals_stream(spark, scratch_dir):
    batches = [[(1, t) for t in BURST] + [(2, "10:20:00"), (3, "10:20:00"), (3, "10:21:00"), (3, "10:22:00"), (3, "10:23:00"), (2, "10:50:00")]]
    streamed = _run_stream(spark, scratch_dir, batches)
    decoded = with_event_time(decode_transactions(_messages(spark, batches)))
    batch = sorted((r.user_id, r.txn_count, r.timestamp) for r in single_batch_velocity_alerts(decoded).collect())
    assert streamed == batch == [(1, 4, "2025-04-20 10:15:00"), (3, 4, "2025-04-20 10:30:00")]


def test_read_records_decodes_a_stream(spark, scratch_dir):
    from paysentry.schemas import VELOCITY_ALERT_FIELDS
    from paysentry.sources.topics import read_records
    from paysentry.streaming.runs import run_to_folder

    # Alert payloads made up for the test.
    rows = [
        (0, 0, DAY, b'{"user_id": 5, "txn_count": 4, "timestamp": "2025-04-20 10:15:00", "reason": "x"}'),
        (0, 1, DAY, b'{"user_id": "5", "txn_count": 4.5}'),
        (0, 2, DAY, b"[1]"),
    ]
    write_topic(spark.createDataFrame(rows, "partition int, offset bigint, broker_time timestamp, value binary"), f"{scratch_dir}/topic")
    stream = read_records(spark, f"{scratch_dir}/topic", VELOCITY_ALERT_FIELDS).select("offset", "is_object", "user_id", "txn_count", "user_id_state")
    run_to_folder(stream, f"{scratch_dir}/out", f"{scratch_dir}/chk")
    got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch_dir}/out").collect())
    assert got == [(0, True, 5, 4, "ok"), (1, True, None, None, "wrong_type"), (2, False, None, None, "not_object")]


def test_stream_reports_late_drops(spark, scratch_dir):
    from paysentry.streaming.runs import run_velocity_stream_with_drops

    batches = _batches(["10:40:00", "B"])
    messages = _messages(spark, batches)
    drops = []
    for k in range(len(batches)):
        write_topic(messages.where(f"batch = {k}"), f"{scratch_dir}/topic")
        _, dropped = run_velocity_stream_with_drops(spark, f"{scratch_dir}/topic", f"{scratch_dir}/out", f"{scratch_dir}/chk")
        drops.append(dropped)
    assert drops[0] == 0 and drops[1] >= 1
