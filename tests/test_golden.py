"""Rule boundaries on a hand-made day of transactions, batch and stream, and both matching modes."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from paysentry.operators import rules
from paysentry.operators.records import decode_transactions, with_event_time

DAY = dt.datetime(2025, 4, 20)

# (transaction_id, user_id, amount, time, location); made up to sit on every rule boundary.
GOLDEN = [
    (1, 1, "100.00", "10:00:00", "MH"),
    (2, 1, "200.00", "10:01:00", "MH"),
    (3, 1, "300.00", "10:02:00", "MH"),
    (4, 1, "95000.00", "10:04:59", "MH"),
    (5, 1, "50.00", "10:16:00", "KA"),
    (6, 2, "90000.00", "10:03:00", "AP"),
    (7, 2, "90000.01", "10:04:00", "AP"),
    (8, 2, "10.00", "10:05:00", "AP"),
    (9, 2, "20.00", "10:06:00", "AP"),
    (10, 3, "30.00", "10:10:00", "TN"),
    (11, 3, "40.00", "10:11:00", "TN"),
    (12, 3, "60.00", "10:12:00", "TN"),
    (13, 4, "70.00", "11:00:00", "TS"),
]


def _at(hms: str) -> dt.datetime:
    h, m, s = (int(x) for x in hms.split(":"))
    return DAY.replace(hour=h, minute=m, second=s)


@pytest.fixture(scope="module")
def ledger(spark):
    rows = [(tid, uid, Decimal(a), _at(t), loc) for tid, uid, a, t, loc in GOLDEN]
    return spark.createDataFrame(
        rows, "transaction_id bigint, user_id bigint, amount decimal(10,2), timestamp timestamp, location string"
    )


@pytest.fixture(scope="module")
def messages(spark):
    rows = []
    for i, (tid, uid, a, t, loc) in enumerate(GOLDEN):
        payload = {"transaction_id": tid, "user_id": uid, "amount": float(a), "timestamp": f"2025-04-20 {t}", "location": loc}
        rows.append((0, i, _at(t), json.dumps(payload).encode()))
    return spark.createDataFrame(rows, "partition int, offset bigint, broker_time timestamp, value binary")


def test_amount_rule(ledger, messages):
    assert sorted(r.transaction_id for r in rules.batch_amount_alerts(ledger).collect()) == [4, 7]
    assert rules.valid_transactions(ledger).count() == 11
    decoded = decode_transactions(messages)
    assert sorted(r.transaction_id for r in rules.amount_alerts(decoded).collect()) == [4, 7]
    assert rules.stream_valid_transactions(decoded).count() == 11


def test_batch_velocity_rule(ledger):
    got = rules.batch_velocity_alerts(ledger).collect()
    assert [(r.user_id, r.txn_count, r.window_start) for r in got] == [(1, 4, _at("10:00:00"))]


def test_user_velocity_profile(ledger):
    got = {r.user_id: (r.transactions, r.windows, r.over_limit_windows, r.peak_count) for r in rules.user_velocity_profile(ledger).collect()}
    assert got[1] == (5, 2, 1, 4)
    assert got[2] == (4, 2, 0, 2)
    assert got[3] == (3, 1, 0, 3)
    assert got[4] == (1, 1, 0, 1)
