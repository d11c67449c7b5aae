"""Bursts, histories and recovered messages against plain Python and hand-written rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paysentry.operators import bursts, exposure, history
from paysentry.operators.records import decode_transactions
from paysentry.operators.store import storable_updates
from paysentry.plans.upkeep import backfill_topic
from paysentry.sources.topics import TOPIC_SCHEMA

T0 = dt.datetime(2025, 4, 20, 10, 0, 0)
LEDGER = "transaction_id bigint, user_id bigint, amount decimal(10,2), timestamp timestamp, location string"


def _ledger(spark, rows):
    # Made-up (user, seconds after the start, amount) payments.
    data = [(i, user, None if amount is None else Decimal(amount), None if at is None else T0 + dt.timedelta(seconds=at), "NY") for i, (user, at, amount) in enumerate(rows)]
    return spark.createDataFrame(data, LEDGER)


def _plain_bursts(times):
    times, found = sorted(times), []
    clusters = [[t for t in times if first <= t < first + 300] for first in sorted(set(times))]
    for cluster in (c for c in clusters if len(c) > 3):
        if found and cluster[0] <= found[-1][1]:
            found[-1][1], found[-1][2] = max(found[-1][1], cluster[-1]), max(found[-1][2], len(cluster))
        else:
            found.append([cluster[0], cluster[-1], len(cluster)])
    windows = {t // 300 for t in times if sum(other // 300 == t // 300 for other in times) > 3}
    inside = lambda a, b: [t for t in times if a <= t <= b]
    return {(a, b, len(inside(a, b)), peak, any(t // 300 in windows for t in inside(a, b))) for a, b, peak in found}


@pytest.mark.parametrize("slice_width", ["5 minutes", "1 hour"])
def test_bursts_equal_plain_search(spark, slice_width):
    pick = random.Random(3)
    times = {user: [pick.randrange(20_000) for _ in range(count)] for user, count in ((1, 400), (2, 60), (3, 4))}
    times[4] = [290, 295, 305, 310, 310, 610, 3590, 3595, 3605, 3890, 3894]
    times[5] = [pick.randrange(3300, 3900) for _ in range(300)]
    rows = [(user, at, 1) for user, some in times.items() for at in some] + [(None, 5, 1)] * 5 + [(6, None, 1)] * 5
    found = {}
    for row in bursts.velocity_bursts(_ledger(spark, rows), slice_width=slice_width).collect():
        seconds = [int((row[name] - T0).total_seconds()) for name in ("burst_start", "burst_end")]
        found.setdefault(row["user_id"], set()).add((*seconds, row["txn_count"], row["peak_count"], row["caught"]))
    assert found == {user: plain for user, some in times.items() if (plain := _plain_bursts(some))}


def test_unusual_amounts_leave_out_the_exact_multiple(spark):
    rows = [(1, i, 10) for i in range(10)] + [(1, 20, 100), (1, 20, "100.01"), (1, 90_000, "200"), (2, 5, 1000)]
    found = exposure.unusual_amounts(_ledger(spark, rows)).collect()
    assert [(row["transaction_id"], row["history_txns"], row["usual_amount"]) for row in found] == [(11, 10, 10.0)]


def _messages(spark, payloads):
    # Made-up payloads, each a minute after the previous one.
    data = [(0, i, T0 + dt.timedelta(minutes=i), None, bytearray(text.encode())) for i, text in enumerate(payloads)]
    return spark.createDataFrame(data, TOPIC_SCHEMA)


def _payment(tid, amount, user="7"):
    return f'{{"transaction_id": {tid}, "user_id": {user}, "amount": {amount}, "timestamp": "2025-04-20 10:00:00", "location": "NY"}}'


def test_history_keeps_each_change(spark):
    updates, _ = storable_updates(decode_transactions(_messages(spark, [_payment(0, 5), _payment(0, 6), _payment(0, 6), _payment(9, 1), _payment(0, 5)])))
    stored = spark.createDataFrame([(0, 7, Decimal(5), T0, "NY"), (1, 7, Decimal(3), T0, "NY")], LEDGER)
    rows = history.ledger_versions(stored, updates).orderBy("transaction_id", "version").collect()
    minute = lambda i: None if i is None else T0 + dt.timedelta(minutes=i)
    assert [(row["transaction_id"], row["version"], int(row["amount"]), row["valid_from"], row["valid_to"]) for row in rows] == [
        (tid, version, amount, minute(start), minute(end)) for tid, version, amount, start, end in [(0, 1, 5, None, 1), (0, 2, 6, 1, 4), (0, 3, 5, 4, None), (1, 1, 3, None, None), (9, 1, 1, 3, None)]
    ]


def test_alert_changes_lead_from_one_ledger_to_the_next(spark):
    before = _ledger(spark, [(1, i, 95_000) for i in range(4)] + [(None, 1, 5)] * 3)
    after = before.where("transaction_id > 0").withColumn("amount", F.when(F.col("transaction_id") == 1, 91_000).when(F.col("transaction_id") == 2, 5).otherwise(F.col("amount")).cast("decimal(10,2)"))
    after = after.union(_ledger(spark, [(None, 2, 5)]).withColumn("transaction_id", F.lit(99).cast("bigint")))
    rows = {(row["rule"], row["transaction_id"], row["user_id"], row["change"], row["old_value"], row["new_value"]) for row in history.alert_changes(before, after).collect()}
    assert rows == {
        ("amount", 0, 1, "withdrawn", Decimal(95_000), None),
        ("amount", 1, 1, "changed", Decimal(95_000), Decimal(91_000)),
        ("amount", 2, 1, "withdrawn", Decimal(95_000), None),
        ("velocity", None, 1, "withdrawn", Decimal(4), None),
        ("velocity", None, None, "added", None, Decimal(4)),
    }
    assert history.alert_changes(after, after).count() == 0


def test_backfill_publishes_each_missing_row_once(spark, scratch_dir):
    topic = f"{scratch_dir}/topic"
    _messages(spark, [_payment(0, 5), _payment(1, '"5"')]).write.parquet(topic)
    ledger = _ledger(spark, [(7, 0, 5), (7, 0, 6), (None, None, None)])
    found = backfill_topic(spark, ledger, topic).collect()
    assert sorted((row["key"].decode(), row["partition"], row["offset"]) for row in found) in ([("1", 0, 2), ("2", 0, 3)], [("1", 0, 3), ("2", 0, 2)])
    assert backfill_topic(spark, ledger, topic).count() == 0
    assert spark.read.parquet(topic).count() == 4
