"""JSON encoders: values decode back to the fields they were built from."""

from __future__ import annotations

import json
import math
import os
from decimal import Decimal

from pyspark.sql import functions as F

from paysentry.functions.json_codec import decode_payload
from paysentry.operators.records import decode_transactions
from paysentry.operators.store import storable_updates
from paysentry.plans import ledger, records
from paysentry.schemas import TRANSACTION_FIELDS


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def test_amount_alert_values(spark, data_root):
    folder = os.path.join(data_root, "odd")
    alerts = {(r.partition, r.offset): r for r in records.stream_amount_alerts(spark, folder).collect()}
    for with_time, job in ((True, records.encoded_amount_alerts), (False, records.encoded_amount_alerts_original)):
        encoded = job(spark, folder).collect()
        assert len(encoded) == len(alerts)
        for row in encoded:
            obj = json.loads(row.value)
            source = alerts[(row.partition, row.offset)]
            keys = ["user_id", "transaction_id", "amount", "location", "reason"] + (["timestamp"] if with_time else [])
            expected = {k: source[k] for k in keys if source[k] is not None}
            assert obj.keys() == expected.keys()
            assert all(_same(float(obj[k]) if k == "amount" else obj[k], expected[k]) for k in expected)


def test_valid_transaction_values(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    valid = {(r.partition, r.offset): r for r in records.stream_valid_rows(spark, folder).collect()}
    encoded = records.encoded_transactions(spark, folder).collect()
    assert len(encoded) == len(valid)
    for row in encoded:
        obj = json.loads(row.value)
        source = valid[(row.partition, row.offset)]
        expected = {k: source[k] for k, _ in TRANSACTION_FIELDS if source[k] is not None}
        assert obj.keys() == expected.keys()
        assert all(_same(float(obj[k]) if k == "amount" else obj[k], expected[k]) for k in expected)


def test_republished_ledger_decodes_to_the_rows(spark, data_root):
    folder = os.path.join(data_root, "odd")
    published = ledger.republish_ledger(spark, folder)
    decoded = decode_payload(published.withColumn("value", F.col("value").cast("binary")), TRANSACTION_FIELDS)
    got = {
        r.transaction_id: (r.user_id, r.amount, r.timestamp, r.location)
        for r in decoded.select(
            F.col("transaction_id"), "user_id", "amount", "timestamp", "location"
        ).collect()
    }
    rows = spark.read.parquet(os.path.join(folder, "txn_ledger.parquet")).collect()
    assert len(got) == len(rows)
    for r in rows:
        user, amount, text, location = got[r.transaction_id]
        assert user == r.user_id and location == r.location
        assert (amount is None and r.amount is None) or Decimal(repr(amount)) == r.amount
        assert text == (r.timestamp.strftime("%Y-%m-%d %H:%M:%S") if r.timestamp else None)
