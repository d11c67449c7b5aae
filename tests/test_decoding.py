"""Decoding, time parsing, conforming and rejecting, checked against plain Python rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bruteforce import cents, decode, parse_time, reject_reason, same
from paysentry.functions.timefmt import normalize_timestamp_text, parse_event_time
from paysentry.operators import records

# Payloads made up for the test: clean rows and every kind of damage the topic carries.
PAYLOADS = [
    b'{"transaction_id": 1, "user_id": 7, "amount": 12.5, "timestamp": "2026-03-09 00:10:24", "location": "PV"}',
    b'{"user_id":7,"transaction_id":2,"timestamp":"2026-03-09T00:11:22.715","amount":710.31,"location":"DZ"}',
    b'{"transaction_id": 3, "user_id": 7, "amount": 5, "timestamp": "2026-03-08T21:11:51-05:00", "location": "ST"}',
    b'{"transaction_id": 4, "user_id": 7, "amount": 5.0, "timestamp": "2026-03-09T05:08:46Z", "location": "NR  "}',
    b'{"transaction_id": "5", "user_id": 7, "amount": 1.0, "timestamp": "2026-03-09 00:00:00", "location": "a"}',
    b'{"transaction_id": 6, "user_id": "u7", "amount": "584.46", "timestamp": "2026-03-09 00:00:00", "location": "a"}',
    b'{"transaction_id": 7, "user_id": 7, "amount": NaN, "timestamp": "2026-03-09 00:00:00", "location": "a"}',
    b'{"transaction_id": 8, "user_id": 7, "amount": "NaN", "timestamp": "2026-03-09 00:00:00"}',
    b'{"transaction_id": 9.0, "user_id": 7, "amount": 1, "timestamp": "n/a", "location": "a"}',
    b'{"transaction_id": 99999999999999999999, "user_id": 7, "amount": 1}',
    b'{"transaction_id": 11, "user_id": null, "amount": null, "timestamp": null, "location": null}',
    b'{"transaction_id": 12, "amount": 100081727.0, "timestamp": "31/02/2026 25:61"}',
    b'{"transaction_id": 13, "amount": 90000.004, "timestamp": "2026-02-31 10:00:00"}',
    b'{"transaction_id": 14, "amount": 90000.005, "location": "unknown/unknown/unknown"}',
    b'{"transaction_id": 15, "amount": 1, "timestamp": "2026-03-09T00:00:00.1234567"}',
    b'{"transaction_id": 16, "amount": 1, "timestamp": "2026-03-09T07:56:40+05:30", "location": "\\u00e9t\\u00e9"}',
    b'{"transaction_id": 17, "amount": 1, "timestamp": 20260309, "location": 12}',
    b'{"transaction_id": 18, "amount": true, "timestamp": "", "location": ["NR"]}',
    b'{"transaction_id": 19, "amount": -12.25, "channel": "app", "device": "d-1", "note": "long text"}',
    b'[{"transaction_id": 20, "amount": 1}]',
    b"null",
    b"",
    b'{"user_id":17,"transaction_id":5000001823',
    None,
    b'{"transaction_id": 21, "amount": 99999999.995}',
    b'{"transaction_id": 22, "amount": 1e400}',
    b'{"transaction_id": 31} trailing',
    b'{"transaction_id": 32} {"transaction_id": 33}',
    b'{"transaction_id": 34}, {"transaction_id": 35}',
    b"{'transaction_id': 36, 'amount': 1}",
    b'{"transaction_id": 37}]',
    b' {"transaction_id": 38, "timestamp": "2026-03-09 00:00:00"} \n',
    b'{"transaction_id": 39, "timestamp": "2026-03-09 00:00:00\\n"}',
    b'{"transaction_id": 23, "user_id": 9223372036854775807, "amount": -0.0, "timestamp": "2026-03-09 23:59:59.999999Z"}',
]


@pytest.fixture(scope="module")
def decoded(spark):
    rows = [(0, i, dt.datetime(2026, 3, 9, 0, 0, i), p) for i, p in enumerate(PAYLOADS)]
    messages = spark.createDataFrame(rows, "partition int, offset bigint, broker_time timestamp, value binary")
    out = records.with_event_time(records.decode_transactions(messages))
    out = out.withColumn("reject_reason", records.reject_reason())
    return {r["offset"]: r for r in out.collect()}


def test_fields_and_states_follow_json_types(decoded):
    for i, payload in enumerate(PAYLOADS):
        is_object, values, states = decode(payload)
        row = decoded[i]
        assert row["is_object"] == is_object, payload
        for key in values:
            assert same(row[key], values[key]), (payload, key, row[key], values[key])
            assert row[f"{key}_state"] == states[key], (payload, key)


def test_event_time_parsing(decoded):
    for i, payload in enumerate(PAYLOADS):
        _, values, _ = decode(payload)
        assert decoded[i]["event_time"] == parse_time(values["timestamp"]), payload


def test_reject_reasons(decoded):
    for i, payload in enumerate(PAYLOADS):
        assert decoded[i]["reject_reason"] == reject_reason(payload), payload


def test_conformed_values(spark):
    rows = [(0, i, dt.datetime(2026, 3, 9), p) for i, p in enumerate(PAYLOADS)]
    messages = spark.createDataFrame(rows, "partition int, offset bigint, broker_time timestamp, value binary")
    got = {r["offset"]: r for r in records.conform_transactions(records.decode_transactions(messages)).collect()}
    expected = {}
    for i, payload in enumerate(PAYLOADS):
        if reject_reason(payload) is None:
            _, v, _ = decode(payload)
            t = parse_time(v["timestamp"])
            expected[i] = (
                v["transaction_id"],
                v["user_id"],
                cents(v["amount"]),
                t.replace(microsecond=0) if t else None,
                v["location"],
            )
    assert {k: (r["transaction_id"], r["user_id"], r["amount"], r["timestamp"], r["location"]) for k, r in got.items()} == expected


def test_rejects_and_conformed_partition_the_input(spark):
    rows = [(0, i, dt.datetime(2026, 3, 9), p) for i, p in enumerate(PAYLOADS)]
    messages = spark.createDataFrame(rows, "partition int, offset bigint, broker_time timestamp, value binary")
    decoded = records.decode_transactions(messages)
    good = {r["offset"] for r in records.conform_transactions(decoded).collect()}
    bad = {r["offset"] for r in records.split_rejects(decoded).collect()}
    assert not good & bad
    assert good | bad == set(range(len(PAYLOADS)))


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2026-03-09T00:11:22.715", "2026-03-09 00:11:22"),
        ("2026-03-09T05:08:46Z", "2026-03-09 05:08:46Z"),
        ("2026-03-09T00:11:22.715+05:30", "2026-03-09 00:11:22"),
        ("2026-03-09 00:10:24", "2026-03-09 00:10:24"),
        ("n/a", "n/a"),
        ("2026-03-09t00:10:24", "2026-03-09t00:10:24"),
        ("", ""),
    ],
)
def test_normalize_timestamp_text(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(normalize_timestamp_text(F.col("t"))).first()[0]
    assert got == expected


def test_parse_never_raises_on_garbage(spark):
    texts = ["nope", "2026-13-01 00:00:00", "2026-03-09 24:00:00", "2026-03-09T00:00:00+5:30", "9999-99-99T99:99:99"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_event_time(F.col("t"))).collect()
    assert [r[0] for r in got] == [parse_time(t) for t in texts]
