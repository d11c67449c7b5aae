"""Generated payloads: decoding agrees with plain Python, and the amount classes partition the messages."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from bruteforce import decode, reject_reason, same
from paysentry.operators import audit, records

FIELDS = ["transaction_id", "user_id", "amount", "timestamp", "location"]

values = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(2**70), max_value=2**70),
    st.floats(allow_nan=True, allow_infinity=False, width=64),
    st.text(max_size=14),
    st.sampled_from(["2026-03-09 00:10:24", "2026-03-09T00:11:22.715Z", "2026-03-09T07:56:40+05:30", "n/a", "90000.004"]),
    st.lists(st.integers(), max_size=2),
)

payload = st.one_of(
    st.dictionaries(st.sampled_from(FIELDS + ["note", "channel"]), values, max_size=7).map(
        lambda d: json.dumps(d, allow_nan=True).encode()
    ),
    st.sampled_from([b"", b"null", b"[1, 2]", b'{"transaction_id": 1', b"not json", None]),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(payload, min_size=1, max_size=60))
def test_generated_payloads(spark, payloads):
    rows = [(0, i, dt.datetime(2026, 3, 9), p) for i, p in enumerate(payloads)]
    messages = spark.createDataFrame(rows, "partition int, offset bigint, broker_time timestamp, value binary")
    decoded = records.decode_transactions(messages).withColumn("reject_reason", records.reject_reason())
    got = {r["offset"]: r for r in decoded.collect()}
    for i, p in enumerate(payloads):
        _, vals, _ = decode(p)
        for key in FIELDS:
            assert same(got[i][key], vals[key]), (p, key)
        assert got[i]["reject_reason"] == reject_reason(p), p
    counts = audit.amount_class_counts(records.decode_transactions(messages)).first()
    assert counts.alerts + counts.valid + counts.null_amount == counts.total == len(payloads)
