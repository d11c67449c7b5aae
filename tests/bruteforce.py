"""Plain-Python restatements of the decoding and storage rules, used as expected results in tests."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal

TIME_RE = re.compile(r"(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?")
KINDS = {"transaction_id": "int", "user_id": "int", "amount": "num", "timestamp": "str", "location": "str"}


def parse_time(text):
    if text is None or not text.isascii():
        return None
    m = TIME_RE.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        micros = int((frac[1:] + "000000")[:6]) if frac else 0
        t = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), micros)
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        t -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return t


def decode(value: bytes | None, kinds=KINDS):
    """(is_object, values, states) of a payload under the typing rules."""
    values = {k: None for k in kinds}
    states = {k: "not_object" for k in kinds}
    if value is None:
        return False, values, states
    try:
        obj = json.loads(value.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return False, values, states
    if not isinstance(obj, dict):
        return False, values, states
    for key, kind in kinds.items():
        if key not in obj:
            states[key] = "missing"
            continue
        x = obj[key]
        if x is None:
            states[key] = "json_null"
            continue
        fits = (
            (kind == "int" and type(x) is int and -(2**63) <= x < 2**63)
            or (kind == "num" and type(x) in (int, float))
            or (kind == "str" and type(x) is str)
        )
        states[key] = "ok" if fits else "wrong_type"
        if fits:
            values[key] = float(x) if kind == "num" else x
    return True, values, states


def cents(amount):
    if amount is None or math.isnan(amount) or math.isinf(amount):
        return None
    exact = Decimal(repr(amount))
    if abs(exact) >= Decimal(100_000_000):
        return None
    c = exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return c if abs(c) < Decimal(100_000_000) else None


def reject_reason(value: bytes | None):
    is_object, v, st = decode(value)
    if not is_object:
        return "not_object"
    if "wrong_type" in st.values():
        return "bad_type"
    if v["transaction_id"] is None:
        return "null_id"
    if v["amount"] is not None and cents(v["amount"]) is None:
        return "bad_amount"
    if v["timestamp"] is not None and parse_time(v["timestamp"]) is None:
        return "bad_timestamp"
    if v["location"] is not None and len(v["location"]) > 10:
        return "long_location"
    return None


def same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b
