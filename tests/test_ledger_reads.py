"""Id-range parallel reads and exact chronological numbering."""

from __future__ import annotations

import os

import pytest

from paysentry.operators.evaluation import chronological
from paysentry.sources.ledger import id_range_bounds, read_ledger, scan_ledger_ranges


@pytest.fixture(scope="module")
def ledger_path(data_root):
    return os.path.join(data_root, "sf0.001", "txn_ledger.parquet")


@pytest.mark.parametrize("ranges, lower, upper", [(1, None, None), (3, None, None), (16, None, None), (4, 0, 10), (5, 50000000500, 50000000600)])
def test_range_scan_equals_table(spark, ledger_path, ranges, lower, upper):
    table = sorted(tuple(r) for r in read_ledger(spark, ledger_path).collect())
    scanned = scan_ledger_ranges(spark, ledger_path, ranges, lower, upper)
    assert sorted(tuple(r) for r in scanned.collect()) == table


def test_bounds_are_increasing():
    points = id_range_bounds(10, 12, 8)
    assert points == sorted(set(points))
    assert all(10 < p <= 12 for p in points)


def test_positions_are_one_to_n_in_time_order(spark, ledger_path):
    ledger = read_ledger(spark, ledger_path).repartition(7)
    rows = chronological(ledger).collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.timestamp is None, r.timestamp, r.transaction_id) for r in rows]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1] or 0, k[2]))
