"""Every query with a DuckDB statement returns exactly what the statement returns."""

from __future__ import annotations

import os

import pytest

from compare import diff, duckdb_rows
from paysentry.oracles import ORACLE_SQL
from paysentry.plans import  ledger, upkeep


def test_backfilled_rows_match_statement(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    got = upkeep.topic_backfill(spark, folder)
    assert got.select("partition", "offset").distinct().count() == got.count()
    expected = duckdb_rows(folder, upkeep.TOPIC_BACKFILL_SQL)
    assert not diff(got.drop("partition", "offset").collect(), expected)
