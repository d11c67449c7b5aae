"""Keyed tables: last wins, first wins, and replays change nothing."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from paysentry.sources.topics import publish

T0 = dt.datetime(2025, 4, 20, 10, 0, 0)


def _batch(spark, rows, start):
    # Made-up (transaction_id, amount) arrivals, each a second after the previous one.
    data = [
        (T0 + dt.timedelta(seconds=start + i), 0, start + i, tid, None, float(amount), None, None)
        for i, (tid, amount) in enumerate(rows)
    ]
    schema = "broker_time timestamp, partition int, offset bigint, transaction_id bigint, user_id bigint, amount double, timestamp timestamp, location string"
    return spark.createDataFrame(data, schema)


def _content(table, spark):
    return sorted((r.transaction_id, r.amount) for r in table.current(spark).collect())


def _payloads(spark, folder, rows, start):
    # Made-up transaction payloads, each a second after the previous one.
    data = [(0, start + i, T0 + dt.timedelta(seconds=start + i), None if text is None else bytearray(text.encode())) for i, text in enumerate(rows)]
    spark.createDataFrame(data, "partition int, offset bigint, broker_time timestamp, value binary").coalesce(1).write.mode("append").parquet(folder)


def _payment(tid, amount):
    return f'{{"transaction_id": {tid}, "user_id": 1, "amount": {amount}, "timestamp": "2025-04-20 10:00:00", "location": "NY"}}'


def test_messages_published_twice_have_their_own_positions(spark, scratch_dir):
    topic = f"{scratch_dir}/topic"
    for start in (0, 50, 100):
        publish(spark.range(start, start + 50, 1, 3).select(F.col("id").cast("string").alias("key"), F.lit("{}").alias("value")), topic)
    _payloads(spark, topic, ["{}"], 1000)
    publish(spark.range(150, 153).select(F.col("id").cast("string").alias("key"), F.lit("{}").alias("value")), topic)
    rows = spark.read.parquet(topic).collect()
    assert len({(row.partition, row.offset) for row in rows}) == len(rows) == 154
    assert sorted(row.offset for row in rows if row.offset > 1000) == [1001, 1002, 1003]


def _arrivals(spark, rows, start=0):
    # Made-up (transaction_id, amount) payments, each a minute after the one before.
    data = [(0, start + i, T0 + dt.timedelta(minutes=start + i), json.dumps({"transaction_id": tid, "user_id": 7, "amount": amount})) for i, (tid, amount) in enumerate(rows)]
    return spark.createDataFrame(data, "partition int, offset bigint, broker_time timestamp, value string").withColumn("value", F.col("value").cast("binary"))
