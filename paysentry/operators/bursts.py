"""Bursts of payments wherever they lie, not only within fixed windows.

A cluster is more than the allowed number of one user's payments whose times lie less
than a window's length apart; clusters that share a payment make one burst. Whether two
payments in a row belong together depends only on those within a window's length of
them. A user's payments are therefore cut into slices of time, each with a margin of its
neighbours' rows, so a busy user is spread over many tasks. Only the pieces of bursts
that reach across a border are put together afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysentry.config import DEFAULT_RULES, Rules, interval_seconds


def velocity_bursts(ledger: DataFrame, rules: Rules = DEFAULT_RULES, slice_width: str = "1 hour") -> DataFrame:
    """Each burst's user, first and last time, payments, largest cluster, and whether the batch rule sees any of it.

    ``slice_width`` is a multiple of the batch window. Rows without user or time take no part.
    """
    width, length, limit = (interval_seconds(rules.batch_window) * 1_000_000, interval_seconds(slice_width) * 1_000_000, rules.max_count)
    timed = ledger.where("user_id is not null and timestamp is not null").select("user_id", "transaction_id", F.unix_micros("timestamp").alias("at"))
    at = F.col("at")
    slices = F.array_distinct(F.array(*(F.floor((at + shift) / length) for shift in (0, -width, width))))
    rows = timed.select("*", F.explode(slices).alias("slice"), F.floor(at / length).alias("home"))
    part = Window.partitionBy("user_id", "slice")
    order = part.orderBy("at", "transaction_id")
    dense = F.coalesce(F.lead("at", limit).over(order) - at < width, F.lit(False))
    rows = rows.select(
        "*",
        dense.alias("dense"),
        F.count("*").over(part.orderBy("at").rangeBetween(0, width - 1)).alias("cluster"),
        F.count("*").over(Window.partitionBy("user_id", "slice", F.floor(at / width))).alias("in_window"),
    )
    some = lambda first, last: F.coalesce(F.max("dense").over(order.rowsBetween(first, last)), F.lit(False))
    rows = rows.select("*", some(-limit, 0).alias("inside"), some(-limit, -1).alias("goes_on"), some(1 - limit, 0).alias("next_goes_on"))
    own = rows.where(F.col("inside") & (F.col("slice") == F.col("home"))).withColumn("piece", F.sum((~F.col("goes_on")).cast("int")).over(order))
    pieces = own.groupBy("user_id", "slice", "piece").agg(
        F.min("at").alias("start"),
        F.max("at").alias("end"),
        F.count("*").alias("txn_count"),
        F.max("cluster").alias("peak_count"),
        F.max(F.col("in_window") > limit).alias("caught"),
        F.min_by("goes_on", F.struct("at", "transaction_id")).alias("goes_on"),
        F.max_by("next_goes_on", F.struct("at", "transaction_id")).alias("next_goes_on"),
    ).checkpoint()
    cut = F.col("goes_on") | F.col("next_goes_on")
    chain = F.sum((~F.col("goes_on")).cast("int")).over(Window.partitionBy("user_id").orderBy("slice", "piece"))
    joined = pieces.where(cut).withColumn("chain", chain).groupBy("user_id", "chain").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("txn_count").alias("txn_count"), F.max("peak_count").alias("peak_count"), F.max("caught").alias("caught")
    )
    return pieces.where(~cut).drop("slice", "piece", "goes_on", "next_goes_on").unionByName(joined.drop("chain")).select(
        "user_id", F.timestamp_micros("start").alias("burst_start"), F.timestamp_micros("end").alias("burst_end"), "txn_count", "peak_count", "caught"
    )
