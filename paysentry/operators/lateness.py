"""What a watermark's delay costs: late messages, and alerts that are missed or counted too low."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysentry.config import DEFAULT_RULES, Rules, interval_seconds
from paysentry.functions.timefmt import bucket_end
from paysentry.operators.joins import bounded_broadcast
from paysentry.operators.keyed import ARRIVAL_ORDER


def watermark_costs(timed: DataFrame, delays: Sequence[int], rules: Rules = DEFAULT_RULES) -> DataFrame:
    """For each delay in minutes: late messages, alerts, and alerts missed or undercounted because of them.

    A message is late if its window ends at or before the greatest event time that arrived
    before it, less the delay. That maximum runs within a minute of arrival, in one task
    for each minute, and over the maxima of all minutes before, one row each. Only these
    rows may be broadcast, never the messages.
    """
    arrivals = timed.select(*ARRIVAL_ORDER, "user_id", "event_time", F.date_trunc("minute", "broker_time").alias("minute"))
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    minutes = arrivals.groupBy("minute").agg(F.max("event_time").alias("latest"))
    before = bounded_broadcast(minutes.select("minute", F.max("latest").over(earlier(Window.orderBy("minute"))).alias("before")))
    within = F.max("event_time").over(earlier(Window.partitionBy("minute").orderBy(*ARRIVAL_ORDER)))
    end = bucket_end(F.col("event_time"), interval_seconds(rules.stream_window))
    seen = arrivals.withColumns({"seen": within, "window_end": end}).join(before, "minute").withColumn("seen", F.greatest("seen", "before"))
    behind = F.unix_micros("seen") - F.unix_micros("window_end")
    late = {delay: F.count_if(behind >= delay * 60_000_000).alias(f"late_{delay}") for delay in delays}
    windows = seen.groupBy("user_id", "window_end").agg(F.count("*").alias("messages"), *late.values())
    each = F.explode(F.array(*(F.struct(F.lit(delay).alias("delay_minutes"), F.col(f"late_{delay}").alias("late")) for delay in delays)))
    rows = windows.select("messages", each.alias("one")).select("messages", "one.*")
    over, alerted = F.col("messages") > rules.max_count, F.col("messages") - F.col("late") > rules.max_count
    costs = rows.groupBy("delay_minutes").agg(
        F.sum("late").alias("late_messages"), F.count_if(alerted).alias("alerts"), F.count_if(over & ~alerted).alias("missed_alerts"), F.count_if(alerted & (F.col("late") > 0)).alias("undercounted_alerts")
    )
    every = timed.sparkSession.createDataFrame([(delay,) for delay in delays], "delay_minutes int")
    return every.join(costs, "delay_minutes", "left").fillna(0)
