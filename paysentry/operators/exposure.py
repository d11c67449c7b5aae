"""What alerts point to: payments made before an alert arrives, flagged users, and amounts unusual for their user."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysentry.config import DEFAULT_RULES, Rules, interval_seconds
from paysentry.functions.amounts import stored_threshold
from paysentry.functions.timefmt import bucket_end, seconds_between
from paysentry.operators.evaluation import stream_amount_ids, stream_velocity_window_ends
from paysentry.operators.joins import bounded_broadcast, flag_join

MONEY = "decimal(20,2)"


def alert_exposure(ledger: DataFrame, alerts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """For each velocity alert, the user's payments between breaking the limit and the alert's arrival.

    ``alerts`` has ``user_id``, ``window_end`` and ``alert_time``. Payments are first added
    up by user and time, so that even the busiest user has one row a second, and meet the
    alerts by user and window-long stretch of time. No task sees all of a user's payments.
    """
    width = interval_seconds(rules.stream_window)
    start = F.col("window_end") - F.make_dt_interval(secs=F.lit(width))
    stretch = lambda time: F.floor(F.unix_micros(time) / (width * 1_000_000))
    last = F.greatest("window_end", "alert_time")
    wanted = alerts.where("user_id is not null and window_end is not null").select(
        "*", start.alias("window_start"), F.explode(F.sequence(stretch(start), stretch(last))).alias("stretch")
    )
    sums = ledger.where("user_id is not null and timestamp is not null").groupBy("user_id", "timestamp").agg(
        F.count("*").alias("txns"), F.sum(F.coalesce("amount", F.lit(0))).cast(MONEY).alias("money")
    )
    met = sums.withColumn("stretch", stretch(F.col("timestamp"))).join(bounded_broadcast(wanted), ["user_id", "stretch"])
    key = ["user_id", "window_end", "alert_time"]
    inside = (F.col("timestamp") >= F.col("window_start")) & (F.col("timestamp") < F.col("window_end"))
    met = met.where((F.col("timestamp") >= F.col("window_start")) & (F.col("timestamp") <= last)).withColumn("inside", inside)
    so_far = F.sum(F.when(F.col("inside"), F.col("txns")).otherwise(0)).over(Window.partitionBy(*key).orderBy("timestamp"))
    breach = F.min(F.when(F.col("inside") & (F.col("so_far") > rules.max_count), F.col("timestamp"))).over(Window.partitionBy(*key))
    timed = met.withColumn("so_far", so_far).withColumn("breach_time", breach).where("breach_time is not null")
    later = (F.col("timestamp") > F.col("breach_time")) & (F.col("timestamp") <= F.col("alert_time"))
    return timed.groupBy("user_id", "window_end", "breach_time", "alert_time").agg(
        F.sum(F.when(later, F.col("txns")).otherwise(0)).alias("later_txns"),
        F.sum(F.when(later, F.col("money")).otherwise(0)).cast(MONEY).alias("later_amount"),
    ).select("user_id", "window_end", "breach_time", "alert_time", seconds_between(F.col("alert_time"), F.col("breach_time")).alias("delay_seconds"), "later_txns", "later_amount")


def flagged_users(ledger: DataFrame, amount_alerts: DataFrame, velocity_alerts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every user with a stored alert: alerts of each kind, and the payments and money that they point to.

    An amount alert belongs to the user of its transaction in the ledger, or to its own
    user where the ledger names none. A payment that several alerts point to counts once.
    """
    ids = bounded_broadcast(amount_alerts.select("transaction_id", F.col("user_id").alias("alert_user")))
    owners = ledger.select("transaction_id", F.col("user_id").alias("ledger_user")).join(ids.select("transaction_id"), "transaction_id", "left_semi")
    by_amount = ids.join(owners, "transaction_id", "left").select(F.coalesce("ledger_user", "alert_user").alias("user_id"), F.lit(1).alias("amount"), F.lit(0).alias("velocity"))
    by_velocity = velocity_alerts.select("user_id", F.lit(0).alias("amount"), F.lit(1).alias("velocity"))
    alerts = by_amount.unionByName(by_velocity).where("user_id is not null").groupBy("user_id").agg(F.sum("amount").alias("amount_alerts"), F.sum("velocity").alias("velocity_alerts"))

    rows = ledger.where("user_id is not null").withColumn("stream_window_end", bucket_end(F.col("timestamp"), interval_seconds(rules.stream_window)))
    rows = flag_join(rows, stream_amount_ids(amount_alerts).withColumn("by_amount", F.lit(1)), ["transaction_id"], ["by_amount"])
    rows = flag_join(rows, stream_velocity_window_ends(velocity_alerts).withColumn("by_velocity", F.lit(1)), ["user_id", "stream_window_end"], ["by_velocity"])
    flagged = F.col("by_amount") + F.col("by_velocity") > 0
    totals = rows.groupBy("user_id").agg(
        F.count_if(flagged).alias("flagged_txns"), F.sum(F.when(flagged, F.col("amount"))).cast(MONEY).alias("flagged_amount"), F.count("*").alias("total_txns")
    )
    none = F.lit(0)
    return alerts.join(totals, "user_id", "left").select(
        "user_id", "amount_alerts", "velocity_alerts", F.coalesce("flagged_txns", none).alias("flagged_txns"),
        F.coalesce("flagged_amount", none.cast(MONEY)).cast(MONEY).alias("flagged_amount"), F.coalesce("total_txns", none).alias("total_txns"),
    )


def unusual_amounts(ledger: DataFrame, rules: Rules = DEFAULT_RULES, least_history: int = 10, factor: int = 10) -> DataFrame:
    """Payments more than ``factor`` times the mean of the user's earlier ones, of which there are ``least_history``.

    History is a running count and sum. It is added up by user and second, then by user
    and day, so that a busy user's days are worked on by different tasks.
    """
    paid = ledger.where("user_id is not null and timestamp is not null and amount > 0").withColumn("day", F.to_date("timestamp"))
    sums = lambda rows, *keys: rows.groupBy(*keys).agg(F.sum("txns").alias("txns"), F.sum("money").alias("money"))
    seconds = paid.groupBy("user_id", "day", "timestamp").agg(F.count("*").alias("txns"), F.sum(F.col("amount").cast("decimal(28,2)")).alias("money"))

    def before(window: Window, name: str):
        return F.coalesce(F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    days, day = sums(seconds, "user_id", "day"), Window.partitionBy("user_id").orderBy("day")
    earlier = days.select("user_id", "day", *(before(day, name).alias(f"earlier_{name}") for name in ("txns", "money")))
    within = Window.partitionBy("user_id", "day").orderBy("timestamp")
    history = seconds.select("user_id", "day", "timestamp", *(before(within, name).alias(name) for name in ("txns", "money"))).join(earlier, ["user_id", "day"])
    history = history.select("user_id", "timestamp", (F.col("txns") + F.col("earlier_txns")).alias("history_txns"), (F.col("money") + F.col("earlier_money")).cast("decimal(38,2)").alias("history_money"))
    known = paid.join(history.where(F.col("history_txns") >= least_history), ["user_id", "timestamp"])
    unusual = F.col("amount").cast("decimal(10,2)") * F.col("history_txns").cast("decimal(18,0)") > F.col("history_money") * F.lit(factor)
    return known.where(unusual).select(
        "transaction_id", "user_id", "timestamp", "amount", "history_txns", (F.col("history_money").cast("double") / F.col("history_txns")).alias("usual_amount"),
        (F.col("amount") > stored_threshold(rules.amount_threshold)).alias("over_threshold"),
    )
