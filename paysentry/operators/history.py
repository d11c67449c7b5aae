"""Versions of ledger rows, and what a change of the ledger does to its alerts."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysentry.config import DEFAULT_RULES, Rules
from paysentry.operators.joins import bounded_broadcast
from paysentry.operators.keyed import ARRIVAL_ORDER
from paysentry.operators.rules import batch_amount_alerts, over_limit, window_counts
from paysentry.schemas import LEDGER_COLUMNS

LEDGER_VALUES = LEDGER_COLUMNS[1:]


def _same(left: str, right: str, names: list[str]) -> Column:
    return reduce(and_, (F.col(f"{left}{name}").eqNullSafe(F.col(f"{right}{name}")) for name in names))


def ledger_versions(ledger: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of each transaction with the time it held.

    A ledger row is its id's first version, without a start. An update, in arrival
    order, starts a version if a value differs from the version before, so messages
    sent again at once start none. Only ids with updates are put in order; all other
    ledger rows are single versions and never shuffled while the changed ids are few.
    """
    changed = bounded_broadcast(updates.select("transaction_id").distinct())
    single = ledger.join(changed, "transaction_id", "left_anti").select(
        *LEDGER_COLUMNS[:1], F.lit(1).cast("bigint").alias("version"), *LEDGER_VALUES, *(F.lit(None).cast("timestamp").alias(name) for name in ("valid_from", "valid_to"))
    )
    stored = ledger.join(changed, "transaction_id", "left_semi").select(*(F.lit(None).cast(kind).alias(name) for name, kind in zip(ARRIVAL_ORDER, ("timestamp", "int", "bigint"), strict=True)), *LEDGER_COLUMNS)
    # Nulls sort first, so the stored row comes before every message.
    arrivals = Window.partitionBy("transaction_id").orderBy(*ARRIVAL_ORDER)
    before = {f"before_{name}": F.lag(name).over(arrivals) for name in LEDGER_VALUES}
    rows = stored.unionByName(updates.select(*ARRIVAL_ORDER, *LEDGER_COLUMNS)).withColumns({**before, "place": F.row_number().over(arrivals)})
    starts = rows.where((F.col("place") == 1) | ~_same("", "before_", LEDGER_VALUES))
    versions = starts.select(
        "transaction_id", F.row_number().over(arrivals).cast("bigint").alias("version"), *LEDGER_VALUES,
        F.col("broker_time").alias("valid_from"), F.lead("broker_time").over(arrivals).alias("valid_to"),
    )
    return single.unionByName(versions)


def alert_changes(before: DataFrame, after: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Batch alerts that appear, vanish or change from one state of the ledger to the next.

    Only rows that differ are looked at, and the windows that these touch: a window's
    new count is its old one, plus rows that moved in, less rows that moved out.
    """
    old, new = (rows.select("transaction_id", F.struct(*LEDGER_VALUES).alias(name)) for rows, name in ((before, "old"), (after, "new")))
    moved = old.join(new, "transaction_id", "full").where(~F.col("old").eqNullSafe(F.col("new"))).checkpoint()

    def side(name: str) -> DataFrame:
        return moved.where(F.col(name).isNotNull()).select("transaction_id", f"{name}.*")

    gone, come = side("old"), side("new")
    amounts = [batch_amount_alerts(rows, rules).select("transaction_id", F.struct("user_id", F.col("amount").alias("value")).alias(name)) for rows, name in ((gone, "old"), (come, "new"))]
    amount = amounts[0].join(amounts[1], "transaction_id", "full").withColumns({"window_start": F.lit(None).cast("timestamp"), "rule": F.lit("amount")})

    shifts = window_counts(gone, rules.batch_window).withColumn("shift", -F.col("txn_count")).unionByName(window_counts(come, rules.batch_window).withColumn("shift", F.col("txn_count")))
    keys = ["user_id", "window_start"]
    shifts = bounded_broadcast(shifts.groupBy(*keys).agg(F.sum("shift").alias("shift")).where("shift != 0"))
    counts = window_counts(before, rules.batch_window).select(*(F.col(name).alias(f"old_{name}") for name in keys), F.col("txn_count").alias("old_count"))
    touched = counts.join(shifts, _same("", "old_", keys), "right").withColumn("old_count", F.coalesce("old_count", F.lit(0)))

    def alerted(count: Column) -> Column:
        return F.when(count > F.lit(rules.max_count), F.struct("user_id", count.alias("value")))

    velocity = touched.select(
        F.lit(None).cast("bigint").alias("transaction_id"), alerted(F.col("old_count")).alias("old"), alerted(F.col("old_count") + F.col("shift")).alias("new"), "window_start", F.lit("velocity").alias("rule")
    )
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "withdrawn").otherwise("changed").alias("change")
    value = lambda name: F.col(f"{name}.value").cast("decimal(20,2)").alias(f"{name}_value")
    columns = ["rule", "transaction_id", F.when(F.col("new").isNotNull(), F.col("new.user_id")).otherwise(F.col("old.user_id")).alias("user_id"), "window_start", change, value("old"), value("new")]
    return reduce(DataFrame.unionByName, (rows.where(~F.col("old").eqNullSafe(F.col("new"))).select(*columns) for rows in (amount, velocity)))
