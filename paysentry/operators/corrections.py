"""Bringing first-arrival stores into line with the ledger."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentry.config import AMOUNT_REASON, DEFAULT_RULES, Rules
from paysentry.functions.amounts import stored_threshold
from paysentry.schemas import LEDGER_COLUMNS

LEDGER_VALUES = LEDGER_COLUMNS[1:]
VALID_STORE, ALERT_STORE = "transactions", "frauds"


def store_corrections(ledger: DataFrame, valid: DataFrame, alerts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """What to put right in the stores of valid transactions and amount alerts, as the ledger has it.

    One row per ``store`` and ``transaction_id`` with the ``action`` (``add``,
    ``remove`` or ``replace``), both amounts and ``row``, the ledger's values. Ids
    that the ledger lacks stay untouched, and an id without an amount belongs in
    neither store. All three tables are joined on the id, so each is shuffled once.
    """
    limit = stored_threshold(rules.amount_threshold)
    joined = ledger.select("transaction_id", F.struct(*LEDGER_VALUES).alias("row"))
    for store, rows in ((VALID_STORE, valid), (ALERT_STORE, alerts)):
        joined = joined.join(rows.select("transaction_id", F.struct(*LEDGER_VALUES).alias(store)), "transaction_id", "left")

    def correction(store: str, belongs: F.Column) -> F.Column:
        belongs, stored = F.coalesce(belongs, F.lit(False)), F.col(store).isNotNull()
        differs = reduce(or_, (~F.col(f"{store}.{name}").eqNullSafe(F.col(f"row.{name}")) for name in LEDGER_VALUES))
        action = F.when(belongs & ~stored, "add").when(~belongs & stored, "remove").when(belongs & stored & differs, "replace")
        new_amount = F.when(belongs, F.col("row.amount"))
        return F.struct(F.lit(store).alias("store"), action.alias("action"), F.col(f"{store}.amount").alias("old_amount"), new_amount.alias("new_amount"))

    both = F.array(correction(VALID_STORE, F.col("row.amount") <= limit), correction(ALERT_STORE, F.col("row.amount") > limit))
    found = joined.select("transaction_id", "row", F.explode(F.filter(both, lambda one: one["action"].isNotNull())).alias("found"))
    return found.select("found.store", "transaction_id", "found.action", "found.old_amount", "found.new_amount", "row")


def overruling_rows(corrections: DataFrame, store: str) -> DataFrame:
    """One store's corrections as rows that its table can take (see ``KeyedTable.overrule``)."""
    rows = corrections.where(F.col("store") == store)
    return rows.select("transaction_id", "row.*", F.lit(AMOUNT_REASON).alias("reason"), (F.col("action") == "remove").alias("removed"))
