"""Repairing quarantined transaction messages whose numbers were sent as text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentry.functions.json_codec import OK, decode_payload
from paysentry.operators.keyed import ARRIVAL_ORDER
from paysentry.operators.records import conformed_values, decode_transactions, with_reject_reason
from paysentry.schemas import INT, LEDGER_COLUMNS, NUMBER, SPARK_TYPE, STRING

# Texts that stand for a number, by the kind that the field must have.
NUMBER_TEXT = {INT: r"^-?[0-9]+\z", NUMBER: r"^-?[0-9]+([.][0-9]+)?\z"}
REPAIRED_FIELDS = (("transaction_id", INT), ("user_id", INT), ("amount", NUMBER))


def repair_transactions(quarantined: DataFrame) -> DataFrame:
    """Quarantined messages (``raw`` text and arrival order) with their stored form or the reason that remains.

    Whole numbers, and amounts with a fraction, count as sent when they came as text.
    Nothing else is altered. ``reject_reason`` is null for messages that can now be stored.
    """
    texts = decode_payload(quarantined.select(*ARRIVAL_ORDER, F.col("raw").alias("value")), [(name, STRING) for name, _ in REPAIRED_FIELDS])
    named = texts.select(*ARRIVAL_ORDER, "value", *(F.col(name).alias(f"{name}_text") for name, _ in REPAIRED_FIELDS))
    decoded = decode_transactions(named)
    changes = {}
    for name, kind in REPAIRED_FIELDS:
        text = F.col(f"{name}_text")
        number = F.when(text.rlike(NUMBER_TEXT[kind]), text.try_cast(SPARK_TYPE[kind]))
        changes |= {name: F.coalesce(name, number), f"{name}_state": F.when(number.isNotNull(), OK).otherwise(F.col(f"{name}_state"))}
    marked = with_reject_reason(decoded.withColumns(changes))
    stored = conformed_values(marked)
    fit = F.col("reject_reason").isNull()
    return stored.select(*ARRIVAL_ORDER, "reject_reason", *(F.when(fit, F.col(name)).alias(name) for name in LEDGER_COLUMNS))
