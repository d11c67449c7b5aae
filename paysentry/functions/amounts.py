"""Amount handling: the rule comparison and the stored two-decimal form."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysentry.schemas import STORED_AMOUNT_TYPE


def to_cents(amount: Column) -> Column:
    """Round a wire amount half up to cents as DECIMAL(10,2); NaN, infinities and overflow give null."""
    return amount.try_cast(STORED_AMOUNT_TYPE)


def stored_threshold(threshold: float) -> Column:
    """The amount threshold as a DECIMAL(10,2) literal, for comparisons that push down to the scan."""
    return F.lit(Decimal(str(threshold)).quantize(Decimal("0.01"))).cast(STORED_AMOUNT_TYPE)


def is_finite(amount: Column) -> Column:
    """True for a double that is neither NaN nor infinite."""
    return ~F.isnan(amount) & (F.abs(amount) != F.lit(float("inf")))
