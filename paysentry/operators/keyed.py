"""Keyed selection: the first or the last row per key in arrival order.

Both are a grouped ``min``/``max`` over a struct whose leading fields are the
ordering columns. Spark runs that as a hash aggregate with partial
aggregation, so even a key holding a third of all rows is reduced on the map
side before the shuffle; no task ever holds a whole group, and no window sort
is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Arrival order of topic messages.
ARRIVAL_ORDER = ("broker_time", "partition", "offset")


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str], agg) -> DataFrame:
    order_fields = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    value_fields = [F.col(c).alias(f"_v{i}") for i, c in enumerate(values)]
    picked = df.groupBy(*[F.col(k) for k in keys]).agg(agg(F.struct(*order_fields, *value_fields)).alias("_pick"))
    return picked.select(*keys, *[F.col(f"_pick._v{i}").alias(c) for i, c in enumerate(values)])


def first_per_key(
    df: DataFrame, keys: Sequence[str], values: Sequence[str], order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """One row per key: the values of its earliest row by ``order`` (ties broken by the later order columns)."""
    return _pick(df, keys, order, values, F.min)


def last_per_key(
    df: DataFrame, keys: Sequence[str], values: Sequence[str], order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """One row per key: the values of its latest row by ``order``."""
    return _pick(df, keys, order, values, F.max)
