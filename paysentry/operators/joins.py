"""Joining a large table with a derived key table of unknown size.

Alert key sets (alerted ids, over-limit user windows, alerted users) are
usually small, but they grow with the data, so they are never broadcast on
trust. :func:`flag_join` first checkpoints the key table (written once to the
shared checkpoint folder, so a lost executor cannot take it away), counts it,
and broadcasts it only under a row bound; above the bound the join is asked to be a
shuffled sort-merge join, which adaptive execution can still split for skew. Left to
itself, Spark may broadcast such a table: it takes decoded payloads for much
smaller than they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest key table, in rows, that is broadcast to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(keys: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """The key table, marked for broadcast when it has at most ``max_rows`` rows, and for a shuffled join otherwise."""
    kept = keys.checkpoint(eager=True)
    rows = kept.count()
    return F.broadcast(kept) if rows <= max_rows else kept.hint("merge")


def flag_join(
    big: DataFrame,
    keys: DataFrame,
    on: Sequence[str],
    flags: Sequence[str],
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join 0/1 flag columns of a distinct key table; unmatched rows and null keys get 0."""
    small = bounded_broadcast(keys.select(*on, *flags), max_rows)
    joined = big.join(small, list(on), "left")
    return joined.withColumns({f: F.coalesce(F.col(f), F.lit(0)).cast("int") for f in flags})
