"""Connected components of a large graph of document links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentry.llm.tables import saved


def _star(links: DataFrame, larger_only: bool) -> DataFrame:
    """Hang each node's neighbours on the smallest node among them and itself.

    With ``larger_only`` the larger neighbours move, otherwise the smaller ones
    and the node itself. Both keep components whole.
    """
    seen = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger_only else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = seen.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    met = seen.join(least, "a")
    if larger_only:
        moved = met.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = met.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every linked node but the smallest ones.

    ``links`` has two long columns, ``a`` and ``b``; loops and repeats are ignored.
    Alternates large-star and small-star steps until nothing moves.
    """
    state = saved(links.where("a != b").select("a", "b").distinct())
    before = None
    while True:
        print_of = state.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x")).first()
        if print_of == before or not print_of["n"]:
            return state.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
        before = print_of
        state = saved(_star(_star(state, True), False))


def forest(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index linked to each of ``count`` items, for links held in two arrays."""
    root = np.arange(count)
    while len(a):
        low = np.minimum(root[a], root[b])
        old = root.copy()
        np.minimum.at(root, old[a], low)
        np.minimum.at(root, old[b], low)
        root = root[root]
        if (root[a] == root[b]).all() and (root[root] == root).all():
            break
    return root
