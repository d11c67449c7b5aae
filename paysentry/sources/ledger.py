"""The keyed transaction ledger: plain reads, id-range parallel reads and JDBC reads."""

from __future__ import annotations

from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.schemas import LEDGER_COLUMNS


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger table (parquet) with its five columns."""
    return spark.read.parquet(path).select(*LEDGER_COLUMNS)


def id_range_bounds(lower: int, upper: int, num_ranges: int) -> list[int]:
    """Inner split points that cut ``[lower, upper]`` into ``num_ranges`` ranges of near-equal width."""
    num_ranges = max(1, num_ranges)
    width = upper - lower + 1
    points = []
    for i in range(1, num_ranges):
        point = lower + (width * i) // num_ranges
        if point > lower and (not points or point > points[-1]):
            points.append(point)
    return points


def scan_ledger_ranges(
    spark: SparkSession, path: str, num_ranges: int = 8, lower: int | None = None, upper: int | None = None
) -> DataFrame:
    """Read the whole ledger as parallel scans over ranges of ``transaction_id``.

    Each range is its own scan with a pushed-down id filter, so row groups
    outside it are skipped by their statistics. The first range is open below
    and takes null ids too, and the last is open above, so no row is lost or
    repeated whatever bounds are given. Without bounds, the id
    minimum and maximum are read first (one pruned column).
    """
    table = read_ledger(spark, path)
    if lower is None or upper is None:
        row = table.agg(F.min("transaction_id").alias("lo"), F.max("transaction_id").alias("hi")).first()
        if row is None or row["lo"] is None:
            return table
        lower = row["lo"] if lower is None else lower
        upper = row["hi"] if upper is None else upper
    points = id_range_bounds(int(lower), int(upper), num_ranges)
    tid = F.col("transaction_id")
    if not points:
        return table
    inner = [(tid >= lo) & (tid < hi) for lo, hi in pairwise(points)]
    conditions = [tid.isNull() | (tid < points[0]), *inner, tid >= points[-1]]
    scans = [table.where(condition) for condition in conditions]
    return reduce(DataFrame.unionByName, scans)


def read_ledger_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict,
    lower: int,
    upper: int,
    num_partitions: int,
) -> DataFrame:
    """Read a ledger table from a database in parallel ranges of ``transaction_id``.

    Spark's JDBC source issues one query per range; the first range also takes
    null ids, and the outer ranges are open, so bounds only shape the split.
    Credentials come in ``properties`` and are never part of the code.
    """
    return spark.read.jdbc(
        url=url,
        table=table,
        column="transaction_id",
        lowerBound=lower,
        upperBound=upper,
        numPartitions=num_partitions,
        properties=properties,
    ).select(*LEDGER_COLUMNS)
