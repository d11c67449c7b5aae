"""Mixing sources to target weights by weighted fair queueing.

Documents of each source queue up in a shuffled order. A document's virtual
finish time is the number of its source's words up to its end, divided by the
source's target. The mix is the queue in order of finish time, cut where the
total budget is reached: every source then stands at time 1, its own target. A
source whose target exceeds its size is queued again behind itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysentry.llm.tables import ROW, numbered, read_table, saved
from paysentry.operators.joins import bounded_broadcast

WORD = r"[^\x20\x09-\x0D]+"
#: Top bits of a document's shuffle hash that name its stretch of the queue.
STRETCH_BITS = 12


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, passes: int) -> DataFrame:
    """Words to take from each source (``source_key``, ``source_size``, ``target``).

    Sources in code-point order, null last, take the weights in turn and divide
    ``share`` times the words of all of them. None gets more than ``passes``
    times its size; what is over goes to the others by weight.
    """
    sources = sizes.groupBy("source_key").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights)) + 1)
    ranked = sources.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(passes)))
    # Sources fill up in this order as the level, words for each unit of weight, rises.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    everyone = Window.partitionBy()
    budget = F.sum("source_size").over(everyone) * F.lit(float(share))
    levels = ranked.withColumn("level", (budget - before) / rest)
    # Once a source is reached that the level leaves unfilled, later levels only fall.
    level = F.max(F.when(F.col("level") <= F.col("most") / F.col("weight"), F.col("level"))).over(everyone)
    target = F.least("most", F.coalesce(level * F.col("weight"), F.col("most")))
    return levels.select("source_key", "source_size", target.alias("target"))


def _queued(sizes: DataFrame) -> DataFrame:
    """Add ``queued``, the words of the source up to the document's end in shuffled order."""
    stretched = sizes.withColumn("shuffle", F.xxhash64(F.lit("mix"), F.coalesce("doc_id", ROW))).withColumn(
        "stretch", F.shiftrightunsigned("shuffle", 64 - STRETCH_BITS)
    )
    earlier = Window.partitionBy("source_key").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        stretched.groupBy("source_key", "stretch")
        .agg(F.sum("size").alias("words"))
        .select("source_key", "stretch", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
    )
    inside = Window.partitionBy("source_key", "stretch").orderBy("shuffle", "doc_id", ROW)
    within = F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    return stretched.withColumn("within", within).join(starts, ["source_key", "stretch"]).withColumn("queued", F.col("start") + F.col("within"))


def _taken(end: Column) -> Column:
    """Words of a document ending at ``end`` that come before its source's target."""
    return F.greatest(F.lit(0), F.least("size", F.round("target").cast("long") - end + F.col("size")))


def mix_sources(documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, passes: int = 2) -> DataFrame:
    """How much of every document the mix takes, in the mix's order.

    Returns ``doc_id``, ``size`` (words; a null text has none), ``source_size``,
    ``target``, ``taken`` and ``finish``, the virtual time at which the
    document's first copy ends; the mix is what ends by time 1. The document at
    which a source's target is reached is taken in part. Null is a source of its
    own. Documents without words, and all documents of a source without words,
    take nothing and finish last. Row numbers, if ``documents`` has them, are returned too.
    """
    has_rows = ROW in documents.columns
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    sizes = saved(
        documents.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.col("source").cast("string").alias("source"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            (F.col(ROW) if has_rows else F.lit(None).cast("long")).alias(ROW),
        ).withColumn("source_key", key)
    )
    queue = _queued(sizes).join(source_targets(sizes, weights, share, passes), "source_key")
    taken = sum((_taken(F.col("queued") + turn * F.col("source_size")) for turn in range(passes)), F.lit(0))
    finish = F.when((F.col("target") > 0) & (F.col("size") > 0), F.col("queued") / F.col("target"))
    return queue.select(*[ROW][:has_rows], "doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"), finish.alias("finish")).orderBy(
        F.col("finish").asc_nulls_last(), "doc_id"
    )


def mixed_rows(documents: DataFrame, **settings) -> DataFrame:
    """The documents of the mix, each as often as the mix takes it.

    A document taken in part stays if at least half of it is taken. Takes the
    settings of ``mix_sources``. Every row is a document, whatever its doc_id.
    """
    rows = numbered(documents)
    taken = mix_sources(rows, **settings).select(ROW, F.round(F.try_divide("taken", "size")).alias("times"))
    turns = taken.where("times > 0").select(ROW, F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))))
    return rows.join(bounded_broadcast(turns), ROW).select(*documents.columns)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents: 150 % of their words, sources weighing 3, 1, 2 in turn."""
    return mix_sources(read_table(spark, data_dir, "documents"))
