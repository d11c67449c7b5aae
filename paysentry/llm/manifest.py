"""A Merkle manifest of a dataset: every document's digest, and the proof that leads from it to one root.

A document's leaf is the digest of its fields. Leaves of a source stand in order
of doc_id, and every three neighbours become the digest of their digests, level by
level, until one is left. The sources' digests are reduced in the same way to the
root. Whoever holds the root can check a document with its few sibling digests.

The digits of a leaf's rank, to base 3, say where it hangs. Within blocks of a few
hundred leaves these digits are grouped away one after the other, each step nesting
the structs of the step before. The finished block is unnested again from the top,
which gives every leaf its siblings without a join. Blocks are then the leaves of a
much smaller tree, built the same way; only whole blocks are joined to their place in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.llm.tables import positioned, read_table, saved
from paysentry.operators.joins import bounded_broadcast

FANOUT = 3
#: Levels of the tree within a block, which has up to ``FANOUT ** LEVELS`` leaves.
LEVELS = 6
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def _field(value: Column) -> Column:
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(text: Column) -> Column:
    """Digest of a document's fields, each with its length, with ``text`` in place of its text."""
    return F.sha2(F.concat(*(_field(text if name == "text" else F.col(name)) for name in FIELDS)).cast("binary"), 256)


def _digest(parts: Column) -> Column:
    return F.sha2(F.array_join(parts, "").cast("binary"), 256)


def _rolled(nodes: DataFrame, levels: int) -> DataFrame:
    """One row per block of each tree (``tree``, ``total``, ``block``): its ``digest``, and its nodes nested in ``inner``.

    Takes ``tree``, ``total`` (nodes of the tree), ``rank``, ``digest`` and ``item``, which stays with its node.
    """
    digits = [F.floor(F.col("rank") / FANOUT**level).cast("long") % FANOUT for level in range(levels)]
    block = F.floor(F.col("rank") / FANOUT**levels).cast("long").alias("block")
    names = [f"digit{level}" for level in range(levels)]
    rows = nodes.select("tree", "total", block, *(digit.alias(name) for digit, name in zip(digits, names, strict=True)), "digest", F.col("item").alias("inner"))
    rows = rows.repartition("tree", "block")
    for level, name in enumerate(names):
        children = F.sort_array(F.collect_list(F.struct(name, "digest", "inner")))
        grouped = rows.groupBy("tree", "total", "block", *names[level + 1 :]).agg(children.alias("inner"))
        # A level with a single node is the top of its tree.
        digest = F.when(F.col("total") > FANOUT**level, _digest(F.col("inner.digest"))).otherwise(F.col("inner")[0]["digest"])
        rows = grouped.withColumn("digest", digest)
    return rows


def _unrolled(blocks: DataFrame, levels: int) -> DataFrame:
    """Every node of the blocks: ``digest``, ``item``, ``subroot``, ``root`` and ``path``, its siblings up to the root.

    A step of the path has the digests ``before`` and ``after`` the node's own, joined.
    """
    rows = blocks.select("total", "subroot", "root", "path", "inner")
    digests = F.col("inner.digest")

    def placed(child: Column, at: Column) -> Column:
        before, after = F.slice(digests, F.lit(1), at), F.slice(digests, at + 2, F.lit(FANOUT))
        step = F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))
        return F.struct(child["digest"].alias("digest"), child["inner"].alias("inner"), step.alias("step"))

    for level in reversed(range(levels)):
        rows = rows.select("total", "subroot", "root", "path", F.inline(F.transform("inner", placed)))
        path = F.when(F.col("total") > FANOUT**level, F.concat(F.array("step"), "path")).otherwise(F.col("path"))
        rows = rows.select("total", "subroot", "root", path.alias("path"), "digest", "inner")
    return rows.withColumnRenamed("inner", "item").drop("total")


def _proofs(nodes: DataFrame, levels: int, top: bool = False) -> DataFrame:
    """Paths of all nodes to the root of all trees, or of the only tree if ``top``."""
    blocks = saved(_rolled(nodes, levels))
    if not blocks.where("block > 0").isEmpty():
        total = F.ceil(F.col("total") / FANOUT**levels).alias("total")
        upper = _proofs(blocks.select("tree", total, F.col("block").alias("rank"), "digest", F.struct("tree", "block").alias("item")), levels, top)
    elif top:
        return _unrolled(blocks.withColumns({"subroot": F.col("digest"), "root": F.col("digest"), "path": F.array().cast("array<struct<before: string, after: string>>")}), levels)
    else:
        trees = positioned(blocks.select("tree", "block", "digest"), "tree")
        node = trees.select(F.lit("").alias("tree"), F.lit(trees.count()).cast("long").alias("total"), F.col("position").alias("rank"), "digest", F.struct("tree", "block", "digest").alias("item"))
        upper = _proofs(node, levels, True).withColumn("subroot", F.col("digest"))
    places = upper.select("item.tree", "item.block", "subroot", "root", "path")
    return _unrolled(blocks.join(bounded_broadcast(places), ["tree", "block"]), levels)


def build_manifest(documents: DataFrame, altered: Column | None = None, levels: int = LEVELS) -> DataFrame:
    """``doc_id``, ``leaf``, ``subroot`` (its source's), ``root`` and ``path`` for every document.

    Needs the columns in ``FIELDS``. ``altered``, an expression for another text, adds
    ``altered_leaf``, the leaf that the document would have with it. Sources stand in
    code-point order, null first; null is a source of its own, and null fields differ
    from empty ones. Documents without a doc_id come first in their source, and rows
    with equal doc_ids stand in order of their digests; repeated rows are leaves of their own.
    """
    text = F.col("text")
    other = F.lit(None).cast("string") if altered is None else F.when(~altered.eqNullSafe(text), leaf_digest(altered))
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree")
    leaves = documents.select(F.col("doc_id").cast("long").alias("doc_id"), tree, leaf_digest(text).alias("digest"), other.alias("altered"))
    placed = positioned(leaves, "tree", "doc_id", "digest")
    trees = placed.groupBy("tree").agg(F.min("position").alias("first"), F.count("*").alias("total"))
    item = F.struct("doc_id", "altered").alias("item")
    nodes = placed.join(bounded_broadcast(trees), "tree").select("tree", "total", (F.col("position") - F.col("first")).alias("rank"), "digest", item)
    found = _proofs(nodes, levels)
    columns = ["item.doc_id", F.col("digest").alias("leaf"), "subroot", "root", "path"]
    return found.select(*columns, *([] if altered is None else [F.coalesce("item.altered", "digest").alias("altered_leaf")]))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]).cast("binary"), 256))


def tamper_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, and whether it notices that half of them lost their line breaks."""
    doc_id, text = F.col("doc_id").cast("long").cast("string"), F.col("text")
    tampered = F.when(F.crc32(doc_id.cast("binary")) % 2 == 0, F.replace(text, F.lit("\n"), F.lit(""))).otherwise(text)
    rows = build_manifest(read_table(spark, data_dir, "documents"), tampered).withColumn("folded_root", folded(F.col("altered_leaf"), F.col("path")))
    siblings = F.transform("path", lambda step: F.concat(step["before"], step["after"]))
    return rows.select("doc_id", "leaf", "subroot", "root", _digest(siblings).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
