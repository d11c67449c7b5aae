"""Jaccard join of documents on word shingles, with an R-tree over count vectors.

A document's shingles are hashed into groups, and the counts of the groups are
a point. Two sets share at most the sum of their points' smaller coordinates,
and the same holds for the upper corners of two boxes of points, so a packed
R-tree discards most pairs before any set is looked at. What survives is
compared shingle by shingle.

Points meet in a tree only if their documents share a shingle among the rarest
few of each, which linked documents always do. A document too few of whose rare
shingles occur elsewhere has no partner and meets nobody. Documents with equal
sets count as one, and pairs are not listed: each tree and each comparison
passes on only enough links to hold its documents together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysentry.llm.components import components, forest
from paysentry.llm.tables import map_batches, read_table, roughly_among, saved, texts_of, utf8, whole_groups
from paysentry.llm.words import mix, shingle_set
from paysentry.operators.joins import bounded_broadcast

#: Bits of a shingle's hash that name its counter in the table of frequencies.
COUNTER_BITS = 16
#: Coordinates of a point, a byte each; what a byte can't hold is counted apart.
GROUPS = 256
#: Children of a node of the tree, and pairs of nodes looked at together.
CHILDREN, PAIRS = 4, 2048
#: Points of one rare shingle, and shingles of one cluster, that a block holds.
TREE_BLOCK = 4096
SET_BLOCK = 400_000
#: Added to a set's size when blocks are counted, which limits the sets in a block.
SET_COST = 400


def _frequency_ranks(texts: DataFrame, width: int) -> np.ndarray:
    """Rank of each counter by the number of documents' shingles that fall on it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
        for batch in batches:
            for text in utf8(batch["text"]):
                counts += np.bincount(_counter(shingle_set(text, width)), minlength=len(counts))
        at = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(at), pa.array(counts[at])], ["counter", "shingles"])

    rows = texts.select("text").mapInArrow(run, "counter long, shingles long").groupBy("counter").agg(F.sum("shingles").alias("shingles"))
    found = rows.toArrow()
    counts = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
    counts[found["counter"].to_numpy()] = found["shingles"].to_numpy()
    ranks = np.empty(len(counts), dtype=np.uint16)
    ranks[np.argsort(counts, kind="stable")] = np.arange(len(counts), dtype=np.uint16)
    return ranks


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _rare(size: int, percent: int) -> tuple[int, int]:
    """How many of a set's rarest shingles to look at, first for one shared shingle and then for more.

    A partner has at least ``percent`` of the set. If it has none of the first
    number, too few are left; with n more to look at, it has n more of them.
    """
    first = size - -(-percent * size // 100) + 1
    return first, first // 3


def _profiles(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Size, digests, rarest shingles and point of every document's set."""
    ranks = texts.sparkSession.sparkContext.broadcast(_frequency_ranks(texts, width))

    def profile(batch: pa.RecordBatch) -> pa.RecordBatch:
        order = ranks.value
        rows = []
        for text in utf8(batch["text"]):
            shingles = shingle_set(text, width)
            size = len(shingles)
            digests = [int(values.sum(dtype=np.uint64).astype(np.int64)) for values in (shingles, mix(shingles))]
            first, more = _rare(size, percent) if size else (0, 0)
            keys = shingles[np.argsort(order[_counter(shingles)], kind="stable")[: first + more]].view(np.int64)
            needed = _rare(-(-percent * size // 100), percent)[1] + 1
            counts = np.bincount((shingles & np.uint64(GROUPS - 1)).astype(np.int64), minlength=GROUPS)
            rows.append((size, *digests, keys, first, needed, np.minimum(counts, 255).astype(np.uint8).tobytes()))
        types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.int32(), pa.int32(), pa.binary()]
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), types, strict=True)]
        return pa.record_batch([batch["doc_id"], *columns], ["doc_id", "size", "digest", "digest2", "keys", "first", "needed", "point"])

    schema = "doc_id long, size long, digest long, digest2 long, keys array<long>, first int, needed int, point binary"
    return map_batches(texts, profile, schema)


def _in_blocks(rows: DataFrame, group: str, block: str, blocks: str) -> DataFrame:
    """Bring every two blocks of a group together once: adds ``low`` and ``high``, the pair's numbers."""
    other = F.explode(F.sequence(F.lit(0), F.col(blocks).cast("int"))).alias("other")
    return rows.select("*", other).select(
        *[name for name in rows.columns if name not in (block, blocks)],
        F.least(block, "other").cast("int").alias("low"),
        F.greatest(block, "other").cast("int").alias("high"),
    )


@dataclass(frozen=True)
class Boxes:
    """One level of an R-tree: each box's upper corner, what counts above it, and its least and greatest size and group."""

    top: np.ndarray
    over: np.ndarray
    least: np.ndarray
    most: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def enclosed(self) -> Boxes:
        """The boxes around every ``CHILDREN`` boxes in a row."""
        starts = np.arange(0, len(self.over), CHILDREN)
        highest, lowest = np.maximum.reduceat, np.minimum.reduceat
        return Boxes(highest(self.top, starts), highest(self.over, starts), lowest(self.least, starts), highest(self.most, starts), lowest(self.first, starts), highest(self.last, starts))

    def near(self, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Which pairs of boxes may hold points of one group that are similar enough; ``a`` comes before ``b`` or is the same."""
        sizes = (100 * self.most[a] >= percent * self.least[b]) & (100 * self.most[b] >= percent * self.least[a])
        near = np.flatnonzero((self.first[b] <= self.last[a]) & sizes)
        a, b = a[near], b[near]
        shared = np.minimum(self.top[a], self.top[b]).sum(axis=1, dtype=np.int64) + np.minimum(self.over[a], self.over[b])
        return near[(100 + percent) * shared >= percent * (self.least[a] + self.least[b])]


def surviving_pairs(group: np.ndarray, sizes: np.ndarray, points: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of equal ``group`` whose points allow the similarity, found with a packed R-tree.

    Rows are sorted by group and size. From the top of the tree down, only children of
    pairs whose boxes allow it are paired.
    """
    levels = [Boxes(points, sizes - points.sum(axis=1, dtype=np.int64), sizes, sizes, group, group)]
    while len(levels[-1].over) > CHILDREN:
        levels.append(levels[-1].enclosed())
    left, right = np.arange(CHILDREN)[:, None] + np.zeros(CHILDREN, dtype=np.int64), np.arange(CHILDREN) + np.zeros((CHILDREN, 1), dtype=np.int64)
    waiting = [(len(levels) - 1, *np.triu_indices(len(levels[-1].over)))]
    found = [(np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64))]
    while waiting:
        level, a, b = waiting.pop()
        if len(a) > PAIRS:
            waiting.append((level, a[PAIRS:], b[PAIRS:]))
            a, b = a[:PAIRS], b[:PAIRS]
        near = levels[level].near(a, b, percent)
        a, b = a[near], b[near]
        if level:
            a, b = (CHILDREN * a[:, None, None] + left).ravel(), (CHILDREN * b[:, None, None] + right).ravel()
            real = (a <= b) & (b < len(levels[level - 1].over))
            waiting.append((level - 1, a[real], b[real]))
        else:
            found.append((a[a < b], b[a < b]))
    return tuple(np.concatenate(side) for side in zip(*found, strict=True))


def _group_numbers(table: pa.Table, key: list[str]) -> np.ndarray:
    columns = [table[name].to_numpy() for name in key]
    new = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.concatenate([[0], np.cumsum(new)])


def _linked(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    root = forest(len(ids), a, b)
    at = np.flatnonzero(root != np.arange(len(ids)))
    return pa.record_batch([pa.array(ids[at]), pa.array(ids[root[at]])], ["a", "b"])


def _candidate_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links that hold together all documents whose sets might be similar enough."""
    same, own = Window.partitionBy("key"), Window.partitionBy("doc_id")
    # Only what later steps need is shuffled; a document's other facts join it at the end.
    shared = (
        sets.select("doc_id", "size", "first", F.posexplode("keys").alias("rank", "key"))
        .select("doc_id", "size", "key", (F.col("rank") < F.col("first")).alias("early"))
        .select("*", F.count("*").over(same).alias("met"), F.row_number().over(same.orderBy("size", "doc_id")).alias("place"))
        .where("met > 1")
        .withColumn("block", F.floor((F.col("place") - 1) / TREE_BLOCK).cast("int"))
        .withColumn("blocks", F.floor((F.col("met") - 1) / TREE_BLOCK).cast("int"))
        .select("doc_id", "size", "key", "early", "block", "blocks")
        .withColumn("found", F.count("*").over(own))
        .where("early")
        .drop("early")
    )
    group = ["key", "low", "high"]
    points = shared.join(sets.select("doc_id", "needed", "point"), "doc_id").where("found >= needed").drop("found", "needed")
    rows = _in_blocks(points, "key", "block", "blocks").repartition(*group).sortWithinPartitions(*group, "size", "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, group):
            coordinates = np.frombuffer(b"".join(table["point"].to_pylist()), dtype=np.uint8).reshape(-1, GROUPS)
            pairs = surviving_pairs(_group_numbers(table, group), table["size"].to_numpy(), coordinates, percent)
            yield _linked(table["doc_id"].to_numpy(), *pairs)

    return rows.mapInArrow(run, "a long, b long")


def similar_sets(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets whose intersection is at least ``percent`` of their union, compared in full."""
    sizes = np.array([len(one) for one in sets])
    values, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    repeated = counts > 1
    column = np.cumsum(repeated) - 1
    kept = repeated[codes]
    owner, codes = owner[kept], column[codes[kept]]
    order = np.argsort(codes, kind="stable")
    owner, codes = owner[order], codes[order]
    shared = np.zeros((len(sets), len(sets)), dtype=np.float64)
    for start in range(0, int(repeated.sum()), 4096):
        a, b = np.searchsorted(codes, [start, start + 4096])
        present = np.zeros((len(sets), 4096), dtype=np.float32)
        present[owner[a:b], codes[a:b] - start] = 1
        shared += present @ present.T
    union = sizes[:, None] + sizes[None, :] - shared
    return np.nonzero(np.triu(100 * shared >= percent * union, 1))


def _verified_links(texts: DataFrame, clusters: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between documents of each cluster whose whole sets are similar enough."""
    # Documents are dealt to a cluster's blocks by hash, so no task has to see a large cluster whole.
    last = clusters.groupBy("cluster").agg(F.floor(F.sum(F.col("size") + SET_COST) / SET_BLOCK).alias("blocks"))
    blocks = clusters.join(last, "cluster").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks") + 1))

    # Texts travel, not their shingles, which take several times the room.
    members = roughly_among(texts, clusters, "doc_id").join(bounded_broadcast(blocks), "doc_id").select("doc_id", "cluster", "block", "blocks", "text")
    group = ["cluster", "low", "high"]
    rows = _in_blocks(members, "cluster", "block", "blocks").repartition(*group).sortWithinPartitions(*group, "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, group, rows=1):
            ids = table["doc_id"].to_numpy()
            sets = [shingle_set(text, width) for text in utf8(table["text"].combine_chunks())]
            starts = np.flatnonzero(np.diff(_group_numbers(table, group), prepend=-1))
            for a, b in zip(starts, [*starts[1:], len(ids)], strict=True):
                yield _linked(ids[a:b], *similar_sets(sets[a:b], percent))

    return rows.mapInArrow(run, "a long, b long")


def similar_documents(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents joined by links of at least ``percent`` Jaccard similarity.

    Returns ``doc_id``, ``n_shingles`` (distinct runs of ``width`` words) and
    ``component_id``, the smallest doc_id that links lead to. A text with fewer
    words is one shingle. Null texts and texts without words have an empty set
    and stay alone.
    """
    texts = texts_of(documents)
    profiles = saved(_profiles(texts, width, percent))
    same = ["digest", "digest2", "size"]
    sets = saved(profiles.where("size > 0").groupBy(same).agg(F.min("doc_id").alias("doc_id")))
    near = components(_candidate_links(profiles.join(sets, "doc_id", "left_semi"), percent))
    members = near.union(near.select("component", "component").distinct()).toDF("doc_id", "cluster")
    clusters = sets.select("doc_id", "size").join(members, "doc_id")
    linked = components(_verified_links(texts, clusters, width, percent)).toDF("first_id", "linked_id")
    classes = sets.select(*same, F.col("doc_id").alias("first_id")).join(linked, "first_id", "left")
    return profiles.select("doc_id", *same).join(classes, same, "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("linked_id", "first_id", "doc_id").alias("component_id")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by 90 % of their three-word shingles."""
    return similar_documents(read_table(spark, data_dir, "documents"), width=3, percent=90)
