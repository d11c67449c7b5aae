"""Approximate nearest neighbours with balanced posting lists.

Vectors are kept in lists around centres that halve a sample again and again, so
that lists stay balanced. A vector near a boundary is in several lists. A query
finds the centres near it by walking a graph that joins each centre to its
neighbours, and searches only lists whose distance is within a ratio of the
nearest one's. That ratio is measured on the sample: the smallest that keeps the
wanted part of true neighbours. Where these lists hold too few vectors, the next
nearest ones are searched too, until there are enough or none is left.

The number of lists grows with the table, up to what the sample can support. Lists
that lie together share a shelf, and a query visits each shelf once for all of its
lists there. How many lists that takes depends on the vectors: a few where these
form clusters, and most where they point in all directions alike.

The largest inner product becomes the smallest distance when every vector gets one
more coordinate that brings all of them to the same length, and queries get 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paysentry.llm.tables import read_table, saved

#: Vectors that centres are fitted to, at most; vectors in a list while the sample has enough for another centre; lists on a shelf.
SAMPLE, LIST_SIZE, SHELF = 20_000, 400, 8
#: Sample vectors that a centre needs.
SUPPORT = 16
#: Neighbours of a centre in the graph, lists that hold a vector at most, and how much farther than the nearest they may be.
DEGREE, COPIES, BOUNDARY = 12, 2, 1.02
#: Part of true neighbours in the sample that the searched lists must hold.
RECALL = 0.95
#: Vectors and queries of a shelf that meet in one task, and vectors worked on at once.
BLOCK, STEP = 1 << 15, 256


@dataclass(frozen=True)
class ListIndex:
    """Centres, their graph, the common length of vectors and the ratio of distances to search.

    ``sizes`` are the vectors in each list, and a query's lists hold at least ``enough`` of them together.
    """

    centres: np.ndarray
    graph: np.ndarray
    length: float
    ratio: float = 1.0
    sizes: np.ndarray | None = None
    enough: int = 0

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.length**2 - (vectors**2).sum(axis=1), 0))
        return np.hstack([vectors, rest[:, None]])

    def near(self, points: np.ndarray, ratio: float) -> np.ndarray:
        """Distances (points by centres) of the centres within ``ratio`` of each point's nearest; infinite for others."""
        distances = np.full((len(points), len(self.centres)), np.inf)
        opened = np.zeros(distances.shape, dtype=bool)
        row, centre = np.repeat(np.arange(len(points)), 2), np.tile([0, len(self.centres) - 1], len(points))
        while len(row):
            distances[row, centre] = np.sqrt(((points[row] - self.centres[centre]) ** 2).sum(axis=1))
            within = distances <= max(ratio, 1.1) * self.least(distances)
            row, centre = np.nonzero(within & ~opened)
            opened[row, centre] = True
            reached = np.zeros(distances.shape, dtype=bool)
            reached[np.repeat(row, self.graph.shape[1]), self.graph[centre].ravel()] = True
            row, centre = np.nonzero(reached & np.isinf(distances))
        return np.where(distances <= ratio * self.least(distances), distances, np.inf)

    def least(self, distances: np.ndarray) -> np.ndarray:
        """Each point's distance to its nearest centre, but never quite 0."""
        return np.maximum(distances.min(axis=1, keepdims=True), 1e-3 * self.length)

    def lists_of(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lists that hold each vector, as pairs of row and list."""
        distances = self.near(self.lifted(vectors), BOUNDARY)
        order = np.argsort(distances, axis=1, kind="stable")[:, :COPIES]
        row, place = np.nonzero(np.isfinite(np.take_along_axis(distances, order, axis=1)))
        return row, order[row, place]

    def lists_for(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lists that each query searches, as pairs of row and list."""
        points = np.hstack([queries, np.zeros((len(queries), 1))])
        searched = np.isfinite(self.near(points, self.ratio))
        short = np.flatnonzero(searched @ self.sizes < self.enough)
        if len(short):
            order = np.argsort(self.near(points[short], np.inf), axis=1, kind="stable")
            nearer = np.cumsum(self.sizes[order], axis=1) - self.sizes[order]
            further = np.zeros(order.shape, dtype=bool)
            np.put_along_axis(further, order, nearer < self.enough, axis=1)
            searched[short] |= further
        return np.nonzero(searched)


def _halved(points: np.ndarray, parts: int) -> list[np.ndarray]:
    if parts == 1 or len(points) < 2:
        return [points.mean(axis=0)]
    centred = points - points.mean(axis=0)
    along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
    order = np.argsort(along, kind="stable")
    half = len(order) // 2
    return _halved(points[order[:half]], parts // 2) + _halved(points[order[half:]], parts // 2)


def list_count(vectors: int, sample: int = SAMPLE) -> int:
    """Lists for a table of so many vectors: a power of two."""
    return 1 << max(3, (min(vectors // LIST_SIZE, min(vectors, sample) // SUPPORT)).bit_length() - 1)


def fit_index(sample: np.ndarray, length: float, lists: int, k: int = 20, recall: float = RECALL) -> ListIndex:
    """Fit centres and the search ratio to sample vectors; ``length`` is that of the longest vector of all."""
    points = ListIndex(np.empty(0), np.empty(0), length).lifted(sample)
    centres = np.array(_halved(points, lists))
    # Repeated vectors can give the same centre twice; the others keep their order, which puts near ones side by side.
    centres = centres[np.sort(np.unique(centres, axis=0, return_index=True)[1])]
    apart = (centres**2).sum(axis=1) - 2 * centres @ centres.T
    nearest = np.argsort(apart, axis=1, kind="stable")[:, : DEGREE + 1]
    # A ring through all centres keeps the graph in one piece.
    index = ListIndex(centres, np.hstack([nearest, np.roll(np.arange(len(centres)), 1)[:, None], np.roll(np.arange(len(centres)), -1)[:, None]]), length)
    holders = np.zeros((len(sample), len(centres)), dtype=bool)
    for start in range(0, len(sample), STEP):
        row, held = index.lists_of(sample[start : start + STEP])
        holders[start + row, held] = True
    asked, needed = np.arange(0, len(sample), max(1, len(sample) // 500)), []
    for row in asked:
        products = sample @ sample[row]
        products[row] = -np.inf
        best = np.argsort(-products, kind="stable")[: min(k, len(sample) - 1)]
        distances = index.near(np.append(sample[row], 0)[None], np.inf)
        needed.append(np.where(holders[best], distances / index.least(distances), np.inf).min(axis=1))
    needed = np.concatenate(needed) if needed else np.empty(0)
    return replace(index, ratio=float(np.quantile(needed, recall)) if needed.size else 1.0)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _shelved(vectors: DataFrame, pick: str, index: ListIndex) -> DataFrame:
    """Each vector once for every shelf that has some of the lists that ``pick`` names for it.

    ``lists`` has a bit for each of these; ``blocks`` are needed for the rows of the shelf, and ``block`` is the row's.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(index)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, STEP):
                part = batch.slice(start, STEP)
                row, found = getattr(shared.value, pick)(_matrix(part["vector"]))
                lists = np.zeros((part.num_rows, -(-len(shared.value.centres) // SHELF)), dtype=np.int32)
                np.bitwise_or.at(lists, (row, found // SHELF), 1 << found % SHELF)
                row, shelf = np.nonzero(lists)
                yield part.take(pa.array(row)).append_column("shelf", pa.array(shelf.astype(np.int32))).append_column("lists", pa.array(lists[row, shelf]))

    rows = saved(vectors.mapInArrow(route, f"vec_id long, vector {vectors.schema['vector'].dataType.simpleString()}, shelf int, lists int"))
    sizes = rows.groupBy("shelf").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    return rows.join(F.broadcast(sizes), "shelf").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))


def _best(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """The k nearest vectors for each query within the lists that it searches, ties going to smaller ids."""
    nothing = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
    if not len(queries) or not len(vectors):
        return nothing
    vectors = vectors.sort_by("vec_id")
    ids, asked = vectors["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
    held, sought = vectors["lists"].to_numpy(), queries["lists"].to_numpy()
    points, questions = (_matrix(rows["vector"].combine_chunks()) for rows in (vectors, queries))
    found = []
    for number in range(SHELF):
        column, rows = np.flatnonzero(held >> number & 1), np.flatnonzero(sought >> number & 1)
        few = points[column]
        for start in range(0, len(rows) if len(column) else 0, STEP):
            row = rows[start : start + STEP]
            products = questions[row] @ few.T
            products[asked[row][:, None] == ids[column]] = -np.inf
            least = np.partition(products, len(column) - k, axis=1)[:, [len(column) - k]] if len(column) > k else -np.inf
            at, place = np.nonzero((products >= least) & (products > -np.inf))
            found.append((row[at], column[place], products[at, place]))
    if not found:
        return nothing
    row, column, score = (np.concatenate(part) for part in zip(*found, strict=True))
    order = np.lexsort((column, -score, row))
    # A vector on two of the lists is found twice.
    order = order[np.sort(np.unique(row[order] * len(ids) + column[order], return_index=True)[1])]
    row, column, score = row[order], column[order], score[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    return pa.table({"query_id": asked[row[kept]], "vec_id": ids[column[kept]], "score": score[kept]})


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, lists: int | None = None, sample: int = SAMPLE) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, but for the query's own row.

    Both tables have ``vec_id`` and ``vector``. Vectors that are null, zero, of
    another dimension than most, or that hold null or non-finite components take no
    part. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties by
    smaller vec_id. An id given more than once counts as one vector, the one that fits best.
    """
    good, asked = usable(vectors), usable(queries)
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    facts = good.agg(F.max(square).alias("square"), F.mode(F.size("vector"), True).alias("width"), F.count("*").alias("rows")).first()
    schema = "query_id long, rank int, vec_id long, score double"
    if facts["square"] is None:
        return vectors.sparkSession.createDataFrame([], schema)
    good, asked = (rows.where(F.size("vector") == facts["width"]) for rows in (good, asked))
    ids = good.select("vec_id").orderBy(F.xxhash64(F.lit("sample"), "vec_id"), "vec_id").limit(sample)
    some = good.join(F.broadcast(ids), "vec_id").orderBy(F.xxhash64(F.lit("sample"), "vec_id"), "vec_id", "vector").limit(sample).select("vector").toArrow()
    index = fit_index(_matrix(some["vector"].combine_chunks()), float(np.sqrt(facts["square"])), lists or list_count(facts["rows"], sample), k)
    held = _shelved(good, "lists_of", index)
    sizes = np.zeros(len(index.centres), dtype=np.int64)
    bits = [F.count_if(F.getbit("lists", F.lit(number)) == 1) for number in range(SHELF)]
    for shelf, *counts in held.groupBy("shelf").agg(*bits).collect():
        sizes[shelf * SHELF : (shelf + 1) * SHELF] = counts[: len(sizes) - shelf * SHELF]
    # A vector can be in several lists, and one may be the query itself.
    sought = _shelved(asked, "lists_for", replace(index, sizes=sizes, enough=COPIES * (k + 1)))
    # Every block of a shelf's vectors meets every block of its queries.
    cells = held.select("shelf", "blocks").distinct().join(sought.select("shelf", F.col("blocks").alias("query_blocks")).distinct(), "shelf")
    cells = F.broadcast(cells)
    each = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    left = sought.drop("blocks").join(cells, "shelf").select("shelf", F.col("block").alias("query_block"), each("blocks").alias("block"), "vec_id", "vector", "lists")
    right = held.drop("blocks").join(cells, "shelf").select("shelf", each("query_blocks").alias("query_block"), "block", "vec_id", "vector", "lists")
    key = ["shelf", "query_block", "block"]
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(lambda a, b: _best(a, b, k), "query_id long, vec_id long, score double")
    single = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return single.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector``, in single precision if it is given so and else in double, for vectors with finite components that aren't all zero."""
    single = vectors.schema["vector"].dataType.simpleString() == "array<float>"
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector") if single else F.col("vector").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings for every twentieth vec_id."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
