"""Nearest vectors by inner product, through balanced posting lists.

After Chen et al., "SPANN: Highly-efficient Billion-scale Approximate Nearest
Neighbor Search" (2021). Centroids are fitted on a bounded sample, and every vector
joins the posting list of its nearest centroid. A query reads the lists that can
hold one of its nearest vectors: a list's middle and radius limit the scores in it,
and the best sampled vectors give the score to reach. So no neighbour is lost, however
the vectors lie, and clustered vectors need few lists. Vectors without clusters need most.

Lists are dealt into cells of about equal size, and one matrix product compares a list
of a cell with all queries that read it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import staged, table

SAMPLE, MAX_SAMPLE = 20_000, 131_072
LIST_SIZE = 1024
MAX_LISTS = 4096
#: Cells hold at most about so many vectors, and are compared with at most about so many queries at once.
PART_SIZE, QUERY_PART = 65_536, 131_072
CELLS = 32
LENGTH_WEIGHT = 2.0
PRODUCTS = 1 << 20
PENDING = 1 << 21
#: More than the share of both lengths by which a score in single precision may be wrong.
ROUNDING = 2e-5


def placed(vectors: np.ndarray) -> np.ndarray:
    """The vectors as lists see them, with their weighted length."""
    return np.column_stack([vectors, LENGTH_WEIGHT * np.linalg.norm(vectors, axis=1)])


def directions(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length 1 in single precision, with a 1 that lets ``limits`` add its margin."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return np.column_stack([vectors / np.linalg.norm(vectors, axis=1, keepdims=True), np.ones(len(vectors))]).astype(np.float32)


def limits(vectors: np.ndarray, sign: int) -> np.ndarray:
    """The vectors in single precision; products with ``directions`` are never below (sign 1) or above (-1) the true score."""
    return np.column_stack([vectors, sign * (ROUNDING * np.linalg.norm(vectors, axis=1) + 1e-30)]).astype(np.float32)


class Centroids:
    """Balanced k-means centroids, how far their lists reach, and the sampled vectors."""

    def __init__(self, sample: np.ndarray, count: int, total: int, rounds: int = 15, seed: int = 3, ids: np.ndarray | None = None):
        rng = np.random.default_rng(seed)
        self.sample, self.ids = limits(sample, -1), ids
        sample = placed(sample[:max(SAMPLE, 16 * count)])
        self.points = sample[rng.choice(len(sample), count, replace=False)].copy()
        handicap = np.zeros(count)
        for _ in range(rounds):
            near = self.closest(sample, handicap)
            sizes = np.bincount(near, minlength=count)
            order = np.argsort(near, kind="stable")
            filled = np.flatnonzero(sizes)
            self.points[filled] = np.add.reduceat(sample[order], (np.cumsum(sizes) - sizes)[filled]) / sizes[filled, None]
            handicap += 0.02 * (sizes * count / len(sample) - 1)  # crowded centroids look farther away
        self.middles = self.points[:, :-1]
        near = self.closest(sample)
        self.reach = np.zeros(count)
        np.maximum.at(self.reach, near, self.apart(sample[:, :-1], near))

    def closest(self, points: np.ndarray, handicap: np.ndarray | float = 0.0) -> np.ndarray:
        apart = (self.points**2).sum(1) + handicap
        return np.concatenate([(apart - 2 * points[low:low + 4096] @ self.points.T).argmin(1) for low in range(0, len(points), 4096)])

    def apart(self, vectors: np.ndarray, lists: np.ndarray) -> np.ndarray:
        """How far the vectors are from the middles of their lists."""
        return np.linalg.norm(vectors - self.middles[lists], axis=1)

    def owners(self, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(row, list) of the posting lists that the vectors belong to."""
        yield np.arange(len(vectors)), self.closest(placed(vectors))

    def reached(self, towards: np.ndarray, wanted: int, own: np.ndarray | None = None) -> np.ndarray:
        """The score that at least ``wanted`` sampled vectors other than the query's own reach."""
        least = np.full(len(towards), -np.inf, np.float32)
        step = max(1, 16 * PRODUCTS // len(self.sample))
        for low in range(0, len(towards) if len(self.sample) >= wanted else 0, step):
            score = towards[low:low + step] @ self.sample.T
            if own is not None:
                score[own[low:low + step, None] == self.ids] = -np.inf
            least[low:low + step] = np.partition(score, -wanted, axis=1)[:, -wanted]
        return least

    def read(self, vectors: np.ndarray, wanted: int, least: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(row, list) of all posting lists that may hold one of the ``wanted`` nearest vectors, some thousand queries at a time."""
        towards = directions(vectors)
        least = self.reached(towards, wanted) if least is None else least
        middles, reach = limits(self.middles, 1), self.reach * (1 + ROUNDING)
        for low in range(0, len(vectors), 1024):
            row, found = np.nonzero(towards[low:low + 1024] @ middles.T + reach >= least[low:low + 1024, None])
            yield row + low, found


def usable(embedding: Column, size: int) -> Column:
    """Not null, of this many components, all finite, not all zero."""
    finite = F.forall(embedding, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce((F.size(embedding) == size) & finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def _matrix(vectors: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    flat = vectors.combine_chunks().flatten() if isinstance(vectors, pa.ChunkedArray) else vectors.flatten()
    return np.asarray(flat).reshape(-1, size)


def _postings(centroids: Centroids, size: int, scale: float):
    """The vectors with the posting list of each and their distance from its middle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch["embedding"], size).astype(np.float64) / scale
                for row, found in centroids.owners(vectors):
                    yield (batch.take(pa.array(row)).append_column("list", pa.array(found.astype(np.int32)))
                           .append_column("apart", pa.array(centroids.apart(vectors[row], found))))

    return run


def _reads(centroids: Centroids, size: int, k: int, first: np.ndarray, last: np.ndarray):
    """A row for every cell that a query reads, with the score to reach there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, own = _matrix(batch["embedding"], size).astype(np.float64), np.asarray(batch["vec_id"])
            for low in range(0, len(own), 1024):
                some = vectors[low:low + 1024]
                least = centroids.reached(directions(some), k, own[low:low + 1024])
                for row, found in centroids.read(some, k, least):
                    # A list lies in the cells from its first to its last: count where such stretches begin and end.
                    edges = np.zeros((len(some), last.max() + 2), np.int32)
                    np.add.at(edges, (row, first[found]), 1)
                    np.add.at(edges, (row, last[found] + 1), -1)
                    row, cell = np.nonzero(edges.cumsum(1))
                    yield (batch.take(pa.array(row + low)).append_column("least", pa.array(least[row]))
                           .append_column("cell", pa.array(cell.astype(np.int32))))

    return run


def _best(row: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest scores of every row, ties to the smaller id."""
    order = np.lexsort([ids, -score, row])
    order = order[np.arange(len(row)) - np.searchsorted(row[order], row[order]) < k]
    return row[order], score[order], ids[order]


def _search(size: int, k: int, scale: float):
    """The best vectors of one cell for every query that reads it."""
    def run(postings: pa.Table, queries: pa.Table) -> pa.Table:
        order = np.argsort(np.asarray(postings["list"]), kind="stable")
        lists, ids, vectors = np.asarray(postings["list"])[order], np.asarray(postings["vec_id"])[order], _matrix(postings["embedding"], size)[order]
        own, least, wanted = np.asarray(queries["vec_id"]), np.asarray(queries["least"]), _matrix(queries["embedding"], size)
        towards = directions(wanted.astype(np.float64)) if len(own) else np.zeros((0, size + 1), np.float32)
        found, pending = [(np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))], 0
        for start, end in _stretches(lists, LIST_SIZE * 4):
            some = vectors[start:end].astype(np.float64) / scale
            middle = some.mean(0)
            reach = np.linalg.norm(some - middle, axis=1).max() * (1 + ROUNDING)
            readers, some = np.flatnonzero(towards @ limits(middle[None], 1)[0] + reach >= least), limits(some, 1).T
            step = max(1, PRODUCTS // (end - start))
            for low in range(0, len(readers), step):
                rows = readers[low:low + step]
                row, at = np.divmod(np.flatnonzero(towards[rows] @ some >= least[rows, None]), end - start)
                row, at = rows[row], at + start
                other = own[row] != ids[at]
                row, at = row[other], at[other]
                score = [(wanted[row[i:i + 32_768]].astype(np.float64) * vectors[at[i:i + 32_768]]).sum(1) for i in range(0, len(row), 32_768)]
                found.append((row, np.concatenate([np.zeros(0), *score]), ids[at]))
                pending += len(row)
                if pending > PENDING:
                    found, pending = [_best(*map(np.concatenate, zip(*found)), k)], 0
        row, score, near = _best(*map(np.concatenate, zip(*found)), k)
        row, starts = np.unique(row, return_index=True)
        hits = pa.StructArray.from_arrays([pa.array(-score), pa.array(near)], ["loss", "vec_id"])
        return pa.table({"query_id": pa.array(own[row]),
                         "found": pa.ListArray.from_arrays(pa.array(np.append(starts, len(near)).astype(np.int32)), hits)})

    return run


def _stretches(lists: np.ndarray, longest: int) -> Iterator[tuple[int, int]]:
    """Start and end of each run of equal values, long runs in pieces."""
    edges = np.flatnonzero(np.diff(lists, prepend=-1, append=-1)) if len(lists) else []
    for start, end in zip(edges[:-1], edges[1:]):
        for low in range(start, end, longest):
            yield low, min(end, low + longest)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """query_id, rank, vec_id, score: the ``k`` nearest of ``vectors`` for each of ``queries``.

    Both have vec_id and embedding. A query's own vec_id is no candidate; ties
    go to the smaller vec_id. Rows without an id, and vectors that are null,
    zero, hold a null or non-finite component or differ in size from most, take
    no part. Equal rows count once. With no vectors the result is empty.
    """
    spark = vectors.sparkSession
    size = vectors.agg(F.mode(F.when(F.size("embedding") > 0, F.size("embedding")))).first()[0] or 1
    exact_in_single = all(dict(df.dtypes)["embedding"] == "array<float>" for df in (vectors, queries))
    kind = "array<float>" if exact_in_single else "array<double>"

    def wide(df: DataFrame) -> DataFrame:
        return (df.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"), size))
                .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast(kind).alias("embedding")))

    usable_vectors, usable_queries = wide(vectors), wide(queries)
    total, scale = usable_vectors.agg(F.count("*"), F.max(F.array_max(F.transform("embedding", F.abs))).cast("double")).first()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    share = min(1.0, max(SAMPLE, min(total // 10, MAX_SAMPLE)) / total)
    sample = usable_vectors.where(F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(1 << 30)) < int(share * (1 << 30))).distinct().toArrow()
    # Every task holds all centroids. Beyond their greatest number lists grow longer.
    count = min(MAX_LISTS, math.ceil(total / LIST_SIZE), len(sample))
    centroids = Centroids(_matrix(sample["embedding"], size).astype(np.float64) / scale, count, total, ids=np.asarray(sample["vec_id"]))

    # Of equal vectors only those with the smallest ids can be among the nearest, one more than asked as the query may be one.
    copies = Window.partitionBy(F.xxhash64("embedding"), "embedding").orderBy("vec_id")
    kept = (usable_vectors.withColumn("copy", F.dense_rank().over(copies)).where(F.col("copy") <= k + 1)
            .drop("copy").dropDuplicates(["vec_id", "embedding"]))
    postings = staged(kept.mapInArrow(_postings(centroids, size, scale), f"vec_id long, embedding {kind}, list int, apart double"), "postings")

    # At most MAX_LISTS rows.
    lists = postings.groupBy("list").agg(F.count("*").alias("size"), F.max("apart").alias("reach")).orderBy("list").collect()
    at, sizes = np.array([r["list"] for r in lists]), np.array([r["size"] for r in lists])
    before, part = np.cumsum(sizes) - sizes, min(PART_SIZE, max(4 * LIST_SIZE, math.ceil(total / CELLS)))
    first, last = np.zeros(count, np.int64), np.zeros(count, np.int64)
    first[at], last[at] = before // part, (before + sizes - 1) // part
    centroids.reach = np.full(count, -np.inf)
    centroids.reach[at] = [r["reach"] for r in lists]
    places = spark.createDataFrame([*zip(at.tolist(), sizes.tolist(), before.tolist())], "list int, size long, before long")
    blocks = math.ceil(usable_queries.count() / QUERY_PART) or 1

    cell = F.floor((F.col("before") + F.pmod(F.xxhash64("vec_id"), F.col("size"))) / part).cast("int")
    dealt = (postings.join(F.broadcast(places), "list").withColumn("cell", cell)
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select("cell", "block", "vec_id", "embedding", "list"))
    reads = (usable_queries.mapInArrow(_reads(centroids, size, k, first, last), f"vec_id long, embedding {kind}, least float, cell int")
             .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")))
    found = (dealt.groupBy("cell", "block").cogroup(reads.groupBy("cell", "block"))
             .applyInArrow(_search(size, k, scale), "query_id long, found array<struct<loss:double,vec_id:long>>"))
    hits = found.groupBy("query_id").agg(F.sort_array(F.flatten(F.collect_list("found"))).alias("hits"))
    # A query that comes twice finds everything twice.
    once = F.filter("hits", lambda hit, i: (i == 0) | (hit != F.get("hits", i - 1)))
    return (hits.select("query_id", F.posexplode(F.slice(once, 1, k)).alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).cast("int").alias("rank"), "hit.vec_id", (-F.col("hit.loss")).alias("score")))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose id is divisible by 20, among all others."""
    vectors = table(spark, root, "embeddings").select("vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0))
