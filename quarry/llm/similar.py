"""Joining documents whose sets of five-word runs overlap by a Jaccard similarity of 0.8 or more.

MinHash banding (Broder 1997) finds the candidates: a signature is cut into
bands, and texts that agree in a whole band meet in a bucket. Every pair that
meets is then verified on the full sets. Three things keep groups of thousands
of copies cheap: equal texts are joined once, as one class; buckets with the
same members are looked at once; and large buckets are cut into blocks that are
compared pairwise in separate tasks, each giving a count of links per text and
not the pairs themselves.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import WORD, staged, table
from quarry.llm.wordhash import grams, hashed_texts, mix
from quarry.operators.graph import connected_components

WIDTH = 5
SIMILARITY = 0.8
RECALL = 0.995
ROWS = 5
BLOCK_TEXTS = 1024
BLOCK_GRAMS = 2_000_000
COLUMNS = 4096


def band_count(similarity: float, recall: float, rows: int = ROWS) -> int:
    """Bands of ``rows`` MinHash values needed to catch a pair of exactly this similarity with this probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def _runs(hashes: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Run hashes of every text with their offsets; a text shorter than ``width`` has one run, all its words."""
    found, starts = grams(hashes, offsets, width)
    text = np.searchsorted(offsets, starts, "right") - 1
    counts = np.diff(offsets)
    for k in np.flatnonzero((counts > 0) & (counts < width)):
        whole, _ = grams(hashes[offsets[k]:offsets[k + 1]], np.array([0, counts[k]]), int(counts[k]))
        found, text = np.append(found, whole), np.append(text, k)
    order = np.argsort(text, kind="stable")
    return found[order], np.searchsorted(text[order], np.arange(len(offsets)))


def sign(docs: DataFrame, width: int = WIDTH, bands: int = 0, rows: int = ROWS) -> DataFrame:
    """doc_id, ticket, key, runs, buckets per document. Texts with equal words share ``key``; without words it is null."""
    factors = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, hashes in hashed_texts(batch["text"]):
                n = len(offsets) - 1
                found, at = _runs(hashes, offsets, width)
                full = np.flatnonzero(np.diff(at))
                signature = np.zeros((bands * rows, len(full)), np.uint64)
                for k, factor in enumerate(factors if len(full) else []):
                    signature[k] = np.minimum.reduceat(found * factor, at[full])
                banded = np.zeros((bands, len(full)), np.uint64)
                for k in range(bands * rows):
                    banded[k // rows] = mix(banded[k // rows] + signature[k] + np.uint64(k))
                buckets: list = [None] * n
                for row, values in zip(full, banded.T.astype(np.int64).tolist()):
                    buckets[row] = values
                keys = [hashlib.blake2b(hashes[a:b].tobytes(), digest_size=16).digest() if b > a else None
                        for a, b in zip(offsets[:-1], offsets[1:])]
                rows_of = batch.slice(first, n)
                yield pa.RecordBatch.from_arrays(
                    [rows_of["doc_id"], rows_of["ticket"], pa.array(keys, pa.binary()),
                     pa.array(np.diff(at), pa.int64()), pa.array(buckets, pa.list_(pa.int64()))],
                    ["doc_id", "ticket", "key", "runs", "buckets"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, ticket long, key binary, runs long, buckets array<long>")


def _shared(sets: list[np.ndarray], left: slice, right: slice) -> np.ndarray:
    """Common elements of every set of ``left`` with every set of ``right``, as a matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, element, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    often = times[element] > 1
    owner, element = owner[often], (np.cumsum(times > 1) - 1)[element[often]]
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    out = np.zeros((len(range(*left.indices(len(sets)))), len(range(*right.indices(len(sets))))), np.float32)
    for low in range(0, int(element[-1]) + 1 if len(element) else 0, COLUMNS):
        a, b = np.searchsorted(element, [low, low + COLUMNS])
        has = np.zeros((len(sets), COLUMNS), np.float32)
        has[owner[a:b], element[a:b] - low] = 1
        out += has[left] @ has[right].T
    return out


def _verify(similarity: float):
    """Compares the texts of one bucket, or of two of its blocks: links found here first, and who is connected."""
    def run(group: pa.Table) -> pa.Table:
        block = np.asarray(group["block"])
        order = np.lexsort([group["key"].to_numpy(), block])
        keys = [group["key"][int(k)].as_py() for k in order]
        order = np.array([k for i, k in enumerate(order) if not i or keys[i] != keys[i - 1]])  # repeated rows
        group, block = group.take(order), block[order]
        keys, copies = group["key"].to_pylist(), np.asarray(group["copies"], np.int64)
        n, split = len(keys), int(np.searchsorted(block, block[0], "right"))
        left, right = (slice(0, n), slice(0, n)) if split == n else (slice(0, split), slice(split, n))
        if split == n and group["i"][0].as_py() != group["j"][0].as_py():
            return group.select(["key"]).slice(0, 0).append_column("links", pa.array([], pa.int64())).append_column(
                "to", pa.array([], pa.binary()))
        sets = [np.frombuffer(x, np.uint64) for x in group["grams"].to_pylist()]
        size = np.array([len(s) for s in sets], np.float64)
        common = _shared(sets, left, right)
        linked = common >= similarity * (size[left, None] + size[None, right] - common) - 1e-9
        here = group["bucket"][0].as_py()
        earlier = _shared([np.array([b for b in x if b < here], np.int64) for x in group["all"].to_pylist()], left, right) > 0
        if split == n:
            np.fill_diagonal(linked, False)
        fresh = linked & ~earlier
        links = np.zeros(n, np.int64)
        links[left] += fresh @ copies[right]
        if split < n:
            links[right] += copies[left] @ fresh
        label = np.arange(n)
        while True:
            new = label.copy()
            new[left] = np.minimum(new[left], np.where(linked, label[None, right], n).min(1, initial=n))
            new[right] = np.minimum(new[right], np.where(linked, new[left][:, None], n).min(0, initial=n))
            if (new == label).all():
                break
            label = new
        return pa.table({"key": group["key"], "links": links, "to": pa.array([keys[k] for k in label], pa.binary())})

    return run


def _gram_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, hashes in hashed_texts(batch["text"]):
                found, at = _runs(hashes, offsets, width)
                sets = [np.unique(found[a:b]).tobytes() for a, b in zip(at[:-1], at[1:])]
                yield batch.slice(first, len(sets)).drop_columns(["text"]).append_column("grams", pa.array(sets, pa.binary()))

    return run


def similar_documents(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL,
                      width: int = WIDTH) -> DataFrame:
    """``docs`` (doc_id, text) with ``class_id``, ``n_links`` and ``is_kept``.

    class_id: the smallest doc_id among all documents connected by links.
    n_links: the other documents of at least this similarity, copies included.
    is_kept: true for one row of each class. Texts shorter than ``width`` words
    compare as a whole; texts without words have no links and stand alone. Rows
    may share a doc_id or lack one. Pairs at exactly the threshold are missed
    with probability 1 - ``recall``, more similar ones more rarely.
    """
    ticketed = docs.select("doc_id", "text", F.xxhash64("text").alias("ticket"))
    # Written once, so the numbers that tell repeated rows apart stay the same.
    signed = staged(sign(ticketed, width, band_count(similarity, recall))
                    .withColumn("row", F.monotonically_increasing_id()), "signatures")
    texts = staged(signed.where(F.col("key").isNotNull()).groupBy("key").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "ticket", "row")).alias("first"),
        F.first("runs").alias("runs"), F.first("buckets").alias("buckets")), "classes")
    members = texts.select("key", "runs", F.explode("buckets").alias("bucket"))
    buckets = (members.groupBy("bucket").agg(
        F.count("*").alias("texts"), F.sum("runs").alias("runs"), F.min("key").alias("least"),
        F.sum(F.xxhash64("key").cast("decimal(20,0)")).alias("sum"))
        .where(F.col("texts") > 1)
        .groupBy("least", "sum", "texts", "runs").agg(F.min("bucket").alias("bucket")))
    blocks = F.ceil(F.greatest(F.col("texts") / BLOCK_TEXTS, F.col("runs") / BLOCK_GRAMS)).cast("int")
    candidates = staged(
        members.select("key", "bucket").join(buckets.select("bucket", blocks.alias("blocks")), "bucket")
        .groupBy("key").agg(F.collect_list(F.struct("bucket", "blocks")).alias("in"))
        .join(texts.select("key", "copies", "first"), "key"), "candidates")
    same_row = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("ticket") == F.col("first.ticket"))
    # Candidates grow with the corpus, so they are never broadcast, however few they are.
    chosen = ticketed.join(candidates.hint("merge"), same_row).select("text", "key", "copies", "in")
    sets = chosen.mapInArrow(_gram_sets(width), "key binary, copies long, in array<struct<bucket:long,blocks:int>>, grams binary")
    own = F.pmod(F.xxhash64("key"), F.col("b.blocks")).cast("int")
    spread = (sets.select("*", F.col("in.bucket").alias("all"), F.explode("in").alias("b"))
              .select("key", "copies", "grams", "all", "b.bucket", own.alias("block"),
                      F.explode(F.sequence(F.lit(0), F.col("b.blocks") - 1)).alias("other"))
              .select("key", "copies", "grams", "all", "bucket", "block",
                      F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")))
    verified = staged(spread.groupBy("bucket", "i", "j").applyInArrow(_verify(similarity), "key binary, links long, to binary"), "links")
    groups = connected_components(verified.where(F.col("key") != F.col("to")).select(
        F.col("key").alias("src"), F.col("to").alias("dst")))
    classes = (texts.select("key", "copies", "first")
               .join(verified.groupBy("key").agg(F.sum("links").alias("links")), "key", "left")
               .join(groups.withColumnRenamed("node", "key"), "key", "left")
               .withColumn("component", F.coalesce("component", "key")))
    heads = classes.groupBy("component").agg(F.min("first").alias("head"))
    classes = staged(classes.join(heads, "component").select(
        "key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "head", "first"), "groups")
    return signed.select("doc_id", "ticket", "row", "key").join(classes, "key", "left").select(
        "doc_id", "ticket", F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("head.doc_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce(F.struct("doc_id", "ticket", "row") == F.col("head"), F.lit(True)).alias("is_kept"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Class and number of similar documents of every document."""
    return similar_documents(table(spark, root, "documents").select("doc_id", "text")).drop("ticket")


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` with one document of each class, that of the smallest doc_id; columns unchanged.

    Of rows with equal doc_id and text one stays. Texts without words stand alone and all stay.
    """
    gone = (similar_documents(docs).groupBy(F.struct("doc_id", "ticket").alias("_row"))
            .agg(F.bool_or("is_kept").alias("_kept")).where(~F.col("_kept")))
    has_words = F.coalesce(F.col("text").rlike(WORD), F.lit(False))
    # Of the same type as in the written table, where everything may be null, so one exchange serves both steps:
    # repeated rows are joined before it, and a left join, unlike an anti join, is not moved ahead of that.
    row = F.struct("doc_id", F.when(has_words, F.xxhash64("text")).alias("ticket"))
    single = docs.where(has_words).withColumn("_row", row).dropDuplicates(["_row"])
    left = single.join(staged(gone, "near-copies").hint("merge"), "_row", "left").where(F.col("_kept").isNull())
    return left.drop("_row", "_kept").unionByName(docs.where(~has_words))
