"""Near copies found through HyperMinHash sketches and confirmed on full sets of word runs.

A HyperMinHash sketch (Yu and Weber, 2017) deals the hashed five-word runs of a
text into 128 buckets and keeps of each bucket's smallest hash only the number
of leading zeros and ten mantissa bits: 256 bytes for a text of any length.
Buckets that stay empty borrow from full ones (Shrivastava, 2017), so short
texts compare as well as long ones.

Bands of five registers bring candidates together. Their sketches give an
estimate of the Jaccard similarity, corrected for registers that agree by
chance. Texts joined by estimates form candidate groups, which are disjoint, so
each text's full set travels once, and within a group links are confirmed on
the full sets.

Only who is connected matters, not each link. A large group is cut into blocks
that share one of its texts, the anchor. It ties nearly all near copies
together, and only texts it does not reach are then compared with all others.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import staged, table
from quarry.llm.wordhash import grams, hashed_texts
from quarry.operators.graph import connected_components

WIDTH = 5
PERCENT = 85
SLOT_BITS = 7
SLOTS = 1 << SLOT_BITS
MANTISSA_BITS = 10
BAND_ROWS = 5
#: Standard errors an estimate may lie below the wanted similarity before a pair is given up unconfirmed.
MARGIN = 6
BLOCK_TEXTS = 1024
BLOCK_SHINGLES = 1_000_000
#: Odd steps from every slot, so that each walk over the slots meets all of them.
_STEPS = np.random.default_rng(7).integers(0, SLOTS // 2, SLOTS) * 2 + 1
_CELLS = 2.0 ** -np.arange(54)


def shingles(hashes: np.ndarray, offsets: np.ndarray, width: int = WIDTH) -> list[np.ndarray]:
    """Each text's set of hashed word runs, sorted. A text shorter than ``width`` is one run; one without words has none."""
    found, starts = grams(hashes, offsets, width)
    at = np.searchsorted(starts, offsets)
    sets = [np.unique(found[a:b]) for a, b in zip(at[:-1], at[1:])]
    counts = np.diff(offsets)
    for k in np.flatnonzero((counts > 0) & (counts < width)):
        sets[k], _ = grams(hashes[offsets[k]:offsets[k + 1]], np.array([0, counts[k]]), int(counts[k]))
    return sets


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """A row of registers for each set; all sets must have elements."""
    n, hashes = len(sets), np.concatenate([*sets, np.zeros(0, np.uint64)])
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    least = np.full(n * SLOTS, np.iinfo(np.uint64).max)
    np.minimum.at(least, owner * SLOTS + (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64), hashes << np.uint64(SLOT_BITS))
    full = (least != np.iinfo(np.uint64).max).reshape(n, SLOTS)
    fraction, exponent = np.frexp((least >> np.uint64(11)).astype(np.float64))
    mantissa = np.maximum((2 * fraction - 1) * (1 << MANTISSA_BITS), 0).astype(np.int64)
    own = ((53 - exponent.astype(np.int64)) << MANTISSA_BITS | mantissa).astype(np.uint16).reshape(n, SLOTS)
    registers, (row, slot) = own.copy(), np.nonzero(~full)
    step = 0
    while len(row):
        step += 1
        lender = (slot + step * _STEPS[slot]) % SLOTS
        found = full[row, lender]
        registers[row[found], slot[found]] = own[row[found], lender[found]]
        row, slot = row[~found], slot[~found]
    return registers


def cells(sizes: np.ndarray) -> np.ndarray:
    """For sets of these sizes, how likely a register has 0, 1, 2, ... leading zeros."""
    below = np.exp(-np.outer(np.maximum(sizes, 1) / SLOTS, _CELLS))
    return np.diff(below, axis=1, append=1) / (1 - below[:, :1])


def estimate(registers: np.ndarray, likely: np.ndarray, one: int, others: np.ndarray) -> np.ndarray:
    """Jaccard similarity of one sketched set with others: the share of equal registers, less what agrees by chance."""
    chance = likely[others] @ likely[one] / (1 << MANTISSA_BITS)
    return ((registers[others] == registers[one]).mean(1) - chance) / (1 - chance)


def _sketched(docs: DataFrame, width: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, hashes in hashed_texts(pa.compute.ascii_lower(batch["text"])):
                sets = shingles(hashes, offsets, width)
                full = [k for k, s in enumerate(sets) if len(s)]
                keys, registers = [None] * len(sets), [None] * len(sets)
                for k, row in zip(full, sketch([sets[k] for k in full])):
                    keys[k], registers[k] = hashlib.blake2b(sets[k].tobytes(), digest_size=16).digest(), row.tobytes()
                rows = batch.slice(first, len(sets))
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], rows["ticket"], pa.array(keys, pa.binary()), pa.array(map(len, sets), pa.int64()),
                     pa.array(registers, pa.binary())], ["doc_id", "ticket", "key", "n_shingles", "registers"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, ticket long, key binary, n_shingles long, registers binary")


def _with_sets(texts: DataFrame, width: int) -> DataFrame:
    """``text`` replaced by the packed set of its word runs, as ``members``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, hashes in hashed_texts(pa.compute.ascii_lower(batch["text"])):
                packed = [s.tobytes() for s in shingles(hashes, offsets, width)]
                yield batch.slice(first, len(packed)).drop_columns(["text"]).append_column("members", pa.array(packed, pa.binary()))

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in texts.schema if f.name != "text")
    return texts.mapInArrow(run, f"{fields}, members binary")


def _connect(percent: int):
    """The smallest text that each text of a block is connected to: by their full sets if given, else by the estimates."""
    lowest = percent / 100 - MARGIN * math.sqrt(percent / 100 * (1 - percent / 100) / SLOTS)

    def run(block: pa.Table) -> pa.Table:
        keys = np.array(block["key"].to_pylist(), object)
        keys, rows = np.unique(keys, return_index=True)
        block = block.take(rows)
        registers = np.frombuffer(b"".join(block["registers"].to_pylist()), np.uint16).reshape(-1, SLOTS)
        size = np.asarray(block["n_shingles"], np.int64)
        _, known = np.unique(np.array(block["component"].to_pylist(), object), return_inverse=True)
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in block["members"]] if "members" in block.column_names else None
        likely, root, open_ = cells(size), np.arange(len(keys)), np.arange(len(keys))
        while len(open_):
            start, open_ = open_[0], open_[1:]
            ahead = [start]
            while ahead and len(open_):
                one = ahead.pop()
                linked = known[open_] == known[one]
                near = np.flatnonzero(~linked & (100 * np.minimum(size[open_], size[one]) >= percent * np.maximum(size[open_], size[one])))
                near = near[estimate(registers, likely, one, open_[near]) >= lowest]
                if sets:
                    common = np.array([len(np.intersect1d(sets[one], sets[k], True)) for k in open_[near]], np.int64)
                    near = near[100 * common >= percent * (size[one] + size[open_[near]] - common)]
                linked[near] = True
                root[open_[linked]] = start
                ahead.extend(open_[linked].tolist())
                open_ = open_[~linked]
        return pa.table({"group": block["group"], "src": pa.array(keys, pa.binary()), "dst": pa.array(keys[root], pa.binary())})

    return run


def _blocks(texts: Column, size: Column) -> Column:
    return F.ceil(F.greatest(texts / BLOCK_TEXTS, size / BLOCK_SHINGLES)).cast("int")


def connected_texts(members: DataFrame, percent: int) -> DataFrame:
    """Links (src, dst) that connect exactly the texts of each group that are connected by similar pairs.

    ``members`` (group, key, n_shingles, registers, and ``members`` if full sets decide) must be cheap to read
    several times.
    """
    payload = [c for c in members.columns if c != "group"]
    shape = f"group {members.schema['group'].dataType.simpleString()}, src binary, dst binary"
    large = staged(members.groupBy("group").agg(F.min("key").alias("anchor"), _blocks(F.count("*"), F.sum("n_shingles")).alias("blocks"))
                   .where(F.col("blocks") > 1), "large-groups")
    own = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    cut = members.join(large, "group", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    found = staged(
        cut.withColumn("block", F.explode(F.when(F.col("key") == F.col("anchor"), everywhere).otherwise(F.array(own))))
        .select("group", "block", F.col("key").alias("component"), *payload)
        .groupBy("group", "block").applyInArrow(_connect(percent), shape), "links")
    parts = found.join(large, "group").select("group", F.col("src").alias("key"), F.col("dst").alias("component"), "anchor", "blocks").distinct()
    aside = F.col("component") != F.col("anchor")
    sizes = members.select("group", "key", "n_shingles")
    outer = staged(parts.where(aside).join(sizes, ["group", "key"]).groupBy("group").agg(
        _blocks(F.count("*"), F.sum("n_shingles")).alias("outer_blocks")), "outer-texts")
    links = found.select("src", "dst")
    if not outer.isEmpty():
        pairs = parts.join(outer, "group").join(members, ["group", "key"]).select(
            "group", "component", *payload, aside.alias("aside"), everywhere.alias("all"), own.alias("own"), "outer_blocks",
            F.pmod(F.xxhash64("key"), F.col("outer_blocks")).cast("int").alias("outer_own"))
        both = (pairs.withColumn("j", F.col("own")).withColumn("i", F.explode(F.sequence(F.lit(0), F.col("outer_blocks") - 1)))
                .unionByName(pairs.where("aside").withColumn("j", F.explode("all")).withColumn("i", F.col("outer_own"))))
        links = links.unionByName(staged(
            both.select("group", "i", "j", "component", *payload).groupBy("group", "i", "j")
            .applyInArrow(_connect(percent), shape), "outer-links").select("src", "dst"))
    return links.where(F.col("src") != F.col("dst"))


def copy_groups(docs: DataFrame, percent: int = PERCENT, width: int = WIDTH) -> DataFrame:
    """n_shingles, component_id and kept for every row of ``docs`` (doc_id, text).

    Words are compared without regard to the case of A to Z. n_shingles counts
    the different runs of ``width`` words; a shorter text is one run. Texts are
    linked where at least ``percent`` of all their runs are common to both.
    component_id is the smallest doc_id reachable over links, kept says whether
    it is the row's own. Null and empty texts have no runs and no links. Rows
    that share a doc_id are kept or dropped alike; a null doc_id is kept only
    where nothing linked has one. At exactly ``percent`` (85) a pair shares no
    band, and so may be missed, once in two million.
    """
    ticketed = docs.select("doc_id", "text", F.xxhash64("text").alias("ticket"))
    sketched = staged(_sketched(ticketed, width), "sketches")
    texts = staged(sketched.where(F.col("key").isNotNull()).groupBy("key", "n_shingles", "registers").agg(
        F.min(F.struct("doc_id", "ticket")).alias("first"), F.min("doc_id").alias("doc_id")), "texts")

    def band(k: Column) -> Column:
        return F.xxhash64(k, F.substring(F.col("registers"), k * 2 * BAND_ROWS + 1, F.lit(2 * BAND_ROWS)))

    banded = texts.select("key", F.explode(F.transform(F.sequence(F.lit(0), F.lit(SLOTS // BAND_ROWS - 1)), band)).alias("band"))
    # Bands that bring the same texts together are looked at once.
    bands = staged(banded.groupBy("band").agg(
        F.count("*").alias("texts"), F.min("key").alias("least"), F.sum(F.xxhash64("key").cast("decimal(20,0)")).alias("sum"))
        .where(F.col("texts") > 1).groupBy("least", "sum", "texts").agg(F.min("band").alias("band")), "bands")
    met = staged(banded.join(bands.select("band"), "band").join(texts.drop("first", "doc_id"), "key")
                 .withColumnRenamed("band", "group"), "candidates")
    groups = connected_components(connected_texts(met, percent))
    chosen = staged(groups.select(F.col("node").alias("key"), F.col("component").alias("group"))
                    .join(texts.drop("doc_id"), "key"), "candidate-groups")
    same_row = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & F.col("ticket").eqNullSafe(F.col("first.ticket"))
    # Candidates grow with the corpus, so they are never broadcast, however few they are.
    full = (ticketed.join(chosen.hint("merge"), same_row).groupBy("group", "key", "n_shingles", "registers")
            .agg(F.first("text").alias("text")))
    confirmed = connected_components(connected_texts(staged(_with_sets(full, width), "sets"), percent))
    parts = texts.select("key", "doc_id").join(confirmed.withColumnRenamed("node", "key"), "key", "left").select(
        "key", "doc_id", F.coalesce("component", "key").alias("component"))
    heads = staged(parts.groupBy("component").agg(F.min("doc_id").alias("component_id")), "heads")
    labels = staged(parts.join(heads, "component").select("key", "component_id"), "labels")
    rows = sketched.select("doc_id", "n_shingles", "key")
    return (rows.where(F.col("key").isNotNull()).join(labels, "key").drop("key")
            .unionByName(rows.where(F.col("key").isNull()).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Near-copy group of every document, and whether the document stands for it."""
    return copy_groups(table(spark, root, "documents"))
