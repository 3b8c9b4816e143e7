"""Splitting a corpus into shards of equal size through fixed virtual slots.

A record's hash puts it into one of 4096 slots for good. A small table maps
slots to shards; it is built from the bytes in each slot and versioned. When
the data have grown, ``assign_slots`` edits the last version: it moves only the
slots that overfull shards must give up, so most records stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import let, staged, table
from quarry.session import scratch_path
from quarry.sources.files import read_written

SLOTS = 4096
SHARDS = 40
RECORD_OVERHEAD = 16
TOLERANCE = 0.01
MAP_SCHEMA = "virtual_slot int, shard int, bytes long, records long, version int"


def in_slots(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """doc_id, size (UTF-8 bytes of the text plus 16), text_crc32 and virtual_slot of every document.

    The hash covers the id and the text, so rows that share an id still spread.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return docs.select(
        "doc_id", (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(slots)).cast("int").alias("virtual_slot"))


def assign_slots(slot_bytes: DataFrame, shards: int = SHARDS, previous: DataFrame | None = None,
                 tolerance: float = TOLERANCE) -> DataFrame:
    """The next version of the slot map: virtual_slot, shard, version, bytes and records.

    ``slot_bytes`` has virtual_slot, bytes and records, a row per used slot.
    Slots keep their shard from ``previous`` while it stays within ``tolerance``
    of the mean; the others, and all slots at first, go one by one, largest
    first, to the shard that then holds least. Shards that no longer exist give
    up all slots. The table has at most as many rows as there are slots, so one
    task folds it.
    """
    if previous is None:
        known = slot_bytes.withColumn("_old", F.lit(None).cast("int")).withColumn("version", F.lit(1))
    else:
        version = previous.agg(F.coalesce(F.max("version"), F.lit(0)) + 1).scalar()
        known = (slot_bytes.join(previous.select("virtual_slot", F.when(F.col("shard") < shards, F.col("shard")).alias("_old")),
                                 "virtual_slot", "left").withColumn("version", version))
    limit = F.sum("bytes").over(Window.partitionBy()) * ((1 + tolerance) / shards)
    filled = F.sum("bytes").over(Window.partitionBy("_old").orderBy(F.desc("bytes"), "virtual_slot"))
    marked = known.withColumn("_stays", F.col("_old").isNotNull() & (filled <= limit))
    slot = F.struct("bytes", "virtual_slot", "records")
    gathered = marked.groupBy("version").agg(
        F.reverse(F.sort_array(F.collect_list(F.when(~F.col("_stays"), slot)))).alias("moving"),
        F.collect_list(F.when(F.col("_stays"), F.struct(slot.alias("slot"), F.col("_old").alias("shard")))).alias("staying"))

    def place(state: Column, s: Column) -> Column:
        lightest = F.array_min(F.transform(state["loads"], lambda x, i: F.struct(x.alias("load"), i.alias("at"))))["at"]
        return let(lightest, lambda at: F.struct(
            F.transform(state["loads"], lambda x, i: F.when(i == at, x + s["bytes"]).otherwise(x)).alias("loads"),
            F.concat(state["placed"], F.array(F.struct(s.alias("slot"), at.alias("shard")))).alias("placed")))

    loads = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda k: F.aggregate(
        "staying", F.lit(0).cast("long"), lambda a, x: a + F.when(x["shard"] == k, x["slot"]["bytes"]).otherwise(0)))
    start = F.struct(loads.alias("loads"), F.slice("staying", 1, 0).alias("placed"))
    placed = F.aggregate("moving", start, place, lambda a: a["placed"])
    return (gathered.select("version", F.explode(F.concat("staying", placed)).alias("p"))
            .select("p.slot.virtual_slot", "p.shard", "version", "p.slot.bytes", "p.slot.records"))


def next_slot_map(slot_bytes: DataFrame, path: str, shards: int = SHARDS) -> DataFrame:
    """The last slot map kept under ``path``, edited for these bytes and kept there as the next version.

    Earlier versions stay as they are, so readers of an older one are not disturbed. An
    empty or missing folder starts with version 1.
    """
    spark = slot_bytes.sparkSession
    kept = read_written(lambda: spark.read.schema(MAP_SCHEMA).parquet(path), MAP_SCHEMA, spark)
    last = kept.agg(F.coalesce(F.max("version"), F.lit(0))).first()[0]
    edited = assign_slots(slot_bytes, shards, kept.where(F.col("version") == last) if last else None)
    target = f"{path}/version={last + 1}"
    edited.drop("version").write.mode("overwrite").parquet(target)
    return spark.read.schema(MAP_SCHEMA).option("basePath", path).parquet(target)


def shard_documents(spark: SparkSession, root: str, map_path: str | None = None) -> DataFrame:
    """Shard of every document, and its gapless place in the shard (slot, from 0).

    ``map_path`` is the folder that keeps the slot map from run to run; without it, the
    map starts anew.

    Places are numbered within each virtual slot and shifted by the records of
    the shard's earlier virtual slots, so no task sorts a whole shard. Null
    texts are empty; an empty table gives an empty result.
    """
    records = staged(in_slots(table(spark, root, "documents")), "slotted")
    totals = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("records"))
    slot_map = next_slot_map(totals, map_path or scratch_path(spark, "slot-map"))
    earlier = Window.partitionBy("shard").orderBy("virtual_slot")
    offsets = slot_map.withColumn("_offset", F.sum("records").over(earlier) - F.col("records"))
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    return (records.withColumn("_place", place).join(offsets.drop("bytes", "records"), "virtual_slot")
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("_offset") + F.col("_place") - 1).cast("long").alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", F.col("version").alias("map_version")))
