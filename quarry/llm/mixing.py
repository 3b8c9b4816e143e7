"""Mixing sources of documents to target weights.

Every source gets a budget of words. Budgets above a source's size are met by
complete passes over it, and the rest by a weighted random sample without
replacement (Efraimidis and Spirakis, "Weighted random sampling with a
reservoir", 2006): document i draws an exponential key -ln(u)/quality, and the
smallest keys are taken until the budget is used up.

The order within a source is never built in one task. Keys fall into fixed
bins; word sums per bin show which one holds the end of the budget, and only
the documents of that bin are sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import carried, restored, staged, table, word_count

BINS = 4096
MAX_PASSES = 2
SHARE = 1.5
WEIGHTS = (3, 1, 2)
NOISE = "0123456789#*$%&|<>!?=_{}[]()/\\~^"


def quality_weight(text: Column) -> Column:
    """0.1 to 1: the share of characters that are not digits, brackets or symbols, squared."""
    clean = F.length(F.translate(text, NOISE, "")) / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.lit(0.1), F.coalesce(clean * clean, F.lit(0.1)))


def _keyed(docs: DataFrame, seed: int) -> DataFrame:
    # The draw depends on the row alone, so a task that runs again makes the same choice.
    ticket = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("source"), F.col("text"))
    u = (F.shiftrightunsigned(ticket, 11).cast("double") + 0.5) / float(1 << 53)
    rank = F.lit(1.0) - F.pow(u, 1 / quality_weight(F.col("text")))  # 1 - exp(-key), which has the key's order
    return (docs.withColumn("_size", word_count(F.col("text")))
            .withColumn("_ticket", ticket).withColumn("_rank", rank)
            .withColumn("_bin", F.least(F.floor(F.col("_rank") * BINS), F.lit(BINS - 1)).cast("int")))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   max_passes: int = MAX_PASSES) -> DataFrame:
    """Word budget per source, from rows of (source, source_size).

    The weights go to the sources by code point order, null last, repeating.
    All budgets add up to ``share`` times all words. A budget stops at
    ``max_passes`` times the source's size; the excess goes to the others by
    weight. The closed form: sources fill up in the order of size per weight,
    and the first that does not fill sets the level for those after it.
    """
    everything = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weighed = (sizes.withColumn("_weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn % len(weights)))
               .withColumn("_cap", F.col("source_size") * float(max_passes))
               .withColumn("_all", F.sum("source_size").over(everything) * share))
    by_fill = Window.orderBy(F.col("_cap") / F.col("_weight"), F.asc_nulls_last("source"))
    left = F.col("_all") - F.coalesce(F.sum("_cap").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = left / F.sum("_weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    leveled = weighed.withColumn("_level", level).withColumn("_at", F.row_number().over(by_fill))
    first_open = F.min(F.when(F.col("_cap") > F.col("_level") * F.col("_weight"), F.struct("_at", "_level"))).over(everything)
    target = F.coalesce(F.least("_cap", first_open["_level"] * F.col("_weight")), F.col("_cap"))
    return leveled.select("source", "source_size", target.alias("target"))


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, max_passes: int = MAX_PASSES,
        seed: int = 7) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``: how often the mix takes each document.

    A source's taken words differ from its target by at most half the document
    at the end of the budget. Null texts have no words; a null source is a
    source; equal rows are taken or left together; an empty table stays empty.
    """
    keyed = _keyed(docs, seed)
    narrow = staged(keyed.select("source", "_size", "_ticket", "_rank", "_bin"), "mix-keys")
    bins = staged(narrow.groupBy("source", "_bin").agg(F.sum("_size").alias("words")), "mix-bins")
    targets = source_targets(bins.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, max_passes)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = staged(targets.withColumn("_passes", passes.cast("int"))
                     .withColumn("_budget", F.col("target") - F.col("_passes") * F.col("source_size"))
                     .withColumnRenamed("source", "_source"), "mix-targets")

    def same_source(left: str) -> Column:
        return F.col(left).eqNullSafe(F.col("_source"))

    before = F.sum("words").over(Window.partitionBy("source").orderBy("_bin")) - F.col("words")
    last_bin = (bins.withColumn("_before", before).join(targets, same_source("source"))
                .where(F.col("_before") <= F.col("_budget"))
                .groupBy("_source", "_budget").agg(F.max(F.struct("_bin", "_before")).alias("end"))
                .select("_source", "_budget", F.col("end._bin").alias("_end_bin"), F.col("end._before").alias("_before")))
    last_bin = staged(last_bin, "mix-ends")
    order = Window.partitionBy("source").orderBy("_rank", "_ticket").rowsBetween(Window.unboundedPreceding, 0)
    cut = (narrow.join(last_bin, same_source("source") & (F.col("_bin") == F.col("_end_bin")))
           .withColumn("_through", F.col("_before") + F.sum("_size").over(order))
           .where(F.col("_through") - F.col("_size") / 2 <= F.col("_budget"))
           .groupBy(F.col("source").alias("_cut_source")).agg(F.max(F.struct("_rank", "_ticket")).alias("_cut")))
    plan = (targets.join(last_bin.select(F.col("_source").alias("_end_source"), "_end_bin"),
                         F.col("_source").eqNullSafe(F.col("_end_source")), "left")
            .join(cut, F.col("_source").eqNullSafe(F.col("_cut_source")), "left")
            .drop("_end_source", "_cut_source"))
    sampled = ((F.col("_bin") < F.col("_end_bin"))
               | ((F.col("_bin") == F.col("_end_bin")) & (F.struct("_rank", "_ticket") <= F.col("_cut"))))
    return (keyed.join(staged(plan, "mix-plan"), same_source("source"), "left")
            .withColumn("copies", F.col("_passes") + F.coalesce(sampled, F.lit(False)).cast("int"))
            .select(*docs.columns, F.col("_size").alias("size"), "source_size", "target", "copies"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The mix of all documents: words of each document, its source's words and target, words taken."""
    return mix(table(spark, root, "documents").select("doc_id", "source", "text")).select(
        "doc_id", "size", F.col("source_size").cast("long").alias("source_size"), "target",
        (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def take_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The mixed corpus: each document as many times as the mix takes it, columns unchanged."""
    needed = ("doc_id", "source", "text")
    taken = mix(carried(docs, *needed)).where(F.col("copies") > 0)
    return restored(taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))), docs, *needed)
