"""Comparing and repairing a copy of a keyed table, reading only the key ranges that differ.

Keys are hashed, and the hashes cut into ranges of equal size. A ranged table
stores each range's rows in a folder of its own, and beside them a tree of
checksums: one node per range, and above them nodes that add up 16 below. Two
tables are compared from the top down, so equal parts cost nothing further.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.incremental import in_values
from quarry.operators.quality import QualityGateError, checksum
from quarry.sources.files import layout, read_written

RANGE = "key_range"
FAN_BITS = 4
TREE_SCHEMA = "node int, rows long, checksum decimal(38,0), level int"


@dataclass(frozen=True)
class RangedTable:
    """Rows under ``path``/rows by key range, and their checksum tree under ``path``/tree.

    ``levels`` of the tree give 16 ** levels ranges. Choose it so that a range
    holds about one file; both tables of a comparison need the same.
    """

    path: str
    key: str
    levels: int = 2

    def _range(self) -> Column:
        return F.shiftrightunsigned(F.xxhash64(self.key), 64 - FAN_BITS * self.levels).cast("int")

    def write(self, df: DataFrame) -> None:
        """Stores all rows of ``df`` and their checksums."""
        self._write_rows(df)
        self._write_tree(self._leaves(df.sparkSession, df.schema))

    def rows(self, spark: SparkSession, schema, ranges: list[int] | None = None) -> DataFrame:
        """All rows, or those of some ranges; other ranges' files are not read."""
        full = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in schema)}, {RANGE} int"
        df = read_written(lambda: spark.read.schema(full).parquet(f"{self.path}/rows"), full, spark)
        return (df if ranges is None else df.where(in_values(RANGE, ranges))).drop(RANGE)

    def tree(self, spark: SparkSession) -> DataFrame:
        return read_written(lambda: spark.read.schema(TREE_SCHEMA).parquet(f"{self.path}/tree"), TREE_SCHEMA, spark)

    def replace(self, df: DataFrame, ranges: list[int]) -> None:
        """Makes ``df`` the whole content of these ranges; files of other ranges stay."""
        spark = df.sparkSession
        self._write_rows(df)
        filled = {r[0] for r in df.select(self._range()).distinct().collect()}
        for emptied in set(ranges) - filled:
            # An overwrite replaces the folders it has rows for; these have none left.
            df.limit(0).write.mode("overwrite").parquet(f"{self.path}/rows/{RANGE}={emptied}")
        kept = self.tree(spark).where((F.col("level") == self.levels) & ~in_values("node", ranges)).drop("level")
        self._write_tree(kept.unionByName(self._leaves(spark, df.schema, ranges)).checkpoint())

    def _write_rows(self, df: DataFrame) -> None:
        (layout(df.withColumn(RANGE, self._range()), [RANGE]).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(RANGE).parquet(f"{self.path}/rows"))

    def _leaves(self, spark: SparkSession, schema, ranges: list[int] | None = None) -> DataFrame:
        """Checksums of the stored rows, so that they also tell of faults in writing."""
        rows = self.rows(spark, schema, ranges)
        return rows.groupBy(self._range().alias("node")).agg(F.count("*").alias("rows"), checksum(rows).alias("checksum"))

    def _write_tree(self, leaves: DataFrame) -> None:
        above = F.explode(F.sequence(F.lit(0), F.lit(self.levels))).alias("level")
        node = F.floor(F.col("node") / F.pow(F.lit(1 << FAN_BITS), self.levels - F.col("level"))).cast("int")
        nodes = leaves.select("*", above).groupBy(node.alias("node"), "level").agg(
            F.sum("rows").alias("rows"), F.sum("checksum").cast("decimal(38,0)").alias("checksum"))
        (layout(nodes, ["level"]).write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("level").parquet(f"{self.path}/tree"))


def differing_ranges(spark: SparkSession, source: RangedTable, target: RangedTable) -> list[int]:
    """The key ranges whose rows differ, found from the root of both checksum trees downwards."""
    nodes = [0]
    for level in range(source.levels + 1):
        below = nodes if level == 0 else [n << FAN_BITS | k for n in nodes for k in range(1 << FAN_BITS)]

        def part(table: RangedTable) -> DataFrame:
            return table.tree(spark).where((F.col("level") == level) & F.col("node").isin(below)).drop("level")

        # A node that both trees hold alike comes up twice.
        odd = part(source).unionByName(part(target)).groupBy("node", "rows", "checksum").count().where("count = 1")
        nodes = [r[0] for r in odd.select("node").distinct().collect()]
        if not nodes:
            return []
    return nodes


def row_changes(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """What makes ``target`` equal to ``source``, one row per key that has to change.

    action: insert, delete or replace. target_rows: rows of the key in the
    target. changed_columns: for replace, the columns in which any of them
    differs from the source. ``source`` has each key once.
    """
    columns = [c for c in source.columns if c != key]
    new = source.select(key, F.struct(F.lit(1).alias("_"), *columns).alias("new"))
    old = target.select(key, F.struct(F.lit(1).alias("_"), *columns).alias("old"))
    differs = [F.bool_or(~F.col("old")[c].eqNullSafe(F.col("new")[c])).alias(f"_{k}") for k, c in enumerate(columns)]
    found = new.join(old, key, "full").groupBy(key).agg(
        F.count("new").alias("_new"), F.count("old").alias("target_rows"), *differs)
    action = (F.when(F.col("target_rows") == 0, "insert").when(F.col("_new") == 0, "delete").otherwise("replace"))
    changed = F.array_compact(F.array(*[F.when(F.col(f"_{k}"), F.lit(c)) for k, c in enumerate(columns)]))
    out = found.select(key, action.alias("action"), "target_rows", changed.alias("changed_columns"))
    return (out.withColumn("changed_columns", F.when(F.col("action") == "replace", F.col("changed_columns"))
                           .otherwise(F.array().cast("array<string>")))
            .where((F.col("action") != "replace") | (F.col("target_rows") > 1) | (F.size("changed_columns") > 0)))


def repair(spark: SparkSession, source: RangedTable, target: RangedTable, schema, changes_path: str) -> DataFrame:
    """Makes ``target`` hold exactly the rows of ``source`` and returns what changed, as ``row_changes`` does.

    Only differing ranges are read and rewritten. Raises ``QualityGateError``
    if the tables still differ afterwards.
    """
    ranges = differing_ranges(spark, source, target)
    wanted = source.rows(spark, schema, ranges)
    changes = row_changes(wanted, target.rows(spark, schema, ranges), source.key)
    changes.write.parquet(changes_path)  # before the rows it is derived from are replaced
    if ranges:
        target.replace(wanted, ranges)
        if left := differing_ranges(spark, source, target):
            raise QualityGateError(f"{len(left)} key ranges still differ after the repair")
    return spark.read.schema(changes.schema).parquet(changes_path)
