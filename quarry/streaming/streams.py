"""Generic streaming building blocks: sources, sinks, triggers and a streaming pipeline.

A streaming pipeline is a source, a chain of DataFrame-to-DataFrame steps and
one sink, run by Structured Streaming with a checkpoint: stopping it and
starting it again on the same checkpoint resumes from the last committed
offsets, without loss or duplicates for exactly-once sinks (files, tables).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

OUTPUT_MODES = ("append", "update", "complete")
_DURATION = re.compile(r"^\s*\d+\s*(second|seconds|minute|minutes|hour|hours|ms|milliseconds)\s*$")


def trigger_options(trigger: str | None) -> dict:
    """Trigger keyword arguments from a plain duration (``"10 seconds"``) or ``"available-now"``."""
    if trigger is None or trigger == "available-now":
        return {"availableNow": True}
    if trigger == "once":
        return {"once": True}
    if not _DURATION.match(trigger):
        raise ValueError(f"trigger must be a duration such as '10 seconds' or 'available-now', not {trigger!r}")
    return {"processingTime": trigger.strip()}


def write_stream(df: DataFrame, checkpoint: str, output_mode: str = "append", trigger: str | None = "10 seconds",
                 format: str = "parquet", path: str | None = None, table: str | None = None,
                 partition_by: list[str] | None = None, options: Mapping[str, str] | None = None,
                 foreach_batch: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Start a streaming write with a checkpoint and a trigger.

    Give exactly one of ``path`` (file sink), ``table`` (catalog table) or
    ``foreach_batch`` (custom sink, for update mode or batch-only targets;
    make it idempotent per batch id). File sinks accept ``append`` only.
    """
    if output_mode not in OUTPUT_MODES:
        raise ValueError(f"unknown output mode {output_mode!r}")
    if sum(x is not None for x in (path, table, foreach_batch)) != 1:
        raise ValueError("give exactly one of path, table and foreach_batch")
    writer = (df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .trigger(**trigger_options(trigger)).options(**(options or {})))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if foreach_batch is not None:
        return writer.foreachBatch(foreach_batch).start()
    if table is not None:
        return writer.format(format).toTable(table)
    return writer.format(format).start(path)


def with_settings(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """A further session of the application with other settings for its streams; the given one stays as it is."""
    session = spark.newSession()
    for name in ("spark.sql.session.timeZone", "spark.sql.shuffle.partitions"):
        session.conf.set(name, spark.conf.get(name))
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def write_stream_to_bus(df: DataFrame, bus, checkpoint: str, trigger: str | None = "10 seconds",
                        output_mode: str = "append") -> StreamingQuery:
    """Publish a stream to a message bus (its connector must be deployed)."""
    if output_mode not in OUTPUT_MODES:
        raise ValueError(f"unknown output mode {output_mode!r}")
    writer = (df.writeStream.format(bus.format).outputMode(output_mode).options(**bus.sink_options())
              .option("checkpointLocation", checkpoint).trigger(**trigger_options(trigger)))
    return writer.partitionBy(*bus.partition_by).start() if bus.partition_by else writer.start()


@dataclass
class StreamingPipeline:
    """Source, ordered transforms and one sink, run continuously from a checkpoint.

    ``source(spark)`` returns a streaming DataFrame; each transform maps a
    DataFrame to a DataFrame; ``start`` launches the query and ``stop``
    stops it. Starting again with the same checkpoint resumes.
    """

    name: str
    source: Callable[[SparkSession], DataFrame]
    checkpoint: str
    sink: dict
    transforms: list[tuple[str, Callable[[DataFrame], DataFrame]]] = field(default_factory=list)
    output_mode: str = "append"
    trigger: str | None = "10 seconds"
    query: StreamingQuery | None = None

    def transform(self, fn: Callable[[DataFrame], DataFrame], name: str | None = None) -> "StreamingPipeline":
        self.transforms.append((name or f"transform_{len(self.transforms) + 1}", fn))
        return self

    def build(self, spark: SparkSession) -> DataFrame:
        df = self.source(spark)
        if not df.isStreaming:
            raise ValueError(f"source of {self.name!r} is not a stream")
        for _, fn in self.transforms:
            df = fn(df)
        return df

    def start(self, spark: SparkSession) -> StreamingQuery:
        if self.query is not None and self.query.isActive:
            raise RuntimeError(f"streaming pipeline {self.name!r} is already running")
        self.query = write_stream(self.build(spark), self.checkpoint, self.output_mode, self.trigger, **self.sink)
        return self.query

    def stop(self) -> None:
        if self.query is not None:
            self.query.stop()

    def status(self) -> dict:
        if self.query is None:
            return {"name": self.name, "running": False}
        return {"name": self.name, "running": self.query.isActive, "id": str(self.query.id),
                "last_progress": self.query.lastProgress}
