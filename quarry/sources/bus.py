"""Message buses as streaming sources and sinks.

``EventHubs`` and ``PubSub`` select the connector by format name (its jar must
be deployed). ``MessageFolder`` reads landed message files with the same
message schema as a file stream; it serves where the bus is archived to
storage, and in local runs.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quarry.sources.files import read_written

MESSAGE_SCHEMA = T.StructType([
    T.StructField("messageId", T.StringType()),
    T.StructField("data", T.BinaryType()),
    T.StructField("publishTime", T.TimestampType()),
])


@dataclass(frozen=True)
class EventHubs:
    connection_string: str
    consumer_group: str = "$Default"
    options: Mapping[str, str] = field(default_factory=dict)

    def __repr__(self) -> str:
        return "EventHubs(<connection string hidden>)"

    def read_stream(self, spark: SparkSession, starting_position: str = "earliest") -> DataFrame:
        """Read from ``earliest``, ``latest`` or an ISO timestamp."""
        if starting_position == "earliest":
            start = '{"offset": "-1", "seqNo": -1, "enqueuedTime": null, "isInclusive": true}'
        elif starting_position == "latest":
            start = '{"offset": "@latest", "seqNo": -1, "enqueuedTime": null, "isInclusive": true}'
        else:
            start = f'{{"offset": null, "seqNo": -1, "enqueuedTime": "{starting_position}", "isInclusive": true}}'
        return (spark.readStream.format("eventhubs")
                .option("eventhubs.connectionString", self.connection_string)
                .option("eventhubs.consumerGroup", self.consumer_group)
                .option("eventhubs.startingPosition", start)
                .options(**self.options).load())

    def sink_options(self) -> dict:
        return {"eventhubs.connectionString": self.connection_string, **self.options}

    format = "eventhubs"
    partition_by = ()


@dataclass(frozen=True)
class PubSub:
    project: str
    subscription: str | None = None
    topic: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Read a subscription (preferred) or a topic."""
        if self.subscription:
            source = {"subscription": f"projects/{self.project}/subscriptions/{self.subscription}"}
        elif self.topic:
            source = {"topic": f"projects/{self.project}/topics/{self.topic}"}
        else:
            raise ValueError("Pub/Sub needs a subscription or a topic")
        return spark.readStream.format("pubsub").options(**source, **self.options).load()

    def sink_options(self) -> dict:
        if not self.topic:
            raise ValueError("writing to Pub/Sub needs a topic")
        return {"topic": f"projects/{self.project}/topics/{self.topic}", **self.options}

    format = "pubsub"
    partition_by = ()


@dataclass(frozen=True)
class MessageFolder:
    """Message files (Parquet by default) landed in a folder, read as a stream.

    ``file_pattern`` restricts the stream to matching file names;
    ``max_files_per_trigger`` bounds each micro-batch.
    """

    folder: str
    file_pattern: str | None = None
    format: str = "parquet"
    schema: T.StructType = MESSAGE_SCHEMA
    max_files_per_trigger: int | None = None

    def read_stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.format(self.format).schema(self.schema)
        if self.file_pattern:
            reader = reader.option("pathGlobFilter", self.file_pattern)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        return reader.load(self.folder)

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.format(self.format).schema(self.schema)
        if self.file_pattern:
            reader = reader.option("pathGlobFilter", self.file_pattern)
        return reader.load(self.folder)


TOPIC_SCHEMA = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("ordering_key", T.StringType()),
    T.StructField("data", T.BinaryType()),
    T.StructField("topic", T.StringType()),
])


@dataclass(frozen=True)
class TopicFolder:
    """Topics of a message bus archived as Parquet files, one subfolder a topic."""

    folder: str

    format = "parquet"
    partition_by = ("topic",)

    def sink_options(self) -> dict:
        return {"path": self.folder}

    def read(self, spark: SparkSession) -> DataFrame:
        """All published messages; none if nothing was published yet."""
        return read_written(lambda: spark.read.schema(TOPIC_SCHEMA).parquet(self.folder), TOPIC_SCHEMA, spark)
