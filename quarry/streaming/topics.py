"""Routing of the event stream to one topic per event type on a second message bus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.payload import parse_messages
from quarry.plans.events import EVENT_TYPES, EVENTS_SQL
from quarry.session import scratch_path
from quarry.sources.bus import MessageFolder, TopicFolder
from quarry.streaming.jobs import bus_source, messages_once, run_to_end
from quarry.streaming.streams import write_stream_to_bus

DEAD_LETTER = "dead_letter"
OTHER = "other"


def routed(messages: DataFrame) -> DataFrame:
    """Messages with their topic and ordering key, payloads unchanged.

    Messages that ingestion would quarantine go to ``dead_letter``, unknown
    event types to ``other``, and all else to the topic of their type.
    """
    usable = F.col("reject_reason").isNull()
    kind = F.lower("event_type")
    topic = F.when(~usable, DEAD_LETTER).when(kind.isin(*EVENT_TYPES), kind).otherwise(OTHER)
    return parse_messages(messages).select(
        F.col("messageId").alias("message_id"), F.when(usable, F.col("user_id")).alias("ordering_key"), "data",
        topic.alias("topic"))


def start_topic_routing(spark: SparkSession, source: MessageFolder, target, checkpoint: str,
                        trigger: str = "10 seconds") -> StreamingQuery:
    """Publish every message of ``source`` once to its topic on the bus ``target``."""
    return write_stream_to_bus(routed(messages_once(source.read_stream(spark))), target, checkpoint, trigger)


def event_topic_routing(spark: SparkSession, root: str) -> DataFrame:
    """Content of all topics after the whole bus was routed."""
    base = scratch_path(spark, "topics")
    topics = TopicFolder(f"{base}/topics")
    run_to_end(start_topic_routing(spark, bus_source(root), topics, f"{base}/checkpoint", "available-now"))
    return topics.read(spark).select("message_id", "topic", "ordering_key", "data")


EVENT_TOPIC_ROUTING_SQL = f"""
WITH {EVENTS_SQL}
SELECT m.messageId AS message_id,
       CASE WHEN e.messageId IS NULL THEN 'dead_letter'
            WHEN lower(event_type) IN ('page_view', 'click', 'search', 'add_to_cart', 'purchase', 'login', 'logout')
              THEN lower(event_type) ELSE 'other' END AS topic,
       e.user_id AS ordering_key, m.data
FROM msg m LEFT JOIN events e ON e.messageId = m.messageId
"""
