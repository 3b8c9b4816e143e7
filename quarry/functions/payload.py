"""Parsing of message-bus event payloads, as Spark column expressions.

A payload is UTF-8 JSON holding ``event_id``, ``user_id``, ``event_type``,
``timestamp`` and ``properties``. Everything here is a built-in expression
(one ``from_json`` per row), so parsing runs inside generated code on the
executors; nothing is evaluated in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.relational import with_columns_once

# Top-level payload fields, all read as text: numbers keep their JSON text and
# objects come back as compact JSON with their key order.
PAYLOAD_FIELDS = ("event_id", "user_id", "event_type", "timestamp", "properties")
PAYLOAD_SCHEMA = T.ArrayType(T.StructType([T.StructField(n, T.StringType()) for n in PAYLOAD_FIELDS]))
STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark's JSON reader writes numbers inside objects anew (12.50 as 12.5), but leaves strings as they are. So every
# number is read as a string that begins with this code point, which Unicode keeps free of any character.
NUMBER_MARK = "\ufdd0"
# Text without numbers (whole strings among it), then a number where a value may stand.
NEXT_NUMBER = (r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
               r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=\s*[,}\]])')
MARKED_NUMBER = f'"?{NUMBER_MARK}([-+.0-9eE]++)"?'

ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?$"
HAS_ZONE = r"(Z|[+-]\d{2}:?\d{2})$"
EPOCH_MILLIS = r"^-?\d{1,18}$"
# Milliseconds whose microseconds still fit a timestamp.
LAST_MILLI = (1 << 63) // 1000 - 1


def payload_text(data: Column) -> Column:
    """The payload as a string, or NULL when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(data.cast("string"))


def parse_event_time(text: Column, is_number: Column | None = None) -> Column:
    """Event time from text: ISO-8601 (zone optional, UTC when absent) or epoch milliseconds.

    ``yyyy-MM-dd HH:mm:ss`` is accepted as ISO with a space. Anything else
    gives NULL, also milliseconds beyond the range of timestamps. A missing
    zone is read as UTC whatever the session time zone. Where ``is_number`` is
    given, only numbers count as milliseconds, and no number as ISO.
    """
    millis = text.try_cast("long")
    iso = F.when(text.rlike(HAS_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    epoch = text.rlike(EPOCH_MILLIS) if is_number is None else text.rlike(EPOCH_MILLIS) & is_number
    return (F.when(epoch, F.timestamp_millis(F.when(millis.between(-LAST_MILLI, LAST_MILLI), millis)))
            .when(text.rlike(ISO_TIMESTAMP), F.try_to_timestamp(iso))
            .otherwise(F.lit(None).cast("timestamp")))


def read_objects(text: Column, schema: T.ArrayType | str) -> Column:
    """``text`` read as JSON with its numbers marked, as an array: one element if it is exactly one JSON object.

    Fields must be strings; ``as_written`` gives their text.
    """
    marked = F.regexp_replace(text, NEXT_NUMBER, f'$1"{NUMBER_MARK}$2"')
    # Read as the one element of an array, text after the object makes the whole invalid.
    return F.from_json(F.concat(F.lit("["), marked, F.lit("]")), schema, STRICT_JSON)


def as_written(field: Column) -> Column:
    """The text of a field that ``read_objects`` gave, every number as it was sent."""
    return F.when(field.contains(NUMBER_MARK), F.regexp_replace(field, MARKED_NUMBER, "$1")).otherwise(field)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Decode and parse bus messages.

    Adds ``payload`` (text or NULL), ``is_object`` and the payload fields
    ``event_id``, ``user_id``, ``event_type``, ``timestamp_text``,
    ``properties`` and ``event_timestamp``, plus ``reject_reason``: NULL for
    an accepted event, else why it is quarantined (``invalid_utf8``,
    ``not_json_object``, ``missing_event_id``, ``missing_event_type``,
    ``bad_timestamp``).
    """
    text = payload_text(F.col("data"))
    df = messages.withColumn("payload", text).withColumn("__p", read_objects(F.col("payload"), PAYLOAD_SCHEMA))
    first = F.get("__p", F.lit(0))
    is_object = F.coalesce((F.size("__p") == 1) & first.isNotNull(), F.lit(False))
    df = with_columns_once(df, {
        "is_object": is_object,
        **{_column(n): F.when(is_object, as_written(first[n])) for n in PAYLOAD_FIELDS},
        "__number": first["timestamp"].startswith(NUMBER_MARK),
    }).drop("__p")
    # A step of its own: the reason and filters on it then don't parse the time again.
    df = with_columns_once(df, {"event_timestamp": parse_event_time(F.col("timestamp_text"), F.col("__number"))})
    reason = (F.when(F.col("payload").isNull(), F.lit("invalid_utf8"))
              .when(~F.col("is_object"), F.lit("not_json_object"))
              .when(F.col("event_id").isNull(), F.lit("missing_event_id"))
              .when(F.col("event_type").isNull(), F.lit("missing_event_type"))
              .when(F.col("event_timestamp").isNull(), F.lit("bad_timestamp")))
    return df.withColumn("reject_reason", reason).drop("__number")


def _column(field: str) -> str:
    return "timestamp_text" if field == "timestamp" else field


def accepted_events(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted events of parsed messages, in the realtime events table layout.

    Columns: event_id, event_timestamp, event_type, user_id, properties, plus ``keep``.
    """
    parsed = parse_messages(messages)
    return (parsed.where(F.col("reject_reason").isNull())
            .select("event_id", "event_timestamp", "event_type", "user_id", "properties", *keep))
