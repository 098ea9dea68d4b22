"""The data model shared by every job: event fields, request parameters and collections."""

from __future__ import annotations

from pyspark.sql import types as T

# The six event fields, in the order an encoded event lists them.
EVENT_FIELDS: tuple[str, ...] = (
    "tagId",
    "channelId",
    "publisherId",
    "adsSourceId",
    "publisherChannelId",
    "connectionId",
)

# The five fields that are counted; publisherId is carried but never reported.
KEYED_FIELDS: tuple[str, ...] = (
    "tagId",
    "channelId",
    "adsSourceId",
    "publisherChannelId",
    "connectionId",
)

# Request parameter name -> event field, in event order.
PARAM_TO_FIELD: dict[str, str] = {
    "tgid": "tagId",
    "chid": "channelId",
    "pbid": "publisherId",
    "asid": "adsSourceId",
    "pcid": "publisherChannelId",
    "pnid": "connectionId",
}

# Event field -> report collection that stores its counts.
FIELD_TO_COLLECTION: dict[str, str] = {
    "tagId": "tag",
    "channelId": "channel",
    "adsSourceId": "adsSource",
    "publisherChannelId": "publisherChannel",
    "connectionId": "connection",
}

COLLECTION_TO_FIELD: dict[str, str] = {c: f for f, c in FIELD_TO_COLLECTION.items()}

# Reasons a topic message is quarantined, in the order they are tested.
REASONS: tuple[str, ...] = ("malformed", "unknown_field", "non_scalar", "missing_key")

# Record identity in the topic: rows equal in these are copies of one message.
RECORD_KEY: tuple[str, ...] = ("topic", "partition", "offset")

WINDOW = "1 minute"

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("method", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("collection", T.StringType()),
        *[T.StructField(f, T.StringType()) for f in KEYED_FIELDS],
        T.StructField("inventory_count", T.DoubleType()),
        T.StructField("createdAt", T.LongType()),
    ]
)

WRITE_SCHEMA = T.StructType(
    [
        T.StructField("write_id", T.LongType()),
        T.StructField("document_id", T.StringType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

EVENT_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in EVENT_FIELDS])

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("dimension", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("inventory_count", T.DoubleType()),
    ]
)
