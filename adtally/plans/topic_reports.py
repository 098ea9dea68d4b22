"""Minute-report jobs over the topic export: decode, validate and count.

Every job takes ``(spark, data_dir)``, reads ``topic_messages`` from that folder and returns a
DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from adtally import model
from adtally.functions import json_events as J
from adtally.functions.time_buckets import minute_window
from adtally.operators import counts as C
from adtally.operators import validate as V
from adtally.session import stored
from adtally.sources.tables import read_topic_messages


def events(
    spark: SparkSession, data_dir: str, fields: tuple[str, ...] = model.EVENT_FIELDS
) -> DataFrame:
    """Valid events of the topic export, one per distinct record, with the ids in ``fields``."""
    return V.valid_events(read_topic_messages(spark, data_dir), fields=fields)


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """topic, partition, offset, timestamp and the six ids of every valid event."""
    return events(spark, data_dir).select(*V.EVENT_COLUMNS)


def encode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events re-encoded as the compact JSON message values a producer sends."""
    return events(spark, data_dir).select(
        "topic", "partition", "offset", J.encode_event().alias("value")
    )


def invalid_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine: every distinct invalid record is stored with its first failing reason and its
    original value; returns the records and reasons."""
    quarantine = stored(V.quarantined(read_topic_messages(spark, data_dir)), "quarantine")
    return quarantine.select("topic", "partition", "offset", "reason")


def missing_key_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed events lacking keyed ids, with the names of the missing ids in event order."""
    classified = V.classify_messages(read_topic_messages(spark, data_dir))
    return V.distinct_records(
        V.keep_rows(
            classified, F.col("reason") == "missing_key", ["topic", "partition", "offset", "missing"]
        )
    )


def tumbling_window_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-minute window [start, end) of every valid event's message timestamp."""
    return events(spark, data_dir, ()).select(
        "topic",
        "partition",
        "offset",
        minute_window("timestamp").start.alias("window_start"),
        minute_window("timestamp").end.alias("window_end"),
    )


def count_all_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five minute reports from one scan, as one long table of counts."""
    return C.minute_counts(events(spark, data_dir, model.KEYED_FIELDS))


def _branch(field: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return C.dimension_counts(events(spark, data_dir, (field,)), field)

    job.__name__ = f"count_by_{field}"
    job.__doc__ = f"Events per {field} per UTC minute: the {field} branch of the minute report."
    return job


count_by_tag = _branch("tagId")
count_by_channel = _branch("channelId")
count_by_ads_source = _branch("adsSourceId")
count_by_publisher_channel = _branch("publisherChannelId")
count_by_connection = _branch("connectionId")


def publisher_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per publisherId per minute; events without a publisherId are not counted."""
    ev = events(spark, data_dir, ("publisherId",)).where(F.col("publisherId").isNotNull())
    return C.dimension_counts(ev, "publisherId")


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events as the export holds them, copies included, for counts that remove copies themselves."""
    return V.valid_events(read_topic_messages(spark, data_dir), dedupe=False)


def last_seen_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute counts carrying the six ids of each group's last event."""
    return C.last_seen_counts(_read_events(spark, data_dir))


def print_results(rows: Iterable[Row]) -> None:
    """The result tap: one line per result, printed by the executor that holds it."""
    for row in rows:
        print(row, flush=True)


def flat_results(
    spark: SparkSession, data_dir: str, tap: Callable[[Iterable[Row]], None] | None = None
) -> DataFrame:
    """The flat window results: dimension, window_start, last event's ids and the count.

    ``tap`` (such as ``print_results``) is off by default; it is given the results of each partition.
    """
    results = C.flat_results(C.last_seen_counts(_read_events(spark, data_dir)))
    if tap:
        results = stored(results, "flat-results")
        results.foreachPartition(tap)
    return results


def merge_partial_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events of even and of odd topic partitions separately, then merge the two tables.

    Stand-in for merging partial results of two consumers of the same minutes; the merged
    counts equal one full count, and each row keeps the left (even) side's last-seen ids.
    """
    ev = _read_events(spark, data_dir)
    left = C.last_seen_counts(ev.where(F.col("partition") % 2 == 0))
    right = C.last_seen_counts(ev.where(F.col("partition") % 2 == 1))
    return C.merge_partial_counts(left, right)
