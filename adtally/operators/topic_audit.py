"""Health of the topic export: copies, lost segments, late stamps, bursts, volume, quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally import model
from adtally.functions.time_buckets import hour_start, minute_start
from adtally.operators import ordering
from adtally.operators import validate as V


def reread_records(messages: DataFrame) -> DataFrame:
    """topic, partition, offset, copies: records the export holds more than once."""
    return (
        messages.groupBy(*model.RECORD_KEY)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def offset_gaps(messages: DataFrame, range_size: int = ordering.DEFAULT_RANGE) -> DataFrame:
    """Missing offset ranges inside each topic partition."""
    return ordering.sequence_gaps(messages, "offset", ["topic", "partition"], range_size)


def late_messages(messages: DataFrame, range_size: int = ordering.DEFAULT_RANGE) -> DataFrame:
    """Records stamped earlier than a record at a lower offset of the same partition."""
    records = V.distinct_records(messages.select("topic", "partition", "offset", "timestamp"))
    late = ordering.late_rows(records, "offset", "timestamp", ["topic", "partition"], range_size)
    return late.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.floor(F.col("_lateness_us") / 1000).cast("long").alias("lateness_ms"),
    )


def identical_payload_bursts(messages: DataFrame, threshold: int = 50) -> DataFrame:
    """window_start, value, copies: byte-identical values seen at least ``threshold`` times in
    one minute (records counted once).

    The first pass groups by a SHA-256 digest, so the shuffle carries 32 bytes per record
    instead of the payload; only records of minutes and digests that reach the threshold are
    then grouped by their exact bytes, which keeps the result exact.
    """
    records = V.distinct_records(
        messages.where(F.col("value").isNotNull()).select(
            *model.RECORD_KEY,
            minute_start("timestamp").alias("window_start"),
            F.sha2(F.col("value"), 256).alias("_digest"),
        )
    )
    candidates = (
        records.groupBy("window_start", "_digest")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= threshold)
        .select("window_start", "_digest")
    )
    full = messages.where(F.col("value").isNotNull()).select(
        *model.RECORD_KEY,
        minute_start("timestamp").alias("window_start"),
        F.sha2(F.col("value"), 256).alias("_digest"),
        "value",
    )
    hits = full.join(candidates, ["window_start", "_digest"], "left_semi")
    return (
        V.distinct_records(hits)
        .groupBy("window_start", "value")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= threshold)
    )


def volume_per_partition_hour(messages: DataFrame) -> DataFrame:
    """Records, bytes, largest value and null values per topic partition and hour."""
    records = V.distinct_records(
        messages.select(
            *model.RECORD_KEY,
            hour_start("timestamp").alias("hour_start"),
            F.octet_length("value").alias("_len"),
        )
    )
    return records.groupBy("topic", "partition", "hour_start").agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum("_len"), F.lit(0)).cast("long").alias("bytes"),
        F.coalesce(F.max("_len"), F.lit(0)).cast("long").alias("max_bytes"),
        F.count_if(F.col("_len").isNull()).alias("null_values"),
    )


def quarantine_summary_hourly(messages: DataFrame) -> DataFrame:
    """hour_start, reason, messages: quarantined records per hour and first failing reason."""
    bad = V.quarantined(messages)
    return bad.groupBy(hour_start("timestamp").alias("hour_start"), "reason").agg(
        F.count(F.lit(1)).alias("messages")
    )


def unknown_field_census(messages: DataFrame) -> DataFrame:
    """name, records: member names outside the event schema, counted once per record."""
    classified = V.classify_messages(messages)
    objects = V.keep_rows(
        classified,
        (F.col("status") == V.INVALID) & (F.col("reason") != "malformed")
        | (F.col("status") == V.VALID),
        [*model.RECORD_KEY, "member_names"],
    )
    names = V.distinct_records(
        objects.select(
            *model.RECORD_KEY,
            F.explode(
                F.array_distinct(
                    F.filter("member_names", lambda n: ~n.isin(*model.EVENT_FIELDS))
                )
            ).alias("name"),
        )
    )
    return names.groupBy("name").agg(F.count(F.lit(1)).alias("records"))
