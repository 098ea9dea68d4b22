"""Audit jobs over the request log, the topic export and the ids. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.time_buckets import minute_start
from adtally.operators import counts as C
from adtally.operators import ids as I
from adtally.operators import ordering
from adtally.operators import requests as Q
from adtally.operators import topic_audit as T
from adtally.plans.topic_reports import events
from adtally.session import new_run_dir
from adtally.sources.tables import read_report_requests, read_topic_messages

# DuckDB SQL stating the same results over the raw tables (used as a cross-check in tests).
REREAD_RECORDS_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies
FROM topic_messages GROUP BY ALL HAVING count(*) >= 2
"""

OFFSET_GAPS_SQL = """
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM (SELECT topic, "partition", "offset",
             lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt
      FROM (SELECT DISTINCT topic, "partition", "offset" FROM topic_messages))
WHERE nxt > "offset" + 1
"""

LATE_MESSAGES_SQL = """
SELECT topic, "partition", "offset", "timestamp",
       (epoch_us(prev_max) - epoch_us("timestamp")) // 1000 AS lateness_ms
FROM (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
      FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_messages))
WHERE prev_max > "timestamp"
"""

LATE_LOG_LINES_SQL = """
SELECT seq, arrival_ts, epoch_us(prev_max) - epoch_us(arrival_ts) AS lateness_us
FROM (SELECT *, max(arrival_ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
      FROM (SELECT DISTINCT seq, arrival_ts FROM report_requests))
WHERE prev_max > arrival_ts
"""

TOPIC_VOLUME_PER_PARTITION_HOUR_SQL = """
SELECT topic, "partition", time_bucket(INTERVAL 1 HOUR, "timestamp") AS hour_start,
       count(*) AS records, coalesce(sum(octet_length(value)), 0) AS bytes,
       coalesce(max(octet_length(value)), 0) AS max_bytes, count(*) - count(value) AS null_values
FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM topic_messages)
GROUP BY ALL
"""

IDENTICAL_PAYLOAD_BURSTS_SQL = """
SELECT time_bucket(INTERVAL 1 MINUTE, "timestamp") AS window_start, value, count(*) AS copies
FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM topic_messages
      WHERE value IS NOT NULL)
GROUP BY ALL HAVING count(*) >= 50
"""

DEDUPE_REQUEST_LOG_SQL = "SELECT DISTINCT seq, arrival_ts, method, url, body FROM report_requests"

REQUEST_TRAFFIC_BY_ROUTE_SQL = """
SELECT time_bucket(INTERVAL 1 MINUTE, arrival_ts) AS window_start, method, path, count(*) AS requests,
       (method = 'POST' AND lower(path) IN ('/reports/report', '/reports/report/')) AS is_report
FROM (SELECT DISTINCT seq, arrival_ts, method, split_part(url, '?', 1) AS path FROM report_requests)
GROUP BY ALL
"""


# Request log ---------------------------------------------------------------------------------


def _reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.report_requests(read_report_requests(spark, data_dir))


def query_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded values of the six report parameters of every report request."""
    return Q.query_parameters(_reports(spark, data_dir))


def requests_to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted report requests as six-field events."""
    return Q.accepted_events(_reports(spark, data_dir))


def invalid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report requests that cannot form an event, with the reason."""
    return Q.rejected_requests(_reports(spark, data_dir))


def request_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five minute reports backfilled from the request log (minute of arrival)."""
    accepted = Q.accepted_events(_reports(spark, data_dir)).withColumnRenamed("arrival_ts", "timestamp")
    return C.minute_counts(accepted)


def request_parameter_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many report requests carry each decoded parameter name."""
    return Q.parameter_census(_reports(spark, data_dir))


def request_traffic_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per minute, method and path, flagged when they are report traffic."""
    return Q.traffic_by_route(read_report_requests(spark, data_dir))


def late_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines received earlier than a line with a lower sequence number, and by how much."""
    lines = read_report_requests(spark, data_dir).select("seq", "arrival_ts").distinct()
    late = ordering.late_rows(lines, "seq", "arrival_ts")
    return late.select("seq", "arrival_ts", F.col("_lateness_us").alias("lateness_us"))


def dedupe_request_log(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the request log with lines shipped twice kept once, and return the written table.

    The table is range-partitioned by ``seq`` so that a rerun writes the same files.
    """
    target = output or os.path.join(new_run_dir(spark, "request-log"), "report_requests")
    clean = Q.distinct_lines(read_report_requests(spark, data_dir), (*Q.LINE_COLUMNS, "body"))
    clean.repartitionByRange("seq").sortWithinPartitions("seq").write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def requests_vs_messages_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted requests (by arrival) next to valid topic events (by message time), per minute."""
    accepted = (
        Q.accepted_events(_reports(spark, data_dir))
        .groupBy(minute_start("arrival_ts").alias("window_start"))
        .agg(F.count(F.lit(1)).alias("accepted_requests"))
    )
    valid = (
        events(spark, data_dir)
        .groupBy(minute_start("timestamp").alias("window_start"))
        .agg(F.count(F.lit(1)).alias("valid_events"))
    )
    a = F.coalesce("accepted_requests", F.lit(0)).cast("long")
    v = F.coalesce("valid_events", F.lit(0)).cast("long")
    return accepted.join(valid, "window_start", "full").select(
        "window_start", a.alias("accepted_requests"), v.alias("valid_events"), (a - v).alias("difference")
    )


# Topic export --------------------------------------------------------------------------------


def reread_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records the export holds more than once."""
    return T.reread_records(read_topic_messages(spark, data_dir))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing offset ranges per topic partition."""
    return T.offset_gaps(read_topic_messages(spark, data_dir))


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages stamped earlier than a message at a lower offset of their partition."""
    return T.late_messages(read_topic_messages(spark, data_dir))


def identical_payload_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-identical values seen at least 50 times in one minute."""
    return T.identical_payload_bursts(read_topic_messages(spark, data_dir), threshold=50)


def topic_volume_per_partition_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and bytes per partition and hour, with the largest and null messages."""
    return T.volume_per_partition_hour(read_topic_messages(spark, data_dir))


def quarantine_summary_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined messages per hour and reason."""
    return T.quarantine_summary_hourly(read_topic_messages(spark, data_dir))


def unknown_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member names sent outside the event schema, and in how many records."""
    return T.unknown_field_census(read_topic_messages(spark, data_dir))


# Ids -----------------------------------------------------------------------------------------


def id_profile_per_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence, empty, padded, non-ASCII, longest and distinct ids of each event field."""
    return I.id_profile(events(spark, data_dir))


def id_text_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids that differ only in spacing, case or Unicode form."""
    return I.id_text_variants(events(spark, data_dir))


def publisher_channel_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publisher channel ids seen with more than one publisher id."""
    return I.publisher_channel_conflicts(events(spark, data_dir))


def publisher_groups_by_shared_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publisher ids grouped transitively through shared publisher channels."""
    return I.publisher_groups(events(spark, data_dir, ("publisherId", "publisherChannelId")))
