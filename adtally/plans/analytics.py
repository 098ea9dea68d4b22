"""Analytical reports over the valid events of the topic export.

Each job takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally import model
from adtally.functions.time_buckets import hour_start
from adtally.operators import counts as C
from adtally.operators import rollups as R
from adtally.operators import validate as V
from adtally.plans.topic_reports import events
from adtally.sources.tables import read_topic_messages


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.minute_counts(events(spark, data_dir, model.KEYED_FIELDS))


def hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events per UTC hour, dimension and key."""
    return R.hourly_rollup(events(spark, data_dir, model.KEYED_FIELDS))


def inventory_cube_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly inventory by publisher, channel and ad source together, with all subtotals."""
    return R.inventory_cube(events(spark, data_dir, R.CUBE_FIELDS))


def top_keys_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five busiest keys of each dimension in each minute."""
    return R.top_keys_per_minute(_counts(spark, data_dir), k=5)


def peak_minute_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each key's busiest minute, its count there and its total."""
    return R.peak_minute_per_key(_counts(spark, data_dir))


def key_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last sighting, active minutes and events of every key."""
    return R.key_activity_profile(events(spark, data_dir, model.KEYED_FIELDS))


def new_keys_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of each dimension first seen in each hour."""
    return R.new_keys_per_hour(events(spark, data_dir, model.KEYED_FIELDS))


def distinct_keys_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct keys of each dimension in each minute."""
    return R.distinct_keys_per_minute(_counts(spark, data_dir))


def key_share_per_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each key's share of all valid events, to show skew and hot keys."""
    return R.key_share_per_dimension(events(spark, data_dir, model.KEYED_FIELDS))


def dimension_sum_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per minute, valid events next to each dimension's summed counts (all must be equal)."""
    ev = events(spark, data_dir, model.KEYED_FIELDS)
    return R.dimension_sum_check(ev, C.minute_counts(ev))


def count_percentiles_per_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact percentiles (50, 90, 99) and maximum of per-minute key counts, per dimension."""
    return R.exact_count_percentiles(_counts(spark, data_dir))


def approx_count_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of per-minute key counts, per dimension."""
    return R.approx_count_percentiles(_counts(spark, data_dir))


def approx_distinct_connections_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct connection ids per minute."""
    return R.approx_distinct_per_minute(events(spark, data_dir, ("connectionId",)), "connectionId")


def approx_top_tags_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter tags of each hour from a bounded frequent-items sketch."""
    return R.approx_heavy_hitters(events(spark, data_dir, ("tagId",)), "tagId")


def events_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events and invalid messages per minute of message time."""
    records = V.distinct_records(
        V.classify_messages(read_topic_messages(spark, data_dir)).select(
            "topic", "partition", "offset", "timestamp", "status"
        )
    )
    return R.events_per_minute(records)


def dense_tag_minute_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free per-tag minute series, zeros included."""
    tag_counts = C.dimension_counts(events(spark, data_dir, ("tagId",)), "tagId")
    return R.dense_minute_series(tag_counts, "tagId").select(
        "tagId", "window_start", "inventory_count"
    )


def traffic_anomaly_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes where a tag's count jumps above median + 5 robust deviations of its own series."""
    tag_counts = C.dimension_counts(events(spark, data_dir, ("tagId",)), "tagId")
    return R.robust_spikes(tag_counts, "tagId", threshold=5.0, min_minutes=10)


def inventory_forecast_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-hour inventory forecast per tag, from the hourly totals up to the last hour seen.

    The forecast hour follows the last hour that holds events; one scalar (that hour) is read
    back to the driver to anchor the forecast.
    """
    ev = events(spark, data_dir, ("tagId",))
    last_hour = ev.agg(F.max(hour_start("timestamp")).alias("h")).first()["h"]
    if last_hour is None:
        return R.hourly_forecast(ev, F.current_timestamp(), "tagId").limit(0)
    return R.hourly_forecast(ev, last_hour, "tagId")
