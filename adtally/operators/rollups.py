"""Reports derived from valid events and minute counts: rollups, rankings, profiles, sketches.

Every function is DataFrame -> DataFrame. Two rules keep them safe on skewed data:

- aggregate first, so a hot key becomes one partial row per input partition before any
  shuffle;
- never order or collect a whole dimension in one task: percentiles and medians are computed
  from value histograms (distinct counts and their frequencies), which stay small however many
  events there are.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally import model
from adtally.functions.time_buckets import hour_start, minute_start
from adtally.operators.counts import long_events


def _long(events: DataFrame, dims: Sequence[str] = model.KEYED_FIELDS, keep=("timestamp",)):
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("key")) for d in dims])
    return events.select(*keep, F.inline(pairs))


def hourly_rollup(events: DataFrame) -> DataFrame:
    """hour_start, dimension, key, inventory_count: valid events per UTC hour and key."""
    return (
        _long(events)
        .groupBy(hour_start("timestamp").alias("hour_start"), "dimension", "key")
        .agg(F.count(F.lit(1)).cast("double").alias("inventory_count"))
    )


def top_keys_per_minute(counts: DataFrame, k: int = 5) -> DataFrame:
    """The k busiest keys of each dimension and minute; ties go to the smaller key.

    ``row_number() <= k`` lets Spark insert a group limit before the shuffle, so each task sends
    at most k rows per (minute, dimension) instead of all its keys.
    """
    w = Window.partitionBy("window_start", "dimension").orderBy(
        F.col("inventory_count").desc(), F.col("key").asc()
    )
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("window_start", "dimension", F.col("rank").cast("int"), "key", "inventory_count")
    )


def peak_minute_per_key(counts: DataFrame) -> DataFrame:
    """Per key: the minute with its highest count (earliest on ties), that count and the total."""
    order = F.struct(F.col("inventory_count"), -F.unix_micros("window_start"))
    return counts.groupBy("dimension", "key").agg(
        F.max_by("window_start", order).alias("peak_window_start"),
        F.max("inventory_count").alias("peak_count"),
        F.sum("inventory_count").alias("total_count"),
    )


def key_activity_profile(events: DataFrame) -> DataFrame:
    """Per key: first and last message timestamp, active minutes and events.

    Counted in two mergeable steps (per minute, then per key) instead of a count-distinct, so a
    hot key is reduced map-side at both steps.
    """
    per_minute = (
        _long(events)
        .groupBy("dimension", "key", minute_start("timestamp").alias("minute"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )
    return per_minute.groupBy("dimension", "key").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.count(F.lit(1)).alias("active_minutes"),
        F.sum("n").alias("events"),
    )


def new_keys_per_hour(events: DataFrame) -> DataFrame:
    """hour_start, dimension, new_keys: keys whose first valid event falls in that hour."""
    first = _long(events).groupBy("dimension", "key").agg(F.min("timestamp").alias("first_seen"))
    return first.groupBy(hour_start("first_seen").alias("hour_start"), "dimension").agg(
        F.count(F.lit(1)).alias("new_keys")
    )


def distinct_keys_per_minute(counts: DataFrame) -> DataFrame:
    """window_start, dimension, distinct_keys: the minute counts already hold one row per key."""
    return counts.groupBy("window_start", "dimension").agg(F.count(F.lit(1)).alias("distinct_keys"))


def key_share_per_dimension(events: DataFrame) -> DataFrame:
    """dimension, key, events, share: each key's fraction of all valid events.

    The denominator is one number per dimension (five rows), joined back by broadcast; the key
    table itself is never gathered into one task.
    """
    per_key = _long(events).groupBy("dimension", "key").agg(F.count(F.lit(1)).alias("events"))
    totals = per_key.groupBy("dimension").agg(F.sum("events").alias("_total"))
    return per_key.join(F.broadcast(totals), "dimension").select(
        "dimension", "key", "events", (F.col("events") / F.col("_total")).alias("share")
    )


def dimension_sum_check(events: DataFrame, counts: DataFrame) -> DataFrame:
    """Per minute: valid events and the sum of each dimension's key counts (all six equal)."""
    valid = events.groupBy(minute_start("timestamp").alias("window_start")).agg(
        F.count(F.lit(1)).alias("valid_events")
    )
    names = {
        "tagId": "tag_sum",
        "channelId": "channel_sum",
        "adsSourceId": "ads_source_sum",
        "publisherChannelId": "publisher_channel_sum",
        "connectionId": "connection_sum",
    }
    sums = counts.groupBy("window_start").agg(
        *[
            F.sum(F.when(F.col("dimension") == d, F.col("inventory_count"))).cast("long").alias(n)
            for d, n in names.items()
        ]
    )
    return valid.join(sums, "window_start", "full").select(
        "window_start",
        F.coalesce("valid_events", F.lit(0)).cast("long").alias("valid_events"),
        *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in names.values()],
    )


PERCENTILES = (50, 90, 99)


def count_histogram(counts: DataFrame) -> DataFrame:
    """dimension, value, freq: how many (minute, key) groups have each count."""
    return counts.groupBy("dimension", F.col("inventory_count").alias("value")).agg(
        F.count(F.lit(1)).alias("freq")
    )


def exact_count_percentiles(counts: DataFrame, percentiles: Sequence[int] = PERCENTILES) -> DataFrame:
    """Per dimension: groups, the p-th percentiles and the largest count.

    The p-th percentile is the smallest count c such that at least p percent of the values are
    at most c. It is read off the cumulative histogram with integer arithmetic, so it is exact;
    the histogram has one row per distinct count value, not one per group.
    """
    hist = count_histogram(counts)
    running = Window.partitionBy("dimension").orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    hist = hist.withColumn("cum", F.sum("freq").over(running)).withColumn(
        "n", F.sum("freq").over(Window.partitionBy("dimension"))
    )
    return hist.groupBy("dimension").agg(
        F.max("n").cast("long").alias("groups"),
        *[
            F.min(F.when(F.col("cum") * 100 >= F.col("n") * p, F.col("value")))
            .cast("double")
            .alias(f"p{p}")
            for p in percentiles
        ],
        F.max("value").cast("double").alias("max_count"),
    )


def approx_count_percentiles(
    counts: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 10000
) -> DataFrame:
    """Per dimension: exact groups and approximate percentiles with rank error 1/accuracy."""
    fractions = F.array(*[F.lit(p / 100.0) for p in percentiles])
    agg = counts.groupBy("dimension").agg(
        F.count(F.lit(1)).alias("groups"),
        F.percentile_approx("inventory_count", fractions, accuracy).alias("_p"),
    )
    return agg.select(
        "dimension",
        "groups",
        *[F.col("_p")[i].cast("double").alias(f"p{p}") for i, p in enumerate(percentiles)],
    )


def approx_distinct_per_minute(events: DataFrame, field: str = "connectionId", rsd: float = 0.01):
    """window_start and an HyperLogLog++ estimate of distinct ids per minute."""
    return events.groupBy(minute_start("timestamp").alias("window_start")).agg(
        F.approx_count_distinct(field, rsd).cast("double").alias("distinct_connections_est")
    )


def approx_heavy_hitters(
    events: DataFrame,
    field: str = "tagId",
    report_share: float = 0.015,
    max_items: int = 10000,
) -> DataFrame:
    """hour_start, <field>, est_count: ids whose estimated share of the hour is at least
    ``report_share``, from a mergeable frequent-items sketch of bounded size.

    Each hour's sketch tracks at most ``max_items`` ids, so memory does not grow with traffic;
    an estimate never undercounts and overcounts by at most a small fraction of the hour.
    At most 1 / report_share ids can pass the cut, so asking the sketch for that many (plus
    slack) loses none of them.
    """
    k = int(2 / report_share) + 1
    per_hour = events.groupBy(hour_start("timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.expr(f"approx_top_k({field}, {k}, {max_items})").alias("_top"),
    )
    return (
        per_hour.select("hour_start", "_n", F.explode("_top").alias("_t"))
        .where(F.col("_t.count") >= F.col("_n") * report_share)
        .select(
            "hour_start",
            F.col("_t.item").alias(field),
            F.col("_t.count").cast("double").alias("est_count"),
        )
    )


def minute_series_bounds(tag_counts: DataFrame, field: str) -> DataFrame:
    return tag_counts.groupBy(field).agg(
        F.min("window_start").alias("_first"), F.max("window_start").alias("_last")
    )


def dense_minute_series(tag_counts: DataFrame, field: str = "tagId") -> DataFrame:
    """Gap-free minute series per id: every minute from its first to its last active minute.

    The zero rows are generated per id and merged with the counts by one aggregation (a union,
    not a join), so the shuffle is keyed by (id, minute) and a hot id spreads over its minutes.
    """
    bounds = minute_series_bounds(tag_counts, field)
    zeros = bounds.select(
        field,
        F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MINUTE"))).alias("window_start"),
        F.lit(0.0).alias("inventory_count"),
    )
    active = tag_counts.select(field, "window_start", "inventory_count")
    return (
        active.unionByName(zeros)
        .groupBy(field, "window_start")
        .agg(F.sum("inventory_count").alias("inventory_count"))
    )


def robust_spikes(
    tag_counts: DataFrame, field: str = "tagId", threshold: float = 5.0, min_minutes: int = 10
) -> DataFrame:
    """Minutes whose count exceeds the id's median by more than ``threshold`` robust deviations.

    Over each id's dense series (zeros included), m is the median and d the median absolute
    deviation; a minute is flagged when its count > m + threshold * max(d, 1). Both medians are
    exact ``percentile`` aggregates over (value, frequency) histograms, so the zero minutes are
    counted without being materialised.
    """
    bounds = minute_series_bounds(tag_counts, field).select(
        field,
        (
            (F.unix_seconds("_last") - F.unix_seconds("_first")) / 60 + 1
        ).cast("long").alias("_span"),
    )
    hist = tag_counts.groupBy(field, F.col("inventory_count").alias("value")).agg(
        F.count(F.lit(1)).alias("freq")
    )
    active = hist.groupBy(field).agg(F.sum("freq").alias("_active"))
    zeros = bounds.join(active, field).select(
        field, F.lit(0.0).alias("value"), (F.col("_span") - F.col("_active")).alias("freq")
    ).where(F.col("freq") > 0)
    full = hist.unionByName(zeros)
    med = full.groupBy(field).agg(F.percentile("value", 0.5, F.col("freq")).alias("median"))
    dev = (
        full.join(med, field)
        .select(field, F.abs(F.col("value") - F.col("median")).alias("dv"), "freq")
        .groupBy(field)
        .agg(F.percentile("dv", 0.5, F.col("freq")).alias("deviation"))
    )
    stats = med.join(dev, field).join(bounds, field).where(F.col("_span") >= min_minutes)
    limit: Column = F.col("median") + threshold * F.greatest(F.col("deviation"), F.lit(1.0))
    return (
        tag_counts.join(stats, field)
        .where(F.col("inventory_count") > limit)
        .select(
            field,
            "window_start",
            "inventory_count",
            F.col("median").cast("double"),
            F.col("deviation").cast("double"),
        )
    )


def hourly_forecast(
    events: DataFrame, as_of_hour, field: str = "tagId", decay: float = 0.5
) -> DataFrame:
    """Forecast each id's inventory for the hour after ``as_of_hour``.

    The forecast is an exponentially weighted mean of the id's hourly totals from its first
    active hour up to ``as_of_hour`` (hours without events count as zero), with weight
    ``decay ** age``. Numerator and denominator are sums, so the whole forecast is one mergeable
    aggregation per id; the zero hours enter only through the closed-form weight total.
    """
    hourly = (
        events.where(F.col("timestamp") < F.lit(as_of_hour) + F.expr("INTERVAL 1 HOUR"))
        .groupBy(field, hour_start("timestamp").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    age = ((F.unix_seconds(F.lit(as_of_hour)) - F.unix_seconds("hour")) / 3600).cast("long")
    per_id = hourly.groupBy(field).agg(
        F.sum(F.col("n") * F.pow(F.lit(decay), age)).alias("_num"),
        F.max(age).alias("_oldest"),
        F.sum(F.when(age == 0, F.col("n")).otherwise(0)).alias("last_hour_inventory"),
    )
    hours = F.col("_oldest") + 1
    weight_total = (1 - F.pow(F.lit(decay), hours)) / (1 - decay)
    return per_id.select(
        field,
        (F.lit(as_of_hour) + F.expr("INTERVAL 1 HOUR")).alias("forecast_hour_start"),
        (F.col("_num") / weight_total).alias("forecast_inventory"),
        hours.cast("long").alias("hours_observed"),
        F.col("last_hour_inventory").cast("double"),
    )


def events_per_minute(classified_records: DataFrame) -> DataFrame:
    """window_start, valid_events, invalid_messages (skipped literal nulls are neither)."""
    return classified_records.groupBy(minute_start("timestamp").alias("window_start")).agg(
        F.count_if(F.col("status") == "valid").alias("valid_events"),
        F.count_if(F.col("status") == "invalid").alias("invalid_messages"),
    )


CUBE_FIELDS = ("publisherId", "channelId", "adsSourceId")


def inventory_cube(events: DataFrame, fields: Sequence[str] = CUBE_FIELDS) -> DataFrame:
    """hour_start, level, the ids and inventory_count for every subset of ``fields``.

    ``level`` names the fields of the subset, joined by commas; ids outside it are null. An absent id
    inside the subset is a group of its own. Events are counted once at the finest level, and only
    those counts are fanned out to the other levels.
    """
    finest = events.groupBy(hour_start("timestamp").alias("hour_start"), *fields).agg(
        F.count(F.lit(1)).alias("n")
    )
    subsets = [s for size in range(len(fields) + 1) for s in combinations(fields, size)]
    levels = F.array(
        *[
            F.struct(
                F.lit(",".join(s)).alias("level"),
                *[(F.col(f) if f in s else F.lit(None).cast("string")).alias(f) for f in fields],
            )
            for s in subsets
        ]
    )
    return (
        finest.select("hour_start", "n", F.inline(levels))
        .groupBy("hour_start", "level", *fields)
        .agg(F.sum("n").cast("double").alias("inventory_count"))
    )
