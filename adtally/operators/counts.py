"""Minute counts: the heart of the reports.

Each valid event adds 1 to (minute, dimension, key) for each counted id. All five dimensions come
from one scan: the ids are unpivoted into one long (dimension, key) column pair and counted by a
single aggregation, which Spark runs as a partial count before the shuffle and a final count
after it. A hot key therefore costs one partial row per input partition, not one row per event.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally import model
from adtally.functions.time_buckets import minute_window


def _ids_struct() -> Column:
    return F.struct(*[F.col(f) for f in model.EVENT_FIELDS])


def _event_order() -> Column:
    """Arrival order of an event: message timestamp, then partition, then offset."""
    return F.struct(F.col("timestamp"), F.col("partition"), F.col("offset"))


def long_events(
    events: DataFrame,
    dims: Sequence[str] = model.KEYED_FIELDS,
    keep: Sequence[str] = (),
    duration: str = model.WINDOW,
) -> DataFrame:
    """One row per (event, dimension): window, dimension name, key and the ``keep`` columns.

    The fan-out is a generator inside the scan stage (no shuffle); each event yields one row
    per counted id.
    """
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("key")) for d in dims])
    return events.select(
        minute_window("timestamp", duration).alias("window"), *keep, F.inline(pairs)
    )


def _finish(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return counts.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *[c for c in group_cols if c != "window"],
    )


def minute_counts(
    events: DataFrame,
    dims: Sequence[str] = model.KEYED_FIELDS,
    duration: str = model.WINDOW,
) -> DataFrame:
    """window_start, window_end, dimension, key, inventory_count (double): all dimensions, one pass."""
    counted = (
        long_events(events, dims, duration=duration)
        .groupBy("window", "dimension", "key")
        .agg(F.count(F.lit(1)).cast("double").alias("inventory_count"))
    )
    return _finish(counted, ["window", "dimension", "key", "inventory_count"])


def dimension_counts(events: DataFrame, field: str, duration: str = model.WINDOW) -> DataFrame:
    """window_start, window_end, <field>, inventory_count: one branch of the minute report."""
    counted = (
        events.select(minute_window("timestamp", duration).alias("window"), field)
        .groupBy("window", field)
        .agg(F.count(F.lit(1)).cast("double").alias("inventory_count"))
    )
    return _finish(counted, ["window", field, "inventory_count"])


def _events_by_minute(
    events: DataFrame, dims: Sequence[str], duration: str, keep: Sequence[str] = ()
) -> DataFrame:
    """One row per (distinct record, dimension), with all rows of a window in one partition.

    Copies are removed and all dimensions counted where the events are, so that events are shuffled once,
    and not again for each dimension.
    """
    window = minute_window("timestamp", duration)
    together = events.select("*", window.start.alias("window_start"), window.end.alias("window_end"))
    together = together.repartition("window_start").distinct()
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("key")) for d in dims])
    return together.select("window_start", "window_end", *keep, F.inline(pairs))


def whole_minute_counts(
    events: DataFrame,
    dims: Sequence[str] = model.KEYED_FIELDS,
    duration: str = model.WINDOW,
) -> DataFrame:
    """The minute counts of events that may hold copies of a record, which count once."""
    fields = ["timestamp", *model.RECORD_KEY, *dims]
    return _events_by_minute(events.select(*fields), dims, duration).groupBy(
        "window_start", "window_end", "dimension", "key"
    ).agg(F.count(F.lit(1)).cast("double").alias("inventory_count"))


def last_seen_counts(
    events: DataFrame,
    dims: Sequence[str] = model.KEYED_FIELDS,
    duration: str = model.WINDOW,
) -> DataFrame:
    """Minute counts that also carry the six ids of the group's last event.

    The last event is the one with the highest (timestamp, partition, offset); its ids replace
    earlier ones entirely, so an absent publisherId stays null. Copies of a record count once.
    """
    carried = [*model.EVENT_FIELDS, "timestamp", "partition", "offset"]
    long = _events_by_minute(events, dims, duration, carried)
    counted = long.groupBy("window_start", "window_end", "dimension", "key").agg(
        F.count(F.lit(1)).cast("double").alias("inventory_count"),
        F.max_by(_ids_struct(), _event_order()).alias("last"),
    )
    return counted.select(
        "window_start",
        "window_end",
        "dimension",
        "key",
        "inventory_count",
        *[F.col(f"last.{f}").alias(f) for f in model.EVENT_FIELDS],
    )


def merge_partial_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two partial count tables of the same minutes.

    Counts are added; the last-seen ids come from the left row when there is one, else from
    the right, as an accumulator merge keeps its own side. One shuffle on the count key.
    """
    cols = ["window_start", "window_end", "dimension", "key", "inventory_count", *model.EVENT_FIELDS]
    both = left.select(*cols, F.lit(1).alias("_side")).unionByName(
        right.select(*cols, F.lit(0).alias("_side"))
    )
    merged = both.groupBy("window_start", "window_end", "dimension", "key").agg(
        F.sum("inventory_count").alias("inventory_count"),
        F.max_by(_ids_struct(), F.col("_side")).alias("ids"),
    )
    return merged.select(
        "window_start",
        "window_end",
        "dimension",
        "key",
        "inventory_count",
        *[F.col(f"ids.{f}").alias(f) for f in model.EVENT_FIELDS],
    )


def flat_results(last_seen: DataFrame) -> DataFrame:
    """The printed/sunk result shape: dimension, window_start, the last event's ids, inventory."""
    return last_seen.select(
        "dimension",
        "window_start",
        *model.EVENT_FIELDS,
        F.col("inventory_count").alias("inventory"),
    )
