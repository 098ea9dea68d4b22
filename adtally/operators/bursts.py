"""Start-up test events: long runs of identical events that are no inventory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from adtally import model
from adtally.functions.time_buckets import hour_start
from adtally.session import stored

RUN_PAUSE_SECONDS = 15
LEAST_RUN = 50


def with_test_events(events: DataFrame, pause: int = RUN_PAUSE_SECONDS, least: int = LEAST_RUN) -> DataFrame:
    """The six ids, timestamp, n (equal events at that time) and is_test.

    A run is a longest series of events with the same six ids, each at most ``pause`` seconds behind the
    one before; events in runs of ``least`` or more are test events. No task orders all events of a hot
    combination: runs are found within each hour, and only their ends are compared from hour to hour.
    """
    ids = list(model.EVENT_FIELDS)
    moments = events.groupBy(*ids, "timestamp").agg(F.count(F.lit(1)).alias("n"))
    limit = pause * 1_000_000

    def begins(start: str, end: str, order: WindowSpec) -> Column:
        return F.coalesce(F.unix_micros(start) - F.unix_micros(F.lag(end).over(order)) > limit, F.lit(True)).cast("int")

    inside = Window.partitionBy(*ids, "hour").orderBy("timestamp")
    moments = moments.withColumn("hour", hour_start("timestamp"))
    moments = moments.withColumn("begins", begins("timestamp", "timestamp", inside))
    moments = stored(moments.withColumn("part", F.sum("begins").over(inside)).drop("begins"), "event-runs")
    parts = moments.groupBy(*ids, "hour", "part").agg(
        F.sum("n").alias("n"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last")
    )
    across = Window.partitionBy(*ids).orderBy("first")
    runs = parts.withColumn("begins", begins("first", "last", across)).withColumn("run", F.sum("begins").over(across))
    runs = runs.withColumn("events", F.sum("n").over(Window.partitionBy(*ids, "run"))).where(F.col("events") >= least)
    key = [*ids, "hour", "part"]
    runs = runs.select(*[F.col(c).alias(f"run_{c}") for c in key])
    same = F.lit(True)
    for c in key:
        same = same & F.col(c).eqNullSafe(F.col(f"run_{c}"))
    return moments.join(runs, same, "left").select(*ids, "timestamp", "n", F.col("run_part").isNotNull().alias("is_test"))


def corrected_counts(marked: DataFrame) -> DataFrame:
    """reported_count, test_count and corrected_count for each minute, dimension and key."""
    pairs = F.array(
        *[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("key")) for d in model.KEYED_FIELDS]
    )
    long = marked.select(F.window("timestamp", model.WINDOW).alias("window"), "n", "is_test", F.inline(pairs))
    counted = long.groupBy("window", "dimension", "key").agg(
        F.sum("n").cast("double").alias("reported_count"),
        F.sum(F.when(F.col("is_test"), F.col("n")).otherwise(0)).cast("double").alias("test_count"),
    )
    return counted.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "dimension", "key",
        "reported_count", "test_count", (F.col("reported_count") - F.col("test_count")).alias("corrected_count"),
    )
