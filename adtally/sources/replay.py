"""A stored topic delivered as a broker would: every partition in order of offset, part by part."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally import model
from adtally.session import path_exists

AFTER_THE_END = timedelta(hours=1)


def _even_starts(parts: int) -> Column:
    """Of one topic partition, the first offset of each part, and the offset behind the last part."""
    size = F.ceil((F.max("offset") - F.min("offset") + 1) / parts)
    return F.array(*[F.min("offset") + n * size for n in range(parts + 1)])


def _starts_by_time(export: DataFrame, parts: int) -> Column:
    """The same for parts of equal duration."""
    at, end = F.unix_micros("timestamp"), F.max("offset") + 1
    first, last = export.agg(F.min(at), F.max(at)).first()
    cuts = [] if last is None else [first + (last - first) * n // parts for n in range(1, parts)]
    return F.array(F.min("offset"), *[F.coalesce(F.min(F.when(at >= cut, F.col("offset"))), end) for cut in cuts], end)


def replay_in_order(
    export: DataFrame,
    root: str,
    handle: Callable[[DataFrame, int, DataFrame | None], None],
    parts: int,
    stop_after: int | None = None,
    by_time: bool = False,
) -> None:
    """Stream a topic export to ``handle(messages, batch, clock)`` in ``parts`` micro-batches.

    The export's files may hold the records in any order and more than once. A part takes an equal range
    of offsets from each partition and reads it in place, so copies of a record always come together.
    ``by_time`` makes the parts equal in duration instead: a part begins, in each partition, at the first offset
    stamped at or after the part's start, so late messages come in the part in which they were sent.
    After the last part comes a batch without messages whose clock shows an hour after the last message;
    before, clock is null. The stream's checkpoint under ``root`` remembers the parts that are done: a
    run that was stopped, as ``stop_after`` does after so many parts, goes on behind them when it is called
    again with the same ``root``.
    """
    spark: SparkSession = export.sparkSession
    plan = f"{root}/plan"
    if not path_exists(spark, f"{plan}/_SUCCESS"):
        starts = _starts_by_time(export, parts) if by_time else _even_starts(parts)
        bounds = export.groupBy("topic", "partition").agg(starts.alias("starts"), F.max("timestamp").alias("last"))
        bounds.coalesce(1).write.parquet(plan)
    partitions = spark.read.parquet(plan)  # one row per topic partition
    done = -1

    def deliver(numbers: DataFrame, batch: int) -> None:
        nonlocal done
        part = numbers.agg(F.max("value")).first()[0]
        if part < parts:
            start, stop = (F.col("starts")[n] for n in (part, part + 1))
            ranges = partitions.select("topic", "partition", start.alias("start"), stop.alias("stop"))
            lowest, highest = ranges.agg(F.min("start"), F.max("stop")).first()
            # The literal bounds reach the scan and skip row groups; the join is exact.
            inside = export.where((F.col("offset") >= F.lit(lowest)) & (F.col("offset") < F.lit(highest)))
            own = inside.join(ranges, ["topic", "partition"]).where(
                (F.col("offset") >= F.col("start")) & (F.col("offset") < F.col("stop"))
            )
            handle(own.select(*model.TOPIC_SCHEMA.fieldNames()), batch, None)
        elif part == parts:
            clock = partitions.agg((F.max("last") + F.lit(AFTER_THE_END)).alias("timestamp"))
            handle(export.limit(0), batch, clock)
        done = part

    last = parts if stop_after is None else stop_after - 1
    while done < last:
        numbers = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
        query = numbers.writeStream.option("checkpointLocation", f"{root}/state").foreachBatch(deliver)
        query.trigger(availableNow=True).start().awaitTermination()
