"""Live minute counts that stay right when events arrive late, be it by days.

Nothing is held open in memory. Each micro-batch appends the partial counts of its own events to a
count store, whichever minutes they belong to, and readers add them up. A minute is published once
every partition of the topic has passed its end; an event that comes later still adds to it, so the
published count is corrected and no event is lost. What one batch hands to the next is one row per
partition: how far it has been read, and the latest time seen in it.

The source must deliver each partition in order of offset, as a broker does. A record behind the
point read so far is then a copy, whatever its age, and no record keys are kept.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtally import model
from adtally.functions.time_buckets import minute_start
from adtally.operators import validate as V
from adtally.operators.counts import long_events
from adtally.operators.ordering import with_previous_max
from adtally.session import path_exists

PARTITION = ("topic", "partition")
COUNT_KEY = ("window_start", "window_end", "dimension", "key")
IDLE_AFTER = "1 minute"
MERGE_EVERY = 100

LIVE_COUNTS_SCHEMA = T.StructType(
    [*model.COUNTS_SCHEMA.fields, T.StructField("late_count", T.DoubleType())]
)
_RECORD = [f for f in model.TOPIC_SCHEMA.fields if f.name in (*model.RECORD_KEY, "timestamp")]
PROGRESS_SCHEMA = T.StructType(
    [
        *_RECORD[:2],
        T.StructField("next_offset", T.LongType()),
        *[T.StructField(c, T.TimestampType()) for c in ("reached", "heard_at", "passed")],
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    [*_RECORD, T.StructField("reason", T.StringType()), T.StructField("value", T.BinaryType())]
)
SAMPLE_SCHEMA = T.StructType(
    [T.StructField("status", T.StringType()), *_RECORD, T.StructField("value", T.BinaryType())]
)
# A batch's folder, and which attempt at the batch wrote it.
_FOLDERS = [T.StructField("batch", T.LongType()), T.StructField("attempt", T.StringType())]


class InvalidMessage(Exception):
    """The message that stopped a job, and the number of valid events before it."""

    def __init__(self, topic: str, partition: int, offset: int, reason: str, valid_before: int):
        super().__init__(f"invalid message in {topic}/{partition}@{offset}: {reason}")
        self.place = (topic, partition, offset, reason, valid_before)


def _totals() -> list:
    return [F.sum(c).alias(c) for c in ("inventory_count", "late_count")]


@dataclass(frozen=True)
class CountStore:
    """The minute counts of one reporting job, under a folder of shared storage.

    ``counts`` holds the partial counts of each batch, ``merged`` the sums of all batches up to one, and
    ``quarantine`` the invalid messages. With ``sample_size``, ``sample`` holds so many records of each status:
    a look at the events themselves that leaves the counts as they are. With ``stop_on_invalid``, a batch that
    holds an invalid message raises InvalidMessage and counts nothing. ``progress`` has one row per topic partition and batch; it is
    written last and names the attempt whose files count. Files are only ever added: what a stopped run
    left half done is never read, and the store's own retention rules may remove it.
    """

    spark: SparkSession
    folder: str
    sample_size: int = 0
    stop_on_invalid: bool = False

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        schema = T.StructType([*schema.fields, *_FOLDERS])
        path = f"{self.folder}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def _write(self, rows: DataFrame, name: str, batch: int, attempt: str) -> None:
        rows.write.parquet(f"{self.folder}/{name}/batch={batch}/attempt={attempt}")

    def _last_batch(self) -> int:
        """The last batch that is complete; -1 before the first."""
        return self._read("progress", PROGRESS_SCHEMA).agg(F.coalesce(F.max("batch"), F.lit(-1))).first()[0]

    def _complete(self, name: str, schema: T.StructType) -> DataFrame:
        """Rows that complete batches wrote, with their batch."""
        attempts = self._read("progress", PROGRESS_SCHEMA).select("batch", "attempt").distinct()
        return self._read(name, schema).join(attempts, ["batch", "attempt"], "left_semi").drop("attempt")

    def add(
        self, messages: DataFrame, batch: int, *, clock: DataFrame | None = None, idle_after: str = IDLE_AFTER
    ) -> None:
        """Count one micro-batch of topic records; a batch that was counted before is passed over.

        ``clock`` has the time marks (column timestamp) that came with the batch. A partition from which
        nothing was heard for ``idle_after`` is taken to have passed all earlier times, so that an idle
        topic, or an idle partition, doesn't keep minutes from being published.
        """
        last = self._last_batch()
        if last >= batch:
            return
        attempt = f"run-{uuid.uuid4().hex}"
        before = self._read("progress", PROGRESS_SCHEMA).where(F.col("batch") == last)
        before = before.select(*PROGRESS_SCHEMA.fieldNames())
        new = _new_records(messages, before).persist()
        try:
            if self.stop_on_invalid:
                self._stop_at_invalid(new)
            self._write(_partial_counts(new), "counts", batch, attempt)
            invalid = new.where(F.col("status") == V.INVALID).select(*QUARANTINE_SCHEMA.fieldNames())
            self._write(invalid, "quarantine", batch, attempt)
            if self.sample_size:
                self._write(_sampled(new, messages, self.sample_size), "sample", batch, attempt)
            if batch % MERGE_EVERY == MERGE_EVERY - 1:
                own = self._read("counts", LIVE_COUNTS_SCHEMA).where(F.col("attempt") == attempt)
                merged = self._partial_counts().unionByName(own.drop("batch", "attempt"))
                self._write(merged.groupBy(*COUNT_KEY).agg(*_totals()), "merged", batch, attempt)
            self._write(_progress(before, new, clock, idle_after), "progress", batch, attempt)
        finally:
            new.unpersist()

    def _stop_at_invalid(self, records: DataFrame) -> None:
        """Raise for the batch's first invalid message, if there is one.

        A record arrives at the latest time in its partition so far; records that arrive together are taken by
        topic, partition and offset.
        """
        timed = with_previous_max(records, "offset", "timestamp", PARTITION)
        arrival = F.greatest("timestamp", "_prev_max", "reached").alias("arrival")
        ordered = timed.select("status", "reason", F.struct(arrival, *model.RECORD_KEY).alias("at"))
        first = ordered.where(F.col("status") == V.INVALID).agg(F.min(F.struct("at", "reason")).alias("first"))
        stop = first.first()["first"]
        if stop is None:
            return
        before = ordered.where((F.col("status") == V.VALID) & (F.col("at") < first.select("first.at").scalar()))
        counted = self._partial_counts().where(F.col("dimension") == model.KEYED_FIELDS[0])
        earlier = counted.agg(F.coalesce(F.sum("inventory_count"), F.lit(0))).first()[0]
        at = stop["at"]
        raise InvalidMessage(at["topic"], at["partition"], at["offset"], stop["reason"], int(earlier) + before.count())

    def _partial_counts(self) -> DataFrame:
        """The latest sums, and the partial counts of the batches since."""
        merged = self._complete("merged", LIVE_COUNTS_SCHEMA)
        upto = merged.agg(F.coalesce(F.max("batch"), F.lit(-1))).first()[0]
        since = self._complete("counts", LIVE_COUNTS_SCHEMA).where(F.col("batch") > upto)
        return merged.where(F.col("batch") == upto).unionByName(since).drop("batch")

    def counts(self) -> DataFrame:
        """The published minutes, each with every event that has arrived for it.

        late_count counts the events that came behind a record stamped after their minute's end.
        """
        progress = self._read("progress", PROGRESS_SCHEMA).where(F.col("batch") == self._last_batch())
        published = F.col("window_end") <= progress.agg(F.min("passed")).scalar()
        return self._partial_counts().where(published).groupBy(*COUNT_KEY).agg(*_totals())

    def quarantine(self) -> DataFrame:
        """Invalid messages with their reason and the bytes received."""
        return self._complete("quarantine", QUARANTINE_SCHEMA).drop("batch")

    def sample(self) -> DataFrame:
        """status (valid, skipped or an invalid message's reason), topic, partition, offset, timestamp, value.

        The same records are drawn however the topic was cut into batches.
        """
        return _drawn(self._complete("sample", SAMPLE_SCHEMA).drop("batch"), self.sample_size)


def _drawn(records: DataFrame, size: int) -> DataFrame:
    """Of each status, the records whose names have the smallest MD5 digests.

    The smallest of several parts are among the smallest of each part, so samples can be merged.
    """
    digest = F.md5(F.concat_ws("/", *model.RECORD_KEY).cast("binary"))
    order = Window.partitionBy("status").orderBy(digest)
    return records.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= size).drop("_rank")


def _sampled(records: DataFrame, messages: DataFrame, size: int) -> DataFrame:
    """A batch's sample. Values are fetched for the drawn records only, so that none is sorted."""
    status = F.coalesce("reason", "status").alias("status")
    drawn = _drawn(records.select(status, *model.RECORD_KEY), size)  # size rows for each of six statuses
    found = messages.select(*model.RECORD_KEY, "timestamp", "value").join(F.broadcast(drawn), list(model.RECORD_KEY))
    return found.select(*SAMPLE_SCHEMA.fieldNames()).distinct()


def _new_records(messages: DataFrame, before: DataFrame) -> DataFrame:
    """The batch's records that were not read before, once each, decoded in one pass.

    ``reached`` is the latest time seen in their partition before the batch.
    """
    classified = V.classify_messages(messages).withColumn(
        "value", F.when(F.col("status") == V.INVALID, F.col("value"))
    )
    records = V.keep_rows(
        classified,
        F.col("status").isNotNull(),
        [*model.RECORD_KEY, "timestamp", "status", "reason", "value", *model.KEYED_FIELDS],
    )
    known = records.join(before.select(*PARTITION, "next_offset", "reached"), list(PARTITION), "left")
    return known.where(F.col("offset") >= F.coalesce("next_offset", F.col("offset"))).drop("next_offset").distinct()


def _partial_counts(records: DataFrame) -> DataFrame:
    """Counts of the batch's valid events per minute, dimension and key, with the late ones.

    Whether an event is late depends on the first record behind its minute's end in its partition. There is
    one such record per partition and minute, so no partition is ever sorted as a whole.
    """
    keys = [*PARTITION, "minute"]
    records = records.withColumn("minute", minute_start("timestamp"))
    firsts = records.groupBy(*keys).agg(F.min("offset").alias("first"))
    later = Window.partitionBy(*PARTITION).orderBy(F.desc("minute")).rowsBetween(Window.unboundedPreceding, -1)
    over = firsts.select(*keys, F.min("first").over(later).alias("over_at"))
    late = (F.col("offset") > F.col("over_at")) | (F.col("reached") >= F.col("minute") + F.expr("INTERVAL 1 MINUTE"))
    events = records.where(F.col("status") == V.VALID).join(over, keys)
    counted = long_events(events.withColumn("late", late), keep=["late"]).groupBy("window", "dimension", "key").agg(
        F.count(F.lit(1)).cast("double").alias("inventory_count"),
        F.count_if("late").cast("double").alias("late_count"),
    )
    return counted.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "dimension", "key", "inventory_count", "late_count",
    )


def _progress(before: DataFrame, records: DataFrame, clock: DataFrame | None, idle_after: str) -> DataFrame:
    """How far each partition has come after this batch; one without new records stays known."""
    mark = F.lit(None).cast("timestamp") if clock is None else clock.agg(F.max("timestamp")).scalar()
    heard = (
        records.groupBy(*PARTITION)
        .agg((F.max("offset") + 1).alias("next_offset"), F.max("timestamp").alias("reached"))
        .withColumn("heard_at", F.coalesce(mark, F.col("reached")))
    )
    known = before.select(*heard.columns).unionByName(heard).groupBy(*PARTITION).agg(
        *[F.max(c).alias(c) for c in ("next_offset", "reached", "heard_at")]
    )
    quiet = mark - F.expr(f"INTERVAL {idle_after}")
    passed = F.when(F.col("heard_at") <= quiet, F.greatest("reached", quiet)).otherwise(F.col("reached"))
    return known.withColumn("passed", passed).coalesce(1)  # one row per topic partition
