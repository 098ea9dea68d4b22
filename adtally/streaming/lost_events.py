"""Alerts for report requests whose events never reach the topic, while both are still streaming.

An event answers a request with the same six ids if it is stamped at most five minutes before or after
the request's arrival. Comparing every request with every event of its ids would grow with the square of a
hot combination. Instead, events are reduced to the first and last of each combination and span of five
minutes. Any event of a request's own span answers it, and otherwise only the last event of the span before
and the first of the span behind can.

Each micro-batch is joined as a whole, with what earlier ones left open. No row is kept in a state store.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtally import model
from adtally.session import path_exists

TOLERANCE_MINUTES = 5
LATENESS_MINUTES = 30
_MINUTE = 60_000_000
_ANY = 1 << 62

REQUEST, EVENT, MARK = "request", "event", "mark"
_IDS = model.EVENT_SCHEMA.fields
# at: microseconds of a request's arrival, an event's timestamp or a time mark.
SEEN_SCHEMA = T.StructType(
    [T.StructField("kind", T.StringType()), T.StructField("seq", T.LongType()), T.StructField("at", T.LongType()), *_IDS]
)
LOST_SCHEMA = T.StructType([*model.REQUEST_SCHEMA.fields[:2], *_IDS])
_PROGRESS = "asked long, heard long, attempt string, batch long"


def seen_rows(rows: DataFrame, kind: str, time: str) -> DataFrame:
    """Requests, events or time marks in the form that LostEventStore takes."""
    return rows.select(
        F.lit(kind).alias("kind"),
        (F.col("seq") if kind == REQUEST else F.lit(None).cast("long")).alias("seq"),
        F.unix_micros(time).alias("at"),
        *[(F.lit(None).cast("string") if kind == MARK else F.col(i.name)).alias(i.name) for i in _IDS],
    )


def unanswered(requests: DataFrame, events: DataFrame, minutes: int = TOLERANCE_MINUTES) -> DataFrame:
    """The requests without an event of the same ids at most ``minutes`` away."""
    span = minutes * _MINUTE
    ids = [i.name for i in _IDS]
    own = F.floor(F.col("at") / span).alias("span")
    ends = events.groupBy(*ids, own).agg(F.min("at").alias("first"), F.max("at").alias("last"))
    answered = [
        (F.col("span") - 1, F.col("first") - span, F.lit(_ANY)),
        (F.col("span"), F.lit(-_ANY), F.lit(_ANY)),
        (F.col("span") + 1, F.lit(-_ANY), F.col("last") + span),
    ]
    names = ("_span", "_from", "_to")
    answers = ends.select(
        *[F.col(i).alias(f"_{i}") for i in ids],
        F.inline(F.array(*[F.struct(*[c.alias(n) for c, n in zip(a, names, strict=True)]) for a in answered])),
    )
    same = (own == F.col("_span")) & F.col("at").between(F.col("_from"), F.col("_to"))
    for i in ids:
        same = same & F.col(i).eqNullSafe(F.col(f"_{i}"))
    return requests.join(answers, same, "left_anti")


@dataclass(frozen=True)
class LostEventStore:
    """The lost events that were reported, and the requests and events that are still open.

    A request is reported when both streams have passed its arrival by ``minutes`` and ``lateness`` minutes.
    Later batches don't read it again, nor events that only reported requests could match. ``progress`` is
    written last and names the attempt whose files count, so a batch that comes again is reported once.
    """

    spark: SparkSession
    folder: str
    minutes: int = TOLERANCE_MINUTES
    lateness: int = LATENESS_MINUTES

    def _progress(self) -> DataFrame:
        if not path_exists(self.spark, f"{self.folder}/progress"):
            return self.spark.createDataFrame([], _PROGRESS)
        return self.spark.read.schema(_PROGRESS).parquet(f"{self.folder}/progress")

    def _passed(self, asked: int | None, heard: int | None) -> int:
        """Requests that arrived before this time are over."""
        if asked is None or heard is None:
            return -_ANY
        return min(asked, heard) - (self.lateness + self.minutes) * _MINUTE

    def add(self, rows: DataFrame, batch: int) -> None:
        """Take one micro-batch of ``seen_rows``, and report the requests that are over with it."""
        last = self._progress().orderBy(F.desc("batch")).first()
        if last and last.batch >= batch:
            return
        attempt = f"batch={batch}/attempt=run-{uuid.uuid4().hex}"
        asked, heard = (last.asked, last.heard) if last else (None, None)
        before = self._passed(asked, heard)
        is_open = (F.col("kind") != REQUEST) | (F.col("at") >= before)
        seen = rows.where(is_open)
        if last:
            earlier = self.spark.read.schema(SEEN_SCHEMA).parquet(f"{self.folder}/seen/{last.attempt}")
            near = F.col("at") >= before - self.minutes * _MINUTE
            seen = seen.unionByName(earlier.where(is_open & near & (F.col("kind") != MARK)))
        seen.write.parquet(f"{self.folder}/seen/{attempt}")
        seen = self.spark.read.schema(SEEN_SCHEMA).parquet(f"{self.folder}/seen/{attempt}")
        ends = seen.agg(*[F.max(F.when(F.col("kind") != other, F.col("at"))) for other in (EVENT, REQUEST)]).first()
        asked, heard = (max((t for t in pair if t is not None), default=None) for pair in zip(ends, (asked, heard)))
        # Lines of the log that were shipped twice count once.
        over = seen.where((F.col("kind") == REQUEST) & (F.col("at") < self._passed(asked, heard))).distinct()
        lost = unanswered(over, seen.where(F.col("kind") == EVENT), self.minutes)
        lost.select("seq", F.timestamp_micros("at").alias("arrival_ts"), *[i.name for i in _IDS]).write.parquet(
            f"{self.folder}/lost/{attempt}"
        )
        done = self.spark.createDataFrame([(asked, heard, attempt, batch)], _PROGRESS)
        done.coalesce(1).write.mode("append").parquet(f"{self.folder}/progress")

    def lost(self) -> DataFrame:
        """seq, arrival_ts and the six ids of each request that was reported."""
        attempts = [f"{self.folder}/lost/{r.attempt}" for r in self._progress().select("attempt").collect()]
        if not attempts:
            return self.spark.createDataFrame([], LOST_SCHEMA)
        return self.spark.read.schema(LOST_SCHEMA).parquet(*attempts)
