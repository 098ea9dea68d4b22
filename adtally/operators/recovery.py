"""Finding and repairing lost inventory: events that never arrived, that were quarantined for a
stray field, or that stopped coming."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally import model
from adtally.functions.time_buckets import hour_start
from adtally.operators import validate as V

RESEND_CHUNK = 10_000


def lost_events(requested: DataFrame, received: DataFrame) -> DataFrame:
    """The six ids, requests, messages, lost: ids requested more often than received.

    Both sides are counted by one aggregation over their union, so that a hot combination is
    reduced before the shuffle and an absent publisherId equals another absent one.
    """
    ids = list(model.EVENT_FIELDS)
    both = requested.select(*ids, F.lit(1).alias("r"), F.lit(0).alias("m")).union(
        received.select(*ids, F.lit(0), F.lit(1))
    )
    counted = both.groupBy(*ids).agg(F.sum("r").alias("requests"), F.sum("m").alias("messages"))
    return counted.where(F.col("requests") > F.col("messages")).withColumn(
        "lost", F.col("requests") - F.col("messages")
    )


def repeated(rows: DataFrame, times: str, chunk: int = RESEND_CHUNK) -> DataFrame:
    """Each row as often as its column ``times`` says, without ever building one long array."""
    full = F.sequence(F.lit(0).cast("long"), F.floor((F.col(times) - 1) / chunk))
    parts = rows.withColumn("_part", F.explode(full))
    size = F.least(F.lit(chunk), F.col(times) - F.col("_part") * chunk).cast("int")
    return parts.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), size))).drop("_part", "_copy")


def _scalar_id(value) -> str | None:
    if isinstance(value, bool):
        return "true" if value else "false"
    return None if value is None else value.encode("utf-8", "replace").decode("utf-8")


def _ids_beside_other_members(text: str) -> dict | None:
    """The six ids of a JSON object with extra members; null if an id is missing or not a scalar."""
    decoder = json.JSONDecoder(parse_int=str, parse_float=str)
    members, _ = decoder.raw_decode(text.lstrip(" \t\r\n"))
    ids = {f: members.get(f) for f in model.EVENT_FIELDS}
    if any(isinstance(v, (dict, list)) for v in ids.values()):
        return None
    if any(ids[f] is None for f in model.KEYED_FIELDS):
        return None
    return {f: _scalar_id(v) for f, v in ids.items()}


@F.pandas_udf(model.EVENT_SCHEMA)
def _recovered_ids(texts: pd.Series) -> pd.DataFrame:
    found = [_ids_beside_other_members(t) or {} for t in texts]
    return pd.DataFrame(found, columns=list(model.EVENT_FIELDS), dtype=object)


def recovered_events(messages: DataFrame) -> DataFrame:
    """Events of messages whose only fault is a field outside the event schema.

    Other members may hold nested objects that repeat the names of ids, which no regular expression
    over the message can tell apart. The few messages quarantined for an unknown field are therefore
    decoded by a vectorised Python function, after copies are removed; all others stay in the JVM.
    """
    record = ["topic", "partition", "offset", "timestamp"]
    stray = V.keep_rows(
        V.classify_messages(messages), F.col("reason") == "unknown_field", [*record, "value"]
    )
    decoded = V.distinct_records(stray).select(
        *record, _recovered_ids(F.col("value").cast("string")).alias("ids")
    )
    return decoded.select(*record, "ids.*").where(F.col("tagId").isNotNull())


def silent_keys(events: DataFrame, field: str) -> DataFrame:
    """<field>, last_seen, silent_seconds, longest_gap_seconds: ids silent for longer than ever.

    A hot id's timestamps are never ordered in one task: gaps are found within each hour of an id,
    then between the last and first timestamps of its successive hours.
    """
    moments = events.groupBy(field, "timestamp").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "hour", hour_start("timestamp")
    )
    micros = F.unix_micros("timestamp")
    inside = Window.partitionBy(field, "hour").orderBy("timestamp")
    hours = (
        moments.withColumn("gap", micros - F.lag(micros).over(inside))
        .groupBy(field, "hour")
        .agg(
            F.sum("n").alias("n"),
            F.max("gap").alias("gap"),
            F.min("timestamp").alias("first"),
            F.max("timestamp").alias("last"),
        )
    )
    across = Window.partitionBy(field).orderBy("hour")
    between = F.unix_micros("first") - F.unix_micros(F.lag("last").over(across))
    keys = (
        hours.withColumn("gap", F.greatest("gap", between))
        .groupBy(field)
        .agg(
            F.sum("n").alias("n"),
            F.coalesce(F.max("gap"), F.lit(0)).alias("gap"),
            F.max("last").alias("last_seen"),
        )
    )
    now = keys.agg(F.max("last_seen")).scalar()
    silence = F.unix_micros(now) - F.unix_micros("last_seen")
    return keys.where((F.col("n") >= 2) & (silence > F.col("gap"))).select(
        field,
        "last_seen",
        (silence / 1e6).alias("silent_seconds"),
        (F.col("gap") / 1e6).alias("longest_gap_seconds"),
    )
