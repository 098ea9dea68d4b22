"""Audits of the ids themselves: profiles, look-alike variants and publisher relations."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtally import model
from adtally.operators.components import connected_components
from adtally.session import stored

_EDGE_WS = "[ \\t\\r\\n]"


def _long_all(events: DataFrame, fields=model.EVENT_FIELDS) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(f).alias("dimension"), F.col(f).alias("key")) for f in fields])
    return events.select(F.inline(pairs))


def id_profile(events: DataFrame) -> DataFrame:
    """Per event field: present, empty, padded, non-ASCII, longest length and distinct ids.

    Counted per distinct id first, so the per-field step sees one row per id (mergeable, no
    count-distinct over raw events).
    """
    per_id = _long_all(events).groupBy("dimension", "key").agg(F.count(F.lit(1)).alias("n"))
    key = F.col("key")

    def weighted(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("long")

    return per_id.groupBy("dimension").agg(
        weighted(key.isNotNull()).alias("present"),
        weighted(key == "").alias("empty_ids"),
        weighted(key.rlike(f"^{_EDGE_WS}|{_EDGE_WS}\\z")).alias("padded"),
        weighted(key.rlike("[^\\x00-\\x7F]")).alias("non_ascii"),
        F.max(F.length(key)).cast("int").alias("max_length"),
        F.count(key).alias("distinct_ids"),
    )


@F.pandas_udf(T.StringType())
def id_normal_form(ids: pd.Series) -> pd.Series:
    """NFC, leading/trailing spaces, tabs, CR and LF removed, lower case."""
    return ids.map(
        lambda s: None if s is None else unicodedata.normalize("NFC", s).strip(" \t\r\n").lower()
    )


def id_text_variants(events: DataFrame) -> DataFrame:
    """Ids of one field that differ only in spacing, case or Unicode form.

    The normal form is computed once per distinct id (a vectorised pandas UDF over the id
    table, which is far smaller than the event stream); grouping stays in Spark.
    """
    per_id = (
        _long_all(events)
        .where(F.col("key").isNotNull())
        .groupBy("dimension", "key")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_id.withColumn("normal_form", id_normal_form("key"))
        .groupBy("dimension", "normal_form")
        .agg(
            F.sort_array(F.collect_list("key")).alias("variants"),
            F.sum("n").alias("events"),
        )
        .where(F.size("variants") >= 2)
    )


def publisher_channel_conflicts(events: DataFrame) -> DataFrame:
    """publisherChannelId, publisher_ids, events: channels reported under several publishers."""
    pairs = (
        events.where(F.col("publisherId").isNotNull())
        .groupBy("publisherChannelId", "publisherId")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        pairs.groupBy("publisherChannelId")
        .agg(
            F.sort_array(F.collect_list("publisherId")).alias("publisher_ids"),
            F.sum("n").alias("events"),
        )
        .where(F.size("publisher_ids") >= 2)
    )


def publisher_groups(events: DataFrame) -> DataFrame:
    """publisherId, group_id, group_size: publishers linked, transitively, by shared channels.

    Every publisher is linked to the least publisher of each of its channels, which connects the same
    publishers as all pairs would; the group id is the least publisher of the group.
    """
    seen = stored(
        events.where(F.col("publisherId").isNotNull()).select("publisherId", "publisherChannelId").distinct(),
        "publisher-channels",
    )
    least = seen.groupBy("publisherChannelId").agg(F.min("publisherId").alias("least"))
    links = seen.join(least, "publisherChannelId").select("publisherId", "least").distinct()
    found = connected_components(links).withColumnRenamed("node", "publisherId")
    groups = seen.select("publisherId").distinct().join(found, "publisherId", "left").select(
        "publisherId", F.coalesce("component", "publisherId").alias("group_id")
    )
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select("publisherId", "group_id", "group_size")
