"""Writing the reports: collection documents, batched delivery, keyed upserts and backfills.

Every job writes into a fresh folder under the shared checkpoint root and returns what it
stored, read back from there.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtally import model
from adtally.functions import json_events as J
from adtally.operators import counts as C
from adtally.operators import documents as D
from adtally.operators import requests as Q
from adtally.operators import validate as V
from adtally.operators.bursts import corrected_counts, with_test_events
from adtally.plans.topic_reports import events
from adtally.session import new_run_dir, path_exists, stored
from adtally.sources import topic as S
from adtally.sources.tables import (
    read_dimension_map,
    read_document_writes,
    read_report_documents,
    read_report_requests,
    read_topic_messages,
)
from adtally.streaming import delivery

COUNT_KEY = ("window_start", "dimension", "key")
_HOURLY_SCHEMA = T.StructType([*model.COUNTS_SCHEMA.fields, T.StructField("hour", T.TimestampType())])


def _sink_collection(field: str):
    collection = model.FIELD_TO_COLLECTION[field]

    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        folder = f"{new_run_dir(spark, f'sink-{collection}')}/collections"
        counts = C.dimension_counts(events(spark, data_dir, (field,)), field)
        named = counts.withColumnRenamed(field, "key").withColumn("dimension", F.lit(field))
        delivery.deliver(D.report_documents(named), folder=folder)
        return delivery.read_delivered(spark, folder).select(
            F.col("key").alias(field), "inventory_count", "createdAt"
        )

    job.__name__ = f"sink_{collection}_documents"
    job.__doc__ = (
        f"Insert the {collection} collection: one document per {field} and minute, in batches of "
        "at most 1,000 documents or one second, a failed batch retried up to three times."
    )
    return job


sink_tag_documents = _sink_collection("tagId")
sink_channel_documents = _sink_collection("channelId")
sink_ads_source_documents = _sink_collection("adsSourceId")
sink_publisher_channel_documents = _sink_collection("publisherChannelId")
sink_connection_documents = _sink_collection("connectionId")


def report_document_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five collections' documents in one output, one folder per collection.

    The reported fields and their collections come from the field map (its keyed rows). That
    table has one row per id field and does not grow, so it is broadcast.
    """
    fields = read_dimension_map(spark, data_dir).where(F.col("keyed")).select(
        F.col("field").alias("dimension"), "collection"
    )
    counts = C.minute_counts(events(spark, data_dir))
    docs = counts.join(F.broadcast(fields), "dimension").select(
        "collection", "key", "inventory_count", F.unix_millis("window_end").alias("createdAt")
    )
    target = os.path.join(new_run_dir(spark, "document-shapes"), "collections")
    docs.write.mode("overwrite").partitionBy("collection").parquet(target)
    return spark.read.parquet(target).select("collection", "key", "inventory_count", "createdAt")


def batched_retried_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver every report document, all five collections, through the batched and retried
    writer, and return what arrived (collection, key, inventory_count, createdAt)."""
    folder = f"{new_run_dir(spark, 'delivery')}/collections"
    counts = C.minute_counts(events(spark, data_dir, model.KEYED_FIELDS))
    delivery.deliver(D.report_documents(counts), folder=folder)
    return delivery.read_delivered(spark, folder)


# Archive --------------------------------------------------------------------------------------

_ARCHIVE_KEY = ("collection", "key", "hour_start")
_ARCHIVE_SCHEMA = "key string, hour_start timestamp, inventory_count double, minutes bigint, revision int, collection string"


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The archived documents, each as its latest revision has it."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], _ARCHIVE_SCHEMA)
    latest = F.max(F.struct("revision", "inventory_count", "minutes")).alias("latest")
    found = spark.read.schema(_ARCHIVE_SCHEMA).parquet(folder).groupBy(*_ARCHIVE_KEY).agg(latest)
    return found.select(*_ARCHIVE_KEY, "latest.inventory_count", "latest.minutes", "latest.revision")


def add_to_archive(spark: SparkSession, folder: str, documents: DataFrame) -> None:
    """Archive hourly documents: those that are new or changed become the next revision.

    Nothing is rewritten, and archiving the same documents again adds nothing.
    """
    archived = read_archive(spark, folder)
    columns = [*_ARCHIVE_KEY, "inventory_count", "minutes"]
    changed = stored(documents.select(*columns).subtract(archived.select(*columns)), "archive-changes")
    if not changed.isEmpty():
        revision = F.coalesce(archived.agg(F.max("revision")).scalar() + 1, F.lit(0)).cast("int")
        changed.withColumn("revision", revision).write.mode("append").partitionBy("collection").parquet(folder)


def archive_report_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the stored collections as one document per id and hour, without retried copies."""
    folder = f"{new_run_dir(spark, 'archive')}/collections"
    documents = read_report_documents(spark, data_dir)
    add_to_archive(spark, folder, D.hourly_documents(documents, read_document_writes(spark, data_dir)))
    return read_archive(spark, folder).drop("revision")


def correct_test_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the minute reports without the start-up test events; return the counts that change."""
    counts = stored(corrected_counts(with_test_events(events(spark, data_dir))), "burst-counts")
    reports = counts.where(F.col("corrected_count") > 0).select(
        *COUNT_KEY, "window_end", F.col("corrected_count").alias("inventory_count")
    )
    reports.write.partitionBy("dimension").parquet(f"{new_run_dir(spark, 'corrected-reports')}/counts")
    return counts.where(F.col("test_count") > 0)


# Keyed count table ---------------------------------------------------------------------------


def upsert_counts(spark: SparkSession, table: str, batch: DataFrame) -> None:
    """Upsert count rows into a table keyed on (window_start, dimension, key).

    The table is partitioned by hour; only the hours a batch touches are rewritten (dynamic
    partition overwrite). Within them, rows whose key is in the batch are replaced by the
    batch's rows, so replaying a batch leaves the table as it was.
    """
    batch = batch.withColumn("hour", F.date_trunc("hour", "window_start"))
    if path_exists(spark, table):
        hours = batch.select("hour").distinct()
        existing = spark.read.parquet(table).join(hours, "hour", "left_semi")
        kept = existing.join(batch.select(*COUNT_KEY), list(COUNT_KEY), "left_anti")
        merged = kept.unionByName(batch.select(*existing.columns))
    else:
        merged = batch
    staging = table + "-staging-" + datetime.now(timezone.utc).strftime("%Y%m%d%H%M%S%f")
    merged.write.mode("overwrite").parquet(staging)
    (
        spark.read.parquet(staging)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("hour")
        .parquet(table)
    )


def idempotent_count_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the minute counts hour by hour into an empty keyed table, then replay every
    second hour's batch as a retried write would; return the final table.

    The counts are stored once, in one folder per hour, so that each batch reads only its own. The
    hours are read back to the driver to write the batches in order, as a streaming writer would.
    """
    run = new_run_dir(spark, "upsert")
    table, source = f"{run}/counts", f"{run}/batches"
    counts = C.minute_counts(events(spark, data_dir, model.KEYED_FIELDS))
    counts.withColumn("hour", F.date_trunc("hour", "window_start")).write.partitionBy("hour").parquet(source)
    by_hour = spark.read.schema(_HOURLY_SCHEMA).parquet(source)
    hours = [r["hour"] for r in by_hour.select("hour").distinct().orderBy("hour").collect()]
    batches = [by_hour.where(F.col("hour") == F.lit(h)).drop("hour") for h in hours]
    for b in batches:
        upsert_counts(spark, table, b)
    for b in batches[1::2]:
        upsert_counts(spark, table, b)
    if not path_exists(spark, table):
        return spark.createDataFrame([], model.COUNTS_SCHEMA)
    return spark.read.parquet(table).select(*[f.name for f in model.COUNTS_SCHEMA.fields])


BACKFILL_START = "2026-05-04 08:00:00"
BACKFILL_END = "2026-05-04 09:00:00"


def _in_range(column: str, start: str, end: str) -> Column:
    """Whether a time lies in [start, end), both read as UTC whatever the session's time zone."""
    lo, hi = (datetime.fromisoformat(t).replace(tzinfo=timezone.utc) for t in (start, end))
    return (F.col(column) >= F.lit(lo)) & (F.col(column) < F.lit(hi))


def replace_minutes(
    spark: SparkSession, table: str, recount: DataFrame, start: str, end: str
) -> None:
    """Replace the minutes in [start, end) of a stored count table with ``recount``.

    Minutes outside the range are untouched: only the hour partitions overlapping the range
    are rewritten, keeping their rows outside the range. Rerunning gives the same table.
    """
    in_range = _in_range("window_start", start, end)
    stored = spark.read.parquet(table)
    lo, hi = (F.lit(datetime.fromisoformat(t).replace(tzinfo=timezone.utc)) for t in (start, end))
    touched_hours = (F.col("hour") >= F.date_trunc("hour", lo)) & (F.col("hour") < hi)
    keep = stored.where(touched_hours & ~in_range)
    fresh = recount.where(in_range).withColumn("hour", F.date_trunc("hour", "window_start"))
    merged = keep.unionByName(fresh.select(*keep.columns))
    name = F.date_format("hour", "yyyy-MM-dd HH:mm:ss").alias("name")
    touched = stored.where(touched_hours).select("hour", name).distinct().collect()
    staging = table + "-staging-" + datetime.now(timezone.utc).strftime("%Y%m%d%H%M%S%f")
    merged.write.mode("overwrite").parquet(staging)
    (
        spark.read.parquet(staging)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("hour")
        .parquet(table)
    )
    # An hour that the recount leaves without rows is not in the merged table, so it is cleared here.
    filled = {r["hour"] for r in spark.read.parquet(staging).select("hour").distinct().collect()}
    nothing = spark.read.parquet(staging).drop("hour").limit(0)
    for hour in touched:
        if hour["hour"] not in filled:
            nothing.write.mode("overwrite").parquet(f"{table}/hour={hour['name'].replace(':', '%3A')}")


def backfill_time_range(
    spark: SparkSession, data_dir: str, start: str = BACKFILL_START, end: str = BACKFILL_END
) -> DataFrame:
    """Recount [start, end) from the retained topic and replace those minutes in the stored
    counts (rebuilt from the stored documents); return the stored rows of the range."""
    table = os.path.join(new_run_dir(spark, "backfill"), "counts")
    stored = D.documents_to_minute_counts(read_report_documents(spark, data_dir)).select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 MINUTE")).alias("window_end"),
        "dimension",
        "key",
        "inventory_count",
    )
    stored.withColumn("hour", F.date_trunc("hour", "window_start")).write.partitionBy(
        "hour"
    ).parquet(table)
    # The range is filtered before the messages are decoded, so that it prunes the scan.
    retained = read_topic_messages(spark, data_dir).where(_in_range("timestamp", start, end))
    recount = C.minute_counts(V.valid_events(retained, fields=model.KEYED_FIELDS))
    replace_minutes(spark, table, recount, start, end)
    return (
        spark.read.parquet(table)
        .where(_in_range("window_start", start, end))
        .select(*[f.name for f in model.COUNTS_SCHEMA.fields])
    )


# Ingest side ---------------------------------------------------------------------------------


def requests_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn logged report requests into topic messages.

    Keeps only POST /reports/report requests, quarantines those that cannot form an event
    (non_scalar or missing_key) and publishes the accepted events as unkeyed gzip JSON messages
    to a topic folder; returns seq, arrival_ts and the published value.
    """
    root = new_run_dir(spark, "ingest")
    reports = Q.report_requests(read_report_requests(spark, data_dir))
    assessed = Q.with_acceptance(reports).checkpoint()
    accepted = assessed.where(F.col("reason").isNull()).select(
        "seq", "arrival_ts", J.encode_event().alias("value")
    )
    assessed.where(F.col("reason").isNotNull()).select("seq", "arrival_ts", "reason", "url").write.parquet(
        os.path.join(root, "quarantine")
    )
    S.publish(accepted, folder=os.path.join(root, "topic"))
    return accepted
