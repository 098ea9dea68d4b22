"""Audits of the stored report documents (the five collections exported together).

A document keeps its id in the field named by its collection and has no window bounds; its
minute is the one before the minute of ``createdAt``. Retried writes stored some documents two
or three times with the same content and ``createdAt`` but a different ``_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally import model
from adtally.functions.time_buckets import hour_start, minute_start

WRITE_IDENTITY = ("collection", "key", "inventory_count", "createdAt")


def document_key(collection: Column | None = None) -> Column:
    """The id of a document: the value of the field named by its collection."""
    coll = F.col("collection") if collection is None else collection
    return F.coalesce(
        *[F.when(coll == F.lit(c), F.col(f)) for c, f in model.COLLECTION_TO_FIELD.items()]
    )


def collection_field(collection: Column) -> Column:
    """Collection name -> event field name (tag -> tagId, ...)."""
    expr = None
    for c, f in model.COLLECTION_TO_FIELD.items():
        expr = (F.when if expr is None else expr.when)(collection == F.lit(c), F.lit(f))
    return expr


def report_documents(counts: DataFrame, created_at: Column | None = None) -> DataFrame:
    """collection, key, inventory_count, createdAt: the documents of minute counts.

    ``createdAt`` is the end of the minute in epoch milliseconds, which a repeated run gives again,
    unless ``created_at`` says otherwise (a live sink may stamp the wall clock). Window bounds are not
    stored.
    """
    collection = F.coalesce(
        *[F.when(F.col("dimension") == f, F.lit(c)) for f, c in model.FIELD_TO_COLLECTION.items()]
    )
    created = F.unix_millis("window_end") if created_at is None else created_at
    return counts.select(
        collection.alias("collection"), "key", "inventory_count", created.alias("createdAt")
    )


def keyed_documents(docs: DataFrame) -> DataFrame:
    return docs.select("_id", "collection", document_key().alias("key"), "inventory_count", "createdAt")


def distinct_writes(docs: DataFrame) -> DataFrame:
    """One row per write: retried copies (equal collection, key, count and createdAt) once."""
    return keyed_documents(docs).select(*WRITE_IDENTITY).distinct()


def stored_totals(docs: DataFrame) -> DataFrame:
    """collection, key, documents, inventory_total over distinct writes."""
    return distinct_writes(docs).groupBy("collection", "key").agg(
        F.count(F.lit(1)).alias("documents"),
        F.sum("inventory_count").alias("inventory_total"),
    )


def retried_duplicates(docs: DataFrame) -> DataFrame:
    """Writes stored more than once: the group, its size and its ``_id`` values in order."""
    return (
        keyed_documents(docs)
        .groupBy(*WRITE_IDENTITY)
        .agg(F.count(F.lit(1)).alias("copies"), F.sort_array(F.collect_list("_id")).alias("ids"))
        .where(F.col("copies") >= 2)
    )


def documents_per_minute(docs: DataFrame) -> DataFrame:
    """collection, write_minute, documents (all rows) and distinct_documents (copies once)."""
    per_write = (
        keyed_documents(docs)
        .withColumn("write_minute", minute_start(F.timestamp_millis("createdAt")))
        .groupBy("collection", "write_minute", "key", "inventory_count", "createdAt")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_write.groupBy("collection", "write_minute").agg(
        F.sum("n").alias("documents"), F.count(F.lit(1)).alias("distinct_documents")
    )


def documents_to_minute_counts(docs: DataFrame) -> DataFrame:
    """window_start, dimension, key, inventory_count rebuilt from distinct writes.

    A document is written shortly after its minute ends, so it belongs to the minute before
    the minute holding ``createdAt``.
    """
    writes = distinct_writes(docs)
    return writes.groupBy(
        (minute_start(F.timestamp_millis("createdAt")) - F.expr("INTERVAL 1 MINUTE")).alias(
            "window_start"
        ),
        collection_field(F.col("collection")).alias("dimension"),
        "key",
    ).agg(F.sum("inventory_count").alias("inventory_count"))


def reconcile_with_recount(docs: DataFrame, events: DataFrame) -> DataFrame:
    """Stored totals vs a recount of valid events, per (dimension, key), with the difference."""
    stored = (
        distinct_writes(docs)
        .groupBy(collection_field(F.col("collection")).alias("dimension"), "key")
        .agg(F.sum("inventory_count").alias("stored"))
    )
    pairs = F.array(
        *[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("key")) for d in model.KEYED_FIELDS]
    )
    recount = (
        events.select(F.inline(pairs))
        .groupBy("dimension", "key")
        .agg(F.count(F.lit(1)).cast("double").alias("recounted"))
    )
    s, r = stored.alias("s"), recount.alias("r")
    joined = s.join(
        r, (F.col("s.dimension") == F.col("r.dimension")) & F.col("s.key").eqNullSafe(F.col("r.key")), "full"
    )
    stored_v = F.coalesce(F.col("s.stored"), F.lit(0.0))
    recount_v = F.coalesce(F.col("r.recounted"), F.lit(0.0))
    return joined.select(
        F.coalesce(F.col("s.dimension"), F.col("r.dimension")).alias("dimension"),
        F.when(F.col("s.dimension").isNotNull(), F.col("s.key")).otherwise(F.col("r.key")).alias("key"),
        stored_v.alias("stored"),
        recount_v.alias("recounted"),
        (stored_v - recount_v).alias("difference"),
    )


def inventory_per_publisher(docs: DataFrame, events: DataFrame) -> DataFrame:
    """publisherId, publisher_channels, inventory_total of the stored publisherChannel documents.

    Documents never keep the publisher. A publisher channel belongs to the publisher seen with it in
    most events (on a tie, the smallest id); channels that belong to nobody share a null publisher.
    """
    seen = (
        events.where(F.col("publisherId").isNotNull())
        .groupBy("publisherChannelId", "publisherId")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    owners = seen.groupBy(F.col("publisherChannelId").alias("key")).agg(
        F.min(F.struct(-F.col("n"), "publisherId"))["publisherId"].alias("publisherId")
    )
    per_channel = (
        distinct_writes(docs.where(F.col("collection") == "publisherChannel"))
        .groupBy("key")
        .agg(F.sum("inventory_count").alias("total"))
    )
    return per_channel.join(owners, "key", "left").groupBy("publisherId").agg(
        F.count("key").alias("publisher_channels"), F.sum("total").alias("inventory_total")
    )


def write_lag(docs: DataFrame, writes: DataFrame) -> DataFrame:
    """Per collection and minute: documents written and their mean, 95th-percentile and longest lag.

    The lag runs from the end of the minute to the store's confirmation. Lines shipped twice count
    once; lines without a stored document, and documents without a line, don't count.
    """
    lag = (F.unix_millis("written_at") - F.unix_millis("window_end")).cast("double")
    lines = writes.distinct().select(F.col("document_id").alias("_id"), "window_end", lag.alias("lag"))
    return (
        lines.join(docs.select("_id", "collection"), "_id")
        .groupBy("collection", "window_end")
        .agg(
            F.count(F.lit(1)).alias("documents"),
            F.avg("lag").alias("mean_lag_ms"),
            F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY lag)").alias("p95_lag_ms"),
            F.max("lag").alias("max_lag_ms"),
        )
    )


def hourly_documents(docs: DataFrame, writes: DataFrame) -> DataFrame:
    """collection, key, hour_start, inventory_count, minutes: the documents of each id and hour as one.

    Retried copies count once. The write log knows the end of the minute that a document counts (the
    earliest, if its lines differ); a document without a line was written in the minute behind it.
    """
    ends = writes.groupBy(F.col("document_id").alias("_id")).agg(F.min("window_end").alias("window_end"))
    once = keyed_documents(docs).join(ends, "_id", "left").groupBy(*WRITE_IDENTITY).agg(
        F.min("window_end").alias("window_end")
    )
    end = F.coalesce("window_end", minute_start(F.timestamp_millis("createdAt")))
    return (
        once.withColumn("minute", end - F.expr("INTERVAL 1 MINUTE"))
        .groupBy("collection", "key", hour_start("minute").alias("hour_start"))
        .agg(F.sum("inventory_count").alias("inventory_count"), F.countDistinct("minute").alias("minutes"))
    )
