"""Jobs over the stored report documents. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally import model
from adtally.operators import documents as D
from adtally.plans.topic_reports import events
from adtally.sources.tables import read_document_writes, read_report_documents

# DuckDB SQL stating the same results over the raw tables (used as a cross-check in tests).
DOCUMENT_KEY_SQL = """CASE collection WHEN 'tag' THEN tagId WHEN 'channel' THEN channelId
  WHEN 'adsSource' THEN adsSourceId WHEN 'publisherChannel' THEN publisherChannelId
  WHEN 'connection' THEN connectionId END"""

STORED_DOCUMENT_TOTALS_SQL = f"""
SELECT collection, key, count(*) AS documents, sum(inventory_count) AS inventory_total
FROM (SELECT DISTINCT collection, {DOCUMENT_KEY_SQL} AS key, inventory_count, createdAt
      FROM report_documents) w
GROUP BY collection, key
"""

RETRIED_DOCUMENT_DUPLICATES_SQL = f"""
SELECT collection, key, inventory_count, createdAt, count(*) AS copies, list_sort(list(_id)) AS ids
FROM (SELECT _id, collection, {DOCUMENT_KEY_SQL} AS key, inventory_count, createdAt
      FROM report_documents) d
GROUP BY collection, key, inventory_count, createdAt
HAVING count(*) >= 2
"""

DOCUMENTS_PER_COLLECTION_MINUTE_SQL = f"""
SELECT collection, write_minute, sum(n) AS documents, count(*) AS distinct_documents
FROM (SELECT collection, time_bucket(INTERVAL 1 MINUTE, make_timestamp(createdAt * 1000)) AS write_minute,
             {DOCUMENT_KEY_SQL} AS key, inventory_count, createdAt, count(*) AS n
      FROM report_documents GROUP BY ALL) w
GROUP BY collection, write_minute
"""

DOCUMENTS_TO_MINUTE_COUNTS_SQL = f"""
SELECT time_bucket(INTERVAL 1 MINUTE, make_timestamp(createdAt * 1000)) - INTERVAL 1 MINUTE AS window_start,
       CASE collection WHEN 'tag' THEN 'tagId' WHEN 'channel' THEN 'channelId'
         WHEN 'adsSource' THEN 'adsSourceId' WHEN 'publisherChannel' THEN 'publisherChannelId'
         WHEN 'connection' THEN 'connectionId' END AS dimension,
       key, sum(inventory_count) AS inventory_count
FROM (SELECT DISTINCT collection, {DOCUMENT_KEY_SQL} AS key, inventory_count, createdAt
      FROM report_documents) w
GROUP BY ALL
"""

COLLECTION_WRITE_LAG_SQL = """
SELECT collection, window_end, count(*) AS documents, avg(lag) AS mean_lag_ms,
       quantile_disc(lag, 0.95) AS p95_lag_ms, max(lag) AS max_lag_ms
FROM (SELECT document_id, window_end, CAST(epoch_ms(written_at) - epoch_ms(window_end) AS DOUBLE) AS lag
      FROM (SELECT DISTINCT * FROM document_writes) w) l
JOIN report_documents d ON d._id = l.document_id
GROUP BY collection, window_end
"""


def stored_document_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored inventory per collection and key, retried inserts counted once."""
    return D.stored_totals(read_report_documents(spark, data_dir))


def retried_document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that a retried write stored more than once, with their ids."""
    return D.retried_duplicates(read_report_documents(spark, data_dir))


def documents_per_collection_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents written per collection and minute, raw and with retried copies removed."""
    return D.documents_per_minute(read_report_documents(spark, data_dir))


def documents_to_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long minute-count table rebuilt from stored documents."""
    return D.documents_to_minute_counts(read_report_documents(spark, data_dir))


def reconcile_documents_with_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored report totals compared with a recount of the retained topic, per dimension and key."""
    counted = events(spark, data_dir, model.KEYED_FIELDS)
    return D.reconcile_with_recount(read_report_documents(spark, data_dir), counted)


def stored_inventory_per_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored inventory per publisher, found through the publisher channels seen on the topic."""
    seen = events(spark, data_dir, ("publisherId", "publisherChannelId"))
    return D.inventory_per_publisher(read_report_documents(spark, data_dir), seen)


def collection_write_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after each minute's end its documents are written, per collection."""
    return D.write_lag(read_report_documents(spark, data_dir), read_document_writes(spark, data_dir))
