"""Batch readers for the raw inputs of the reporting system.

Every reader takes the folder that holds the tables and returns a DataFrame with an explicit
schema, so a job never depends on schema inference and column pruning and filter pushdown
reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from adtally import model


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event topic as exported from the broker: one row per message read (copies included)."""
    return spark.read.schema(model.TOPIC_SCHEMA).parquet(table_path(data_dir, "topic_messages"))


def read_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ad server's request log (lines shipped twice appear twice)."""
    return spark.read.schema(model.REQUEST_SCHEMA).parquet(table_path(data_dir, "report_requests"))


def read_report_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents stored by earlier reporting runs, the five collections exported together."""
    return spark.read.schema(model.DOCUMENT_SCHEMA).parquet(table_path(data_dir, "report_documents"))


def read_document_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sinks' write log: one line per stored document (lines shipped twice appear twice)."""
    return spark.read.schema(model.WRITE_SCHEMA).parquet(table_path(data_dir, "document_writes"))


def read_dimension_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six ids: request parameter, event field, collection, keyed flag and position."""
    return spark.read.parquet(table_path(data_dir, "dimension_map"))
