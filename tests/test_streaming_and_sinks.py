"""Streaming replays, sinks and delivery: stored results equal the batch reports."""

import datetime as dt
import time

import pytest
from helpers import spark_rows
from pyspark.sql import functions as F
from adtally.operators import validate as V
from adtally.plans import sinks, topic_reports
from adtally.sources.tables import read_topic_messages


def _t(minute, second=0):
    return dt.datetime(2024, 1, 1, 0, minute, second, tzinfo=dt.timezone.utc)


def test_fail_mode_raises_on_invalid_and_passes_clean_input(spark, data_dir_small):
    classified = V.classify_messages(read_topic_messages(spark, data_dir_small))
    with pytest.raises(Exception, match="invalid message"):
        V.fail_on_invalid(classified).count()
    clean = classified.where(F.col("status") != V.INVALID)
    assert V.fail_on_invalid(clean).count() == clean.count()


def test_sink_documents_and_shapes(spark, data_dir_small):
    counts = topic_reports.count_all_dimensions(spark, data_dir_small)
    for field, job in [("tagId", sinks.sink_tag_documents), ("connectionId", sinks.sink_connection_documents)]:
        want = counts.where(F.col("dimension") == field).select(
            "key", "inventory_count", F.unix_millis("window_end")
        )
        assert spark_rows(job(spark, data_dir_small)) == spark_rows(want)
    shapes = sinks.report_document_shapes(spark, data_dir_small)
    assert shapes.count() == counts.count()
    delivered = sinks.batched_retried_delivery(spark, data_dir_small)
    assert spark_rows(delivered) == spark_rows(shapes)


def test_upsert_is_idempotent_and_backfill_replaces_range(spark, data_dir_small):
    counts = topic_reports.count_all_dimensions(spark, data_dir_small)
    assert spark_rows(sinks.idempotent_count_upsert(spark, data_dir_small)) == spark_rows(counts)
    start, end = "2026-05-04 08:00:00", "2026-05-04 09:00:00"
    got = sinks.backfill_time_range(spark, data_dir_small, start, end)
    want = counts.where(
        (F.col("window_start") >= F.to_timestamp(F.lit(start)))
        & (F.col("window_start") < F.to_timestamp(F.lit(end)))
    )
    assert spark_rows(got) == spark_rows(want)


def test_result_tap_prints_each_result(spark, data_dir_small, tmp_path):
    lines = tmp_path / "results"

    def tap(rows):
        with lines.open("a") as out:
            out.writelines(f"{r['dimension']}\n" for r in rows)

    results = topic_reports.flat_results(spark, data_dir_small, tap)
    assert len(lines.read_text().splitlines()) == results.count()
    assert spark_rows(results) == spark_rows(topic_reports.flat_results(spark, data_dir_small))
