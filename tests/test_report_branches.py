"""Single-id reports and sinks, late events, and comparisons between stored and recounted events."""

import datetime as dt
from collections import Counter

import brute_force as B
import pytest
from helpers import normalise_rows, spark_rows
from pyspark.sql import functions as F

from adtally import model
from adtally.operators import requests as Q
from adtally.operators.rollups import hourly_forecast
from adtally.plans import audits, documents, sinks, topic_reports
from adtally.sources.tables import read_report_requests

BRANCHES = [
    ("tagId", topic_reports.count_by_tag, sinks.sink_tag_documents),
    ("channelId", topic_reports.count_by_channel, sinks.sink_channel_documents),
    ("adsSourceId", topic_reports.count_by_ads_source, sinks.sink_ads_source_documents),
    ("publisherChannelId", topic_reports.count_by_publisher_channel, sinks.sink_publisher_channel_documents),
    ("connectionId", topic_reports.count_by_connection, sinks.sink_connection_documents),
]


@pytest.mark.parametrize("field,report,sink", BRANCHES, ids=[b[0] for b in BRANCHES])
def test_branch_and_its_collection(spark, data_dir_odd, field, report, sink):
    counts = Counter((B.minute_of(e["timestamp"]), e[field]) for e in B.valid_events(data_dir_odd))
    minute = dt.timedelta(minutes=1)
    want = [(m, m + minute, k, float(n)) for (m, k), n in counts.items()]
    assert spark_rows(report(spark, data_dir_odd)) == normalise_rows(want)
    stored = [(k, n, int(end.timestamp() * 1000)) for _, end, k, n in want]
    assert spark_rows(sink(spark, data_dir_odd)) == normalise_rows(stored)


def test_reconciliation_with_a_recount(spark, data_dir_odd):
    recounted = Counter((d, e[d]) for e in B.valid_events(data_dir_odd) for d in B.KEYED)
    stored = Counter()
    for r in documents.stored_document_totals(spark, data_dir_odd).collect():
        stored[(model.COLLECTION_TO_FIELD[r["collection"]], r["key"])] += r["inventory_total"]
    want = [
        (*k, float(stored[k]), float(recounted[k]), float(stored[k] - recounted[k]))
        for k in stored.keys() | recounted.keys()
    ]
    assert spark_rows(documents.reconcile_documents_with_topic(spark, data_dir_odd)) == normalise_rows(want)


def test_requests_next_to_messages(spark, data_dir_odd):
    accepted = Q.accepted_events(Q.report_requests(read_report_requests(spark, data_dir_odd)))
    # Epoch seconds, because collected timestamps carry no time zone.
    arrivals = accepted.select(F.unix_seconds("arrival_ts")).collect()
    requests = Counter(r[0] // 60 * 60 for r in arrivals)
    messages = Counter(int(B.minute_of(e["timestamp"]).timestamp()) for e in B.valid_events(data_dir_odd))
    want = [
        (m * 1_000_000, requests[m], messages[m], requests[m] - messages[m])
        for m in requests.keys() | messages.keys()
    ]
    assert spark_rows(audits.requests_vs_messages_per_minute(spark, data_dir_odd)) == normalise_rows(want)


def test_forecast_against_the_held_out_hour(spark, data_dir_small):
    hour = dt.datetime(2026, 5, 4, 9, tzinfo=dt.timezone.utc)
    events = topic_reports.events(spark, data_dir_small, ("tagId",))
    forecast = {r["tagId"]: r["forecast_inventory"] for r in hourly_forecast(events, hour).collect()}
    held_out = Counter(
        e["tagId"] for e in B.valid_events(data_dir_small)
        if hour + dt.timedelta(hours=1) <= e["timestamp"] < hour + dt.timedelta(hours=2)
    )
    tags = forecast.keys() | held_out.keys()
    error = sum(abs(forecast.get(t, 0) - held_out[t]) for t in tags)
    nothing_known = sum(abs(sum(held_out.values()) / len(tags) - held_out[t]) for t in tags)
    assert error < nothing_known
    assert abs(sum(forecast.values()) / sum(held_out.values()) - 1) < 0.5


def test_events_are_shuffled_once_for_last_seen_ids(spark, data_dir_small):
    plan = topic_reports.last_seen_attributes(spark, data_dir_small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_events_are_shuffled_once_for_flat_results(spark, data_dir_small):
    plan = topic_reports.flat_results(spark, data_dir_small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_partial_counts_are_merged_where_they_were_made(spark, data_dir_small):
    plan = topic_reports.merge_partial_counts(spark, data_dir_small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # one for each side's events
