"""The archive of the collections and the removal of test events, against plain Python."""

import datetime as dt
from collections import Counter, defaultdict

import brute_force as B
import pytest
from helpers import normalise_rows, spark_rows

from adtally.operators import bursts
from adtally.operators import documents as D
from adtally.plans import sinks
from adtally.sources.tables import read_document_writes, read_report_documents

FIELD = {"tag": "tagId", "channel": "channelId", "adsSource": "adsSourceId",
         "publisherChannel": "publisherChannelId", "connection": "connectionId"}
MINUTE = dt.timedelta(minutes=1)


def _text(value):
    return value if isinstance(value, str) else None


@pytest.mark.parametrize("which", ["data_dir_small", "data_dir_odd"])
def test_archive_equals_brute_force_and_grows_only_with_changes(spark, which, request, tmp_path):
    data_dir = request.getfixturevalue(which)
    ends = defaultdict(list)
    for w in B.load(f"{data_dir}/document_writes.parquet").itertuples():
        ends[w.document_id].append(B.minute_of(w.window_end))
    documents = defaultdict(list)
    for d in B.load(f"{data_dir}/report_documents.parquet").to_dict("records"):
        key = _text(d[FIELD[d["collection"]]])
        documents[d["collection"], key, d["inventory_count"], d["createdAt"]] += ends[d["_id"]]
    total, minutes = Counter(), defaultdict(set)
    for (collection, key, count, created), known in documents.items():
        written = dt.datetime.fromtimestamp(created // 60_000 * 60, dt.timezone.utc)
        minute = min(known, default=written) - MINUTE
        own = collection, key, minute.replace(minute=0)
        total[own] += count
        minutes[own].add(minute)
    expected = normalise_rows([(*k, n, len(minutes[k])) for k, n in total.items()])
    assert spark_rows(sinks.archive_report_collections(spark, data_dir)) == expected

    folder = str(tmp_path / "archive")
    docs, writes = read_report_documents(spark, data_dir), read_document_writes(spark, data_dir)
    for part in (docs.where("createdAt % 2 = 0"), docs, docs):
        sinks.add_to_archive(spark, folder, D.hourly_documents(part, writes))
    found = sinks.read_archive(spark, folder)
    assert spark_rows(found.drop("revision")) == expected
    assert {r.revision for r in spark.read.parquet(folder).select("revision").distinct().collect()} == {0, 1}


def _expected_corrections(events, pause, least):
    """events: (ids, time) pairs."""
    times = defaultdict(list)
    for ids, at in events:
        times[ids].append(at)
    reported, test = Counter(), Counter()
    for ids, own in times.items():
        own.sort()
        runs = [[own[0]]]
        for before, at in zip(own[:-1], own[1:], strict=True):
            if (at - before).total_seconds() > pause:
                runs.append([])
            runs[-1].append(at)
        for run in runs:
            for at in run:
                minute = B.minute_of(at)
                for field, value in zip(B.FIELDS, ids, strict=True):
                    if field in B.KEYED:
                        reported[minute, minute + MINUTE, field, value] += 1
                        test[minute, minute + MINUTE, field, value] += len(run) >= least
    return normalise_rows([(*k, reported[k], n, reported[k] - n) for k, n in test.items() if n])


@pytest.mark.parametrize("which", ["data_dir_small", "data_dir_odd"])
def test_bursts_equal_brute_force(spark, which, request):
    data_dir = request.getfixturevalue(which)
    events = [(tuple(e[f] for f in B.FIELDS), e["timestamp"]) for e in B.valid_events(data_dir)]
    assert spark_rows(sinks.correct_test_bursts(spark, data_dir)) == _expected_corrections(events, 15, 50)


def test_runs_go_on_across_hours_and_end_after_a_pause(spark):
    """Made-up events: runs that cross an hour, pause for exactly 15 seconds, or just longer."""
    start = dt.datetime(2024, 1, 1, 0, 59, 40, tzinfo=dt.timezone.utc)
    second = dt.timedelta(seconds=1)
    events = [(("t", "c", None, "a", "p", "n"), start + 15 * i * second) for i in range(6)]
    events += [(("u", "c", "x", "a", "p", "n"), start + 15.001 * i * second) for i in range(6)]
    events += [(("v", "c", "x", "a", "p", "n"), start)] * 4 + [(("v", "c", "x", "a", "p", "n"), start + 3600 * second)]
    table = spark.createDataFrame(
        [(*ids, at) for ids, at in events], ", ".join(f"{f} string" for f in B.FIELDS) + ", timestamp timestamp"
    )
    found = bursts.corrected_counts(bursts.with_test_events(table, least=4)).where("test_count > 0")
    assert spark_rows(found) == _expected_corrections(events, 15, 4)
