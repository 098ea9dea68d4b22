"""Lost, quarantined and silent inventory, compared with plain-Python recomputations."""

import json
import os
from collections import Counter, defaultdict

import brute_force as B
import pytest
from helpers import normalise_rows, spark_rows

from adtally import model
from adtally.operators import recovery as R
from adtally.operators import requests as Q
from adtally.plans import analytics, documents, recovery
from adtally.sources.tables import read_report_requests


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return data_dir, B.valid_events(data_dir)


def _ids(e):
    return tuple(e[f] for f in B.FIELDS)


def test_inventory_cube(spark, case):
    data_dir, events = case
    want = Counter()
    for e in events:
        hour = int(e["timestamp"].timestamp()) // 3600 * 3600 * 1_000_000
        for mask in range(8):
            used = [f for i, f in enumerate(("publisherId", "channelId", "adsSourceId")) if mask >> i & 1]
            ids = tuple(e[f] if f in used else None for f in ("publisherId", "channelId", "adsSourceId"))
            want[(hour, ",".join(used), *ids)] += 1
    got = spark_rows(analytics.inventory_cube_per_hour(spark, data_dir))
    assert got == normalise_rows([(*k, float(n)) for k, n in want.items()])


def test_silent_tags(spark, case):
    data_dir, events = case
    times = defaultdict(list)
    for e in events:
        times[e["tagId"]].append(e["timestamp"])
    now = max(t for ts in times.values() for t in ts)
    want = []
    for tag, ts in times.items():
        ts.sort()
        gap = max(((b - a).total_seconds() for a, b in zip(ts, ts[1:])), default=0.0)
        silence = (now - ts[-1]).total_seconds()
        if len(ts) > 1 and silence > gap:
            want.append((tag, ts[-1], silence, gap))
    assert spark_rows(recovery.silent_tags(spark, data_dir)) == normalise_rows(want)


def test_inventory_per_publisher(spark, case):
    data_dir, events = case
    seen = defaultdict(Counter)
    for e in events:
        if e["publisherId"] is not None:
            seen[e["publisherChannelId"]][e["publisherId"]] += 1
    owner = {c: min(n, key=lambda p: (-n[p], p.encode())) for c, n in seen.items()}
    docs = B.load(f"{data_dir}/report_documents.parquet")
    docs = docs[docs.collection == "publisherChannel"].astype({"publisherChannelId": object})
    rows = {
        (None if c != c else c, n, t)
        for c, n, t in zip(docs.publisherChannelId, docs.inventory_count, docs.createdAt)
    }
    channels, totals = defaultdict(set), Counter()
    for c, n, _ in rows:
        channels[owner.get(c)] |= {c} - {None}
        totals[owner.get(c)] += n
    want = normalise_rows([(p, len(channels[p]), t) for p, t in totals.items()])
    assert spark_rows(documents.stored_inventory_per_publisher(spark, data_dir)) == want


def test_lost_report_events(spark, case):
    data_dir, events = case
    accepted = Q.accepted_events(Q.report_requests(read_report_requests(spark, data_dir)))
    requested = Counter(_ids(r) for r in accepted.collect())
    received = Counter(_ids(e) for e in events)
    want = [(*k, n, received[k], n - received[k]) for k, n in requested.items() if n > received[k]]
    assert spark_rows(recovery.lost_report_events(spark, data_dir)) == normalise_rows(want)


def test_rows_are_repeated_as_often_as_asked(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 7), ("c", 6)], "v string, lost bigint")
    assert Counter(r["v"] for r in R.repeated(rows, "lost", chunk=3).collect()) == {"a": 1, "b": 7, "c": 6}


def test_recovered_events(spark):
    # Made-up messages for the test.
    ids = {f: f[0] for f in B.KEYED}
    good = json.dumps(ids)
    values = {
        1: good,
        2: good[:-1] + ', "extra": {"tagId": 7}, "tagId": 1.50} {"tagId": 9}',
        3: good[:-1] + ', "extra": 1, "channelId": [1]}',
        4: '{"extra": 1, "tagId": "t"}',
        5: good[:-1] + ', "extra": null, "publisherId": true}',
        6: good[:-1] + ', "TAGID": "x"',
    }
    rows = [(None, bytearray(v.encode()), "t", 0, o, None, 0) for o, v in values.items()] * 2
    got = R.recovered_events(spark.createDataFrame(rows, model.TOPIC_SCHEMA)).collect()
    found = {r["offset"]: r for r in got}
    assert len(got) == 2 and set(found) == {2, 5}
    assert found[2]["tagId"] == "1.50" and found[2]["publisherId"] is None
    assert found[5]["publisherId"] == "true" and found[5]["tagId"] == "t"


def test_recovered_table_holds_only_quarantined_records(spark, case):
    data_dir, _ = case
    unknown = {k for k, (_, reason) in B.reasons(data_dir).items() if reason == "unknown_field"}
    got = [(r["topic"], r["partition"], r["offset"]) for r in
           recovery.recover_quarantined_events(spark, data_dir).collect()]
    assert got and len(got) == len(set(got)) and set(got) <= unknown
