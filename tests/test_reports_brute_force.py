"""Topic reports compared with plain-Python recomputations over the decoded events."""

import json
from collections import Counter, defaultdict

import brute_force as B
import pytest
from helpers import normalise_rows, spark_rows

from adtally.plans import analytics, audits, topic_reports

HOUR = 3600


def _epoch(ts):
    return int(ts.timestamp())


def _minute(e):
    return _epoch(e["timestamp"]) // 60 * 60


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request):
    import os

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return data_dir, B.valid_events(data_dir)


def _us(sec):
    return sec * 1_000_000


def _counts(events):
    c = Counter()
    for e in events:
        for d in B.KEYED:
            c[(_minute(e), d, e[d])] += 1
    return c


def test_count_all_dimensions(spark, case):
    data_dir, events = case
    want = normalise_rows(
        [(_us(m), _us(m + 60), d, k, float(n)) for (m, d, k), n in _counts(events).items()]
    )
    assert spark_rows(topic_reports.count_all_dimensions(spark, data_dir)) == want


def test_count_by_tag_and_publisher(spark, case):
    data_dir, events = case
    tag = Counter((_minute(e), e["tagId"]) for e in events)
    want = normalise_rows([(_us(m), _us(m + 60), k, float(n)) for (m, k), n in tag.items()])
    assert spark_rows(topic_reports.count_by_tag(spark, data_dir)) == want
    pub = Counter((_minute(e), e["publisherId"]) for e in events if e["publisherId"] is not None)
    want = normalise_rows([(_us(m), _us(m + 60), k, float(n)) for (m, k), n in pub.items()])
    assert spark_rows(topic_reports.publisher_minute_counts(spark, data_dir)) == want


def test_window_assignment(spark, case):
    data_dir, events = case
    want = normalise_rows(
        [(e["topic"], e["partition"], e["offset"], _us(_minute(e)), _us(_minute(e) + 60)) for e in events]
    )
    assert spark_rows(topic_reports.tumbling_window_assignment(spark, data_dir)) == want


def _order(e):
    return (e["timestamp"], e["partition"], e["offset"])


def _last_seen(events):
    groups = defaultdict(list)
    for e in events:
        for d in B.KEYED:
            groups[(_minute(e), d, e[d])].append(e)
    out = {}
    for k, evs in groups.items():
        last = max(evs, key=_order)
        out[k] = (len(evs), tuple(last[f] for f in B.FIELDS))
    return out


def test_last_seen_and_merge(spark, case):
    data_dir, events = case
    full = _last_seen(events)
    want = normalise_rows(
        [(_us(m), _us(m + 60), d, k, float(n), *ids) for (m, d, k), (n, ids) in full.items()]
    )
    assert spark_rows(topic_reports.last_seen_attributes(spark, data_dir)) == want
    left = _last_seen([e for e in events if e["partition"] % 2 == 0])
    right = _last_seen([e for e in events if e["partition"] % 2 == 1])
    merged = []
    for k in set(left) | set(right):
        n = left.get(k, (0, None))[0] + right.get(k, (0, None))[0]
        ids = left[k][1] if k in left else right[k][1]
        m, d, key = k
        merged.append((_us(m), _us(m + 60), d, key, float(n), *ids))
    assert spark_rows(topic_reports.merge_partial_counts(spark, data_dir)) == normalise_rows(merged)


def test_encode_events(spark, case):
    data_dir, events = case
    want = []
    for e in events:
        obj = {f: e[f] for f in B.FIELDS if e[f] is not None}
        want.append((e["topic"], e["partition"], e["offset"],
                     json.dumps(obj, ensure_ascii=False, separators=(",", ":"))))
    assert spark_rows(topic_reports.encode_events(spark, data_dir)) == normalise_rows(want)


def test_rollups(spark, case):
    data_dir, events = case
    counts = _counts(events)
    hourly = Counter()
    for e in events:
        for d in B.KEYED:
            hourly[(_epoch(e["timestamp"]) // HOUR * HOUR, d, e[d])] += 1
    assert spark_rows(analytics.hourly_rollup(spark, data_dir)) == normalise_rows(
        [(_us(h), d, k, float(n)) for (h, d, k), n in hourly.items()]
    )
    by_md = defaultdict(list)
    for (m, d, k), n in counts.items():
        by_md[(m, d)].append((k, n))
    top = []
    for (m, d), kn in by_md.items():
        ranked = sorted(kn, key=lambda x: (-x[1], x[0].encode("utf-8")))[:5]
        top += [(_us(m), d, i + 1, k, float(n)) for i, (k, n) in enumerate(ranked)]
    assert spark_rows(analytics.top_keys_per_minute(spark, data_dir)) == normalise_rows(top)
    distinct = Counter((m, d) for (m, d, k) in counts)
    assert spark_rows(analytics.distinct_keys_per_minute(spark, data_dir)) == normalise_rows(
        [(_us(m), d, n) for (m, d), n in distinct.items()]
    )
    per_key = defaultdict(list)
    for (m, d, k), n in counts.items():
        per_key[(d, k)].append((m, n))
    peak = []
    for (d, k), mn in per_key.items():
        best = min(mn, key=lambda x: (-x[1], x[0]))
        peak.append((d, k, _us(best[0]), float(best[1]), float(sum(n for _, n in mn))))
    assert spark_rows(analytics.peak_minute_per_key(spark, data_dir)) == normalise_rows(peak)
    total = len(events)
    share = [(d, k, sum(n for _, n in mn), sum(n for _, n in mn) / total) for (d, k), mn in per_key.items()]
    assert spark_rows(analytics.key_share_per_dimension(spark, data_dir)) == normalise_rows(share)


def test_profiles(spark, case):
    data_dir, events = case
    seen = defaultdict(list)
    for e in events:
        for d in B.KEYED:
            seen[(d, e[d])].append(e["timestamp"])
    want = [
        (d, k, min(ts), max(ts), len({_epoch(t) // 60 for t in ts}), len(ts))
        for (d, k), ts in seen.items()
    ]
    assert spark_rows(analytics.key_activity_profile(spark, data_dir)) == normalise_rows(want)
    new = Counter((_epoch(min(ts)) // HOUR * HOUR, d) for (d, k), ts in seen.items())
    assert spark_rows(analytics.new_keys_per_hour(spark, data_dir)) == normalise_rows(
        [(_us(h), d, n) for (h, d), n in new.items()]
    )


def test_dimension_sums_and_percentiles(spark, case):
    data_dir, events = case
    per_minute = Counter(_minute(e) for e in events)
    want = [(_us(m), n, n, n, n, n, n) for m, n in per_minute.items()]
    assert spark_rows(analytics.dimension_sum_check(spark, data_dir)) == normalise_rows(want)
    values = defaultdict(list)
    for (m, d, k), n in _counts(events).items():
        values[d].append(n)
    rows = []
    for d, vs in values.items():
        vs.sort()
        n = len(vs)

        def pct(p):
            return float(next(v for i, v in enumerate(vs) if (i + 1) * 100 >= p * n))

        rows.append((d, n, pct(50), pct(90), pct(99), float(vs[-1])))
    assert spark_rows(analytics.count_percentiles_per_dimension(spark, data_dir)) == normalise_rows(rows)
    approx = {r["dimension"]: r for r in analytics.approx_count_percentiles(spark, data_dir).collect()}
    for d, vs in values.items():
        n = len(vs)
        assert approx[d]["groups"] == n
        for p in (50, 90, 99):
            v = approx[d][f"p{p}"]
            lo = sum(1 for x in vs if x < v)
            hi = sum(1 for x in vs if x <= v)
            assert lo <= p / 100 * n + 0.01 * n and hi >= p / 100 * n - 0.01 * n


def test_dense_series_and_spikes(spark, case):
    data_dir, events = case
    tag = Counter((e["tagId"], _minute(e)) for e in events)
    bounds = defaultdict(list)
    for (t, m) in tag:
        bounds[t].append(m)
    dense, spikes = [], []
    for t, ms in bounds.items():
        series = [(m, tag.get((t, m), 0)) for m in range(min(ms), max(ms) + 60, 60)]
        dense += [(t, _us(m), float(n)) for m, n in series]
        xs = sorted(n for _, n in series)
        L = len(xs)
        med = (xs[(L - 1) // 2] + xs[L // 2]) / 2
        devs = sorted(abs(x - med) for x in xs)
        mad = (devs[(L - 1) // 2] + devs[L // 2]) / 2
        if L >= 10:
            spikes += [(t, _us(m), float(n), med, mad) for m, n in series if n > med + 5 * max(mad, 1)]
    assert spark_rows(analytics.dense_tag_minute_series(spark, data_dir)) == normalise_rows(dense)
    assert spark_rows(analytics.traffic_anomaly_minutes(spark, data_dir)) == normalise_rows(spikes)


def test_sketches_within_their_error(spark, case):
    data_dir, events = case
    exact = defaultdict(set)
    for e in events:
        exact[_minute(e)].add(e["connectionId"])
    est = {_epoch(r["window_start"]): r["distinct_connections_est"]
           for r in analytics.approx_distinct_connections_per_minute(spark, data_dir).collect()}
    assert set(est) == set(exact)
    for m, ids in exact.items():
        assert abs(est[m] - len(ids)) / len(ids) <= 0.15
    hours = defaultdict(Counter)
    for e in events:
        hours[_epoch(e["timestamp"]) // HOUR * HOUR][e["tagId"]] += 1
    got = {(_epoch(r["hour_start"]), r["tagId"]): r["est_count"]
           for r in analytics.approx_top_tags_per_hour(spark, data_dir).collect()}
    for h, c in hours.items():
        n = sum(c.values())
        for t, true in c.items():
            if true >= 0.02 * n:
                assert (h, t) in got
            if true < 0.01 * n:
                assert (h, t) not in got
            if (h, t) in got:
                assert true <= got[(h, t)] <= true + 0.005 * n


def test_publisher_relations(spark, case):
    data_dir, events = case
    pairs = defaultdict(Counter)
    for e in events:
        if e["publisherId"] is not None:
            pairs[e["publisherChannelId"]][e["publisherId"]] += 1
    want = [(pc, tuple(sorted(c, key=lambda s: s.encode())), sum(c.values()))
            for pc, c in pairs.items() if len(c) >= 2]
    assert spark_rows(audits.publisher_channel_conflicts(spark, data_dir)) == normalise_rows(want)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for pc, c in pairs.items():
        pubs = list(c)
        for p in pubs:
            find(("p", p))
            parent[find(("p", p))] = find(("c", pc))
    members = defaultdict(list)
    for pc, c in pairs.items():
        for p in c:
            members[find(("p", p))].append(p)
    rows = []
    for pubs in members.values():
        pubs = sorted(set(pubs), key=lambda s: s.encode())
        rows += [(p, pubs[0], len(pubs)) for p in pubs]
    assert spark_rows(audits.publisher_groups_by_shared_channels(spark, data_dir)) == normalise_rows(rows)


def test_id_audits(spark, case):
    import unicodedata

    data_dir, events = case
    prof = []
    for f in B.FIELDS:
        vals = [e[f] for e in events]
        present = [v for v in vals if v is not None]
        prof.append((
            f, len(present), sum(v == "" for v in present),
            sum(bool(v) and (v[0] in " \t\r\n" or v[-1] in " \t\r\n") for v in present),
            sum(any(ord(ch) > 127 for ch in v) for v in present),
            max((len(v) for v in present), default=None), len(set(present)),
        ))
    assert spark_rows(audits.id_profile_per_dimension(spark, data_dir)) == normalise_rows(prof)
    groups = defaultdict(Counter)
    for e in events:
        for f in B.FIELDS:
            if e[f] is not None:
                nf = unicodedata.normalize("NFC", e[f]).strip(" \t\r\n").lower()
                groups[(f, nf)][e[f]] += 1
    want = [(f, nf, tuple(sorted(c, key=lambda s: s.encode())), sum(c.values()))
            for (f, nf), c in groups.items() if len(c) >= 2]
    assert spark_rows(audits.id_text_variants(spark, data_dir)) == normalise_rows(want)


def test_quarantine_reports(spark, case):
    data_dir, _ = case
    reasons = B.reasons(data_dir)
    want = [(t, p, o, r) for (t, p, o), (s, r) in reasons.items() if s == "invalid"]
    assert spark_rows(topic_reports.invalid_payloads(spark, data_dir)) == normalise_rows(want)
    msgs = B.distinct_topic(data_dir)
    per_minute, per_hour, names, missing = Counter(), Counter(), Counter(), []
    for row in msgs.itertuples(index=False):
        status, reason, ids, member_names = B.classify(row.value)
        m = int(row.timestamp.timestamp()) // 60 * 60
        per_minute[(m, "v")] += status == "valid"
        per_minute[(m, "i")] += status == "invalid"
        if status == "invalid":
            per_hour[(m // HOUR * HOUR, reason)] += 1
        if member_names is not None:
            for n in set(member_names) - set(B.FIELDS):
                names[n] += 1
        if reason == "missing_key":
            missing.append((row.topic, row.partition, row.offset,
                            tuple(f for f in B.KEYED if ids[f] is None)))
    minutes = {m for m, _ in per_minute}
    assert spark_rows(analytics.events_per_minute(spark, data_dir)) == normalise_rows(
        [(_us(m), per_minute[(m, "v")], per_minute[(m, "i")]) for m in minutes]
    )
    assert spark_rows(audits.quarantine_summary_hourly(spark, data_dir)) == normalise_rows(
        [(_us(h), r, n) for (h, r), n in per_hour.items()]
    )
    assert spark_rows(audits.unknown_field_census(spark, data_dir)) == normalise_rows(list(names.items()))
    assert spark_rows(topic_reports.missing_key_events(spark, data_dir)) == normalise_rows(missing)
