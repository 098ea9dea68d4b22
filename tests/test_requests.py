"""Request-log jobs compared with a plain-Python reading of the same log."""

import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from helpers import normalise_rows, spark_rows

from adtally.plans import audits, sinks

PARAMS = {"tgid": "tagId", "chid": "channelId", "pbid": "publisherId", "asid": "adsSourceId",
          "pcid": "publisherChannelId", "pnid": "connectionId"}
KEYED = ["tgid", "chid", "asid", "pcid", "pnid"]
_ESCAPE = re.compile(r"%[0-9A-Fa-f]{2}")


def decode(text: str) -> str:
    spaced = text.replace("+", " ")
    if "%" in spaced and len(_ESCAPE.findall(spaced)) != spaced.count("%"):
        return spaced
    try:
        raw = bytearray()
        i = 0
        while i < len(spaced):
            if spaced[i] == "%":
                raw.append(int(spaced[i + 1:i + 3], 16))
                i += 3
            else:
                raw += spaced[i].encode("utf-8")
                i += 1
        return raw.decode("utf-8")
    except UnicodeDecodeError:
        return spaced


def parse(url: str):
    if "?" not in url:
        return []
    query = url.split("?", 1)[1]
    pairs = []
    for p in query.split("&"):
        if p == "":
            continue
        name, _, value = p.partition("=")
        pairs.append((decode(name), decode(value)))
    return pairs


def report_requests(data_dir):
    df = pq.read_table(os.path.join(data_dir, "report_requests.parquet")).to_pandas()
    df = df.drop_duplicates(subset=["seq"])
    out = []
    for r in df.itertuples(index=False):
        path = r.url.split("?", 1)[0]
        if r.method == "POST" and path.lower() in ("/reports/report", "/reports/report/"):
            out.append((int(r.seq), r.arrival_ts, parse(r.url)))
    return out


def reject_reason(pairs):
    names = [n for n, _ in pairs]
    for p in PARAMS:
        if names.count(p) > 1 or any(n.startswith(p + "[") for n in names):
            return "non_scalar"
    if any(p not in names for p in KEYED):
        return "missing_key"
    return None


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return data_dir, report_requests(data_dir)


def test_percent_decoding_rules():
    assert decode("a+b%20c") == "a b c"
    assert decode("%zz+x") == "%zz x"
    assert decode("%E9") == "%E9"


def test_query_parameters(spark, case):
    data_dir, reqs = case
    want = []
    for seq, _, pairs in reqs:
        for p in PARAMS:
            values = [v for n, v in pairs if n == p]
            if values:
                want.append((seq, p, tuple(values)))
    assert spark_rows(audits.query_parameters(spark, data_dir)) == normalise_rows(want)


def test_accept_and_reject(spark, case):
    data_dir, reqs = case
    accepted, rejected = [], []
    for seq, ts, pairs in reqs:
        reason = reject_reason(pairs)
        if reason:
            rejected.append((seq, ts, reason))
        else:
            d = dict(pairs)
            accepted.append((seq, ts, *[d.get(p) for p in PARAMS]))
    assert spark_rows(audits.requests_to_events(spark, data_dir)) == normalise_rows(accepted)
    assert spark_rows(audits.invalid_requests(spark, data_dir)) == normalise_rows(rejected)
    census = Counter(n for _, _, pairs in reqs for n in {n for n, _ in pairs})
    assert spark_rows(audits.request_parameter_census(spark, data_dir)) == normalise_rows(census.items())
    minute = Counter()
    for row in accepted:
        m = int(row[1].timestamp()) // 60 * 60
        for p, v in zip(PARAMS, row[2:]):
            if p != "pbid":
                minute[(m, PARAMS[p], v)] += 1
    want = [((m) * 10**6, (m + 60) * 10**6, d, k, float(n)) for (m, d, k), n in minute.items()]
    assert spark_rows(audits.request_minute_counts(spark, data_dir)) == normalise_rows(want)


def test_requests_to_topic_publishes_accepted_events(spark, case):
    import json

    data_dir, reqs = case
    got = {r["seq"]: r["value"] for r in sinks.requests_to_topic(spark, data_dir).collect()}
    for seq, _, pairs in reqs:
        if reject_reason(pairs) is None:
            d = dict(pairs)
            obj = {PARAMS[p]: d[p] for p in PARAMS if p in d}
            assert got[seq] == json.dumps(obj, ensure_ascii=False, separators=(",", ":"))
