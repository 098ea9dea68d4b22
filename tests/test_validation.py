"""Decoding and validation of topic messages against a plain-Python decoder."""

import brute_force as B
import pytest
from pyspark.sql import functions as F

from adtally.functions import json_events as J
from adtally.operators import validate as V
from adtally.sources.tables import read_topic_messages

# Hand-written payloads covering each validation rule (made up for the test).
CASES = [
    ('{"tagId":"1234","channelId":"123","publisherId":"12","adsSourceId":"1",'
     '"publisherChannelId":"56","connectionId":"12"}', "valid"),
    ('{"tagId":"","channelId":"c","adsSourceId":"a","publisherChannelId":"p","connectionId":"n"}', "valid"),
    ('{"tagId":12,"channelId":true,"adsSourceId":1.50,"publisherChannelId":"p","connectionId":"n"}', "valid"),
    ('{"tagId":"[1]","channelId":"c","adsSourceId":"a","publisherChannelId":"p","connectionId":"n"}', "valid"),
    ('{"tagId":"x","tagId":"y","channelId":"c","adsSourceId":"a","publisherChannelId":"p","connectionId":"n"}', "valid"),
    ('{"tagId":"t","channelId":"c","adsSourceId":"a","publisherChannelId":"p","connectionId":"n"}  {"x":1}', "valid"),
    (' \n{"tagId":"t","channelId":"c","adsSourceId":"a","publisherChannelId":"p","connectionId":"n"}\n', "valid"),
    ('{"tagId":null,"channelId":"c","adsSourceId":"a","publisherChannelId":"p","connectionId":"n"}', "missing_key"),
    ('{"channelId":"c","adsSourceId":"a","publisherChannelId":"p","connectionId":"n"}', "missing_key"),
    ('{"tagId":["a","b"],"channelId":"c","adsSourceId":"a","publisherChannelId":"p","connectionId":"n"}', "non_scalar"),
    ('{"tagId":{"x":"1"},"channelId":"c","adsSourceId":"a","publisherChannelId":"p","connectionId":"n"}', "non_scalar"),
    ('{"tagId":"t","channelId":"c","adsSourceId":"a","publisherChannelId":"p","connectionId":"n","inventory":0}', "unknown_field"),
    ('{"TAGID":"t","channelId":"c","adsSourceId":"a","publisherChannelId":"p","connectionId":"n"}', "unknown_field"),
    ("{'tagId':'t','channelId':'c','adsSourceId':'a','publisherChannelId':'p','connectionId':'n'}", "malformed"),
    ('{"tagId":"t","channelId":"c",', "malformed"),
    ('[{"tagId":"t"}]', "malformed"),
    ('548239', "malformed"),
    ('', "malformed"),
    ('null', "skipped"),
    (' null\n', "skipped"),
    ('{"tagId":NaN,"channelId":"c","adsSourceId":"a","publisherChannelId":"p","connectionId":"n"}', "malformed"),
    ('{"tagId":"a:b","channelId":"c","adsSourceId":"a","publisherChannelId":"p","connectionId":"n"}', "valid"),
    (r'{"\u0074a\u0067Id":1.50,"channelId":"c","adsSourceId":"a","publisherChannelId":"p","connectionI\u0064":-0}', "valid"),
]


def _status(row):
    return row["reason"] if row["status"] == "invalid" else row["status"]


def test_rules_on_hand_written_payloads(spark):
    rows = [(bytearray(c.encode()), "t", 0, i) for i, (c, _) in enumerate(CASES)]
    rows.append((None, "t", 0, len(CASES)))
    rows.append((bytearray(b'{"tagId":"\xe9"}'), "t", 0, len(CASES) + 1))
    df = spark.createDataFrame(rows, "value binary, topic string, partition int, offset long")
    got = {r["offset"]: r for r in V.classify_messages(df).collect()}
    for i, (payload, expected) in enumerate(CASES):
        assert _status(got[i]) == expected, payload
        assert B.classify(payload.encode())[1 if expected not in ("valid", "skipped") else 0] == expected
    assert _status(got[len(CASES)]) == "malformed"
    assert _status(got[len(CASES) + 1]) == "malformed"
    numbers = got[2]
    assert (numbers["tagId"], numbers["channelId"], numbers["adsSourceId"]) == ("12", "true", "1.50")
    assert got[4]["tagId"] == "y"
    assert (got[len(CASES) - 1]["tagId"], got[len(CASES) - 1]["connectionId"]) == ("1.50", "-0")
    assert got[8]["missing"] == ["tagId"]


def _spark_reasons(spark, data_dir):
    c = V.classify_messages(read_topic_messages(spark, data_dir))
    rows = c.select("topic", "partition", "offset", "status", "reason", *B.FIELDS).distinct().collect()
    return {(r["topic"], r["partition"], r["offset"]): r for r in rows}


@pytest.mark.parametrize("which", ["data_dir_small", "data_dir_odd"])
def test_classification_matches_plain_decoder(spark, which, request):
    data_dir = request.getfixturevalue(which)
    got = _spark_reasons(spark, data_dir)
    want = B.reasons(data_dir)
    assert set(got) == set(want)
    for k, (status, reason) in want.items():
        assert (got[k]["status"], got[k]["reason"]) == (status, reason), k


@pytest.mark.parametrize("which", ["data_dir_small", "data_dir_odd"])
def test_decoded_ids_match_plain_decoder(spark, which, request):
    data_dir = request.getfixturevalue(which)
    got = {(r["topic"], r["partition"], r["offset"]): tuple(r[f] for f in B.FIELDS)
           for r in V.valid_events(read_topic_messages(spark, data_dir)).collect()}
    want = {(e["topic"], e["partition"], e["offset"]): tuple(e[f] for f in B.FIELDS)
            for e in B.valid_events(data_dir)}
    assert got == want


def test_encode_is_compact_and_escapes_controls(spark):
    df = spark.createDataFrame(
        [("a\u0001\u001f\"\\é", None, "p", "a", "pc", "n")], ", ".join(f"{f} string" for f in B.FIELDS)
    )
    value = df.select(J.encode_event().alias("v")).first()["v"]
    assert value == '{"tagId":"a\\u0001\\u001f\\"\\\\é","publisherId":"p","adsSourceId":"a",' \
                    '"publisherChannelId":"pc","connectionId":"n"}'
