"""Plain-Python versions of the reports, used to check the Spark jobs on small tables.

They load a table into pandas and decode each message with Python's json module, one row at a
time: slow, obvious, and independent of the Spark implementation.
"""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pandas as pd
import pyarrow.parquet as pq

FIELDS = ["tagId", "channelId", "publisherId", "adsSourceId", "publisherChannelId", "connectionId"]
KEYED = ["tagId", "channelId", "adsSourceId", "publisherChannelId", "connectionId"]
_NULL_RE = re.compile(r"^[ \t\r\n]*null[ \t\r\n]*$")
_WS = " \t\r\n"


class _Raw(str):
    """A number or boolean kept as the text written in the message."""


def _reject_constant(name):
    raise ValueError(name)


_decoder = json.JSONDecoder(
    object_pairs_hook=lambda pairs: ("__obj__", pairs),
    parse_float=_Raw,
    parse_int=_Raw,
    parse_constant=_reject_constant,
)


def classify(value: bytes | None):
    """(status, reason, ids dict, names) for one message value."""
    if value is not None:
        try:
            text = bytes(value).decode("utf-8")
        except UnicodeDecodeError:
            return "invalid", "malformed", None, None
        if _NULL_RE.match(text):
            return "skipped", None, None, None
    if value is None:
        return "invalid", "malformed", None, None
    stripped = text.lstrip(_WS)
    try:
        obj, _ = _decoder.raw_decode(stripped)
    except (ValueError, RecursionError):
        return "invalid", "malformed", None, None
    if not (isinstance(obj, tuple) and obj and obj[0] == "__obj__"):
        return "invalid", "malformed", None, None
    pairs = obj[1]
    names = [k for k, _ in pairs]
    if any(k not in FIELDS for k in names):
        return "invalid", "unknown_field", None, names
    last = dict(pairs)
    ids = {}
    for f in FIELDS:
        v = last.get(f)
        if isinstance(v, tuple) or isinstance(v, list):
            return "invalid", "non_scalar", None, names
        if v is True:
            v = "true"
        elif v is False:
            v = "false"
        ids[f] = None if v is None else str(v)
    if any(ids[f] is None for f in KEYED):
        return "invalid", "missing_key", ids, names
    return "valid", None, ids, names


def load(path: str) -> pd.DataFrame:
    return pq.read_table(path).to_pandas()


def distinct_topic(data_dir: str) -> pd.DataFrame:
    df = load(f"{data_dir}/topic_messages.parquet")
    return df.drop_duplicates(subset=["topic", "partition", "offset"]).reset_index(drop=True)


def valid_events(data_dir: str) -> list[dict]:
    out = []
    for row in distinct_topic(data_dir).itertuples(index=False):
        status, reason, ids, _ = classify(row.value)
        if status == "valid":
            ts = pd.Timestamp(row.timestamp).tz_convert("UTC") if pd.Timestamp(row.timestamp).tzinfo else pd.Timestamp(row.timestamp, tz="UTC")
            out.append({"topic": row.topic, "partition": row.partition, "offset": row.offset,
                        "timestamp": ts, **ids})
    return out


def minute_of(ts) -> datetime:
    t = pd.Timestamp(ts)
    t = t.tz_localize("UTC") if t.tzinfo is None else t.tz_convert("UTC")
    return t.floor("min").to_pydatetime()


def minute_counts(events: list[dict]) -> Counter:
    c: Counter = Counter()
    for e in events:
        m = minute_of(e["timestamp"])
        for d in KEYED:
            c[(m, d, e[d])] += 1
    return c


def reasons(data_dir: str) -> dict:
    out = {}
    for row in distinct_topic(data_dir).itertuples(index=False):
        status, reason, _, _ = classify(row.value)
        out[(row.topic, int(row.partition), int(row.offset))] = (status, reason)
    return out


__all__ = ["classify", "valid_events", "minute_counts", "reasons", "minute_of", "load",
           "distinct_topic", "defaultdict", "timedelta", "timezone"]
