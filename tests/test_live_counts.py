"""Live counts: any cut of the topic gives the batch report, and late events correct it."""

import datetime as dt
import hashlib
from collections import Counter, defaultdict

import brute_force as B
import pytest
from helpers import normalise_rows

from adtally import model
from adtally.streaming import live_counts
from adtally.streaming.live_counts import CountStore

FIELDS = ("tagId", "channelId", "adsSourceId", "publisherChannelId", "connectionId")


def _expected(data_dir):
    """Counts and late counts, one record after another in order of offset."""
    valid = {(e["topic"], e["partition"], e["offset"]): e for e in B.valid_events(data_dir)}
    reached, counts, late = defaultdict(lambda: None), Counter(), Counter()
    for r in B.distinct_topic(data_dir).sort_values("offset").itertuples():
        partition = (r.topic, r.partition)
        event = valid.get((r.topic, r.partition, r.offset))
        if event:
            minute = B.minute_of(event["timestamp"])
            end = minute + dt.timedelta(minutes=1)
            for field in FIELDS:
                counts[minute, end, field, event[field]] += 1
                late[minute, end, field, event[field]] += bool(reached[partition] and reached[partition] >= end)
        stamp = B.minute_of(r.timestamp)
        reached[partition] = max(reached[partition] or stamp, stamp)
    return normalise_rows([(*k, float(n), float(late[k])) for k, n in counts.items()])


def _minute(minute, second=0, day=1):
    return dt.datetime(2024, 1, day, 0, minute, second, tzinfo=dt.timezone.utc)


# Made-up messages for the tests: one key in every dimension.
EVENT = bytearray(b'{"tagId":"t","channelId":"c","adsSourceId":"a","publisherChannelId":"p","connectionId":"n"}')


def _records(spark, *rows):
    rows = [(None, value, "t", partition, offset, at, 0) for partition, offset, at, value in rows]
    return spark.createDataFrame(rows, model.TOPIC_SCHEMA)


def _tags(store):
    rows = store.counts().where("dimension = 'tagId'").collect()
    return {(r.window_start.day, r.window_start.minute): (r.inventory_count, r.late_count) for r in rows}


def test_minutes_are_published_when_all_partitions_passed_them_and_corrected_later(spark, tmp_path):
    store = CountStore(spark, str(tmp_path / "store"))
    assert _tags(store) == {}
    store.add(_records(spark, (0, 5, _minute(1), EVENT), (1, 9, _minute(0, 30), EVENT)), 0)
    assert _tags(store) == {}
    store.add(_records(spark, (0, 6, _minute(5), b"no event"), (1, 10, _minute(2, 10), EVENT)), 1)
    assert _tags(store) == {(1, 0): (1, 0), (1, 1): (1, 0)}
    # An event for minute 1 arrives days later, behind a copy of a record that was read before.
    late = _records(
        spark, (0, 7, _minute(1, day=4), EVENT), (0, 8, _minute(1, 59), EVENT), (0, 5, _minute(1), EVENT)
    )
    store.add(late, 2)
    assert _tags(store) == {(1, 0): (1, 0), (1, 1): (2, 1)}
    assert [(r.offset, r.reason, bytes(r.value)) for r in store.quarantine().collect()] == [(6, "malformed", b"no event")]


def test_idle_partitions_do_not_hold_minutes_back(spark, tmp_path):
    store = CountStore(spark, str(tmp_path / "store"))

    def clock(at):
        return spark.createDataFrame([(at,)], "timestamp timestamp")

    store.add(_records(spark, (0, 1, _minute(0), EVENT), (1, 1, _minute(3), EVENT)), 0, clock=clock(_minute(3)))
    assert _tags(store) == {}
    store.add(_records(spark, (1, 2, _minute(4), EVENT)), 1, clock=clock(_minute(4)))
    assert _tags(store) == {(1, 0): (1, 0)}
    store.add(_records(spark), 2, clock=clock(_minute(9)))
    assert _tags(store) == {(1, 0): (1, 0), (1, 3): (1, 0), (1, 4): (1, 0)}


def test_a_batch_that_was_interrupted_or_repeated_counts_once(spark, tmp_path, monkeypatch):
    store = CountStore(spark, str(tmp_path / "store"))
    batch = _records(spark, (0, 1, _minute(0), EVENT), (0, 2, _minute(7), EVENT))

    def stopped(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(live_counts, "_progress", stopped)
        with pytest.raises(OSError):
            store.add(batch, 0)
    assert _tags(store) == {}
    store.add(batch, 0)
    store.add(batch, 0)
    assert _tags(store) == {(1, 0): (1, 0)}


def test_stopping_mode_counts_what_is_valid(spark, tmp_path):
    store = CountStore(spark, str(tmp_path / "store"), stop_on_invalid=True)
    store.add(_records(spark, (0, 1, _minute(0), EVENT), (0, 2, _minute(7), b"null")), 0)
    with pytest.raises(live_counts.InvalidMessage, match="t/0@4: malformed") as stop:
        store.add(_records(spark, (0, 3, _minute(8), EVENT), (0, 4, _minute(8), b"{"), (0, 5, _minute(9), b"")), 1)
    assert stop.value.place[-1] == 2
    assert _tags(store) == {(1, 0): (1, 0)}
