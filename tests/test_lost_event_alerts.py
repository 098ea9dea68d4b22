"""Alerts for lost events against a comparison of every request with every event of its ids."""

import datetime as dt
import time

import brute_force as B
import pytest
from adtally.streaming.lost_events import SEEN_SCHEMA, LostEventStore


def test_open_requests_wait_for_later_batches_without_a_state_store(spark, tmp_path):
    """Made-up rows: an event may come a batch later than its request, and a lost one is reported once."""
    store = LostEventStore(spark, str(tmp_path / "store"))
    minute = 60_000_000

    def add(batch, *rows):
        rows = [(kind, seq, at * minute, *[i] * 6) for kind, seq, at, i in rows]
        store.add(spark.createDataFrame(rows, SEEN_SCHEMA), batch)
        return sorted(r.seq for r in store.lost().collect())

    assert store.lost().count() == 0
    assert add(0, ("request", 1, 100, "a"), ("request", 2, 100, "b"), ("event", None, 101, "c")) == []
    assert add(1, ("event", None, 104, "a"), ("request", 3, 106, "c"), ("request", 2, 100, "b")) == []
    assert add(2, ("mark", None, 136, None)) == [2]
    assert add(2, ("mark", None, 136, None), ("request", 4, 90, "d")) == [2]
    assert add(3, ("request", 2, 100, "b"), ("mark", None, 200, None)) == [2]
