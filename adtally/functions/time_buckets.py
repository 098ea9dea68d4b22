"""Time buckets: epoch-aligned, half-open UTC windows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtally import model


def minute_window(ts: Column | str, duration: str = model.WINDOW) -> Column:
    """struct<start, end> of the tumbling window holding ``ts``; a boundary starts a new window."""
    return F.window(ts, duration)


def minute_start(ts: Column | str) -> Column:
    return F.window(ts, "1 minute")["start"]


def hour_start(ts: Column | str) -> Column:
    return F.window(ts, "1 hour")["start"]


def epoch_millis(ts: Column | str) -> Column:
    return F.unix_millis(F.col(ts) if isinstance(ts, str) else ts)
