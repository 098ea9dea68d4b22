"""Reports on the message clock keep open minutes as files: no state store, and one decode of the topic."""

import datetime as dt
import glob
import re

import pytest

from adtally import model
from adtally.operators import validate as V
from adtally.sources.replay import replay_in_order
from adtally.sources.tables import read_topic_messages

# Made-up messages for the tests: one key in every dimension.
EVENT = bytearray(b'{"tagId":"t","channelId":"c","adsSourceId":"a","publisherChannelId":"p","connectionId":"n"}')


def _t(seconds):
    return dt.datetime(2024, 1, 1, 0, 0, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)


def _topic(spark, folder, *rows):
    rows = [(None, value, "t", 0, offset, _t(seconds), 0) for offset, seconds, value in rows]
    spark.createDataFrame(rows, model.TOPIC_SCHEMA).write.parquet(f"{folder}/topic_messages.parquet")
    return str(folder)


def test_parts_of_equal_duration_begin_at_the_first_record_behind_their_start(spark, tmp_path):
    rows = [(offset, seconds, EVENT) for offset, seconds in enumerate([0, 10, 60, 20, 100, 50])]
    export, parts = read_topic_messages(spark, _topic(spark, tmp_path, *rows)), []

    def handle(messages, batch, clock):
        parts.append(sorted(r.offset for r in messages.select("offset").collect()))

    replay_in_order(export, str(tmp_path / "run"), handle, parts=2, by_time=True)
    assert parts == [[0, 1], [2, 3, 4, 5], []]


def test_decoding_is_small_enough_to_be_compiled(spark, data_dir_small, capsys):
    V.valid_events(read_topic_messages(spark, data_dir_small), dedupe=False).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # bytes; the JVM only interprets longer methods
