"""Jobs that find and repair lost inventory. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.functions import json_events as J
from adtally.operators import recovery as R
from adtally.operators import requests as Q
from adtally.plans.topic_reports import events
from adtally.session import new_run_dir, stored
from adtally.sources import topic as S
from adtally.sources.tables import read_report_requests, read_topic_messages


def lost_report_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted report requests whose events never reached the topic, compared by their six ids.

    The server confirms a request before its event is sent, so a failed send goes unnoticed. Each
    lost event is written to a topic folder as a JSON message, as often as it was lost, ready to be
    sent again.
    """
    accepted = Q.accepted_events(Q.report_requests(read_report_requests(spark, data_dir)))
    lost = stored(R.lost_events(accepted, events(spark, data_dir)), "lost-events")
    messages = R.repeated(lost.select(J.encode_event().alias("value"), "lost"), "lost")
    S.publish(messages, folder=f"{new_run_dir(spark, 'resend')}/topic")
    return lost


def recover_quarantined_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events quarantined only for fields outside the event schema, with their six ids.

    They are also written to a topic folder as messages without the extra fields.
    """
    found = stored(R.recovered_events(read_topic_messages(spark, data_dir)), "recovered-events")
    S.publish(
        found.select(J.encode_event().alias("value")), folder=f"{new_run_dir(spark, 'recovered')}/topic"
    )
    return found


def silent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags silent, up to the last event of any tag, for longer than they ever were between events."""
    return R.silent_keys(events(spark, data_dir, ("tagId",)), "tagId")
