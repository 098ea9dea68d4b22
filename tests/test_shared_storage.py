"""Writers and streams on shared storage, over several micro-batches."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adtally import model
from adtally.functions import json_events as J
from adtally.plans import sinks

HOUR = dt.datetime(2026, 5, 4, 8)


def _counts(spark, *rows):
    made = [(HOUR + dt.timedelta(minutes=m), HOUR + dt.timedelta(minutes=m + 1), "tagId", k, float(n)) for m, k, n in rows]
    return spark.createDataFrame(made, model.COUNTS_SCHEMA)


@pytest.mark.parametrize("prefix", ["", "file://"])
def test_two_upserts_in_one_hour_keep_both_rows(spark, tmp_path, prefix):
    table = f"{prefix}{tmp_path}/counts"
    sinks.upsert_counts(spark, table, _counts(spark, (1, "a", 2)))
    sinks.upsert_counts(spark, table, _counts(spark, (2, "b", 3)))
    assert {r["key"] for r in spark.read.parquet(table).collect()} == {"a", "b"}


def test_empty_recount_clears_the_old_minutes(spark, tmp_path):
    table = f"{tmp_path}/counts"
    old = _counts(spark, (10, "a", 2), (70, "b", 3)).withColumn("hour", F.date_trunc("hour", "window_start"))
    old.write.partitionBy("hour").parquet(table)
    sinks.replace_minutes(spark, table, _counts(spark).limit(0), "2026-05-04 08:00:00", "2026-05-04 09:00:00")
    assert [r["key"] for r in spark.read.parquet(table).collect()] == ["b"]


def test_numeric_ids_come_from_the_first_object(spark):
    row = spark.createDataFrame([('{"x":"}","tagId":1.50} {"tagId":7}',)], "text string")
    variant = F.variant_get(F.parse_json(F.lit('{"tagId":1.50}')), "$.tagId", "variant")
    got = row.select(J.id_text(variant, J.json_type(variant), F.col("text"), "tagId")).first()[0]
    assert got == "1.50"
