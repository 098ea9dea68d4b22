"""The ingest side: report requests from the ad server's log become six-field events.

A report request is a ``POST`` to ``/reports/report`` (any case, optional trailing slash). Its
query carries ``tgid, chid, pbid, asid, pcid, pnid``; a request is rejected as ``non_scalar``
when one of them is repeated or written as ``name[...]`` (the web framework would hand over an
array or object), else as ``missing_key`` when a keyed one is absent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally import model
from adtally.functions import query_string as Q
from adtally.functions.time_buckets import minute_start
from adtally.operators.validate import keep_rows

KEYED_PARAMS = tuple(p for p, f in model.PARAM_TO_FIELD.items() if f in model.KEYED_FIELDS)


LINE_COLUMNS = ("seq", "arrival_ts", "method", "url")


def distinct_lines(log: DataFrame, columns: tuple[str, ...] = LINE_COLUMNS) -> DataFrame:
    """One row per seq: lines shipped twice are equal in every column, so ``distinct`` removes
    exactly the copies with a hash aggregate. Reports never use the body, so it is not shuffled."""
    return log.select(*columns).distinct()


def report_lines(lines: DataFrame) -> DataFrame:
    """Report requests with ``params``: decoded name/value pairs in query order.

    The route test is cheap and runs first; the query string is decoded once per remaining line.
    """
    routed = lines.where(Q.is_report_route(F.col("method"), Q.url_path(F.col("url"))))
    return routed.withColumn("params", Q.query_pairs(Q.url_query(F.col("url"))))


def report_requests(log: DataFrame) -> DataFrame:
    """Distinct report requests; the method test comes first, so that it reaches the Parquet scan."""
    return report_lines(distinct_lines(log.where(F.col("method") == F.lit(Q.REPORT_METHOD))))


def _any(cols: list[Column]) -> Column:
    out = cols[0]
    for c in cols[1:]:
        out = out | c
    return out


def with_acceptance(requests: DataFrame) -> DataFrame:
    """Add ``reason`` (non_scalar, missing_key or null) and the six event fields."""
    params = F.col("params")
    per_param = requests.withColumns(
        {
            **{f"_v_{p}": Q.values_of(params, p) for p in model.PARAM_TO_FIELD},
            **{f"_b_{p}": Q.has_bracket_form(params, p) for p in model.PARAM_TO_FIELD},
        }
    )
    non_scalar = _any(
        [(F.size(f"_v_{p}") > 1) | F.col(f"_b_{p}") for p in model.PARAM_TO_FIELD]
    )
    missing = _any([F.size(f"_v_{p}") == 0 for p in KEYED_PARAMS])
    reason = F.when(non_scalar, F.lit("non_scalar")).when(missing, F.lit("missing_key"))
    fields = {f: F.try_element_at(f"_v_{p}", F.lit(1)) for p, f in model.PARAM_TO_FIELD.items()}
    temp = [f"_{k}_{p}" for k in "vb" for p in model.PARAM_TO_FIELD]
    return per_param.withColumn("reason", reason).withColumns(fields).drop(*temp)


def query_parameters(requests: DataFrame) -> DataFrame:
    """seq, param, values: the decoded values of each report parameter present, in query order."""
    per_param = F.array(
        *[
            F.struct(F.lit(p).alias("param"), Q.values_of(F.col("params"), p).alias("values"))
            for p in model.PARAM_TO_FIELD
        ]
    )
    exploded = requests.select("seq", F.inline(per_param))
    return keep_rows(exploded, F.size("values") > 0, ["seq", "param", "values"])


def accepted_events(requests: DataFrame) -> DataFrame:
    """seq, arrival_ts and the six event fields of every accepted report request."""
    assessed = with_acceptance(requests)
    return keep_rows(assessed, F.col("reason").isNull(), ["seq", "arrival_ts", *model.EVENT_FIELDS])


def rejected_requests(requests: DataFrame) -> DataFrame:
    assessed = with_acceptance(requests)
    return keep_rows(assessed, F.col("reason").isNotNull(), ["seq", "arrival_ts", "reason"])


def parameter_census(requests: DataFrame) -> DataFrame:
    """name, requests: how many report requests carry each decoded parameter name."""
    names = F.array_distinct(F.transform("params", lambda p: p["name"]))
    return (
        requests.select(F.explode(names).alias("name"))
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def traffic_by_route(log: DataFrame) -> DataFrame:
    """Requests per minute, method and logged path, flagged when they are report traffic."""
    lines = distinct_lines(log).select(
        minute_start("arrival_ts").alias("window_start"),
        "method",
        Q.url_path(F.col("url")).alias("path"),
    )
    return (
        lines.groupBy("window_start", "method", "path")
        .agg(F.count(F.lit(1)).alias("requests"))
        .withColumn("is_report", Q.is_report_route(F.col("method"), F.col("path")))
    )
