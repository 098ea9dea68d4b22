"""Web captures against dated URL lists: was an address listed when it was fetched?

List entries come and go. Each dated change of an entry opens or closes an interval in which it is
valid, and every capture is joined with the entries that were valid at its own fetch time. Only
DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ADDED = "add"


def _host_and_path(url: Column) -> tuple[Column, Column]:
    """Without what doesn't matter: case, scheme, user, port, ``www.``, last slash, query, fragment."""
    bare = F.regexp_replace(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://|[?#].*$", "")
    host = F.regexp_extract(bare, r"^(?:[^/@]*@)?(?:www\.)?([^/:]*?)\.?(?::\d*)?(?:/.*)?$", 1)
    path = F.regexp_extract(bare, r"^[^/]*(/.*[^/])/*$", 1)
    return host, path


def address_keys(url: Column) -> Column:
    """What an entry may name to cover an address: host and path, the host, or a parent domain."""
    host, path = _host_and_path(url)
    labels = F.split(host, r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )
    page = F.when((host != "") & (path != ""), F.concat(host, path)).otherwise("")
    keys = F.concat(domains, F.array(page))
    return F.array_distinct(F.filter(keys, lambda k: k != ""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """entry, valid_from, valid_to: when each entry was on the list; valid_to is null while it still is.

    ``entries`` has entry, changed_at and action ("add" or anything else, which removes). Of several
    changes at one time a removal wins. Changes without an entry or a time are ignored. Entries are
    given without what doesn't matter in an address, so ``http://www.Example.com/`` is ``example.com``.
    """
    host, path = _host_and_path(F.col("entry"))
    changes = (
        entries.withColumn("entry", F.when(host != "", F.concat(host, path)))
        .where(F.col("entry").isNotNull() & F.col("changed_at").isNotNull())
        .groupBy("entry", "changed_at")
        .agg(F.coalesce(F.min(F.col("action").eqNullSafe(ADDED)), F.lit(False)).alias("listed"))
    )
    following = F.lead("changed_at").over(Window.partitionBy("entry").orderBy("changed_at"))
    return changes.select(
        "entry", F.col("changed_at").alias("valid_from"), following.alias("valid_to"), "listed"
    ).where("listed").drop("listed")


def match_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """page_id, fetched_at, listed, entries for every capture: the entries that covered it when it was fetched.

    ``captures`` has page_id, url and fetched_at; a page may be captured often. Equal captures have one row. A capture without an address or a time matches
    nothing. An interval includes its first moment, not its last. Intervals and captures meet month by
    month, which splits the captures of a busy host over many join keys.
    """
    fetched = captures.agg(F.min("fetched_at"), F.max("fetched_at")).first()
    first, last = (F.lit(t).cast("timestamp") for t in fetched)
    valid = validity_intervals(entries).select(
        F.col("entry").alias("key"), "valid_from", F.coalesce("valid_to", last + F.expr("interval 1 second")).alias("valid_to")
    )
    begin, end = F.greatest("valid_from", first), F.least("valid_to", last)
    months = F.sequence(F.date_trunc("month", begin), F.date_trunc("month", end), F.expr("interval 1 month"))
    valid = valid.where(begin <= end).withColumn("month", F.explode(months))
    wanted = captures.select(
        "page_id",
        "fetched_at",
        F.date_trunc("month", "fetched_at").alias("month"),
        F.explode_outer(address_keys(F.col("url"))).alias("key"),
    )
    at = F.col("fetched_at")
    valid = valid.select(F.col("key").alias("entry"), F.col("month").alias("valid_month"), "valid_from", "valid_to")
    covered = (F.col("key") == F.col("entry")) & (F.col("month") == F.col("valid_month"))
    found = wanted.join(valid, covered & (F.col("valid_from") <= at) & (at < F.col("valid_to")), "left")
    found = found.groupBy("page_id", "fetched_at").agg(F.sort_array(F.collect_set("entry")).alias("entries"))
    return found.select("page_id", "fetched_at", (F.size("entries") > 0).alias("listed"), "entries")
