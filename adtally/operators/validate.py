"""Schema conformance for topic messages: classify, quarantine and decode.

``classify_messages`` adds to each message its status (valid, invalid or skipped), the first
failing reason and the six decoded ids. It is a pure projection: no shuffle, no Python, so the
same function serves a batch replay and a streaming query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally import model
from adtally.functions import json_events as J

VALID = "valid"
INVALID = "invalid"
SKIPPED = "skipped"


def classify_messages(messages: DataFrame) -> DataFrame:
    """Add ``status``, ``reason``, ``missing``, ``member_names`` and the six ids to messages.

    reason is the first failing test among malformed, unknown_field, non_scalar and missing_key;
    it is null for valid events and for skipped literal nulls. ``missing`` names the keyed ids
    that are absent or JSON null, in event order.

    Most messages hold only string values and are decoded by a plain string-schema parse; only
    the others are parsed a second time with variant-typed ids, which tells numbers, booleans,
    nulls, arrays and objects apart. Their ids are derived inside one ``transform``: spelled out for
    each id, the generated method outgrows what the JVM compiles, and every message is then decoded by
    interpreted bytecode. Each step is its own projection so that Catalyst never copies a JSON parse
    into two places.
    """
    text = F.col("_text")
    strings = F.col("_strings")
    exact = F.try_element_at("_exact", F.lit(1))
    plain = F.col("_plain")
    df = messages.withColumn("_text", J.message_text(F.col("value")))
    df = df.withColumns(
        {
            "_plain": J.only_string_values(text),
            "_strings": J.parse_event_strings(text),
            "member_names": J.object_member_names(text),
        }
    )
    df = df.withColumn("_variants", F.when(~plain, F.array(J.parse_event_variants(text))))
    df = df.withColumn("_exact", F.transform("_variants", lambda variants: J.exact_ids(variants, text)))
    df = df.withColumns({f: F.when(plain, strings[f]).otherwise(exact[f]) for f in model.EVENT_FIELDS})

    skipped = J.is_literal_null(text)
    malformed = (
        F.col("value").isNull()
        | ~J.is_valid_utf8(text)
        | strings.isNull()
        | strings[J.CORRUPT].isNotNull()
    )
    unknown = F.coalesce(
        F.exists("member_names", lambda n: ~n.isin(*model.EVENT_FIELDS)), F.lit(False)
    )
    non_scalar = ~plain & F.coalesce(exact[J.NON_SCALAR], F.lit(False))
    missing = F.array_compact(
        F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in model.KEYED_FIELDS])
    )
    df = df.withColumn("missing", missing)
    reason = (
        F.when(skipped, F.lit(None).cast("string"))
        .when(malformed, F.lit("malformed"))
        .when(unknown, F.lit("unknown_field"))
        .when(non_scalar, F.lit("non_scalar"))
        .when(F.size("missing") > 0, F.lit("missing_key"))
    )
    df = df.withColumn("reason", reason).withColumn(
        "status",
        F.when(skipped, F.lit(SKIPPED))
        .when(F.col("reason").isNull(), F.lit(VALID))
        .otherwise(F.lit(INVALID)),
    )
    return df.drop("_text", "_plain", "_strings", "_variants", "_exact")


def keep_rows(df: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, projected to ``columns``.

    A plain ``where`` on a computed column is pushed below the projection that computes it, and
    Catalyst then evaluates the expression (here a JSON parse) twice: once in the filter and
    once in the projection. Emitting the kept rows from a generator keeps one evaluation.
    """
    row = F.struct(*[F.col(c) for c in columns])
    return df.select(F.inline(F.when(condition, F.array(row))))


def distinct_records(messages: DataFrame) -> DataFrame:
    """Keep one row per (topic, partition, offset): an export may hold a record more than once.

    Rows equal in the record key are copies, equal in every column, and every column here is a
    function of the record; so a hash ``distinct`` over the (narrow) columns removes exactly the
    copies. It runs as a hash aggregate with a map-side pre-aggregation, unlike
    ``dropDuplicates``, whose ``first()`` over string columns forces a sort-based aggregate.
    """
    return messages.distinct()


EVENT_COLUMNS = ("topic", "partition", "offset", "timestamp", *model.EVENT_FIELDS)


def valid_events(
    messages: DataFrame, *, dedupe: bool = True, fields: tuple[str, ...] = model.EVENT_FIELDS
) -> DataFrame:
    """Decoded valid events, one row per distinct record, with the ids in ``fields``.

    Classification is a projection, so copies are removed after it, on the narrow decoded
    columns: the shuffle carries the record key, the timestamp and the ids a report needs
    instead of the raw message bytes.
    """
    classified = classify_messages(messages)
    columns = ["topic", "partition", "offset", "timestamp", *fields]
    events = keep_rows(classified, F.col("status") == VALID, columns)
    return distinct_records(events) if dedupe else events


def quarantined(messages: DataFrame) -> DataFrame:
    """Invalid messages with their reason and original value, one row per distinct record."""
    classified = classify_messages(messages)
    out = keep_rows(
        classified,
        F.col("status") == INVALID,
        ["topic", "partition", "offset", "timestamp", "reason", "value"],
    )
    return distinct_records(out)


def fail_on_invalid(classified: DataFrame) -> DataFrame:
    """Fail-fast mode: raise at the first invalid message instead of quarantining it.

    The check is an expression evaluated on the executors, so the job stops as soon as a task
    meets an invalid record; skipped literal nulls pass.
    """
    guard = F.when(
        F.col("status") == INVALID,
        F.raise_error(
            F.concat(
                F.lit("invalid message in "),
                F.col("topic"),
                F.lit("/"),
                F.col("partition").cast("string"),
                F.lit("@"),
                F.col("offset").cast("string"),
                F.lit(": "),
                F.col("reason"),
            )
        ),
    )
    return classified.withColumn("_guard", guard).where(F.col("_guard").isNull()).drop("_guard")
