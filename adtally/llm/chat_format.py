"""Conversations as one training text each, with a loss mask, in Spark expressions only.

A conversation's turns are sorted, neighbouring turns of one role share one header, and the text is
joined from the pieces:

    <|turn|>user<|says|>first text<|next|>second text<|end|><|turn|>assistant<|says|>answer<|end|>

Roles and texts are escaped, so nothing that a speaker writes can pass for a marker, and
``read_turns`` gives every turn back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, NEXT, END = "<|turn|>", "<|says|>", "<|next|>", "<|end|>"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """Without the two characters that begin a marker; null: empty."""
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(text, F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _split(text: Column, marker: str) -> Column:
    return F.split(text, f"\\Q{marker}\\E", -1)


def format_conversations(conversations: DataFrame) -> DataFrame:
    """conv_id, formatted, loss_spans: one row per conversation.

    Rows are ordered by turn, those without a turn first; equal turns by role and text, and repeated
    rows stay. A null role or text counts as empty. loss_spans: start (from 0) and length, in
    characters of ``formatted``, of every assistant text.
    """
    rows = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    turns = conversations.groupBy("conv_id").agg(rows.alias("rows"))

    def piece(row: Column, place: Column) -> Column:
        before = F.get("rows", place - 1)
        header = F.concat(F.lit(TURN), escaped(row.role), F.lit(SAYS))
        head = (
            F.when(place == 0, header)
            .when(before.role.eqNullSafe(row.role), F.lit(NEXT))
            .otherwise(F.concat(F.lit(END), header))
        )
        learned = F.coalesce(row.role == LEARNED_ROLE, F.lit(False))
        return F.struct(head.alias("head"), escaped(row.text).alias("body"), learned.alias("learned"))

    def extend(done: Column, part: Column) -> Column:
        start = done.upto + F.length(part.head)
        span = F.struct(start.alias("start"), F.length(part.body).alias("length"))
        return F.struct(
            (start + F.length(part.body)).alias("upto"),
            F.when(part.learned, F.concat(done.spans, F.array(span))).otherwise(done.spans).alias("spans"),
        )

    nothing = F.struct(
        F.lit(0).alias("upto"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")
    )
    texts = F.flatten(F.transform("pieces", lambda p: F.array(p.head, p.body)))
    return turns.select("conv_id", F.transform("rows", piece).alias("pieces")).select(
        "conv_id",
        F.concat(F.array_join(texts, ""), F.lit(END)).alias("formatted"),
        F.aggregate("pieces", nothing, extend, lambda done: done.spans).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation holds."""

    def block(text: Column) -> Column:
        parts = _split(F.substring(text, len(TURN) + 1, F.length(text)), SAYS)
        role = unescaped(parts[0]).alias("role")
        return F.transform(_split(parts[1], NEXT), lambda t: F.struct(role, unescaped(t).alias("text")))

    blocks = _split(formatted, END)
    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), block))


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """Everything under the loss mask, in order, as it was written."""
    return F.array_join(
        F.transform(loss_spans, lambda s: unescaped(F.substring(formatted, s.start + 1, s.length))), ""
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Counts and digests of the formatted conversations, read back from the formatted text."""
    formatted = format_conversations(conversations).select(
        "conv_id",
        read_turns(F.col("formatted")).alias("turns"),
        learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    line = F.lit("\n")
    written = F.transform("turns", lambda t: F.concat(t.role, line, t.text, line))
    return formatted.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(written, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
