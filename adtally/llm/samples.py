"""Held-out documents and bounded training samples, shared by the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HELD_OUT_SHARE = 5


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fixed fifth of all documents that no classifier learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % HELD_OUT_SHARE == 0


def training_texts(
    documents: DataFrame, labels: DataFrame, label: str, per_label: int
) -> list[tuple[str, object]]:
    """(text, label) of at most ``per_label`` documents of each label, in a fixed pseudo-random order.

    ``labels`` has doc_id and the label. The documents are chosen by a hash of their id over the
    narrow label table; only the chosen texts are then read, so what reaches the driver is bounded
    by the number of labels.
    """
    known = labels.where(~held_out() & F.col(label).isNotNull()).select(
        "doc_id", label, F.xxhash64(F.col("doc_id").cast("string")).alias("mixed")
    )
    # Only the lowest hashes are ranked, about four times as many as needed, however common a label is.
    sizes = known.groupBy(label).agg((F.lit(4.0 * per_label) / F.count("*")).alias("share"))
    low = known.join(F.broadcast(sizes), label).where(F.col("mixed") / 2.0**64 + 0.5 <= F.col("share"))
    order = Window.partitionBy(label).orderBy("mixed", "doc_id")
    chosen = (
        low.withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= per_label)
        .drop("share", "place")
    )
    rows = (
        documents.select("doc_id", "text")
        .where(F.col("text").isNotNull())
        .join(F.broadcast(chosen), "doc_id")
        .select("text", label, "mixed", "doc_id")
        .collect()
    )
    return [(r[0], r[1]) for r in sorted(rows, key=lambda r: (r[2], r[3]))]
