"""What each document filter removes, in every order in which the filters can be applied.

Word counts come from a sparse document-term matrix. It lies in shards of whole rows in the usual
compressed form; a word has one number in all shards. The filters' outcomes are counted once per
combination, so the orders are worked out on a small table, whatever the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtally.llm.words import slices
from adtally.session import stored
from adtally.sources.tables import table_path

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 3
MARKUP = "[#$%&*|]"
FILTERS = "ABCDE"


def _local_rows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """A compressed matrix of the texts' words: row bounds, terms, counts, and the terms' words."""
    found = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
    sizes = pc.list_value_length(found).to_numpy(zero_copy_only=False).astype(np.int64)
    row, words = np.repeat(np.arange(len(texts)), sizes), found.flatten()
    filled = pc.greater(pc.binary_length(words), 0)
    row, words = row[filled.to_numpy(zero_copy_only=False)], words.filter(filled).dictionary_encode()
    width = max(len(words.dictionary), 1)
    cells, counts = np.unique(row * width + words.indices.to_numpy(), return_counts=True)
    bounds = np.searchsorted(cells, np.arange(len(texts) + 1) * width)
    return bounds, cells % width, counts, words.dictionary


def document_term_matrix(documents: DataFrame, keep: list[str]) -> tuple[DataFrame, DataFrame]:
    """(matrix, dictionary) of the words of whole texts.

    A word is a longest run of characters other than ASCII white space; case counts. Null and empty
    texts have rows without entries. ``dictionary`` has word and term, its number in every shard.
    Each row of ``matrix`` is one shard: rows (the columns ``keep`` of its documents), bounds (where
    each document's entries begin, and the end), terms and counts. Both are written to the shared
    folder, so that a word keeps its number when tasks run again.
    """
    source = documents.select(F.struct(*keep).alias("row"), F.col("text").cast("string").alias("_whole_text"))
    schema = T.StructType(
        [T.StructField("shard", T.LongType()), T.StructField("rows", T.ArrayType(source.schema["row"].dataType))]
        + T.StructType.fromDDL("bounds array<int>, places array<int>, counts array<int>, words array<string>").fields
    )

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        shard = (context.partitionId() if context else 0) << 33
        for batch in batches:
            for part in slices(batch, 1):
                bounds, places, counts, words = _local_rows(part.column(1))
                lists = [part.column(0), *(pa.array(x, pa.int32()) for x in (bounds, places, counts))]
                lists.append(words.cast(pa.string()))
                whole = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists]
                yield pa.RecordBatch.from_arrays([pa.array([shard]), *whole], names=schema.names)
                shard += 1

    local = stored(source.mapInArrow(shards, schema), "word-shards")
    used = local.select("shard", F.posexplode("words").alias("place", "word"))
    words = used.select("word").distinct()
    dictionary = stored(words.withColumn("term", F.monotonically_increasing_id()), "dictionary")
    # A shard names each of its words once, so even the most common word has one row per shard.
    numbered = used.join(dictionary, "word").groupBy("shard").agg(
        F.sort_array(F.collect_list(F.struct("place", "term")))["term"].alias("own_terms")
    )
    matrix = local.drop("words").join(numbered, "shard", "left").select(
        "rows", "bounds", F.transform("places", lambda p: F.get("own_terms", p)).alias("terms"), "counts"
    )
    return matrix, dictionary


def word_totals(matrix: DataFrame) -> DataFrame:
    """The documents of a matrix with n_words and n_distinct: row sums and numbers of entries."""
    row = matrix.schema["rows"].dataType.elementType
    schema = T.StructType(
        [T.StructField("row", row), *T.StructType.fromDDL("n_words long, n_distinct long").fields]
    )

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                bounds, counts = (batch.column(c)[i].values.to_numpy() for c in ("bounds", "counts"))
                running = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
                sums, entries = np.diff(running[bounds]), np.diff(bounds).astype(np.int64)
                columns = [batch.column("rows")[i].values, pa.array(sums), pa.array(entries)]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return matrix.select("rows", "bounds", "counts").mapInArrow(totals, schema).select("row.*", "n_words", "n_distinct")


def failed_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """part, failed (the letters of the filters that documents fail), documents, good, toxic.

    part is the language, or empty for null. good and toxic count documents labelled quality = 1 and
    toxic = 1. A null text counts as empty. A document fails

    A: under 200 words; B: fewer than half its words are distinct; C: over 3 % of its characters are
    capitals A-Z; D: it holds one of #$%&*|; E: another document with a smaller doc_id has its text.

    Of rows that share a doc_id and a text, all but one fail E. Labels that repeat a doc_id count if any of
    their rows has the 1.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    described = documents.select(
        "doc_id",
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
        (100 * capitals > MAX_CAPITAL_PERCENT * F.length(text)).alias("C"),
        text.rlike(MARKUP).alias("D"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        text.alias("text"),
    )
    matrix, _ = document_term_matrix(described, ["doc_id", "part", "C", "D", "digest"])
    marks = labels.groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    counted = word_totals(matrix).join(marks, "doc_id", "left")
    failed = F.concat(
        F.when(F.col("n_words") < MIN_WORDS, "A").otherwise(""),
        F.when(100 * F.col("n_distinct") < MIN_DISTINCT_PERCENT * F.col("n_words"), "B").otherwise(""),
        F.when(F.col("C"), "C").otherwise(""),
        F.when(F.col("D"), "D").otherwise(""),
    )
    kind = ["part", "failed", "good", "toxic"]
    totals = [F.count(F.lit(1)).alias("documents")]
    flags = counted.select(
        "doc_id", "digest", "part", failed.alias("failed"),
        *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")],
    )
    # Copies of a text collapse before they meet: a text has one row per kind of document.
    copies = flags.groupBy("digest", *kind).agg(*totals, F.min("doc_id").alias("least"))
    first = copies.groupBy("digest").agg(F.min(F.struct("least", *kind)).alias("first"))
    originals = first.select("first.*").groupBy(*kind).agg(*totals)
    everything = copies.groupBy(*kind).agg(F.sum("documents").alias("documents"))
    later = everything.unionByName(originals.withColumn("documents", -F.col("documents")))
    later = later.groupBy(*kind).agg(F.sum("documents").alias("documents"))
    outcomes = originals.unionByName(later.withColumn("failed", F.concat("failed", F.lit("E"))))
    return outcomes.groupBy("part", "failed").agg(
        F.sum("documents").alias("documents"),
        F.sum(F.when(F.col("good"), F.col("documents")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("documents")).otherwise(0)).alias("toxic"),
    )


def _every_order() -> Column:
    """All orders of the filters, a row for each step."""
    steps = [(order, step) for order in map("".join, permutations(FILTERS)) for step in range(len(FILTERS))]
    return F.inline(
        F.array(*[
            F.struct(
                F.lit(order).alias("filter_order"), F.lit(step + 1).alias("step"),
                F.lit(order[step]).alias("filter"), F.lit(order[:step]).alias("before"),
            )
            for order, step in steps
        ])
    )


def filter_interactions(outcomes: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, from the counts of ``failed_filters``.

    kept: documents left after the step. removed: those it removes. redundant: those that fail its
    filter but were removed before. unique_fails: those that fail its filter alone. good_lost and
    toxic_lost: labelled documents that it removes. shapley: what its filter removes, over all orders.
    """
    rows = outcomes.select("part", "failed", "documents", "good", "toxic", _every_order())
    fails = F.col("failed").contains(F.col("filter"))
    gone = F.call_function("translate", "failed", "before", F.lit("")) != F.col("failed")

    def total(condition: Column, column: str = "documents") -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    steps = rows.groupBy("part", "filter_order", "step", "filter").agg(
        total(~fails & ~gone).alias("kept"),
        total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"),
        total(F.col("failed") == F.col("filter")).alias("unique_fails"),
        total(fails & ~gone, "good").alias("good_lost"),
        total(fails & ~gone, "toxic").alias("toxic_lost"),
    )
    shapley = steps.groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    return steps.join(shapley, ["part", "filter"]).drop("filter")


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The interactions of the five filters over all documents, by language."""
    documents, labels = (spark.read.parquet(table_path(tables_dir, t)) for t in ("documents", "labels"))
    return filter_interactions(failed_filters(documents, labels))
