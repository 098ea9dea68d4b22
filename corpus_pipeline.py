"""From raw documents to training tokens, in stages that each run on what the one before kept.

Every stage is a function (spark, documents, tables_dir) -> DataFrame. ``run`` writes each result to
the shared folder as Parquet and reads it again, so that a lost executor never costs more than the
running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.decontamination import find_contamination
from adtally.llm.language_id import UNDETERMINED, identify_language, learn_profiles
from adtally.llm.near_duplicates import near_duplicate_classes
from adtally.llm.repeated_passages import repeated_passages, without_passages
from adtally.llm.sentencepiece_codec import PieceCodec, encode_texts, model_path
from adtally.session import stored
from adtally.sources.tables import table_path


def keep_known_languages(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without letters and those that share no n-gram with any learned language."""
    found = identify_language(documents, learn_profiles(documents), documents.columns)
    known = (F.col("lang_pred") != UNDETERMINED) & (F.col("distance") < 1)
    return found.where(known).select(*documents.columns)


def keep_one_of_each_class(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Of every class of near duplicates, keep the document with the least id."""
    classes = near_duplicate_classes(documents).where(F.col("doc_id") == F.col("class_id"))
    return documents.join(classes.select("doc_id"), "doc_id", "left_semi")


def cut_repeated_passages(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that another document keeps; n_chars follows the text."""
    shorter = without_passages(documents, repeated_passages(documents))
    return shorter.withColumn("n_chars", F.length("text").cast("long")).select(*documents.columns)


def drop_benchmark_copies(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages in a twentieth of their words or more."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    found = find_contamination(documents, benchmark, documents.columns)
    return found.where(~F.col("contaminated")).select(*documents.columns)


def encode(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """doc_id, token_ids, restored: the training tokens."""
    return encode_texts(documents, PieceCodec.load(model_path()), ["doc_id"])


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each_class),
    ("repeated passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_copies),
    ("tokenisation", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the stored documents; the training tokens of what is kept."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, tables_dir), name.replace(" ", "-"))
    return documents
