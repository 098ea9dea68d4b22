"""Documents whose whole text is a known licence, by digest of a canonical form.

Texts that differ only in case, punctuation, spacing, title, copyright lines or in British and American
spelling have one canonical form and one digest. Documents are joined with the known digests; only
DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.license_texts import LICENSE_TEXTS

# Spellings and terms that count as the same in licences, after lower-casing.
EQUIVALENT = {
    "licence": "license",
    "sub-license": "sublicense",
    "sub license": "sublicense",
    "acknowledgement": "acknowledgment",
    "judgement": "judgment",
    "isation": "ization",
    "organise": "organize",
    "authorise": "authorize",
    "recognise": "recognize",
    "favour": "favor",
    "labour": "labor",
    "centre": "center",
    "programme": "program",
    "wilful": "willful",
    "whilst": "while",
    "non-commercial": "noncommercial",
    "non-infringement": "noninfringement",
    "per cent": "percent",
    "copyright owner": "copyright holder",
}
_MARK = r"(?:copyright|\(c\)|©)"
# A licence's own sentences can also have "copyright" or "(c)" at the head of a line. A statement has a
# year or a placeholder behind it, or stands before all other text.
COPYRIGHT_LINE = rf"(?m)^[^\p{{L}}\p{{N}}\n]*{_MARK}(?:{_MARK}|[ \t:,])*(?:\d{{4}}|[<\[{{])[^\n]*$"
# Licences are stored with and without their name on top.
TITLE = r"\A[^\p{L}\p{N}]*+(?:the )?(?:[\p{L}\p{N}.-]+\s+){1,4}?licen[cs]e\b(?:\s*\([^)\n]*\))?"
FIRST_LINES = rf"\A(?:[^\p{{L}}\p{{N}}(©]*+(?:{_MARK}[^\n]*+|all rights reserved\b))+"


def canonical_digest(text: Column) -> Column:
    """SHA-256 of the canonical text; null for a null text or one without letters and digits."""
    text = F.lower(text)
    for dropped in (TITLE, FIRST_LINES, TITLE, COPYRIGHT_LINE):
        text = F.regexp_replace(text, dropped, " ")
    words = F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))
    for spelling, same in EQUIVALENT.items():
        words = F.replace(words, F.lit(spelling.replace("-", " ")), F.lit(same))
    return F.when(words != "", F.sha2(words, 256))


def known_licenses(spark: SparkSession) -> DataFrame:
    """license_id, text of the licences that come with the library."""
    return spark.createDataFrame(list(LICENSE_TEXTS.items()), "license_id string, text string")


def match_licenses(documents: DataFrame, licenses: DataFrame) -> DataFrame:
    """doc_id, digest, license_ids for every document.

    license_ids: sorted ids of the licences with the document's canonical text, empty if there is none.
    ``licenses`` has license_id and text, and may hold several versions of a licence.
    """
    known = (
        licenses.select("license_id", canonical_digest(F.col("text")).alias("digest"))
        .where(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(F.sort_array(F.collect_set("license_id")).alias("license_ids"))
    )
    found = documents.select("doc_id", canonical_digest(F.col("text").cast("string")).alias("digest"))
    return found.join(known, "digest", "left").select(
        "doc_id", "digest", F.coalesce("license_ids", F.array().cast("array<string>")).alias("license_ids")
    )
