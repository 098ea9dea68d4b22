"""Language of whole texts by rank-order n-gram profiles (out-of-place distance).

Every language has a profile: its most frequent letter n-grams, ordered by frequency. A text gets
such a profile of its own, from all of its letters. The out-of-place distance to a language is
the sum, over the text's n-grams, of how far each one's rank lies from its rank in the language's
profile; an n-gram that the profile lacks counts as out of place by the full profile length. The
nearest language wins.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtally.llm.samples import held_out, training_texts
from adtally.llm.words import add_columns
from adtally.sources.tables import table_path

PROFILE_SIZE = 400
TRAINING_TEXTS = 400  # at most so many texts of each language are learned from
LONGEST_NGRAM = 3
UNDETERMINED = "und"

FIELDS = [
    T.StructField("lang_pred", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("distance", T.DoubleType()),
]


@lru_cache(maxsize=1)
def _letter_codes() -> np.ndarray:
    """Code point -> its own number if it is a letter, else 0 (a gap between words)."""
    return np.fromiter((c if chr(c).isalpha() else 0 for c in range(0x110000)), np.uint64, 0x110000)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of the n-grams of up to three letters; a gap counts as a word's edge."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    letters = _letter_codes()[points]
    keep = letters > 0
    if not keep.any():
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    keep[1:] |= letters[:-1] > 0  # a run of other characters is one gap
    line = np.concatenate([np.zeros(1, np.uint64), letters[keep], np.zeros(1, np.uint64)])
    found, gram = [], line
    for n in range(1, LONGEST_NGRAM + 1):
        if n > 1:
            gram = (gram[:-1] << np.uint64(21)) | line[n - 1 :]
        middle = line[(n - 1) // 2 : (n - 1) // 2 + len(gram)]
        found.append(gram[middle > 0])
    codes = np.sort(np.concatenate(found))
    starts = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
    return codes[starts], np.diff(np.append(starts, len(codes)))


def ranked(codes: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The most frequent codes, ties by code."""
    return codes[np.argsort(-counts, kind="stable")[:size]]


@dataclass
class Profiles:
    """names: the languages; codes, ranks: each one's n-grams in code order and their ranks."""

    names: list[str]
    codes: list[np.ndarray]
    ranks: list[np.ndarray]

    @classmethod
    def learn(cls, samples: list[tuple[str, str]]) -> Profiles:
        totals: dict[str, dict[int, int]] = defaultdict(lambda: defaultdict(int))
        for text, lang in samples:
            for code, count in zip(*(x.tolist() for x in ngram_counts(text)), strict=True):
                totals[lang][code] += count
        names = sorted(name for name in totals if totals[name])
        codes, ranks = [], []
        for name in names:
            seen = np.array(sorted(totals[name]), np.uint64)
            best = ranked(seen, np.array([totals[name][int(c)] for c in seen]), PROFILE_SIZE)
            order = np.argsort(best)
            codes.append(best[order])
            ranks.append(order)
        return cls(names, codes, ranks)

    def distances(self, text: str | None) -> np.ndarray | None:
        """Share of the largest possible distance, per language; None without letters."""
        own = ranked(*ngram_counts(text or ""), PROFILE_SIZE)
        if not len(own):
            return None
        place, out = np.arange(len(own)), []
        for codes, ranks in zip(self.codes, self.ranks, strict=True):
            at = np.minimum(np.searchsorted(codes, own), len(codes) - 1)
            away = np.where(codes[at] == own, np.abs(ranks[at] - place), PROFILE_SIZE)
            out.append(away.sum() / (PROFILE_SIZE * len(own)))
        return np.array(out)


def identify_language(
    documents: DataFrame, profiles: Profiles, keep: list[str], text: str = "text"
) -> DataFrame:
    """The columns ``keep`` with lang_pred, score and distance for every row.

    lang_pred: the nearest language; ``und`` for a null text, one without letters, or if no
    language was learned; ties go to the first name in order. distance: 0 (same order of
    n-grams) to 1 (no n-gram in common). score: 0.5 where two languages are equally near, up to 1;
    0 for ``und``.
    """

    def compute(texts: pa.Array) -> list[pa.Array]:
        langs, scores, nearest = [], [], []
        for value in texts.to_pylist():
            away = profiles.distances(value) if profiles.names else None
            if away is None:
                langs.append(UNDETERMINED), scores.append(0.0), nearest.append(1.0)
                continue
            best = int(np.argmin(away))
            second = float(np.min(np.delete(away, best), initial=1.0))
            langs.append(profiles.names[best])
            nearest.append(float(away[best]))
            scores.append(second / (second + nearest[-1]))
        return [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(nearest, pa.float64())]

    return add_columns(documents, compute, FIELDS, keep, text)


def learn_profiles(documents: DataFrame) -> Profiles:
    """Profiles from the labelled texts outside the held-out fifth, a bounded sample of each."""
    return Profiles.learn(
        training_texts(documents, documents.select("doc_id", "lang"), "lang", TRAINING_TEXTS)
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, held_out, lang_pred, score, distance: the predicted language of every document."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    found = identify_language(documents, learn_profiles(documents), ["doc_id"])
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "distance")
