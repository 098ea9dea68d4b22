"""Toxicity of whole texts by compression distance.

Two zstandard dictionaries are trained: one on ordinary text, one on toxic text. Both hold the
same common words; the toxic one also holds the pieces of words that toxic texts have and
ordinary texts hardly ever have. Every window of a text is compressed with each of them. A window
that the toxic dictionary shortens by enough bytes speaks for toxicity, and the share of such
windows in the text gives its score. Both thresholds are calibrated on labelled texts that the
dictionaries were not trained on.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtally.llm.samples import held_out, training_texts
from adtally.llm.words import add_columns
from adtally.sources.tables import table_path

TRAINING_TEXTS = 1500  # at most so many texts of each label are learned from
WINDOW_WORDS = 8
COMMON_WORDS = 3000
PIECE_BYTES = 4
LEVEL = 3

FIELDS = [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())]
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def windows(text: str | None) -> list[bytes]:
    """The text in lower case, eight words at a time.

    The last window reaches back to be full, and a shorter text is repeated: zstandard leaves a very
    short input uncompressed, which would hide what a dictionary saves.
    """
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    step = WINDOW_WORDS
    if 0 < len(words) < step:
        words = (words * step)[:step]
    last = max(len(words) - step, 0)
    starts = [min(i, last) for i in range(0, len(words), step)]
    return [b" %b " % b" ".join(words[i : i + step]) for i in starts]


def _bare_words(text: str) -> set[bytes]:
    words = text.encode("utf-8", "replace").translate(_LOWER).split()
    return {b" %b " % w.strip(b".,;:!?") for w in words}


def _pieces(word: bytes) -> list[bytes]:
    return [word[i : i + PIECE_BYTES] for i in range(len(word) - PIECE_BYTES + 1)]


@dataclass
class ToxicityModel:
    """The two dictionaries, the bytes a window must save, and the share of such windows."""

    ordinary: bytes
    toxic: bytes
    saving: int = 2
    share: float = 0.05

    @classmethod
    def train(cls, samples: list[tuple[str, int]]) -> ToxicityModel:
        """Two thirds of the texts make the dictionaries; the others calibrate the thresholds."""
        fit = [x for i, x in enumerate(samples) if i % 3]
        model = cls(*_dictionaries([t for t, y in fit if y], [t for t, y in fit if not y]))
        model._calibrate([x for i, x in enumerate(samples) if i % 3 == 0])
        return model

    def savings(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """Per text, how many bytes shorter each window is with the toxic dictionary."""
        plain, toxic = _compressor(self.ordinary), _compressor(self.toxic)
        return [
            np.array([len(plain.compress(w)) - len(toxic.compress(w)) for w in windows(t)], int)
            for t in texts
        ]

    def _calibrate(self, samples: list[tuple[str, int]]) -> None:
        label = np.array([bool(y) for _, y in samples])
        if not label.any() or label.all():
            return
        saved = self.savings(t for t, _ in samples)
        best = -1.0
        for saving in range(1, 7):
            shares = np.array([np.mean(s >= saving) if len(s) else 0.0 for s in saved])
            for share in np.unique(np.quantile(shares, np.linspace(0.02, 0.98, 97))):
                hit = shares >= max(share, 1e-6)
                # Toxic texts are rare: a false alarm weighs more than a miss.
                fit = hit[label].mean() - 3 * hit[~label].mean()
                if fit > best:
                    best, self.saving, self.share = fit, saving, float(max(share, 1e-6))

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        """0 to 1; 0.5 where the share of toxic windows equals the calibrated one."""
        shares = [np.mean(s >= self.saving) if len(s) else 0.0 for s in self.savings(texts)]
        shares = np.array(shares, float)
        return shares / (shares + self.share)


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(
        level=LEVEL, dict_data=dictionary, write_content_size=False, write_dict_id=False
    )


def _dictionaries(toxic: list[str], ordinary: list[str]) -> tuple[bytes, bytes]:
    """Common words for both; in front, the toxic pieces or as many empty bytes.

    Equal lengths keep every common word at the same distance in both dictionaries, so an
    ordinary window compresses alike with either.
    """
    pieces, words = ({}, {})
    for label, texts in (("toxic", toxic), ("ordinary", ordinary)):
        pieces[label], words[label] = Counter(), Counter()
        for text in texts:
            own = _bare_words(text)
            words[label].update(own)
            pieces[label].update({p for w in own for p in _pieces(w)})
    least = max(2, 0.01 * len(toxic))
    scale = (len(ordinary) + 1) / (len(toxic) + 1)
    telling = {
        p
        for p, n in pieces["toxic"].items()
        if n >= least and (n + 0.5) * scale >= 8 * (pieces["ordinary"][p] + 0.5)
    }
    parts, missing = [], set(telling)
    for word, _ in sorted(words["toxic"].items(), key=lambda x: (-x[1], x[0])):
        at = [i for i, p in enumerate(_pieces(word)) if p in telling]
        if at and missing.intersection(_pieces(word)):
            parts.append(word[at[0] : at[-1] + PIECE_BYTES])
            missing.difference_update(_pieces(parts[-1]))
    special = b"".join(reversed(parts))
    common = sorted(words["ordinary"].items(), key=lambda x: (-x[1], x[0]))[:COMMON_WORDS]
    shared = b" " + b"".join(w[1:] for w, _ in reversed(common))
    shared = shared.rjust(16, b"\0")  # zstandard asks for eight bytes at least
    return bytes(len(special)) + shared, special + shared


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, keep: list[str], text: str = "text"
) -> DataFrame:
    """The columns ``keep`` with score (0 to 1) and predicted (1 from a score of 0.5).

    A null or empty text has no toxic window and scores 0.
    """

    def compute(texts: pa.Array) -> list[pa.Array]:
        score = model.scores(texts.to_pylist())
        return [pa.array(score, pa.float64()), pa.array((score >= 0.5).astype(np.int32))]

    return add_columns(documents, compute, FIELDS, keep, text)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, held_out, score, predicted for every document."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    labels = spark.read.parquet(table_path(tables_dir, "labels")).select("doc_id", "toxic")
    model = ToxicityModel.train(training_texts(documents, labels, "toxic", TRAINING_TEXTS))
    found = score_toxicity(documents, model, ["doc_id"])
    return found.select("doc_id", held_out().alias("held_out"), "score", "predicted")
