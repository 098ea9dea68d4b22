"""Words of whole texts as 64-bit codes, computed with array operations on Arrow buffers.

A word is a longest run of digits, Latin letters and non-ASCII characters; A-Z count as a-z.
Equal words have equal codes in every text and on every machine, so later steps compare, hash
and count numbers instead of strings. Two different words share a code with probability 2^-64.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES = 2 << 20  # text that one task holds in arrays at a time (or one whole longer text)
_HASH_BYTES = 1 << 19
_POWER_BITS = 20  # so many powers serve one stretch of _HASH_BYTES, and the words of a usual slice
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit numbers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _letters() -> np.ndarray:
    """Byte -> random 64-bit value; 0 for separators, one value for a letter's two cases."""
    value = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
    is_word = np.zeros(256, bool)
    is_word[ord("0") : ord("9") + 1] = is_word[ord("a") : ord("z") + 1] = is_word[128:] = True
    value[~is_word] = 0
    value[ord("A") : ord("Z") + 1] = value[ord("a") : ord("z") + 1]
    return value


_LETTERS = _letters()
_IS_WORD = _LETTERS != 0


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2^64."""
    base = 0xD6E8FEB86659FD93
    up, down = np.full(n, base, np.uint64), np.full(n, pow(base, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


@dataclass
class Words:
    """The words of several texts, one after another.

    code: 64-bit code of each word. first: where each text's words begin, one entry more than
    texts. start, end: byte range of each word in its own text.
    """

    code: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def text_of(self, word: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, word, "right") - 1

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array, and where each begins (null: empty)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def words_of(texts: pa.Array) -> Words:
    raw, at = text_bytes(texts)
    inside = _IS_WORD[raw]
    before = np.empty_like(inside)
    before[:1], before[1:] = False, inside[:-1]
    begins = at[:-1][at[:-1] < len(raw)]
    before[begins] = False
    start = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1:], after[:-1] = False, inside[1:]
    after[begins[begins > 0] - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    code = np.empty(len(start), np.uint64)
    cuts = np.unique(np.searchsorted(start, np.arange(0, len(raw) + _HASH_BYTES, _HASH_BYTES)))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        s, e = start[a:b] - start[a], end[a:b] - start[a]
        size = int(e[-1])
        up, down = _powers(1 << max(_POWER_BITS, size.bit_length()))
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(_LETTERS[raw[start[a] : start[a] + size]] * up[:size], out=total[1:])
        code[a:b] = mix((total[e] - total[s]) * down[s])
    first = np.searchsorted(start, at)
    own = np.repeat(at[:-1], np.diff(first))
    return Words(code, first, start - own, end - own)


def shingles_of(words: Words, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all runs of ``width`` words, and where each text's runs begin.

    A text with fewer words, but not none, has one shingle: all its words.
    """
    n = words.counts()
    factor = mix(np.arange(1, width + 1, dtype=np.uint64) * _ODD) | np.uint64(1)
    padded = np.concatenate([words.code, np.zeros(width, np.uint64)])
    total = np.zeros(len(words.code), np.uint64)
    for j in range(width):
        total += padded[j : j + len(total)] * factor[j]
    short = np.flatnonzero((n > 0) & (n < width))
    at = words.first[short]
    total[at] = 0
    for j in range(width - 1):
        total[at] += np.where(n[short] > j, padded[at + j] * factor[j], np.uint64(0))
    runs = np.where(n > 0, np.maximum(n - width + 1, 1), 0)
    first = np.concatenate([[0], np.cumsum(runs)])
    take = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], runs)
    return mix(total[take]), first


def run_codes(words: Words, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A code for the words of each range; ranges of equal words have equal codes."""
    up, down = _powers(1 << max(_POWER_BITS, len(words.code).bit_length()))
    total = np.zeros(len(words.code) + 1, np.uint64)
    np.cumsum(words.code * up[: len(words.code)], out=total[1:])
    return mix((total[stop] - total[start]) * down[start])


def slices(batch: pa.RecordBatch, texts: int) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with at most SLICE_BYTES of text, or one row that has more."""
    return slices_by_size(batch, text_bytes(batch.column(texts))[1])


def slices_by_size(batch: pa.RecordBatch, at: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Slices as above; ``at`` has the bytes of text before each row, and those of all rows at its end."""
    row = 0
    while row < batch.num_rows:
        stop = int(np.searchsorted(at, at[row] + SLICE_BYTES, "right")) - 1
        stop = min(max(stop, row + 1), batch.num_rows)
        yield batch.slice(row, stop - row)
        row = stop


def add_columns(
    documents: DataFrame,
    compute: Callable[[pa.Array], list[pa.Array]],
    fields: list[T.StructField],
    keep: list[str],
    text: str = "text",
) -> DataFrame:
    """The columns ``keep`` and, behind them, ``fields`` as computed from whole texts.

    An input column whose name is among ``fields`` gives way to the computed one.
    """
    names = [f.name for f in fields]
    kept = [c for c in keep if c not in names]
    source = documents.select(*kept, F.col(text).cast("string").alias("_whole_text"))
    schema = T.StructType(source.schema.fields[:-1] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, len(kept)):
                columns = part.columns[:-1] + compute(part.columns[-1])
                yield pa.RecordBatch.from_arrays(columns, names=kept + names)

    return source.mapInArrow(run, schema)


def lists(values: pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """One list per text from values that stand one after another."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), values)
