"""Benchmark passages inside documents, found with Wu-Manber multi-pattern search over words.

Every run of 13 words of a benchmark text is a pattern; a shorter benchmark text is one pattern.
The search looks at the last two words of the place where a pattern could end. A shift table
tells from those two words how many places can be skipped because no pattern has them there. Where
nothing can be skipped, a table of pattern ends selects the patterns to compare in full.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtally.llm.words import Words, add_columns, lists, mix, words_of
from adtally.sources.tables import table_path

WINDOW_WORDS = 13
SHARE_HIT = 20  # contaminated from one hit word in so many
BENCHMARK_BYTES = 8 << 20  # benchmark text that one pass over the documents searches for
_TABLE_BITS = 20

SPAN = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("stop", T.IntegerType())])
FOUND = [("words", T.LongType()), ("spans", T.ArrayType(SPAN)), ("items", T.ArrayType(T.StringType()))]
RESULTS = ("n_words", "n_hit", "hit_spans", "hit_items", "contaminated")


def _joined(codes: np.ndarray, last: np.ndarray, width: int) -> np.ndarray:
    """One code for the ``width`` (one or two) words that end at each place."""
    return mix(codes[last] + (codes[last - 1] * np.uint64(3) if width > 1 else np.uint64(0)))


@dataclass
class PatternSearch:
    """Finds runs of words. codes: a text's word codes; begin, size: where patterns lie in it."""

    codes: np.ndarray
    begin: np.ndarray
    size: np.ndarray
    shortest: int = field(init=False)
    block: int = field(init=False)
    shift: np.ndarray = field(init=False)
    ends: np.ndarray = field(init=False)
    order: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.shortest = int(self.size.min())
        self.block = min(2, self.shortest)
        self.shift = np.full(1 << _TABLE_BITS, self.shortest - self.block + 1, np.int64)
        for place in range(self.block - 1, self.shortest):
            slot = self._slot(_joined(self.codes, self.begin + place, self.block))
            np.minimum.at(self.shift, slot, self.shortest - 1 - place)
        ends = _joined(self.codes, self.begin + self.shortest - 1, self.block)
        self.order = np.argsort(ends, kind="stable")
        self.ends = ends[self.order]

    @staticmethod
    def _slot(code: np.ndarray) -> np.ndarray:
        return (code >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``text`` where patterns begin, and which patterns; many strips at a time."""
        none = np.empty(0, np.int64)
        if len(text) < self.shortest:
            return none, none
        at = np.arange(self.shortest - 1, len(text), 256)
        stop = np.append(at[1:], len(text))
        stops = []
        while len(at):
            skip = self.shift[self._slot(_joined(text, at, self.block))]
            stops.append(at[skip == 0])
            at = at + np.maximum(skip, 1)
            inside = at < stop
            at, stop = at[inside], stop[inside]
        place = np.concatenate(stops)
        code = _joined(text, place, self.block)
        low, high = np.searchsorted(self.ends, code), np.searchsorted(self.ends, code, "right")
        n = high - low
        place = np.repeat(place, n) - self.shortest + 1
        which = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        pattern = self.order[which]
        size = self.size[pattern]
        fits = place + size <= len(text)
        place, pattern, size = place[fits], pattern[fits], size[fits]
        for j in range(int(self.size.max())):
            same = (j >= size) | (
                text[np.minimum(place + j, len(text) - 1)]
                == self.codes[np.minimum(self.begin[pattern] + j, len(self.codes) - 1)]
            )
            place, pattern, size = place[same], pattern[same], size[same]
        return place, pattern


@dataclass
class Benchmark:
    """Patterns of some benchmark texts, each once, and the texts that contain each pattern."""

    searches: list[PatternSearch]
    owners: list[list[np.ndarray]]
    items: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[object, str]]) -> Benchmark:
        words = words_of(pa.array([text for _, text in rows], pa.string()))
        n = words.counts()
        begin, size, owner = [], [], []
        for row in np.flatnonzero(n):
            runs = max(1, n[row] - WINDOW_WORDS + 1)
            begin.append(words.first[row] + np.arange(runs))
            size.append(np.full(runs, min(n[row], WINDOW_WORDS)))
            owner.append(np.full(runs, row))
        made = cls([], [], np.array([None if i is None else str(i) for i, _ in rows], object))
        if not begin:
            return made
        begin, size, owner = map(np.concatenate, (begin, size, owner))
        for part in (size == WINDOW_WORDS, size < WINDOW_WORDS):
            if not part.any():
                continue
            groups: dict[bytes, list[int]] = {}
            for b, s, o in zip(begin[part], size[part], owner[part], strict=True):
                groups.setdefault(words.code[b : b + s].tobytes(), [int(b), int(s)]).append(int(o))
            found = list(groups.values())
            made.searches.append(
                PatternSearch(words.code, np.array([g[0] for g in found]), np.array([g[1] for g in found]))
            )
            made.owners.append([np.unique(g[2:]) for g in found])
        return made

    def hits(self, words: Words) -> tuple[np.ndarray, list[set[str]]]:
        """Which words lie in an occurrence, and the ids of the items found in each text."""
        change = np.zeros(len(words.code) + 1, np.int64)
        items: list[set[str]] = [set() for _ in words.counts()]
        for search, owners in zip(self.searches, self.owners, strict=True):
            place, pattern = search.find(words.code)
            text, size = words.text_of(place), search.size[pattern]
            whole = place + size <= words.first[text + 1]
            text, place, size, pattern = text[whole], place[whole], size[whole], pattern[whole]
            np.add.at(change, place, 1)
            np.add.at(change, place + size, -1)
            found = np.unique(np.stack([text, pattern]), axis=1) if len(text) else np.empty((2, 0), int)
            for t, p in found.T.tolist():
                items[t].update(i for i in self.items[owners[p]] if i is not None)
        return np.cumsum(change[:-1]) > 0, items


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, keep: list[str], text: str = "text"
) -> DataFrame:
    """The columns ``keep`` with the benchmark passages found in each whole text.

    n_words: words of the text. n_hit: words inside an occurrence of a benchmark window.
    hit_spans: those words as sorted ranges of word numbers. hit_items: sorted ids of the benchmark
    items with an occurrence (an item without an id marks words only). contaminated: true if at
    least a twentieth of the words are hit. A null or empty text has no words; a null or empty
    benchmark text has no windows. An input column with one of these names gives way.

    The benchmark reaches the tasks in blocks of bounded size; each block is one more step over the
    same rows, without a shuffle.
    """
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BENCHMARK_BYTES + 1
    kept = [c for c in keep if c not in RESULTS]
    found, carried = documents, list(dict.fromkeys([*kept, text]))
    for block in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        rows = part.where(F.col("text").isNotNull()).select("item_id", "text").collect()
        fields = [T.StructField(f"_{name}_{block}", kind) for name, kind in FOUND]
        last = block == blocks - 1
        found = add_columns(found, _finder(rows), fields, kept if last else carried, text)
        kept, carried = ([*x, *(f.name for f in fields)] for x in (kept, carried))

    def every(name: str) -> Column:
        return F.flatten(F.array(*[F.col(f"_{name}_{block}") for block in range(blocks)]))

    return found.select(
        *[c for c in keep if c not in RESULTS],
        F.col("_words_0").alias("n_words"),
        F.array_sort(every("spans")).alias("hit_spans"),
        F.array_sort(F.array_distinct(every("items"))).alias("hit_items"),
    ).select(
        "*",
        F.aggregate(
            "hit_spans",
            F.struct(F.lit(0).alias("upto"), F.lit(0).cast("long").alias("total")),
            lambda a, s: F.struct(
                F.greatest(a.upto, s.stop).alias("upto"),
                (a.total + F.greatest(F.lit(0), s.stop - F.greatest(a.upto, s.start))).alias("total"),
            ),
            lambda a: a.total,
        ).alias("n_hit"),
    ).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * SHARE_HIT >= F.col("n_words"))
    )


def _finder(rows: list):
    wanted = Benchmark.of([tuple(r) for r in rows])

    def compute(texts: pa.Array) -> list[pa.Array]:
        words = words_of(texts)
        hit, items = wanted.hits(words)
        change = np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))
        start, stop = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
        # A range that runs on from one text into the next is cut at the border.
        cuts = words.first[1:-1][(words.first[1:-1] > 0) & (words.first[1:-1] < len(hit))]
        cuts = np.unique(cuts[hit[cuts - 1] & hit[cuts]]) if len(cuts) else cuts
        start, stop = np.sort(np.append(start, cuts)), np.sort(np.append(stop, cuts))
        text = words.text_of(start)
        spans = pa.StructArray.from_arrays(
            [pa.array((x - words.first[text]).astype(np.int32)) for x in (start, stop)],
            names=["start", "stop"],
        )
        names = pa.array([i for own in items for i in sorted(own)], pa.string())
        return [
            pa.array(words.counts().astype(np.int64)),
            lists(spans, np.bincount(text, minlength=len(texts))),
            lists(names, np.array([len(own) for own in items])),
        ]

    return compute


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's hit words and benchmark items, with the items as a count and a digest."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return find_contamination(documents, benchmark, ["doc_id"]).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
