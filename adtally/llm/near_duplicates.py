"""Near-duplicate documents: BagMinHash signatures, banding, and verified multiset overlap.

A document is the multiset of its five-word shingles. Its BagMinHash signature comes from Poisson
processes over time and weight: each shingle has its own random points, a document sees those
below the shingle's count, and every signature position keeps its earliest point. Two documents
agree in a position with a probability equal to their weighted Jaccard similarity. Documents that
agree in a whole band of positions are compared by their real shingle counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtally.llm.words import add_columns, lists, mix, shingles_of, slices, text_bytes, words_of
from adtally.operators.components import connected_components
from adtally.session import stored
from adtally.sources.tables import table_path

SIMILARITY = 0.8
POSITIONS = 120
BAND_POSITIONS = 5
# A pair at the similarity limit agrees in fewer positions than this once in 50,000 pairs.
LEAST_AGREEMENT = 0.65
# A bucket's texts are compared in blocks, two at a time in one task.
BLOCK_TEXTS = 4096
BLOCK_BYTES = 8 << 20
FIRST_TESTED = 16  # likeliest partners of a text; their links often spare it the others
BROADCAST_IDS = 1_000_000  # sent to all executors at most

_STEP = np.array([0x9E3779B97F4A7C15], np.uint64)
_ROW_BITS = 20  # of a sort key: the text's number; the rest holds the shingle
_FIELDS = [
    T.StructField("text_code", T.BinaryType()),
    T.StructField("signature", T.BinaryType()),
    T.StructField("bands", T.ArrayType(T.LongType())),
    T.StructField("size", T.LongType()),
]


def shingle_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text and their counts. Key: text number, then 44 bits of shingle."""
    codes, first = shingles_of(words_of(texts))
    text = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(first))
    keys = np.sort((text << np.uint64(64 - _ROW_BITS)) | (codes >> np.uint64(_ROW_BITS)))
    start = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, int)
    return keys[start], np.diff(np.append(start, len(keys)))


def bag_signatures(keys: np.ndarray, counts: np.ndarray, texts: int) -> np.ndarray:
    """Earliest point per text and position, as 64-bit codes; all zero for a text without shingles.

    The weight axis is cut at 1, 2, 4, 8 ...: each stretch has its own process with a rate equal to
    its length, and a point counts if it lies below the shingle's count. A time horizon, expected to
    fill every position, bounds the points that are drawn; texts that still have a gap get a
    longer one. The signature doesn't depend on the horizon.
    """
    text = (keys >> np.uint64(64 - _ROW_BITS)).astype(np.int64)
    total = np.bincount(text, counts, texts)
    stretches = 1 + np.ceil(np.log2(counts)).astype(np.int64)
    which = np.repeat(np.arange(len(keys)), stretches)
    level = np.arange(len(which)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    rate = np.maximum(low, 1.0)
    seed = mix((keys[which] << np.uint64(_ROW_BITS)) + level.astype(np.uint64) + np.uint64(1))
    best = np.full(texts * POSITIONS, np.inf)
    horizon = POSITIONS * (np.log(POSITIONS) + 4) / np.maximum(total, 1)
    missing = total > 0
    while missing.any():
        live = np.flatnonzero(missing[text[which]])
        time, draw = np.zeros(len(live)), np.zeros(1, np.uint64)
        while len(live):
            random = mix(seed[live] + draw)
            time = time - np.log(((random >> np.uint64(11)) + 0.5) * 2.0**-53) / rate[live]
            soon = time < horizon[text[which[live]]]
            live, time, random = live[soon], time[soon], mix(random[soon])
            height = low[live] + (random >> np.uint64(32)) * 2.0**-32 * rate[live]
            seen = height < counts[which[live]]
            position = (random & np.uint64(0xFFFFFFFF)) % np.uint64(POSITIONS)
            place = text[which[live]] * POSITIONS + position.astype(np.int64)
            np.minimum.at(best, place[seen], time[seen])
            draw = draw + _STEP
        missing = missing & np.isinf(best.reshape(texts, POSITIONS)).any(axis=1)
        horizon = horizon * 2
    best[np.isinf(best)] = 0
    return mix(best.view(np.uint64)).reshape(texts, POSITIONS)


def _signed(texts: pa.Array) -> list[pa.Array]:
    words = words_of(texts)
    keys, counts = shingle_counts(texts)
    signature = bag_signatures(keys, counts, len(texts))
    empty = words.counts() == 0
    place = np.arange(len(words.code), dtype=np.uint64) - np.repeat(
        words.first[:-1].astype(np.uint64), words.counts()
    )
    halves = []
    for salt in (1, 2):
        total = np.zeros(len(words.code) + 1, np.uint64)
        np.cumsum(mix(words.code + mix(place * np.uint64(4) + np.uint64(salt))), out=total[1:])
        halves.append(total[words.first[1:]] - total[words.first[:-1]])
    codes = np.stack(halves, axis=1)
    bands = POSITIONS // BAND_POSITIONS
    rows = signature.reshape(len(texts), bands, BAND_POSITIONS)
    key = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(texts), bands)).copy()
    for j in range(BAND_POSITIONS):
        key = mix(key * np.uint64(31) + rows[:, :, j])
    short = (signature >> np.uint64(48)).astype(np.uint16)
    return [
        pa.array([None if e else c.tobytes() for e, c in zip(empty, codes, strict=True)], pa.binary()),
        pa.array([s.tobytes() for s in short], pa.binary()),
        lists(pa.array(key[~empty].ravel().view(np.int64)), np.where(empty, 0, key.shape[1])),
        pa.array(np.diff(text_bytes(texts)[1])),
    ]


def _pairs_that(test, pairs: DataFrame, value: str) -> DataFrame:
    """The pairs (a, b) for which ``test`` holds, given the two values of each."""
    def run(batches):
        for batch in batches:
            for part in slices(batch, 2) if value == "text" else [batch]:
                passed = pa.array(test(part.column(2), part.column(3)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(i).filter(passed) for i in (0, 1)], names=["a", "b"]
                )

    columns = pairs.select("a", "b", f"{value}_a", f"{value}_b")
    return columns.mapInArrow(run, pairs.select("a", "b").schema)


def _signatures_agree(one: pa.Array, other: pa.Array) -> np.ndarray:
    a, b = (
        np.frombuffer(b"".join(x.to_pylist()), np.uint16).reshape(-1, POSITIONS) for x in (one, other)
    )
    return (a == b).mean(axis=1) >= LEAST_AGREEMENT


def overlap(one: pa.Array, other: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of the texts' shingle counts, pair by pair."""
    (keys, n), (others, m) = shingle_counts(one), shingle_counts(other)
    _, at, there = np.intersect1d(keys, others, assume_unique=True, return_indices=True)
    text = lambda k: (k >> np.uint64(64 - _ROW_BITS)).astype(np.int64)
    size = len(one)
    both = np.bincount(text(keys[at]), np.minimum(n[at], m[there]), size)
    every = np.bincount(text(keys), n, size) + np.bincount(text(others), m, size) - both
    return both / np.maximum(every, 1)


def _texts_overlap(one: pa.Array, other: pa.Array) -> np.ndarray:
    return overlap(one, other) >= SIMILARITY


def _with_values(pairs: DataFrame, values: DataFrame, value: str) -> DataFrame:
    for side in ("a", "b"):
        own = values.select(F.col("doc_id").alias(side), F.col(value).alias(f"{value}_{side}"))
        pairs = pairs.join(own, side)
    return pairs


def _texts_of(ids: DataFrame, documents: DataFrame, most: int) -> DataFrame:
    """doc_id, text of the given documents, at most ``most``; others aren't shuffled."""
    ids = F.broadcast(ids) if most <= BROADCAST_IDS else ids
    return documents.select("doc_id", F.col("text").cast("string").alias("text")).join(ids, "doc_id", "left_semi")


class _Block:
    """Texts of one task with their classes, which links unite."""

    def __init__(self, part: pa.Table):
        self.signature = np.frombuffer(b"".join(part["signature"].to_pylist()), np.uint16).reshape(-1, POSITIONS)
        self.group = np.unique(np.array(part["class_id"].to_pylist()), return_inverse=True)[1]
        keys, self.counts = shingle_counts(part["text"].combine_chunks())
        text = (keys >> np.uint64(64 - _ROW_BITS)).astype(np.int64)
        self.shingles = keys & np.uint64((1 << (64 - _ROW_BITS)) - 1)
        self.first = np.searchsorted(text, np.arange(part.num_rows + 1))
        self.total = np.bincount(text, self.counts, part.num_rows)

    def similar(self, i: int, others: np.ndarray) -> np.ndarray:
        """Which of the others have a weighted Jaccard similarity of 0.8 or more with text i."""
        own = slice(self.first[i], self.first[i + 1])
        sizes = self.first[others + 1] - self.first[others]
        which = np.repeat(np.arange(len(others)), sizes)
        at = np.arange(len(which)) + np.repeat(self.first[others] - np.cumsum(sizes) + sizes, sizes)
        place = np.minimum(np.searchsorted(self.shingles[own], self.shingles[at]), own.stop - own.start - 1)
        equal = self.shingles[own][place] == self.shingles[at]
        both = np.bincount(which, np.minimum(self.counts[own][place], self.counts[at]) * equal, len(others))
        return both / (self.total[i] + self.total[others] - both) >= SIMILARITY

    def links(self, few: np.ndarray, every: np.ndarray) -> list[tuple[int, int]]:
        """Links between the few and the others that unite their classes, none more than that takes."""
        found = []
        for i in few:
            agreement = (self.signature[every] == self.signature[i]).sum(axis=1)
            near = np.flatnonzero(agreement >= LEAST_AGREEMENT * POSITIONS)
            near = every[near[np.argsort(-agreement[near], kind="stable")]]
            for tested in (near[:FIRST_TESTED], near[FIRST_TESTED:]):
                apart = tested[self.group[tested] != self.group[i]]
                for j in apart[self.similar(i, apart)] if len(apart) else ():
                    if self.group[i] != self.group[j]:
                        found.append((i, j))
                        self.group[self.group == self.group[j]] = self.group[i]
        return found


def _links_of_tasks(rows: DataFrame) -> DataFrame:
    """Links (a, b) between different classes, such that no two texts of a task are left apart wrongly.

    ``rows`` has task, rare, doc_id, class_id, signature, text. Within a task, the rare rows are compared
    with the others. Only links leave a task, fewer than it has classes.
    """
    def compare(part: pa.Table) -> pa.RecordBatch:
        task, rare = part["task"].to_numpy(), part["rare"].to_numpy()
        cuts = np.flatnonzero(np.concatenate([[True], task[1:] != task[:-1], [True]]))
        found = []
        for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
            own = rare[start:stop]
            block = _Block(part.slice(start, stop - start))
            links = block.links(np.flatnonzero(own), np.flatnonzero(~own))
            found += [(start + i, start + j) for i, j in links]
        ids = part["doc_id"].combine_chunks()
        ends = [ids.take(pa.array([link[side] for link in found], pa.int64())) for side in (0, 1)]
        return pa.RecordBatch.from_arrays(ends, names=["a", "b"])

    def run(batches):
        rest = None
        for batch in batches:
            if not batch.num_rows:
                continue
            part = pa.Table.from_batches([batch])
            part = part if rest is None else pa.concat_tables([rest, part])
            task = part.column("task").to_numpy()
            last = int(np.flatnonzero(task != task[-1])[-1]) + 1 if task[0] != task[-1] else 0
            if last:
                yield compare(part.slice(0, last))
            rest = part.slice(last)
        if rest is not None:
            yield compare(rest)

    doc_id = rows.schema["doc_id"].dataType
    schema = T.StructType([T.StructField("a", doc_id), T.StructField("b", doc_id)])
    return rows.repartition("task").sortWithinPartitions("task").mapInArrow(run, schema)


def _open_comparisons(member: DataFrame, classes: DataFrame) -> DataFrame:
    """Rows for ``_links_of_tasks``, still without signature and text, that bring together all texts of one bucket but different classes.

    One of two such texts is outside the bucket's largest class. These rare texts, in blocks, meet
    the blocks of all texts.
    """
    def blocks(texts: Column, size: Column) -> Column:
        return F.greatest(F.ceil(texts / BLOCK_TEXTS), F.ceil(size / BLOCK_BYTES))

    placed = member.join(classes, "doc_id")
    mixed = (
        placed.groupBy("band", "class_id")
        .agg(F.count("*").alias("n"), F.sum("size").alias("size"))
        .groupBy("band")
        .agg(
            F.sum("n").alias("members"), F.sum("size").alias("size"),
            F.max(F.struct("n", "class_id", "size")).alias("largest"),
        )
        .where(F.col("members") > F.col("largest.n"))
        .select(
            "band",
            F.col("largest.class_id").alias("largest"),
            blocks(F.col("members"), F.col("size")).alias("blocks"),
            blocks(F.col("members") - F.col("largest.n"), F.col("size") - F.col("largest.size")).alias("rare_blocks"),
        )
    )

    def tasks(count: str, own: str, rare: bool) -> Column:
        block = F.pmod(F.xxhash64("doc_id"), F.col(own))
        return F.transform(
            F.sequence(F.lit(0).cast("long"), F.col(count) - 1),
            lambda i: F.struct(
                F.xxhash64("band", *([block, i] if rare else [i, block])).alias("task"),
                F.lit(rare).alias("rare"),
            ),
        )

    every = tasks("rare_blocks", "blocks", False)
    few = F.when(F.col("class_id") != F.col("largest"), tasks("blocks", "rare_blocks", True))
    met = placed.join(mixed, "band").select(
        "doc_id", "class_id", F.explode(F.concat(every, F.coalesce(few, F.array()))).alias("at")
    )
    return met.select("at.task", "at.rare", "doc_id", "class_id")


def _unite(classes: DataFrame, links: DataFrame) -> DataFrame:
    """The classes (doc_id, class_id) after the links (a, b) between their texts."""
    for side in ("a", "b"):
        own = classes.select(F.col("doc_id").alias(side), F.col("class_id").alias(f"class_{side}"))
        links = links.join(own, side)
    united = connected_components(links.select("class_a", "class_b"))
    moved = classes.join(united, classes.class_id == united.node, "left")
    return stored(moved.select("doc_id", F.coalesce("component", "class_id").alias("class_id")), "classes")


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """doc_id, class_id, class_size for every document.

    Documents are linked if the weighted Jaccard similarity of their five-word shingles is 0.8 or
    more; a class is what links connect, named by its least doc_id. Texts with the same words are
    one text from the start, so thousands of copies cost one signature comparison. Within a band's
    bucket, each text is first compared with three hubs: the one with the most copies, the one with the
    most company over all its buckets (the original of a group of edited copies), and one that is drawn
    anew in every bucket. Then all texts that share a band but are still in different classes are compared
    with each other.
    A null text or one without words is a class of its own. ``doc_id`` must be unique.
    """
    signed = add_columns(documents, _signed, _FIELDS, ["doc_id"])
    signed = stored(signed, "signatures")
    once = (
        signed.where(F.col("text_code").isNotNull())
        .groupBy("text_code")
        .agg(F.min("doc_id").alias("doc_id"), F.max("size").alias("size"), F.count("*").alias("copies"))
    )
    first = stored(once, "texts")
    member = first.select("doc_id", "copies", "size").join(signed.select("doc_id", "bands"), "doc_id")
    member = member.select("doc_id", "copies", "size", F.explode("bands").alias("band"))
    company = member.groupBy("band").agg(F.count("*").alias("members")).where(F.col("members") > 1)
    member = stored(member.join(company, "band"), "members")
    central = member.groupBy("doc_id").agg(F.sum("members").alias("company"))
    hubs = (
        member.join(central, "doc_id")
        .groupBy("band")
        .agg(
            F.max(F.struct("copies", "doc_id")).alias("most"),
            F.max(F.struct("company", "doc_id")).alias("central"),
            F.min(F.struct(F.xxhash64("doc_id", "band"), "doc_id")).alias("drawn"),
        )
        .select("band", F.array("most.doc_id", "central.doc_id", "drawn.doc_id").alias("hubs"))
    )
    pairs = (
        member.join(hubs, "band")
        .select("doc_id", F.explode(F.array_distinct("hubs")).alias("hub"))
        .where(F.col("doc_id") != F.col("hub"))
        .select(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b"))
        .distinct()
    )
    likely = _pairs_that(_signatures_agree, _with_values(pairs, signed, "signature"), "signature")
    likely = stored(likely, "pairs")
    ids = likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = _texts_of(ids, documents, 2 * likely.count())
    links = _pairs_that(_texts_overlap, _with_values(likely, texts, "text"), "text")
    classes = _unite(first.select("doc_id", F.col("doc_id").alias("class_id")), links)
    met = stored(_open_comparisons(member, classes), "comparisons")
    texts = _texts_of(met.select("doc_id").distinct(), documents, met.count())
    found = met.join(signed.select("doc_id", "signature"), "doc_id").join(texts, "doc_id")
    links = stored(_links_of_tasks(found), "links")
    if not links.isEmpty():
        classes = _unite(classes, links)
    named = first.join(classes, "doc_id").select("text_code", "class_id", "copies")
    sizes = named.groupBy("class_id").agg(F.sum("copies").alias("class_size"))
    named = named.drop("copies").join(sizes, "class_id")
    return signed.select("doc_id", "text_code").join(named, "text_code", "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's near-duplicate class."""
    return near_duplicate_classes(spark.read.parquet(table_path(tables_dir, "documents")))
