"""Hard negatives for contrastive training, found exactly through an inverted multi-index.

Vectors are dealt into shards. Within a shard each half of the vectors has its own codebook, and a
pair of codes is a cell. For a query, a half's code can add at most its centre's product plus the
query's length times the code's radius; a heap walks the cells from the highest sum of two such bounds
down. It stops when no cell that is left can change any of the windows asked for, so results are
those of a full comparison.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.session import stored

SHARD_ROWS = 65_536
LEAST_SHARD_ROWS = 4_096
QUERY_ROWS = 16_384
CODES = 8
TRAINING_ROWS = 4_096  # of a shard, for its codebooks; every row is indexed
TRAINING_ROUNDS = 6
EXACT = 2.0**53
ROUNDING = 1e-9
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1


@dataclass
class _Half:
    """The codebook of one half of the vectors: centres, and how far their members lie from them."""

    centres: np.ndarray
    radius: np.ndarray
    code: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> _Half:
        sample = vectors[:: -(-len(vectors) // TRAINING_ROWS)]
        centres = np.unique(sample[:: -(-len(sample) // CODES)], axis=0)
        for _ in range(TRAINING_ROUNDS):
            code = cls._nearest(sample, centres)
            sums = np.zeros_like(centres)
            np.add.at(sums, code, sample)
            members = np.bincount(code, minlength=len(centres))
            centres = np.where(members[:, None] > 0, sums / np.maximum(members, 1)[:, None], centres)
        code = cls._nearest(vectors, centres)
        radius = np.full(len(centres), -np.inf)  # codes without members bound nothing
        np.maximum.at(radius, code, np.linalg.norm(vectors - centres[code], axis=1))
        return cls(centres, radius, code)

    @staticmethod
    def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return np.argmin((centres**2).sum(axis=1) - 2 * (vectors @ centres.T), axis=1)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The most that a member of each code can add to each query's product."""
        length = np.linalg.norm(queries, axis=1)[:, None]
        reach = np.where(np.isfinite(self.radius), length * self.radius, -np.inf)
        slack = ROUNDING * length * (np.linalg.norm(self.centres, axis=1) + np.maximum(self.radius, 0))
        return queries @ self.centres.T + reach + slack


class _Shard:
    """Vectors of one shard, cell by cell."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, exact: type):
        middle = vectors.shape[1] // 2
        real = vectors.astype(float)
        self.halves = (_Half.of(real[:, :middle]), _Half.of(real[:, middle:]))
        self.middle = middle
        width = len(self.halves[1].centres)
        cell = self.halves[0].code * width + self.halves[1].code
        order = np.argsort(cell, kind="stable")
        self.first = np.searchsorted(cell[order], np.arange(len(self.halves[0].centres) * width + 1))
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order].astype(exact)

    def cells(self, first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, slice]]:
        """Cells and their bounds, highest first, by the bounds of both halves for one query."""
        one, two = np.argsort(-first, kind="stable"), np.argsort(-second, kind="stable")
        heap = [(-(first[one[0]] + second[two[0]]), 0, 0)]
        while heap:
            bound, a, b = heapq.heappop(heap)
            steps = [(a + 1, b)] + ([(a, b + 1)] if a == 0 else [])
            for i, j in steps:
                if i < len(one) and j < len(two):
                    heapq.heappush(heap, (-(first[one[i]] + second[two[j]]), i, j))
            cell = one[a] * len(two) + two[b]
            if self.first[cell] < self.first[cell + 1]:
                yield -bound, slice(self.first[cell], self.first[cell + 1])

    def best(
        self, query_id: int, label: int, query: np.ndarray, bounds: tuple[np.ndarray, np.ndarray],
        windows: list[tuple[int, int]], same_label: bool, k: int,
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """(ids, scores) of the k best rows in each window of scores, ties to the smaller id."""
        ids, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        waiting: list[slice] = []
        found = [(ids, scores)] * len(windows)

        def compare() -> None:
            nonlocal ids, scores
            wanted = [
                part.start + np.flatnonzero(
                    ((self.labels[part] == label) == same_label) & (self.ids[part] != query_id)
                )
                for part in waiting
            ]
            rows = np.concatenate(wanted) if wanted else np.empty(0, np.int64)
            waiting.clear()
            ids = np.concatenate([ids, self.ids[rows]])
            scores = np.concatenate([scores, (self.vectors[rows] @ query).astype(np.int64)])
            for i, (low, high) in enumerate(windows):
                inside = np.flatnonzero((scores >= low) & (scores <= high))
                if len(inside) > k:
                    least = np.partition(scores[inside], len(inside) - k)[len(inside) - k]
                    inside = inside[scores[inside] >= least]
                top = inside[np.lexsort((ids[inside], -scores[inside]))[:k]]
                found[i] = ids[top], scores[top]

        check = 1
        for visited, (bound, part) in enumerate(self.cells(*bounds)):
            if visited == check:
                compare()
                check *= 2
                # A window is certain when all that is left scores below it, or below its k best.
                if all(
                    bound < low or (len(own) == k and bound < own[-1])
                    for (low, _), (_, own) in zip(windows, found, strict=True)
                ):
                    return found
            waiting.append(part)
        compare()
        return found


def _matrix(rows: pa.Table) -> np.ndarray:
    return rows["vector"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)


def _search(k: int, percent: tuple[int, int] | None):
    """Best rows of one block of queries in one shard.

    Without ``percent`` a query has one window, all rows of its label. With it, each of its ``targets``
    has one: rows of other labels that score from the first to the second percentage of the target.
    """
    columns = ("query_id", "window", "vec_id", "score")

    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        out = [[np.empty(0, np.int64)] for _ in columns]
        if queries.num_rows and rows.num_rows:
            asked, offered = _matrix(queries), _matrix(rows)
            most = float(np.abs(asked.astype(float)).max()) * float(np.abs(offered.astype(float)).max())
            exact = float if most * asked.shape[1] < EXACT else np.int64  # doubles are faster
            shard = _Shard(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), offered, exact)
            real = asked.astype(float)
            halves = (real[:, : shard.middle], real[:, shard.middle :])
            bounds = [half.bounds(own) for half, own in zip(shard.halves, halves, strict=True)]
            asked = asked.astype(exact)
            ids, labels = queries["query_id"].to_pylist(), queries["label"].to_pylist()
            for i, targets in enumerate(queries["targets"].to_pylist()):
                windows = [(LOWEST, HIGHEST)]
                if percent:
                    windows = [(-(-percent[0] * t // 100), percent[1] * t // 100) for t in targets]
                own = (bounds[0][i], bounds[1][i])
                found = shard.best(ids[i], labels[i], asked[i], own, windows, percent is None, k)
                for window, (vec_ids, scores) in enumerate(found):
                    own = (np.full(len(vec_ids), ids[i]), np.full(len(vec_ids), window), vec_ids, scores)
                    for column, values in zip(out, own, strict=True):
                        column.append(values)
        return pa.table([pa.array(np.concatenate(c).astype(np.int64)) for c in out], list(columns))

    return search


def _best_in_windows(
    queries: DataFrame, rows: DataFrame, k: int, percent: tuple[int, int] | None = None
) -> DataFrame:
    """query_id, window, rank, vec_id, score: the k best rows in each window of each query.

    Every block of queries meets every shard of rows in one task.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    n = rows.count()
    shards = max(n // SHARD_ROWS, min(n // LEAST_SHARD_ROWS, cores)) + 1
    blocks = queries.count() // QUERY_ROWS + 1

    def dealt(column: str, parts: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(parts))

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<long>"))

    place = ("shard", "block", "size")
    size = F.size("vector").alias("size")
    # New names for all columns: both sides may come from one table.
    named = [F.col(c).alias(c) for c in ("query_id", "label", "vector", "targets")]
    asked = queries.select(*named, size, dealt("query_id", blocks).alias("block"), every(shards).alias("shard"))
    offered = rows.select("*", size, dealt("vec_id", shards).alias("shard"), every(blocks).alias("block"))
    found = (
        asked.groupBy(*place)
        .cogroup(offered.groupBy(*place))
        .applyInArrow(_search(k, percent), "query_id long, window long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    *,
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``vectors`` has vec_id, label and vector (array of long); scores are inner products. An anchor's
    positives are its best other rows with the same label. Each positive gets the best rows with
    another label whose score is from least_percent to most_percent of the positive's: close, but not
    so close that they may be positives without a label. Ties go to the smaller id.

    Rows with a null id, label or vector take no part; vectors of different lengths are not compared.
    Anchors that are equal rows count once; other repeated rows each take a rank. Anchors without a
    positive, and positives without such a negative, have no row. Scores must fit in 63 bits.
    """
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "vector"
    )
    anchors = rows.where(is_anchor)
    used = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
    rows, anchors = rows.where(used), anchors.where(used).withColumnRenamed("vec_id", "query_id").distinct()
    no_targets = F.lit(None).cast("array<long>").alias("targets")
    near = _best_in_windows(anchors.select("*", no_targets), rows, positives)
    near = near.groupBy("query_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("positives")
    )
    near = stored(near, "positives")
    asked = anchors.join(near.select("query_id", F.col("positives.score").alias("targets")), "query_id")
    found = _best_in_windows(asked, rows, negatives, (least_percent, most_percent))
    positive = F.get("positives", F.col("window").cast("int"))
    return found.join(near, "query_id").select(
        F.col("query_id").alias("anchor_id"), positive["vec_id"].alias("positive_id"), "rank",
        F.col("vec_id").alias("negative_id"), positive["score"].alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
