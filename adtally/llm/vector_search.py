"""Exact nearest vectors by inner product, as products of matrix tiles.

Candidates are dealt into tiles and queries into blocks of bounded size. Every tile meets every
block in one task-sized matrix product that keeps the best few candidates per query. The short
lists are merged in a tree, sixteen tiles at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.sources.tables import table_path

TILE_ROWS = 4096
MERGED_TILES = 16
SCALE = 256
EXACT = 2.0**53


def scaled(vector: str) -> Column:
    """floor(256 x) of each component; null for a vector that is null, empty or not finite."""
    finite = F.forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")) & ~F.isnan(x)
    )
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    return F.when(finite & (F.size(vector) > 0), whole)


def _best(scores: DataFrame, k: int, *group: str) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "vec_id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _matrix(rows: pa.Table) -> np.ndarray:
    return rows["vector"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)


def _tile_product(k: int):
    def best(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if queries.num_rows and candidates.num_rows:
            candidates = candidates.sort_by("vec_id")
            q, c = _matrix(queries), _matrix(candidates)
            bound = float(np.abs(q.astype(float)).max()) * np.abs(c.astype(float)).max() * q.shape[1]
            # Doubles are exact below 2^53 and far faster; beyond that, 64-bit integers.
            exact = bound * len(c) < EXACT
            scores = (q.astype(float) @ c.astype(float).T if exact else q @ c.T).astype(np.int64)
            asked, offered = queries["query_id"].to_numpy(), candidates["vec_id"].to_numpy()
            if exact:  # ties go to the smaller id, which stands further left
                scores = scores * len(c) - np.arange(len(c))
                scores[asked[:, None] == offered] = -(1 << 62)
                top = np.argpartition(-scores, min(k, len(c) - 1), axis=1)[:, : k + 1]
            else:
                top = np.argsort(-scores.astype(object), axis=1, kind="stable")[:, : k + 1]
            query = np.repeat(np.arange(len(q)), top.shape[1])
            top = top.ravel()
            other = asked[query] != offered[top]
            query, top = query[other], top[other]
            score = np.einsum("ij,ij->i", q[query], c[top])
            tile = np.full(len(top), candidates["tile"][0].as_py())
            columns = [asked[query], tile, offered[top], score]
        else:
            columns = [np.empty(0, np.int64)] * 4
        return pa.table([pa.array(x.astype(np.int64)) for x in columns], ["query_id", "tile", "vec_id", "score"])

    return best


def nearest_vectors(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """query_id, rank, vec_id, score: the k candidates with the highest inner product per query.

    Both tables have vec_id and vector (array of long). A candidate with the query's own id doesn't
    count; ties go to the smaller id; a query with fewer candidates gets them all. Null vectors take no
    part, and vectors of different lengths are not compared.
    """
    queries, candidates = (
        x.where(F.col("vector").isNotNull()).withColumn("size", F.size("vector")) for x in (queries, candidates)
    )
    blocks, tiles = (x.count() // TILE_ROWS + 1 for x in (queries, candidates))

    def dealt(rows: DataFrame, parts: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(parts))

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<long>"))

    def placed(rows: DataFrame, name: str, *place: Column) -> DataFrame:
        # New names for all columns: both sides may come from one table.
        columns = [F.col(c).alias(new) for c, new in (("vec_id", name), ("vector", "vector"), ("size", "size"))]
        return rows.select(*columns, *place)

    asked = placed(queries, "query_id", dealt(queries, blocks).alias("block"), every(tiles).alias("tile"))
    offered = placed(candidates, "vec_id", dealt(candidates, tiles).alias("tile"), every(blocks).alias("block"))
    place = ("tile", "block", "size")
    found = (
        asked.groupBy(*place)
        .cogroup(offered.groupBy(*place))
        .applyInArrow(_tile_product(k), "query_id long, tile long, vec_id long, score long")
    )
    while tiles > MERGED_TILES:
        found = found.withColumn("tile", F.floor(F.col("tile") / MERGED_TILES))
        found = _best(found, k, "query_id", "tile").drop("rank")
        tiles = -(-tiles // MERGED_TILES)
    return _best(found, k, "query_id").select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    embeddings = spark.read.parquet(table_path(tables_dir, "embeddings"))
    vectors = embeddings.select("vec_id", scaled("embedding").alias("vector"))
    return nearest_vectors(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)
