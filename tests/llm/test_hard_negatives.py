"""Hard negatives against a full comparison in plain Python."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from adtally.llm import hard_negatives

SCHEMA = "vec_id long, label int, vector array<long>, window string, size int"


def _brute_force(rows, is_anchor):
    rows = [r for r in rows if None not in r[:3]]
    found = set()
    for anchor, label, query in {(a, b, tuple(c)) for a, b, c in rows if is_anchor(a)}:
        others = [
            (-sum(x * y for x, y in zip(query, v, strict=True)), i, own)
            for i, own, v in rows if i != anchor and len(v) == len(query)
        ]
        others = [(i, -score, own == label) for score, i, own in sorted(others)]
        for positive, best, _ in [o for o in others if o[2]][:5]:
            fits = [o for o in others if not o[2] and 30 * best <= 100 * o[1] <= 90 * best]
            found |= {(anchor, positive, r, i, best, s) for r, (i, s, _) in enumerate(fits[:10], 1)}
    return found


def _check(spark, rows, every=7):
    table = spark.createDataFrame([(*r, "own", 1) for r in rows], SCHEMA)
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % every == 0).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == _brute_force(rows, lambda i: i % every == 0)
    return found


@pytest.mark.parametrize("limits", [(65_536, 16_384), (100, 20)])
def test_windows_equal_full_comparison(spark, monkeypatch, limits):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", limits[0])
    monkeypatch.setattr(hard_negatives, "QUERY_ROWS", limits[1])
    random = np.random.default_rng(5)
    middles = random.normal(size=(6, 8)) * 60
    rows = [
        (i, int(random.integers(0, 4)), (middles[i % 6] + random.normal(size=8) * 30).astype(int).tolist())
        for i in range(700)
    ]
    rows += [(1000 + i, i % 2, [40, 3, 40, 3, 0, 0, 0, 7]) for i in range(90)]  # ties
    assert len(_check(spark, rows)) > 1000


def test_odd_rows(spark):
    rows = [
        (0, 1, [1 << 30, 1]), (1, 1, [1 << 30, 5]), (2, 2, [1 << 29, -3]), (3, 2, [1 << 29, -4]),  # past 2^53
        (7, None, [1, 1]), (14, 1, None), (21, 3, [5]), (22, 3, [4]), (23, 4, [3]), (28, 9, [0, 0]), (29, 9, [0, 0]),
        (30, 8, [-5, 0]), (35, 1, [-1, 0]), (36, 1, [1, 0]),
    ]
    assert len(_check(spark, rows)) > 2
    assert _check(spark, []) == []


def test_few_cells_are_compared_when_vectors_lie_apart():
    """Walking stops early on vectors in well separated groups."""
    random = np.random.default_rng(1)
    middles = np.repeat(np.eye(8, dtype=int) * 1000, 500, axis=0)
    vectors = middles + random.integers(-5, 6, middles.shape)
    shard = hard_negatives._Shard(np.arange(4000), np.arange(4000) % 3, vectors, float)
    compared = []
    walk = shard.cells

    def counted(*bounds):
        for bound, part in walk(*bounds):
            compared.append(part.stop - part.start)
            yield bound, part

    shard.cells = counted
    query = vectors[0].astype(float)
    bounds = [half.bounds(own[None])[0] for half, own in zip(shard.halves, (query[:4], query[4:]), strict=True)]
    everything = [(hard_negatives.LOWEST, hard_negatives.HIGHEST)]
    ids, scores = shard.best(0, 0, query, bounds, everything, True, 5)[0]
    expected = sorted((-int(vectors[i] @ vectors[0]), i) for i in range(3, 4000, 3))[:5]
    assert [(-s, i) for i, s in zip(ids, scores, strict=True)] == expected
    assert sum(compared) < 2000
