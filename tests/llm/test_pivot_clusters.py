"""Clusters against plain whole-number arithmetic over all centroids."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from streakscore.llm.pivot_clusters import Simplex, cluster_vectors, nearest


def plain_clusters(rows, clusters, rounds, size, scale=256):
    """Assignments and centroids with Python integers only."""
    kept = [
        (i, [math.floor(scale * x) for x in v])
        for i, v in rows
        if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)
    ]
    start = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in start[:clusters]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    best = lambda v: min((apart(v, c), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(best(v)[1], []).append(v)
        for n, vs in members.items():
            centroids[n] = [sum(x) // len(vs) for x in zip(*vs, strict=True)]
    return sorted((i, *best(v)[::-1]) for i, v in kept), centroids


@pytest.fixture(scope="module")
def odd_vectors():
    """Vectors made up for the test: groups, repeated and equally near ones, wrong lengths, nulls and non-finite values."""
    draw = np.random.default_rng(6)
    middles = draw.normal(size=(9, 8))
    rows = [(i, (middles[i % 9] + draw.normal(scale=0.3, size=8)).tolist()) for i in range(300)]
    rows += [(300 + i, [float(i % 2)] * 8) for i in range(40)]
    rows += [(400, None), (401, []), (402, [1.0] * 7), (403, [1.0] * 7 + [None]), (404, [math.nan] * 8), (405, [math.inf] * 8)]
    return [*rows, rows[0], rows[0]]


@pytest.mark.parametrize(("clusters", "pivots"), [(12, 5), (12, 1), (400, 16)])
def test_equals_plain_arithmetic(spark, odd_vectors, clusters, pivots):
    frame = spark.createDataFrame([(i, v, "x") for i, v in odd_vectors], "vec_id long, embedding array<double>, cluster string")
    assigned, centroids = cluster_vectors(frame.repartition(3), clusters, 3, size=8, pivots=pivots)
    expected, middles = plain_clusters(odd_vectors, clusters, 3, 8)
    assert sorted(map(tuple, assigned.collect())) == expected
    assert [row.centroid for row in centroids.orderBy("cluster").collect()] == middles


def test_bounds_hold_and_spare_distances():
    draw = np.random.default_rng(1)
    middles = draw.integers(-9, 10, (30, 6)) @ draw.integers(-15, 16, (6, 64))
    vectors = (middles[draw.integers(0, 30, 2000)] + draw.integers(-20, 20, (2000, 64))).astype(np.int32)
    simplex = Simplex.over(middles, 12)
    found, distance, computed = nearest(vectors, simplex.apexes(vectors), middles, simplex.apexes(middles))
    exact = ((vectors[:, None].astype(np.int64) - middles) ** 2).sum(axis=2)
    assert (found == exact.argmin(axis=1)).all()
    assert (distance == exact.min(axis=1)).all()
    assert computed < exact.size / 4


def test_no_usable_vectors(spark):
    frame = spark.createDataFrame([(1, None), (2, [1.0])], "vec_id long, embedding array<float>")
    assigned, centroids = cluster_vectors(frame)
    assert assigned.count() == centroids.count() == 0


def test_values_too_large_stop_the_job(spark):
    frame = spark.createDataFrame([(1, [1e30] * 64)], "vec_id long, embedding array<double>")
    with pytest.raises(ValueError, match="exceeds"):
        cluster_vectors(frame)
