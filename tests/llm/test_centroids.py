"""Exact clustering compared with a plain k-means over all distances."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from flowlens.llm import centroids as C

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def brute_force(rows, clusters, rounds, size):
    """All distances in Python's integers."""
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v, *_ in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centers = [v for _, v in first[:clusters]]

    def assign():
        out = []
        for i, v in kept:
            apart = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centers]
            out.append((i, apart.index(min(apart)), min(apart), v))
        return out

    for _ in range(rounds):
        found = assign()
        for number in range(len(centers)):
            mine = [v for _, c, _, v in found if c == number]
            if mine:
                centers[number] = [sum(x) // len(mine) for x in zip(*mine)]
    found = assign()
    inertia = [sum(d for _, c, d, _ in found if c == number) for number in range(len(centers))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centers]
    return sorted((str(i), c, d, inertia[c], sum(inertia), digests[c]) for i, c, d, _ in found)


def floats(values):
    return [float(x) for x in np.float32(values)]


@pytest.mark.parametrize("spread", [0.3, 3.0])
def test_clusters_match_brute_force(spark, spread):
    """Groups of vectors, copies of one vector, and vectors that can't be used."""
    rng = np.random.default_rng(6)
    middle = rng.normal(size=(9, 8))
    rows = [(i, floats(middle[i % 9] + spread * rng.normal(size=8)), "x") for i in range(300)]
    rows += [(1000 + i, rows[7][1], None) for i in range(150)] + [rows[3], rows[3], (None, rows[4][1], "x"), (5, rows[9][1], "x")]
    rows += [(2000, None, "x"), (2001, [], "x"), (2002, [1.0] * 7, "x"), (2003, [1.0] * 7 + [None], "x"),
             (2004, [float("nan")] + [0.0] * 7, "x"), (2005, [float("inf")] * 8, "x"), (2006, [-0.0] * 8, "x")]
    found = C.clustered(spark.createDataFrame(rows, SCHEMA), size=8, pivots=5)
    assert sorted((str(r[0]), *r[1:]) for r in found.collect()) == brute_force(rows, 16, 3, 8)


def test_few_and_equal_vectors(spark):
    rows = [(i, [1.0, 2.0], "x") for i in range(30)] + [(50, [1.0, 2.5], "x")]
    for some in (rows, rows[:1], rows[:20], []):
        found = C.clustered(spark.createDataFrame(some, SCHEMA), size=2)
        assert sorted((str(r[0]), *r[1:]) for r in found.collect()) == brute_force(some, 16, 3, 2)
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]


def test_bounds_hold_and_rule_out_most_centroids():
    rng = np.random.default_rng(2)
    groups = rng.integers(-60, 60, (16, 64))
    vectors = np.concatenate([g + rng.integers(-9, 9, (50, 64)) for g in groups])
    simplex = C.Simplex(groups, 8)
    apexes, over = simplex.apexes(vectors), simplex.apexes(groups)
    exact = np.stack([C.squared_distances(vectors, g) for g in groups], 1)
    flat = ((apexes[:, None, :-1] - over[None, :, :-1]) ** 2).sum(2)
    assert (flat + (apexes[:, None, -1] - over[None, :, -1]) ** 2 <= exact + 1e-3).all()
    assert (flat + (apexes[:, None, -1] + over[None, :, -1]) ** 2 >= exact - 1e-3).all()
    possible = C.possible_centroids(apexes, over)
    assert possible[np.arange(len(vectors)), exact.argmin(1)].all() and possible.mean() < 0.4
