import math
import random
from hashlib import sha256

import numpy as np

from orderlens.llm.clusters import LIMIT, VantageTree, cluster_vectors


def brute_force(rows, k, rounds, length):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v and len(v) == length and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:k]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(near(v)[1], []).append(v)
        centroids = [[sum(x) // len(groups[i]) for x in zip(*groups[i], strict=True)] if i in groups else c for i, c in enumerate(centroids)]
    return sorted((i, near(v)[1], near(v)[0], centroids[near(v)[1]]) for i, v in kept)


def test_equals_brute_force(spark):
    rng = random.Random(2)
    for size, spread in ((300, 1.0), (200, 0.03), (5, 1.0)):  # a small spread gives many ties and equal centroids
        rows = [(i, [rng.gauss(0, spread) for _ in range(6)]) for i in range(size)]
        rows += [(900, None), (901, []), (902, [1.0] * 5), (903, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (904, [math.nan] * 6), (905, [math.inf] * 6), (3, rows[3][1]), (906, [0.0] * 6)]
        df = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], "vec_id long, embedding array<double>, cluster int, v string")
        got = sorted((r.vec_id, r.cluster, r.distance, r.centroid) for r in cluster_vectors(df, clusters=16, length=6).collect())
        assert got == brute_force(rows, 16, 3, 6)


def test_tree_search_is_exact():
    rng = np.random.default_rng(4)
    for _ in range(50):
        points, vectors = rng.integers(-3, 4, (rng.integers(1, 40), 3)), rng.integers(-4, 5, (60, 3))
        exact = ((vectors[:, None] - points) ** 2).sum(axis=2)
        best, distance = VantageTree(points).nearest(vectors)
        assert (best == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()


def test_extreme_numbers_and_empty_table(spark):
    df = spark.createDataFrame([(1, [1e300, 0.0]), (2, [-1e300, 0.0])], "vec_id long, embedding array<double>")
    got = {tuple(r.centroid) for r in cluster_vectors(df, clusters=2, length=2).collect()}
    assert got == {(LIMIT, 0), (-LIMIT, 0)}
    assert cluster_vectors(df.where("vec_id > 5"), length=2).count() == 0
