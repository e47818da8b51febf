"""Centroid clustering against plain integer arithmetic over all pairs of vectors and centroids."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from quarry.llm import centroids


def plain_clusters(rows, clusters, rounds, size):
    """(id, cluster, distance, cluster_inertia, inertia, centroid_sha256), all in Python integers."""
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    middles = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]]
    for turn in range(rounds + 1):
        near = [min((sum((a - b) ** 2 for a, b in zip(v, m)), k) for k, m in enumerate(middles)) for _, v in kept]
        if turn < rounds:
            for k in range(len(middles)):
                own = [v for (_, v), (_, c) in zip(kept, near) if c == k]
                if own:
                    middles[k] = [sum(x) // len(own) for x in zip(*own)]
    inertia = [sum(d for d, c in near if c == k) for k in range(len(middles))]
    digest = lambda m: hashlib.sha256(",".join(map(str, m)).encode()).hexdigest()
    return sorted((i, c, d, inertia[c], sum(inertia), digest(middles[c])) for (i, _), (d, c) in zip(kept, near))


def test_clusters(spark):
    rng = random.Random(3)
    rows = [(k, [rng.gauss(k % 5, 0.4) for _ in range(6)]) for k in range(300)]
    rows += [(1000 + k, [1.0, 0.0, -1.0, 0.5, 0.25, 2.0]) for k in range(120)]  # one vector many times, so centroids tie
    rows += [(2000, None), (2001, []), (2002, [1.0] * 5), (2003, [1.0] * 7), (2004, [None] + [1.0] * 5), (2005, [math.nan] + [1.0] * 5), (2006, [math.inf] * 6)]
    rows += [(5, rows[5][1]), (2007, [-3e4, 3e4, 0.0, 0.0, 0.0, 0.0])]
    vectors = spark.createDataFrame([(i, v, 1, "id") for i, v in rows], "vec_id long, embedding array<double>, cluster int, id string").repartition(3)
    for clusters, rounds in ((12, 5), (1, 1), (400, 2)):
        found = centroids.cluster_vectors(vectors, clusters, rounds, size=6)
        assert sorted(map(tuple, found.collect())) == plain_clusters(rows, clusters, rounds, 6)
    assert centroids.cluster_vectors(vectors.limit(0), size=6).count() == 0
    assert centroids.cluster_vectors(vectors.where("vec_id in (2000, 2006)"), size=6).count() == 0


def test_search_finds_the_first_of_the_nearest():
    rng = np.random.default_rng(2)
    for spread in (2, 50, 1 << 26):
        points, vectors = rng.integers(-spread, spread, (70, 3)), rng.integers(-spread, spread, (900, 3))
        cluster, distance = centroids.nearest(vectors, centroids.build_tree(points))
        every = ((vectors[:, None] - points) ** 2).sum(axis=2)
        assert (cluster == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
