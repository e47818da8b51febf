"""Searches and merges that skip most pairs, against versions that look at all."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from quarry.operators.clustering import complete_linkage
from quarry.operators.factors import best_items


@pytest.mark.parametrize("block", [1024, 7])
def test_best_items_equal_full_scoring(spark, block):
    rng = np.random.default_rng(1)
    people, goods = rng.normal(size=(60, 4)).round(1), rng.normal(size=(90, 4)).round(1) * rng.uniform(0.1, 3, (90, 1)).round(1)
    goods[10:14] = goods[10]  # ties
    known = {(u, i) for u, i in itertools.product(range(60), range(90)) if rng.random() < 0.1 or u == 7 or (u == 8 and i > 2)}
    users = spark.createDataFrame([(100 + u, v.tolist()) for u, v in enumerate(people)], "user_id long, factors array<double>")
    items = spark.createDataFrame([(500 + i, v.tolist()) for i, v in enumerate(goods)], "item_id long, factors array<double>")
    seen = spark.createDataFrame([(100 + u, 500 + i) for u, i in known], "user_id long, item_id long")
    got = {(r.user_id, r.item_id): r.predicted for r in best_items(users, items, seen, 5, block).collect()}
    want = {}
    for u in range(60):
        free = sorted((-round(float(people[u] @ goods[i]), 9), i) for i in range(90) if (u, i) not in known)
        want |= {(100 + u, 500 + i): -s for s, i in free[:5]}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-8 for k in want)
    assert best_items(users, items.limit(0), seen, 5).count() == best_items(users.limit(0), items, seen, 5).count() == 0


def test_clusters_equal_one_merge_at_a_time(spark):
    rng = random.Random(4)
    for density in (0.2, 0.8):
        sims = {(a, b): rng.choice([0.3, 0.55, 0.6, 0.7, 0.8, 0.9, rng.random()]) for a, b in itertools.combinations(range(40), 2) if rng.random() < density}
        clusters = {k: {k} for k in range(40)}
        far = lambda a, b: max(1 - sims.get((min(x, y), max(x, y)), -9) for x in clusters[a] for y in clusters[b])
        while True:
            d, a, b = min((far(a, b), a, b) for a, b in itertools.combinations(sorted(clusters), 2))
            if d > 0.5:
                break
            clusters[a] |= clusters.pop(b)
        want = {(m, k, len(members)) for k, members in clusters.items() for m in members}
        rows = [(a, b, s) for (x, y), s in sims.items() for a, b in ((x, y), (y, x))]
        found = complete_linkage(spark.range(40).withColumnRenamed("id", "item_id"), spark.createDataFrame(rows, "src long, dst long, sim double"), "item_id", 0.5)
        assert {tuple(r) for r in found.collect()} == want


def test_linkage_in_many_rounds(spark, capsys):
    """Each round merges one item; the size that Spark expects must not multiply from round to round."""
    rows = [(a, b, 1 - 0.01 * max(a, b)) for a in range(8) for b in range(8) if a != b]
    found = complete_linkage(spark.range(9).withColumnRenamed("id", "item_id"), spark.createDataFrame(rows, "src long, dst long, sim double"), "item_id", 0.5)
    assert sorted(map(tuple, found.collect())) == [*((a, 0, 8) for a in range(8)), (8, 8, 1)]
    capsys.readouterr()
    found.explain("cost")
    plan = capsys.readouterr().out
    assert "sizeInBytes=" in plan and "E+" not in plan
