"""Recommenders that know only likes, and histograms with a given number of bins."""

from __future__ import annotations

import random

import pytest

from quarry.operators import ratings as RT
from quarry.operators import recommend as RC
from quarry.plans import ratings as PR


def test_binary_scores_by_user(spark):
    rng = random.Random(2)
    has = {u: {i for i in range(15) if rng.random() < 0.4} for u in range(30)}
    frame = lambda users: spark.createDataFrame([(u, i) for u in users for i in has[u]], "user_id long, item_id long")
    query, train = frame(range(10)), frame(range(10, 30))
    got = {(r.user_id, r.item_id): r.predicted for r in RC.score_binary_user_cf(RC.similar_users(query, train, 4), query, train).collect()}
    want = {}
    for u in range(10):
        alike = sorted((-round(len(has[u] & has[v]) / len(has[u] | has[v]), 9), v) for v in range(10, 30) if has[u] & has[v])[:4]
        for s, v in alike:
            for i in has[v] - has[u]:
                want[u, i] = want.get((u, i), 0) - s
    assert got == pytest.approx(want)


def test_even_bins(spark):
    df = spark.createDataFrame([(x,) for x in (0.0, 0.1, 0.2, 0.3, 0.3, 0.95, 1.0, None)], "x double")
    got = [tuple(r) for r in RT.even_histogram(df, "x", 10).orderBy("bin").collect()]
    assert [r[3] for r in got] == [1, 1, 1, 2, 0, 0, 0, 0, 0, 2] and got[3][1:3] == (pytest.approx(0.3), pytest.approx(0.4))
    assert [tuple(r) for r in RT.even_histogram(df.where("x > 0.2 and x < 0.5"), "x", 10).collect()] == [(0, 0.3, 0.3, 2)]
    assert RT.even_histogram(df.where("x is null"), "x", 10).count() == 0


def test_quantiles_of_other_ratings(spark):
    every = spark.createDataFrame([(u, i, 1.0) for u in range(10) for i in range(u + 1)], "user_id long, item_id long, rating double")
    some = every.where("item_id = 0")
    assert {r.user_id for r in RT.top_percentile(some, 0.5, basis=every).collect()} == {5, 6, 7, 8, 9}
