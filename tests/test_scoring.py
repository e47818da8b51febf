"""Scores added up over links, in blocks of users."""

import random

import pytest

from quarry.operators.scoring import linked_scores


@pytest.mark.parametrize("mean_by", [None, "weight", "value"])
def test_scores_equal_a_plain_sum_whatever_the_blocks(spark, mean_by):
    draw = random.Random(5)
    have = [(f, u, via, draw.choice([0.25, 0.5, 1.0]), u / 4) for f in (0, 1) for u in range(30) for via in draw.sample(range(20), 6)]
    links = [(f, via, item, draw.choice([0.5, 1.0, 2.0])) for f in (0, 1) for via in range(20) for item in draw.sample(range(40), 9)]
    sums = {}
    for f, u, via, weight, base in have:
        for _, _, item, value in (l for l in links if l[:2] == (f, via)):
            above, below, _ = sums.get((f, u, item), (0, 0, 0))
            sums[f, u, item] = above + weight * value, below + {None: 0, "weight": weight, "value": value}[mean_by], base
    owned = {r[:3] for r in have}
    want = {k: base + (above / below if mean_by else above) for k, (above, below, base) in sums.items() if k not in owned}

    tables = spark.createDataFrame(have, "fold int, user_id long, via long, weight double, base double"), spark.createDataFrame(links, "fold int, via long, item_id long, value double")
    for rows in (15, 10_000):
        got = {(r.fold, r.user_id, r.item_id): r.predicted for r in linked_scores(*tables, ["fold"], mean_by=mean_by, block_rows=rows).collect()}
        assert got == pytest.approx(want)

    few = {(r.fold, r.user_id, r.item_id): r.predicted for r in linked_scores(*tables, ["fold"], mean_by=mean_by, best=3, block_rows=15).collect()}
    for user in {k[:2] for k in want}:
        third = sorted((s for k, s in want.items() if k[:2] == user), reverse=True)[:3][-1]
        assert {k for k in few if k[:2] == user} == {k for k, s in want.items() if k[:2] == user and s >= third - 1e-8}


def test_no_links_no_scores(spark):
    have = spark.createDataFrame([(1, 2, 1.0, 0.0)], "user_id long, via long, weight double, base double")
    links = spark.createDataFrame([(3, 4, 1.0)], "via long, item_id long, value double")
    assert linked_scores(have, links).isEmpty() and linked_scores(have.limit(0), links).isEmpty()
