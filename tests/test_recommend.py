"""Similarities, neighbour models, recommendations and their evaluation."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from quarry.operators import ratings as RT
from quarry.operators import recommend as RC
from quarry.operators import pairs as PA
from quarry.operators.pairs import compared
from quarry.plans import ratings, recommend
from tests.support import assert_same

# Users 1-4 rate items A-D (A=1, B=2, C=3, D=4).
SMALL = {1: {1: 5, 2: 3, 3: 1}, 2: {1: 4, 2: 2, 4: 3}, 3: {2: 5, 3: 4, 4: 3}, 4: {1: 2, 3: 4}}


@pytest.fixture(scope="module")
def small_ratings(spark):
    return spark.createDataFrame(
        [Row(user_id=u, item_id=i, rating=float(r)) for u, items in SMALL.items() for i, r in items.items()]
    )


def _pairs(df, col):
    return {(r.src, r.dst): r[col] for r in df.collect()}


def test_cosine_over_co_rated(spark, small_ratings):
    sims = _pairs(RC.cosine_similarity(small_ratings, "item_id", "user_id", "rating", min_overlap=1), "sim")
    assert sims[(1, 2)] == pytest.approx(0.996241, abs=1e-6)
    assert sims[(1, 3)] == pytest.approx(0.585491, abs=1e-6)
    assert sims[(1, 4)] == pytest.approx(1.0)
    assert sims[(2, 3)] == pytest.approx(0.956674, abs=1e-6)
    assert sims[(2, 4)] == pytest.approx(0.919145, abs=1e-6)
    assert sims[(4, 2)] == sims[(2, 4)]


def test_pearson_and_jaccard(spark, small_ratings):
    pear = _pairs(RC.pearson_similarity(small_ratings, "item_id", "user_id", "rating", min_overlap=1), "sim")
    assert pear[(1, 2)] == pytest.approx(1.0) and pear[(1, 3)] == pytest.approx(-1.0)
    assert (2, 4) not in pear and (1, 4) not in pear
    jac = _pairs(RC.jaccard_similarity(small_ratings.select("user_id", "item_id"), "item_id", "user_id"), "jaccard")
    assert jac[(1, 2)] == pytest.approx(0.5) and jac[(2, 4)] == pytest.approx(2 / 3)
    assert jac[(1, 4)] == pytest.approx(0.25)


def test_salted_pairs_equal_unsalted(spark, small_ratings):
    plain = RC.cosine_similarity(small_ratings, "item_id", "user_id", "rating", min_overlap=1)
    salted = RC.cosine_similarity(small_ratings, "item_id", "user_id", "rating", min_overlap=1, chunk=1)
    a = sorted((r.src, r.dst, round(r.sim, 12), r.overlap) for r in plain.collect())
    b = sorted((r.src, r.dst, round(r.sim, 12), r.overlap) for r in salted.collect())
    assert a == b


@pytest.mark.parametrize("name", ["item_similarity", "user_similarity", "item_pearson_similarity", "item_jaccard_similarity",
                                  "item_cf_model", "item_cf_recommendations", "popular_recommendations",
                                  "user_cf_recommendations", "binary_item_cf_recommendations", "recommender_job",
                                  "neighbor_in_degrees"])
def test_recommenders_match_sql(spark, name):
    from tests.conftest import data_dir

    sf = data_dir("sf0.1")
    assert_same(getattr(recommend, name)(spark, sf), getattr(recommend, name.upper() + "_SQL"), sf)


def test_never_recommend_known_items(spark):
    from tests.conftest import data_dir

    sf = data_dir("sf0.1")
    active = ratings.active(spark, sf).select("user_id", "item_id")
    for recs in (recommend.item_cf_recommendations(spark, sf), recommend.user_cf_recommendations(spark, sf),
                 recommend.random_recommendations(spark, sf), recommend.binary_item_cf_recommendations(spark, sf)):
        assert recs.join(active, ["user_id", "item_id"]).count() == 0
        assert recs.groupBy("user_id").agg(F.max("rank").alias("m")).where("m > 6").count() == 0


def test_random_is_uniform_without_replacement_and_stable(spark):
    rows = [Row(user_id=u, item_id=i, rating=1.0) for u in range(3) for i in range(u * 5, u * 5 + 3)]
    rows.append(Row(user_id=0, item_id=13, rating=1.0))
    rows += [Row(user_id=9, item_id=i, rating=1.0) for i in range(13)]  # all items but 13
    df = spark.createDataFrame(rows)
    a = RC.random_items(df, 6, 5).collect()
    b = RC.random_items(df.repartition(5), 6, 5).collect()
    assert sorted(a) == sorted(b)
    per = {}
    for r in a:
        per.setdefault(r.user_id, []).append(r.item_id)
    assert all(len(v) == len(set(v)) for v in per.values())
    assert per[9] == [13]


def test_random_items_are_equally_likely(spark):
    rows = [(u, i) for u in range(3000) for i in (2, 5)] + [(-1, i) for i in range(8)]
    df = spark.createDataFrame(rows, "user_id long, item_id long")
    picks = RC.random_items(df, 3, 1).groupBy("item_id").count().collect()
    assert {r.item_id for r in picks} == {0, 1, 3, 4, 6, 7} and all(abs(r["count"] - 1500) < 150 for r in picks)


def test_low_rank_beats_user_means(spark):
    from pyspark.ml.recommendation import ALS

    from tests.conftest import data_dir

    active = ratings.active(spark, data_dir("sf0.1"))
    model = ALS(rank=10, maxIter=15, regParam=0.05, userCol="user_id", itemCol="item_id",
                ratingCol="rating", seed=1).fit(active)
    pred = model.transform(active)
    rmse = pred.agg(F.sqrt(F.avg((F.col("prediction") - F.col("rating")) ** 2))).collect()[0][0]
    base = RT.center_ratings(active).agg(F.sqrt(F.avg(F.col("centered") ** 2))).collect()[0][0]
    assert rmse < base


def test_item_clusters_law(spark):
    from tests.conftest import data_dir

    sf = data_dir("sf0.1")
    clusters = recommend.item_clusters(spark, sf)
    sims = recommend.item_similarity(spark, sf)
    members = clusters.select(F.col("item_id").alias("a"), F.col("cluster_id").alias("c"))
    pairs = members.join(members.withColumnRenamed("a", "b"), "c").where("a < b")
    ok = pairs.join(sims.where("sim >= 0.5"), (pairs.a == sims.src) & (pairs.b == sims.dst), "left_anti")
    assert ok.count() == 0


def test_titles_stand_in_rank_order(spark):
    from quarry.plans.recommend import labelled

    recs = spark.createDataFrame([(1, 2, 10), (1, 1, 11), (2, 1, 12)], "user_id long, rank int, item_id long")
    titles = spark.createDataFrame([(10, "Ten"), (11, "Eleven")], "item_id long, title string")
    assert {r.user_id: r.titles for r in labelled(recs, titles).collect()} == {1: ["Eleven", "Ten"], 2: [None]}


def test_popular_items_skip_rated_ones(spark):
    """Item 1 has three ratings, items 2 and 3 have two, item 4 one; ties go to the lower id."""
    from quarry.operators.recommend import popular_items

    pairs = [(1, 1), (2, 1), (3, 1), (1, 2), (2, 2), (3, 3), (4, 3), (4, 4)]
    got = popular_items(spark.createDataFrame(pairs, "user_id long, item_id long"), 2).collect()
    assert {(r.user_id, r.rank): (r.item_id, r.score) for r in got} == {
        (1, 1): (3, 2), (1, 2): (4, 1), (2, 1): (3, 2), (2, 2): (4, 1), (3, 1): (2, 2), (3, 2): (4, 1), (4, 1): (1, 3), (4, 2): (2, 2)}


@pytest.mark.parametrize("measure", ["cosine", "pearson", "jaccard"])
def test_similarities_by_blocks(spark, measure):
    """Against plain sums over all common users; in many blocks, with ties and a repeated rating."""
    rng = random.Random(4)
    rows = [(f, u, i, float(rng.randint(1, 3))) for f in range(2) for u in range(40) for i in range(25) if rng.random() < 0.3]
    rows += rows[:1]
    df = spark.createDataFrame(rows, "fold int, user_id long, item_id long, rating double").withColumn("size", F.count("*").over(Window.partitionBy("fold", "item_id")))
    together = df.alias("x").join(df.alias("y"), ["fold", "user_id"]).where("x.item_id <> y.item_id").selectExpr(
        "fold", "x.item_id src", "y.item_id dst", "x.rating x", "y.rating y", "x.size m", "y.size n")
    sim = {"cosine": "sum(x * y) / sqrt(sum(x * x) * sum(y * y))", "pearson": "try_divide(count(*) * sum(x * y) - sum(x) * sum(y), sqrt((count(*) * sum(x * x) - sum(x) * sum(x)) * (count(*) * sum(y * y) - sum(y) * sum(y))))", "jaccard": "count(*) / (max(m) + max(n) - count(*))"}[measure]
    want = {tuple(r)[:3]: (r.sim, r.n) for r in together.groupBy("fold", "src", "dst").agg(F.expr(sim).alias("sim"), F.count("*").alias("n")).where("n >= 2 and sim is not null").collect()}
    args = (df, None, "user_id", "item_id", "size" if measure == "jaccard" else "rating", measure, ["fold"], 2)
    found = compared(*args, block_rows=50)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()} == {k: (pytest.approx(s), n) for k, (s, n) in want.items()}
    top = lambda sims: {tuple(r)[:3] for r in RC.top_neighbors(sims, 3, ["fold"]).collect()}
    near = compared(*args, nearest=3, block_rows=50)
    assert top(near) == top(found) and near.count() < found.count()


def test_ratings_are_sent_once_for_each_block_of_their_group(spark):
    """A block that meets itself needs its ratings only once."""
    rng = random.Random(5)
    rows = [(f, u, i, 1.0) for f in range(2) for u in range(30) for i in range(25) if rng.random() < 0.2]
    df = spark.createDataFrame(rows, "fold int, user_id long, item_id long, rating double")
    packed, blocks = PA._in_blocks(df, "user_id", "item_id", "rating", ["fold"], 50)
    assert blocks > 2
    reached = F.count("*").over(Window.partitionBy("fold", "_group"))
    want = packed.select((F.size("_ids") * reached).alias("n")).agg(F.sum("n")).first()[0]
    assert PA._dealt(packed, packed, blocks, ["fold"], True).agg(F.sum(F.size("_ids"))).first()[0] == want


def test_folds_share_the_tasks():
    """With four folds, four times the ratings need no more blocks, and so only four times the shuffle."""
    assert PA._number_of_blocks(157_000, 4, PA.BLOCK_ROWS) == PA._number_of_blocks(628_000, 4, PA.BLOCK_ROWS) == 6
    assert PA._number_of_blocks(628_000, 1, PA.BLOCK_ROWS) == 12
    assert PA._number_of_blocks(20_000_000, 4, PA.BLOCK_ROWS) == 20


def test_nearest_from_parts(monkeypatch):
    """Pairs that come some at a time, with ties, give the same nearest as all at once."""
    monkeypatch.setattr(PA, "_CELLS", 50)
    rng = np.random.default_rng(2)
    row, b = np.divmod(rng.permutation(20 * 60), 60)
    sim, n = rng.integers(-2, 9, len(row)) / 10, np.arange(len(row))
    parts = PA._NearestInParts(20, 60, 4)
    assert parts.best() == []
    for some in np.array_split(np.arange(len(row)), 30):
        parts.add(row[some], b[some], sim[some], n[some])
    keep = PA._nearest(row, b, sim, (20, 60), 4)
    assert {*zip(*(c.tolist() for c in parts.best()))} == {*zip(*(c[keep].tolist() for c in (row, b, sim, n)))}
    assert keep.sum() == 80
