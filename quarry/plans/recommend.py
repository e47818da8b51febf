"""Recommender jobs over active ratings: similarities, neighbour models,
top-N lists, baselines, low-rank factors, clustering and reports."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions.hashing import seeded_key, sql_h
from quarry.operators import ratings as RT
from quarry.operators import recommend as RC
from quarry.operators.clustering import complete_linkage
from quarry.operators.factors import best_items
from quarry.operators.ranking import positions, top_k_per_group
from quarry.plans import ratings as PR
from quarry.session import cut_lineage, work_dir
from quarry.sources.sinks import write_parquet

N_RECS = 6
K_ITEMS = 30
K_USERS = 25
SEED = 1
TEST_SHARE = 0.2


def centered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User-centred active ratings, materialised once (used on both pair sides)."""
    return cut_lineage(RT.center_ratings(PR.active(spark, tables_dir)))


def item_sims(c: DataFrame, keys=(), nearest: int | None = None) -> DataFrame:
    return RC.cosine_similarity(c, "item_id", "user_id", "centered", keys, nearest=nearest)


def item_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_sims(centered(spark, tables_dir))


def item_pearson_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation between items over co-rating users (raw active ratings)."""
    return RC.pearson_similarity(PR.active(spark, tables_dir), "item_id", "user_id", "rating")


def user_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RC.pearson_similarity(PR.active(spark, tables_dir), "user_id", "item_id", "rating")


def item_jaccard_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    owned = PR.active(spark, tables_dir).where(F.col("rating") >= 3).select("user_id", "item_id")
    return RC.jaccard_similarity(owned, "item_id", "user_id").select(
        F.col("src"), F.col("dst"), "jaccard", "overlap")


def item_cf_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RC.item_model(item_sims(centered(spark, tables_dir), nearest=K_ITEMS), K_ITEMS)


def item_predictions(c: DataFrame, best: int | None = None) -> DataFrame:
    model = RC.item_model(item_sims(c, nearest=K_ITEMS), K_ITEMS)
    return RC.score_item_cf(model, c, best=best)


def item_cf_predicted_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_predictions(centered(spark, tables_dir))


def item_cf_recs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RC.top_n(item_predictions(centered(spark, tables_dir), N_RECS), N_RECS)


def item_cf_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_cf_recs(spark, tables_dir)


def user_cf_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = centered(spark, tables_dir)
    sims = RC.cosine_similarity(c, "user_id", "item_id", "centered", nearest=K_USERS)
    neighbors = RC.top_neighbors(sims, K_USERS)
    return RC.top_n(RC.score_user_cf(neighbors, c, c, best=N_RECS), N_RECS)


def binary_item_cf_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    owned = PR.active(spark, tables_dir).select("user_id", "item_id")
    sims = RC.jaccard_similarity(owned, "item_id", "user_id", nearest=K_ITEMS).withColumnRenamed("jaccard", "sim")
    model = RC.item_model(sims, K_ITEMS)
    return RC.top_n(RC.score_binary_cf(model, owned, best=N_RECS), N_RECS)


def random_recommendations(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    return RC.random_items(PR.active(spark, tables_dir), N_RECS, seed)


def popular_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RC.popular_items(PR.active(spark, tables_dir), N_RECS)


def low_rank_recommendations(spark: SparkSession, tables_dir: str, rank: int = 10) -> DataFrame:
    """Rank-10 factors by alternating least squares; the n best unrated items."""
    rated = PR.active(spark, tables_dir)
    if rated.isEmpty():
        return RC.top_n(rated.select("user_id", "item_id", F.col("rating").alias("predicted")), N_RECS)
    # ALS takes 32-bit ids: number users and items
    user_numbers = cut_lineage(positions(rated.select(F.col("user_id").alias("user")).distinct(), ["user"], name="user_no"))
    item_numbers = cut_lineage(positions(rated.select(F.col("item_id").alias("item")).distinct(), ["item"], name="item_no"))
    active = cut_lineage(rated.join(user_numbers, F.col("user_id") == F.col("user")).join(item_numbers, F.col("item_id") == F.col("item")))
    numbered = active.select(F.col("user_no").cast("int").alias("user_id"), F.col("item_no").cast("int").alias("item_id"), "rating")
    model = ALS(rank=rank, maxIter=15, regParam=0.05, userCol="user_id", itemCol="item_id",
                ratingCol="rating", coldStartStrategy="drop", seed=SEED).fit(numbered)
    users = model.userFactors.join(user_numbers, F.col("id") == F.col("user_no")).select(F.col("user").alias("user_id"), F.col("features").alias("factors"))
    items = model.itemFactors.join(item_numbers, F.col("id") == F.col("item_no")).select(F.col("item").alias("item_id"), F.col("features").alias("factors"))
    return RC.top_n(best_items(users, items, active.select("user_id", "item_id"), N_RECS), N_RECS)


def _rank_top(top: DataFrame, order) -> DataFrame:
    """Number the rows of a short top list (``orderBy().limit(n)``, planned as
    a top-k): the window only ever sees those n rows."""
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def labelled(recs: DataFrame, titles: DataFrame) -> DataFrame:
    """Each user's recommended titles in rank order (at most n per user)."""
    named = recs.join(titles, "item_id", "left")
    return named.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "title"))).alias("_l")
    ).select("user_id", F.transform("_l", lambda s: s["title"]).alias("titles"))


def labelled_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labelled(item_cf_recs(spark, tables_dir), PR.titles(spark, tables_dir))


def most_recommended_items(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    recs = item_cf_recs(spark, tables_dir)
    times = recs.groupBy("item_id").agg(F.count(F.lit(1)).alias("times"))
    top = times.orderBy(F.desc("times"), "item_id").limit(n)
    ranked = _rank_top(top, [F.desc("times"), F.asc("item_id")])
    return ranked.join(PR.titles(spark, tables_dir), "item_id", "left").select(
        "rank", "item_id", "title", "times")


def neighbor_in_degrees(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    model = RC.item_model(item_sims(centered(spark, tables_dir), nearest=K_ITEMS), K_ITEMS)
    out_deg = model.groupBy("item_id").agg(F.count(F.lit(1)).alias("out_degree"))
    in_deg = model.groupBy(F.col("neighbor_id").alias("item_id")).agg(F.count(F.lit(1)).alias("in_degree"))
    deg = in_deg.join(out_deg, "item_id", "full").select(
        "item_id", F.coalesce("in_degree", F.lit(0)).alias("in_degree"),
        F.coalesce("out_degree", F.lit(0)).alias("out_degree"))
    top = deg.orderBy(F.desc("in_degree"), "item_id").limit(n)
    ranked = _rank_top(top, [F.desc("in_degree"), F.asc("item_id")])
    return ranked.join(PR.titles(spark, tables_dir), "item_id", "left").select(
        "rank", "item_id", "title", "in_degree", "out_degree")


def item_clusters(spark: SparkSession, tables_dir: str, max_distance: float = 0.5) -> DataFrame:
    c = centered(spark, tables_dir)
    items = c.select("item_id").distinct()
    return complete_linkage(items, item_sims(c), "item_id", max_distance)


def holdout_users(active: DataFrame, seed: int = SEED, share: float = TEST_SHARE) -> DataFrame:
    """The ceil(share N) users with the smallest (h(seed ':' user), user)."""
    users = active.select("user_id").distinct()
    ranked = positions(users, [seeded_key(seed, "user_id"), F.col("user_id")], total="_n")
    return ranked.where(F.col("pos") < F.ceil(F.col("_n") * share)).select("user_id")


def recommend_for_test_users(active: DataFrame, titles: DataFrame, seed: int = SEED) -> DataFrame:
    """Item model from training users; six titled picks for each test user."""
    tests = holdout_users(active, seed)
    train = active.join(tests, "user_id", "left_anti")
    test = active.join(tests, "user_id", "left_semi")
    model = RC.item_model(item_sims(RT.center_ratings(train), nearest=K_ITEMS), K_ITEMS)
    recs = RC.top_n(RC.score_item_cf(model, RT.center_ratings(test), best=N_RECS), N_RECS)
    return recs.join(titles, "item_id", "left").select("user_id", "rank", "item_id", "title", "score")


def recommender_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean (with quarantine), filter, split users 80/20, train and recommend."""
    out = work_dir(spark, "recommender_job")
    clean = PR.clean_with_quarantine(PR.raw_ratings(spark, tables_dir), f"{out}/clean", f"{out}/quarantine")
    active = RT.filter_active(clean, PR.MIN_USER, PR.MIN_ITEM)
    recs = recommend_for_test_users(active, PR.titles(spark, tables_dir))
    write_parquet(recs, f"{out}/recommendations")
    return spark.read.parquet(f"{out}/recommendations")


_CENTERED_SQL = PR.ACTIVE_SQL + """
, c AS (SELECT user_id, item_id, rating, avg(rating) OVER (PARTITION BY user_id) AS user_mean,
               rating - avg(rating) OVER (PARTITION BY user_id) AS centered FROM active)
, isim AS (
  SELECT x.item_id AS src, y.item_id AS dst,
         sum(x.centered * y.centered) / sqrt(sum(x.centered * x.centered) * sum(y.centered * y.centered)) AS sim,
         count(*) AS overlap
  FROM c x JOIN c y ON x.user_id = y.user_id AND x.item_id <> y.item_id
  GROUP BY x.item_id, y.item_id
  HAVING count(*) >= 2 AND sum(x.centered * x.centered) * sum(y.centered * y.centered) > 0
)
, model AS (
  SELECT * FROM (
    SELECT src AS item_id, row_number() OVER (PARTITION BY src ORDER BY round(sim, 9) DESC, dst)::INTEGER AS rank,
           dst AS neighbor_id, sim FROM isim WHERE round(sim, 9) > 0)
  WHERE rank <= 30
)
, cand AS (
  SELECT c.user_id, m.item_id, m.sim, c.centered, c.user_mean
  FROM c JOIN model m ON m.neighbor_id = c.item_id
  WHERE NOT EXISTS (SELECT 1 FROM c c2 WHERE c2.user_id = c.user_id AND c2.item_id = m.item_id)
)
, pred AS (
  SELECT user_id, item_id, any_value(user_mean) + sum(sim * centered) / sum(sim) AS predicted
  FROM cand GROUP BY user_id, item_id HAVING sum(sim) <> 0
)
, recs AS (
  SELECT * FROM (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(predicted, 9) DESC, item_id)::INTEGER AS rank,
           item_id, round(predicted, 9) AS score FROM pred)
  WHERE rank <= 6
)
"""

ITEM_SIMILARITY_SQL = _CENTERED_SQL + "SELECT src, dst, sim, overlap FROM isim"

ITEM_CF_MODEL_SQL = _CENTERED_SQL + "SELECT item_id, rank, neighbor_id, sim FROM model"

ITEM_CF_PREDICTED_RATINGS_SQL = _CENTERED_SQL + "SELECT user_id, item_id, predicted FROM pred"

ITEM_CF_RECOMMENDATIONS_SQL = _CENTERED_SQL + "SELECT user_id, rank, item_id, score FROM recs"

LABELLED_RECOMMENDATIONS_SQL = _CENTERED_SQL + """
SELECT r.user_id, list(t.title ORDER BY r.rank) AS titles FROM recs r LEFT JOIN titles t USING (item_id) GROUP BY r.user_id
"""

MOST_RECOMMENDED_ITEMS_SQL = _CENTERED_SQL + """
, times AS (SELECT item_id, count(*) AS times FROM recs GROUP BY item_id ORDER BY times DESC, item_id LIMIT 10)
SELECT row_number() OVER (ORDER BY times DESC, item_id)::INTEGER AS rank, x.item_id, t.title, x.times
FROM times x LEFT JOIN titles t USING (item_id)
"""

NEIGHBOR_IN_DEGREES_SQL = _CENTERED_SQL + """
, ind AS (SELECT neighbor_id AS item_id, count(*) AS in_degree FROM model GROUP BY neighbor_id)
, outd AS (SELECT item_id, count(*) AS out_degree FROM model GROUP BY item_id)
, deg AS (SELECT coalesce(i.item_id, o.item_id) AS item_id, coalesce(in_degree, 0) AS in_degree,
                 coalesce(out_degree, 0) AS out_degree FROM ind i FULL JOIN outd o USING (item_id)
          ORDER BY in_degree DESC, item_id LIMIT 10)
SELECT row_number() OVER (ORDER BY in_degree DESC, item_id)::INTEGER AS rank, d.item_id, t.title, d.in_degree, d.out_degree
FROM deg d LEFT JOIN titles t USING (item_id)
"""

USER_CF_RECOMMENDATIONS_SQL = _CENTERED_SQL + """
, usim AS (
  SELECT x.user_id AS src, y.user_id AS dst,
         sum(x.centered * y.centered) / sqrt(sum(x.centered * x.centered) * sum(y.centered * y.centered)) AS sim
  FROM c x JOIN c y ON x.item_id = y.item_id AND x.user_id <> y.user_id
  GROUP BY x.user_id, y.user_id
  HAVING count(*) >= 2 AND sum(x.centered * x.centered) * sum(y.centered * y.centered) > 0
)
, nbr AS (
  SELECT * FROM (
    SELECT src, dst, sim, row_number() OVER (PARTITION BY src ORDER BY round(sim, 9) DESC, dst) AS r
    FROM usim WHERE round(sim, 9) > 0)
  WHERE r <= 25
)
, ucand AS (
  SELECT n.src AS user_id, v.item_id, n.sim, v.centered
  FROM nbr n JOIN c v ON v.user_id = n.dst
  WHERE NOT EXISTS (SELECT 1 FROM c u WHERE u.user_id = n.src AND u.item_id = v.item_id)
)
, upred AS (
  SELECT k.user_id, k.item_id, (SELECT any_value(user_mean) FROM c WHERE c.user_id = k.user_id)
         + sum(k.sim * k.centered) / sum(k.sim) AS predicted
  FROM ucand k GROUP BY k.user_id, k.item_id HAVING sum(k.sim) <> 0
)
SELECT * FROM (
  SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(predicted, 9) DESC, item_id)::INTEGER AS rank,
         item_id, round(predicted, 9) AS score FROM upred)
WHERE rank <= 6
"""

BINARY_ITEM_CF_RECOMMENDATIONS_SQL = PR.ACTIVE_SQL + """
, n AS (SELECT item_id, count(*) AS n FROM active GROUP BY item_id)
, common AS (SELECT x.item_id AS src, y.item_id AS dst, count(*) AS overlap
             FROM active x JOIN active y ON x.user_id = y.user_id AND x.item_id <> y.item_id GROUP BY ALL)
, jac AS (SELECT src, dst, overlap / (na.n + nb.n - overlap) AS sim
          FROM common JOIN n na ON na.item_id = src JOIN n nb ON nb.item_id = dst)
, model AS (
  SELECT * FROM (
    SELECT src AS item_id, dst AS neighbor_id, sim,
           row_number() OVER (PARTITION BY src ORDER BY round(sim, 9) DESC, dst) AS r
    FROM jac WHERE round(sim, 9) > 0)
  WHERE r <= 30
)
, cand AS (
  SELECT a.user_id, m.item_id, m.sim FROM active a JOIN model m ON m.neighbor_id = a.item_id
  WHERE NOT EXISTS (SELECT 1 FROM active a2 WHERE a2.user_id = a.user_id AND a2.item_id = m.item_id)
)
, pred AS (SELECT user_id, item_id, sum(sim) AS predicted FROM cand GROUP BY user_id, item_id)
SELECT * FROM (
  SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(predicted, 9) DESC, item_id)::INTEGER AS rank,
         item_id, round(predicted, 9) AS score FROM pred)
WHERE rank <= 6
"""

USER_SIMILARITY_SQL = PR.ACTIVE_SQL + """
SELECT x.user_id AS src, y.user_id AS dst,
       (count(*) * sum(x.rating * y.rating) - sum(x.rating) * sum(y.rating))
       / sqrt((count(*) * sum(x.rating * x.rating) - sum(x.rating) ^ 2) * (count(*) * sum(y.rating * y.rating) - sum(y.rating) ^ 2)) AS sim,
       count(*) AS overlap
FROM active x JOIN active y ON x.item_id = y.item_id AND x.user_id <> y.user_id
GROUP BY x.user_id, y.user_id
HAVING count(*) >= 2 AND (count(*) * sum(x.rating * x.rating) - sum(x.rating) ^ 2) * (count(*) * sum(y.rating * y.rating) - sum(y.rating) ^ 2) > 0
"""

ITEM_PEARSON_SIMILARITY_SQL = PR.ACTIVE_SQL + """
SELECT x.item_id AS src, y.item_id AS dst,
       (count(*) * sum(x.rating * y.rating) - sum(x.rating) * sum(y.rating))
       / sqrt((count(*) * sum(x.rating * x.rating) - sum(x.rating) ^ 2) * (count(*) * sum(y.rating * y.rating) - sum(y.rating) ^ 2)) AS sim,
       count(*) AS overlap
FROM active x JOIN active y ON x.user_id = y.user_id AND x.item_id <> y.item_id
GROUP BY x.item_id, y.item_id
HAVING count(*) >= 2 AND (count(*) * sum(x.rating * x.rating) - sum(x.rating) ^ 2) * (count(*) * sum(y.rating * y.rating) - sum(y.rating) ^ 2) > 0
"""

ITEM_JACCARD_SIMILARITY_SQL = PR.ACTIVE_SQL + """
, b AS (SELECT user_id, item_id FROM active WHERE rating >= 3)
, n AS (SELECT item_id, count(*) AS n FROM b GROUP BY item_id)
, common AS (SELECT x.item_id AS src, y.item_id AS dst, count(*) AS overlap
             FROM b x JOIN b y ON x.user_id = y.user_id AND x.item_id <> y.item_id GROUP BY ALL)
SELECT src, dst, overlap / (na.n + nb.n - overlap) AS jaccard, overlap
FROM common JOIN n na ON na.item_id = src JOIN n nb ON nb.item_id = dst
"""

POPULAR_RECOMMENDATIONS_SQL = PR.ACTIVE_SQL + """
, pop AS (SELECT item_id, count(*) AS pop FROM active GROUP BY item_id)
, users AS (SELECT DISTINCT user_id FROM active)
, cand AS (SELECT u.user_id, p.item_id, p.pop FROM users u, pop p
           WHERE NOT EXISTS (SELECT 1 FROM active a WHERE a.user_id = u.user_id AND a.item_id = p.item_id))
SELECT * FROM (
  SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY pop DESC, item_id)::INTEGER AS rank, item_id,
         pop::DOUBLE AS score FROM cand)
WHERE rank <= 6
"""

# Test users among all active users; item model from the other users; six
# titled picks per test user from all of their ratings.
RECOMMENDER_JOB_SQL = PR.ACTIVE_SQL + f"""
, users AS (SELECT user_id, row_number() OVER (ORDER BY {sql_h("'1:' || user_id")}, user_id) - 1 AS pos,
                   count(*) OVER () AS n FROM (SELECT DISTINCT user_id FROM active))
, tests AS (SELECT user_id FROM users WHERE pos < ceil(0.2 * n))
, ct AS (SELECT user_id, item_id, rating - avg(rating) OVER (PARTITION BY user_id) AS centered
         FROM active WHERE user_id NOT IN (SELECT user_id FROM tests))
, isim AS (
  SELECT x.item_id AS src, y.item_id AS dst,
         sum(x.centered * y.centered) / sqrt(sum(x.centered * x.centered) * sum(y.centered * y.centered)) AS sim
  FROM ct x JOIN ct y ON x.user_id = y.user_id AND x.item_id <> y.item_id
  GROUP BY x.item_id, y.item_id
  HAVING count(*) >= 2 AND sum(x.centered * x.centered) * sum(y.centered * y.centered) > 0
)
, model AS (
  SELECT * FROM (
    SELECT src AS item_id, dst AS neighbor_id, sim,
           row_number() OVER (PARTITION BY src ORDER BY round(sim, 9) DESC, dst) AS r
    FROM isim WHERE round(sim, 9) > 0)
  WHERE r <= 30
)
, prof AS (SELECT user_id, item_id, avg(rating) OVER (PARTITION BY user_id) AS user_mean,
                  rating - avg(rating) OVER (PARTITION BY user_id) AS centered
           FROM active WHERE user_id IN (SELECT user_id FROM tests))
, cand AS (
  SELECT p.user_id, m.item_id, m.sim, p.centered, p.user_mean
  FROM prof p JOIN model m ON m.neighbor_id = p.item_id
  WHERE NOT EXISTS (SELECT 1 FROM prof p2 WHERE p2.user_id = p.user_id AND p2.item_id = m.item_id)
)
, pred AS (
  SELECT user_id, item_id, any_value(user_mean) + sum(sim * centered) / sum(sim) AS predicted
  FROM cand GROUP BY user_id, item_id HAVING sum(sim) <> 0
)
, recs AS (
  SELECT * FROM (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(predicted, 9) DESC, item_id)::INTEGER AS rank,
           item_id, round(predicted, 9) AS score FROM pred)
  WHERE rank <= 6
)
SELECT r.user_id, r.rank, r.item_id, t.title, r.score FROM recs r LEFT JOIN titles t USING (item_id)
"""
