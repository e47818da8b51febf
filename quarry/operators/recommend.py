"""Neighbourhood recommenders on long rating tables.

Similarities come from co-occurrence: two items are compared over the users
who rated both (or two users over common items).  The work is the sum of squared
degrees, but ``pairs.compared`` adds up all of it inside tasks.  With ``nearest``
similarities are only those a model of so many neighbours can need.

All functions accept ``keys``: extra columns (such as a cross-validation
fold) that separate independent models inside one job.

Scores and similarities are rounded to 9 places before ranking or testing
their sign; ties go to the lower id.  Known items are never recommended.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.hashing import seeded_key
from quarry.operators.pairs import BLOCK_ROWS, PLACES, compared
from quarry.operators.ranking import positions, top_k_per_group
from quarry.operators.scoring import linked_scores
from quarry.session import cut_lineage


def cosine_similarity(
    ratings: DataFrame, entity: str, group: str, value: str, keys: Sequence[str] = (),
    min_overlap: int = 2, chunk: int = BLOCK_ROWS, nearest: int | None = None,
) -> DataFrame:
    """Cosine over co-rated entries: ``sum(xy) / sqrt(sum(x^2) sum(y^2))``."""
    return compared(ratings, None, group, entity, value, "cosine", keys, min_overlap, nearest, chunk)


def pearson_similarity(
    ratings: DataFrame, entity: str, group: str, value: str, keys: Sequence[str] = (),
    min_overlap: int = 2, chunk: int = BLOCK_ROWS, nearest: int | None = None,
) -> DataFrame:
    """Pearson correlation over co-rated entries, means taken over those entries."""
    return compared(ratings, None, group, entity, value, "pearson", keys, min_overlap, nearest, chunk)


def _with_sizes(pairs: DataFrame, entity: str, keys: Sequence[str]) -> DataFrame:
    sizes = pairs.groupBy(*keys, entity).agg(F.count(F.lit(1)).alias("_size"))
    return pairs.join(sizes, [*keys, entity])


def jaccard_similarity(
    pairs_in: DataFrame, entity: str, group: str, keys: Sequence[str] = (), chunk: int = BLOCK_ROWS, nearest: int | None = None,
) -> DataFrame:
    """|common groups| / |groups of either| for entities with a common group."""
    sized = _with_sizes(pairs_in, entity, keys)
    return compared(sized, None, group, entity, "_size", "jaccard", keys, 1, nearest, chunk).withColumnRenamed("sim", "jaccard")


def top_neighbors(
    sims: DataFrame, k: int, keys: Sequence[str] = (), sim: str = "sim", src: str = "src", dst: str = "dst"
) -> DataFrame:
    """Each source's k neighbours with positive similarity (rounded to 9 places).

    ``row_number() <= k`` is planned with a partial per-group limit before
    the shuffle, so even an entity with very many pairs sends at most k rows
    per task.
    """
    pos = sims.withColumn("_r", F.round(F.col(sim), PLACES)).where(F.col("_r") > 0)
    top = top_k_per_group(pos, [*keys, src], [F.desc("_r"), F.asc(dst)], k)
    return top.drop("_r")


def item_model(sims: DataFrame, k: int, keys: Sequence[str] = ()) -> DataFrame:
    top = top_neighbors(sims, k, keys)
    return top.select(*keys, F.col("src").alias("item_id"), F.col("rank").cast("int"),
                      F.col("dst").alias("neighbor_id"), "sim")


def _through_items(model: DataFrame, keys: Sequence[str]) -> DataFrame:
    return model.select(*keys, F.col("neighbor_id").alias("via"), "item_id", F.col("sim").alias("value"))


def score_item_cf(
    model: DataFrame, profile: DataFrame, keys: Sequence[str] = (), normalize: bool = True, best: int | None = None,
) -> DataFrame:
    """Predicted ratings of unrated items from the item model.

    ``profile`` holds the users to score: keys, user_id, item_id, centered,
    user_mean.  Each profile rating of item j reaches every item i that keeps
    j as a neighbour; ``mean + sum(s c) / sum(s)`` over those j.  With ``best``,
    only scores that lists of so many items can need.
    """
    have = profile.select(*keys, "user_id", F.col("item_id").alias("via"), F.col("centered").alias("weight"), F.col("user_mean").alias("base"))
    return linked_scores(have, _through_items(model, keys), keys, mean_by="value" if normalize else None, best=best)


def top_n(scores: DataFrame, n: int, keys: Sequence[str] = (), score: str = "predicted") -> DataFrame:
    """Each user's n best items by score rounded to 9 places, ties to the lower id."""
    rounded = scores.withColumn("score", F.round(F.col(score), PLACES))
    top = top_k_per_group(rounded, [*keys, "user_id"], [F.desc("score"), F.asc("item_id")], n)
    return top.select(*keys, "user_id", F.col("rank").cast("int"), "item_id", "score")


def user_neighbors(
    query: DataFrame, train: DataFrame, k: int, method: str = "cosine", keys: Sequence[str] = (),
    min_overlap: int = 2, value: str = "centered", chunk: int = BLOCK_ROWS,
) -> DataFrame:
    """The k most similar train users of each query user over common items.

    With ``train`` the same table as ``query`` this is the all-users model.
    Similarity is cosine of ``value`` or Pearson of raw ratings.
    """
    col = value if method == "cosine" else "rating"
    sims = compared(query, train, "item_id", "user_id", col, method, keys, min_overlap, k, chunk)
    return top_neighbors(sims, k, keys)


def _through_users(neighbors: DataFrame, keys: Sequence[str]) -> DataFrame:
    return neighbors.select(*keys, F.col("src").alias("user_id"), F.col("dst").alias("via"), F.col("sim").alias("weight"))


def score_user_cf(
    neighbors: DataFrame, query: DataFrame, train: DataFrame, keys: Sequence[str] = (), best: int | None = None,
) -> DataFrame:
    """``mean_u + sum(s_uv c_vi) / sum(s_uv)`` over neighbours v who rated i."""
    means = query.groupBy(*keys, "user_id").agg(F.first("user_mean").alias("base"))
    have = _through_users(neighbors, keys).join(means, [*keys, "user_id"])
    links = train.select(*keys, F.col("user_id").alias("via"), "item_id", F.col("centered").alias("value"))
    return linked_scores(have, links, keys, query, "weight", best)


def score_binary_cf(
    model: DataFrame, owned: DataFrame, keys: Sequence[str] = (), best: int | None = None, rated: DataFrame | None = None,
) -> DataFrame:
    """Sum of kept-neighbour similarities over the neighbours the user has.

    Items in ``rated``, by default those the user has, get no score.
    """
    have = owned.select(*keys, "user_id", F.col("item_id").alias("via"), F.lit(1.0).alias("weight"), F.lit(0.0).alias("base"))
    return linked_scores(have, _through_items(model, keys), keys, rated, best=best)


def similar_users(query: DataFrame, train: DataFrame, k: int, keys: Sequence[str] = ()) -> DataFrame:
    """The k train users who share most items with each query user, by Jaccard similarity.

    Both tables hold the items users have (keys, user_id, item_id).
    """
    query, train = (_with_sizes(df, "user_id", keys) for df in (query, train))
    sims = compared(query, train, "item_id", "user_id", "_size", "jaccard", keys, 1, k)
    return top_neighbors(sims.withColumn("sim", F.round("sim", PLACES)), k, keys)


def score_binary_user_cf(
    neighbors: DataFrame, query: DataFrame, train: DataFrame, keys: Sequence[str] = (), best: int | None = None, rated: DataFrame | None = None,
) -> DataFrame:
    """Sum of similarities over the neighbours who have an item, for items the user doesn't have (or not in ``rated``)."""
    have = _through_users(neighbors, keys).withColumn("base", F.lit(0.0))
    links = train.select(*keys, F.col("user_id").alias("via"), "item_id", F.lit(1.0).alias("value"))
    return linked_scores(have, links, keys, query if rated is None else rated, best=best)


def popular_items(ratings: DataFrame, n: int, keys: Sequence[str] = ()) -> DataFrame:
    """For each user, the n most-rated items the user has not rated.

    The answer lies within the ``n + degree`` most popular items overall, so
    each user only meets that many candidates: work grows with the ratings,
    not with users times items.  Every user meets the top ranks, and a rank
    further down is met by ever fewer, so users are dealt over as many copies
    of an item as its rank calls for.
    """
    keys = list(keys)
    tasks = int(ratings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copies = F.ceil(F.lit(tasks) / F.greatest(F.lit(1), F.col("_prank") - n + 1))
    pop = ratings.groupBy(*keys, "item_id").agg(F.count(F.lit(1)).alias("pop"))
    ranked = positions(pop, [F.desc("pop"), F.asc("item_id")], keys, name="_prank")
    deg = ratings.groupBy(*keys, "user_id").agg(F.count(F.lit(1)).alias("_deg"))
    cand = deg.select(*keys, "user_id", F.explode(F.sequence(F.lit(0), F.col("_deg") + n - 1)).alias("_prank"))
    cand = cand.withColumn("_copy", F.pmod(F.xxhash64("user_id"), copies))
    ranked = ranked.withColumn("_copy", F.explode(F.sequence(F.lit(0).cast("bigint"), copies - 1)))
    cand = cand.join(ranked, [*keys, "_prank", "_copy"]).drop("_copy").join(
        ratings.select(*keys, "user_id", "item_id"), [*keys, "user_id", "item_id"], "left_anti")
    top = top_k_per_group(cand, [*keys, "user_id"], [F.asc("_prank")], n)
    return top.select(*keys, "user_id", F.col("rank").cast("int"), "item_id", F.col("pop").cast("double").alias("score"))


def random_items(
    ratings: DataFrame, n: int, seed: int, keys: Sequence[str] = (), catalog: DataFrame | None = None,
) -> DataFrame:
    """``min(n, unrated)`` distinct unrated items per user, uniformly at random.

    Candidates are the items of ``catalog`` (keys, item_id), by default those
    of ``ratings``.  Distinct numbers below the count of a user's unrated items
    are drawn by Floyd's method, from hashes of the seed, the user and the
    draw.  The item with r unrated ones before it is r places into the catalog,
    and one more for each rated item that has at most r unrated ones before it.
    """
    keys = list(keys)
    of_user = [*keys, "user_id"]
    catalog = catalog if catalog is not None else ratings.select(*keys, "item_id").distinct()
    items = positions(catalog, ["item_id"], keys, name="_place", total="_m")
    rated = positions(ratings.select(*of_user, "item_id").join(items.drop("_m"), [*keys, "item_id"]), ["_place"], of_user, name="_rated")
    gaps = cut_lineage(rated.select(*of_user, (F.col("_place") - F.col("_rated")).alias("_gap")))

    known = gaps.groupBy(*of_user).agg(F.count("*").alias("_deg"))
    users = ratings.select(*of_user).distinct().join(known, of_user, "left").fillna(0, ["_deg"])
    if keys:
        users = users.join(items.groupBy(*keys).agg(F.first("_m").alias("_m")), keys)
    else:
        users = users.withColumn("_m", F.lit(items.agg(F.first("_m")).first()[0] or 0))
    free = F.col("_m") - F.col("_deg")
    users = users.withColumns({"_free": free, "_want": F.least(F.lit(n), free)}).where("_want > 0")

    def draw(chosen: Column, last: Column) -> Column:
        number = F.pmod(seeded_key(seed, "user_id", last), last)
        return F.array_append(chosen, F.when(F.array_contains(chosen, number), last - 1).otherwise(number))

    turns = F.sequence(F.col("_free") - F.col("_want") + 1, F.col("_free"))
    users = cut_lineage(users.select(*of_user, F.aggregate(turns, F.array().cast("array<bigint>"), draw).alias("_draws")))
    passed = F.array(*(F.count_if(F.col("_gap") <= F.get("_draws", F.lit(k))) for k in range(n))).alias("_passed")
    picks = users.join(gaps, of_user, "left").groupBy(*of_user).agg(F.first("_draws").alias("_draws"), passed)
    places = F.explode(F.zip_with("_draws", F.slice("_passed", 1, F.size("_draws")), lambda r, more: r + more)).alias("_place")
    named = picks.select(*of_user, places).join(items.drop("_m"), [*keys, "_place"])
    top = top_k_per_group(named.withColumn("_t", seeded_key(seed, "user_id", "item_id")), of_user, ["_t", "item_id"], n)
    return top.select(*of_user, F.col("rank").cast("int"), "item_id")
