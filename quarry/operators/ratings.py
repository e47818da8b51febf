"""Rating tables: validation, latest-wins de-duplication, activity filters and
the statistics behind the exploratory plots.

Ratings are long tables ``(user_id, item_id, rating)``; a missing cell of the
user-by-item matrix is simply an absent row, never a stored zero.  Per-key
statistics are hash aggregates with map-side partial aggregation, then joined
back, rather than window functions, so a user or item holding a large share
of all rows is split across tasks instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

VALID_RATINGS = [1.0, 2.0, 3.0, 4.0, 5.0]


def is_valid(rating: Column) -> Column:
    return F.coalesce(rating.isin(VALID_RATINGS), F.lit(False))


def split_valid(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rows and quarantined rows of raw ratings."""
    flag = is_valid(F.col("rating"))
    return raw.where(flag), raw.where(~flag)


def latest_per_pair(valid: DataFrame) -> DataFrame:
    """One row per (user, item): latest ``rated_at`` wins, then the higher rating.

    Valid ratings are whole numbers 1-5, so (rated_at, rating) packs into one
    long, ``micros * 8 + rating``, whose maximum is the winner.  A ``max`` of
    a long is a hash aggregate with map-side partial aggregation, so repeats
    and re-ratings collapse before the shuffle and no sort is needed.
    """
    packed = F.shiftleft(F.unix_micros("rated_at"), 3) + F.col("rating").cast("long")
    best = valid.groupBy("user_id", "item_id").agg(F.max(packed).alias("_k"))
    return best.select(
        "user_id", "item_id",
        F.col("_k").bitwiseAND(7).cast("double").alias("rating"),
        F.timestamp_micros(F.shiftright("_k", 3)).alias("rated_at"),
    )


def clean_ratings(raw: DataFrame) -> DataFrame:
    valid, _ = split_valid(raw)
    return latest_per_pair(valid)


def activity(ratings: DataFrame, axis: str) -> DataFrame:
    """Number of ratings per user (``axis='user'``) or per item."""
    key = f"{axis}_id"
    return ratings.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def filter_active(ratings: DataFrame, min_user: int = 50, min_item: int = 100) -> DataFrame:
    """Ratings whose user has more than ``min_user`` and item more than ``min_item``.

    Both counts come from the same unfiltered input (one pass, not repeated).
    The key lists are semi-joined; AQE broadcasts them when they turn out
    small and splits a skewed user partition otherwise.
    """
    users = activity(ratings, "user").where(F.col("n") > min_user).select("user_id")
    items = activity(ratings, "item").where(F.col("n") > min_item).select("item_id")
    return (
        ratings.join(items, "item_id", "left_semi")
        .join(users, "user_id", "left_semi")
        .select("user_id", "item_id", "rating")
    )


def user_stats(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("rating").alias("total"),
        F.avg("rating").alias("mean"),
    )


def slice_ratings(ratings: DataFrame, users: DataFrame | None = None, items: DataFrame | None = None) -> DataFrame:
    """The sub-matrix of the given users and items (semi-joins on the id lists)."""
    out = ratings
    if users is not None:
        out = out.join(users.select("user_id"), "user_id", "left_semi")
    if items is not None:
        out = out.join(items.select("item_id"), "item_id", "left_semi")
    return out


def item_stats(ratings: DataFrame, titles: DataFrame | None = None, min_count: int = 0) -> DataFrame:
    """Rating count and mean per item, optionally only items with more than ``min_count``."""
    stats = ratings.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean")
    ).where(F.col("n") > min_count)
    if titles is None:
        return stats
    return stats.join(titles.select("item_id", "title"), "item_id", "left").select(
        "item_id", "title", "n", "mean"
    )


def matrix_shape(ratings: DataFrame) -> DataFrame:
    """Users, items, ratings and density of the rating matrix.

    Two grouped counts (each pre-aggregated map-side) reduce to three
    numbers, read back as one row.
    """
    users, n = activity(ratings, "user").agg(F.count(F.lit(1)), F.sum("n")).first()
    items = activity(ratings, "item").count()
    shape = ratings.sparkSession.createDataFrame(
        [(users, items, n or 0)], "users bigint, items bigint, ratings bigint")
    return shape.select(
        F.col("users").cast("bigint"),
        F.col("items").cast("bigint"),
        F.coalesce(F.col("ratings"), F.lit(0)).cast("bigint").alias("ratings"),
        F.try_divide(F.col("ratings").cast("double"), F.col("users") * F.col("items")).alias(
            "density"
        ),
    )


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Count per rating value plus a 0 bucket for the cells nobody rated."""
    counts = ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    missing = matrix_shape(ratings).select(
        F.lit(0.0).alias("rating"),
        (F.col("users") * F.col("items") - F.col("ratings")).alias("n"),
    )
    return counts.unionByName(missing)


def interpolated_quantiles(values: DataFrame, column: str, probs: list[float]) -> DataFrame:
    """Type-7 quantiles (``x_k + (h-k)(x_{k+1}-x_k)``, ``h = 1+(n-1)p``).

    Spark's exact ``percentile`` interpolates the same way.  Its buffer holds
    one entry per distinct value, which for activity counts is bounded by the
    largest count, not by the number of rows.
    """
    qs = values.agg(F.percentile(F.col(column).cast("double"), F.array(*map(F.lit, probs))).alias("q"))
    return qs.select(
        F.posexplode(F.arrays_zip(F.array(*map(F.lit, probs)).alias("p"), F.col("q").alias("v")))
    ).select(F.col("col.p").alias("p"), F.col("col.v").alias("value"))


def activity_quantiles(ratings: DataFrame, probs: list[float], approx: bool = False) -> DataFrame:
    frames = []
    for axis in ("user", "item"):
        counts = activity(ratings, axis)
        if approx:
            q = counts.agg(
                F.percentile_approx(F.col("n").cast("double"), list(probs), 10000).alias("q")
            ).select(F.posexplode("q").alias("i", "value"))
            probs_df = counts.sparkSession.createDataFrame(
                [(i, float(p)) for i, p in enumerate(probs)], "i int, p double"
            )
            q = q.join(F.broadcast(probs_df), "i").select("p", "value")
        else:
            q = interpolated_quantiles(counts, "n", probs)
        frames.append(q.select(F.lit(axis).alias("axis"), "p", F.col("value").cast("double")))
    return frames[0].unionByName(frames[1])


def histogram(
    values: DataFrame, column: str, width: int, fill_empty: bool = True
) -> DataFrame:
    """Counts per bin ``[width k, width k + width)``, empty bins between the
    lowest and highest occupied bin included with count 0.

    The bin range is built from one aggregated row with ``sequence``, so the
    number of generated rows is the number of bins, independent of data size.
    """
    binned = values.select((F.floor(F.col(column) / width) * width).cast("int").alias("bin_start"))
    counts = binned.groupBy("bin_start").agg(F.count(F.lit(1)).alias("n"))
    if not fill_empty:
        return counts.withColumn("bin_end", F.col("bin_start") + width)
    span = counts.agg(F.min("bin_start").alias("lo"), F.max("bin_start").alias("hi"))
    bins = span.select(F.explode(F.sequence("lo", "hi", F.lit(width))).alias("bin_start"))
    return bins.join(counts, "bin_start", "left").select(
        "bin_start",
        (F.col("bin_start") + width).alias("bin_end"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
    )


def even_histogram(values: DataFrame, column: str, bins: int) -> DataFrame:
    """Counts in ``bins`` bins of equal width from the least to the greatest value, empty ones included.

    Bins are numbered from 0.  A value between two bins is in the upper one,
    the greatest in the last.  Equal values have one bin, which starts and ends
    there; without values there is none.  Nulls are left out.
    """
    low, high = values.agg(F.min(column).cast("double"), F.max(column).cast("double")).first()
    schema = "bin int, bin_start double, bin_end double"
    if low is None:
        return values.sparkSession.createDataFrame([], f"{schema}, n long")
    bins = bins if low < high else 1
    edges = [low + (high - low) * k / bins for k in range(bins)] + [high]
    near = F.floor((F.col(column) - low) / ((high - low) or 1.0) * bins).cast("int")
    edge = lambda k: F.element_at(F.array(*map(F.lit, edges)), F.least(F.greatest(k, F.lit(0)), F.lit(bins)) + 1)
    exact = near + F.when(F.col(column) >= edge(near + 1), 1).when(F.col(column) < edge(near), -1).otherwise(0)
    counts = values.where(F.col(column).isNotNull()).groupBy(F.least(exact, F.lit(bins - 1)).alias("bin")).agg(F.count("*").alias("n"))
    every = values.sparkSession.createDataFrame([(k, edges[k], edges[k + 1]) for k in range(bins)], schema)
    return every.join(counts, "bin", "left").fillna(0, ["n"])


def item_mean_histogram(ratings: DataFrame, busy: int = 100) -> DataFrame:
    """Items by their mean rating in tenths: all of them, and those with more than ``busy`` ratings.

    Ratings are whole numbers, so whole-number division finds the bin exactly.
    """
    items = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("rating").cast("bigint")).alias("total"))
    groups = F.array_compact(F.array(F.lit("all"), F.when(F.col("n") > busy, F.lit(f"over_{busy}"))))
    binned = items.select(F.explode(groups).alias("item_group"), F.expr("10 * total div n").cast("int").alias("bin"))
    counts = binned.groupBy("item_group", "bin").agg(F.count(F.lit(1)).alias("items"))
    return counts.select("item_group", "bin", (F.col("bin") / 10).alias("bin_start"), "items")


def top_percentile(ratings: DataFrame, q: float = 0.98, basis: DataFrame | None = None) -> DataFrame:
    """Ratings of users and items whose counts exceed the q-quantile of counts.

    Counts are taken over ``basis``, by default the ratings themselves.
    """
    kept = []
    for axis in ("user", "item"):
        counts = activity(ratings if basis is None else basis, axis)
        cut = counts.agg(F.percentile(F.col("n").cast("double"), F.lit(q))).first()[0]
        kept.append(counts.where(F.col("n") > F.lit(cut)).select(f"{axis}_id"))
    return ratings.join(kept[1], "item_id", "left_semi").join(kept[0], "user_id", "left_semi")


def top_by_count(ratings: DataFrame, axis: str, n: int) -> DataFrame:
    """The ``n`` most frequent users or items, ties to the lower id, with rank.

    ``orderBy().limit()`` plans as a top-k (no global sort); the rank is then
    numbered over those ``n`` rows only.
    """
    key = f"{axis}_id"
    top = activity(ratings, axis).orderBy(F.desc("n"), F.asc(key)).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n"), F.asc(key))))


def rating_block(ratings: DataFrame, n_users: int = 20, n_items: int = 20) -> DataFrame:
    """Dense block of the most active users by the most rated items.

    The grid has at most ``n_users * n_items`` cells by construction.
    """
    users = top_by_count(ratings, "user", n_users).select("user_id")
    items = top_by_count(ratings, "item", n_items).select("item_id")
    # at most n_users x n_items cells: both sides are limited top lists
    grid = users.crossJoin(items)
    return grid.join(ratings, ["user_id", "item_id"], "left").select(
        "user_id", "item_id", "rating"
    )


def to_ratings(wide: DataFrame, id_col: str = "user_id") -> DataFrame:
    """A wide user-by-item table (one column per item) to long ratings.

    Missing cells (nulls) produce no row; column names become item ids.
    """
    items = [c for c in wide.columns if c != id_col]
    long = wide.select(id_col, *[F.col(f"`{c}`").cast("double").alias(c) for c in items]).unpivot(
        [id_col], items, "item_id", "rating")
    return long.where(F.col("rating").isNotNull()).select(
        F.col(id_col).alias("user_id"), F.col("item_id").cast("bigint"), "rating")


def block_wide(block: DataFrame) -> DataFrame:
    """A bounded long block (from ``rating_block``) pivoted to one column per item.

    The item list is read from the block itself, which has at most its
    chosen number of items, so the pivot width is bounded.
    """
    items = sorted(r.item_id for r in block.select("item_id").distinct().collect())
    return block.groupBy("user_id").pivot("item_id", items).agg(F.first("rating"))


def center_ratings(ratings: DataFrame) -> DataFrame:
    """Each rating minus its user's mean (``user_mean`` and ``centered``)."""
    means = ratings.groupBy("user_id").agg(F.avg("rating").alias("user_mean"))
    return ratings.join(means, "user_id").select(
        "user_id", "item_id", "rating", "user_mean",
        (F.col("rating") - F.col("user_mean")).alias("centered"),
    )


def most_rated_items(ratings: DataFrame, titles: DataFrame, n: int = 5) -> DataFrame:
    top = top_by_count(ratings, "item", n)
    return top.join(titles.select("item_id", "title"), "item_id", "left").select(
        F.col("rank").cast("int"), "item_id", "title", "n"
    )
