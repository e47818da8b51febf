"""Rating-table jobs: cleaning with quarantine, activity filters and statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import ratings as R
from quarry.operators.ranking import slice_rows
from quarry.session import cut_lineage, work_dir
from quarry.sources.sinks import write_parquet
from quarry.sources.tables import read_table

# Activity thresholds: a user needs more than 50 ratings, an item more than 100.
MIN_USER = 50
MIN_ITEM = 100
QUANTILES = [0.95, 0.98, 0.99]


def raw_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ratings", ["user_id", "item_id", "rating", "rated_at"])


def titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "titles", ["item_id", "title"])


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.clean_ratings(raw_ratings(spark, tables_dir))


def active(
    spark: SparkSession, tables_dir: str, min_user: int = MIN_USER, min_item: int = MIN_ITEM
) -> DataFrame:
    """Active ratings, materialised once in the checkpoint folder.

    Recommenders and evaluations read this table many times (salts,
    both sides of self-joins, means); reading the checkpoint avoids
    re-running the cleaning and activity aggregates for each read.
    """
    return cut_lineage(R.filter_active(clean(spark, tables_dir), min_user, min_item))


def active_panel_ratings(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Active ratings of panels, whose members rate most of the same items; with ``out``, cleaned tables are kept there."""
    raw = read_table(spark, tables_dir, "panel_ratings", ["user_id", "item_id", "rating", "rated_at"])
    clean = clean_with_quarantine(raw, f"{out}/clean", f"{out}/quarantine") if out else R.clean_ratings(raw)
    return cut_lineage(R.filter_active(clean, MIN_USER, MIN_ITEM))


def clean_with_quarantine(raw: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write the latest valid rating per pair and the invalid rows; return the clean table."""
    valid, invalid = R.split_valid(raw)
    write_parquet(R.latest_per_pair(valid), clean_path)
    write_parquet(invalid, quarantine_path)
    return raw.sparkSession.read.parquet(clean_path)


def ratings_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "ratings_clean")
    return clean_with_quarantine(
        raw_ratings(spark, tables_dir), f"{out}/clean", f"{out}/quarantine"
    )


def active_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return active(spark, tables_dir)


def user_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.user_stats(clean(spark, tables_dir))


def item_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.item_stats(clean(spark, tables_dir), titles(spark, tables_dir))


def rating_matrix_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.matrix_shape(clean(spark, tables_dir))


def rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.rating_distribution(clean(spark, tables_dir))


def activity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.activity_quantiles(clean(spark, tables_dir), QUANTILES)


def activity_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.activity_quantiles(clean(spark, tables_dir), QUANTILES, approx=True)


def user_activity_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = R.activity(active(spark, tables_dir), "user")
    hist = R.histogram(counts, "n", 10)
    mean = counts.agg(F.avg("n")).first()[0]
    return hist.select(
        "bin_start", "bin_end", F.col("n").alias("users"), F.lit(mean).cast("double").alias("mean_count")
    )


def item_mean_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.item_mean_histogram(clean(spark, tables_dir))


def top_percentile_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_percentile(active(spark, tables_dir), 0.98).select("user_id", "item_id", "rating")


def rating_block(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.rating_block(active(spark, tables_dir), 20, 20)


def centered_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.center_ratings(active(spark, tables_dir))


def most_rated_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.most_rated_items(clean(spark, tables_dir), titles(spark, tables_dir), 5)


def item_ranking_page(spark: SparkSession, tables_dir: str, page: int = 2, size: int = 20) -> DataFrame:
    """One page of all rated items, those with most ratings first, as a catalogue shows them."""
    stats = R.item_stats(clean(spark, tables_dir))
    found = slice_rows(stats, [F.desc("n"), "item_id"], (page - 1) * size, size)
    return found.join(titles(spark, tables_dir).select("item_id", "title"), "item_id", "left").select(
        (F.col("place") + 1).cast("int").alias("rank"), "item_id", "title", "n", "mean")


# Clean ratings and active ratings stated in DuckDB SQL.
CLEAN_SQL = """
WITH clean AS (
  SELECT user_id, item_id, arg_max(rating, (rated_at, rating)) AS rating, max(rated_at) AS rated_at
  FROM ratings WHERE rating IN (1, 2, 3, 4, 5) GROUP BY user_id, item_id
)
"""

ACTIVE_SQL = CLEAN_SQL + f"""
, user_n AS (SELECT user_id, count(*) AS n FROM clean GROUP BY user_id)
, item_n AS (SELECT item_id, count(*) AS n FROM clean GROUP BY item_id)
, active AS (
  SELECT user_id, item_id, rating FROM clean
  WHERE user_id IN (SELECT user_id FROM user_n WHERE n > {MIN_USER})
    AND item_id IN (SELECT item_id FROM item_n WHERE n > {MIN_ITEM})
)
"""

RATINGS_CLEAN_SQL = CLEAN_SQL + "SELECT user_id, item_id, rating, rated_at FROM clean"

ACTIVE_RATINGS_SQL = ACTIVE_SQL + "SELECT * FROM active"

USER_RATING_STATS_SQL = CLEAN_SQL + """
SELECT user_id, count(*) AS n, sum(rating) AS total, avg(rating) AS mean FROM clean GROUP BY user_id
"""

ITEM_RATING_STATS_SQL = CLEAN_SQL + """
SELECT c.item_id, t.title, count(*) AS n, avg(c.rating) AS mean
FROM clean c LEFT JOIN titles t USING (item_id) GROUP BY c.item_id, t.title
"""

RATING_MATRIX_SHAPE_SQL = CLEAN_SQL + """
SELECT count(DISTINCT user_id) AS users, count(DISTINCT item_id) AS items, count(*) AS ratings,
       count(*) / (count(DISTINCT user_id) * count(DISTINCT item_id)) AS density
FROM clean
"""

RATING_DISTRIBUTION_SQL = CLEAN_SQL + """
SELECT rating, count(*) AS n FROM clean GROUP BY rating
UNION ALL
SELECT 0.0, count(DISTINCT user_id) * count(DISTINCT item_id) - count(*) FROM clean
"""

ACTIVITY_QUANTILES_SQL = CLEAN_SQL + """
, counts AS (
  SELECT 'user' AS axis, count(*) AS n FROM clean GROUP BY user_id
  UNION ALL
  SELECT 'item', count(*) FROM clean GROUP BY item_id
), qs AS (SELECT axis, quantile_cont(n, [0.95, 0.98, 0.99]) AS q FROM counts GROUP BY axis)
SELECT axis, unnest([0.95, 0.98, 0.99]::DOUBLE[]) AS p, unnest(q) AS value FROM qs
"""

USER_ACTIVITY_HISTOGRAM_SQL = ACTIVE_SQL + """
, counts AS (SELECT user_id, count(*) AS n FROM active GROUP BY user_id)
, bins AS (SELECT (floor(n / 10) * 10)::INTEGER AS b FROM counts)
, span AS (SELECT unnest(range(min(b), max(b) + 1, 10)) AS bin_start FROM bins)
SELECT s.bin_start::INTEGER AS bin_start, (s.bin_start + 10)::INTEGER AS bin_end,
       (SELECT count(*) FROM bins WHERE b = s.bin_start) AS users,
       (SELECT avg(n) FROM counts) AS mean_count
FROM span s
"""

ITEM_MEAN_HISTOGRAM_SQL = CLEAN_SQL + """
, items AS (SELECT count(*) AS n, (10 * sum(rating)::BIGINT // count(*))::INTEGER AS bin FROM clean GROUP BY item_id)
, grouped AS (SELECT 'all' AS item_group, bin FROM items UNION ALL SELECT 'over_100', bin FROM items WHERE n > 100)
SELECT item_group, bin, bin / 10 AS bin_start, count(*) AS items FROM grouped GROUP BY item_group, bin
"""

TOP_PERCENTILE_RATINGS_SQL = ACTIVE_SQL + """
, un AS (SELECT user_id, count(*) AS n FROM active GROUP BY user_id)
, inn AS (SELECT item_id, count(*) AS n FROM active GROUP BY item_id)
SELECT user_id, item_id, rating FROM active
WHERE user_id IN (SELECT user_id FROM un WHERE n > (SELECT quantile_cont(n, 0.98) FROM un))
  AND item_id IN (SELECT item_id FROM inn WHERE n > (SELECT quantile_cont(n, 0.98) FROM inn))
"""

RATING_BLOCK_SQL = ACTIVE_SQL + """
, tu AS (SELECT user_id FROM active GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 20)
, ti AS (SELECT item_id FROM active GROUP BY item_id ORDER BY count(*) DESC, item_id LIMIT 20)
SELECT tu.user_id, ti.item_id, a.rating
FROM tu CROSS JOIN ti LEFT JOIN active a ON a.user_id = tu.user_id AND a.item_id = ti.item_id
"""

CENTERED_RATINGS_SQL = ACTIVE_SQL + """
SELECT user_id, item_id, rating, avg(rating) OVER (PARTITION BY user_id) AS user_mean,
       rating - avg(rating) OVER (PARTITION BY user_id) AS centered
FROM active
"""

MOST_RATED_ITEMS_SQL = CLEAN_SQL + """
, top AS (SELECT item_id, count(*) AS n FROM clean GROUP BY item_id ORDER BY n DESC, item_id LIMIT 5)
SELECT CAST(row_number() OVER (ORDER BY n DESC, item_id) AS INTEGER) AS rank, top.item_id, t.title, top.n
FROM top LEFT JOIN titles t USING (item_id)
"""

ITEM_RANKING_PAGE_SQL = CLEAN_SQL + """
, ranked AS (SELECT item_id, count(*) AS n, avg(rating) AS mean, row_number() OVER (ORDER BY count(*) DESC, item_id)::INTEGER AS rank
             FROM clean GROUP BY item_id)
SELECT rank, item_id, title, n, mean FROM ranked LEFT JOIN titles USING (item_id) WHERE rank BETWEEN 21 AND 40
"""
