"""Auction jobs: outcome rates, level merging, encoding, splitting and the
logistic model of a competitive auction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.hashing import sql_h
from quarry.operators import features as FT
from quarry.operators import models as M
from quarry.operators.smoothing import smoothed_trend
from quarry.session import cut_lineage
from quarry.sources.tables import read_table

VARIABLES = ["category", "currency", "duration", "end_day"]
NUMERIC_LEVELS = ["duration"]
TOLERANCE = 0.05
SEED = 1
TRAIN_SHARE = 0.6
MODEL_NUMERIC = ["seller_rating", "close_price", "open_price"]
# Indicator levels of the one-hot encoding, in the order of the output columns.
ONE_HOT_LEVELS = {
    "currency": ["US", "EUR", "GBP"],
    "duration": ["1", "3", "5", "7", "10"],
    "end_day": ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"],
}


def auctions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per auction (repeated rows are copies)."""
    return read_table(spark, tables_dir, "auctions").dropDuplicates(["auction_id"])


def rates(df: DataFrame) -> DataFrame:
    return FT.outcome_rates(df, VARIABLES, "competitive", NUMERIC_LEVELS)


def ordered_rates(df: DataFrame) -> DataFrame:
    return FT.level_order(rates(df), NUMERIC_LEVELS)


def parents(df: DataFrame) -> DataFrame:
    ordered = cut_lineage(ordered_rates(df))
    return FT.merge_levels(ordered, FT.close_level_pairs(ordered, TOLERANCE))


def remapped(df: DataFrame, mapping: DataFrame) -> DataFrame:
    return FT.remap_levels(df, mapping, VARIABLES, NUMERIC_LEVELS).select(
        "auction_id", *VARIABLES, "open_price", "close_price", "seller_rating", "competitive"
    )


def auction_outcome_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates(auctions(spark, tables_dir))


def auction_close_level_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = FT.close_level_pairs(ordered_rates(auctions(spark, tables_dir)), TOLERANCE)
    return pairs.select("variable", "level_a", "level_b", "rate_gap")


def auction_level_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parents(auctions(spark, tables_dir))


def auction_remap_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = auctions(spark, tables_dir)
    return remapped(df, parents(df))


def auction_price_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smoothed share of competitive auctions at each opening price.

    Smoothed along the price's logarithm.  A trend that is far from an S-shaped
    curve shows that a logistic model needs more than the price itself.
    """
    df = auctions(spark, tables_dir).where("open_price > 0").withColumn("log_price", F.log("open_price"))
    trend = smoothed_trend(df, "log_price", "competitive", steps=40)
    return trend.select(F.round(F.exp("log_price"), 2).alias("open_price"), F.col("fitted").alias("competitive_share"))


def auction_one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = auctions(spark, tables_dir).select("auction_id", "competitive", "open_price", *ONE_HOT_LEVELS)
    return FT.one_hot(df, ONE_HOT_LEVELS, NUMERIC_LEVELS)


def auction_split(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    ids = auctions(spark, tables_dir).select("auction_id")
    return FT.exact_split(ids, "auction_id", TRAIN_SHARE, seed, "train", "test")


def model_design(rows: DataFrame) -> M.Design:
    return M.Design(
        MODEL_NUMERIC,
        {v: M.factor_levels(rows, v, numeric_order=v in NUMERIC_LEVELS) for v in VARIABLES},
    )


def model_rows(df: DataFrame) -> DataFrame:
    return M.complete_rows(df, ["competitive", *VARIABLES, *MODEL_NUMERIC])


def auction_logistic_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of the outcome model.

    Only competitive auctions close above their opening price, so the fit needs
    its penalty to have finite estimates.
    """
    rows = cut_lineage(model_rows(auction_remap_levels(spark, tables_dir)))
    return M.fit_penalised_logistic(rows, model_design(rows), "competitive").table(spark, "z_value")


def competitive_model(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Split 60/40, learn merges on training rows only, fit, score the test rows.

    The merge mapping comes from the training rows alone, so test outcomes
    never inform the encoding; test levels unseen in training stay as they
    are and contribute no indicator.
    """
    split = FT.exact_split(df.select("auction_id"), "auction_id", TRAIN_SHARE, seed, "train", "test")
    data = cut_lineage(df.join(split, "auction_id"))
    train = data.where(F.col("part") == "train")
    mapping = parents(train)
    train_rows = cut_lineage(model_rows(remapped(train, mapping)))
    design = model_design(train_rows)
    fit = M.fit_penalised_logistic(train_rows, design, "competitive")
    test = remapped(data.where(F.col("part") == "test"), mapping)
    prob = M.logistic(M.linear_predictor(fit, design))
    return model_rows(test).select(
        "auction_id", "competitive", prob.alias("prob"),
        (prob >= 0.5).cast("int").alias("predicted"),
    )


def auction_competitive_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return competitive_model(auctions(spark, tables_dir))


# The rates, pairs and merge in DuckDB SQL.
_RATES_SQL = """
WITH a AS (SELECT DISTINCT ON (auction_id) * FROM auctions)
, long AS (
  SELECT 'category' AS variable, category AS level, competitive FROM a
  UNION ALL SELECT 'currency', currency, competitive FROM a
  UNION ALL SELECT 'duration', CAST(duration AS VARCHAR), competitive FROM a
  UNION ALL SELECT 'end_day', end_day, competitive FROM a
)
, rates AS (
  SELECT variable, level, count(*) AS n, avg(competitive) AS rate FROM long
  WHERE competitive IS NOT NULL AND level IS NOT NULL GROUP BY variable, level
)
, ordered AS (
  SELECT *, row_number() OVER (PARTITION BY variable ORDER BY
      CASE WHEN variable = 'duration' THEN CAST(level AS DOUBLE) END, level) - 1 AS ord
  FROM rates
)
, pairs AS (
  SELECT x.variable, x.level AS level_a, y.level AS level_b, abs(x.rate - y.rate) AS rate_gap, x.ord AS ord_a, y.ord AS ord_b
  FROM ordered x JOIN ordered y ON x.variable = y.variable AND x.ord < y.ord AND abs(x.rate - y.rate) < 0.05
)
"""

AUCTION_OUTCOME_RATES_SQL = _RATES_SQL + "SELECT variable, level, n, rate FROM rates"

AUCTION_CLOSE_LEVEL_PAIRS_SQL = _RATES_SQL + "SELECT variable, level_a, level_b, rate_gap FROM pairs"

_MERGE_SQL = "WITH RECURSIVE" + _RATES_SQL.replace("WITH", "", 1) + """
, pred AS (SELECT variable, level_b AS level, max(ord_a) AS p FROM pairs GROUP BY variable, level_b)
, nodes AS (SELECT o.variable, o.level, o.ord, coalesce(pred.p, o.ord) AS parent_ord
            FROM ordered o LEFT JOIN pred USING (variable, level))
, chase(variable, level, cur) AS (
  SELECT variable, level, parent_ord FROM nodes
  UNION
  SELECT c.variable, c.level, n.parent_ord FROM chase c JOIN nodes n ON n.variable = c.variable AND n.ord = c.cur
  WHERE n.parent_ord <> n.ord
)
, roots AS (SELECT variable, level, min(cur) AS root FROM chase GROUP BY variable, level)
, parents AS (SELECT r.variable, r.level, o.level AS parent FROM roots r
              JOIN ordered o ON o.variable = r.variable AND o.ord = r.root)
"""

AUCTION_LEVEL_MERGE_SQL = _MERGE_SQL + "SELECT variable, level, parent FROM parents"

AUCTION_ONE_HOT_SQL = """
WITH a AS (SELECT DISTINCT ON (auction_id) * FROM auctions)
SELECT auction_id, competitive, open_price, """ + ", ".join(
    f"CASE WHEN {var} IS NOT NULL THEN CAST(CAST({var} AS VARCHAR) = '{lv}' AS INTEGER) END AS {var}_{lv}"
    for var, levels in ONE_HOT_LEVELS.items() for lv in levels
) + " FROM a"

AUCTION_SPLIT_SQL = f"""
WITH a AS (SELECT DISTINCT auction_id FROM auctions)
, r AS (SELECT auction_id, row_number() OVER (ORDER BY {sql_h("'1:' || auction_id")}, auction_id) - 1 AS pos,
               count(*) OVER () AS n FROM a)
SELECT auction_id, CASE WHEN pos < floor(0.6 * n + 0.5) THEN 'train' ELSE 'test' END AS part FROM r
"""

AUCTION_REMAP_LEVELS_SQL = _MERGE_SQL + """
SELECT a.auction_id,
       coalesce(pc.parent, a.category) AS category, coalesce(pu.parent, a.currency) AS currency,
       coalesce(pd.parent, CAST(a.duration AS VARCHAR)) AS duration, coalesce(pe.parent, a.end_day) AS end_day,
       a.open_price, a.close_price, a.seller_rating, a.competitive
FROM a
LEFT JOIN parents pc ON pc.variable = 'category' AND pc.level = a.category
LEFT JOIN parents pu ON pu.variable = 'currency' AND pu.level = a.currency
LEFT JOIN parents pd ON pd.variable = 'duration' AND pd.level = CAST(a.duration AS VARCHAR)
LEFT JOIN parents pe ON pe.variable = 'end_day' AND pe.level = a.end_day
"""
