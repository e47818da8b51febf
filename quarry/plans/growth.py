"""Body-mass growth jobs: linear and Bayesian fits, evaluation, correlations,
a Gaussian Bayes classifier and a local quadratic trend."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.operators import models as M
from quarry.operators.ranking import positions
from quarry.operators.smoothing import smoothed_trend
from quarry.operators.summaries import pearson_by_group, spearman_by_group
from quarry.session import cut_lineage, work_dir
from quarry.sources.sinks import write_parquet
from quarry.sources.tables import read_table


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Specimens with a known mass."""
    df = read_table(spark, tables_dir, "growth_records", ["specimen", "taxon", "age", "mass"])
    return df.where(F.col("mass").isNotNull())


def design(rows: DataFrame) -> M.Design:
    return M.Design(["age"], {"taxon": M.factor_levels(rows, "taxon")})


FIT_COLUMNS = ["r2", "adj_r2", "f_stat", "rse", "resid_df"]


def growth_linear_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = cut_lineage(records(spark, tables_dir))
    fit, _ = M.fit_linear(rows, design(rows), "mass")
    return fit.table(spark, "t_value", extra_columns=FIT_COLUMNS)


def growth_bayes_linear_posterior(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = cut_lineage(records(spark, tables_dir))
    fit, _ = M.fit_linear(rows, design(rows), "mass")
    return spark.createDataFrame(
        M.bayes_linear_posterior(fit),
        "term string, post_mean double, post_sd double, lower_95 double, upper_95 double, sigma2_mean double",
    )


def halves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first half of the specimens (text order) to train on, the rest to test."""
    rows = positions(records(spark, tables_dir), ["specimen"], total="_n")
    return cut_lineage(rows.withColumn(
        "split", F.when(F.col("pos") < F.ceil(F.col("_n") / 2), "train").otherwise("test")
    ))


def growth_fit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on the first half of specimens and score both halves."""
    rows = halves(spark, tables_dir)
    train = rows.where(F.col("split") == "train")
    d = design(train)
    fit, _ = M.fit_linear(train, d, "mass")
    pred = rows.withColumn("p", M.linear_predictor(fit, d))
    err = F.col("mass") - F.col("p")
    report = pred.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.sum(err * err), F.var_pop("mass") * F.count(F.lit(1)))).alias("r2"),
        F.sum(err * err).alias("_sse"),
    )
    resid_df = fit.resid_df
    return report.select(
        "split", "n", "rmse", "r2", F.lit(resid_df).cast("bigint").alias("resid_df"),
        F.when(F.col("split") == "train", F.sqrt(F.col("_sse") / resid_df)).alias("rse"),
    )


def compare_models(rows: DataFrame, coefficients_path: str) -> DataFrame:
    """Fit mass on age and taxon with and without their interaction, and score both models on both halves.

    ``rows`` has age, taxon, mass and split.  Rows without an age or taxon, and
    test rows of a taxon that the training half lacks, are not scored.  The
    coefficients of both models are written to ``coefficients_path``.
    """
    spark, names = rows.sparkSession, ("reduced", "full")
    rows = M.complete_rows(rows, ["age", "taxon", "mass"])
    fits = M.fit_level_lines(rows.where("split = 'train'"), "age", "taxon", "mass", [False, True])
    table = [(name, term, value) for name, fit in zip(names, fits) for term, value in fit.coefficients.items()]
    write_parquet(spark.createDataFrame(table, "model string, term string, estimate double"), coefficients_path)
    lines = [(name, len(fit.coefficients), taxon, *line) for name, fit in zip(names, fits) for taxon, line in fit.lines.items()]
    lines = spark.createDataFrame(lines, "model string, terms bigint, taxon string, start double, slope double")
    scored = rows.join(F.broadcast(lines), "taxon")  # two lines for each taxon
    error = F.col("mass") - F.col("start") - F.col("slope") * F.col("age")
    report = scored.groupBy("model", "split", "terms").agg(
        F.count(F.lit(1)).alias("n"), F.sum(error * error).alias("sse"), F.var_pop("mass").alias("var")
    )
    return report.select(
        "model", "split", "terms", "n", F.sqrt(F.col("sse") / F.col("n")).alias("rmse"),
        (1 - F.try_divide("sse", F.col("var") * F.col("n"))).alias("r2"),
        F.when((F.col("split") == "train") & (F.col("n") > F.col("terms")), F.sqrt(F.col("sse") / (F.col("n") - F.col("terms")))).alias("rse"),
    )


def growth_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether taxa differ in how fast they grow: both models side by side."""
    return compare_models(halves(spark, tables_dir), f"{work_dir(spark, 'growth_model_job')}/coefficients")


def growth_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = records(spark, tables_dir).withColumn("age", F.col("age").cast("double"))
    pear = pearson_by_group(rows, "age", "mass", ["taxon"])
    spear = spearman_by_group(rows, "age", "mass", ["taxon"], "specimen")
    return pear.join(spear, "taxon", "left").select("taxon", "n", "pearson", "spearman")


def gaussian_bayes_fit(rows: DataFrame, label: str, feature: str) -> DataFrame:
    """Class prior, mean and sample standard deviation per class."""
    per = rows.groupBy(label).agg(
        F.count(F.lit(1)).alias("n"), F.avg(feature).alias("mean"), F.stddev_samp(feature).alias("sd")
    )
    total = F.sum("n").over(Window.partitionBy())
    return per.select(label, "n", (F.col("n") / total).alias("prior"), "mean", "sd")


def gaussian_bayes_score(rows: DataFrame, fit: DataFrame, label: str, feature: str, key: str) -> DataFrame:
    """Score every row under each class and keep the best class.

    The fitted model has one row per class; it is read to the driver like any
    fitted model and applied as column expressions, so scoring is a map over
    the rows with no join.
    """
    classes = sorted(
        (r for r in fit.collect() if r["sd"] is not None and r["sd"] > 0),
        key=lambda r: r[label].encode("utf-8"),
    )
    x = F.col(feature)
    scored = []
    for idx, c in enumerate(classes):
        density = F.exp(-((x - F.lit(c["mean"])) ** 2) / F.lit(2 * c["sd"] ** 2)) / F.lit(
            c["sd"] * math.sqrt(2 * math.pi)
        )
        scored.append(F.struct((F.lit(c["prior"]) * density).alias("score"),
                               F.lit(-idx).alias("neg_order"), F.lit(c[label]).alias("cls")))
    best = F.array_max(F.array(*scored))
    return rows.select(key, label, best.alias("_b")).select(
        key, label, F.col("_b.cls").alias("predicted"), F.col("_b.score").alias("score")
    )


def growth_gaussian_bayes_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gaussian_bayes_fit(records(spark, tables_dir), "taxon", "mass")


def growth_gaussian_bayes_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = records(spark, tables_dir)
    fit = gaussian_bayes_fit(rows, "taxon", "mass")
    return gaussian_bayes_score(rows, fit, "taxon", "mass", "specimen")


def growth_smoothed_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mass along age, over all taxa, with a fit of its own for each year."""
    return smoothed_trend(records(spark, tables_dir), "age", "mass")


GROWTH_GAUSSIAN_BAYES_FIT_SQL = """
SELECT taxon, count(*) AS n, count(*) / (SELECT count(*) FROM growth_records WHERE mass IS NOT NULL) AS prior,
       avg(mass) AS mean, stddev_samp(mass) AS sd
FROM growth_records WHERE mass IS NOT NULL GROUP BY taxon
"""

GROWTH_GAUSSIAN_BAYES_SCORE_SQL = """
WITH r AS (SELECT * FROM growth_records WHERE mass IS NOT NULL)
, fit AS (SELECT taxon, count(*) / (SELECT count(*) FROM r) AS prior, avg(mass) AS mean, stddev_samp(mass) AS sd
          FROM r GROUP BY taxon HAVING stddev_samp(mass) > 0)
, s AS (SELECT r.specimen, r.taxon, fit.taxon AS cls,
               fit.prior * exp(-pow(r.mass - fit.mean, 2) / (2 * pow(fit.sd, 2))) / (fit.sd * sqrt(2 * pi())) AS score
        FROM r, fit)
SELECT specimen, taxon, arg_max(cls, (score, -rank_cls)) AS predicted, max(score) AS score
FROM (SELECT *, dense_rank() OVER (ORDER BY cls) AS rank_cls FROM s) GROUP BY specimen, taxon
"""

GROWTH_CORRELATIONS_SQL = """
WITH r AS (SELECT taxon, age::DOUBLE AS age, mass FROM growth_records WHERE mass IS NOT NULL)
, rk AS (SELECT taxon, age, mass,
                (rank() OVER (PARTITION BY taxon ORDER BY age) + count(*) OVER (PARTITION BY taxon, age) - 1
                 + rank() OVER (PARTITION BY taxon ORDER BY age)) / 2.0 AS rx,
                (rank() OVER (PARTITION BY taxon ORDER BY mass) + count(*) OVER (PARTITION BY taxon, mass) - 1
                 + rank() OVER (PARTITION BY taxon ORDER BY mass)) / 2.0 AS ry
         FROM r)
SELECT taxon, count(*) AS n,
       CASE WHEN stddev_samp(age) > 0 AND stddev_samp(mass) > 0 THEN covar_samp(age, mass) / (stddev_samp(age) * stddev_samp(mass)) END AS pearson,
       CASE WHEN stddev_samp(rx) > 0 AND stddev_samp(ry) > 0 THEN covar_samp(rx, ry) / (stddev_samp(rx) * stddev_samp(ry)) END AS spearman
FROM rk GROUP BY taxon
"""
