"""Seizure-count trial jobs: Poisson and quasi-Poisson fits, overdispersion
test and the tables behind the count plots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import distributions as dist
from quarry.operators import models as M
from quarry.operators.ratings import histogram
from quarry.operators.summaries import box_stats, level_counts, profile
from quarry.session import cut_lineage, work_dir
from quarry.sources.sinks import write_parquet
from quarry.sources.tables import read_table

NUMERIC = ["base", "age"]
#: Whether the drug helps alike whatever the baseline, or not.
MODELS = {"additive": "sum_y ~ base + age + trt", "interaction": "sum_y ~ base + age + trt + base:trt"}


def subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per subject (repeated rows are copies)."""
    return read_table(spark, tables_dir, "trial_counts").dropDuplicates(["subject_id"])


def _fit_rows(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, M.Design]:
    rows = cut_lineage(M.complete_rows(subjects(spark, tables_dir), ["sum_y", "base", "age", "trt"]))
    return rows, M.Design(NUMERIC, {"trt": M.factor_levels(rows, "trt")})


def trial_poisson_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows, design = _fit_rows(spark, tables_dir)
    fit, _ = M.fit_glm(rows, design, "sum_y", "poisson", "log")
    return fit.table(spark, "z_value", ratio="rate_ratio",
                     extra_columns=["deviance", "null_deviance", "aic", "resid_df"])


def trial_quasipoisson_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Poisson coefficients with Pearson-estimated dispersion (Tweedie, power 1, log link)."""
    rows, design = _fit_rows(spark, tables_dir)
    fit, _ = M.fit_glm(rows, design, "sum_y", "tweedie", variance_power=1.0, link_power=0.0)
    return fit.table(spark, "t_value", extra_columns=["dispersion"])


def trial_overdispersion_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    y = F.col("sum_y").cast("double")
    stats = subjects(spark, tables_dir).agg(
        F.count(y).alias("n"), F.avg(y).alias("mean"), F.var_samp(y).alias("variance")
    ).collect()[0]
    n, mean, var = stats["n"], stats["mean"], stats["variance"]
    ratio = var / mean
    statistic = (n - 1) * ratio
    return spark.createDataFrame(
        [(n, mean, var, ratio, statistic, dist.chi2_upper(statistic, n - 1))],
        "n bigint, mean double, variance double, ratio double, statistic double, p_value double",
    )


def trial_count_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return histogram(subjects(spark, tables_dir), "sum_y", 10)


def trial_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return box_stats(subjects(spark, tables_dir), "sum_y", "trt").select(
        "trt", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"
    )


def trial_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Describe the seizure counts, and fit them with and without an effect of the drug that depends on the baseline.

    Profile, histogram, box-plot and overdispersion tables are written beside
    the models.
    """
    out = work_dir(spark, "trial_model_job")
    people = cut_lineage(subjects(spark, tables_dir))
    write_parquet(profile(people, ["base", "age", "sum_y"]), f"{out}/profile")
    write_parquet(level_counts(people, ["trt"]), f"{out}/treatments")
    write_parquet(histogram(people, "sum_y", 10), f"{out}/histogram")
    write_parquet(box_stats(people, "sum_y", "trt"), f"{out}/box_stats")
    write_parquet(trial_overdispersion_test(spark, tables_dir), f"{out}/overdispersion")
    rows = cut_lineage(M.complete_rows(people, ["sum_y", "base", "age", "trt"]))
    for name, formula in MODELS.items():
        label, design = M.read_formula(rows, formula)
        fit, _ = M.fit_glm(rows, design, label, "tweedie", variance_power=1.0, link_power=0.0)
        mean = F.exp(M.linear_predictor(fit, design))
        y = F.col(label).cast("double")
        deviance = 2 * F.sum(F.when(y > 0, y * F.log(y / mean)).otherwise(0.0) - (y - mean))
        table = fit.table(spark, "t_value", ratio="rate_ratio", extra_columns=["dispersion", "resid_df"])
        table = table.withColumns({"model": F.lit(name), "deviance": F.lit(rows.agg(deviance).first()[0]), "p_value": F.round("p_value", 9)})
        write_parquet(table, f"{out}/models/model={name}")
    return spark.read.parquet(f"{out}/models").select(
        "model", "term", "estimate", "rate_ratio", "std_error", "t_value", "p_value", "dispersion", "deviance", "resid_df"
    )


_SUBJECTS_SQL = "WITH s AS (SELECT DISTINCT ON (subject_id) * FROM trial_counts)\n"

TRIAL_COUNT_HISTOGRAM_SQL = _SUBJECTS_SQL + """
, b AS (SELECT (floor(sum_y / 10) * 10)::INTEGER AS b FROM s)
, span AS (SELECT unnest(range(min(b), max(b) + 1, 10)) AS bin_start FROM b)
SELECT span.bin_start::INTEGER AS bin_start, (span.bin_start + 10)::INTEGER AS bin_end,
       (SELECT count(*) FROM b WHERE b.b = span.bin_start) AS n
FROM span
"""

TRIAL_BOX_STATS_SQL = _SUBJECTS_SQL + """
, q AS (SELECT trt, count(sum_y) AS n, quantile_cont(sum_y, 0.25) AS q1, quantile_cont(sum_y, 0.5) AS median,
               quantile_cont(sum_y, 0.75) AS q3 FROM s GROUP BY trt)
, f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.trt, f.n, f.q1, f.median, f.q3,
       min(CASE WHEN s.sum_y BETWEEN lo AND hi THEN s.sum_y END)::DOUBLE AS lower_whisker,
       max(CASE WHEN s.sum_y BETWEEN lo AND hi THEN s.sum_y END)::DOUBLE AS upper_whisker,
       count(*) FILTER (WHERE NOT (s.sum_y BETWEEN lo AND hi)) AS outliers
FROM f JOIN s ON s.trt = f.trt WHERE s.sum_y IS NOT NULL
GROUP BY f.trt, f.n, f.q1, f.median, f.q3
"""
