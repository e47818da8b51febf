"""Fits, diagnostics and Bayesian summaries on small worked examples."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import Row
from quarry.plans import auctions, growth, trial


def approx(a, b, tol=1e-5):
    return a == pytest.approx(b, rel=tol, abs=tol)


def test_gaussian_bayes_example(spark):
    a = [95, 85, 90]
    b = [125, 100, 70, 120, 60, 220, 75]
    rows = [Row(specimen=f"a{i}", taxon="A", mass=float(v)) for i, v in enumerate(a)]
    rows += [Row(specimen=f"b{i}", taxon="B", mass=float(v)) for i, v in enumerate(b)]
    rows.append(Row(specimen="probe", taxon="?", mass=95.0))
    df = spark.createDataFrame(rows)
    fit = growth.gaussian_bayes_fit(df.where("taxon != '?'"), "taxon", "mass")
    got = {r.taxon: r for r in fit.collect()}
    assert approx(got["A"].mean, 90) and approx(got["A"].sd, 5) and approx(got["A"].prior, 0.3)
    assert approx(got["B"].mean, 110) and approx(got["B"].sd, 54.543561) and approx(got["B"].prior, 0.7)
    scored = growth.gaussian_bayes_score(df.where("specimen = 'probe'"), fit, "taxon", "mass", "specimen")
    best = scored.collect()[0]
    assert best.predicted == "A" and approx(best.score, 0.01451824)


def _irls_logistic(x, y, iters=50):
    beta = np.zeros(x.shape[1])
    for _ in range(iters):
        mu = 1 / (1 + np.exp(-x @ beta))
        w = mu * (1 - mu)
        beta = beta + np.linalg.solve(x.T @ (x * w[:, None]), x.T @ (y - mu))
    cov = np.linalg.inv(x.T @ (x * (mu * (1 - mu))[:, None]))
    return beta, np.sqrt(np.diag(cov))


def test_overdispersion_statistic(spark, small):
    r = trial.trial_overdispersion_test(spark, small).collect()[0]
    assert approx(r.statistic, (r.n - 1) * r.variance / r.mean)
    assert 0 <= r.p_value <= 1


def test_bayes_posterior_widens_least_squares(spark, small):
    post = {r.term: r for r in growth.growth_bayes_linear_posterior(spark, small).collect()}
    fit = {r.term: r for r in growth.growth_linear_fit(spark, small).collect()}
    for term, f in fit.items():
        p = post[term]
        assert approx(p.post_mean, f.estimate)
        assert p.post_sd > f.std_error and p.lower_95 < f.estimate < p.upper_95


def test_fit_report_and_smooth(spark, small):
    report = {r.split: r for r in growth.growth_fit_report(spark, small).collect()}
    assert report["train"].rse is not None and report["test"].rse is None
    assert report["train"].n - report["test"].n in (0, 1)
    trend = growth.growth_smoothed_trend(spark, small).collect()
    ages = growth.records(spark, small).select("age").distinct().count()
    assert len(trend) == ages and all(math.isfinite(r.fitted) for r in trend)


def _growth_rows(spark, mass, taxa="AABBCC"):
    rows = [(split, taxon, age, float(mass(taxon, age))) for split in ("train", "test") for taxon in taxa for age in (1, 2, 4)]
    return spark.createDataFrame([*rows, ("test", "new", 3, 1.0), ("train", "one", 5, 2.0), ("train", None, 1, 1.0)],
                                 "split string, taxon string, age int, mass double")


def test_models_with_and_without_interaction(spark, tmp_path):
    """Taxa that grow at their own pace: only the model with the interaction fits them."""
    slope = {"A": 1, "B": 2, "C": -3}
    rows = _growth_rows(spark, lambda taxon, age: 10 + slope[taxon] * age)
    got = {(r.model, r.split): r for r in growth.compare_models(rows, f"{tmp_path}/c").collect()}
    assert {k: (r.terms, r.n) for k, r in got.items()} == {
        ("reduced", "train"): (5, 19), ("reduced", "test"): (5, 18), ("full", "train"): (7, 19), ("full", "test"): (7, 18)}
    assert approx(got["full", "train"].rmse, 0) and approx(got["full", "test"].r2, 1) and got["full", "test"].rse is None
    terms = {r.term: r.estimate for r in spark.read.parquet(f"{tmp_path}/c").where("model = 'full'").collect()}
    assert approx(terms["age"], 1) and approx(terms["age:taxon_B"], 1) and approx(terms["age:taxon_C"], -4) and "age:taxon_one" not in terms

    data = [r for r in rows.where("split = 'train' and taxon is not null").collect()]
    design = np.array([[1, r.age, r.taxon == "B", r.taxon == "C", r.taxon == "one"] for r in data], float)
    mass = np.array([r.mass for r in data])
    left = mass - design @ np.linalg.lstsq(design, mass, rcond=None)[0]
    assert approx(got["reduced", "train"].rmse, math.sqrt((left ** 2).mean()))
    assert approx(got["reduced", "train"].rse, math.sqrt((left ** 2).sum() / 14))


def test_growth_models_agree_with_the_report(spark, small):
    both = {(r.model, r.split): r for r in growth.growth_model_job(spark, small).collect()}
    for r in growth.growth_fit_report(spark, small).collect():
        assert approx(both["reduced", r.split].rmse, r.rmse) and approx(both["reduced", r.split].r2, r.r2)
    assert both["full", "train"].rmse <= both["reduced", "train"].rmse


def _penalised(x, y, penalty=0.0005):
    """Newton steps on columns that are not standardised, the intercept first."""
    beta, ridge = np.zeros(x.shape[1]), np.append(0.0, 2 * penalty * x[:, 1:].var(axis=0, ddof=1))
    value = lambda b: (y * (x @ b) - np.logaddexp(0, x @ b)).mean() - ridge @ b**2 / 2
    for _ in range(200):
        p = 1 / (1 + np.exp(-x @ beta))
        hessian = (x * (p * (1 - p))[:, None]).T @ x / len(y) + np.diag(ridge)
        step = np.linalg.solve(hessian, x.T @ (y - p) / len(y) - ridge * beta)
        while value(beta + step) < value(beta) - 1e-14:
            step = step / 2
        beta = beta + step
    return beta, np.sqrt(np.diag(np.linalg.inv(hessian * len(y))))


def test_auction_outcomes_are_foreseen(spark, small):
    scored = auctions.auction_competitive_model(spark, small).collect()
    share = np.mean([r.competitive for r in scored])
    assert np.mean([r.predicted == r.competitive for r in scored]) > max(share, 1 - share) + 0.1  # much better than always the commoner outcome
    assert all(r.predicted == (r.prob >= 0.5) for r in scored)
