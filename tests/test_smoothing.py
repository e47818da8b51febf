"""Local quadratic smoothing against a plain version, and on continuous x."""

from __future__ import annotations

import math

import numpy as np
import pytest

from quarry.operators import smoothing
from quarry.plans import auctions, growth


def plain_fit(x: np.ndarray, y: np.ndarray, at: float, span: float) -> float:
    """One weighted fit over all rows."""
    distance = np.abs(x - at)
    reach = np.sort(distance)[math.ceil(span * len(x)) - 1]
    if reach == 0:
        return y[distance == 0].mean()
    root = np.sqrt(np.clip(1 - (distance / reach) ** 3, 0, None) ** 3)
    basis = np.column_stack([np.ones_like(x), x - at, (x - at) ** 2])
    return np.linalg.lstsq(basis * root[:, None], y * root, rcond=None)[0][0]


@pytest.mark.parametrize("span", [0.3, 0.75, 1.0])
def test_fits_at_each_value(spark, span):
    """Values with many rows and with one, far apart and close together."""
    rng = np.random.default_rng(4)
    x = np.concatenate([rng.integers(0, 12, 300), [7] * 200, [40, 41, 43, 1000]]).astype(float)
    y = np.sin(x) + rng.normal(size=len(x))
    rows = spark.createDataFrame([*zip(x.tolist(), y.tolist()), (None, 1.0), (3.0, None), (math.nan, 1.0), (3.0, math.nan)], "x double, y double")
    got = {r.x: r.fitted for r in smoothing.smoothed_trend(rows, "x", "y", span).collect()}
    assert got == pytest.approx({a: plain_fit(x, y, a, span) for a in set(x.tolist())}, rel=1e-6, abs=1e-6)


def test_continuous_values(spark):
    rng = np.random.default_rng(5)
    x = rng.exponential(3, 4000)
    for curve, error in ((lambda v: 3 + 2 * v - v * v, 1e-8), (np.sin, 2e-3)):
        y = curve(x)
        rows = spark.createDataFrame(list(zip(x.tolist(), y.tolist())), "x double, y double")
        got = {r.x: r.fitted for r in smoothing.smoothed_trend(rows, "x", "y", 0.2, steps=40).collect()}
        assert len(got) == 4000
        some = np.sort(x)[::200]
        assert [got[a] for a in some.tolist()] == pytest.approx([plain_fit(x, y, a, 0.2) for a in some], abs=error)


def test_batches_without_rows_in_range(spark):
    """Later passes look at a narrow range of distances, in which some batches of a task have no row."""
    x = np.random.default_rng(6).exponential(3, 2000)
    rows = spark.createDataFrame([(a, 2 * a) for a in x.tolist()], "x double, y double")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    try:
        got = smoothing.smoothed_trend(rows, "x", "y", 0.5, steps=5).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) == 2000
    assert [r.fitted for r in got] == pytest.approx([2 * r.x for r in got], abs=1e-8)


def test_few_or_no_rows(spark, monkeypatch):
    trend = lambda rows, **more: [tuple(r) for r in smoothing.smoothed_trend(spark.createDataFrame(rows, "x int, y double"), "x", "y", **more).collect()]
    assert trend([]) == trend([(None, 1.0)]) == []
    assert trend([(5, 2.0), (5, 4.0)]) == trend([(5, 2.0), (5, 4.0)], steps=3) == [(5, pytest.approx(3.0))]
    monkeypatch.setattr(smoothing, "MOST_PLACES", 2)
    with pytest.raises(ValueError, match="steps"):
        trend([(k, 1.0) for k in range(3)])


def test_growth_trend(spark, small):
    rows = growth.records(spark, small).toPandas()
    x, y = rows["age"].to_numpy(float), rows["mass"].to_numpy(float)
    trend = growth.growth_smoothed_trend(spark, small)
    assert dict(trend.dtypes) == {"age": "int", "fitted": "double"}
    assert {r.age: r.fitted for r in trend.collect()} == pytest.approx({int(a): plain_fit(x, y, a, 0.75) for a in np.unique(x)}, rel=1e-6)


def test_price_trend(spark, small):
    prices = auctions.auctions(spark, small).where("open_price > 0 and competitive is not null").select("open_price").distinct().count()
    trend = auctions.auction_price_trend(spark, small).collect()
    assert len(trend) == prices and all(-0.2 < r.competitive_share < 1.2 for r in trend)
