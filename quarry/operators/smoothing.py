"""Local quadratic smoothing of one column along another, of any number of rows.

Rows shrink to a count and a sum for each distinct x.  Each task then compares
its share of these with all places where a fit is wanted, and hands on a few
sums for each place, so neither rows nor pairs are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.quantiles import exact_quantiles
from quarry.session import cut_lineage

#: Distances are counted in this many slices on each pass.
SLICES = 256
#: Fits at more places than this would cost more than interpolating between fewer.
MOST_PLACES = 10_000
_BLOCK = 1 << 20


def _blocks(batch: pa.RecordBatch, places: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Differences of all x from some places at a time: the first place's number, a row for each place, and the batch's other columns."""
    x, *others = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
    step = max(1, _BLOCK // max(1, len(x)))
    for first in range(0, len(places), step):
        yield first, x - places[first : first + step, None], np.array(others, dtype=float)


def nearest_reach(by_x: DataFrame, places: np.ndarray, rows: int) -> np.ndarray:
    """For each place, the distance of its ``rows``-th nearest row.

    ``by_x`` holds ``x`` and its row count ``n``.  Each pass counts distances in
    slices of the range that is left and goes on with the slice that holds the wanted row.
    """
    ends = by_x.agg(F.min("x"), F.max("x")).first()
    low, before = np.zeros(len(places)), np.zeros(len(places))
    high = np.maximum(np.abs(places - ends[0]), np.abs(places - ends[1]))
    while (low < high).any():

        def count(batches: Iterator[pa.RecordBatch], low: np.ndarray = low, high: np.ndarray = high) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first, apart, (n,) in _blocks(batch, places):
                    some = slice(first, first + len(apart))
                    distance, width = np.abs(apart), np.where(high > low, high - low, 1)[some, None]
                    place, at = np.nonzero((distance >= low[some, None]) & (distance <= high[some, None]))
                    distance = distance[place, at]
                    part = np.minimum((distance - low[some][place]) / width[place, 0] * SLICES, SLICES - 1).astype(np.int64)
                    keys, group = np.unique((place + first) * SLICES + part, return_inverse=True)
                    least, most = np.full(len(keys), np.inf), np.zeros(len(keys))
                    np.minimum.at(least, group, distance)
                    np.maximum.at(most, group, distance)
                    many = np.bincount(group, n[at], len(keys)).astype(float)  # integers if no row is in range
                    yield pa.record_batch([pa.array(a) for a in (keys, many, least, most)], ["key", "n", "least", "most"])

        counted = by_x.select("x", "n").mapInArrow(count, "key long, n double, least double, most double")
        slices = counted.groupBy("key").agg(F.sum("n").alias("n"), F.min("least").alias("least"), F.max("most").alias("most"))
        slices = slices.toPandas().sort_values("key")  # places x slices rows at most
        place = slices["key"] // SLICES
        up_to = slices["n"].groupby(place).cumsum() + before[place]
        found = slices[up_to >= rows].groupby(place).head(1)
        low, high = found["least"].to_numpy(), found["most"].to_numpy()
        before = (up_to - slices["n"])[found.index].to_numpy()
    return low


def local_fits(by_x: DataFrame, places: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Value and slope, at each place, of a quadratic fitted to its nearest ``rows`` rows.

    ``by_x`` holds ``x``, its row count ``n`` and the sum ``total`` of y.  A row
    weighs (1 - (distance / reach)^3)^3, with the distance of the last of the
    nearest rows as reach; if that is 0, only rows at the place itself count.
    """
    reach = nearest_reach(by_x, places, rows)
    scale = np.where(reach > 0, reach, 1.0)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(places), 8))
        for batch in batches:
            for first, apart, (n, total) in _blocks(batch, places):
                some = slice(first, first + len(apart))
                u = apart / scale[some, None]
                weight = np.where(reach[some, None] > 0, np.clip(1 - np.abs(u) ** 3, 0, None) ** 3, u == 0)
                u = np.where(weight > 0, u, 0)
                for power in range(5):
                    sums[some, power] += (weight * u**power) @ n
                for power in range(3):
                    sums[some, 5 + power] += (weight * u**power) @ total
        yield pa.record_batch([pa.array(np.arange(len(places))), *map(pa.array, sums.T.copy())], ["place", *names])

    names = [f"s{k}" for k in range(8)]
    added = by_x.select("x", "n", "total").mapInArrow(add_up, "place long, " + ", ".join(f"{s} double" for s in names))
    sums = added.groupBy("place").agg(*(F.sum(s) for s in names)).toPandas().sort_values("place").to_numpy()[:, 1:]
    fits = [np.linalg.lstsq(s[np.add.outer(range(3), range(3))], s[5:], rcond=None)[0] for s in sums]
    value, slope, _ = np.array(fits).T
    return value, slope / scale


def smoothed_trend(rows: DataFrame, x: str, y: str, span: float = 0.75, steps: int | None = None) -> DataFrame:
    """The local quadratic trend of ``y`` at each distinct ``x``, as columns ``x`` and ``fitted``.

    Each fit uses the nearest ``span`` of all rows, nearer ones with more weight.
    Without ``steps`` there is a fit of its own for each distinct x, at most
    ``MOST_PLACES``.  For a continuous x, give ``steps``: fits are made at so many
    steps with equal shares of the rows, and a cubic with their values and slopes
    runs between them.  Rows with a null or NaN in either column are left out;
    without any others the result is empty.
    """
    kind = rows.schema[x].dataType.simpleString()
    known = rows.select(F.col(x).alias("at"), F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).where(
        "x is not null and y is not null and not isnan(x) and not isnan(y)"
    )
    by_x = cut_lineage(known.groupBy("at", "x").agg(F.count("*").alias("n"), F.sum("y").alias("total")))
    count = by_x.agg(F.sum("n")).first()[0]
    if not count:
        return by_x.select(F.col("at").alias(x), F.lit(0.0).alias("fitted"))
    places = _places(by_x, known, steps)
    value, slope = local_fits(by_x, places, math.ceil(count * span))

    def interpolate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(1).to_numpy()
            left = np.clip(np.searchsorted(places, at, "right") - 1, 0, max(len(places) - 2, 0))
            right = np.minimum(left + 1, len(places) - 1)
            width = places[right] - places[left]
            t = (at - places[left]) / np.where(width > 0, width, 1)
            fitted = (
                value[left] * (1 + 2 * t) * (1 - t) ** 2 + slope[left] * width * t * (1 - t) ** 2
                + value[right] * t**2 * (3 - 2 * t) + slope[right] * width * t**2 * (t - 1)
            )
            yield pa.record_batch([batch.column(0), pa.array(fitted)], ["at", "fitted"])

    return by_x.select("at", "x").mapInArrow(interpolate, f"at {kind}, fitted double").withColumnRenamed("at", x)


def _places(by_x: DataFrame, known: DataFrame, steps: int | None) -> np.ndarray:
    """Where fits are made, in ascending order."""
    if steps:
        shares: Sequence[float] = [k / steps for k in range(steps + 1)]
        return np.unique(exact_quantiles(known, "x", [], shares).first()["q"])
    distinct = by_x.select("x").limit(MOST_PLACES + 1).toPandas()["x"].to_numpy()
    if len(distinct) > MOST_PLACES:
        raise ValueError(f"more than {MOST_PLACES} distinct values: give steps to interpolate between fits")
    return np.unique(distinct)
