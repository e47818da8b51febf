"""Ranks and positions without single-task windows.

``positions`` numbers rows in a total order, globally or within a few large
groups.  A window with no ``partitionBy`` (or one partitioned by a handful of
groups) would pull every row of a group into one task.  Instead the rows are
range-partitioned on the order, sorted inside each partition and tagged with
``monotonically_increasing_id`` (partition id in the upper bits, local index
in the lower 33).  Per-partition counts form a table of at most
``partitions + groups`` rows, whose running sums give each partition's
offset.  The tagged rows are checkpointed first, so the counting pass and the
final pass see the same partitioning even after a lost executor.

``top_k_per_group`` keeps the first k rows of many small groups; Spark plans
``row_number() <= k`` with a partial group limit before the shuffle, so even a
very large group sends at most k rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.session import cut_lineage

_LOCAL_BITS = 33
#: Rows of one value are joined with their rank in stretches of this length.
TIE_CHUNK = 1_000_000


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def positions(
    df: DataFrame,
    order: Sequence[str | Column],
    groups: Sequence[str] = (),
    name: str = "pos",
    total: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add a 0-based position ``name`` in ``order`` within each group.

    ``order`` must be a total order within a group (end it with a key).
    ``total``, when given, names a column holding the group's row count.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*_cols(groups), *_cols(order)]
    tagged = (
        df.repartitionByRange(parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    tagged = cut_lineage(tagged).withColumns(
        {
            "_pid": F.shiftright("_mid", _LOCAL_BITS),
            "_local": F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1),
        }
    )
    spans = tagged.groupBy("_pid", *groups).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first")
    )
    by_group = Window.partitionBy(*groups).orderBy("_pid")
    spans = spans.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(by_group.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    if total:
        spans = spans.withColumn(total, F.sum("_n").over(Window.partitionBy(*groups)))
    keep = ["_pid", *groups, "_offset", "_first"] + ([total] if total else [])
    out = tagged.join(spans.select(*keep), ["_pid", *groups])
    out = out.withColumn(name, F.col("_offset") + F.col("_local") - F.col("_first"))
    return out.drop("_mid", "_pid", "_local", "_offset", "_first")


def slice_rows(df: DataFrame, order: Sequence[str | Column], start: int, n: int, name: str = "place") -> DataFrame:
    """The ``n`` rows from place ``start`` (0 is the first) in ``order``, which ends with a key; ``name`` holds each row's place.

    Fewer or none if the rows end before.  However far down the slice lies, no
    task sorts more than its share of the rows.
    """
    return positions(df, order, name=name).where(F.col(name).between(start, start + n - 1))


def top_k_per_group(
    df: DataFrame, groups: Sequence[str], order: Sequence[str | Column], k: int, name: str = "rank"
) -> DataFrame:
    """First ``k`` rows of each group in ``order`` with a 1-based rank."""
    w = Window.partitionBy(*groups).orderBy(*_cols(order))
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)


def average_ranks(
    df: DataFrame, value: str, groups: Sequence[str] = (), key: str | None = None,
    name: str = "rank",
) -> DataFrame:
    """1-based ranks of ``value`` within groups, tied values sharing the mean rank.

    Positions come from ``positions`` over (value, key); a tie block's mean
    rank is the mean of its first and last position plus one.  A value may
    be that of most rows, so its rows meet their rank in stretches of
    ``TIE_CHUNK`` positions, each a key of its own.
    """
    order = [value] + ([key] if key else [])
    pos = positions(df, order, groups, name="_p").withColumn("_chunk", F.floor(F.col("_p") / TIE_CHUNK))
    chunks = pos.groupBy(*groups, value, "_chunk").agg(F.min("_p").alias("_lo"), F.max("_p").alias("_hi"))
    tied = Window.partitionBy(*groups, value)
    mean = (F.min("_lo").over(tied) + F.max("_hi").over(tied)) / 2.0 + 1.0
    ranks = chunks.select(*groups, value, "_chunk", mean.alias(name))
    return pos.drop("_p").join(ranks, [*groups, value, "_chunk"]).drop("_chunk")
