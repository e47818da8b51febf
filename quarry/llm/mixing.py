"""Mixing sources to target weights by capped water-filling.

Each source gets its share of the mix by weight, but no more than a set number
of times its own size; what a full source can't take goes to the others by
weight.  A source that is taken one and a half times gives every document once
and, in a seeded order, as many documents again as make up the half.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.session import cut_lineage

#: A source's documents are first counted in this many (two to this power) stretches of the seeded order.
STRETCH_BITS = 12


def fill(sizes: np.ndarray, weights: np.ndarray, amount: float, most: float) -> np.ndarray:
    """Share ``amount`` by weight with at most ``most * size`` for each source."""
    caps = most * sizes
    full = caps <= 0
    while not full.all():
        level = (amount - caps[full].sum()) / weights[~full].sum()
        over = ~full & (level * weights > caps)
        if not over.any():
            return np.where(full, caps, level * weights)
        full |= over
    return caps


def measured(docs: DataFrame, seed: int, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Add ``size`` (the text's words; null has none) and ``turn``, the place in the seeded order."""
    words = F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    return docs.withColumns({"size": words, "turn": F.xxhash64(F.col(id_col), F.lit(seed))})


def plan_mix(sized: DataFrame, weights: Sequence[float], share: float = 1.5, most: float = 2.0, source_col: str = "source") -> DataFrame:
    """How much the mix takes of each source.

    ``sized`` has the source, ``size`` and ``turn`` of every document.  The
    weights are dealt to the sources in turn, in code-point order with null
    last, and start anew when used up.  Returns a row per source:
    ``source_size``, ``target``, ``times`` (how often every document is taken
    whole), and for the rest the last document in the seeded order, ``edge``,
    with the words taken of it, ``part``.
    """
    spark = sized.sparkSession
    stretch = F.shiftright("turn", 64 - STRETCH_BITS).alias("stretch")
    counted = sized.groupBy(F.col(source_col).alias("source"), stretch).agg(F.sum("size").alias("words"))
    # one row for each source of the mixture
    sources = sorted(counted.groupBy("source").agg(F.sum("words").alias("words")).collect(), key=lambda r: (r.source is None, r.source or ""))
    sizes = np.array([r.words for r in sources], float)
    dealt = np.resize(np.array(weights, float), len(sources))
    rows = []
    for r, target in zip(sources, fill(sizes, dealt, share * sizes.sum(), most).tolist()):
        times = math.floor(target / r.words + 1e-12) if r.words else 0
        rows.append((r.source, r.words, target, times, round(max(0.0, target - times * r.words))))
    targets = spark.createDataFrame(rows, "source string, source_size long, target double, times int, rest long")

    along = Window.partitionBy("source").orderBy("stretch")
    reached = counted.withColumn("before", F.sum("words").over(along) - F.col("words")).alias("a").join(
        targets.where("rest > 0").alias("b"), F.col("a.source").eqNullSafe(F.col("b.source"))
    ).where("before < rest and rest <= before + words").select("a.source", "a.stretch", (F.col("rest") - F.col("before")).alias("need"))
    near = sized.select(F.col(source_col).alias("source"), stretch, "turn", "size").alias("a").join(
        reached.alias("b"), F.col("a.source").eqNullSafe(F.col("b.source")) & (F.col("a.stretch") == F.col("b.stretch"))
    ).select("a.source", "turn", "size", "need")
    inside = Window.partitionBy("source").orderBy("turn", "size").rowsBetween(Window.unboundedPreceding, 0)
    edges = near.withColumn("part", F.col("need") - F.sum("size").over(inside) + F.col("size")).where("part > 0 and part <= size").select(
        "source", F.col("turn").alias("edge"), "part"
    )
    joined = targets.alias("a").join(edges.alias("b"), F.col("a.source").eqNullSafe(F.col("b.source")), "left")
    return joined.select(F.col("a.source").alias("source"), "source_size", "target", "times", "edge", "part")


def take_mix(sized: DataFrame, plan: DataFrame, source_col: str = "source") -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to every document.

    ``taken`` counts the words the mix takes of the document, repeats included.
    Rows that repeat an id have the same place in the seeded order and are
    taken alike.  An empty document gives nothing.  The plan has a row for each
    source and is sent to every task.
    """
    columns = [c for c in sized.columns if c not in ("source_size", "target", "taken")]
    extra = F.when(F.col("turn") < F.col("edge"), F.col("size")).when(F.col("turn") == F.col("edge"), F.least("part", "size")).otherwise(0)
    joined = sized.select(*columns).alias("d").join(F.broadcast(plan).alias("p"), F.col(f"d.{source_col}").eqNullSafe(F.col("p.source")))
    return joined.select("d.*", "source_size", "target", (F.col("times") * F.col("size") + extra).alias("taken"))
