"""Complete-linkage agglomerative clustering over a similarity graph.

Distance is ``1 - sim``; a pair without an edge is infinitely far.  Two
clusters may merge only when every member pair has an edge within the
threshold, so only edges with distance at most the threshold matter.

Merging runs in rounds of reciprocal nearest neighbours: each cluster finds
its nearest mergeable cluster under a total order (distance, lower cluster
id, other cluster id), and mutual nearest pairs merge at once.  Complete
linkage is reducible, so this yields the same clusters as merging the single
closest pair at a time.  After each round edges join clusters instead of
items: one edge, the longest, for each pair that may still merge.  Rounds go
on until no merge is left, over fewer and fewer edges.

Each round's tables are written and read again.  A checkpoint would keep the size
that Spark estimated for its joins, which is the product of their inputs': over the
rounds that number grows to billions of digits and fills the driver's memory.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import work_dir
from quarry.sources.sinks import write_parquet


def complete_linkage(
    items: DataFrame, sims: DataFrame, key: str, max_distance: float
) -> DataFrame:
    """Cluster per item: ``item_id, cluster_id`` (smallest member), ``cluster_size``."""
    out, names = work_dir(items.sparkSession, "complete_linkage"), count()

    def written(df: DataFrame) -> DataFrame:
        return df.sparkSession.read.schema(df.schema).parquet(write_parquet(df, f"{out}/{next(names)}"))

    edges = written(sims.where(F.col("src") < F.col("dst")).select(
        F.col("src").alias("lo"), F.col("dst").alias("hi"), (F.lit(1.0) - F.col("sim")).alias("d")
    ).where(F.col("d") <= max_distance))
    assign = written(items.select(F.col(key).alias("member"), F.col(key).alias("cluster")))
    while True:
        ends = F.explode(F.array("lo", "hi")).alias("c")
        nearest = edges.select(ends, "d", "lo", "hi").groupBy("c").agg(F.min(F.struct("d", "lo", "hi")).alias("best"))
        mutual = nearest.groupBy("best.lo", "best.hi").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") == 2)
        merges = written(mutual.select("lo", "hi"))
        if merges.isEmpty():
            break
        assign = written(assign.join(merges, F.col("cluster") == F.col("hi"), "left").select(
            "member", F.coalesce("lo", "cluster").alias("cluster")))
        # a merged cluster keeps an edge only if both its parts had one
        moved = merges.select(F.explode(F.array(F.struct(F.col("lo").alias("old"), F.col("lo").alias("new")), F.struct(F.col("hi").alias("old"), F.col("lo").alias("new")))).alias("m"))
        a, b = (moved.select(F.col("m.old").alias(end), F.col("m.new").alias(f"new_{end}")) for end in ("lo", "hi"))
        edges = edges.join(a, "lo", "left").join(b, "hi", "left").select(
            F.coalesce("new_lo", "lo").alias("x"), F.coalesce("new_hi", "hi").alias("y"), "d",
            (F.when(F.col("new_lo").isNull(), 1).otherwise(2) * F.when(F.col("new_hi").isNull(), 1).otherwise(2)).alias("parts"),
        ).where("x <> y")
        edges = written(edges.groupBy(F.least("x", "y").alias("lo"), F.greatest("x", "y").alias("hi")).agg(
            F.max("d").alias("d"), F.count(F.lit(1)).alias("n"), F.first("parts").alias("parts")).where("n = parts").drop("n", "parts"))
    sizes = assign.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return assign.join(sizes, "cluster").select(
        F.col("member").alias(key), F.col("cluster").alias("cluster_id"), "cluster_size")
