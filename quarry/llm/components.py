"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) of every node that has a link to a smaller one in its component.

    ``links`` has two columns of ids.  ``component`` is the smallest id of the
    component; that node itself has no row.  Each round joins every node to the
    smallest of its neighbours, first among the larger ones and then among the
    smaller ones, until all hang on one node; the number of rounds grows with
    the logarithm of the longest path.
    """
    a, b = links.columns
    down = cut_lineage(links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("id"), F.least(a, b).alias("component")).distinct())
    before = None
    while True:
        state = down.agg(F.count("*"), F.sum(F.xxhash64("id", "component").cast("decimal(38,0)"))).first()
        if state == before:
            return down
        before = state
        both = down.union(down.select("component", "id"))
        smallest = both.groupBy("id").agg(F.min("component").alias("least"))
        # larger neighbours of a node go to the smallest of all
        large = down.select(F.col("component").alias("node"), F.col("id").alias("larger")).join(
            smallest.withColumnRenamed("id", "node"), "node"
        ).select(F.col("larger").alias("id"), F.least("node", "least").alias("component")).distinct()
        # smaller neighbours, and the node itself, go to the smallest of those
        lowest = large.groupBy("id").agg(F.min("component").alias("least"))
        small = large.join(lowest, "id").select(
            F.explode(F.array("id", "component")).alias("id"), F.col("least").alias("component")
        )
        down = cut_lineage(small.where("id != component").distinct())
