"""Clustering vectors around centroids, exactly, in whole numbers.

Vectors are rounded down to integers first, so distances, sums and ties come
out the same however rows are spread.  Each round builds a vantage-point tree
over the centroids and sends it to every task.  A vector looks for its nearest
centroid best first: it opens the part of the tree that may hold the closest
one, and stops when no part can hold one as close as the best it has seen.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Components must stay below this after scaling, or squared distances wouldn't fit into 64 bits.
LARGEST = 1 << 27
#: Vectors that search together.
SEARCH_TOGETHER = 4096


class Tree(NamedTuple):
    """A vantage-point tree: node k is centroid ``centroid[k]`` at ``point[k]``.

    The node's other centroids are in its ``children`` (-1: none), one for the
    closer half and one for the farther.  ``reach`` has the least and greatest
    distance from the node's point to any centroid of each child.
    """

    point: np.ndarray
    centroid: np.ndarray
    children: np.ndarray
    reach: np.ndarray


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances, row by row."""
    apart = a - b
    return np.einsum("ij,ij->i", apart, apart)


def build_tree(centroids: np.ndarray) -> Tree:
    """The root is node 0; the vantage point of a part is the centroid farthest from its parent's."""
    order, children, reach = [], [], []
    parts = [(np.arange(len(centroids)), None, 0)]
    while parts:
        members, parent, side = parts.pop()
        if parent is not None:
            children[parent][side] = len(order)
            members = members[np.argsort(-squares(centroids[members], centroids[order[parent]]), kind="stable")]
        vantage, rest = members[0], members[1:]
        far = np.sqrt(squares(centroids[rest], centroids[vantage]).astype(float))
        rest, far = rest[np.argsort(far, kind="stable")], np.sort(far)
        halves = [slice(0, (len(rest) + 1) // 2), slice((len(rest) + 1) // 2, len(rest))]
        parts += [(rest[h], len(order), k) for k, h in enumerate(halves) if len(rest[h])]
        reach.append([(far[h][0], far[h][-1]) if len(rest[h]) else (0.0, 0.0) for h in halves])
        order.append(vantage)
        children.append([-1, -1])
    return Tree(centroids[order], np.array(order, np.int64), np.array(children, np.int64).reshape(-1, 2), np.array(reach, float).reshape(-1, 2, 2))


def nearest(vectors: np.ndarray, tree: Tree) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid (of equally near ones the first) and its squared distance."""
    best, cluster = np.full(len(vectors), np.iinfo(np.int64).max), np.full(len(vectors), -1)
    for start in range(0, len(vectors), SEARCH_TOGETHER):
        rows = np.arange(start, min(start + SEARCH_TOGETHER, len(vectors)))
        bound = np.full((len(rows), len(tree.point)), np.inf)  # least distance that an open part may hold
        bound[:, 0] = 0
        while len(rows):
            every = np.arange(len(rows))
            node = bound.argmin(axis=1)
            least = bound[every, node]
            # a part as far as the best may still hold an equally near centroid; the margin covers rounding
            go = least <= np.sqrt(best[rows].astype(float)) * (1 + 1e-12) + 1e-6
            go &= np.isfinite(least)
            rows, bound, node, least = rows[go], bound[go], node[go], least[go]
            every = every[: len(rows)]
            bound[every, node] = np.inf
            square = squares(vectors[rows], tree.point[node])
            number = tree.centroid[node]
            closer = (square < best[rows]) | ((square == best[rows]) & (number < cluster[rows]))
            best[rows[closer]], cluster[rows[closer]] = square[closer], number[closer]
            far = np.sqrt(square.astype(float))
            for side in range(2):
                child, (low, high) = tree.children[node, side], tree.reach[node, side].T
                has = child >= 0
                bound[every[has], child[has]] = np.maximum(np.maximum(low - far, far - high), least)[has]
    return cluster, best


def _whole(column: pa.Array, size: int, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows with ``size`` finite components within range, and these rounded down to integers."""
    full = np.flatnonzero(np.asarray(column.is_valid()) & (column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False) == size))
    values = column.take(pa.array(full)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)
    with np.errstate(invalid="ignore", over="ignore"):
        values = np.floor(values * scale)
    good = (np.abs(values) < LARGEST).all(axis=1)  # never true of NaN
    return full[good], values[good].astype(np.int64)


def cluster_vectors(
    vectors: DataFrame, clusters: int = 40, rounds: int = 5, size: int = 64, scale: float = 256, seed: int = 2, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Assign each vector to the nearest of ``clusters`` centroids.

    The first centroids are the vectors with the smallest SHA-256 of
    ``<seed>:<id>``.  Each round assigns all vectors and moves every centroid
    to their mean, rounded down; one without vectors stays.  Returns a row per
    vector: the id, ``cluster``, ``distance`` (squared), ``cluster_inertia``
    and ``inertia`` (distances summed over its cluster and over all), and
    ``centroid_sha256`` of the centroid's components.

    Vectors that are null, have another ``size``, or a component that is null,
    not finite or (after scaling) at least ``LARGEST``, are left out.  Repeated
    rows count each time.  Rows without an id are assigned but never start a
    cluster.  With fewer vectors there are fewer clusters; without any the
    result is empty.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    kind = vectors.schema[id_col].dataType.simpleString()
    table = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, values = _whole(batch.column(1), size, scale)
            yield pa.record_batch([batch.column(0).take(pa.array(rows)), pa.array(list(values), pa.list_(pa.int64()))], ["id", "vector"])

    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = table.where("id is not null").mapInArrow(whole, f"id {kind}, vector array<long>").orderBy(hashed, "vector").limit(clusters).collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(-1, size)
    if not len(centroids):
        return spark.createDataFrame([], f"{id_col} {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")

    def totals(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number, sum and total distance of each cluster's vectors."""
        tree = build_tree(centroids)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = np.zeros((len(centroids), 2 + size), np.int64)
            for batch in batches:
                _, values = _whole(batch.column(0), size, scale)
                cluster, distance = nearest(values, tree)
                np.add.at(found, cluster, np.column_stack([np.ones_like(distance), distance, values]))
            some = np.flatnonzero(found[:, 0])
            yield pa.record_batch([pa.array(some, pa.int32()), pa.array(list(found[some]), pa.list_(pa.int64()))], ["cluster", "sums"])

        by_task = table.select("vector").mapInArrow(run, "cluster int, sums array<long>")
        summed = np.zeros((len(centroids), 2 + size), np.int64)
        for r in by_task.groupBy("cluster").agg(F.array(*(F.sum(F.col("sums")[k]) for k in range(2 + size))).alias("sums")).collect():  # a row per cluster
            summed[r.cluster] = r.sums
        return summed[:, 0], summed[:, 2:], summed[:, 1]

    for _ in range(rounds):
        count, sums, _ = totals(centroids)
        centroids = np.where(count[:, None] > 0, sums // np.maximum(count, 1)[:, None], centroids)
    inertia = totals(centroids)[2]
    tree = build_tree(centroids)
    digests = pa.array([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, values = _whole(batch.column(1), size, scale)
            cluster, distance = nearest(values, tree)
            columns = [batch.column(0).take(pa.array(rows)), pa.array(cluster, pa.int32()), pa.array(distance), pa.array(inertia[cluster])]
            yield pa.record_batch([*columns, pa.array(np.full(len(rows), inertia.sum())), digests.take(pa.array(cluster))], names)

    names = ["id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    found = table.mapInArrow(assign, f"id {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.withColumnRenamed("id", id_col)
