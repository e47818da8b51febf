"""Similarity of all entities that share groups: items over their raters, or users over their items.

The pairs that share a group are far more than the ratings, so they never leave
the task that finds them.  Entities are cut into blocks, and a task gets the
ratings of two blocks, adds up the pairs between them and hands on one row for
each pair of entities.  Only ratings are shuffled: once for each block that
their group reaches, their own included.  Entities with many groups in common
tend to be in the same block, so in a table of separate communities a group
reaches few blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import positions
from quarry.session import cut_lineage

#: Ratings in a block, on average; a task holds two blocks.
BLOCK_ROWS = 1_000_000
#: A smaller table is cut into up to so many blocks, to keep all tasks busy.
#: Several models at once have more pairs of blocks to deal out, and need fewer blocks.
SPREAD = 12
#: Similarities are ranked by this many places.
PLACES = 9
_CELLS = 1 << 20

#: What is added up over the common groups of two entities, from their values there.
_TERMS = {
    "cosine": lambda x, y: (x * y, x * x, y * y),
    "pearson": lambda x, y: (x, y, x * x, y * y, x * y),
    "jaccard": lambda x, y: (x, y),
}


def _similarity(measure: str, n: np.ndarray, sums: list[np.ndarray]) -> np.ndarray:
    """Similarity from the number of common groups and the sums; NaN where it isn't defined."""
    if measure == "cosine":
        xy, xx, yy = sums
        above, below = xy, np.sqrt(xx * yy)
    elif measure == "pearson":
        sx, sy, sxx, syy, sxy = sums
        above, below = n * sxy - sx * sy, np.sqrt((n * sxx - sx**2) * (n * syy - sy**2))
    else:  # the values are the entities' sizes
        above, below = n, sums[0] / n + sums[1] / n - n
    return np.divide(above, below, out=np.full(len(n), np.nan), where=below > 0)


def _order(b: np.ndarray, sim: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A number that rises with the rounded similarity, then with a lower ``b``; 0 unless that is positive.

    Positive similarities so near the middle between two rounded values that they
    may be rounded either way get 0 too, and are marked.
    """
    scaled = sim * 10**PLACES
    unsure = np.abs(scaled - np.floor(scaled) - 0.5) < 1e-5
    level = np.where(unsure, 0, np.floor(scaled + 0.5)).astype(np.int64)
    return np.where(level > 0, level * width + width - 1 - b, 0), unsure & (sim > 0)


def _nearest(row: np.ndarray, b: np.ndarray, sim: np.ndarray, shape: tuple[int, int], k: int) -> np.ndarray:
    """Marks each row's ``k`` highest positive similarities, ties going to the lower ``b``, and unsure ones."""
    order, unsure = _order(b, sim, shape[1])
    last = np.zeros(shape[0], np.int64)
    if shape[1] > k:
        table = np.zeros(shape, np.int64)
        table[row, b] = order
        last = np.partition(table, shape[1] - k, axis=1)[:, shape[1] - k]
    return unsure | ((order > 0) & (order >= last[row]))


class _NearestInParts:
    """The same choice for rows whose similarities come some at a time."""

    def __init__(self, rows: int, width: int, k: int) -> None:
        self.width, self.k = width, k
        self.least = np.zeros(rows, np.int64)  # a row's later pairs must be above this
        self.parts: list[list[np.ndarray]] = []
        self.held, self.limit = 0, _CELLS

    def add(self, row: np.ndarray, b: np.ndarray, sim: np.ndarray, n: np.ndarray) -> None:
        order, unsure = _order(b, sim, self.width)
        some = unsure | (order > self.least[row])
        self.parts.append([c[some] for c in (row, b, sim, n, order, unsure)])
        self.held += np.count_nonzero(some)
        if self.held > self.limit:
            self.limit = 2 * len(self.best()[0]) + _CELLS

    def best(self) -> list[np.ndarray]:
        """Row, ``b``, similarity and overlap of the pairs chosen so far."""
        if not self.parts:
            return []
        found = [np.concatenate(c) for c in zip(*self.parts)]
        by = np.lexsort((-found[4], found[0]))
        row, _, _, _, order, unsure = found = [c[by] for c in found]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        last = (place == self.k - 1) & (order > 0)
        self.least[row[last]] = order[last]
        self.parts = [[c[unsure | ((place < self.k) & (order > 0))] for c in found]]
        self.held = len(self.parts[0][0])
        return self.parts[0][:4]


def _compare(measure: str, blocks: int, half: bool, min_overlap: int, nearest: int | None, names: list[str]):
    """Compares all entities of one block with all of another, some of the first at a time."""

    def run(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        many = pc.list_value_length(rows["_ids"]).to_numpy()
        groups, group = np.unique(rows["_group"].to_numpy(), return_inverse=True)
        inside = half and key[-1].as_py() % (blocks + 1) == 0  # a block with itself, sent once
        group, left = np.repeat(group, many), np.repeat(rows["_left"].to_numpy(), many)
        right = left if inside else ~left
        ids, values = pc.list_flatten(rows["_ids"]).to_numpy(), pc.list_flatten(rows["_values"]).to_numpy()
        del rows
        a_ids, a = np.unique(ids[left], return_inverse=True)
        b_ids, b = np.unique(ids[right], return_inverse=True)
        by_a, by_group = np.lexsort((group[left], a)), np.lexsort((b, group[right]))
        a, a_group, x = a[by_a], group[left][by_a], values[left][by_a]
        b, y = b[by_group], values[right][by_group]
        start = np.searchsorted(group[right][by_group], np.arange(len(groups) + 1))
        first, meets = start[a_group], start[a_group + 1] - start[a_group]
        step, width = max(1, _CELLS // max(1, len(b_ids))), len(b_ids)
        back = _NearestInParts(width, len(a_ids), nearest) if nearest and half and not inside else None
        for low in range(0, len(a_ids), step):
            begin, end = np.searchsorted(a, (low, low + step))
            up_to = np.cumsum(meets[begin:end])
            if not up_to[-1]:
                continue
            height = min(step, len(a_ids) - low)
            cells, spots, sums = height * width, None, None
            cuts = begin + np.searchsorted(up_to, np.arange(_CELLS, up_to[-1], _CELLS))
            for some in np.split(np.arange(begin, end), np.unique(cuts) - begin):
                n = meets[some]
                own = np.repeat(some, n)
                other = np.arange(len(own)) + np.repeat(first[some] - np.cumsum(n) + n, n)
                spot = (a[own] - low) * width + b[other]
                if up_to[-1] * 8 < cells:  # few pairs, and so all in this turn
                    spots, spot = np.unique(spot, return_inverse=True)
                    cells = len(spots)
                part = [np.bincount(spot, minlength=cells), *(np.bincount(spot, w, cells) for w in _TERMS[measure](x[own], y[other]))]
                sums = part if sums is None else [s + p for s, p in zip(sums, part)]
            hit = np.flatnonzero(sums[0] >= max(1, min_overlap))
            n, sim = sums[0][hit], _similarity(measure, sums[0][hit], [s[hit] for s in sums[1:]])
            row, column = np.divmod(hit if spots is None else spots[hit], width)
            src, dst = a_ids[low + row], b_ids[column]
            keep = ~np.isnan(sim) & ((src < dst) if inside and not nearest else (src != dst))
            if nearest:
                src, dst, sim, n, row, column = (c[keep] for c in (src, dst, sim, n, row, column))
                if back:
                    back.add(column, low + row, sim, n)
                keep = _nearest(row, column, sim, (height, width), nearest)
            found = [pa.array(c[keep]) for c in (src, dst, sim, n)]
            yield pa.record_batch([*(pa.repeat(k, len(found[0])) for k in key[:-1]), *found], names)
        if back and (chosen := back.best()):
            b, a, sim, n = chosen
            found = [pa.array(c) for c in (b_ids[b], a_ids[a], sim, n)]
            yield pa.record_batch([*(pa.repeat(k, len(b)) for k in key[:-1]), *found], names)

    return run


def _number_of_blocks(most: int, models: int, block_rows: int) -> int:
    """Blocks for ``models`` models, the largest of which has ``most`` ratings."""
    spread = math.ceil(SPREAD / math.sqrt(max(1, models)))
    return max(1, math.ceil(most / block_rows), min(spread, most // 20_000))


def _in_blocks(df: DataFrame, group: str, entity: str, value: str, keys: list[str], block_rows: int) -> tuple[DataFrame, int]:
    """Each group's entities and values in one row for each block, and the number of blocks."""
    rows = df.select(*keys, F.col(group).alias("_group"), F.col(entity).alias("_id"), F.coalesce(F.col(value).cast("double"), F.lit(0.0)).alias("_value"))
    rows = rows.dropna(subset=[*keys, "_group", "_id"])
    most, models = rows.groupBy(*keys).count().agg(F.max("count"), F.count("*")).first()
    blocks = _number_of_blocks(most or 0, models, block_rows)
    if blocks == 1:
        rows = rows.withColumn("_block", F.lit(0))
    else:  # entities with the same groups mostly have the same least hash of a group
        near = rows.groupBy("_id").agg(F.min(F.xxhash64("_group")).alias("_near"))
        placed = positions(near, ["_near", "_id"], name="_place", total="_all")
        rows = rows.join(placed.select("_id", F.floor(F.col("_place") * blocks / F.col("_all")).cast("int").alias("_block")), "_id")
    packed = rows.groupBy(*keys, "_group", "_block").agg(F.collect_list("_id").alias("_ids"), F.collect_list("_value").alias("_values"))
    return cut_lineage(packed), blocks


def _dealt(ours: DataFrame, theirs: DataFrame, others: int, keys: list[str], half: bool) -> DataFrame:
    """Each group's rows once for every pair of blocks (``_cell``) in which they meet rows of the other side.

    With ``half`` both sides are the same: each pair of blocks meets once, and a
    block meets itself in its left rows alone.
    """
    reached = lambda side: side.groupBy(*keys, "_group").agg(F.collect_set("_block").alias("_met"))

    def sent(side: DataFrame, met: DataFrame, is_left: bool) -> DataFrame:
        ahead = (lambda m: m >= F.col("_block")) if is_left else (lambda m: m < F.col("_block"))
        to = F.explode(F.filter("_met", ahead) if half else F.col("_met")).alias("_to")
        rows = side.join(reached(met), [*keys, "_group"]).select(*keys, "_group", "_block", "_ids", "_values", to)
        i, j = ("_block", "_to") if is_left else ("_to", "_block")
        return rows.select(*keys, (F.col(i) * others + F.col(j)).alias("_cell"), F.lit(is_left).alias("_left"), "_group", "_ids", "_values")

    return sent(ours, theirs, True).unionByName(sent(theirs, ours, False))


def compared(
    left: DataFrame, right: DataFrame | None, group: str, entity: str, value: str, measure: str,
    keys: Sequence[str] = (), min_overlap: int = 2, nearest: int | None = None, block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Similar entities with at least ``min_overlap`` common groups: keys, ``src``, ``dst``, ``sim`` and ``overlap``.

    ``measure`` is cosine or pearson of ``value`` over common groups, or jaccard,
    for which ``value`` holds the number of the entity's groups.  ``src`` is an
    entity of ``left`` and ``dst`` one of ``right``, or both are of ``left``.
    With ``nearest``, far pairs may be missing, but none of the so many highest
    positive similarities of each ``src``, ties going to the lower ``dst``.
    """
    keys = list(keys)
    half = right is None  # each pair of blocks meets once, for both directions
    ours, blocks = _in_blocks(left, group, entity, value, keys, block_rows)
    theirs, others = (ours, blocks) if right is None else _in_blocks(right, group, entity, value, keys, block_rows)
    kinds = {f.name: f.dataType.simpleString() for f in left.schema}
    schema = ", ".join([*(f"{k} {kinds[k]}" for k in keys), f"src {kinds[entity]}, dst {kinds[entity]}, sim double, overlap long"])
    run = _compare(measure, others, half, min_overlap, nearest, [*keys, "src", "dst", "sim", "overlap"])
    found = _dealt(ours, theirs, others, keys, half).groupBy(*keys, "_cell").applyInArrow(run, schema)
    if nearest or not half:
        return found
    ends = F.explode(F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))).alias("_e")
    return found.select(*keys, ends, "sim", "overlap").select(*keys, "_e.src", "_e.dst", "sim", "overlap")
