"""Scores of items for users, added up over what links them: items a user has, or similar users.

Links between users and items are far more than the scores, and scores far more
than the lists made of them, so links are followed inside tasks.  Users are cut
into blocks, and a task gets all a block's users have and once each list of
items that any of them reaches.  Users with much in common tend to be in the same
block, so they share these lists.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import positions

#: What users of one block have, on average.
BLOCK_ROWS = 200_000
#: Smaller tables are cut into up to so many blocks, to keep all tasks busy.
SPREAD = 24
_LINKS = 1 << 20


def _flat(lists: pa.ChunkedArray) -> pa.Array:
    return pa.chunked_array([c.flatten() for c in lists.chunks if len(c)], lists.type.value_type).combine_chunks()


def _found(lists: pa.ChunkedArray, among: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and place in ``among`` of each value in the lists, -1 if it isn't there."""
    row = np.repeat(np.arange(len(lists)), pc.fill_null(pc.list_value_length(lists), 0).to_numpy())
    return row, pc.fill_null(pc.index_in(_flat(lists), among), -1).to_numpy().astype(np.int64)


def _near_best(row: np.ndarray, score: np.ndarray, best: int) -> np.ndarray:
    """Marks each row's ``best`` highest scores and those that may equal them once rounded."""
    order = np.lexsort((-score, row))
    rows, first = np.unique(row[order], return_index=True)
    last = np.minimum(first + best, np.append(first[1:], len(row))) - 1
    return score >= score[order][last][np.searchsorted(rows, row)] - 1e-8


def _add_up(mean_by: str | None, best: int | None, names: list[str]):
    """Adds up the scores of one block's users, some users at a time."""

    def run(key: tuple[pa.Scalar, ...], users: pa.Table, links: pa.Table) -> pa.Table:
        reach = pc.list_value_length(links["_ids"]).to_numpy().astype(np.int64)
        start = np.cumsum(reach) - reach
        items = _flat(links["_ids"]).dictionary_encode()
        item, value, width = items.indices.to_numpy().astype(np.int64), _flat(links["_values"]).to_numpy(), len(items.dictionary)
        row, via = _found(users["_vias"], links["_via"].combine_chunks())
        row, via, weight = row[via >= 0], via[via >= 0], _flat(users["_weights"]).to_numpy()[via >= 0]
        own_row, own = _found(users["_rated"], items.dictionary)
        rated = np.sort((own_row * width + own)[own >= 0])
        base, parts = users["_base"].to_numpy(), []
        up_to = np.cumsum(reach[via])
        last = np.flatnonzero(np.diff(row, append=-1))  # of each user
        cuts = last[:-1][np.diff(up_to[last] // _LINKS) > 0] + 1
        for some in np.split(np.arange(len(row)), cuts):
            n = reach[via[some]]
            at, to = np.repeat(some, n), np.arange(n.sum()) + np.repeat(start[via[some]] - np.cumsum(n) + n, n)
            spot, place = np.unique(row[at] * width + item[to], return_inverse=True)
            score = np.bincount(place, weight[at] * value[to], len(spot))
            if mean_by:
                below = np.bincount(place, weight[at] if mean_by == "weight" else value[to], len(spot))
                score = np.divide(score, below, out=np.full(len(spot), np.nan), where=below != 0)
            ends = np.searchsorted(rated, (spot[0], spot[-1] + 1)) if len(spot) else (0, 0)
            new = ~np.isnan(score) & ~np.isin(spot, rated[slice(*ends)])
            user, column = np.divmod(spot[new], max(width, 1))
            score = score[new] + base[user]
            if best and len(user):
                keep = _near_best(user, score, best)
                user, column, score = user[keep], column[keep], score[keep]
            columns = [users["user_id"].take(pa.array(user)), items.dictionary.take(pa.array(column)), pa.array(score)]
            parts.append(pa.table([*(pa.repeat(k, len(user)) for k in key[:-1]), *columns], names))
        return pa.concat_tables(parts)

    return run


def linked_scores(
    have: DataFrame, links: DataFrame, keys: Sequence[str] = (), rated: DataFrame | None = None,
    mean_by: str | None = None, best: int | None = None, block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Keys, ``user_id``, ``item_id`` and ``predicted``: the sum of ``weight * value`` over all ``via`` between the two.

    ``have`` holds keys, user_id, via, weight and base, ``links`` keys, via,
    item_id and value.  With ``mean_by`` the sum is divided by that of the named
    column, weight or value.  The user's base is added.  Items that the user has in
    ``rated``, by default as a via, get no score.  With ``best``, low scores may
    be missing, but none of the user's so many highest, nor any equal to them at 9 places.
    """
    keys = list(keys)
    user = [*keys, "user_id"]
    packed = have.dropna(subset=[*keys, "via"]).groupBy(*user).agg(
        F.collect_list("via").alias("_vias"), F.collect_list(F.coalesce(F.col("weight").cast("double"), F.lit(0.0))).alias("_weights"), F.first("base").cast("double").alias("_base"))
    packed = packed.withColumn("_near", F.array_min(F.transform("_vias", lambda v: F.xxhash64(v))))
    placed = positions(packed, [*keys, "_near", "user_id"], name="_place", total="_all")
    many = placed.agg(F.sum(F.size("_vias"))).first()[0] or 0
    blocks = max(1, math.ceil(many / block_rows), min(SPREAD, many // 20_000))
    placed = placed.withColumn("_block", F.floor(F.col("_place") * blocks / F.col("_all")).cast("int")).drop("_near", "_place", "_all")
    lists = links.dropna(subset=["via", "item_id"]).groupBy(*keys, F.col("via").alias("_via")).agg(
        F.collect_list("item_id").alias("_ids"), F.collect_list(F.coalesce(F.col("value").cast("double"), F.lit(0.0))).alias("_values"))
    needed = placed.select(*keys, "_block", F.explode("_vias").alias("_via")).distinct().join(lists, [*keys, "_via"])
    cell = [f"_to{k}" for k in range(len(keys) + 1)]  # names of their own, as both sides come from the same rows
    needed = needed.select(*(F.col(c).alias(to) for c, to in zip([*keys, "_block"], cell)), "_via", "_ids", "_values")
    if rated is None:
        placed = placed.withColumn("_rated", F.col("_vias"))
    else:
        placed = placed.join(rated.groupBy(*user).agg(F.collect_set("item_id").alias("_rated")), user, "left")
    kinds = {f.name: f.dataType.simpleString() for f in [*links.schema, *have.schema]}
    schema = ", ".join([*(f"{c} {kinds[c]}" for c in [*user, "item_id"]), "predicted double"])
    run = _add_up(mean_by, best, [*user, "item_id", "predicted"])
    return placed.groupBy(*keys, "_block").cogroup(needed.groupBy(*cell)).applyInArrow(run, schema)
