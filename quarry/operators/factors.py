"""The best items by factor models, without scoring every user against every item.

A score is the inner product of a user's and an item's factors, so it can't
exceed the product of their lengths.  Items are taken in blocks, longest
factors first.  A user stops as soon as even the longest item left can't reach
their worst pick.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import positions, top_k_per_group
from quarry.session import cut_lineage

#: Items in a block, and users that meet it together.
BLOCK, TOGETHER = 1024, 512


def _vectors(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(float)


def best_items(users: DataFrame, items: DataFrame, known: DataFrame, n: int, block: int = BLOCK) -> DataFrame:
    """Each user's ``n`` items with the largest inner product, without those they know.

    ``users`` and ``items`` have an id (``user_id``, ``item_id``) and
    ``factors``, an array of one length for all; ``known`` has both ids.
    Returns ``user_id``, ``item_id`` and ``predicted``, equal to scoring all
    pairs: scores are compared to 9 decimal places, and ties go to the lower
    item.  Users who know all items have no row.
    """
    length = lambda: F.sqrt(F.aggregate("factors", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    ranked = positions(items.withColumn("length", length()), [F.desc("length"), F.asc("item_id")])
    ranked = cut_lineage(ranked.withColumn("block", F.floor(F.col("pos") / block)))
    blocks = (ranked.agg(F.max("block")).first()[0] or 0) + 1 if not ranked.isEmpty() else 0
    every = cut_lineage(users.select("user_id", "factors", length().alias("length")))
    groups = max(1, every.count() // TOGETHER)
    waiting = every.withColumn("worst", F.lit(None).cast("double"))
    found, start, step = None, 0, 1  # blocks of a turn: 1, 2, 4 and so on

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                people, goods, seen = (batch[c].slice(row, 1).flatten() for c in ("people", "goods", "seen"))
                ids, item_ids = people.field("user_id").to_numpy(), goods.field("item_id").to_numpy()
                scores = _vectors(people.field("factors")) @ _vectors(goods.field("factors")).T
                if len(seen):
                    order = np.argsort(ids), np.argsort(item_ids)
                    a, b = (o[np.minimum(np.searchsorted(x[o], seen.field(c).to_numpy()), len(x) - 1)] for o, x, c in zip(order, (ids, item_ids), ("user_id", "item_id")))
                    scores[a, b] = -np.inf
                best = np.lexsort((np.broadcast_to(item_ids, scores.shape), -scores.round(9)))[:, :n]
                picked = np.take_along_axis(scores, best, axis=1)
                who, which = np.nonzero(np.isfinite(picked))
                yield pa.record_batch({"user_id": ids[who], "item_id": item_ids[best[who, which]], "predicted": picked[who, which]})

    while start < blocks:
        # users meet blocks packed: one row for some users and one block of items
        group = F.pmod(F.xxhash64("user_id"), F.lit(groups)).alias("group")
        among = F.explode(F.sequence(F.lit(start).cast("long"), F.lit(min(start + step, blocks) - 1).cast("long"))).alias("block")
        people = waiting.groupBy(group).agg(F.collect_list(F.struct("user_id", "factors")).alias("people")).select("*", among)
        goods = ranked.where(F.col("block").between(start, start + step - 1))
        seen = known.join(waiting.select("user_id"), "user_id", "left_semi").join(goods.select("item_id", "block"), "item_id")
        seen = seen.groupBy(group, "block").agg(F.collect_list(F.struct("user_id", "item_id")).alias("seen"))
        goods = goods.groupBy("block").agg(F.collect_list(F.struct("item_id", "factors")).alias("goods"))
        met = people.join(goods, "block").join(seen, ["group", "block"], "left")
        none = F.array().cast("array<struct<user_id:bigint,item_id:bigint>>")
        scored = met.select("people", "goods", F.coalesce("seen", none).alias("seen")).mapInArrow(score, "user_id long, item_id long, predicted double")
        scored = scored if found is None else found.unionByName(scored)
        found = cut_lineage(top_k_per_group(scored, ["user_id"], [F.desc(F.round("predicted", 9)), F.asc("item_id")], n).drop("rank"))

        start, step = start + step, 2 * step
        if start < blocks:
            longest = ranked.where(F.col("block") == start).agg(F.max("length")).first()[0]
            worst = found.groupBy("user_id").agg(F.min("predicted").alias("worst"), F.count("*").alias("picks")).where(F.col("picks") == n).drop("picks")
            may = F.col("worst").isNull() | (F.col("length") * longest >= F.col("worst") - 1e-6)  # the margin covers rounding
            waiting = cut_lineage(every.join(worst, "user_id", "left").where(may))
            if waiting.isEmpty():
                break
    return found if found is not None else users.select("user_id", F.col("user_id").alias("item_id"), F.lit(0.0).alias("predicted")).limit(0)
