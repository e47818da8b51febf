"""Documents that share most of their word n-grams, found without loss.

*Where similar documents meet.*  Each document gives a few dozen keys drawn
from its set of shingles, so many that two similar documents have one in common
but for a chance of one in a hundred million.  A frequent phrase alone brings
hardly anybody together.

*How they are compared.*  Documents that hang together by common keys are
searched with a signature tree.  A node holds the bitmap of all shingles below
it and the range of set sizes; two nodes are followed down only while their
common bits leave enough overlap for a similar pair.  What remains is counted
exactly, unless both documents are already connected.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.components import connected_components
from quarry.llm.textbytes import WordHasher, blocks, mix, utf8, word_spans
from quarry.session import cut_lineage

#: Documents searched together in one task; larger groups are searched block against block.
BLOCK = 2000
FANOUT = 8
#: Chance that two documents just similar enough have no key in common.
MISS = 1e-8

_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, hasher: WordHasher, words: int) -> Iterator[np.ndarray]:
    """Each row's distinct shingles as sorted hashes; a row with too few words is one shingle."""
    starts, ends, rows = word_spans(data, offsets)
    hashes = hasher(data, starts, ends)
    n = max(len(hashes) - words + 1, 0)
    joined = np.zeros(n, np.uint64)
    for k in range(words):
        joined = (joined + hashes[k : k + n]) * _STEP
    joined = mix(joined)
    for first, end in zip(rows[:-1].tolist(), rows[1:].tolist()):
        if end - first >= words:
            yield np.unique(joined[first : end - words + 1])
        else:
            whole = np.zeros(min(end - first, 1), np.uint64)
            for k in range(first, end):
                whole = (whole + hashes[k]) * _STEP
            yield mix(whole + np.uint64(end - first))


class MeetingKeys:
    """Keys of which two similar sets share at least one.

    A key stands for ``rows`` smallest values of a set, each under a hash
    function of its own.  Two sets whose overlap is just sufficient agree in
    all values of one key with probability ``share ** rows``; there are as
    many keys as bring the chance that none agrees under ``MISS``.  The number
    of keys doesn't depend on the length of a text.
    """

    def __init__(self, percent: int):
        self.percent, share = percent, percent / 100
        self.rows = max(6, round(math.log(0.4) / math.log(share))) if share < 1 else 1
        self.keys = math.ceil(math.log(MISS) / math.log1p(-(share**self.rows))) if share < 1 else 0
        draw = np.random.default_rng(2025).integers(0, 1 << 32, (2, self.keys * self.rows, 1), dtype=np.uint64)
        self.factor, self.shift = (draw[0] | np.uint64(1)).astype(np.uint32), draw[1].astype(np.uint32)
        self.place = mix(np.arange(self.keys * self.rows, dtype=np.uint64)) | np.uint64(1)

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        if 100 * len(shingles) < self.percent * (len(shingles) + 1):  # only equal sets are similar
            return np.zeros(0, np.uint64)
        low = np.full(len(self.place), 0xFFFFFFFF, np.uint32)
        short = shingles.astype(np.uint32)
        for k in range(0, len(short), 1024):
            np.minimum(low, (self.factor * short[k : k + 1024] + self.shift).min(axis=1), out=low)
        return mix((mix(low + self.place) * self.place).reshape(self.keys, self.rows).sum(axis=1, dtype=np.uint64))


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets have at least ``percent`` of their union in common."""
    if len(a) > len(b):
        a, b = b, a
    common = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
    return 100 * common >= percent * (len(a) + len(b) - common)


class _Level:
    """Nodes of one level of a signature tree."""

    def __init__(self, bits: np.ndarray, low: np.ndarray, high: np.ndarray, spare: np.ndarray):
        #: ``spare``: by how much a set below may exceed its number of bits
        self.bits, self.low, self.high, self.spare = bits, low, high, spare

    def above(self) -> _Level:
        at = np.arange(0, len(self.low), FANOUT)
        return _Level(np.bitwise_or.reduceat(self.bits, at), np.minimum.reduceat(self.low, at), np.maximum.reduceat(self.high, at), np.maximum.reduceat(self.spare, at))

    def possible(self, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Which node pairs may hold a similar pair, by size and by the largest possible overlap."""
        fits = (100 * self.high[a] >= percent * self.low[b]) & (100 * self.high[b] >= percent * self.low[a])
        at = np.flatnonzero(fits)
        for part in np.array_split(at, len(at) * self.bits.shape[1] // (1 << 20) + 1):
            overlap = np.bitwise_count(self.bits[a[part]] & self.bits[b[part]]).sum(axis=1, dtype=np.int64)
            overlap += np.minimum(self.spare[a[part]], self.spare[b[part]])
            fits[part] = (100 + percent) * overlap >= percent * (self.low[a[part]] + self.low[b[part]])
        return fits


def link_sets(sets: list[np.ndarray], percent: int, side: np.ndarray | None = None) -> np.ndarray:
    """Number the connected groups of similar sets: each set gets the smallest position in its group.

    With ``side`` (0 or 1 for each set) only pairs across the sides are compared.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    width = max(6, int(4 * sizes.max()).bit_length())
    bits = np.zeros((len(sets), 1 << width - 6), np.uint64)
    rows = np.repeat(np.arange(len(sets)), sizes[order])
    slots = np.concatenate([sets[k] for k in order]) >> np.uint64(64 - width)
    np.bitwise_or.at(bits, (rows, (slots >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (slots & np.uint64(63)))
    sizes = sizes[order]
    levels = [_Level(bits, sizes, sizes, sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64))]
    while len(levels[-1].low) > FANOUT:
        levels.append(levels[-1].above())

    a, b = np.triu_indices(len(levels[-1].low))
    for depth in range(len(levels) - 1, -1, -1):
        keep = levels[depth].possible(a, b, percent)
        a, b = a[keep], b[keep]
        if depth:
            child = np.arange(FANOUT)
            down = (a[:, None, None] * FANOUT + child[:, None], b[:, None, None] * FANOUT + child)
            a, b = (x.reshape(-1) for x in np.broadcast_arrays(*down))
            keep = (a <= b) & (b < len(levels[depth - 1].low))
            a, b = a[keep], b[keep]
    a, b = order[a], order[b]
    keep = a != b if side is None else side[a] != side[b]
    a, b = a[keep], b[keep]

    group = np.arange(len(sets))
    while len(a):
        for x, y in zip(a[:64].tolist(), b[:64].tolist()):
            if group[x] != group[y] and similar(sets[x], sets[y], percent):
                low, high = sorted((group[x], group[y]))
                group[group == high] = low
        a, b = a[64:], b[64:]
        apart = group[a] != group[b]
        a, b = a[apart], b[apart]
    return group


def _describe(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, keys = WordHasher(fold_case=True), MeetingKeys(percent)
        for batch in batches:
            sizes, names, found = [], [], []
            for _, part, edges in blocks(*utf8(batch.column(1))):
                for shingles in shingle_sets(part, edges, hasher, words):
                    sizes.append(len(shingles))
                    names.append(hashlib.blake2b(shingles, digest_size=16).digest())
                    found.append(keys(shingles).view(np.int64))
            yield pa.record_batch(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), pa.array(found, pa.list_(pa.int64()))], ["id", "n_shingles", "content", "keys"]
            )

    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(fold_case=True)
        for batch in batches:
            for row, part, edges in blocks(*utf8(batch.column(2))):
                sets = [s.view(np.int64) for s in shingle_sets(part, edges, hasher, words)]
                yield pa.record_batch([*(c.slice(row, len(sets)) for c in batch.columns[:2]), pa.array(sets, pa.list_(pa.int64()))], ["id", "cluster", "shingles"])

    return run


def _link(percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids, cluster, block, pair = (table.column(c).to_pylist() for c in ("id", "cluster", "block", "pair"))
        column = table.column("shingles").combine_chunks()
        values, at = column.values.to_numpy().view(np.uint64), column.offsets.to_numpy()
        together: dict[tuple, list[int]] = {}
        for k, key in enumerate(zip(cluster, pair)):
            together.setdefault(key, []).append(k)
        found = []
        for rows in together.values():
            rows.sort(key=ids.__getitem__)
            blocks_ = np.array([block[k] for k in rows])
            side = (blocks_ != blocks_[0]).astype(int) if len(set(blocks_.tolist())) > 1 else None
            group = link_sets([values[at[k] : at[k + 1]] for k in rows], percent, side)
            found += [(ids[k], ids[rows[g]]) for k, g in zip(rows, group.tolist()) if ids[k] != ids[rows[g]]]
        return pa.table([pa.array([f[n] for f in found], table.schema.field("id").type) for n in (0, 1)], ["id", "other"])

    return run


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Connect documents whose sets of word shingles overlap by at least ``percent`` of their union.

    A set holds the distinct runs of ``words`` words, A-Z as a-z; a text with
    fewer words is one shingle.  A pair that is just similar enough is
    overlooked with a probability of ``MISS``.  Returns a row per row of ``docs``: the id, ``n_shingles`` and ``component_id``, the smallest id that
    can be reached by links, its own included.  A null or empty text has no
    shingles and no links.  Rows that repeat an id are one document, and rows
    without an id link to nothing but equal sets.  Other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    sets = cut_lineage(docs.select(id_col, text_col).mapInArrow(_describe(words, percent), f"id {kind}, n_shingles long, content binary, keys array<long>"))
    # equal sets need no comparison: the one with the smallest id stands for all
    copies = sets.where("n_shingles > 0").groupBy("content").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    single = sets.join(copies, "content", "left").where("id is not null and (first is null or id = first)")
    hub = F.min("id").over(Window.partitionBy("key"))
    meeting = single.select("id", F.explode("keys").alias("key")).withColumn("hub", hub).where("id != hub").select("id", "hub").distinct()
    clusters = connected_components(meeting)
    clusters = clusters.union(clusters.select("component", "component").distinct()).toDF("id", "cluster")

    sizes = clusters.groupBy("cluster").count().withColumn("blocks", F.ceil(F.col("count") / BLOCK))
    tasks = clusters.count() // BLOCK + 1
    members = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(clusters, "id").select("id", "cluster", "text")
        .mapInArrow(_sets(words), f"id {kind}, cluster {kind}, shingles array<long>")
        .join(sizes, "cluster")
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
        .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("pair", F.least("block", "with") * F.col("blocks") + F.greatest("block", "with"))
        .withColumn("task", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("cluster"), F.lit(tasks))).otherwise(F.xxhash64("cluster", "pair")))
    )
    linked = members.select("task", "cluster", "pair", "block", "id", "shingles").groupBy("task").applyInArrow(_link(percent), f"id {kind}, other {kind}")
    components = connected_components(linked).withColumnRenamed("id", "node")
    return (
        sets.select("id", "n_shingles", "content").join(copies, "content", "left")
        .withColumn("node", F.coalesce("first", "id")).join(components, "node", "left")
        .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "node").alias("component_id"))
    )
