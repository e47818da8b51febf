"""Choosing documents that resemble a target by importance resampling.

Two generative models count hashed words and word pairs: one over documents
known to be good, one over the whole corpus.  A document's log weight is the
log ratio of its probability under the two.  Adding Gumbel noise and taking
the largest draws documents without replacement in proportion to their weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.textbytes import WORDS, WordHasher, blocks, mix, utf8, word_spans
from quarry.session import cut_lineage

FEATURE_BITS = 18
#: A feature counts only if its frequency in the target and in the corpus differ by this many standard deviations, and by this factor.
CERTAIN, CLEAR = 5.0, 3.0

#: Punctuation next to a word is a word of its own.
_TOKENS = WORDS.copy()
_TOKENS[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 2


def features(data: np.ndarray, offsets: np.ndarray, hasher: WordHasher) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of every word (itself, and with the next one), and each row's first word.

    The second column is -1 for the last word of a row.
    """
    starts, ends, rows = word_spans(data, offsets, _TOKENS)
    words = hasher(data, starts, ends)
    both = np.full((len(words), 2), -1, np.int64)
    both[:, 0] = words >> np.uint64(64 - FEATURE_BITS)
    if len(words) > 1:
        both[:-1, 1] = mix(words[:-1] * np.uint64(3) + words[1:]) >> np.uint64(64 - FEATURE_BITS)
    last = rows[1:][np.diff(rows) > 0] - 1
    both[last, 1] = -1
    return both, rows


def log_ratio(docs: DataFrame, target: DataFrame, id_col: str, text_col: str) -> np.ndarray:
    """Log probability ratio of each feature: the documents named in ``target`` against all.

    The ratio of a typical word is 0.
    ``target`` holds ids, few enough to be sent to every task.
    """
    size = 1 << FEATURE_BITS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, counts = WordHasher(fold_case=False), np.zeros((2, size), np.int64)
        for batch in batches:
            chosen = batch.column(0).to_numpy(zero_copy_only=False).astype(bool)
            for row, part, edges in blocks(*utf8(batch.column(1))):
                both, rows = features(part, edges, hasher)
                good = np.repeat(chosen[row : row + len(edges) - 1], np.diff(rows))
                for k, some in enumerate((both, both[good])):
                    counts[k] += np.bincount(some[some >= 0], minlength=size)
        at = np.flatnonzero(counts[0])
        yield pa.record_batch([pa.array(at), pa.array(counts[0, at]), pa.array(counts[1, at])], ["feature", "raw", "good"])

    marked = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(target.select(F.col(target.columns[0]).alias("id"), F.lit(True).alias("chosen")).distinct()), "id", "left"
    )
    counted = marked.select(F.coalesce("chosen", F.lit(False)), "text").mapInArrow(run, "feature long, raw long, good long")
    raw, good = np.zeros((2, size))
    for r in counted.groupBy("feature").agg(F.sum("raw").alias("raw"), F.sum("good").alias("good")).toPandas().itertuples():  # `size` rows at most
        raw[r.feature], good[r.feature] = r.raw, r.good
    def gains(part: float) -> np.ndarray:
        usual = part * raw
        ratio = np.log((good + 1) / (usual + 1))
        return np.where((np.abs(good - usual) > CERTAIN * np.sqrt(usual + 1)) & (np.abs(ratio) > np.log(CLEAR)), ratio, 0.0)

    # junk makes all other words rarer in the corpus; measured by a typical word, long documents gain nothing by their length
    order = np.argsort(good / np.maximum(raw, 1))
    reach = np.cumsum(raw[order])
    middle = order[np.searchsorted(reach, reach[-1] / 2)]
    return gains(good[middle] / max(raw[middle], 1))


def resample(
    docs: DataFrame,
    target: DataFrame,
    share: float,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Draw ``share`` of the documents, those like the target first.

    ``target`` holds the ids of good documents, a sample small enough to be
    sent to every task.  Returns a row per row of ``docs``: the id,
    ``log_weight``, ``draw`` (the weight with its seeded Gumbel noise) and
    ``kept``.  Exactly ``round(share * rows)`` documents are kept, unless the
    last ones tie.  A null or empty text has a log weight of 0.  Repeated rows
    are drawn alike; other columns are ignored.
    """
    ratio = log_ratio(docs, target, id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(fold_case=False)
        for batch in batches:
            weights = [np.zeros(0)]
            for _, part, edges in blocks(*utf8(batch.column(1))):
                both, rows = features(part, edges, hasher)
                gains = ratio[both[:, 0]] + np.where(both[:, 1] >= 0, ratio[both[:, 1]], 0)
                weights.append(np.diff(np.concatenate([[0.0], np.cumsum(gains)])[rows]))
            yield pa.record_batch([batch.column(0), pa.array(np.concatenate(weights)), batch.column(2)], ["id", "log_weight", "chance"])

    # uniform in (0, 1) from the upper 53 bits of a hash
    chance = (F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit(seed)), 11) + 0.5) / float(1 << 53)
    kind = docs.schema[id_col].dataType.simpleString()
    weighed = docs.select(id_col, text_col, chance.alias("chance")).mapInArrow(run, f"id {kind}, log_weight double, chance double")
    drawn = cut_lineage(weighed.select("id", "log_weight", (F.col("log_weight") - F.log(-F.log("chance"))).alias("draw")))
    lowest = nth_largest(drawn, "draw", round(share * drawn.count()))
    return drawn.select(F.col("id").alias(id_col), "log_weight", "draw", (F.col("draw") >= lowest).alias("kept"))


def nth_largest(rows: DataFrame, value: str, n: int, bins: int = 4096) -> float:
    """The n-th largest value; infinity for n = 0.

    Counts in equal bins narrow the range until one task can rank what is left.
    """
    if n <= 0:
        return float("inf")
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while True:
        inside = rows.where(F.col(value).between(low, high))
        width = (high - low) / bins
        if width <= 0 or low + width == low:
            return high
        number = F.least(F.floor((F.col(value) - low) / width), F.lit(bins - 1))
        counts = inside.groupBy(number.alias("bin")).agg(F.count("*").alias("n"), F.min(value).alias("low"), F.max(value).alias("high"))
        for r in counts.orderBy(F.desc("bin")).collect():  # `bins` rows at most
            if n <= r.n:
                break
            n -= r.n
        if n == 1 or r.low == r.high:
            return r.high
        if n == r.n:
            return r.low
        low, high = r.low, r.high
