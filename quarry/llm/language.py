"""Language identification: known words first, then shorter and shorter n-grams.

The model holds, for each language, log frequencies of words and of character
n-grams.  A known word counts by its own frequency.  An unseen word counts by
its n-grams of the greatest length of which the model knows any.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.textbytes import WordHasher, blocks, utf8, word_spans
from quarry.session import cut_lineage

UNKNOWN = "und"
LONGEST = 4

#: Digits, punctuation, white space and control characters of ASCII stand between words.
_LETTERS = np.zeros(256, np.uint8)
_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1


class Model(NamedTuple):
    """``keys`` are sorted hashes of words and n-grams; ``logs`` has their log frequency in each language."""

    languages: list[str]
    keys: np.ndarray
    logs: np.ndarray

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Row of each hash in ``logs``, -1 where unknown."""
        if not len(self.keys):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[at] == hashes, at, -1)


def _salted(hashes: np.ndarray, length: int) -> np.ndarray:
    """Keep words (length 0) and n-grams of each length apart."""
    return hashes ^ np.uint64(length * 0x9E3779B97F4A7C15 % (1 << 64))


class _Reader:
    """Words and n-grams of a block of documents."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, hasher: WordHasher):
        self.data, self.hasher = data, hasher
        self.starts, self.ends, self.rows = word_spans(data, offsets, _LETTERS)
        self.words = _salted(hasher(data, self.starts, self.ends), 0)
        self.chars = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))  # where characters start

    def grams(self, words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the n-grams inside the given words, and which word each is of."""
        first = np.searchsorted(self.chars, self.starts[words])
        many = np.maximum(np.searchsorted(self.chars, self.ends[words]) - first - length + 1, 0)
        word = np.repeat(np.arange(len(words)), many)
        at = np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())
        return _salted(self.hasher(self.data, self.chars[at], self.chars[at + length]), length), word


def fit_languages(docs: DataFrame, sample: int = 20_000, entries: int = 50_000, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> Model:
    """Learn from at most ``sample`` documents with a text and a language, chosen by a hash of their id.

    The model keeps the ``entries`` most frequent words and n-grams of each
    language, so a rare language keeps as many as a common one.  Repeated rows
    count each time; languages need no letters in common with others.
    """
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna(subset=["text", "lang"])
    chosen = known.select("id").orderBy(F.xxhash64("id"), "id").limit(sample).distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(fold_case=True)
        for batch in batches:
            codes = batch.column(0).dictionary_encode()
            numbers = codes.indices.to_numpy(zero_copy_only=False)
            for row, part, edges in blocks(*utf8(batch.column(1))):
                reader = _Reader(part, edges, hasher)
                lang = np.repeat(numbers[row : row + len(edges) - 1], np.diff(reader.rows))
                every = np.arange(len(lang))
                for length in range(LONGEST + 1):
                    keys, word = reader.grams(every, length) if length else (reader.words, every)
                    for code in np.unique(lang):
                        found, times = np.unique(keys[lang[word] == code], return_counts=True)
                        name = codes.dictionary[int(code)].as_py()
                        yield pa.record_batch({"lang": pa.array([name] * len(found), pa.string()), "length": pa.array([length] * len(found), pa.int32()), "key": found.view(np.int64), "times": times})

    counts = known.join(F.broadcast(chosen), "id").select("lang", "text").mapInArrow(run, "lang string, length int, key long, times long")
    counts = counts.groupBy("lang", "length", "key").agg(F.sum("times").alias("times"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("times"), "length", "key"))
    counts = cut_lineage(counts)
    frequent = counts.withColumn("place", place).where(F.col("place") <= entries).select("length", "key").distinct()
    by_lang = F.map_from_entries(F.collect_list(F.struct("lang", "times"))).alias("by_lang")
    best = counts.join(frequent, ["length", "key"], "left_semi").groupBy("length", "key").agg(by_lang).collect()
    languages = sorted({lang for r in best for lang in r.by_lang})
    times = np.array([[r.by_lang.get(lang, 0) for lang in languages] for r in best], float).reshape(len(best), len(languages))
    lengths = np.array([r.length for r in best])
    logs = np.zeros_like(times)
    for length in range(LONGEST + 1):
        here = times[lengths == length] + 0.1
        logs[lengths == length] = np.log(here / here.sum(axis=0))
    keys = np.array([r.key for r in best], np.int64).view(np.uint64)
    order = np.argsort(keys)
    return Model(languages, keys[order], logs[order])


def score_rows(data: np.ndarray, offsets: np.ndarray, model: Model, hasher: WordHasher) -> np.ndarray:
    """Sum of log frequencies for each row and language."""
    if not len(model.keys):
        return np.zeros((len(offsets) - 1, len(model.languages)))
    reader = _Reader(data, offsets, hasher)
    at = model.find(reader.words)
    points = np.where((at >= 0)[:, None], model.logs[at], 0.0)
    unseen = np.flatnonzero(at < 0)
    for length in range(LONGEST, 0, -1):
        keys, word = reader.grams(unseen, length)
        at = model.find(keys)
        word, at = word[at >= 0], at[at >= 0]
        many = np.bincount(word, minlength=len(unseen))
        hit = many > 0
        for k in range(len(model.languages)):
            points[unseen[hit], k] = np.bincount(word, model.logs[at, k], len(unseen))[hit] / many[hit]
        unseen = unseen[~hit]
    return np.diff(np.vstack([np.zeros(len(model.languages)), np.cumsum(points, axis=0)])[reader.rows], axis=0)


def identify_languages(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict every document's language from its text.

    Returns a row per row of ``docs``: the id, ``lang_pred`` (one of the
    model's languages) and ``score``, its probability with all languages
    equally likely beforehand.  ``lang_pred`` is ``und`` and the score 0 where
    the text is null or has no letter, or the model has no language.  Of equal
    scores the first language in the alphabet wins.  Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(fold_case=True)
        for batch in batches:
            names: list[str] = []
            chances: list[float] = []
            for _, part, edges in blocks(*utf8(batch.column(1))):
                points = score_rows(part, edges, model, hasher)
                letters = np.add.reduceat(np.append(((part | 32) >= 97) & ((part | 32) <= 122), False), edges[:-1]) * (np.diff(edges) > 0)
                for k, row in enumerate(points):
                    if len(row) and (letters[k] or any(map(str.isalpha, part[edges[k] : edges[k + 1]].tobytes().decode()))):
                        best = int(row.argmax())
                        names.append(model.languages[best])
                        chances.append(float(1 / np.exp(row - row[best]).sum()))
                    else:
                        names.append(UNKNOWN)
                        chances.append(0.0)
            yield pa.record_batch([batch.column(0), pa.array(names, pa.string()), pa.array(chances, pa.float64())], ["id", "lang_pred", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)
