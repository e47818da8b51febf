"""Quality rules: boosted trees over statistics of each document.

A few statistics describe how a text is written: symbols, shouting, repeated
lines and phrases.  Two fixed limits reject the plain cases.  Trees fitted on
labelled documents judge the rest; more repetition or symbols can never
improve a document's score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.llm.boosting import Trees, fit_trees
from quarry.llm.textbytes import texts

WINDOW = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Features of the trees and how each may move the score: up (1), down (-1) or freely (0).
FEATURES = {
    "words": 0, "word_length": 0, "symbols": -1, "dup_lines": -1, "repeated": -1,
    "distinct": 0, "capitals": -1, "digits": 0, "exclamations": -1,
}

_SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\v\f\r"
_CAPITALS = bytes(range(65, 91))
_FOLLOWERS = bytes(range(128, 192))


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words stand in a run of ``window`` words that occurs twice or more."""
    grams = list(zip(*(words[k:] for k in range(window))))
    if len(set(grams)) == len(grams):
        return 0
    times = Counter(grams)
    count, covered = 0, 0
    for at, gram in enumerate(grams):
        if times[gram] > 1:
            count += at + window - max(at, covered)
            covered = at + window
    return count


def statistics(text: bytes) -> tuple[list[int], list[float]]:
    """The counts named in ``COUNTS``, and the values of ``FEATURES``."""
    words = text.split()  # white space of bytes: space, tab to carriage return
    chars = len(text.translate(None, _SPACES + _FOLLOWERS))
    symbols = len(text) - len(text.translate(None, _SYMBOLS))
    lines = [line for line in text.split(b"\n") if line.strip()]
    duplicates = len(lines) - len(set(lines))
    repeated = repeated_words(words)
    n, m = max(len(words), 1), max(chars, 1)
    share = lambda of: (len(text) - len(text.translate(None, of))) / m
    return [len(words), chars, symbols, duplicates, repeated], [
        float(len(words)), chars / n, symbols / m, duplicates / max(len(lines), 1), repeated / n,
        len(set(words)) / n, share(_CAPITALS), share(b"0123456789"), share(b"!"),
    ]


def base_failed(n_words: np.ndarray, n_repeat_words: np.ndarray) -> np.ndarray:
    """Too few words, or over a fifth of them repeated."""
    return (n_words < 10) | (100 * n_repeat_words > 20 * n_words)


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", sample: int = 20_000) -> Trees:
    """Fit the trees on at most ``sample`` labelled documents, chosen by a hash of their id.

    ``labels`` has the id and 1 for good, 0 for bad; rows with a null are left out.
    """
    chosen = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
        .orderBy(F.xxhash64("id"), "id", "label").limit(sample)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [statistics(text)[1] for text in texts(batch.column(1))]
            yield pa.record_batch([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["label", "features"])

    joined = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")  # at most `sample` ids
    found: pd.DataFrame = joined.select("label", "text").mapInArrow(run, "label int, features array<double>").toPandas()
    order = sorted(range(len(found)), key=lambda k: (*found.features[k], found.label[k]))  # the same trees whatever order rows arrive in
    table = np.array([found.features[k] for k in order], float).reshape(-1, len(FEATURES))
    return fit_trees(table, found.label.to_numpy(float)[order], list(FEATURES.values()))


def judge_quality(docs: DataFrame, trees: Trees, text_col: str = "text", cutoff: float = 0.5) -> DataFrame:
    """Add the verdict to every document.

    Returns all columns of ``docs`` and one more, ``quality``: a struct of the
    counts in ``COUNTS``, ``base_failed``, ``score`` (0 to 1) and ``kept``.
    A document is kept if it passes the fixed limits and scores at least
    ``cutoff``.  A null or empty text has no words and fails.  Each row is
    judged on its own, so repeated rows get equal verdicts.  A column that is
    already called ``quality`` is replaced.
    """
    fields = [*((c, pa.int64()) for c in COUNTS), ("base_failed", pa.bool_()), ("score", pa.float64()), ("kept", pa.bool_())]
    names = [c for c in docs.columns if c != "quality"]
    at = names.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [statistics(text) for text in texts(batch.column(at))]
            counts = np.array([c for c, _ in found], np.int64).reshape(-1, len(COUNTS))
            score = trees.score(np.array([f for _, f in found], float).reshape(-1, len(FEATURES)))
            failed = base_failed(counts[:, 0], counts[:, 4])
            verdict = pa.StructArray.from_arrays(
                [*map(pa.array, counts.T), pa.array(failed), pa.array(score), pa.array(~failed & (score >= cutoff))], fields=[pa.field(*f) for f in fields]
            )
            yield pa.record_batch([*batch.columns, verdict], [*names, "quality"])

    added = ", ".join(f"{c} bigint" for c in COUNTS) + ", base_failed boolean, score double, kept boolean"
    schema = docs.select(*names).schema.add("quality", StructType.fromDDL(added))
    return docs.select(*names).mapInArrow(run, schema)
