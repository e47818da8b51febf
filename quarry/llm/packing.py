"""Packing documents into sequences of fixed length.

Only lengths matter to a packing, and there are no more different lengths than
a sequence has tokens.  So the corpus is tokenised and its lengths counted on
the cluster, the counts are packed, and every piece finds its place from its
length and its number among the pieces of that length.

The counts are first reduced by dominance: where one set of pieces is provably
no worse than any other way to fill a sequence around its longest piece, it is
fixed for good.  What is left is packed by best fit, longest first.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.textbytes import texts
from quarry.session import cut_lineage

VOCABULARY = "byte_bpe_50k.tiktoken"
#: The same vocabulary for a slower tokenizer, which takes any text.
ANY_TEXT = "byte_bpe_50k.json"
#: How the vocabulary's tokenizer splits text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPECIAL = "<|endoftext|>"


class Run(NamedTuple):
    """``count`` pieces of one length, ``each`` of them side by side in successive sequences."""

    length: int
    count: int
    sequence: int
    each: int
    offset: int


def dominant(left: np.ndarray, longest: int, capacity: int) -> tuple[int, int] | None:
    """The fixed company of a piece of length ``longest``: (partner's length or 0, how many such sets).

    None if no set of one or two pieces dominates all others.  ``left[n]``
    counts the pieces of length n.
    """
    room = capacity - longest
    others = left.copy()
    others[longest] -= 1
    fitting = np.flatnonzero(others[: room + 1])
    if not len(fitting):
        return 0, int(left[longest])
    partner = int(fitting[-1])
    smallest = np.repeat(fitting[:3], np.minimum(others[fitting[:3]], 3))[:3]
    sure = partner == room or len(smallest) < 2 or smallest[:2].sum() > room
    if not sure and (len(smallest) < 3 or smallest.sum() > room):  # two more pieces fit at most
        mates = np.array([fitting[np.searchsorted(fitting, room - n, "right") - 1] if n + fitting[0] <= room else -n for n in fitting])
        single = (mates == fitting) & (others[fitting] < 2)
        sure = not single.any() and partner >= (mates + fitting).max()
    if not sure:
        return None
    return partner, int(left[longest] // 2 if partner == longest else min(left[longest], left[partner]))


def pack(counts: np.ndarray, capacity: int) -> list[Run]:
    """Place ``counts[n]`` pieces of each length n in as few sequences as it can."""
    left, runs, used = counts.astype(np.int64), [], 0
    changed = True
    while changed:
        changed = False
        for longest in np.flatnonzero(left)[::-1].tolist():
            while left[longest] and (found := dominant(left, longest, capacity)):
                partner, sets = found
                runs.append(Run(longest, sets, used, 1, 0))
                left[longest] -= sets
                if partner:
                    runs.append(Run(partner, sets, used, 1, longest))
                    left[partner] -= sets
                used += sets
                changed = True

    open_: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: (first sequence, how many)
    for length in np.flatnonzero(left)[::-1].tolist():
        count = int(left[length])
        while count:
            room = min((r for r, some in open_.items() if r >= length and some), default=capacity)
            each = room // length
            if open_[room]:
                first, many = open_[room].pop()
            else:
                first, many = used, -(-count // each)
                used += many
            full = min(many, count // each)
            if full:
                runs.append(Run(length, full * each, first, each, capacity - room))
                open_[room - each * length].append((first, full))
                count -= full * each
            if full < many and count:
                runs.append(Run(length, count, first + full, count, capacity - room))
                open_[room - count * length].append((first + full, 1))
                count, full = 0, full + 1
            if full < many:
                open_[room].append((first + full, many - full))
    return runs


def read_ranks(folder: str) -> dict[bytes, int]:
    with open(os.path.join(folder, VOCABULARY), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def cut_pieces(docs: DataFrame, tokenizer_dir: str, capacity: int, end_id: int, id_col: str, text_col: str, with_ids: bool) -> DataFrame:
    """Tokenise each document and cut it into pieces of at most ``capacity`` tokens.

    ``task`` and ``nth`` number the pieces of each length within a task.
    """
    names = ["id", "piece", "start", "length", "ids_crc32", "task", "nth", *(["ids"] if with_ids else [])]
    ranks = read_ranks(tokenizer_dir)
    with open(os.path.join(tokenizer_dir, ANY_TEXT), encoding="utf-8") as file:
        any_text = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken
        from tokenizers import Tokenizer

        def encode(text: str) -> np.ndarray:
            try:
                return encoding.encode_to_numpy(text, allowed_special="all")
            except ValueError:  # runs of white space may be too long to split
                return np.array(Tokenizer.from_str(any_text).encode(text, add_special_tokens=False).ids, np.uint32)

        encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})
        seen, task = [0] * (capacity + 1), TaskContext.get().partitionId()
        for batch in batches:
            rows, pieces = [], []
            for row, text in enumerate(texts(batch.column(1))):
                ids = np.append(encode(text.decode()), np.uint32(end_id)).astype("<u4")
                start = 0
                for piece, end in enumerate(range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)):
                    part = ids[start:end]
                    pieces.append((piece, start, len(part), zlib.crc32(part.tobytes()), task, seen[len(part)], *([part] if with_ids else [])))
                    rows.append(row)
                    seen[len(part)] += 1
                    start = end
            columns = list(zip(*pieces)) or [()] * (len(names) - 1)
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int32())]
            yield pa.record_batch([batch.column(0).take(pa.array(rows, pa.int64())), *map(pa.array, columns, kinds)], names)

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, piece int, start long, length long, ids_crc32 long, task int, nth long" + ", ids array<int>" * with_ids
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def pack_documents(
    docs: DataFrame, tokenizer_dir: str, capacity: int = 1024, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    A document is its tokens and ``end_id``; only one longer than a sequence is
    cut, and then all pieces but the first are full.  Returns a row per piece:
    the id, ``piece`` (from 0), ``start`` (the document's tokens before it),
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers),
    ``sequence_id`` and ``offset`` there, and with ``with_ids`` the ``ids``.
    Offsets leave no gaps.  A null or empty text is the one token ``end_id``.
    Repeated rows are packed each on its own; other columns are ignored.
    """
    pieces = cut_lineage(cut_pieces(docs, tokenizer_dir, capacity, end_id, id_col, text_col, with_ids))
    by_task = pieces.groupBy("length", "task").count()
    counts = np.zeros(capacity + 1, np.int64)
    for r in by_task.groupBy("length").agg(F.sum("count").alias("n")).collect():  # at most `capacity` rows
        counts[r.length] = r.n
    placed, rows = [0] * (capacity + 1), []
    for r in pack(counts, capacity):  # a few runs for each length, whatever the size of the corpus
        rows.append((r.length, placed[r.length], placed[r.length] + r.count, r.sequence, r.each, r.offset))
        placed[r.length] += r.count
    runs = docs.sparkSession.createDataFrame(rows, "length long, low long, high long, sequence long, each long, first_offset long")

    tasks = Window.partitionBy("length").orderBy("task")
    first = by_task.withColumn("first", F.sum("count").over(tasks) - F.col("count")).drop("count")
    number = F.col("first") + F.col("nth")
    numbered = pieces.join(first, ["length", "task"]).withColumn("number", number).alias("p")
    here = (F.col("p.length") == F.col("r.length")) & (F.col("number") >= F.col("low")) & (F.col("number") < F.col("high"))
    return numbered.join(F.broadcast(runs).alias("r"), here).select(
        F.col("id").alias(id_col), "piece", "start", "p.length", "ids_crc32", *(["ids"] if with_ids else []),
        (F.col("sequence") + F.floor((F.col("number") - F.col("low")) / F.col("each"))).alias("sequence_id"),
        (F.col("first_offset") + (F.col("number") - F.col("low")) % F.col("each") * F.col("p.length")).alias("offset"),
    )
