"""Exact duplicates by recipes of content-defined chunks.

Each text is cut where its own bytes say so, and a chunk is known by a
128-bit identifier.  The identifiers are verified: all distinct chunks are
brought together once, and no two may share one.  A document is then only its
recipe, the ordered list of identifiers, and equal recipes mean equal texts.
Long documents are never moved again.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.textbytes import texts
from quarry.session import cut_lineage

MIN_CHUNK, MAX_CHUNK = 1 << 10, 1 << 16
#: A cut follows eight bytes whose product has this many leading zero bits.
CUT_BITS = 12

_TO_SPACE = bytes(32 if b in b"\t\n\v\f\r" else b for b in range(256))


def normalise(text: bytes) -> bytes:
    """The text with each run of white space (space, tab to carriage return) as one space."""
    text = text.translate(_TO_SPACE)
    while b"  " in text:
        text = text.replace(b"  ", b" ")
    return text


def cut(text: bytes) -> list[bytes]:
    """Chunks of a text; the cuts depend only on its bytes."""
    if len(text) <= 2 * MIN_CHUNK:
        return [text] if text else []
    places = []
    for shift in range(8):
        eight = np.frombuffer(text, "<u8", (len(text) - shift) // 8, shift)
        found = np.flatnonzero((eight * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - CUT_BITS) == 0)
        places.append(found * 8 + shift + 8)
    chunks, start = [], 0
    for end in [*np.sort(np.concatenate(places)).tolist(), len(text)]:
        while end - start > MAX_CHUNK:
            chunks.append(text[start : start + MAX_CHUNK])
            start += MAX_CHUNK
        if end - start >= MIN_CHUNK or end == len(text) > start:
            chunks.append(text[start:end])
            start = end
    return chunks


def identifier(chunk: bytes, salt: int) -> bytes:
    return hashlib.blake2b(chunk, digest_size=16, salt=salt.to_bytes(16, "little")).digest()


def _chunks(salt: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {c for text in texts(batch.column(0)) for c in cut(normalise(text))}
            for part in itertools.batched(found, 1000):
                yield pa.record_batch({"chunk_id": [identifier(c, salt) for c in part], "chunk": list(part)})

    return run


def _recipes(salt: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, recipes = [], []
            for text in map(normalise, texts(batch.column(1))):
                digests.append(hashlib.sha256(text).hexdigest())
                recipes.append(b"".join(identifier(c, salt) for c in cut(text)))
            yield pa.record_batch({"id": batch.column(0), "text_sha256": pa.array(digests, pa.string()), "recipe": pa.array(recipes, pa.binary())})

    return run


def _all_distinct(docs: DataFrame, text: str, salt: int) -> bool:
    """Whether no two distinct chunks of the corpus share an identifier."""
    chunks = docs.select(text).mapInArrow(_chunks(salt), "chunk_id binary, chunk binary").distinct()
    most = chunks.groupBy("chunk_id").count().agg(F.max("count")).first()[0]
    return (most or 0) <= 1


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are equal but for the length of white-space runs.

    Returns one row per row of ``docs``: the id, ``keep_id`` (the group's
    smallest id, whose row stays), ``group_size``, ``kept`` and
    ``text_sha256`` of the normalised text.  A null text counts as empty, and
    empty texts are equal.  Rows that repeat an id are one document: they stay
    or go together, and each counts in ``group_size``.  A row without an id
    stays only if no row of its group has one.  Other columns are ignored; an
    empty table gives an empty result.
    """
    salt = next(s for s in itertools.count() if _all_distinct(docs, text_col, s))
    kind = docs.schema[id_col].dataType.simpleString()
    recipes = cut_lineage(
        docs.select(id_col, text_col).mapInArrow(_recipes(salt), f"id {kind}, text_sha256 string, recipe binary")
    )
    groups = recipes.groupBy("recipe").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1")
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return recipes.join(groups, "recipe", "left").select(
        F.col("id").alias(id_col),
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"),
        "text_sha256",
    )
