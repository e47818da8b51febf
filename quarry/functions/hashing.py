"""Portable seeded randomness.

``h(t)`` is the first 8 hex digits of the MD5 of the UTF-8 text ``t`` read as
an unsigned 32-bit integer.  Ordering rows by ``(h(seed ':' key), key)`` gives
a random order that depends only on the seed and the key, never on how the
data is partitioned or on task retries, and that SQL engines can reproduce.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def h(text: Column) -> Column:
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def seeded_key(seed: int | str, *parts: Column | str) -> Column:
    """``h(seed ':' part1 ':' part2 ...)`` with ids written in decimal."""
    cols = [F.lit(str(seed))] + [
        (F.col(p) if isinstance(p, str) else p).cast("string") for p in parts
    ]
    return h(F.concat_ws(":", *cols))


def sql_h(text_sql: str) -> str:
    """The same hash in DuckDB SQL."""
    return f"('0x' || md5({text_sql})[1:8])::BIGINT"
