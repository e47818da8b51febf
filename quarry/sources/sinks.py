"""Sinks: Parquet tables, text files, document stores and per-batch text folders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_parquet(
    df: DataFrame, path: str, columns: Sequence[str] | None = None, mode: str = "errorifexists"
) -> str:
    """Write ``columns`` of ``df`` as Parquet.

    By default an existing folder is an error; pass ``mode="overwrite"`` where
    replacing earlier output is intended.
    """
    (df.select(*columns) if columns else df).write.mode(mode).parquet(path)
    return path


def write_text(
    df: DataFrame, path: str, columns: Sequence[str], sep: str = "\t", mode: str = "errorifexists"
) -> str:
    """One text line per row: the columns joined by ``sep``."""
    line = F.concat_ws(sep, *[F.col(c).cast("string") for c in columns])
    df.select(line.alias("value")).write.mode(mode).text(path)
    return path


def append_documents(
    df: DataFrame,
    target: str,
    fmt: str = "json",
    options: dict[str, str] | None = None,
) -> str:
    """Append every row as one document to a document store.

    ``fmt="json"`` appends JSON documents to a folder.  A connector format such
    as ``"mongodb"`` takes its connection settings in ``options`` and needs its
    package on the cluster's class path.
    """
    writer = df.write.format(fmt).mode("append").options(**(options or {}))
    if fmt in ("json", "parquet", "orc"):
        writer.save(target)
    else:
        writer.save()
    return target


def batch_text_folder(prefix: str, batch_time: str, suffix: str | None) -> str:
    """Folder name of one micro-batch: ``prefix-<time>[.suffix]``."""
    name = f"{prefix}-{batch_time}"
    return f"{name}.{suffix}" if suffix else name
