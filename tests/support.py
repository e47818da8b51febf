"""Comparison helpers: a Spark result against DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = [
    "access_lines", "ratings", "titles", "auctions", "survey_answers", "trial_counts",
    "growth_records", "label_lines", "image_files", "mask_scores", "people_records",
    "prose_lines",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def norm(value, places: int = 6):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, places) + 0.0
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, places) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def normalised(rows, places: int = 6):
    return sorted((tuple(norm(v, places) for v in r) for r in rows), key=_key)


def assert_same(df, sql: str, tables_dir: str, places: int = 6) -> int:
    """Assert equal multisets of rows (doubles rounded); returns the row count."""
    got = normalised(df.collect(), places)
    want = normalised(duck(tables_dir).sql(sql).fetchall(), places)
    assert len(got) == len(want), (len(got), len(want))
    if got != want:
        only_got = [r for r in got if r not in set(want)][:3]
        only_want = [r for r in want if r not in set(got)][:3]
        raise AssertionError(f"rows differ: spark-only {only_got} sql-only {only_want}")
    assert [f for f in df.columns] == [d[0] for d in duck(tables_dir).sql(sql).description]
    return len(got)
