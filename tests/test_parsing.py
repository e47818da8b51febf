"""Texts that look right but for something at their end, and tails of large distributions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from quarry.operators import logs
from quarry.plans import recommend
from quarry.sources.text import json_object


def test_json_with_text_behind_the_object(spark):
    payloads = ['{"name":"A","age":3}', '{"name":"A","age":3} junk', '{"a":1},{"b":2}', '{"a":1}]', "[1]", '{"a":', " {} ", None]
    rows = spark.createDataFrame([(k, p) for k, p in enumerate(payloads)], "k int, payload string")
    assert [r.k for r in rows.where(json_object(F.col("payload")).isNotNull()).orderBy("k").collect()] == [0, 6]


def test_log_size_with_line_ending(spark):
    line = '10.0.0.1 - - [02/Mar/2026:12:00:01 +0000] "GET / HTTP/1.1" 200 12'
    rows = spark.createDataFrame([(k, line + end) for k, end in enumerate(["", "\r", "\n", " x\r"])], "k int, line string")
    assert [r.k for r in logs.parse_access_log(rows).where("_ok").orderBy("k").collect()] == [0, 3]


def test_low_rank_takes_long_ids(spark, tiny, monkeypatch):
    big = 1 << 40
    rows = [(big + u, big + i, float(1 + (u * i) % 5)) for u in range(30) for i in range(20) if (u + i) % 4]
    ratings = spark.createDataFrame(rows, "user_id long, item_id long, rating double")
    monkeypatch.setattr(recommend.PR, "active", lambda *_: ratings)
    found = recommend.low_rank_recommendations(spark, tiny)
    assert dict(found.dtypes)["user_id"] == dict(found.dtypes)["item_id"] == "bigint"
    got = [(r.user_id, r.item_id) for r in found.collect()]
    assert got and {u for u, _ in got} <= {u for u, _, _ in rows} and not set(got) & {(u, i) for u, i, _ in rows}
    monkeypatch.setattr(recommend.PR, "active", lambda *_: ratings.limit(0))
    assert recommend.low_rank_recommendations(spark, tiny).count() == 0
