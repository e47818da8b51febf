"""Access-log parsing and windowed metrics against their SQL statements."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import Row

from quarry.operators import logs
from quarry.plans import weblog
from tests.support import assert_same

CASES = [
    (weblog.daily_top_pages, weblog.DAILY_TOP_PAGES_SQL),
    (weblog.access_log_ingest, weblog.ACCESS_LOG_INGEST_SQL),
    (weblog.access_log_rejects, weblog.ACCESS_LOG_REJECTS_SQL),
    (weblog.format_access_log, weblog.FORMAT_ACCESS_LOG_SQL),
    (weblog.requests_bytes_by_ip, weblog.REQUESTS_BYTES_BY_IP_SQL),
    (weblog.window_request_counts, weblog.WINDOW_REQUEST_COUNTS_SQL),
    (weblog.ip_window_counts, weblog.IP_WINDOW_COUNTS_SQL),
    (weblog.window_distinct_ips, weblog.WINDOW_DISTINCT_IPS_SQL),
    (weblog.window_rows, weblog.WINDOW_ROWS_SQL),
    (weblog.visitor_sessions, weblog.VISITOR_SESSIONS_SQL),
    (weblog.status_running_counts_batch, weblog.STATUS_RUNNING_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_log_jobs_match_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)


def test_single_digit_hour_and_dash_size(spark):
    line = '10.0.0.1 - ann [03/Feb/2020:7:05:09 -0500] "GET /a HTTP/1.1" 304 -'
    df = spark.createDataFrame([Row(file_name="f", line_no=1, line=line)])
    rec = logs.parsed_records(df).collect()[0]
    assert rec.ts == datetime.datetime(2020, 2, 3, 12, 5, 9)
    assert rec.status == 304 and rec.bytes is None
    again = logs.parsed_records(logs.format_access_log(logs.parsed_records(df), ["file_name", "line_no"]))
    assert again.collect()[0].ts == rec.ts


def test_rejects_partition_the_input(spark):
    # Made-up lines for the test: one good, then junk of several kinds.
    lines = [
        '1.2.3.4 - - [01/Mar/2026:10:00:00 +0000] "GET / HTTP/1.1" 200 12 "ref" "agent"',
        "",
        "#Fields: date time",
        '1.2.3.4 - - [01/Mar/2026:25:00:00 +0000] "GET / HTTP/1.1" 200 12',
        '1.2.3.4 - - [01/Mar/2026:10:00:00 +0000] "GET / HTTP/1.1" 200 1x2',
        '1.2.3.4 - - 01/Mar/2026:10:00:00 +0000] "GET / HTTP/1.1" 200 12',
        "\x00\x01 bytes",
    ]
    df = spark.createDataFrame([Row(file_name="f", line_no=i, line=t) for i, t in enumerate(lines)])
    parsed, rejects = logs.split_malformed(df, ["file_name", "line_no"])
    assert [r.line_no for r in parsed.collect()] == [0]
    assert sorted(r.line_no for r in rejects.collect()) == [1, 2, 3, 4, 5, 6]


def test_sliding_windows_example(spark):
    base = datetime.datetime(1970, 1, 1)
    df = spark.createDataFrame(
        [Row(ts=base + datetime.timedelta(seconds=s), ip="a") for s in range(12)]
    )
    got = {
        (r.window_start - base).total_seconds(): r.requests
        for r in logs.window_request_counts(df).collect()
    }
    assert got == {-2: 4, 2: 6, 6: 6, 10: 2}


def test_daily_distinct_ips_close_to_exact(spark, small):
    recs = weblog.records(spark, small)
    exact = {r.day: r.n for r in recs.selectExpr("to_date(ts) day", "ip").distinct()
             .groupBy("day").count().withColumnRenamed("count", "n").collect()}
    approx = {r.day: r.distinct_ips for r in weblog.daily_distinct_ips_approx(spark, small).collect()}
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        if n < 100:
            assert approx[day] == n
        else:
            assert abs(approx[day] - n) <= 0.05 * n


def test_visits_end_after_half_an_hour(spark):
    """A pause of exactly 30 minutes does not end a visit; one second more does."""
    start = datetime.datetime(2026, 3, 1, 10, 20)
    seconds = [0, 1800, 1800, 3601, 3602]
    df = spark.createDataFrame([
        Row(file_name="f", line_no=k, ip="a", ts=start + datetime.timedelta(seconds=s), status=404 if k == 1 else 200,
            bytes=None if k > 2 else 10, endpoint=f"/{k}") for k, s in enumerate(seconds)
    ], "file_name string, line_no int, ip string, ts timestamp, status int, bytes bigint, endpoint string")
    got = sorted(logs.visitor_sessions(df).collect(), key=lambda r: r.session_start)
    assert [(r.requests, r.bytes, r.errors, r.entry_endpoint, r.exit_endpoint) for r in got] == [
        (3, 30, 1, "/0", "/2"), (2, None, 0, "/3", "/4")]
    assert got[0].session_end == start + datetime.timedelta(seconds=1800)
