"""Stream jobs, stopped and restarted, against the batch results of the same tables."""

from __future__ import annotations

import pytest

from quarry.plans import ratings, streams, weblog
from tests.support import assert_same


@pytest.mark.parametrize("name,sql", [
    ("access_log_stream_restart", weblog.ACCESS_LOG_INGEST_SQL),
    ("status_running_counts", weblog.STATUS_RUNNING_COUNTS_SQL),
    ("log_error_lines_stream", weblog.LOG_ERROR_LINES_SQL),
    ("window_rows_stream", weblog.WINDOW_ROWS_SQL),
    ("weblog_stream_job", weblog.IP_WINDOW_COUNTS_SQL),
    ("host_traffic_stream_job", weblog.HOST_WINDOW_TRAFFIC_SQL),
    ("ratings_incremental_merge", ratings.RATINGS_CLEAN_SQL),
])
def test_streams_equal_batch(spark, tiny, name, sql):
    assert assert_same(getattr(streams, name)(spark, tiny), sql, tiny)


def test_late_data_counts_bounded_by_batch(spark, tiny):
    late = {r.window_start: r.requests for r in streams.window_counts_late_data(spark, tiny).collect()}
    full = {r.window_start: r.requests for r in weblog.window_request_counts(spark, tiny).collect()}
    assert late and set(late) <= set(full)
    assert all(late[w] <= full[w] for w in late)


def test_text_folders_hold_window_counts(spark, tiny):
    rows = streams.ip_window_counts_to_text(spark, tiny).collect()
    assert rows and all(r.folder.startswith("ipcounts-") and r.folder.endswith(".txt") for r in rows)
    assert all(len(r.line.split("\t")) == 4 and int(r.line.split("\t")[3]) >= 1 for r in rows)


def test_hook_finds_busy_addresses(spark, tiny):
    rows = streams.log_batch_hook(spark, tiny).collect()
    assert "203.0.113.77" in {r.ip for r in rows}
