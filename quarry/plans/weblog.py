"""Access-log jobs over the ``access_lines`` table (batch form).

The streaming forms of the same metrics live in ``quarry.streaming.logs`` and
reuse the operators, so batch and stream results agree by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import logs
from quarry.session import work_dir
from quarry.sources.sinks import write_parquet
from quarry.sources.tables import read_table

KEYS = ["file_name", "line_no"]


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "access_lines", ["file_name", "line_no", "line"])


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed records, one per distinct (file_name, line_no)."""
    return logs.parsed_records(_lines(spark, tables_dir), KEYS)


def ingest_access_log(lines: DataFrame, records_path: str, quarantine_path: str) -> DataFrame:
    """Parse distinct lines once, write records and quarantine, return the records table.

    The flagged lines are persisted so both writes share one scan, one
    de-duplicating shuffle and one parse.
    """
    flagged = logs.parse_access_log(lines.dropDuplicates(KEYS)).persist()
    try:
        write_parquet(flagged.where("_ok"), records_path, KEYS + logs.RECORD_COLUMNS)
        write_parquet(flagged.where(~F.col("_ok")), quarantine_path, KEYS + ["line"])
    finally:
        flagged.unpersist()
    return lines.sparkSession.read.parquet(records_path)


def access_log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "access_log_ingest")
    return ingest_access_log(_lines(spark, tables_dir), f"{out}/records", f"{out}/quarantine")


def access_log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.rejected_lines(_lines(spark, tables_dir), KEYS)


def format_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.format_access_log(records(spark, tables_dir), KEYS)


def requests_bytes_by_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.requests_bytes_by_ip(records(spark, tables_dir))


def daily_top_pages(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The most requested pages of each UTC day, and their rank on the day before."""
    return logs.daily_top_pages(records(spark, tables_dir), n)


def window_request_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.window_request_counts(records(spark, tables_dir))


def ip_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.ip_window_counts(records(spark, tables_dir))


def window_distinct_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.window_distinct_ips(records(spark, tables_dir))


def window_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.window_rows(records(spark, tables_dir))


def status_running_counts_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.status_counts(records(spark, tables_dir))


def visitor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits of each IP, separated by pauses of more than half an hour."""
    return logs.visitor_sessions(records(spark, tables_dir))


def daily_distinct_ips_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.daily_distinct_ips_approx(records(spark, tables_dir))


# DuckDB statement of the parsing rule, shared by the log SQL below.
PARSED_RECORDS_SQL = r"""
WITH lines AS (
  SELECT DISTINCT ON (file_name, line_no) file_name, line_no, line FROM access_lines
), shaped AS (
  SELECT file_name, line_no, line,
         regexp_full_match(line, '(?s)([^ ]+) ([^ ]+) ([^ ]+) \[([^\]]*)\] "([^ ]+) ([^ ]+) ([^ ]+)" ([0-9]{3}) ([^ ]+)( .*)?') AS ok_shape,
         regexp_extract(line, '(?s)^([^ ]+) ([^ ]+) ([^ ]+) \[([^\]]*)\] "([^ ]+) ([^ ]+) ([^ ]+)" ([0-9]{3}) ([^ ]+)',
                        ['ip', 'client_identd', 'user_id', 'time_text', 'method', 'endpoint', 'protocol', 'status', 'size']) AS g
  FROM lines
), typed AS (
  SELECT file_name, line_no, line, ok_shape, g.*,
         CASE WHEN regexp_full_match(g.time_text, '[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{1,2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}')
              THEN timezone('UTC', try_strptime(g.time_text, '%d/%b/%Y:%H:%M:%S %z')) END AS ts
  FROM shaped
), flagged AS (
  SELECT *, coalesce(ok_shape AND ts IS NOT NULL AND (size = '-' OR regexp_full_match(size, '[0-9]+')), false) AS ok
  FROM typed
), records AS (
  SELECT file_name, line_no, ip, client_identd, user_id, time_text, method, endpoint, protocol, ts,
         CAST(status AS INTEGER) AS status,
         CASE WHEN size = '-' THEN NULL ELSE TRY_CAST(size AS BIGINT) END AS bytes
  FROM flagged WHERE ok
)
"""

ACCESS_LOG_INGEST_SQL = PARSED_RECORDS_SQL + "SELECT * FROM records"

ACCESS_LOG_REJECTS_SQL = PARSED_RECORDS_SQL + "SELECT file_name, line_no, line FROM flagged WHERE NOT ok"

FORMAT_ACCESS_LOG_SQL = PARSED_RECORDS_SQL + """
SELECT file_name, line_no,
       ip || ' ' || client_identd || ' ' || user_id || ' [' || time_text || '] "' || method || ' ' || endpoint
         || ' ' || protocol || '" ' || CAST(status AS VARCHAR) || ' ' || coalesce(CAST(bytes AS VARCHAR), '-') AS line
FROM records
"""

# Window arithmetic in microseconds since the epoch: sliding windows start at
# 2 s + 4 s k and last 6 s; tumbling windows start at even seconds.
_SLIDING_SQL = """
, us AS (SELECT *, epoch_us(ts) AS t FROM records)
, latest AS (SELECT *, 2000000 + 4000000 * floor((t - 2000000) / 4000000)::BIGINT AS s1 FROM us)
, windowed AS (
  SELECT *, s1 AS s FROM latest
  UNION ALL
  SELECT *, s1 - 4000000 AS s FROM latest WHERE t < s1 + 2000000
)
"""

REQUESTS_BYTES_BY_IP_SQL = PARSED_RECORDS_SQL + """
, us AS (SELECT *, 2000000 * floor(epoch_us(ts) / 2000000)::BIGINT AS s FROM records)
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 2000000) AS window_end, ip,
       count(*) AS requests, sum(bytes)::BIGINT AS bytes
FROM us GROUP BY s, ip
"""

WINDOW_REQUEST_COUNTS_SQL = PARSED_RECORDS_SQL + _SLIDING_SQL + """
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 6000000) AS window_end, count(*) AS requests
FROM windowed GROUP BY s
"""

IP_WINDOW_COUNTS_SQL = PARSED_RECORDS_SQL + _SLIDING_SQL + """
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 6000000) AS window_end, ip, count(*) AS requests
FROM windowed GROUP BY s, ip
"""

WINDOW_DISTINCT_IPS_SQL = PARSED_RECORDS_SQL + _SLIDING_SQL + """
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 6000000) AS window_end,
       count(DISTINCT ip) AS distinct_ips
FROM windowed GROUP BY s
"""

WINDOW_ROWS_SQL = PARSED_RECORDS_SQL + _SLIDING_SQL + """
SELECT file_name, line_no, ip, status, ts, make_timestamp(s) AS window_start,
       make_timestamp(s + 6000000) AS window_end
FROM windowed
"""

HOST_WINDOW_TRAFFIC_SQL = PARSED_RECORDS_SQL + _SLIDING_SQL + """
SELECT split_part(file_name, '/', 2) AS host, make_timestamp(s) AS window_start, make_timestamp(s + 6000000) AS window_end,
       count(*) AS requests, sum(bytes)::BIGINT AS bytes
FROM windowed GROUP BY host, s
"""

VISITOR_SESSIONS_SQL = PARSED_RECORDS_SQL + """
, marked AS (
  SELECT *, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY ip ORDER BY ts)) > 1800000000, false)::INTEGER AS paused
  FROM records
)
, visits AS (SELECT *, sum(paused) OVER (PARTITION BY ip ORDER BY ts) AS visit FROM marked)
SELECT ip, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests, sum(bytes)::BIGINT AS bytes,
       count(*) FILTER (status >= 400) AS errors,
       arg_min(endpoint, (ts, file_name, line_no)) AS entry_endpoint, arg_max(endpoint, (ts, file_name, line_no)) AS exit_endpoint
FROM visits GROUP BY ip, visit
"""

STATUS_RUNNING_COUNTS_SQL = PARSED_RECORDS_SQL + """
SELECT status, count(*) AS requests FROM records GROUP BY status
"""

DAILY_TOP_PAGES_SQL = PARSED_RECORDS_SQL + """
, pages AS (
  SELECT CAST(ts AS DATE) AS day, split_part(endpoint, '?', 1) AS page, count(*) AS requests, count(DISTINCT ip) AS visitors,
         count(*) FILTER (WHERE status >= 400) AS errors, sum(bytes)::BIGINT AS bytes
  FROM records GROUP BY ALL
)
, ranked AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY requests DESC, page)::INTEGER AS rank FROM pages)
SELECT r.day, r.rank, r.page, r.requests, r.visitors, r.errors, r.bytes, b.rank AS previous_rank
FROM ranked r LEFT JOIN ranked b ON b.page = r.page AND b.day = r.day - 1 WHERE r.rank <= 10
"""

LOG_ERROR_LINES_SQL = """
SELECT file_name, line_no, line FROM access_lines WHERE contains(line, 'error')
"""
