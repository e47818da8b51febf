"""Web-server access logs: parsing, quarantine, rendering and windowed metrics.

A line is ``IP IDENT USER [time] "METHOD ENDPOINT PROTOCOL" STATUS SIZE``,
optionally followed by more text (referrer and agent).  The time reads as
``dd/Mon/yyyy:H:mm:ss +zzzz`` with a one- or two-digit hour and is stored as a
UTC instant.  A size of ``-`` means no body (null bytes).

Everything here is column expressions, so the same functions serve batch
DataFrames and streaming ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.operators.ranking import positions

# Whole-line shape: three space-free fields, a bracketed time, a quoted request
# of three space-free parts, a three-digit status and a space-free size, then
# optionally a space and anything.
LINE_PATTERN = (
    r'(?s)^([^ ]+) ([^ ]+) ([^ ]+) \[([^\]]*)\] "([^ ]+) ([^ ]+) ([^ ]+)" '
    r"([0-9]{3}) ([^ ]+)(?: .*)?\z"
)
TIME_SHAPE = r"^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{1,2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\z"
TIME_FORMAT = "dd/MMM/yyyy:H:mm:ss Z"

TEXT_FIELDS = ["ip", "client_identd", "user_id", "time_text", "method", "endpoint", "protocol"]
RECORD_COLUMNS = TEXT_FIELDS + ["ts", "status", "bytes"]

# Sliding windows of the log metrics: 6 s long, a new one every 4 s, starting
# 2 s after each multiple of 4 s, so each record lies in one or two windows.
WINDOW_SIZE = "6 seconds"
WINDOW_SLIDE = "4 seconds"
WINDOW_START = "2 seconds"
TUMBLING_SIZE = "2 seconds"


def _group(line: Column, index: int) -> Column:
    return F.regexp_extract(line, LINE_PATTERN, index)


# Groups of one match are emitted joined by this control character and split
# apart again: one regex pass instead of one per field.  A line whose fields
# contain the character falls back to extracting each group on its own.
_JOIN = "\u0001"
_GROUPS = _JOIN.join(f"${i}" for i in range(1, 10))


def parse_access_log(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the parsed fields and an ``_ok`` flag to every line (no rows dropped).

    The projections are staged so that the expensive expressions (the shape
    match and the group split) run once per line: Catalyst keeps a
    projection separate when merging it would repeat a costly expression.
    """
    line = F.col(line_col)
    # A line that does not match comes back unchanged; a match always comes
    # back shorter (brackets, quotes and separators are dropped), so the
    # comparison is an exact match test without a second regex pass.
    staged = lines.withColumn("_joined", F.regexp_replace(line, LINE_PATTERN, _GROUPS)).withColumn(
        "_shaped", F.col("_joined") != line
    ).withColumn("_parts", F.when(F.col("_shaped"), F.split(F.col("_joined"), _JOIN, -1)))
    fast = F.size("_parts") == 9
    group = {
        i: F.when(F.col("_shaped"), F.when(fast, F.get(F.col("_parts"), i - 1)).otherwise(_group(line, i)))
        for i in range(1, 10)
    }
    fields = staged.withColumns({name: group[i + 1] for i, name in enumerate(TEXT_FIELDS)}).withColumns(
        {"_status": group[8], "_size": group[9]})
    time_text = F.col("time_text")
    ts = F.when(time_text.rlike(TIME_SHAPE), F.try_to_timestamp(time_text, F.lit(TIME_FORMAT)))
    size = F.col("_size")
    size_ok = (size == "-") | size.rlike(r"^[0-9]+\z")
    typed = fields.withColumns({
        "ts": ts,
        "status": F.col("_status").try_cast("int"),
        "bytes": F.when(size != "-", size.try_cast("bigint")),
    })
    flagged = typed.withColumn(
        "_ok", F.coalesce(F.col("_shaped") & F.col("ts").isNotNull() & size_ok, F.lit(False)))
    return flagged.drop("_shaped", "_joined", "_parts", "_status", "_size")


def split_malformed(
    lines: DataFrame, keys: list[str] | None = None, line_col: str = "line"
) -> tuple[DataFrame, DataFrame]:
    """Parsed records and rejected lines of the same input.

    ``keys`` (e.g. file name and line number) are carried to both outputs.
    The two outputs partition the input: each line lands in exactly one.
    Both filter the parse directly, which the optimizer may fold into the
    parse; for large inputs ``parsed_records`` and ``rejected_lines`` (which
    filter after de-duplication) or a persisted parse are cheaper.
    """
    keys = list(keys or [])
    flagged = parse_access_log(lines.select(*keys, line_col), line_col)
    parsed = flagged.where("_ok").select(*keys, *RECORD_COLUMNS)
    rejects = flagged.where(~F.col("_ok")).select(*keys, line_col)
    return parsed, rejects


def dedupe_lines(lines: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key; rows with equal keys are copies of one line."""
    return lines.dropDuplicates(keys)


def _flagged_distinct(lines: DataFrame, keys: list[str], line_col: str = "line") -> DataFrame:
    """Parse every line once, then keep one row per key.

    Parsing is row-local, so it runs before the de-duplicating shuffle, which
    then carries only the columns a later step uses (Catalyst prunes the rest
    through the aggregate).  Filtering on ``_ok`` after the aggregate also
    keeps the optimizer from pushing the filter below the parse, where it
    would inline and re-run the regex for the condition.
    """
    return parse_access_log(lines.select(*keys, line_col), line_col).dropDuplicates(keys)


def parsed_records(lines: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Parsed records of distinct lines."""
    keys = list(keys or ["file_name", "line_no"])
    return _flagged_distinct(lines, keys).where("_ok").select(*keys, *RECORD_COLUMNS)


def rejected_lines(lines: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Distinct lines that do not parse, unchanged."""
    keys = list(keys or ["file_name", "line_no"])
    return _flagged_distinct(lines, keys).where(~F.col("_ok")).select(*keys, "line")


def format_access_log(records: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Render records back to canonical lines (no referrer or agent)."""
    keys = list(keys or [])
    size = F.coalesce(F.col("bytes").cast("string"), F.lit("-"))
    line = F.format_string(
        '%s %s %s [%s] "%s %s %s" %s %s',
        "ip", "client_identd", "user_id", "time_text", "method", "endpoint", "protocol",
        F.col("status").cast("string"), size,
    )
    return records.select(*keys, line.alias("line"))


def sliding_window(ts: Column) -> Column:
    return F.window(ts, WINDOW_SIZE, WINDOW_SLIDE, WINDOW_START)


def _window_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
    ).drop("window")


def requests_bytes_by_ip(records: DataFrame, size: str = TUMBLING_SIZE) -> DataFrame:
    """Requests and summed bytes per tumbling window and IP, in one aggregate.

    Count and sum share one grouping, so there is a single shuffle and no join
    of two aggregates (which streaming update mode could not run anyway).
    """
    agg = records.groupBy(F.window("ts", size), "ip").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("bytes")
    )
    return _window_columns(agg).select("window_start", "window_end", "ip", "requests", "bytes")


def window_request_counts(records: DataFrame) -> DataFrame:
    agg = records.groupBy(sliding_window(F.col("ts"))).agg(F.count(F.lit(1)).alias("requests"))
    return _window_columns(agg).select("window_start", "window_end", "requests")


def ip_window_counts(records: DataFrame) -> DataFrame:
    agg = records.groupBy(sliding_window(F.col("ts")), "ip").agg(
        F.count(F.lit(1)).alias("requests")
    )
    return _window_columns(agg).select("window_start", "window_end", "ip", "requests")


def window_distinct_ips(records: DataFrame) -> DataFrame:
    agg = records.groupBy(sliding_window(F.col("ts"))).agg(
        F.count_distinct("ip").alias("distinct_ips")
    )
    return _window_columns(agg).select("window_start", "window_end", "distinct_ips")


def window_rows(records: DataFrame) -> DataFrame:
    """Each record once per sliding window that holds it."""
    out = records.select(
        "file_name", "line_no", "ip", "status", "ts", sliding_window(F.col("ts")).alias("window")
    )
    return _window_columns(out)


def window_sums(records: DataFrame, key: str, value: str) -> DataFrame:
    """Sum of ``value`` per sliding window and ``key`` (non-empty groups only)."""
    agg = records.groupBy(sliding_window(F.col("ts")), key).agg(F.sum(value).alias("total"))
    return _window_columns(agg).select("window_start", "window_end", key, "total")


def host_window_traffic(records: DataFrame) -> DataFrame:
    """Requests and bytes per sliding window and ``host``."""
    agg = records.groupBy("host", sliding_window(F.col("ts"))).agg(
        F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("bytes")
    )
    return _window_columns(agg).select("host", "window_start", "window_end", "requests", "bytes")


def visitor_sessions(records: DataFrame, pause: int = 30) -> DataFrame:
    """Visits of each IP: its records in order of time, cut at pauses of more than ``pause`` minutes.

    Records of one IP within the same stretch of ``pause`` minutes always
    belong to one visit.  They are added up first, so an IP with very many
    requests brings only one row per stretch to the search for pauses.
    """
    seconds = 60 * pause
    place = F.struct("ts", "file_name", "line_no")
    parts = records.groupBy("ip", F.floor(F.unix_seconds("ts") / seconds).alias("stretch")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"),
        F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("bytes"),
        F.count_if(F.col("status") >= 400).alias("errors"),
        F.min_by("endpoint", place).alias("entry"), F.max_by("endpoint", place).alias("exit"),
    )
    along = Window.partitionBy("ip").orderBy("stretch")
    paused = F.unix_micros("first") - F.unix_micros(F.lag("last").over(along)) > seconds * 1_000_000
    visits = parts.withColumn("paused", F.coalesce(paused, F.lit(False)).cast("int"))
    visits = visits.withColumn("visit", F.sum("paused").over(along))
    return visits.groupBy("ip", "visit").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"),
        F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes"), F.sum("errors").alias("errors"),
        F.min_by("entry", "stretch").alias("entry_endpoint"), F.max_by("exit", "stretch").alias("exit_endpoint"),
    ).drop("visit")


def daily_top_pages(records: DataFrame, n: int) -> DataFrame:
    """Each day's ``n`` most requested pages with visitors, errors, bytes and the rank on the day before.

    A page is the endpoint without its query.  Visits are added up per address
    first, so a page that everybody reads is spread over tasks.
    """
    page = F.substring_index("endpoint", "?", 1).alias("page")
    visits = records.groupBy(F.to_date("ts").alias("day"), page, "ip").agg(
        F.count("*").alias("requests"), F.count_if(F.col("status") >= 400).alias("errors"), F.sum("bytes").alias("bytes"))
    pages = visits.groupBy("day", "page").agg(
        F.sum("requests").alias("requests"), F.count("ip").alias("visitors"), F.sum("errors").alias("errors"), F.sum("bytes").alias("bytes"))
    ranked = positions(pages, [F.desc("requests"), "page"], ["day"]).withColumn("rank", (F.col("pos") + 1).cast("int"))
    before = ranked.select(F.date_add("day", 1).alias("day"), "page", F.col("rank").alias("previous_rank"))
    return ranked.where(F.col("rank") <= n).join(before, ["day", "page"], "left").select(
        "day", "rank", "page", "requests", "visitors", "errors", "bytes", "previous_rank")


def status_counts(records: DataFrame) -> DataFrame:
    return records.groupBy("status").agg(F.count(F.lit(1)).alias("requests"))


def error_lines(lines: DataFrame, text: str = "error", line_col: str = "line") -> DataFrame:
    """Lines holding ``text`` exactly (case-sensitive substring)."""
    return lines.where(F.col(line_col).contains(text))


def daily_distinct_ips_approx(records: DataFrame, log_entries: int = 14) -> DataFrame:
    """Distinct IPs per UTC day, estimated with theta sketches.

    A sketch keeps ``2 ** log_entries`` hashes at most: days with fewer IPs are
    counted exactly, others with a standard error of 0.8%.  Each task sends one
    sketch per day, and the records are read once.
    """
    # the UTC calendar day, independent of the session time zone
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("ts") / 86400).cast("int"))
    sketches = records.groupBy(utc_day.alias("day")).agg(F.theta_sketch_agg("ip", log_entries).alias("ips"))
    return sketches.select("day", F.theta_sketch_estimate("ips").cast("bigint").alias("distinct_ips"))
