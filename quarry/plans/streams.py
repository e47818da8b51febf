"""Stream jobs run over tables of history, as after an outage or for a backfill.

A stream needs files that arrive over time.  ``stage`` splits a table in
arrival order, in waves, and ``deliver`` writes one wave into the landing
folder.  Each job reads the first wave until the landing folder is drained,
then the second wave arrives and the same job restarts from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import logs
from quarry.session import work_dir
from quarry.sources.tables import read_table
from quarry.streaming import logs as SL
from quarry.streaming import ratings as SR

WAVES = 2
FILES_PER_TRIGGER = 4
# Lateness of the late-data run: ten minutes, so some late lines are dropped.
LATE_AFTER = "10 minutes"


def stage(df: DataFrame, order: str, *together: str) -> list[DataFrame]:
    """``df`` in ``WAVES`` parts by ``order``, earliest first; rows equal in ``together`` share a file."""
    at = F.coalesce(F.col(order).cast("double"), F.lit(0.0))
    mid = df.agg(F.percentile_approx(at, [i / WAVES for i in range(1, WAVES)])).collect()[0][0] or [0.0] * (WAVES - 1)
    bounds = [float("-inf"), *mid, float("inf")]
    return [df.where((at >= low) & (at < high)).repartitionByRange(order, *together) for low, high in zip(bounds, bounds[1:])]


def deliver(wave: DataFrame, landing: str) -> None:
    """Write a wave's files into the landing folder, beside those already there."""
    wave.write.mode("append").parquet(landing)


def _log_waves(spark: SparkSession, tables_dir: str, job: str) -> tuple[str, list[DataFrame]]:
    lines = read_table(spark, tables_dir, "access_lines", ["file_name", "line_no", "arrival_ts", "line"])
    return work_dir(spark, job), stage(lines, "arrival_ts", "file_name")


def _run_waves(waves: list[DataFrame], landing: str, start) -> None:
    """Deliver each wave, then run every query until the landing folder is drained.

    ``start()`` returns the queries' starters.  Each query has its own checkpoint
    and starts when the one before it has ended, so it can read what that one wrote.
    """
    for wave in waves:
        deliver(wave, landing)
        for begin in start():
            begin().awaitTermination()


def access_log_stream_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    root, waves = _log_waves(spark, tables_dir, "access_log_stream_restart")
    landing = f"{root}/landing"

    def start():
        stream = SL.read_landing(spark, landing, FILES_PER_TRIGGER)
        return [lambda: SL.ingest(stream, f"{root}/records", f"{root}/quarantine", f"{root}/ckpt")]

    _run_waves(waves, landing, start)
    return SL.read_versioned(spark, f"{root}/records")


def log_error_lines_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    root, waves = _log_waves(spark, tables_dir, "log_error_lines_stream")
    landing = f"{root}/landing"

    def start():
        stream = SL.read_landing(spark, landing, FILES_PER_TRIGGER)
        return [lambda: SL.error_lines(stream, f"{root}/errors", f"{root}/ckpt")]

    _run_waves(waves, landing, start)
    return spark.read.parquet(f"{root}/errors")


def status_running_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    root, waves = _log_waves(spark, tables_dir, "status_running_counts")
    landing = f"{root}/landing"

    def start():
        stream = SL.read_landing(spark, landing, FILES_PER_TRIGGER)
        return [lambda: SL.running_status_counts(stream, f"{root}/status", f"{root}/ckpt")]

    _run_waves(waves, landing, start)
    return SL.newest_per_key(spark, f"{root}/status", ["status"])


def window_rows_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records by sliding window, as rows for jobs that need more than a window's sums."""
    root, waves = _log_waves(spark, tables_dir, "window_rows_stream")
    landing = f"{root}/landing"

    def start():
        stream = SL.read_landing(spark, landing, FILES_PER_TRIGGER)
        return [lambda: SL.window_rows(stream, f"{root}/rows", f"{root}/ckpt")]

    _run_waves(waves, landing, start)
    return spark.read.parquet(f"{root}/rows")


def window_counts_late_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    root, waves = _log_waves(spark, tables_dir, "window_counts_late_data")
    landing = f"{root}/landing"

    def start():
        records = SL.parsed_stream(SL.read_landing(spark, landing, FILES_PER_TRIGGER), LATE_AFTER)
        return [lambda: SL.late_window_counts(records, f"{root}/windows", f"{root}/ckpt")]

    _run_waves(waves, landing, start)
    return SL.read_versioned(spark, f"{root}/windows")


def ip_window_counts_to_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    root, waves = _log_waves(spark, tables_dir, "ip_window_counts_to_text")
    landing = f"{root}/landing"

    def start():
        stream = SL.read_landing(spark, landing, FILES_PER_TRIGGER)
        return [lambda: SL.window_counts_to_text(stream, f"{root}/text/ipcounts", "txt", f"{root}/ckpt")]

    _run_waves(waves, landing, start)
    text = spark.read.text(f"{root}/text/ipcounts-*")
    return text.select(F.regexp_extract(F.col("_metadata.file_path"), r"(ipcounts-[^/]+)/", 1).alias("folder"),
                       F.col("value").alias("line"))


def log_batch_hook(spark: SparkSession, tables_dir: str) -> DataFrame:
    root, waves = _log_waves(spark, tables_dir, "log_batch_hook")
    landing = f"{root}/landing"

    def start():
        stream = SL.read_landing(spark, landing, FILES_PER_TRIGGER)
        return [lambda: SL.batch_hook(stream, SL.outlier_ips, f"{root}/outliers", f"{root}/ckpt")]

    _run_waves(waves, landing, start)
    return spark.read.parquet(f"{root}/outliers")


def host_traffic_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log lines as plain text files in a folder for each host, streamed in two waves."""
    lines = read_table(spark, tables_dir, "access_lines", ["file_name", "line_no", "arrival_ts", "line"])
    lines = lines.dropDuplicates(["file_name", "line_no"]).withColumn("host", F.split_part("file_name", F.lit("/"), F.lit(2)))
    root = work_dir(spark, "host_traffic_stream_job")
    for wave in stage(lines, "arrival_ts", "file_name"):
        wave.select("host", "line").write.mode("append").partitionBy("host").text(f"{root}/landing")
        stream = SL.read_host_files(spark, f"{root}/landing")
        SL.host_traffic(stream, f"{root}/traffic", f"{root}/rejects", f"{root}/ckpt").awaitTermination()
    return SL.total_per_key(spark, f"{root}/traffic", ["host", "window_start", "window_end"])


def weblog_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed records, their metrics and window counts as text; each line is parsed once for all of them."""
    root, waves = _log_waves(spark, tables_dir, "weblog_stream_job")
    landing = f"{root}/landing"

    def start():
        metrics = {"requests_bytes": logs.requests_bytes_by_ip, "windows": logs.window_request_counts, "ip_windows": logs.ip_window_counts}
        stream = SL.read_landing(spark, landing, FILES_PER_TRIGGER)
        return [
            lambda: SL.ingest(stream, f"{root}/records", f"{root}/quarantine", f"{root}/ckpt/ingest", metrics=metrics, metrics_path=root, text_prefix=f"{root}/text/ipcounts"),
            lambda: SL.running_status_counts(SL.read_records(spark, f"{root}/records"), f"{root}/status", f"{root}/ckpt/status"),
        ]

    _run_waves(waves, landing, start)
    return SL.total_per_key(spark, f"{root}/ip_windows", ["window_start", "window_end", "ip"]).select(
        "window_start", "window_end", "ip", "requests")


def ratings_incremental_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_dir(spark, "ratings_incremental_merge")
    raw = read_table(spark, tables_dir, "ratings", ["user_id", "item_id", "rating", "rated_at"])
    waves = stage(raw, "rated_at")
    landing = f"{root}/landing"

    def start():
        stream = SR.read_ratings_stream(spark, landing, FILES_PER_TRIGGER)
        return [lambda: SR.merge_stream(stream, f"{root}/table", f"{root}/quarantine", f"{root}/ckpt")]

    _run_waves(waves, landing, start)
    return SR.current_table(spark, f"{root}/table")
