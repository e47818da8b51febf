"""Streaming access-log jobs.

Log files land in a folder as Parquet files of ``(file_name, line_no,
arrival_ts, line)``; all rows of one source file land together.  Each output
is its own streaming query with its own checkpoint, so any of them can be
stopped and restarted independently and resumes where it left off.

Outputs are written by ``foreachBatch`` into one sub-folder per batch id,
overwritten on replay, which makes every sink idempotent: a batch that is
re-run after a failure replaces its own output instead of adding to it.
Window metrics are counts and sums, so each batch writes its own share and
readers add them up.  That needs no state and no watermark: a line counts
however late it is, and one wrong clock can't push others out.  All-time counts
per status are kept in Spark's state store.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators import logs
from quarry.sources.sinks import batch_text_folder, write_text

LANDING_SCHEMA = "file_name string, line_no int, arrival_ts timestamp, line string"
KEYS = ["file_name", "line_no"]
RECORD_SCHEMA = (
    "file_name string, line_no int, ip string, client_identd string, user_id string, time_text string, "
    "method string, endpoint string, protocol string, ts timestamp, status int, bytes bigint"
)


def read_landing(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
    schema: str = LANDING_SCHEMA, fmt: str = "parquet",
) -> DataFrame:
    """Stream the files arriving in ``path`` (existing files first)."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def read_host_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the lines of plain log files that arrive in ``path/host=<host>/``."""
    return read_landing(spark, path, max_files_per_trigger, "line string, host string", "text")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Stream the records that ``ingest`` has written to ``path``.

    Run it while ``ingest`` is stopped: a batch that failed is written again by
    the next run, in place of the files of the first attempt.
    """
    return read_landing(spark, path, schema=RECORD_SCHEMA)


def read_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream text lines from a TCP socket (one ``value`` per line)."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def read_kafka(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Stream records from Kafka; needs the Kafka connector on the class path."""
    return spark.readStream.format("kafka").options(**options).load()


def preview(stream: DataFrame, rows: int = 20, trigger: dict | None = None) -> StreamingQuery:
    """Print the first ``rows`` rows of every micro-batch (console sink, no state)."""
    writer = stream.writeStream.format("console").option("numRows", rows).option("truncate", False)
    return writer.trigger(**(trigger or {"processingTime": "2 seconds"})).start()


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def versioned(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink writing each batch to ``path/batch_id=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def newest_per_key(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The row of the latest batch for every key of a versioned table."""
    df = spark.read.parquet(path)
    cols = [c for c in df.columns if c not in keys and c != "batch_id"]
    best = df.groupBy(*keys).agg(F.max(F.struct("batch_id", *cols)).alias("_r"))
    return best.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])


def read_versioned(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("batch_id")


def total_per_key(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Every key's sums over the batches of a versioned table of partial metrics."""
    df = spark.read.parquet(path)
    cols = [c for c in df.columns if c not in keys and c != "batch_id"]
    return df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in cols])


def records_of(batch: DataFrame) -> DataFrame:
    """Parsed records of one micro-batch; copies of a line land together, so one batch has them all.

    Copies are dropped between the parse and the filter: next to the parse, the
    filter would repeat it several times for each line.
    """
    flagged = logs.parse_access_log(batch).select(*KEYS, "arrival_ts", *logs.RECORD_COLUMNS, "_ok")
    return flagged.dropDuplicates(KEYS).where("_ok").drop("_ok")


def parsed_or_text(batch: DataFrame) -> DataFrame:
    """Every line's parsed fields and ``_ok``; only lines that don't parse keep their text.

    A batch is cached in this form, so that memory doesn't hold the same text twice.
    """
    return logs.parse_access_log(batch).withColumn("line", F.when(~F.col("_ok"), F.col("line")))


def parsed_stream(landing: DataFrame, lateness: str) -> DataFrame:
    """Parsed, de-duplicated records of a landing stream, with an event-time watermark.

    For outputs that close a window for good and drop what comes later.

    Copies of a line carry the same log time, so de-duplication only keeps
    keys for the watermark's span; the aggregates downstream share the same
    watermark (Spark allows one per stateful chain).
    """
    flagged = logs.parse_access_log(landing).select(*KEYS, "arrival_ts", *logs.RECORD_COLUMNS, "_ok")
    distinct = flagged.withWatermark("ts", lateness).dropDuplicatesWithinWatermark(KEYS)
    # filtering after the stateful step keeps the parse from being inlined
    # into a pushed-down filter condition
    return distinct.where("_ok").drop("_ok")


def ingest(
    landing: DataFrame, records_path: str, quarantine_path: str, checkpoint: str, trigger: dict | None = None,
    metrics: dict[str, Callable[[DataFrame], DataFrame]] | None = None, metrics_path: str = "", text_prefix: str | None = None,
) -> StreamingQuery:
    """Append parsed records and rejected lines of every batch, exactly once.

    From the same parsed batch come its share of each of ``metrics``, written
    under ``metrics_path`` and the metric's name, and with ``text_prefix`` its
    window counts as text.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        flagged = parsed_or_text(batch.dropDuplicates(KEYS)).persist()
        try:
            records = flagged.where("_ok").select(*KEYS, "arrival_ts", *logs.RECORD_COLUMNS)
            records.drop("arrival_ts").write.mode("overwrite").parquet(f"{records_path}/batch_id={batch_id}")
            for name, metric in (metrics or {}).items():
                metric(records).write.mode("overwrite").parquet(f"{metrics_path}/{name}/batch_id={batch_id}")
            if text_prefix:
                _write_window_text(records, flagged, batch_id, text_prefix, "txt")
            flagged.where(~F.col("_ok")).select(*KEYS, "line").write.mode("overwrite").parquet(
                f"{quarantine_path}/batch_id={batch_id}")
        finally:
            flagged.unpersist()

    return _start(landing.writeStream.foreachBatch(handle), checkpoint, trigger)


def error_lines(
    landing: DataFrame, out_path: str, checkpoint: str, text: str = "error", trigger: dict | None = None
) -> StreamingQuery:
    """Raw lines containing ``text`` (case-sensitive), appended to a Parquet sink."""
    hits = logs.error_lines(landing.select(*KEYS, "line"), text)
    return _start(hits.writeStream.format("parquet").option("path", out_path), checkpoint, trigger)


def aggregate(
    landing: DataFrame, metric: Callable[[DataFrame], DataFrame], out_path: str, checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Write each batch's share of a metric made of counts and sums; ``total_per_key`` adds them up."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        metric(records_of(batch)).write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    return _start(landing.writeStream.foreachBatch(handle), checkpoint, trigger)


def host_traffic(lines: DataFrame, out_path: str, rejects_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Each batch's share of requests and bytes per host and sliding window, and the lines that don't parse.

    Every line is a request of its own, also one that equals another.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        flagged = parsed_or_text(batch).select("host", "line", "ts", "bytes", "_ok").persist()
        try:
            logs.host_window_traffic(flagged.where("_ok")).write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")
            flagged.where("not _ok").select("host", "line").write.mode("overwrite").parquet(f"{rejects_path}/batch_id={batch_id}")
        finally:
            flagged.unpersist()

    return _start(lines.writeStream.foreachBatch(handle), checkpoint, trigger)


def lines_once(parsed: DataFrame, repeats_within: str | None) -> DataFrame:
    """Lines of a stream without those that an earlier batch, or the same, has brought already.

    The state holds the file and number of every line; ``repeats_within`` (such
    as "2 days") forgets them that long after arrival, but then drops lines that
    arrive later than that.
    """
    if repeats_within:
        return parsed.withWatermark("arrival_ts", repeats_within).dropDuplicatesWithinWatermark(KEYS)
    return parsed.dropDuplicates(KEYS)


def window_rows(
    landing: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None, repeats_within: str | None = None
) -> StreamingQuery:
    """Every record once for each sliding window that holds it, appended to a Parquet sink.

    A record belongs to its windows however late it is.  Lines delivered again
    are left out (see ``lines_once``).
    """
    flagged = logs.parse_access_log(landing).select(*KEYS, "arrival_ts", "ip", "status", "ts", "_ok")
    rows = logs.window_rows(lines_once(flagged, repeats_within).where("_ok"))
    return _start(rows.writeStream.format("parquet").option("path", out_path), checkpoint, trigger)


def running_status_counts(
    lines: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None, repeats_within: str | None = None
) -> StreamingQuery:
    """All-time count per status, kept in the state store and restored after a restart.

    Each batch writes the statuses it changed with their new totals, which
    ``newest_per_key`` reads.  A line that is delivered again, in the same
    batch or a later one, counts once (see ``lines_once``).

    ``lines`` are landing lines, or parsed records (see ``read_records``).  Those
    have no arrival time, so ``repeats_within`` is for landing lines only.
    """
    if "status" in lines.columns:
        flagged = lines.select(*KEYS, "status", F.lit(True).alias("_ok"))
    else:
        flagged = logs.parse_access_log(lines).select(*KEYS, "arrival_ts", "status", "_ok")
    counts = lines_once(flagged, repeats_within).where("_ok").groupBy("status").agg(F.count("*").alias("requests"))
    return _start(counts.writeStream.outputMode("update").foreachBatch(versioned(out_path)), checkpoint, trigger)


def late_window_counts(records: DataFrame, out_path: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Sliding-window counts in append mode: a window is written once the
    watermark of ``records`` passes its end; rows behind it are dropped."""
    agg = logs.window_request_counts(records)
    return _start(agg.writeStream.outputMode("append").foreachBatch(versioned(out_path)), checkpoint, trigger)


def _write_window_text(records: DataFrame, batch: DataFrame, batch_id: int, prefix: str, suffix: str | None) -> None:
    latest = batch.agg(F.max("arrival_ts")).first()[0]
    if latest is not None:
        folder = batch_text_folder(prefix, f"{int(latest.timestamp() * 1000)}-{batch_id}", suffix)
        write_text(logs.ip_window_counts(records), folder, ["window_start", "window_end", "ip", "requests"], mode="overwrite")


def window_counts_to_text(
    landing: DataFrame, prefix: str, suffix: str | None, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Per-IP sliding-window counts of each micro-batch, one text folder per batch.

    The folder is named by the batch time, taken as the batch's latest
    arrival time in milliseconds, and the batch id, so batches never share a
    folder and a replayed batch rewrites its own.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_window_text(records_of(batch), batch, batch_id, prefix, suffix)

    return _start(landing.writeStream.foreachBatch(handle), checkpoint, trigger)


def batch_hook(
    landing: DataFrame, fn: Callable[[DataFrame], DataFrame], out_path: str, checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Apply caller-supplied batch logic to each micro-batch and keep its output."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        fn(records_of(batch)).write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    return _start(landing.writeStream.foreachBatch(handle), checkpoint, trigger)


def outlier_ips(batch: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """IPs whose request count in the batch exceeds the mean by ``sigmas`` deviations."""
    counts = batch.groupBy("ip").agg(F.count(F.lit(1)).alias("requests"))
    # joined and not collected, so that the batch is parsed once for both
    usual = counts.agg((F.avg("requests") + sigmas * F.coalesce(F.stddev_samp("requests"), F.lit(0.0))).alias("_most"))
    return counts.crossJoin(F.broadcast(usual)).where(F.col("requests") > F.col("_most")).select("ip", "requests")
