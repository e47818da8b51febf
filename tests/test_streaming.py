"""Stream operators on small made-up inputs: keyed state folds and window sums."""

from __future__ import annotations

import datetime
import os
import tempfile

from pyspark.sql import Row
from pyspark.sql.classic.dataframe import DataFrame

from quarry.operators import logs
from quarry.streaming import logs as stream_logs
from quarry.streaming import state


def test_fold_state_counts_across_batches(spark):
    root = tempfile.mkdtemp(prefix="quarry-stream-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    schema = "status int"
    batches = [[200, 200, 404], [200, 500]]
    for i, b in enumerate(batches):
        spark.createDataFrame([Row(status=s) for s in b], schema).coalesce(1).write.parquet(
            os.path.join(root, f"staged{i}"))
    out = os.path.join(root, "out")
    for i in range(len(batches)):
        staged = os.path.join(root, f"staged{i}")
        for f in os.listdir(staged):
            if f.endswith(".parquet"):
                os.replace(os.path.join(staged, f), os.path.join(landing, f"{i}-{f}"))
        stream = spark.readStream.schema(schema).parquet(landing)
        folded = state.fold_state(stream, ["status"], state.count_fold, "total long", "key int, requests long")
        q = (folded.writeStream.outputMode("update").foreachBatch(stream_logs.versioned(out))
             .option("checkpointLocation", os.path.join(root, "ckpt")).trigger(availableNow=True).start())
        q.awaitTermination()
    final = stream_logs.newest_per_key(spark, out, ["key"]).collect()
    assert {r.key: r.requests for r in final} == {200: 3, 404: 1, 500: 1}


def test_window_sums(spark):
    base = datetime.datetime(1970, 1, 1)
    df = spark.createDataFrame([Row(ts=base + datetime.timedelta(seconds=s), ip="a", bytes=10) for s in range(12)])
    got = {(r.window_start - base).total_seconds(): r.total for r in logs.window_sums(df, "ip", "bytes").collect()}
    assert got == {-2: 40, 2: 60, 6: 60, 10: 20}


def test_log_metrics_miss_no_line(spark):
    """Four batches that arrive at the same time, one line with a clock ten years ahead, and a restart."""
    root = tempfile.mkdtemp(prefix="quarry-stream-")
    landing, at = os.path.join(root, "landing"), datetime.datetime(2026, 3, 2, 12)
    dates = ["02/Mar/2026:12:00:01", "02/Mar/2036:12:00:01", "02/Mar/2026:12:00:02", "02/Mar/2026:12:00:03"]
    for k, date in enumerate(dates):  # made-up log lines
        line = f'10.0.0.{k} - - [{date} +0000] "GET / HTTP/1.1" 200 5'
        spark.createDataFrame([(f"f{k}", 1, at, line)] * 2, stream_logs.LANDING_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        if k in (1, 3):
            stream = stream_logs.read_landing(spark, landing, 1)
            stream_logs.running_status_counts(stream, f"{root}/status", f"{root}/c1").awaitTermination()
            stream_logs.window_counts_to_text(stream, f"{root}/text/ip", "txt", f"{root}/c2").awaitTermination()
    assert [tuple(r) for r in stream_logs.newest_per_key(spark, f"{root}/status", ["status"]).collect()] == [(200, 4)]
    ips = {r.value.split("\t")[2] for r in spark.read.text(f"{root}/text/ip-*").collect()}
    assert len(os.listdir(f"{root}/text")) == 4 and ips == {f"10.0.0.{k}" for k in range(4)}


def test_status_counts_survive_restarts_and_repeated_files(spark, tmp_path):
    landing, at = str(tmp_path / "landing"), datetime.datetime(2026, 3, 2, 12)
    line = '10.0.0.1 - - [02/Mar/2026:12:00:01 +0000] "GET / HTTP/1.1" {} 5'  # made up
    deliveries = [[("a", 1, 200), ("a", 2, 404)], [("b", 1, 200)], [("a", 1, 200), ("a", 2, 404)], [("c", 1, 200), ("c", 1, 200)]]
    for k, lines in enumerate(deliveries):
        rows = [(f, n, at + datetime.timedelta(minutes=k), line.format(status)) for f, n, status in lines]
        spark.createDataFrame(rows, stream_logs.LANDING_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        for within, out in ((None, "all"), ("1 day", "recent")):
            stream = stream_logs.read_landing(spark, landing)
            stream_logs.running_status_counts(stream, str(tmp_path / out), str(tmp_path / f"{out}-state"), repeats_within=within).awaitTermination()
    for out in ("all", "recent"):
        assert sorted(tuple(r) for r in stream_logs.newest_per_key(spark, str(tmp_path / out), ["status"]).collect()) == [(200, 3), (404, 1)]


def test_status_counts_from_parsed_records(spark, tmp_path):
    """Counts over the records table equal those over the lines, with copies, empty keys and lines that don't parse."""
    landing, at = str(tmp_path / "landing"), datetime.datetime(2026, 3, 2, 12)
    line = '10.0.0.1 - - [02/Mar/2026:12:00:01 +0000] "GET / HTTP/1.1" {} 5'  # made up
    deliveries = [[("a", 1, line.format(200)), ("a", 1, line.format(200)), ("a", 2, "no request"), ("a", 3, None)],
                  [("a", 1, line.format(200)), (None, None, line.format(404)), (None, None, line.format(404)), ("b", 1, line.format(500))], []]
    for rows in deliveries:
        lines = [(f, n, at, text) for f, n, text in rows]
        spark.createDataFrame(lines, stream_logs.LANDING_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        stream = stream_logs.read_landing(spark, landing)
        stream_logs.ingest(stream, str(tmp_path / "records"), str(tmp_path / "rejects"), str(tmp_path / "c1")).awaitTermination()
        for source, out in ((stream, "lines"), (stream_logs.read_records(spark, str(tmp_path / "records")), "parsed")):
            stream_logs.running_status_counts(source, str(tmp_path / out), str(tmp_path / f"{out}-state")).awaitTermination()
    for out in ("lines", "parsed"):
        assert sorted(tuple(r) for r in stream_logs.newest_per_key(spark, str(tmp_path / out), ["status"]).collect()) == [(200, 1), (404, 1), (500, 1)]


def test_outliers_of_a_batch_read_it_once(spark):
    # made-up requests: one address sends far more than the others
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    ips = spark.createDataFrame([("busy" if k % 2 else f"ip{k}",) for k in range(200)], "ip string").mapInArrow(count, "ip string")
    assert [tuple(r) for r in stream_logs.outlier_ips(ips).collect()] == [("busy", 100)]
    assert read.value == 200
    assert stream_logs.outlier_ips(ips.where("ip is null")).isEmpty()


def test_a_batch_is_parsed_once(spark, capsys):
    line = '10.0.0.%d - - [01/Mar/2026:00:00:%02d +0000] "GET / HTTP/1.1" 200 5'  # made up
    rows = [("a.log", n, datetime.datetime(2026, 3, 1), line % (n, n)) for n in (1, 2, 2)] + [("a.log", 3, datetime.datetime(2026, 3, 1), "no request")]
    records = stream_logs.records_of(spark.createDataFrame(rows, stream_logs.LANDING_SCHEMA))
    assert sorted((r.line_no, r.ip) for r in records.collect()) == [(1, "10.0.0.1"), (2, "10.0.0.2")]
    capsys.readouterr()
    logs.ip_window_counts(records).explain()
    assert capsys.readouterr().out.count("regexp_replace(") == 1


def test_host_traffic_caches_only_what_it_writes(spark, tmp_path, monkeypatch):
    good = '10.0.0.1 - - [02/Mar/2026:12:00:01 +0000] "GET / HTTP/1.1" 200 {}'  # made up
    lines = [("a", good.format(5)), ("a", good.format(5)), ("b", good.format("-")), ("b", ""), ("b", "no request"), ("b", "no request")]
    spark.createDataFrame(lines, "host string, line string").write.partitionBy("host").text(str(tmp_path / "landing"))
    seen, add_up = [], logs.host_window_traffic
    monkeypatch.setattr(logs, "host_window_traffic", lambda records: seen.append(records.columns) or add_up(records))
    stream = stream_logs.read_host_files(spark, str(tmp_path / "landing"))
    stream_logs.host_traffic(stream, str(tmp_path / "traffic"), str(tmp_path / "rejects"), str(tmp_path / "state")).awaitTermination()
    assert seen and all(set(columns) == {"host", "line", "ts", "bytes", "_ok"} for columns in seen)
    traffic = stream_logs.read_versioned(spark, str(tmp_path / "traffic")).select("host", "requests", "bytes")
    assert sorted(tuple(r) for r in traffic.collect()) == [("a", 2, 10), ("b", 1, None)]
    rejects = stream_logs.read_versioned(spark, str(tmp_path / "rejects"))
    assert sorted(tuple(r) for r in rejects.collect()) == [("b", ""), ("b", "no request"), ("b", "no request")]


def test_ingest_caches_no_text_of_parsed_lines(spark, tmp_path, monkeypatch):
    good, at = '10.0.0.1 - - [02/Mar/2026:12:00:01 +0000] "GET / HTTP/1.1" 200 5', datetime.datetime(2026, 3, 2, 12)  # made up
    rows = [("a", 1, at, good), ("a", 1, at, good), ("a", 2, at, "no request"), ("a", 3, at, None), (None, None, at, good), (None, None, at, good)]
    spark.createDataFrame(rows, stream_logs.LANDING_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "landing"))
    texts, persist = [], DataFrame.persist

    def look(df, *args):
        texts.extend((r._ok, r.line) for r in df.collect())
        return persist(df, *args)

    monkeypatch.setattr(DataFrame, "persist", look)
    stream = stream_logs.read_landing(spark, str(tmp_path / "landing"))
    stream_logs.ingest(stream, str(tmp_path / "records"), str(tmp_path / "rejects"), str(tmp_path / "state")).awaitTermination()
    assert sorted(texts, key=str) == [(False, "no request"), (False, None), (True, None), (True, None)]
    records = stream_logs.read_versioned(spark, str(tmp_path / "records")).select("file_name", "line_no", "status")
    assert sorted((tuple(r) for r in records.collect()), key=str) == [("a", 1, 200), (None, None, 200)]
    rejects = stream_logs.read_versioned(spark, str(tmp_path / "rejects"))
    assert sorted((tuple(r) for r in rejects.collect()), key=str) == [("a", 2, "no request"), ("a", 3, None)]
