"""Streaming jobs: late-data behaviour, stream equals batch, restart from checkpoints."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tessera.plans import weblogs
from tessera.streaming import log_monitor

UTC = dt.timezone.utc


def land(spark, folder, part, seconds, start_line):
    rows = [(start_line + i, f"{start_line + i},h,t,GET,/,200,1", dt.datetime.fromtimestamp(s, UTC)) for i, s in enumerate(seconds)]
    spark.createDataFrame(rows, "line_no bigint, value string, timestamp timestamp").coalesce(1).write.parquet(f"{folder}/part-{part}")


def test_late_rows_count_per_window_with_watermark(spark, scratch):
    """One file per micro-batch: rows behind the watermark still count in windows that are open."""
    src = f"{scratch}/landing"
    land(spark, src, 0, [10, 40], 0)
    land(spark, src, 1, [100], 2)
    land(spark, src, 2, [101], 3)
    land(spark, src, 3, [20, 50, 70], 4)
    lines = log_monitor.read_line_files(spark, f"{src}/*/*.parquet", max_files_per_trigger=1)
    counts = weblogs.gif_request_counts(weblogs.parse(lines).withWatermark("timestamp", "3 seconds"), needle="/")
    q = (counts.writeStream.outputMode("update").option("checkpointLocation", f"{scratch}/ck")
         .foreachBatch(log_monitor.batch_writer(f"{scratch}/out")).trigger(availableNow=True).start())
    q.awaitTermination()
    final = log_monitor.latest_per_key(spark, f"{scratch}/out", ["window_start", "window_end"])
    got = {int(r.window_start.timestamp()): r.gif_count for r in final.collect()}
    assert got == {-30: 1, 0: 2, 30: 1, 60: 3, 90: 2}


def test_monitor_stream_equals_batch(spark, scratch, test_data):
    from tessera.jobs import weblogs as jobs
    from tessera.sources.tables import table_pattern

    root = f"{test_data}/sf0.001"
    out = f"{scratch}/monitor"
    final = log_monitor.run_monitor(spark, table_pattern(root, "log_lines"), out)
    assert sorted(final.collect()) == sorted(jobs.successful_gets_by_host(spark, root).collect())
    hosts = log_monitor.latest_per_key(spark, f"{out}/host_request_counts", ["window_start", "window_end", "hostname"])
    assert sorted(hosts.collect()) == sorted(jobs.host_request_counts(spark, root).select(*hosts.columns).collect())
    assert spark.read.parquet(f"{out}/records").count() == jobs.parse_logs(spark, root).count()


def test_restarts_count_every_record_once(spark, scratch, test_data):
    from tessera.jobs import weblogs as jobs

    root = f"{test_data}/sf0.001"
    lines = spark.read.parquet(f"{root}/log_lines.parquet")
    lo, hi = lines.agg(F.min("line_no"), F.max("line_no")).first()
    cut_points = [lo, lo + (hi - lo) // 3, lo + 2 * (hi - lo) // 3, hi + 1]
    src = f"{scratch}/landing"
    for i in range(3):
        part = lines.where((F.col("line_no") >= cut_points[i]) & (F.col("line_no") < cut_points[i + 1]))
        part.coalesce(1).write.parquet(f"{src}/part-{i}")
        for _ in range(2):  # a second start with nothing new must change nothing
            q = log_monitor.start_window_count_partials(
                log_monitor.read_line_files(spark, f"{src}/*/*.parquet"), f"{scratch}/partials", f"{scratch}/ck")
            q.awaitTermination()
        if i == 1:  # fold the first batches together; later batches stay partial
            log_monitor.compact_window_counts(spark, f"{scratch}/partials")
    got = log_monitor.window_count_totals(spark, f"{scratch}/partials")
    want = jobs.host_request_counts(spark, root)
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_socket_source_schema(spark):
    df = log_monitor.read_socket_lines(spark, "localhost", 9)
    assert df.isStreaming and df.columns == ["value", "timestamp"]


def test_appended_records_are_written_once_even_when_restarted(spark, scratch, test_data):
    from tessera.jobs import streams
    from tessera.jobs import weblogs as jobs
    from tessera.sources.tables import table_pattern

    root = f"{test_data}/sf0.001"
    out = f"{scratch}/parsed"
    first = streams.parse_logs(spark, root, out)
    assert sorted(first.collect()) == sorted(jobs.parse_logs(spark, root).collect())
    again = log_monitor.append_records(
        log_monitor.read_line_files(spark, table_pattern(root, "log_lines")), f"{out}/records", f"{out}/checkpoint")
    log_monitor.drain_and_stop([again])
    assert spark.read.parquet(f"{out}/records").count() == first.count()


def test_compaction_keeps_totals(spark, scratch):
    rows = [(b, dt.datetime(2026, 1, 1, 0, 0, s % 60, tzinfo=UTC), f"h{s % 3}", 1) for b in range(4) for s in range(b, 40, 7)]
    df = spark.createDataFrame(rows, "batch_id int, window_start timestamp, hostname string, request_count bigint")
    df = df.withColumn("window_end", F.col("window_start"))
    for b in range(4):
        df.where(F.col("batch_id") == b).drop("batch_id").write.parquet(f"{scratch}/sink/batch_id={b}")
    before = sorted(log_monitor.window_count_totals(spark, f"{scratch}/sink").collect())
    assert log_monitor.compact_window_counts(spark, f"{scratch}/sink") == 3
    assert log_monitor.compact_window_counts(spark, f"{scratch}/sink") == 3
    assert sorted(log_monitor.window_count_totals(spark, f"{scratch}/sink").collect()) == before


def test_whole_results_replace_each_other(spark, scratch):
    write = log_monitor.whole_result_writer(f"{scratch}/sink")
    for batch_id in range(5):
        write(spark.range(batch_id + 1), batch_id)
    assert sorted(name for name in os.listdir(f"{scratch}/sink")) == ["batch_id=3", "batch_id=4"]
    assert log_monitor.latest_batch(spark, f"{scratch}/sink").count() == 5
