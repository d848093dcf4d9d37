"""The log job on a folder that receives files while it runs, and the console sink."""

import threading
import time

import pytest

from tessera.jobs import streams, weblogs
from tessera.streaming import live_run, log_monitor


def rows(df, columns):
    return sorted(df.select(columns).collect(), key=str)


def test_results_cover_all_lines_that_arrive(spark, scratch, test_data):
    root = f"{test_data}/sf0.01"
    parts = spark.read.parquet(f"{root}/log_lines.parquet").randomSplit([1.0, 1.0, 1.0], seed=4)
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    parts[0].write.parquet(f"{landing}/part-0")

    def feed():
        for i in (1, 2):
            time.sleep(1)
            parts[i].write.parquet(f"{landing}/part-{i}")

    feeder = threading.Thread(target=feed)
    feeder.start()
    began = time.monotonic()
    found = live_run.run(log_monitor.read_line_files(spark, f"{landing}/*/*.parquet"), out, seconds=12)
    assert time.monotonic() - began >= 12
    feeder.join()
    for got, want in [(found, weblogs.gif_request_counts(spark, root)),
                      (spark.read.parquet(f"{out}/records"), weblogs.parse_logs(spark, root)),
                      (spark.read.parquet(f"{out}/successful_gets_by_host"), weblogs.successful_gets_by_host(spark, root))]:
        assert rows(got, want.columns) == rows(want, want.columns)
    assert len({row.batch_id for row in spark.read.parquet(f"{out}/records").select("batch_id").distinct().collect()}) > 1


def test_a_failing_part_ends_the_run(spark, scratch, test_data, monkeypatch):
    def fail(_):
        raise RuntimeError("no counts today")

    monkeypatch.setitem(live_run.COUNTS, "partial_gifs", (fail, live_run.GIFS))
    began = time.monotonic()
    lines = log_monitor.read_line_files(spark, f"{test_data}/sf0.001/[l]og_lines.parquet")
    with pytest.raises(Exception, match="no counts today"):
        live_run.run(lines, f"{scratch}/out", seconds=60)
    assert time.monotonic() - began < 50
    assert not spark.streams.active


def test_a_batch_that_was_written_but_not_committed_counts_once(spark, scratch, test_data):
    root, out = f"{test_data}/sf0.001", f"{scratch}/out"
    lines = lambda: log_monitor.read_line_files(spark, f"{root}/[l]og_lines.parquet")
    first = live_run.run(lines(), out, seconds=1).collect()
    # Without its commit, the stream takes the last batch for unfinished and does it again.
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    commit = hadoop.Path(f"{out}/checkpoint/commits/0")
    files = commit.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(commit, hadoop.Path(f"{scratch}/commit"))
    query = live_run.start(lines(), out)
    live_run.drain(query)
    query.stop()
    assert sorted(live_run.totals(spark, out, "partial_gifs").collect()) == sorted(first)


def test_a_source_without_lines(spark, scratch):
    spark.createDataFrame([], "line_no long, value string, timestamp timestamp").write.parquet(f"{scratch}/lines/a")
    found = live_run.run(log_monitor.read_line_files(spark, f"{scratch}/lines/*/*.parquet"), f"{scratch}/out", seconds=0.5)
    assert found.columns == ["window_start", "window_end", "gif_count"] and found.collect() == []


def test_streams_read_a_table_from_elsewhere(spark, scratch, test_data):
    spark.conf.set("tessera.table.log_lines.path", f"{test_data}/sf0.001/[l]og_lines.parquet")
    try:
        found = streams.live_log_run(spark, "/nowhere", f"{scratch}/out", seconds=1)
    finally:
        spark.conf.unset("tessera.table.log_lines.path")
    want = weblogs.gif_request_counts(spark, f"{test_data}/sf0.001")
    assert rows(found, want.columns) == rows(want, want.columns)


def test_console_gets_every_row(spark, scratch, test_data):
    lines = log_monitor.read_line_files(spark, f"{test_data}/sf0.001/[l]og_lines.parquet")
    query = log_monitor.to_console(lines.select("line_no"), num_rows=3, trigger="0 seconds", checkpoint=f"{scratch}/console")
    log_monitor.drain_and_stop([query])
    first = query.recentProgress[0]
    assert "ConsoleTable" in first["sink"]["description"]
    assert first["numInputRows"] == spark.read.parquet(f"{test_data}/sf0.001/log_lines.parquet").count()
