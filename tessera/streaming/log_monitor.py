"""The log-stream monitor: parse lines as they arrive and keep windowed and running counts.

Sources are replayable files (Parquet line tables, landing in a folder) or a socket.
Every query has its own checkpoint folder, so a stopped job resumes where it left off.

Sinks are idempotent: parsed records go to a Parquet file sink (exactly-once through its
commit log), and aggregates are written by ``foreachBatch`` into a folder per batch id,
overwritten if Spark replays that batch after a failure.  Readers take, per key, the
row of the highest batch id (update mode) or the whole highest batch (complete mode).
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from tessera import schemas
from tessera.plans import weblogs

BATCH_COLUMN = "batch_id"


def read_line_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of ``line_no, value, timestamp`` rows from Parquet files in a folder or glob."""
    reader = spark.readStream.schema(schemas.LOG_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def read_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream of ``value, timestamp`` text lines from a socket, stamped on arrival.

    The socket source is neither replayable nor fault-tolerant; use it for live demos and
    the file source for anything that must survive a restart.
    """
    return (
        spark.readStream.format("socket").option("host", host).option("port", int(port))
        .option("includeTimestamp", "true").load()
    )


def to_console(df: DataFrame, mode: str = "append", num_rows: int = 20, truncate: bool = False,
               trigger: str | None = None, checkpoint: str | None = None) -> StreamingQuery:
    """Print every micro-batch on the driver's console (for inspection, not for results)."""
    writer = (df.writeStream.outputMode(mode).format("console")
              .option("numRows", int(num_rows)).option("truncate", str(truncate).lower()))
    if trigger:
        writer = writer.trigger(processingTime=trigger)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to ``<path>/batch_id=<id>``, replacing
    any earlier attempt of the same batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")
    return write


def whole_result_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A :func:`batch_writer` for complete mode, where each batch holds the whole result.

    It keeps the batch before the latest for readers that have just planned to read it, and
    removes what it wrote itself before that.
    """
    write, own = batch_writer(path), []

    def replace(batch: DataFrame, batch_id: int) -> None:
        write(batch, batch_id)
        own.append(batch_id)
        while len(own) > 2:
            context = batch.sparkSession.sparkContext
            folder = context._jvm.org.apache.hadoop.fs.Path(f"{path}/{BATCH_COLUMN}={own.pop(0)}")
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
    return replace


def _query_name(name: str, out: str) -> str:
    """Query names must be unique among a session's active queries; the run folder is."""
    return f"{name}@{os.path.basename(out.rstrip('/'))}"


def _start(df: DataFrame, name: str, mode: str, checkpoint: str, sink: str, trigger: dict) -> StreamingQuery:
    return (
        df.writeStream.queryName(_query_name(name, os.path.dirname(sink))).outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch((whole_result_writer if mode == "complete" else batch_writer)(sink))
        .trigger(**trigger)
        .start()
    )


def append_records(lines: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every parsed record of a line stream once to a Parquet file sink.

    The file sink commits each batch in its metadata log, so a restarted or replayed batch
    never appends a record twice; readers of the folder see committed files only.
    """
    return (
        weblogs.parse(lines).writeStream.queryName(_query_name("records", sink)).outputMode("append")
        .format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True})).start()
    )


def start_monitor(lines: DataFrame, out: str, trigger: dict | None = None,
                  running_trigger: dict | None = None) -> list[StreamingQuery]:
    """Start the five monitor queries on a line stream; outputs and checkpoints go under ``out``.

    - ``records``: parsed records, appended once each (Parquet file sink).
    - ``host_request_counts``, ``host_bytes``, ``gif_request_counts``: sliding-window
      aggregates in update mode with a 3-second watermark on arrival time.
    - ``successful_gets_by_host``: running GET/200 counts per host in complete mode,
      every 10 seconds by default.  Its state holds one row per host and is never evicted.

    ``trigger`` applies to the first four (default: as fast as data arrives).
    """
    trigger = trigger or {"processingTime": "0 seconds"}
    running_trigger = running_trigger or {"processingTime": "10 seconds"}
    parsed = weblogs.parse(lines).withWatermark("timestamp", weblogs.WATERMARK_DELAY)
    queries = [append_records(lines, f"{out}/records", f"{out}/checkpoints/records", trigger)]
    windowed = {
        "host_request_counts": weblogs.host_request_counts(parsed),
        "host_bytes": weblogs.host_bytes(parsed),
        "gif_request_counts": weblogs.gif_request_counts(parsed),
    }
    for name, df in windowed.items():
        queries.append(_start(df, name, "update", f"{out}/checkpoints/{name}", f"{out}/{name}", trigger))
    queries.append(_start(weblogs.successful_gets(parsed), "successful_gets_by_host", "complete",
                          f"{out}/checkpoints/successful_gets_by_host", f"{out}/successful_gets_by_host",
                          running_trigger))
    return queries


def drain_and_stop(queries: Iterable[StreamingQuery]) -> None:
    """Wait until every query has processed all available input, then stop them all."""
    queries = list(queries)
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def run_for(queries: Iterable[StreamingQuery], seconds: float) -> None:
    """Let running queries work for ``seconds`` (for live sources), then stop them all.

    Raises the failure of any of them, at the end of the time.
    """
    queries = list(queries)
    deadline = time.monotonic() + seconds
    try:
        while (left := deadline - time.monotonic()) > 0 and any(q.isActive for q in queries):
            time.sleep(min(left, 0.5))
    finally:
        failures = [q.exception() for q in queries]
        for q in queries:
            q.stop()
    for failure in failures:
        if failure is not None:
            raise failure


def latest_per_key(spark: SparkSession, path: str, key: list[str]) -> DataFrame:
    """Final rows of an update-mode sink: for each key, the row from the highest batch."""
    df = spark.read.parquet(path)
    values = [c for c in df.columns if c not in key and c != BATCH_COLUMN]
    latest = F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_last")
    return df.groupBy(*key).agg(latest).select(*key, *[F.col(f"_last.{c}").alias(c) for c in values])


def latest_batch(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the highest batch of a complete-mode sink."""
    df = spark.read.parquet(path)
    last = df.agg(F.max(BATCH_COLUMN)).first()[0]
    return df.where(F.col(BATCH_COLUMN) == F.lit(last)).drop(BATCH_COLUMN)


def run_monitor(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Replay the line files at ``source`` through the monitor and return the final running
    successful-GET counts per host.

    Replayed files are all present at the start: the record and window queries run with an
    ``availableNow`` trigger and stop by themselves; the running counts keep their
    complete-mode 10-second schedule, whose first batch starts at once, and are stopped
    as soon as they have read everything.
    """
    queries = start_monitor(read_line_files(spark, source), out, trigger={"availableNow": True})
    *finite, running = queries
    try:
        for q in finite:
            q.awaitTermination()
            if q.exception() is not None:
                raise q.exception()
        running.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    return latest_batch(spark, f"{out}/successful_gets_by_host")


def start_window_count_partials(lines: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Restartable windowed host counts.

    Each micro-batch writes its own partial counts per (window, host) under its batch id;
    there is no state store and no watermark, so late records count in full.  A restart
    resumes from the checkpoint's offsets, and a replayed batch overwrites its own
    partials, so each record counts exactly once.  Read totals with
    :func:`window_count_totals`.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        (weblogs.host_request_counts(weblogs.parse(batch))
         .write.mode("overwrite").parquet(f"{sink}/{BATCH_COLUMN}={batch_id}"))

    return (
        lines.writeStream.queryName(_query_name("host_request_count_partials", sink))
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


COMPACTED = "_compacted"
THROUGH_COLUMN = "through_batch"
_WINDOW_KEY = ["window_start", "window_end", "hostname"]


def _sum_counts(df: DataFrame) -> DataFrame:
    return df.groupBy(*_WINDOW_KEY).agg(F.sum("request_count").cast("bigint").alias("request_count"))


def _latest_compaction(spark: SparkSession, sink: str) -> tuple[DataFrame | None, int]:
    try:
        compacted = spark.read.parquet(f"{sink}/{COMPACTED}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None, -1
    through = compacted.agg(F.max(THROUGH_COLUMN)).first()[0]
    if through is None:
        return None, -1
    return compacted.where(F.col(THROUGH_COLUMN) == F.lit(through)).drop(THROUGH_COLUMN), int(through)


def window_count_totals(spark: SparkSession, sink: str) -> DataFrame:
    """Per (window, host): the latest compaction plus the partial counts of later batches."""
    base, through = _latest_compaction(spark, sink)
    later = spark.read.parquet(sink).where(F.col(BATCH_COLUMN) > F.lit(through))
    later = later.select(*_WINDOW_KEY, "request_count")
    return _sum_counts(later if base is None else base.unionByName(later))


def compact_window_counts(spark: SparkSession, sink: str) -> int:
    """Fold every partial batch written so far into one compacted table; return its last batch id.

    Readers use the newest compaction plus later batches, so reading cost stays bounded as
    batches accumulate.  Compacting again only adds a newer compaction; nothing is deleted,
    and a compaction that fails part-way leaves the previous one in use.
    """
    parts = spark.read.parquet(sink)
    through = parts.agg(F.max(BATCH_COLUMN)).first()[0]
    if through is None:
        return -1
    if _latest_compaction(spark, sink)[1] >= through:
        return int(through)
    totals = _sum_counts(_restrict(parts, spark, sink, int(through)))
    totals.write.mode("overwrite").parquet(f"{sink}/{COMPACTED}/{THROUGH_COLUMN}={int(through)}")
    return int(through)


def _restrict(parts: DataFrame, spark: SparkSession, sink: str, through: int) -> DataFrame:
    base, done = _latest_compaction(spark, sink)
    fresh = parts.where((F.col(BATCH_COLUMN) > F.lit(done)) & (F.col(BATCH_COLUMN) <= F.lit(through)))
    fresh = fresh.select(*_WINDOW_KEY, "request_count")
    return fresh if base is None else base.unionByName(fresh)
