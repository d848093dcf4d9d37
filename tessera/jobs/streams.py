"""Streaming jobs over a folder of tables: a line table is replayed as a file stream.

Like every table, it can be read from elsewhere (see :func:`tessera.sources.tables.table_location`),
for example from a folder in which files keep arriving.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import run_folder
from tessera.sources.tables import stream_location
from tessera.streaming import heavy_hosts as heavy
from tessera.streaming import live_run, log_monitor, request_archive as archiving


def log_stream_monitor(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the whole log-stream monitor over the line table as one stream; return the final
    running successful-GET counts per host.  Side outputs stay under the run folder."""
    out = out or run_folder(spark, "log_stream_monitor")
    return log_monitor.run_monitor(spark, stream_location(spark, root, "log_lines"), out)


def parse_logs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the line table through the record parser, appending each record once to a
    Parquet sink, and return the sink's committed rows."""
    out = out or run_folder(spark, "parse_logs")
    query = log_monitor.append_records(
        log_monitor.read_line_files(spark, stream_location(spark, root, "log_lines")), f"{out}/records", f"{out}/checkpoint")
    log_monitor.drain_and_stop([query])
    return spark.read.parquet(f"{out}/records")


def live_log_run(spark: SparkSession, root: str, out: str | None = None, seconds: float = live_run.SECONDS) -> DataFrame:
    """Run the log job on the line files that are there or arrive within ``seconds``, then stop;
    return the final GIF requests per window.  For a socket, call :func:`live_run.run` on
    :func:`log_monitor.read_socket_lines`."""
    lines = log_monitor.read_line_files(spark, stream_location(spark, root, "log_lines"))
    return live_run.run(lines, out or run_folder(spark, "live_log_run"), seconds)


def request_archive(spark: SparkSession, root: str, archive: str | None = None) -> DataFrame:
    """Bring the request archive up to date with the month's line stream; return all archived requests."""
    archive = archive or run_folder(spark, "request_archive")
    lines = log_monitor.read_line_files(spark, stream_location(spark, root, "month_log_lines"))
    log_monitor.drain_and_stop([archiving.start(lines, archive)])
    return archiving.read_archive(spark, archive).drop("request", archiving.DAY).select(
        "idx", "hostname", "request_time", "method", "resource", "responsecode", "bytes")


def heavy_hosts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Read the line table as a stream; return the hosts that sent at least one percent of its records."""
    out = out or run_folder(spark, "heavy_hosts")
    lines = log_monitor.read_line_files(spark, stream_location(spark, root, "log_lines"))
    log_monitor.drain_and_stop([heavy.start(lines, out)])
    return heavy.read_heavy_hosts(spark, out)
