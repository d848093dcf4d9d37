"""Web-log queries over a folder of tables, computed in batch.

A whole table read as one stream is processed in a single micro-batch, so every record
counts whatever its lateness; these batch answers are exactly that final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import next_requests as navigation
from tessera.plans import weblogs
from tessera.session import run_folder
from tessera.sources.tables import load


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "log_lines")


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return weblogs.parse(_lines(spark, root))


def parse_logs(spark: SparkSession, root: str) -> DataFrame:
    return _parsed(spark, root)


def host_request_counts(spark: SparkSession, root: str) -> DataFrame:
    return weblogs.host_request_counts(_parsed(spark, root))


def host_bytes(spark: SparkSession, root: str) -> DataFrame:
    return weblogs.host_bytes(_parsed(spark, root))


def successful_gets_by_host(spark: SparkSession, root: str) -> DataFrame:
    return weblogs.successful_gets(_parsed(spark, root))


def gif_request_counts(spark: SparkSession, root: str) -> DataFrame:
    return weblogs.gif_request_counts(_parsed(spark, root))


def response_code_window_counts(spark: SparkSession, root: str) -> DataFrame:
    return weblogs.response_code_window_counts(_parsed(spark, root))


def top_hosts_by_bytes(spark: SparkSession, root: str) -> DataFrame:
    return weblogs.top_hosts_by_bytes(_parsed(spark, root))


def distinct_hosts_per_window_approx(spark: SparkSession, root: str) -> DataFrame:
    return weblogs.distinct_hosts_per_window_approx(_parsed(spark, root))


def host_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of every host over the month of lines."""
    return weblogs.host_sessions(weblogs.parse(load(spark, root, "month_log_lines")))


def next_requests(spark: SparkSession, root: str) -> DataFrame:
    """What hosts ask for after each resource, over the month of lines."""
    return navigation.next_requests(load(spark, root, "month_log_lines"))


def line_record_totals(spark: SparkSession, root: str) -> DataFrame:
    return weblogs.line_record_totals(_lines(spark, root))


def late_log_lines(spark: SparkSession, root: str) -> DataFrame:
    return weblogs.late_lines(_lines(spark, root))


def malformed_log_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write malformed records to a quarantine folder and return them read back."""
    out = out or run_folder(spark, "malformed_log_records")
    weblogs.malformed_records(_lines(spark, root)).write.parquet(out)
    return spark.read.parquet(out)
