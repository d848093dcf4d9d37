"""Web-log lines: records, fields, sliding-window and running aggregates, quality reports.

Every function here works on batch and streaming DataFrames alike (the streaming jobs
in :mod:`tessera.streaming.log_monitor` reuse them), except :func:`late_lines`, which
needs a global order, and :func:`host_sessions`, which looks back over each host's records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.logfields import INTEGER_PATTERN, base10_integer, line_records, named_fields, record_fields
from tessera.operators.distinct import distinct_estimate
from tessera.operators.prefix import max_of_earlier
from tessera.schemas import LOG_RECORD_FIELDS

WINDOW_LENGTH = "60 seconds"
WINDOW_SLIDE = "30 seconds"
WATERMARK_DELAY = "3 seconds"
SESSION_GAP = "30 minutes"


def records(lines: DataFrame) -> DataFrame:
    """One row per record: ``logs`` (the token) and its line's arrival ``timestamp``."""
    return lines.select(F.explode(line_records("value")).alias("logs"), "timestamp")


def parse(lines: DataFrame) -> DataFrame:
    """Records with their seven text fields; ``bytes`` is the byte count as a number (else NULL).

    The record is split once; the seven fields are positions of that one array.
    """
    recs = records(lines)
    fields = recs.select("logs", "timestamp", *named_fields("logs"))
    return fields.withColumn("bytes", base10_integer("bytes"))


def _window(length: str, slide: str) -> Column:
    return F.window("timestamp", length, slide)


def _window_columns() -> list[Column]:
    return [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")]


def host_request_counts(parsed: DataFrame, length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE) -> DataFrame:
    """Records per (sliding window, hostname); a NULL hostname is its own group."""
    return parsed.groupBy(_window(length, slide), "hostname").agg(F.count(F.lit(1)).alias("request_count")).select(
        *_window_columns(), "hostname", "request_count")


def host_bytes(parsed: DataFrame, length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE) -> DataFrame:
    """Total numeric bytes per (sliding window, hostname), without NULL hosts or totals."""
    return (
        parsed.groupBy(_window(length, slide), "hostname").agg(F.sum("bytes").alias("total_bytes"))
        .select(*_window_columns(), "hostname", "total_bytes")
        .dropna(subset=["hostname", "total_bytes"])
    )


def successful_gets(parsed: DataFrame, method: str = "GET", status: str = "200") -> DataFrame:
    """Running count per hostname of records with exactly this method and response code."""
    return (
        parsed.where((F.col("method") == F.lit(method)) & (F.col("responsecode") == F.lit(status)))
        .groupBy("hostname").agg(F.count(F.lit(1)).alias("request_count"))
    )


def gif_request_counts(parsed: DataFrame, needle: str = "gif", length: str = WINDOW_LENGTH,
                       slide: str = WINDOW_SLIDE) -> DataFrame:
    """Records per sliding window whose resource contains ``needle`` (case-sensitive)."""
    return (
        parsed.where(F.col("resource").contains(needle))
        .groupBy(_window(length, slide)).agg(F.count(F.lit(1)).alias("gif_count"))
        .select(*_window_columns(), "gif_count")
    )


def response_code_window_counts(parsed: DataFrame, length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE) -> DataFrame:
    """Records per (sliding window, response code); NULL is its own group."""
    return parsed.groupBy(_window(length, slide), "responsecode").agg(F.count(F.lit(1)).alias("request_count")).select(
        *_window_columns(), "responsecode", "request_count")


def top_hosts_by_bytes(parsed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hosts with the most bytes over the whole log (0 when none are numeric)."""
    return (
        parsed.where(F.col("hostname").isNotNull())
        .groupBy("hostname").agg(F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("total_bytes"))
        .orderBy(F.col("total_bytes").desc(), F.col("hostname").asc())
        .limit(k)
    )


def distinct_hosts_per_window_approx(parsed: DataFrame, length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE) -> DataFrame:
    """Estimated distinct hostnames per sliding window: one sketch of bounded
    size per window."""
    windowed = parsed.select(_window(length, slide).alias("window"), "hostname").select(*_window_columns(), "hostname")
    return distinct_estimate(windowed, ["window_start", "window_end"], "hostname", "approx_hosts")


def malformed_records(lines: DataFrame) -> DataFrame:
    """Records without exactly seven fields, or whose byte count is neither '-' nor an integer."""
    recs = records(lines).withColumn("_fields", record_fields("logs"))
    count = F.size("_fields")
    raw_bytes = F.get(F.col("_fields"), LOG_RECORD_FIELDS.index("bytes"))
    bad_bytes = (raw_bytes != F.lit("-")) & ~raw_bytes.rlike(INTEGER_PATTERN)
    return recs.where((count != F.lit(len(LOG_RECORD_FIELDS))) | bad_bytes).select(
        "logs", "timestamp", count.cast("int").alias("field_count"))


def line_record_totals(lines: DataFrame, minute: str = "1 minute") -> DataFrame:
    """Per tumbling minute of arrival: lines and records (empty tokens included).

    Records are counted as array sizes per line, so nothing is exploded.
    """
    return (
        lines.groupBy(F.window("timestamp", minute))
        .agg(F.count(F.lit(1)).alias("line_count"), F.sum(F.size(line_records("value"))).cast("bigint").alias("record_count"))
        .select(F.col("window.start").alias("minute_start"), "line_count", "record_count")
    )


def late_lines(lines: DataFrame, delay_seconds: float = 3.0) -> DataFrame:
    """Lines arriving more than ``delay_seconds`` behind the latest earlier line (by ``line_no``).

    ``behind_us`` is the gap to that high mark in microseconds.  The high mark is a
    distributed prefix maximum, not a single-task window.
    """
    marked = max_of_earlier(lines.select("line_no", "timestamp"), "line_no", "timestamp", out="_high")
    behind = F.unix_micros(F.col("_high")) - F.unix_micros(F.col("timestamp"))
    return (
        marked.where(behind > F.lit(int(round(delay_seconds * 1_000_000))))
        .select("line_no", "timestamp", behind.cast("bigint").alias("behind_us"))
    )


def host_sessions(parsed: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Per hostname, runs of records with no pause longer than ``gap``, with records and bytes.

    Records of one host within one slot of length ``gap`` always share a session, so they are
    added up first.  A busy host then has at most one row per slot, however many its records.
    """
    slots = (
        parsed.where(F.col("hostname").isNotNull())
        .groupBy("hostname", F.window("timestamp", gap))
        .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"),
             F.count(F.lit(1)).alias("record_count"), F.sum("bytes").alias("total_bytes"))
    )
    in_time = Window.partitionBy("hostname").orderBy("first")
    pause_over = F.lag("last").over(in_time) + F.expr(f"INTERVAL {gap}")
    starts = F.when(F.col("first") <= pause_over, 0).otherwise(1)
    return (
        slots.withColumn("_starts", starts).withColumn("_session", F.sum("_starts").over(in_time))
        .groupBy("hostname", "_session")
        .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"),
             F.sum("record_count").alias("record_count"), F.sum("total_bytes").alias("total_bytes"))
        .drop("_session")
    )


# DuckDB SQL stating the same results over tables registered under their own names.

RECORDS_SQL = """
SELECT logs, "timestamp", f[1] AS idx, f[2] AS hostname, f[3] AS "time", f[4] AS method, f[5] AS resource,
       f[6] AS responsecode,
       CASE WHEN regexp_full_match(f[7], '[+-]?[0-9]+') THEN TRY_CAST(f[7] AS BIGINT) END AS bytes
FROM (SELECT logs, "timestamp", string_split(logs, ',') AS f
      FROM (SELECT unnest(string_split(value, ' ')) AS logs, "timestamp" FROM log_lines))
"""

_WINDOWED = f"""
SELECT r.*, to_timestamp(CAST(ws AS DOUBLE) / 1000000) AS window_start,
       to_timestamp(CAST(ws + 60000000 AS DOUBLE) / 1000000) AS window_end
FROM ({RECORDS_SQL}) r,
     (SELECT unnest([0, 30000000]) AS back) b,
     LATERAL (SELECT epoch_us(r."timestamp") // 30000000 * 30000000 - b.back AS ws)
"""

PARSE_LOGS_SQL = RECORDS_SQL

HOST_REQUEST_COUNTS_SQL = f"""
SELECT window_start, window_end, hostname, count(*) AS request_count FROM ({_WINDOWED}) GROUP BY 1, 2, 3
"""

HOST_BYTES_SQL = f"""
SELECT * FROM (SELECT window_start, window_end, hostname, CAST(sum(bytes) AS BIGINT) AS total_bytes
              FROM ({_WINDOWED}) GROUP BY 1, 2, 3)
WHERE hostname IS NOT NULL AND total_bytes IS NOT NULL
"""

SUCCESSFUL_GETS_BY_HOST_SQL = f"""
SELECT hostname, count(*) AS request_count FROM ({RECORDS_SQL})
WHERE method = 'GET' AND responsecode = '200' GROUP BY 1
"""

GIF_REQUEST_COUNTS_SQL = f"""
SELECT window_start, window_end, count(*) AS gif_count FROM ({_WINDOWED})
WHERE contains(resource, 'gif') GROUP BY 1, 2
"""

RESPONSE_CODE_WINDOW_COUNTS_SQL = f"""
SELECT window_start, window_end, responsecode, count(*) AS request_count FROM ({_WINDOWED}) GROUP BY 1, 2, 3
"""

TOP_HOSTS_BY_BYTES_SQL = f"""
SELECT hostname, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes FROM ({RECORDS_SQL})
WHERE hostname IS NOT NULL GROUP BY 1 ORDER BY total_bytes DESC, hostname LIMIT 10
"""

MALFORMED_LOG_RECORDS_SQL = f"""
SELECT logs, "timestamp", CAST(len(string_split(logs, ',')) AS INTEGER) AS field_count FROM ({RECORDS_SQL})
WHERE len(string_split(logs, ',')) <> 7 OR (string_split(logs, ',')[7] <> '-' AND NOT regexp_full_match(string_split(logs, ',')[7], '[+-]?[0-9]+'))
"""

LINE_RECORD_TOTALS_SQL = """
SELECT to_timestamp(CAST(epoch_us("timestamp") // 60000000 * 60 AS DOUBLE)) AS minute_start, count(*) AS line_count,
       CAST(sum(len(string_split(value, ' '))) AS BIGINT) AS record_count
FROM log_lines GROUP BY 1
"""

LATE_LOG_LINES_SQL = """
SELECT line_no, "timestamp", epoch_us(high) - epoch_us("timestamp") AS behind_us
FROM (SELECT line_no, "timestamp",
             max("timestamp") OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
      FROM log_lines)
WHERE epoch_us(high) - epoch_us("timestamp") > 3000000
"""

HOST_SESSIONS_SQL = f"""
SELECT hostname, min("timestamp") AS session_start, max("timestamp") AS session_end, count(*) AS record_count,
       CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM (SELECT *, sum(starts) OVER (PARTITION BY hostname ORDER BY "timestamp") AS session
      FROM (SELECT *, CASE WHEN "timestamp" - lag("timestamp") OVER (PARTITION BY hostname ORDER BY "timestamp")
                                <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
            FROM ({RECORDS_SQL.replace("log_lines", "month_log_lines")}) WHERE hostname IS NOT NULL))
GROUP BY hostname, session
"""
