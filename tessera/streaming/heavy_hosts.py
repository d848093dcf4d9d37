"""The hosts that send a large share of a live log's records, found in bounded memory.

The state of the stream is one row: the number of records and a frequent-items sketch of
their hosts.  The sketch follows a fixed number of hosts, however many there are.  Sketches
merge, so each task sends one, and Spark's state store keeps the row across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.logfields import field, line_records, record_fields
from tessera.session import path_exists
from tessera.streaming.log_monitor import latest_batch, whole_result_writer

SHARE = 0.01
# Counts are then at most 0.022 % of all records too high, and hosts beyond that share are never missed.
HOSTS_FOLLOWED = 10_000


def host_sketch(lines: DataFrame, hosts_followed: int = HOSTS_FOLLOWED) -> DataFrame:
    """One row: ``records`` that name a host, and the ``hosts`` sketch over them.  For tables and streams."""
    named = lines.select(F.explode(line_records("value")).alias("record")).select(
        field(record_fields("record"), 1).alias("hostname")).where("hostname IS NOT NULL")
    return named.agg(F.count(F.lit(1)).alias("records"),
                     F.call_function("approx_top_k_accumulate", "hostname", F.lit(hosts_followed)).alias("hosts"))


def heavy_hosts(sketch: DataFrame, share: float = SHARE) -> DataFrame:
    """``hostname, request_count`` of the hosts that sent at least ``share`` of the records.

    Every such host is found.  Others can appear only if they miss the share by less than the
    error of the sketch.
    """
    # No more than 1 / share hosts can have that share; the rest is room for the sketch's error.
    most = F.lit(int(2 / share))
    found = sketch.select("records", F.inline(F.call_function("approx_top_k_estimate", "hosts", most)))
    return found.where(F.col("count") >= F.col("records") * F.lit(share)).select(
        F.col("item").alias("hostname"), F.col("count").alias("request_count"))


def start(lines: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the sketch of a stream of lines up to date under ``out``; a restart goes on where the last run stopped.

    By default it reads what is there and ends.
    """
    return (host_sketch(lines).writeStream.outputMode("complete").option("checkpointLocation", f"{out}/checkpoint")
            .foreachBatch(whole_result_writer(f"{out}/sketch")).trigger(**(trigger or {"availableNow": True})).start())


def read_heavy_hosts(spark: SparkSession, out: str, share: float = SHARE) -> DataFrame:
    """The heavy hosts of all lines read so far; none before the first line."""
    if not path_exists(spark, f"{out}/sketch"):
        return spark.createDataFrame([], "hostname string, request_count bigint")
    return heavy_hosts(latest_batch(spark, f"{out}/sketch"), share)
