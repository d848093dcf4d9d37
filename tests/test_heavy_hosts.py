"""Heavy hosts of a stream, against exact counts."""

import datetime as dt
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from tessera.jobs import streams
from tessera.streaming import heavy_hosts, log_monitor
from tests.sqlcheck import data_dir


def check(found, exact):
    """The counts of ``found`` are near the exact ones, no heavy host is missing and no light one is in it."""
    total = sum(exact.values())
    assert {host for host, n in exact.items() if n >= 0.01 * total} <= set(found)
    for host, count in found.items():
        assert exact[host] >= 0.009 * total and abs(count - exact[host]) <= 0.001 * total


def counts(df):
    return {row["hostname"]: row["request_count"] for row in df.collect()}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_line_table(spark, dataset):
    root = data_dir(dataset)
    hosts = duckdb.sql(f"""SELECT string_split(record, ',')[2] FROM (SELECT unnest(string_split(value, ' ')) AS record
                           FROM read_parquet('{root}/log_lines.parquet')) WHERE contains(record, ',')""").fetchall()
    check(counts(streams.heavy_hosts(spark, root)), Counter(host for host, in hosts))


def test_many_more_hosts_than_are_followed_over_restarts(spark, scratch):
    # Made-up hosts: nearly every record comes from a host of its own; 20 hosts hold 1.1 % each, 20 hold 0.8 %.
    def host(i):
        part = i % 1000
        return F.when(part < 220, F.concat(F.lit("heavy"), (part / 11).cast("int"))).when(
            part < 380, F.concat(F.lit("light"), ((part - 220) / 8).cast("int"))).otherwise(F.concat(F.lit("once"), i))

    rows, batches = 400_000, 4
    for batch in range(batches):
        part = spark.range(batch * rows // batches, (batch + 1) * rows // batches)
        # The heavy hosts come first in one batch and last in the next.
        ordered = part.withColumn("host", host(F.col("id"))).coalesce(1).sortWithinPartitions("host", ascending=batch % 2 == 0)
        ordered.select(F.col("id").alias("line_no"), F.concat(F.lit("1,"), "host", F.lit(",x lone")).alias("value"),
                       F.lit(dt.datetime(2026, 2, 1)).alias("timestamp")).write.parquet(f"{scratch}/landing/{batch}")
        if batch in (1, 3):
            # Two batches in one run; the second run goes on from the first.
            lines = log_monitor.read_line_files(spark, f"{scratch}/landing/*/*.parquet", max_files_per_trigger=1)
            log_monitor.drain_and_stop([heavy_hosts.start(lines, f"{scratch}/out")])
    found = counts(heavy_hosts.read_heavy_hosts(spark, f"{scratch}/out"))
    assert set(found) == {f"heavy{i}" for i in range(20)}
    assert all(abs(count - 0.011 * rows) <= 0.001 * rows for count in found.values())
    (state,) = log_monitor.latest_batch(spark, f"{scratch}/out/sketch").collect()
    assert state["records"] == rows and len(state["hosts"]["sketch"]) < 1_000_000


def test_hosts_that_are_heavy_no_longer_disappear(spark, scratch):
    assert counts(heavy_hosts.read_heavy_hosts(spark, scratch)) == {}
    lines = spark.createDataFrame([("1,a,x 2,,x 3",), ("",), (None,)], "value string")
    sketch = heavy_hosts.host_sketch(lines)
    assert counts(heavy_hosts.heavy_hosts(sketch)) == {"a": 1, "": 1}
    assert counts(heavy_hosts.heavy_hosts(sketch, share=0.6)) == {}
    assert counts(heavy_hosts.heavy_hosts(heavy_hosts.host_sketch(lines.limit(0)))) == {}
