"""The request archive under repeats, restarts and failures."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.jobs import streams
from tessera.streaming import log_monitor, request_archive
from tests.sqlcheck import assert_same, data_dir

NOW = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
DAY = 86_400


def land(spark, folder, name, *values):
    spark.createDataFrame([(i, value, NOW) for i, value in enumerate(values)],
                          "line_no long, value string, timestamp timestamp").coalesce(1).write.parquet(f"{folder}/{name}")


def archived(spark, archive):
    return sorted(row["request"] for row in request_archive.read_archive(spark, archive).collect())


def run(spark, landing, archive):
    lines = log_monitor.read_line_files(spark, f"{landing}/*/*.parquet", max_files_per_trigger=1)
    log_monitor.drain_and_stop([request_archive.start(lines, archive)])


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_matches_sql(spark, dataset):
    root = data_dir(dataset)
    assert_same(streams.request_archive(spark, root), root, request_archive.REQUEST_ARCHIVE_SQL)


def test_repeats_are_stored_once_however_late(spark, scratch):
    landing, archive = f"{scratch}/landing", f"{scratch}/archive"
    # Made-up requests on two days, one without a time, and records that are none.
    a, b, c = f"1,h,{DAY},GET,/,200,5", f"2,h,{3 * DAY},GET,/,200,-", "3,H,soon,get,,200,99999999999999999999"
    land(spark, landing, "1", f"{a} {a}  {b}", "x,y")
    run(spark, landing, archive)
    land(spark, landing, "2", f"{c} {a}", None)
    land(spark, landing, "3", f"{b} {c}", "")
    run(spark, landing, archive)
    run(spark, landing, archive)
    assert archived(spark, archive) == [a, b, c]
    rows = {row["idx"]: row for row in request_archive.read_archive(spark, archive).collect()}
    assert (rows["1"]["request_day"], rows["3"]["request_day"]) == (dt.date(1970, 1, 2), None)
    assert (rows["1"]["bytes"], rows["2"]["bytes"], rows["3"]["bytes"], rows["3"]["resource"]) == (5, None, None, "")


def test_a_batch_that_failed_half_way_is_completed(spark, scratch):
    requests = [f"{i},h,{i * DAY},GET,/,200,1" for i in range(6)]
    lines = spark.createDataFrame([(" ".join(requests), NOW)], "value string, timestamp timestamp")
    # Some of the batch is there already, as after a failure during its write.
    request_archive.add_batch(lines.withColumn("value", F.lit(" ".join(requests[:3]))), f"{scratch}/archive")
    request_archive.add_batch(lines, f"{scratch}/archive")
    request_archive.add_batch(lines, f"{scratch}/archive")
    assert archived(spark, f"{scratch}/archive") == requests


def test_times_and_counts_beyond_their_types_are_unknown(spark, scratch):
    lines = spark.createDataFrame([(f"1,h,{-2**63},GET,/,200,{2**63}", NOW)], "value string, timestamp timestamp")
    (row,) = request_archive.requests(lines).collect()
    assert row["request_time"] is row["request_day"] is row["bytes"] is None
