"""A lasting archive of a log stream: every request once, by the day on which it was made.

Lines are sent again, minutes or months later, and streams are restarted or read from the
beginning.  None of this changes the archive, because a batch adds only requests whose text
the archive doesn't hold yet.  Equal texts have the same day, so a batch looks only at the
days that occur in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.logfields import base10_integer, line_records, named_fields, record_fields
from tessera.operators.lineage import cut
from tessera.schemas import LOG_RECORD_FIELDS
from tessera.session import path_exists

DAY = "request_day"
FIELDS = ["idx", "hostname", "method", "resource", "responsecode"]
# Seconds from 1970 that a timestamp can hold.
LAST_SECOND = (2**63 - 1) // 1_000_000
STORED = T.StructType([T.StructField("request", T.StringType()), *[T.StructField(name, T.StringType()) for name in FIELDS],
                       T.StructField("request_time", T.TimestampType()), T.StructField("bytes", T.LongType()),
                       T.StructField(DAY, T.DateType())])


def requests(lines: DataFrame) -> DataFrame:
    """One row per record with exactly seven fields: its text as ``request``, its fields, and its UTC day."""
    records = lines.select(F.explode(line_records("value")).alias("request"))
    whole = records.where(F.size(record_fields("request")) == len(LOG_RECORD_FIELDS))
    seconds = base10_integer("time")
    in_range = F.when(seconds.between(-LAST_SECOND, LAST_SECOND), seconds)
    return whole.select("request", *named_fields("request")).select(
        "request", *FIELDS, F.timestamp_seconds(in_range).alias("request_time"), base10_integer("bytes").alias("bytes"),
        F.date_from_unix_date(F.floor(in_range / 86_400).cast("int")).alias(DAY))


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Every archived request with its day; filters on ``request_day`` read only those days."""
    folder = f"{archive}/requests"
    return spark.read.schema(STORED).parquet(folder) if path_exists(spark, folder) else spark.createDataFrame([], STORED)


def add_batch(batch: DataFrame, archive: str) -> None:
    """Archive the requests of some lines that the archive lacks.

    Doing it again, also after a failure in the middle of the write, adds what is missing.
    """
    spark = batch.sparkSession
    found = cut(requests(batch).dropDuplicates(["request"]))
    days = [row[DAY] for row in found.select(F.col(DAY).cast("string").alias(DAY)).distinct().collect()]
    dated = F.col(DAY).isin([F.lit(day).cast("date") for day in days if day])
    held = read_archive(spark, archive).where(dated | F.col(DAY).isNull() if None in days else dated)
    (found.join(held.select("request"), "request", "left_anti").hint("rebalance", DAY)
     .write.mode("append").partitionBy(DAY).parquet(f"{archive}/requests"))


def start(lines: DataFrame, archive: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the archive up with a stream of lines; a restart goes on where the last run stopped.

    By default it archives what is there and ends.  Only one stream may write to an archive at a time.
    """
    return (lines.writeStream.option("checkpointLocation", f"{archive}/checkpoint")
            .foreachBatch(lambda batch, _: add_batch(batch, archive))
            .trigger(**(trigger or {"availableNow": True})).start())


# DuckDB SQL stating the same result over the line table registered under its own name.

REQUEST_ARCHIVE_SQL = """
SELECT f[1] AS idx, f[2] AS hostname,
       to_timestamp(CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END) AS request_time,
       f[4] AS method, f[5] AS resource, f[6] AS responsecode,
       CASE WHEN regexp_full_match(f[7], '[+-]?[0-9]+') THEN TRY_CAST(f[7] AS BIGINT) END AS bytes
FROM (SELECT string_split(request, ',') AS f FROM (SELECT DISTINCT unnest(string_split(value, ' ')) AS request FROM month_log_lines))
WHERE len(f) = 7
"""
