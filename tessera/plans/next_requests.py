"""What a host asks for next after each resource of the site, to decide what to fetch ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.logfields import line_records, named_fields, record_fields
from tessera.plans.weblogs import SESSION_GAP
from tessera.schemas import LOG_RECORD_FIELDS


def first_requests(lines: DataFrame) -> DataFrame:
    """``hostname, resource, at``: records with exactly seven fields, each text once.

    ``at`` is where the text first arrived: its line's timestamp and number, and its place there.
    """
    placed = lines.select("timestamp", "line_no", F.posexplode(line_records("value")).alias("place", "request"))
    return (
        placed.where(F.size(record_fields("request")) == len(LOG_RECORD_FIELDS))
        .groupBy("request").agg(F.min(F.struct("timestamp", "line_no", "place")).alias("at"))
        .select(*named_fields("request"), "at").select("hostname", "resource", "at")
    )


def following(requests: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """``resource, next_resource`` of every two requests of a host in a row, at most ``gap`` apart.

    Time is cut into slots of length ``gap``.  Within a slot every request follows the one
    before it; from slot to slot only the first and last requests matter.  So a busy host is
    spread over many tasks, and the window over a whole host has one row per slot.
    """
    # Both halves below read this one shuffle.
    slotted = (requests.withColumn("arrival", F.col("at.timestamp"))
               .select("hostname", "resource", "at", F.window("arrival", gap).alias("slot")).repartition("hostname", "slot"))
    in_slot = Window.partitionBy("hostname", "slot").orderBy("at")
    within = slotted.select("resource", F.lead("resource").over(in_slot).alias("next_resource")).where("next_resource IS NOT NULL")

    request = F.struct("at", "resource")
    ends = slotted.groupBy("hostname", "slot").agg(F.min(request).alias("first"), F.max(request).alias("last"))
    before = F.lag("last").over(Window.partitionBy("hostname").orderBy("slot"))
    across = (ends.select(before.alias("before"), "first")
              .where(F.col("first.at.timestamp") <= F.col("before.at.timestamp") + F.expr(f"INTERVAL {gap}"))
              .select(F.col("before.resource").alias("resource"), F.col("first.resource").alias("next_resource")))
    return within.unionByName(across)


def next_requests(lines: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Per resource and next resource: how often the one follows the other, and its share of all that follows."""
    counts = following(first_requests(lines), gap).groupBy("resource", "next_resource").agg(
        F.count(F.lit(1)).alias("follow_count"))
    totals = counts.groupBy("resource").agg(F.sum("follow_count").alias("total"))
    return counts.join(totals, "resource").select("resource", "next_resource", "follow_count",
                                                  (F.col("follow_count") / F.col("total")).alias("share"))


# DuckDB SQL stating the same result over the line table registered under its own name.

NEXT_REQUESTS_SQL = """
WITH records AS (
  SELECT unnest(string_split(value, ' ')) AS request, generate_subscripts(string_split(value, ' '), 1) AS place,
         line_no, "timestamp" AS arrival
  FROM month_log_lines),
requests AS (
  SELECT DISTINCT ON (request) string_split(request, ',') AS f, arrival, line_no, place
  FROM records WHERE len(string_split(request, ',')) = 7 ORDER BY request, arrival, line_no, place),
following AS (
  SELECT f[5] AS resource, lead(f[5]) OVER host AS next_resource, lead(arrival) OVER host - arrival AS pause
  FROM requests WINDOW host AS (PARTITION BY f[2] ORDER BY arrival, line_no, place))
SELECT resource, next_resource, count(*) AS follow_count,
       count(*) / CAST(sum(count(*)) OVER (PARTITION BY resource) AS DOUBLE) AS share
FROM following WHERE pause <= INTERVAL 30 MINUTE GROUP BY resource, next_resource
"""
