"""How long cabs had been free in a zone when the next passenger was picked up there."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.dates import seconds_between
from tessera.operators.median import lower_medians


def with_last_dropoff(trips: DataFrame) -> DataFrame:
    """``zone, pickup, dropoff``: each pickup with the latest drop-off in its zone up to that moment.

    Pickups and drop-offs are laid out along the hours of each zone.  A pickup looks back
    within its hour, and else takes the latest drop-off of the zone's earlier hours, of which
    there is one row each.  So a busy zone is spread over many tasks.
    """
    event = lambda zone, time, is_pickup: F.struct(F.col(zone).alias("zone"), F.col(time).alias("time"), F.lit(is_pickup).alias("is_pickup"))
    events = trips.select(F.inline(F.array(event("PULocationID", "tpep_pickup_datetime", True),
                                           event("DOLocationID", "tpep_dropoff_datetime", False)))) \
        .withColumn("hour", F.date_trunc("hour", "time").cast("timestamp_ntz"))
    free = F.when(~F.col("is_pickup"), F.col("time"))
    before = Window.partitionBy("zone").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = events.groupBy("zone", "hour").agg(F.max(free).alias("last")).select(
        "zone", "hour", F.max("last").over(before).alias("earlier"))
    # A drop-off at the very moment of a pickup comes first.
    so_far = Window.partitionBy("zone", "hour").orderBy("time", "is_pickup").rowsBetween(Window.unboundedPreceding, 0)
    return (events.withColumn("within", F.max(free).over(so_far)).where("is_pickup").join(hours, ["zone", "hour"])
            .select("zone", F.col("time").alias("pickup"), F.coalesce("within", "earlier").alias("dropoff")))


def zone_cab_waits(trips: DataFrame) -> DataFrame:
    """Per pickup zone: pickups, those without an earlier drop-off there, and the median wait of the others."""
    counted = trips.where("tpep_dropoff_datetime > tpep_pickup_datetime")
    waits = with_last_dropoff(counted).select(F.col("zone").alias("PULocationID"),
                                              F.floor(seconds_between("dropoff", "pickup")).alias("wait"))
    pickups = counted.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("pickups"))
    return pickups.join(lower_medians(waits, ["PULocationID"], "wait"), "PULocationID", "left").select(
        "PULocationID", "pickups", (F.col("pickups") - F.coalesce("rows", F.lit(0))).alias("pickups_without_dropoff"),
        F.col("median").alias("median_wait_seconds"))


# DuckDB SQL stating the same result over the trip table registered under its own name.

ZONE_CAB_WAITS_SQL = """
WITH t AS (SELECT * FROM yellow_trips WHERE tpep_dropoff_datetime > tpep_pickup_datetime)
SELECT p.PULocationID, count(*) AS pickups, count(*) - count(d.free) AS pickups_without_dropoff,
       quantile_disc((epoch_us(p.tpep_pickup_datetime) - epoch_us(d.free)) // 1000000, 0.5) AS median_wait_seconds
FROM t p ASOF LEFT JOIN (SELECT DISTINCT DOLocationID, tpep_dropoff_datetime AS free FROM t) d
  ON p.PULocationID = d.DOLocationID AND p.tpep_pickup_datetime >= d.free
GROUP BY p.PULocationID
"""
