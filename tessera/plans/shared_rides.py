"""How many pairs of trips could have shared one cab, to judge a ride-sharing offer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.duplicates import repeated_rows

MAX_GAP = "5 minutes"
ENDS = ["PULocationID", "DOLocationID"]


def shared_ride_potential(trips: DataFrame, max_gap: str = MAX_GAP, pickup: str = "tpep_pickup_datetime") -> DataFrame:
    """Per pickup and drop-off zone: trips, and the most pairs of them with pickups at most ``max_gap`` apart.

    A trip belongs to one pair at most, and equal rows are one trip.  In a run of trips without
    a longer pause, neighbours can always pair up, so a run of n trips gives n // 2 pairs, and
    no pair reaches beyond a run.  Trips within one slot of length ``max_gap`` share a run, so
    they are counted first: a busy route has one row per slot, however many its trips.
    """
    # Surplus copies are taken off the counts, so whole rows are shuffled only where they repeat.
    surplus = repeated_rows(trips).select(*ENDS, pickup, (1 - F.col("copies")).alias("trips"))
    slots = (
        trips.select(*ENDS, pickup, F.lit(1).cast("bigint").alias("trips")).unionByName(surplus)
        .groupBy(*ENDS, F.window(pickup, max_gap))
        .agg(F.min(pickup).alias("first"), F.max(pickup).alias("last"), F.sum("trips").alias("trips"))
    )
    in_time = Window.partitionBy(*ENDS).orderBy("first")
    pause_over = F.lag("last").over(in_time) + F.expr(f"INTERVAL {max_gap}")
    starts = F.when(F.col("first") <= pause_over, 0).otherwise(1)
    runs = (slots.withColumn("starts", starts).withColumn("run", F.sum("starts").over(in_time))
            .groupBy(*ENDS, "run").agg(F.sum("trips").alias("trips")))
    return runs.groupBy(*ENDS).agg(F.sum("trips").alias("trip_count"),
                                   F.sum(F.floor(F.col("trips") / 2)).alias("shared_pairs"))


# DuckDB SQL stating the same result over the trip table registered under its own name.

SHARED_RIDE_POTENTIAL_SQL = """
WITH trips AS (SELECT DISTINCT * FROM yellow_trips),
starts AS (
  SELECT PULocationID, DOLocationID, tpep_pickup_datetime AS pickup,
         CASE WHEN tpep_pickup_datetime - lag(tpep_pickup_datetime) OVER (PARTITION BY PULocationID, DOLocationID ORDER BY tpep_pickup_datetime) <= INTERVAL 5 MINUTE
              THEN 0 ELSE 1 END AS start
  FROM trips),
runs AS (
  SELECT *, sum(start) OVER (PARTITION BY PULocationID, DOLocationID ORDER BY pickup, start DESC ROWS UNBOUNDED PRECEDING) AS run
  FROM starts),
sizes AS (SELECT PULocationID, DOLocationID, count(*) AS trips FROM runs GROUP BY PULocationID, DOLocationID, run)
SELECT PULocationID, DOLocationID, CAST(sum(trips) AS BIGINT) AS trip_count, CAST(sum(trips // 2) AS BIGINT) AS shared_pairs
FROM sizes GROUP BY PULocationID, DOLocationID
"""
