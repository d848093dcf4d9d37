"""Taxi queries over a folder of tables, and the whole yellow-taxi tip report job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera import schemas
from tessera.operators.duplicates import repeated_rows
from tessera.plans import cab_waits, shared_rides, taxi, tip_upkeep
from tessera.plans import tip_forecast as tips
from tessera.session import run_folder
from tessera.sources.csv_files import read_csv, write_csv
from tessera.sources.tables import load


def _zones(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "taxi_zones")


def _yellow(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "yellow_trips")


def _green(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "green_trips")


def zone_lookup_load(spark: SparkSession, root: str) -> DataFrame:
    """The zone lookup, typed with its declared schema, as the shared dimension."""
    return taxi.zone_lookup(_zones(spark, root))


def yellow_trip_count(spark: SparkSession, root: str) -> DataFrame:
    return taxi.row_count(_yellow(spark, root))


def green_trip_count(spark: SparkSession, root: str) -> DataFrame:
    return taxi.row_count(_green(spark, root))


def short_expensive_trips_daily(spark: SparkSession, root: str) -> DataFrame:
    return taxi.short_expensive_trips_daily(_yellow(spark, root))


def trips_with_zones(spark: SparkSession, root: str) -> DataFrame:
    return taxi.with_zones(_yellow(spark, root), _zones(spark, root))


def trips_with_route(spark: SparkSession, root: str) -> DataFrame:
    return taxi.with_route(trips_with_zones(spark, root))


def route_month_tips(spark: SparkSession, root: str) -> DataFrame:
    return taxi.route_month_tips(trips_with_route(spark, root))


def zero_tip_routes(spark: SparkSession, root: str) -> DataFrame:
    return taxi.zero_tip_routes(route_month_tips(spark, root))


def top_tip_routes(spark: SparkSession, root: str) -> DataFrame:
    return taxi.top_tip_routes(route_month_tips(spark, root))


def green_trips_with_zones(spark: SparkSession, root: str) -> DataFrame:
    return taxi.with_zones(_green(spark, root), _zones(spark, root))


def green_route_month_tips(spark: SparkSession, root: str) -> DataFrame:
    return taxi.route_month_tips(taxi.with_route(green_trips_with_zones(spark, root), taxi.GREEN_PICKUP))


def daily_trip_counts(spark: SparkSession, root: str) -> DataFrame:
    return taxi.daily_trip_counts(_yellow(spark, root))


def zone_pickup_counts(spark: SparkSession, root: str) -> DataFrame:
    return taxi.zone_pickup_counts(_yellow(spark, root), _zones(spark, root))


def top_pickup_zones(spark: SparkSession, root: str) -> DataFrame:
    return taxi.top_pickup_zones(_yellow(spark, root), _zones(spark, root))


def borough_flow_matrix(spark: SparkSession, root: str) -> DataFrame:
    return taxi.borough_flow_matrix(_yellow(spark, root), _green(spark, root), _zones(spark, root))


def zone_hourly_demand(spark: SparkSession, root: str) -> DataFrame:
    return taxi.zone_hourly_demand(_yellow(spark, root), _zones(spark, root))


def zone_tip_outliers(spark: SparkSession, root: str) -> DataFrame:
    return taxi.zone_tip_outliers(_yellow(spark, root), _zones(spark, root))


def peak_trips_under_way(spark: SparkSession, root: str) -> DataFrame:
    return taxi.peak_trips_under_way(_yellow(spark, root))


def duplicate_trip_rows(spark: SparkSession, root: str) -> DataFrame:
    return taxi.duplicate_trip_rows(_yellow(spark, root))


def monthly_payment_totals(spark: SparkSession, root: str) -> DataFrame:
    return taxi.monthly_payment_totals(_yellow(spark, root))


def tip_forecast(spark: SparkSession, root: str) -> DataFrame:
    """December's yellow trips with the tips that the trips from January to November lead to expect."""
    return tips.forecast(_yellow(spark, root))


def zone_cab_waits(spark: SparkSession, root: str) -> DataFrame:
    return cab_waits.zone_cab_waits(_yellow(spark, root))


def shared_ride_potential(spark: SparkSession, root: str) -> DataFrame:
    return shared_rides.shared_ride_potential(_yellow(spark, root))


def route_tips_upkeep(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Record all yellow trips in the store of route tip statistics, then take the surplus copies of
    repeated rows back out; return the stored statistics."""
    store = store or run_folder(spark, "route_tips_upkeep")
    trips, zones = _yellow(spark, root), _zones(spark, root)
    tip_upkeep.apply_batch(trips.withColumn("change", F.lit(1)), zones, store, 0)
    surplus = repeated_rows(trips).withColumn("change", 1 - F.col("copies"))
    tip_upkeep.apply_batch(surplus, zones, store, 1)
    return tip_upkeep.read_stats(spark, store)


def trip_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Split yellow trips into quarantined and clean rows with one scan and one write.

    Rows land under ``<out>/outcome=quarantine`` (with their ``reason``) and
    ``<out>/outcome=clean`` (the clean trip table; its ``reason`` is NULL).  Returns the
    quarantined rows read back.
    """
    out = out or run_folder(spark, "trip_quarantine")
    tagged = taxi.tag_trip_rules(_yellow(spark, root), _zones(spark, root))
    outcome = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    tagged.withColumn("outcome", outcome).write.mode("errorifexists").partitionBy("outcome").parquet(out)
    return _trips_with_outcome(spark, out, "quarantine")


def _trips_with_outcome(spark: SparkSession, out: str, outcome: str) -> DataFrame:
    """Rows of one outcome; none if no trip had it.  Other outcomes' files are not read."""
    schema = T.StructType([*schemas.YELLOW_TRIPS.fields, T.StructField("reason", T.StringType()),
                           T.StructField("outcome", T.StringType())])
    return spark.read.schema(schema).parquet(out).where(F.col("outcome") == outcome).drop("outcome")


def read_clean_trips(spark: SparkSession, out: str) -> DataFrame:
    """The clean trip table written by :func:`trip_quarantine`."""
    return _trips_with_outcome(spark, out, "clean").drop("reason")


def csv_roundtrip(spark: SparkSession, root: str, out: str | None = None, single_file_copy: bool = False,
                  least_files: int = 8) -> DataFrame:
    """Write yellow trips as headered CSV files into a run-stamped folder and read them back
    typed, through a file pattern, with the header checked against the declared schema.

    Each task writes what it reads.  Only a table that one task would read is dealt to
    ``least_files``.
    """
    out, trips = out or run_folder(spark, "yellow_trips_csv"), _yellow(spark, root)
    write_csv(trips, f"{out}/files", files=least_files if trips.rdd.getNumPartitions() == 1 else None)
    if single_file_copy:
        write_csv(trips, f"{out}/single", single_file=True)
    return read_csv(spark, f"{out}/files/*.csv", schemas.YELLOW_TRIPS)


def taxi_tip_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The whole yellow-taxi job.

    Writes, under a new run folder: the trip count, daily short expensive trips, the
    zone-enriched trips with route and month (partitioned by month), the route-month tip
    statistics, the zero-tip routes and the top 10 routes.  The statistics are computed
    from the enriched table as written (reading three of its columns), and the two
    reports from the statistics as written, so nothing is computed twice.  Returns the
    route-month statistics read back.
    """
    out = out or run_folder(spark, "taxi_tip_report")
    zones = _zones(spark, root)
    trips = _yellow(spark, root)

    taxi.row_count(trips).write.parquet(f"{out}/trip_count")
    taxi.short_expensive_trips_daily(trips).write.parquet(f"{out}/short_expensive_trips_daily")
    enriched = taxi.routed_by_month(trips, zones)
    enriched.write.partitionBy("month").parquet(f"{out}/trips_with_route")

    routed = spark.read.schema(enriched.schema).parquet(f"{out}/trips_with_route").select("month", "route", "tip_amount")
    taxi.route_month_tips(routed).write.parquet(f"{out}/route_month_tips")
    stats = spark.read.parquet(f"{out}/route_month_tips")
    taxi.zero_tip_routes(stats).write.parquet(f"{out}/zero_tip_routes")
    taxi.top_tip_routes(stats).coalesce(1).write.parquet(f"{out}/top_tip_routes")
    return stats
