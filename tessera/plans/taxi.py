"""Taxi trips: zone enrichment, routes, tip statistics, daily and monthly totals, quarantine.

Trips are fact tables that grow with the data; the zone lookup is a fixed dimension of a
few hundred rows, joined by broadcast after a row-count check.  Money is summed exactly
as ``decimal(22,2)`` amounts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.dates import ntz
from tessera.functions.money import exact_dollar_sum
from tessera.operators.joins import sized_for_broadcast
from tessera.operators.lineage import cut
from tessera.operators.rules import first_broken_rule, split_by_rules

YELLOW_PICKUP = "tpep_pickup_datetime"
YELLOW_DROPOFF = "tpep_dropoff_datetime"
GREEN_PICKUP = "lpep_pickup_datetime"
GREEN_DROPOFF = "lpep_dropoff_datetime"
ZONE_FIELDS = (("Borough", "borough"), ("Zone", "zone"), ("service_zone", "service_zone"))
ROUTE_SEPARATOR = " to "


def zone_lookup(zones: DataFrame) -> DataFrame:
    """The zone dimension with snake_case names; rows without a LocationID are dropped."""
    return zones.where(F.col("LocationID").isNotNull()).select(
        F.col("LocationID").alias("location_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.col("service_zone").alias("service_zone"),
    )


def row_count(df: DataFrame) -> DataFrame:
    """One row, ``n_rows``: every row counts, repeated or dirty."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def short_expensive_trips_daily(trips: DataFrame, fare_above: float = 50, distance_below: float = 1,
                                start: str = "2023-02-01 00:00:00", end: str = "2023-02-07 00:00:00",
                                pickup: str = YELLOW_PICKUP) -> DataFrame:
    """Per pickup day, trips with ``fare_amount > fare_above`` and ``trip_distance < distance_below``
    picked up in ``[start, end)`` (wall clock).  All comparisons are plain column filters,
    so they reach the Parquet scan."""
    return (
        trips.where(
            (F.col("fare_amount") > F.lit(fare_above))
            & (F.col("trip_distance") < F.lit(distance_below))
            & (F.col(pickup) >= ntz(start))
            & (F.col(pickup) < ntz(end))
        )
        .groupBy(F.to_date(F.col(pickup)).alias("pickup_date"))
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )


def with_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips whose pickup and drop-off ids are both known zones, with the zones' attributes.

    The two location ids are replaced by ``pickup_*`` and ``dropoff_*`` borough, zone and
    service zone.  NULL or unknown ids drop the trip; repeated trips stay repeated.
    """
    z = sized_for_broadcast(zones.select("LocationID", *[src for src, _ in ZONE_FIELDS]))
    pu = z.select(F.col("LocationID").alias("_pu"), *[F.col(s).alias(f"pickup_{d}") for s, d in ZONE_FIELDS])
    do = z.select(F.col("LocationID").alias("_do"), *[F.col(s).alias(f"dropoff_{d}") for s, d in ZONE_FIELDS])
    keep = [c for c in trips.columns if c not in ("PULocationID", "DOLocationID")]
    return (
        trips.join(pu, trips["PULocationID"] == pu["_pu"])
        .join(do, F.col("DOLocationID") == do["_do"])
        .select(*[F.col(f"`{c}`") for c in keep],
                *[f"pickup_{d}" for _, d in ZONE_FIELDS],
                *[f"dropoff_{d}" for _, d in ZONE_FIELDS])
    )


def route_label(pickup_borough: Column | str = "pickup_borough", dropoff_borough: Column | str = "dropoff_borough") -> Column:
    """``'<pickup> to <dropoff>'``; a NULL borough is skipped, two give the empty string."""
    return F.concat_ws(ROUTE_SEPARATOR, pickup_borough, dropoff_borough)


def with_route(enriched: DataFrame, pickup: str = YELLOW_PICKUP) -> DataFrame:
    """Add ``route`` from the two boroughs and ``month`` (1-12, any year) of the pickup."""
    return enriched.withColumns({"route": route_label(), "month": F.month(F.col(pickup))})


def routed_by_month(trips: DataFrame, zones: DataFrame, pickup: str = YELLOW_PICKUP) -> DataFrame:
    """Trips with zones, route and month, ready to be written by month.

    Few tasks hold each month, and adaptive execution splits a busy one.  Trips are dealt
    out before the zone names widen them, and sorted before their route does.
    """
    month = F.month(F.col(pickup))
    dealt = trips.withColumn("month", month).hint("rebalance", "month")
    return with_route(with_zones(dealt, zones).sortWithinPartitions(month), pickup)


def route_month_tips(routed: DataFrame) -> DataFrame:
    """Per (month, route): trip count, exact tip total and average tip per trip (double).

    NULL tips count in the divisor but not in the total.  The aggregate is partial
    before the shuffle, so hot routes cost one row per task.
    """
    stats = routed.groupBy("month", "route").agg(
        F.count(F.lit(1)).alias("trip_count"),
        exact_dollar_sum("tip_amount").alias("total_tip_amount"),
    )
    return stats.withColumn("average_tip_per_trip", F.col("total_tip_amount").cast("double") / F.col("trip_count"))


def zero_tip_routes(stats: DataFrame) -> DataFrame:
    """Route-month groups whose average tip is exactly zero (NULL averages excluded)."""
    return stats.where(F.col("average_tip_per_trip") == F.lit(0.0))


def top_tip_routes(stats: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` groups with the highest average tip, ties by month then route."""
    return stats.orderBy(F.col("average_tip_per_trip").desc_nulls_last(), F.col("month").asc(), F.col("route").asc()).limit(k)


def quarantine_rules(pickup: str = YELLOW_PICKUP, dropoff: str = YELLOW_DROPOFF,
                     year_start: str = "2023-01-01 00:00:00", year_end: str = "2024-01-01 00:00:00"):
    """The trip rules, in the order they are checked, over columns added by :func:`trip_quarantine`."""
    return [
        ("unknown_pickup_zone", F.col("_pu_known").isNull()),
        ("unknown_dropoff_zone", F.col("_do_known").isNull()),
        ("pickup_out_of_range", (F.col(pickup) < ntz(year_start)) | (F.col(pickup) >= ntz(year_end))),
        ("dropoff_before_pickup", F.col(dropoff) < F.col(pickup)),
    ]


def _flag_known_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    ids = sized_for_broadcast(zones.select("LocationID").where(F.col("LocationID").isNotNull()).distinct())
    return (
        trips.join(ids.select(F.col("LocationID").alias("_pu_known")), F.col("PULocationID") == F.col("_pu_known"), "left")
        .join(ids.select(F.col("LocationID").alias("_do_known")), F.col("DOLocationID") == F.col("_do_known"), "left")
    )


def tag_trip_rules(trips: DataFrame, zones: DataFrame, pickup: str = YELLOW_PICKUP,
                   dropoff: str = YELLOW_DROPOFF) -> DataFrame:
    """Every trip with ``reason``: the first rule it breaks, NULL for a clean trip."""
    flagged = _flag_known_zones(trips, zones)
    reason = first_broken_rule(quarantine_rules(pickup, dropoff))
    return flagged.select(*[F.col(f"`{c}`") for c in trips.columns], reason.alias("reason"))


def trip_quarantine(trips: DataFrame, zones: DataFrame, pickup: str = YELLOW_PICKUP,
                    dropoff: str = YELLOW_DROPOFF) -> tuple[DataFrame, DataFrame]:
    """``(quarantined, clean)`` trips; quarantined rows carry the first rule they break."""
    quarantined, clean = split_by_rules(_flag_known_zones(trips, zones), quarantine_rules(pickup, dropoff))
    cols = [F.col(f"`{c}`") for c in trips.columns]
    return quarantined.select(*cols, "reason"), clean.select(*cols)


def daily_trip_counts(trips: DataFrame, pickup: str = YELLOW_PICKUP) -> DataFrame:
    """Per pickup calendar day (any year): trips, exact fare total and exact tip total."""
    return trips.groupBy(F.to_date(F.col(pickup)).alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        exact_dollar_sum("fare_amount").alias("total_fare"),
        exact_dollar_sum("tip_amount").alias("total_tip"),
    )


def zone_pickup_counts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickups per pickup zone id, with the zone's attributes where the lookup knows the id.

    Counted before the join, so only one row per id meets the (broadcast) lookup.
    """
    counts = trips.where(F.col("PULocationID").isNotNull()).groupBy(F.col("PULocationID").alias("location_id")).agg(
        F.count(F.lit(1)).alias("trip_count"))
    lookup = sized_for_broadcast(zone_lookup(zones))
    return counts.join(lookup, "location_id", "left").select(
        "location_id", "borough", "zone", "service_zone", "trip_count")


def top_pickup_zones(trips: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` known zones with the most pickups, ties by id."""
    counts = trips.where(F.col("PULocationID").isNotNull()).groupBy(F.col("PULocationID").alias("location_id")).agg(
        F.count(F.lit(1)).alias("trip_count"))
    lookup = sized_for_broadcast(zone_lookup(zones))
    return (
        counts.join(lookup, "location_id")
        .select("location_id", "borough", "zone", "service_zone", "trip_count")
        .orderBy(F.col("trip_count").desc(), F.col("location_id").asc())
        .limit(k)
    )


def borough_flows(enriched: DataFrame, pickup: str, color: str) -> DataFrame:
    """Trips per (pickup month, pickup borough, drop-off borough) of one trip table."""
    return enriched.groupBy(
        F.month(F.col(pickup)).alias("month"), "pickup_borough", "dropoff_borough"
    ).agg(F.count(F.lit(1)).alias("trip_count")).select(
        "month", "pickup_borough", "dropoff_borough", F.lit(color).alias("color"), "trip_count")


def borough_flow_matrix(yellow: DataFrame, green: DataFrame, zones: DataFrame) -> DataFrame:
    """Monthly trips between boroughs, per trip color; each table is aggregated before the union."""
    y = borough_flows(with_zones(yellow.select(YELLOW_PICKUP, "PULocationID", "DOLocationID"), zones), YELLOW_PICKUP, "yellow")
    g = borough_flows(with_zones(green.select(GREEN_PICKUP, "PULocationID", "DOLocationID"), zones), GREEN_PICKUP, "green")
    return y.unionByName(g)


def zone_hourly_demand(trips: DataFrame, zones: DataFrame, pickup: str = YELLOW_PICKUP) -> DataFrame:
    """Pickups and exact fare totals per known pickup zone, ISO weekday (1 = Monday) and hour.

    Aggregated per zone id first (map-side), so only one row per (zone, weekday, hour)
    meets the broadcast lookup.
    """
    counts = trips.groupBy(
        F.col("PULocationID").alias("location_id"),
        (F.weekday(F.col(pickup)) + 1).alias("weekday"),
        F.hour(F.col(pickup)).alias("hour"),
    ).agg(F.count(F.lit(1)).alias("trip_count"), exact_dollar_sum("fare_amount").alias("total_fare"))
    lookup = sized_for_broadcast(zone_lookup(zones).select("location_id", "borough", "zone"))
    return counts.join(lookup, "location_id").select(
        "location_id", "borough", "zone", "weekday", "hour", "trip_count", "total_fare")


def zone_tip_outliers(trips: DataFrame, zones: DataFrame, pickup: str = YELLOW_PICKUP,
                      fence: float = 1.5, accuracy: int = 10_000) -> DataFrame:
    """Trips whose tip share of the fare lies outside their (pickup zone, month) fences.

    Over trips in known pickup zones with a positive fare and a tip, ``tip_share`` is
    ``tip_amount / fare_amount``.  Per (zone, month), the quartiles of the share come from
    mergeable percentile sketches (exact ranks within ``1 / accuracy``); the fences are
    ``q1 - fence * iqr`` and ``q3 + fence * iqr``.  The quartile table has one row per
    zone and month, so it is joined back by broadcast after a row-count check.
    """
    lookup = sized_for_broadcast(zone_lookup(zones).select("location_id", "borough", "zone"))
    shares = (
        trips.where((F.col("fare_amount") > 0) & F.col("tip_amount").isNotNull())
        .select(F.col("PULocationID").alias("location_id"), F.month(F.col(pickup)).alias("month"),
                pickup, "fare_amount", "tip_amount",
                (F.col("tip_amount") / F.col("fare_amount")).alias("tip_share"))
        .join(lookup, "location_id")
    )
    quartiles = shares.groupBy("location_id", "month").agg(
        F.percentile_approx("tip_share", [0.25, 0.75], accuracy).alias("_q"))
    bounds = quartiles.select(
        "location_id", "month",
        (F.col("_q")[0] - F.lit(fence) * (F.col("_q")[1] - F.col("_q")[0])).alias("low_fence"),
        (F.col("_q")[1] + F.lit(fence) * (F.col("_q")[1] - F.col("_q")[0])).alias("high_fence"),
    )
    return (
        shares.join(sized_for_broadcast(cut(bounds)), ["location_id", "month"])
        .where((F.col("tip_share") < F.col("low_fence")) | (F.col("tip_share") > F.col("high_fence")))
        .select("location_id", "borough", "zone", "month", pickup, "fare_amount", "tip_amount", "tip_share",
                "low_fence", "high_fence")
    )


def peak_trips_under_way(trips: DataFrame, pickup: str = YELLOW_PICKUP, dropoff: str = YELLOW_DROPOFF) -> DataFrame:
    """Per day with a pickup, the most trips under way at once and the earliest time of it.

    A trip counts from its pickup up to, not including, its drop-off, on later days too.
    Changes are added up per moment first (whole seconds: at most 86,400 rows a day), then
    counted along each day, on top of what the days before leave under way.
    """
    midnight = F.col(pickup).cast("date").cast("timestamp_ntz")
    change = lambda time, by: F.struct(time.alias("time"), F.lit(by).alias("change"))
    moments = (
        trips.where(F.col(dropoff) > F.col(pickup))
        .select(F.inline(F.array(change(F.col(pickup), 1), change(F.col(dropoff), -1), change(midnight, 0))))
        .groupBy("time").agg(F.sum("change").alias("change"), F.count_if(F.col("change") == 1).alias("pickups"))
        .withColumn("trip_date", F.col("time").cast("date"))
    )
    # One row per day, so ordering them in one task is cheap.
    days = moments.groupBy("trip_date").agg(F.sum("change").alias("change"), F.sum("pickups").alias("day_pickups"))
    before = Window.orderBy("trip_date").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("trip_date", "day_pickups", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("carried"))
    under_way = F.col("carried") + F.sum("change").over(Window.partitionBy("trip_date").orderBy("time"))
    return (
        moments.join(carried.where("day_pickups > 0"), "trip_date").withColumn("under_way", under_way)
        .groupBy("trip_date").agg(F.max("under_way").alias("peak_trips"),
                                  F.min_by("time", F.struct(-F.col("under_way"), "time")).alias("peak_time"))
    )


def duplicate_trip_rows(trips: DataFrame) -> DataFrame:
    """Trip rows seen more than once (all columns equal, NULL equal to NULL), with ``copies``."""
    from tessera.operators.duplicates import repeated_rows

    return repeated_rows(trips).select(
        YELLOW_PICKUP, YELLOW_DROPOFF, "PULocationID", "DOLocationID", "fare_amount", "total_amount", "copies")


def monthly_payment_totals(trips: DataFrame, year: int = 2023, pickup: str = YELLOW_PICKUP) -> DataFrame:
    """Per month of ``year`` and payment type (NULL its own group): trips and exact totals.

    The year is a range filter on the raw pickup time, so it reaches the scan.
    """
    start, end = ntz(f"{year}-01-01 00:00:00"), ntz(f"{year + 1}-01-01 00:00:00")
    return (
        trips.where((F.col(pickup) >= start) & (F.col(pickup) < end))
        .groupBy(F.month(F.col(pickup)).alias("month"), "payment_type")
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            exact_dollar_sum("fare_amount").alias("total_fare"),
            exact_dollar_sum("tip_amount").alias("total_tip"),
            exact_dollar_sum("total_amount").alias("total_amount"),
        )
    )


# DuckDB SQL stating the same results over tables registered under their own names.

TRIPS_WITH_ZONES_SQL = """
SELECT t.* EXCLUDE (PULocationID, DOLocationID),
       pz.Borough AS pickup_borough, pz.Zone AS pickup_zone, pz.service_zone AS pickup_service_zone,
       dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone, dz.service_zone AS dropoff_service_zone
FROM yellow_trips t
JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID
"""

TRIPS_WITH_ROUTE_SQL = f"""
SELECT *, concat_ws(' to ', pickup_borough, dropoff_borough) AS route,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS month
FROM ({TRIPS_WITH_ZONES_SQL})
"""

ROUTE_MONTH_TIPS_SQL = f"""
SELECT month, route, count(*) AS trip_count,
       CAST(sum(CAST(tip_amount AS DECIMAL(22,2))) AS DECIMAL(22,2)) AS total_tip_amount,
       CAST(CAST(sum(CAST(tip_amount AS DECIMAL(22,2))) AS DECIMAL(22,2)) AS DOUBLE) / count(*) AS average_tip_per_trip
FROM ({TRIPS_WITH_ROUTE_SQL})
GROUP BY month, route
"""

ZERO_TIP_ROUTES_SQL = f"SELECT * FROM ({ROUTE_MONTH_TIPS_SQL}) WHERE average_tip_per_trip = 0"

TOP_TIP_ROUTES_SQL = f"""
SELECT * FROM ({ROUTE_MONTH_TIPS_SQL})
ORDER BY average_tip_per_trip DESC NULLS LAST, month, route LIMIT 10
"""

YELLOW_TRIP_COUNT_SQL = "SELECT count(*) AS n_rows FROM yellow_trips"

GREEN_TRIP_COUNT_SQL = "SELECT count(*) AS n_rows FROM green_trips"

SHORT_EXPENSIVE_TRIPS_DAILY_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trip_count
FROM yellow_trips
WHERE fare_amount > 50 AND trip_distance < 1
  AND tpep_pickup_datetime >= TIMESTAMP '2023-02-01 00:00:00'
  AND tpep_pickup_datetime < TIMESTAMP '2023-02-07 00:00:00'
GROUP BY 1
"""

TRIP_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT t.*,
         CASE WHEN pz.LocationID IS NULL THEN 'unknown_pickup_zone'
              WHEN dz.LocationID IS NULL THEN 'unknown_dropoff_zone'
              WHEN t.tpep_pickup_datetime IS NULL
                   OR t.tpep_pickup_datetime < TIMESTAMP '2023-01-01 00:00:00'
                   OR t.tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00' THEN 'pickup_out_of_range'
              WHEN t.tpep_dropoff_datetime IS NULL
                   OR t.tpep_dropoff_datetime < t.tpep_pickup_datetime THEN 'dropoff_before_pickup'
         END AS reason
  FROM yellow_trips t
  LEFT JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
  LEFT JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID
) WHERE reason IS NOT NULL
"""

GREEN_TRIPS_WITH_ZONES_SQL = """
SELECT t.* EXCLUDE (PULocationID, DOLocationID),
       pz.Borough AS pickup_borough, pz.Zone AS pickup_zone, pz.service_zone AS pickup_service_zone,
       dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone, dz.service_zone AS dropoff_service_zone
FROM green_trips t
JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID
"""

GREEN_ROUTE_MONTH_TIPS_SQL = f"""
SELECT CAST(month(lpep_pickup_datetime) AS INTEGER) AS month,
       concat_ws(' to ', pickup_borough, dropoff_borough) AS route, count(*) AS trip_count,
       CAST(sum(CAST(tip_amount AS DECIMAL(22,2))) AS DECIMAL(22,2)) AS total_tip_amount,
       CAST(CAST(sum(CAST(tip_amount AS DECIMAL(22,2))) AS DECIMAL(22,2)) AS DOUBLE) / count(*) AS average_tip_per_trip
FROM ({GREEN_TRIPS_WITH_ZONES_SQL})
GROUP BY 1, 2
"""

DAILY_TRIP_COUNTS_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trip_count,
       CAST(sum(CAST(fare_amount AS DECIMAL(22,2))) AS DECIMAL(22,2)) AS total_fare,
       CAST(sum(CAST(tip_amount AS DECIMAL(22,2))) AS DECIMAL(22,2)) AS total_tip
FROM yellow_trips GROUP BY 1
"""

ZONE_PICKUP_COUNTS_SQL = """
SELECT c.location_id, z.Borough AS borough, z.Zone AS zone, z.service_zone AS service_zone, c.trip_count
FROM (SELECT PULocationID AS location_id, count(*) AS trip_count FROM yellow_trips
      WHERE PULocationID IS NOT NULL GROUP BY 1) c
LEFT JOIN taxi_zones z ON c.location_id = z.LocationID
"""

TOP_PICKUP_ZONES_SQL = f"""
SELECT * FROM ({ZONE_PICKUP_COUNTS_SQL})
WHERE location_id IN (SELECT LocationID FROM taxi_zones)
ORDER BY trip_count DESC, location_id LIMIT 10
"""

BOROUGH_FLOW_MATRIX_SQL = """
SELECT CAST(month(t.tpep_pickup_datetime) AS INTEGER) AS month, pz.Borough AS pickup_borough,
       dz.Borough AS dropoff_borough, 'yellow' AS color, count(*) AS trip_count
FROM yellow_trips t JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID GROUP BY 1, 2, 3
UNION ALL
SELECT CAST(month(t.lpep_pickup_datetime) AS INTEGER), pz.Borough, dz.Borough, 'green', count(*)
FROM green_trips t JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID GROUP BY 1, 2, 3
"""

DUPLICATE_TRIP_ROWS_SQL = """
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, fare_amount, total_amount, copies
FROM (SELECT *, count(*) AS copies FROM yellow_trips GROUP BY ALL HAVING count(*) > 1)
"""

MONTHLY_PAYMENT_TOTALS_SQL = """
SELECT CAST(month(tpep_pickup_datetime) AS INTEGER) AS month, payment_type, count(*) AS trip_count,
       CAST(sum(CAST(fare_amount AS DECIMAL(22,2))) AS DECIMAL(22,2)) AS total_fare,
       CAST(sum(CAST(tip_amount AS DECIMAL(22,2))) AS DECIMAL(22,2)) AS total_tip,
       CAST(sum(CAST(total_amount AS DECIMAL(22,2))) AS DECIMAL(22,2)) AS total_amount
FROM yellow_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2023-01-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2024-01-01 00:00:00'
GROUP BY 1, 2
"""

CSV_ROUNDTRIP_SQL = "SELECT * FROM yellow_trips"

ZONE_HOURLY_DEMAND_SQL = """
SELECT c.location_id, z.Borough AS borough, z.Zone AS zone, c.weekday, c.hour, c.trip_count, c.total_fare
FROM (SELECT PULocationID AS location_id, CAST(isodow(tpep_pickup_datetime) AS INTEGER) AS weekday,
             CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS trip_count,
             CAST(sum(CAST(fare_amount AS DECIMAL(22,2))) AS DECIMAL(22,2)) AS total_fare
      FROM yellow_trips GROUP BY 1, 2, 3) c
JOIN taxi_zones z ON c.location_id = z.LocationID
"""

ZONE_LOOKUP_SQL = """
SELECT LocationID AS location_id, Borough AS borough, Zone AS zone, service_zone
FROM taxi_zones WHERE LocationID IS NOT NULL
"""

PEAK_TRIPS_UNDER_WAY_SQL = """
WITH trips AS (SELECT tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff FROM yellow_trips
               WHERE tpep_dropoff_datetime > tpep_pickup_datetime),
     days AS (SELECT DISTINCT CAST(pickup AS DATE) AS trip_date FROM trips),
     changes AS (SELECT pickup AS time, 1 AS change FROM trips UNION ALL SELECT dropoff, -1 FROM trips
                 UNION ALL SELECT CAST(trip_date AS TIMESTAMP), 0 FROM days),
     counts AS (SELECT time, sum(sum(change)) OVER (ORDER BY time) AS n FROM changes GROUP BY time)
SELECT trip_date, CAST(n AS BIGINT) AS peak_trips, time AS peak_time
FROM counts JOIN days ON trip_date = CAST(time AS DATE)
QUALIFY row_number() OVER (PARTITION BY trip_date ORDER BY n DESC, time) = 1
"""
