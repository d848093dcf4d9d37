"""Hand-sized taxi inputs with the awkward values the queries must handle."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tessera import schemas
from tessera.plans import taxi
from tessera.sources.csv_files import read_csv, write_csv
from tessera.sources.tables import SchemaMismatch, conform


def trips(spark, rows):
    """Yellow trips from (pickup, dropoff, pu, do, fare, distance, tip) tuples; other columns NULL."""
    names = ["tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID",
             "fare_amount", "trip_distance", "tip_amount"]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz, c int, d int, e double, f double, g double").toDF(*names)
    full = [F.col(f.name) if f.name in names else F.lit(None).cast(f.dataType).alias(f.name)
            for f in schemas.YELLOW_TRIPS.fields]
    return df.select(*full)


def zones(spark, rows):
    return spark.createDataFrame(rows, schemas.TAXI_ZONES)


T = dt.datetime


def test_short_expensive_trip_bounds(spark):
    rows = [
        (T(2023, 2, 1, 0, 0, 0), None, 1, 1, 50.50, 0.5, 0.0),
        (T(2023, 2, 6, 23, 59, 59), None, 1, 1, 51.00, 0.99, 0.0),
        (T(2023, 2, 7, 0, 0, 0), None, 1, 1, 60.0, 0.5, 0.0),   # end is excluded
        (T(2023, 2, 2, 12, 0, 0), None, 1, 1, 50.00, 0.5, 0.0),  # fare not above 50
        (T(2023, 2, 2, 12, 0, 0), None, 1, 1, 70.00, 1.00, 0.0),  # distance not below 1
        (T(2023, 2, 2, 12, 0, 0), None, 1, 1, None, 0.5, 0.0),   # NULL fare
    ]
    got = {r.pickup_date: r.trip_count for r in taxi.short_expensive_trips_daily(trips(spark, rows)).collect()}
    assert got == {dt.date(2023, 2, 1): 1, dt.date(2023, 2, 6): 1}


def test_zone_join_drops_unknown_and_null_ids(spark):
    z = zones(spark, [(1, "A", "z1", "S"), (2, None, "z2", None)])
    t = trips(spark, [(T(2023, 3, 1), T(2023, 3, 1), 1, 2, 5.0, 1.0, 1.0),
                      (T(2023, 3, 1), T(2023, 3, 1), 1, 99, 5.0, 1.0, 1.0),
                      (T(2023, 3, 1), T(2023, 3, 1), None, 1, 5.0, 1.0, 1.0)])
    out = taxi.with_route(taxi.with_zones(t, z)).collect()
    assert len(out) == 1
    assert out[0].route == "A" and out[0].dropoff_borough is None and out[0].month == 3


def test_trips_dealt_by_month_are_the_same_rows(spark):
    z = zones(spark, [(1, "A", "z1", "S"), (2, None, "z2", None), (3, "B", "z3", "S"), (3, "B", "z3 again", "S"),
                      (None, "C", "z4", "S")])
    t = trips(spark, [(T(2023, 3, 1), None, 1, 2, 5.0, 1.0, 1.0), (T(2023, 3, 1), None, 1, 2, 5.0, 1.0, 1.0),  # repeated
                      (None, None, 2, 2, 5.0, 1.0, None), (T(2022, 12, 31), None, 1, 3, 5.0, 1.0, 1.0),
                      (T(2023, 4, 1), None, 1, 99, 5.0, 1.0, 1.0), (T(2023, 4, 1), None, None, 1, 5.0, 1.0, 1.0)])
    for rows in (t, t.limit(0)):
        want = taxi.with_route(taxi.with_zones(rows, z))
        found = taxi.routed_by_month(rows, z).select(want.columns)
        assert sorted(map(str, found.collect())) == sorted(map(str, want.collect()))
    assert want.columns[-2:] == ["route", "month"]


def test_route_skips_null_boroughs(spark):
    df = spark.createDataFrame([(None, "B"), (None, None), ("A", "B")], "pickup_borough string, dropoff_borough string")
    assert [r[0] for r in df.select(taxi.route_label()).collect()] == ["B", "", "A to B"]


def test_average_counts_null_tips_in_divisor(spark):
    routed = spark.createDataFrame([(1, "A to B", 3.0), (1, "A to B", None), (2, "C", None)],
                                   "month int, route string, tip_amount double")
    got = {(r.month, r.route): r for r in taxi.route_month_tips(routed).collect()}
    assert got[(1, "A to B")].trip_count == 2
    assert got[(1, "A to B")].total_tip_amount == Decimal("3.00")
    assert got[(1, "A to B")].average_tip_per_trip == 1.5
    assert got[(2, "C")].total_tip_amount is None and got[(2, "C")].average_tip_per_trip is None


def test_zero_tip_routes_keep_cancelling_tips_and_drop_null(spark):
    routed = spark.createDataFrame(
        [(1, "a", 0.0), (1, "a", 0.0), (1, "b", 2.0), (1, "b", -2.0), (1, "c", None), (1, "d", 0.01)],
        "month int, route string, tip_amount double")
    got = sorted(r.route for r in taxi.zero_tip_routes(taxi.route_month_tips(routed)).collect())
    assert got == ["a", "b"]


def test_exact_tip_sum_has_no_float_drift(spark):
    routed = spark.createDataFrame([(1, "r", 0.1)] * 10, "month int, route string, tip_amount double")
    row = taxi.route_month_tips(routed).first()
    assert row.total_tip_amount == Decimal("1.00") and row.average_tip_per_trip == 0.1


def test_top_tip_routes_tie_order(spark):
    stats = spark.createDataFrame(
        [(2, "b", 1, Decimal("1"), 1.0), (1, "b", 1, Decimal("1"), 1.0), (1, "a", 1, Decimal("1"), 1.0),
         (3, "z", 1, None, None), (4, "y", 1, Decimal("5"), 5.0)],
        "month int, route string, trip_count bigint, total_tip_amount decimal(22,2), average_tip_per_trip double")
    got = [(r.month, r.route) for r in taxi.top_tip_routes(stats, k=5).collect()]
    assert got == [(4, "y"), (1, "a"), (1, "b"), (2, "b"), (3, "z")]


def test_quarantine_reasons_in_rule_order(spark):
    z = zones(spark, [(1, "A", "z", "S")])
    t = trips(spark, [
        (T(2023, 5, 1), T(2023, 5, 1, 1), 1, 1, 1.0, 1.0, 0.0),        # clean
        (T(2022, 5, 1), T(2022, 5, 1), 7, 1, 1.0, 1.0, 0.0),           # unknown pickup first
        (T(2023, 5, 1), T(2023, 5, 1), 1, None, 1.0, 1.0, 0.0),        # unknown dropoff
        (T(2024, 1, 1), T(2024, 1, 2), 1, 1, 1.0, 1.0, 0.0),           # out of range
        (T(2023, 5, 2), T(2023, 5, 1), 1, 1, 1.0, 1.0, 0.0),           # dropoff before pickup
        (T(2023, 5, 2), None, 1, 1, 1.0, 1.0, 0.0),                    # NULL dropoff
    ])
    bad, clean = taxi.trip_quarantine(t, z)
    reasons = sorted(r.reason for r in bad.collect())
    assert reasons == sorted(["unknown_pickup_zone", "unknown_dropoff_zone", "pickup_out_of_range",
                              "dropoff_before_pickup", "dropoff_before_pickup"])
    assert clean.count() == 1 and bad.count() + clean.count() == t.count()


def test_conform_nulls_values_that_do_not_fit(spark):
    raw = spark.createDataFrame([("1", "A", "z", "s", "extra"), ("x", "B", None, None, "e")],
                                "LocationID string, Borough string, Zone string, service_zone string, more string")
    got = conform(raw, schemas.TAXI_ZONES).collect()
    assert [r.LocationID for r in got] == [1, None]
    assert raw.columns[:4] == conform(raw, schemas.TAXI_ZONES).columns


def test_conform_rejects_missing_columns(spark):
    raw = spark.createDataFrame([(1, "A")], "LocationID int, Borough string")
    with pytest.raises(SchemaMismatch):
        conform(raw, schemas.TAXI_ZONES)


def test_csv_round_trip_keeps_text_nulls_and_microseconds(spark, scratch):
    rows = [(1, "plain", T(2023, 1, 1, 0, 0, 0, 123456)), (2, "", T(2023, 1, 1)), (3, None, None),
            (4, 'comma, "quote" and ñ/ü', T(1999, 12, 31, 23, 59, 59, 1)), (5, "trailing ", T(2023, 6, 1, 12))]
    schema = "id int, text string, ts timestamp_ntz"
    df = spark.createDataFrame(rows, schema)
    write_csv(df.repartition(3), f"{scratch}/out")
    back = read_csv(spark, f"{scratch}/out/*.csv", df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_header_mismatch_fails(spark, scratch):
    df = spark.createDataFrame([(1, "a")], "id int, text string")
    write_csv(df, f"{scratch}/out")
    swapped = spark.createDataFrame([], "text string, id int").schema
    with pytest.raises(Exception):
        read_csv(spark, f"{scratch}/out/*.csv", swapped).collect()


def test_time_filters_ignore_the_session_zone(spark):
    rows = [(T(2023, 2, 1, 0, 30, 0), None, 1, 1, 60.0, 0.5, 0.0), (T(2023, 2, 6, 23, 30, 0), None, 1, 1, 60.0, 0.5, 0.0)]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = sorted(r.pickup_date for r in taxi.short_expensive_trips_daily(trips(spark, rows)).collect())
            assert got == [dt.date(2023, 2, 1), dt.date(2023, 2, 6)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_jobs_read_csv_exports_named_in_the_session(spark, scratch, test_data):
    from tessera.jobs import taxi as jobs

    root = f"{test_data}/sf0.001"
    for name in ("taxi_zones", "yellow_trips"):
        df = spark.read.parquet(f"{root}/{name}.parquet")
        write_csv(df.repartition(3), f"{scratch}/{name}")
    expected = sorted(jobs.route_month_tips(spark, root).collect())
    keys = [f"tessera.table.{n}.path" for n in ("taxi_zones", "yellow_trips")]
    try:
        spark.conf.set(keys[0], f"{scratch}/taxi_zones/*.csv")
        spark.conf.set(keys[1], f"{scratch}/yellow_trips/*.csv")
        assert sorted(jobs.route_month_tips(spark, root).collect()) == expected
    finally:
        for k in keys:
            spark.conf.unset(k)


def test_tip_outliers_against_exact_quartiles(spark, test_data):
    import collections
    import math

    from tessera.jobs import taxi as jobs

    root = f"{test_data}/sf0.01"
    got = jobs.zone_tip_outliers(spark, root).collect()
    known = {r.LocationID for r in jobs._zones(spark, root).collect()}
    groups = collections.defaultdict(list)
    for r in jobs._yellow(spark, root).collect():
        if r.fare_amount is not None and r.fare_amount > 0 and r.tip_amount is not None and r.PULocationID in known:
            groups[(r.PULocationID, r.tpep_pickup_datetime.month)].append(r.tip_amount / r.fare_amount)

    def quantile(values, q):
        # smallest value with at least a share q of the values at or below it
        values = sorted(values)
        return values[max(0, math.ceil(q * len(values)) - 1)]

    want = []
    for key, values in groups.items():
        q1, q3 = quantile(values, 0.25), quantile(values, 0.75)
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        want += [(key, v) for v in values if v < lo or v > hi]
    assert sorted(((r.location_id, r.month), r.tip_share) for r in got) == sorted(want)
    assert all(r.tip_share < r.low_fence or r.tip_share > r.high_fence for r in got)
