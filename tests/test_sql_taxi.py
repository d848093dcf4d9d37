"""Taxi queries against their DuckDB statements, on regular and deliberately dirty tables."""

import pytest

from tessera.jobs import taxi
from tessera.plans import cab_waits
from tessera.plans import taxi as sql
from tests.sqlcheck import assert_same, data_dir

CASES = [
    (taxi.yellow_trip_count, sql.YELLOW_TRIP_COUNT_SQL),
    (taxi.green_trip_count, sql.GREEN_TRIP_COUNT_SQL),
    (taxi.short_expensive_trips_daily, sql.SHORT_EXPENSIVE_TRIPS_DAILY_SQL),
    (taxi.trips_with_zones, sql.TRIPS_WITH_ZONES_SQL),
    (taxi.trips_with_route, sql.TRIPS_WITH_ROUTE_SQL),
    (taxi.route_month_tips, sql.ROUTE_MONTH_TIPS_SQL),
    (taxi.zero_tip_routes, sql.ZERO_TIP_ROUTES_SQL),
    (taxi.green_trips_with_zones, sql.GREEN_TRIPS_WITH_ZONES_SQL),
    (taxi.green_route_month_tips, sql.GREEN_ROUTE_MONTH_TIPS_SQL),
    (taxi.daily_trip_counts, sql.DAILY_TRIP_COUNTS_SQL),
    (taxi.zone_pickup_counts, sql.ZONE_PICKUP_COUNTS_SQL),
    (taxi.borough_flow_matrix, sql.BOROUGH_FLOW_MATRIX_SQL),
    (taxi.duplicate_trip_rows, sql.DUPLICATE_TRIP_ROWS_SQL),
    (taxi.peak_trips_under_way, sql.PEAK_TRIPS_UNDER_WAY_SQL),
    (taxi.monthly_payment_totals, sql.MONTHLY_PAYMENT_TOTALS_SQL),
    (taxi.zone_hourly_demand, sql.ZONE_HOURLY_DEMAND_SQL),
    (taxi.zone_lookup_load, sql.ZONE_LOOKUP_SQL),
    (taxi.trip_quarantine, sql.TRIP_QUARANTINE_SQL),
    (taxi.zone_cab_waits, cab_waits.ZONE_CAB_WAITS_SQL),
    (taxi.csv_roundtrip, sql.CSV_ROUNDTRIP_SQL),
    (taxi.taxi_tip_report, sql.ROUTE_MONTH_TIPS_SQL),
]

ORDERED = [
    (taxi.top_tip_routes, sql.TOP_TIP_ROUTES_SQL),
    (taxi.top_pickup_zones, sql.TOP_PICKUP_ZONES_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, dataset, query, statement):
    root = data_dir(dataset)
    assert_same(query(spark, root), root, statement)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,statement", ORDERED, ids=[c[0].__name__ for c in ORDERED])
def test_ranked_matches_sql_in_order(spark, dataset, query, statement):
    root = data_dir(dataset)
    assert_same(query(spark, root), root, statement, ordered=True)
