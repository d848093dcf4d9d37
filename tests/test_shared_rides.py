"""Pairs of trips that could have shared a cab."""

import datetime as dt
import random
from functools import cache

import pytest

from tessera.jobs import taxi
from tessera.plans import shared_rides
from tests.sqlcheck import assert_same, data_dir

MIDNIGHT = dt.datetime(2023, 3, 1)


def potential(spark, trips):
    """(trips, pairs) per pickup zone, for trips given as (zone, minutes from midnight, trip number)."""
    rows = [(zone, 1, MIDNIGHT + dt.timedelta(minutes=minutes), number) for zone, minutes, number in trips]
    table = spark.createDataFrame(rows, "PULocationID int, DOLocationID int, tpep_pickup_datetime timestamp_ntz, number int")
    return {r["PULocationID"]: (r["trip_count"], r["shared_pairs"])
            for r in shared_rides.shared_ride_potential(table).collect()}


@cache
def most_pairs(minutes):
    """The most pairs of pickups at most five minutes apart, by trying every partner of the first."""
    if len(minutes) < 2:
        return 0
    first, *others = minutes
    paired = [1 + most_pairs(tuple(others[:i] + others[i + 1:])) for i, other in enumerate(others) if abs(other - first) <= 5]
    return max([most_pairs(tuple(others)), *paired])


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_matches_sql(spark, dataset):
    root = data_dir(dataset)
    assert_same(taxi.shared_ride_potential(spark, root), root, shared_rides.SHARED_RIDE_POTENTIAL_SQL)


def test_equals_trying_all_pairings(spark):
    draw = random.Random(5)
    cases = {zone: tuple(sorted(draw.randint(-20, 20) for _ in range(draw.randint(1, 9)))) for zone in range(150)}
    cases |= {900: (0, 4, 8, 12), 901: (0, 4, 8), 902: (-2, 3), 903: (0, 6)}
    found = potential(spark, [(zone, at, i) for zone, times in cases.items() for i, at in enumerate(times)])
    assert found == {zone: (len(times), most_pairs(times)) for zone, times in cases.items()}


def test_a_trip_reported_again_cannot_share_with_itself(spark):
    assert potential(spark, [(1, 0, 7), (1, 0, 7), (1, 0, 7), (2, 0, None), (2, 0, None), (2, 1, None)]) == {1: (1, 0), 2: (2, 1)}
    assert potential(spark, []) == {}
