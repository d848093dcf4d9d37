"""Stored route tip statistics, against a full count after every batch."""

import datetime as dt
import random
import shutil

import pytest

from tessera.jobs import taxi as jobs
from tessera.plans import taxi, tip_upkeep
from tests.sqlcheck import assert_same, data_dir, normalized

TRIP = "tpep_pickup_datetime timestamp_ntz, PULocationID int, DOLocationID int, tip_amount double"


@pytest.fixture(scope="module")
def zones(spark):
    # Zone 3 has no borough.
    return spark.createDataFrame([(1, "A", "a", "x"), (2, "B", "b", "x"), (3, None, "c", "x")],
                                 "LocationID int, Borough string, Zone string, service_zone string")


def stored(spark, store):
    return normalized(tuple(row) for row in tip_upkeep.read_stats(spark, store).collect())


def recounted(spark, trips, zones):
    table = taxi.with_route(taxi.with_zones(spark.createDataFrame(trips, TRIP), zones))
    return normalized(tuple(row) for row in taxi.route_month_tips(table).collect())


def changes(spark, added, withdrawn=()):
    rows = [(*trip, 1) for trip in added] + [(*trip, -1) for trip in withdrawn]
    return spark.createDataFrame(rows, f"{TRIP}, change int")


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_matches_sql(spark, dataset):
    root = data_dir(dataset)
    assert_same(jobs.route_tips_upkeep(spark, root), root, tip_upkeep.DISTINCT_TRIP_TIPS_SQL)


def test_equals_a_full_count_after_every_batch(spark, zones, scratch):
    draw = random.Random(3)
    recorded = []
    for number in range(5):
        added = [(dt.datetime(2023, draw.randint(1, 2), 5), draw.randint(1, 4), draw.randint(1, 3),
                  draw.choice([None, 0.0, 0.1, 2.35, -1.5])) for _ in range(30)]
        withdrawn = draw.sample(recorded, len(recorded) // 2)
        for trip in withdrawn:
            recorded.remove(trip)
        recorded += added
        batch = changes(spark, added, withdrawn)
        assert tip_upkeep.apply_batch(batch, zones, scratch, number)
        assert not tip_upkeep.apply_batch(batch, zones, scratch, number)
        if number == 2:
            tip_upkeep.fold(spark, scratch, 1)
            tip_upkeep.fold(spark, scratch, 1)
            assert not tip_upkeep.apply_batch(batch, zones, scratch, 0)
        assert stored(spark, scratch) == recounted(spark, recorded, zones)


def test_groups_disappear_and_totals_become_unknown(spark, zones, scratch):
    tipped, untipped, other = [(dt.datetime(2023, 1, 1), 1, to, tip) for to, tip in ((2, 5.25), (2, None), (1, 1.0))]
    # The correction arrives before the trips that it takes out.
    tip_upkeep.apply_batch(changes(spark, [], [tipped, other]), zones, scratch, 1)
    assert stored(spark, scratch) == []
    tip_upkeep.apply_batch(changes(spark, [tipped, untipped, other]), zones, scratch, 0)
    assert stored(spark, scratch) == [(1, "A to B", 1, None, None)]
    tip_upkeep.apply_batch(changes(spark, []), zones, scratch, 2)
    tip_upkeep.apply_batch(changes(spark, [], [untipped]), zones, scratch, 4)
    assert stored(spark, scratch) == []
    tip_upkeep.fold(spark, scratch, 4)
    assert stored(spark, scratch) == []
    with pytest.raises(ValueError, match="batch 3"):
        tip_upkeep.apply_batch(changes(spark, [tipped]), zones, scratch, 3)


def test_a_write_that_failed_is_done_again(spark, zones, scratch):
    # Files of a job that failed before its commit, left in the folder of the batch.
    trip = (dt.datetime(2023, 1, 1), 1, 2, 5.25)
    tip_upkeep.tip_changes(changes(spark, [trip]), zones).write.parquet(f"{scratch}/elsewhere")
    shutil.copytree(f"{scratch}/elsewhere", f"{scratch}/store/batch=0/attempt=1/_temporary/0/task_1")
    assert tip_upkeep.apply_batch(changes(spark, [trip]), zones, f"{scratch}/store", 0)
    assert stored(spark, f"{scratch}/store") == recounted(spark, [trip], zones)
