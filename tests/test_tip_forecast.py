"""Tip forecasts are measured on trips that the model has not seen."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.jobs import taxi
from tessera.plans import tip_forecast
from tests.sqlcheck import data_dir


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_error_is_well_below_that_of_the_median(spark, dataset):
    root = data_dir(dataset)
    found = taxi.tip_forecast(spark, root)
    trips = spark.read.parquet(f"{root}/yellow_trips.parquet")
    past = tip_forecast.picked_up(trips, "2023-01-01", "2023-12-01")
    (median,) = past.approxQuantile("tip_amount", [0.5], 0.0)
    errors = found.agg(*[F.avg(F.abs(F.col("tip_amount") - guess)) for guess in (F.col("predicted_tip"), F.lit(median))]).first()
    assert errors[0] < 0.5 * errors[1]
    scored = tip_forecast.picked_up(trips, "2023-12-01", "2024-01-01").select(tip_forecast.COLUMNS)
    assert found.where("predicted_tip is null").count() == 0
    assert found.drop("predicted_tip").exceptAll(scored).count() == scored.exceptAll(found.drop("predicted_tip")).count() == 0


def test_tips_of_scored_trips_change_nothing(spark):
    trips = spark.read.parquet(f"{data_dir('sf0.001')}/yellow_trips.parquet").withColumn("store_and_fwd_flag", F.uuid().substr(1, 1))
    scored = F.col("tpep_pickup_datetime") >= F.lit("2023-12-01").cast("timestamp_ntz")
    changed = trips.withColumn("tip_amount", F.when(scored, 99.0).otherwise(F.col("tip_amount")))
    tips = lambda df: sorted(map(str, tip_forecast.forecast(df).drop("tip_amount").collect()))
    assert tips(trips.where("tip_amount is not null")) == tips(changed.where("tip_amount is not null"))


def test_unknown_payments_missing_fares_and_no_past(spark):
    rows = [(dt.datetime(2023, month, 2), 1, 2, payment, fare, tip) for month, payment, fare, tip in
            [(3, 1, 10.0, 2.0)] * 40 + [(3, 2, 10.0, 0.0)] * 5 + [(12, 1, 10.0, 0.0), (12, 7, 10.0, 0.0), (12, None, None, 0.0)]]
    kind = "tpep_pickup_datetime timestamp_ntz, PULocationID int, DOLocationID int, payment_type long, fare_amount double, tip_amount double"
    trips = spark.createDataFrame(rows, kind)
    assert [row.predicted_tip for row in tip_forecast.forecast(trips).orderBy("payment_type").collect()] == [2.0, 2.0, 2.0]
    late = trips.where(F.month("tpep_pickup_datetime") == 12)
    assert {row.predicted_tip for row in tip_forecast.forecast(late).collect()} == {0.0}
