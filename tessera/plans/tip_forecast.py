"""Expected tips of taxi trips, learned from past trips.

Tips depend above all on how a trip was paid and on its fare.  The model is a table of median
tips per payment type and fare band; medians keep the mean absolute error low and ignore
absurd amounts.  Fare bands hold about equally many past trips each.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.dates import ntz
from tessera.operators.joins import sized_for_broadcast
from tessera.operators.lineage import cut

FARE_BANDS = 40
# Trips from which the median of a payment type and band counts; smaller groups use the payment type's.
LEAST_TRIPS = 30
COLUMNS = ["tpep_pickup_datetime", "PULocationID", "DOLocationID", "payment_type", "fare_amount", "tip_amount"]


def picked_up(trips: DataFrame, start: str, end: str) -> DataFrame:
    """Trips with a known tip and a pickup from ``start`` up to, not including, ``end`` (dates)."""
    at = F.col("tpep_pickup_datetime")
    return trips.where(F.col("tip_amount").isNotNull() & (at >= ntz(start)) & (at < ntz(end)))


@dataclass(frozen=True)
class TipModel:
    """Median tips: of all trips, per payment type, and per payment type and fare band."""

    cuts: list[float]
    overall: float
    by_payment: DataFrame
    by_band: DataFrame

    def predict(self, trips: DataFrame) -> DataFrame:
        """``trips`` with ``predicted_tip``, which is never NULL and rests on payment type and fare only."""
        known = trips.withColumn("_band", fare_band(self.cuts))
        band, payment = (sized_for_broadcast(table) for table in (self.by_band, self.by_payment))
        same_payment = lambda name: F.col("payment_type").eqNullSafe(F.col(name))
        return (known.join(band, same_payment("_band_payment") & F.col("_band").eqNullSafe(F.col("_known_band")), "left")
                .join(payment, same_payment("_payment"), "left")
                .select(*trips.columns, F.coalesce("_band_tip", "_payment_tip", F.lit(self.overall)).alias("predicted_tip")))


def fare_band(cuts: list[float]) -> Column:
    """The number of ``cuts`` that a fare has passed; NULL without a fare."""
    passed = F.filter(F.array(*map(F.lit, cuts)).cast("array<double>"), lambda least: F.col("fare_amount") >= least)
    return F.when(F.col("fare_amount").isNotNull(), F.size(passed))


def learn(past: DataFrame) -> TipModel:
    """The model of past trips.  Without any, every tip is expected to be 0."""
    shares = [i / FARE_BANDS for i in range(1, FARE_BANDS)]
    cuts = sorted(set(past.approxQuantile("fare_amount", shares, 0.001)))
    median = F.percentile_approx("tip_amount", 0.5, 10_000).alias("tip")
    groups = cut(past.select("payment_type", fare_band(cuts).alias("band"), "tip_amount")
                 .rollup("payment_type", "band").agg(F.grouping_id().alias("level"), median, F.count(F.lit(1)).alias("trips")))
    overall = groups.where("level = 3").first()
    return TipModel(
        cuts, overall["tip"] if overall and overall["trips"] else 0.0,
        groups.where("level = 1").select(F.col("payment_type").alias("_payment"), F.col("tip").alias("_payment_tip")),
        groups.where((F.col("level") == 0) & (F.col("trips") >= LEAST_TRIPS)).select(
            F.col("payment_type").alias("_band_payment"), F.col("band").alias("_known_band"), F.col("tip").alias("_band_tip")))


def forecast(trips: DataFrame, past_from: str = "2023-01-01", split: str = "2023-12-01", until: str = "2024-01-01") -> DataFrame:
    """Learn from trips before ``split`` and predict the tips of those from then on."""
    return learn(picked_up(trips, past_from, split)).predict(picked_up(trips, split, until).select(COLUMNS))
