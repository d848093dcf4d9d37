"""Route tip statistics that are kept up to date while trips arrive and are corrected.

The store holds, for every numbered batch of changes, what the batch adds to or takes from
each month and route.  The statistics are the sums of these few rows, so no trip is read
twice and batches can arrive in any order.  A batch is one file, which is there as a whole
or not at all; a batch that is there is not applied again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.money import CENTS, dollars
from tessera.plans import taxi
from tessera.session import path_exists

KEY = ["month", "route"]
SUMS = {"trip_count": "bigint", "tip_count": "bigint", "total_tip_amount": CENTS}
STORED = T.StructType([T.StructField("month", T.IntegerType()), T.StructField("route", T.StringType()),
                       T.StructField("trip_count", T.LongType()), T.StructField("tip_count", T.LongType()),
                       T.StructField("total_tip_amount", T.DecimalType(22, 2))])
BATCH = "batch"
FOLDED, THROUGH = "_folded", "through"


def tip_changes(changes: DataFrame, zones: DataFrame) -> DataFrame:
    """What trip rows add to each month and route: trips, trips with a tip amount, and tips.

    ``change`` says how many copies of its row are recorded (1, 2 ...) or taken back out (-1, -2 ...).
    """
    tip, change = dollars("tip_amount"), F.col("change").cast("bigint")
    return taxi.with_route(taxi.with_zones(changes, zones)).groupBy(*KEY).agg(
        F.sum(change).alias("trip_count"),
        F.coalesce(F.sum(F.when(tip.isNotNull(), change)), F.lit(0)).alias("tip_count"),
        F.coalesce(F.sum(tip * change.cast("decimal(15,0)")), F.lit(0)).cast(CENTS).alias("total_tip_amount"))


def _is_written(spark: SparkSession, folder: str) -> bool:
    return path_exists(spark, folder) and bool(spark.read.schema(STORED).parquet(folder).inputFiles())


def _write_once(totals: DataFrame, folder: str) -> None:
    # A folder of its own for each attempt: what a failed one left behind is never taken over.
    totals.repartition(1).write.parquet(f"{folder}/attempt={uuid.uuid4().hex}")


def _read(spark: SparkSession, path: str, number: str) -> DataFrame:
    """The rows at ``path`` with the ``number`` of their folder."""
    schema = T.StructType([*STORED.fields, T.StructField(number, T.LongType())])
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def _folded(spark: SparkSession, store: str) -> tuple[DataFrame | None, int]:
    """The newest folded totals and the last batch in them."""
    if not path_exists(spark, f"{store}/{FOLDED}"):
        return None, -1
    folded = _read(spark, f"{store}/{FOLDED}", THROUGH)
    through = folded.agg(F.max(THROUGH)).first()[0]
    return (None, -1) if through is None else (folded.where(F.col(THROUGH) == through).drop(THROUGH), through)


def _totals(spark: SparkSession, store: str, through: int | None = None) -> DataFrame:
    base, done = _folded(spark, store)
    later = spark.createDataFrame([], STORED)
    if path_exists(spark, store):
        later = _read(spark, store, BATCH).where(F.col(BATCH) > done)
        later = (later if through is None else later.where(F.col(BATCH) <= through)).drop(BATCH)
    return (later if base is None else base.unionByName(later)).groupBy(*KEY).agg(
        *[F.sum(name).cast(kind).alias(name) for name, kind in SUMS.items()])


def apply_batch(changes: DataFrame, zones: DataFrame, store: str, number: int) -> bool:
    """Bring the store up to date with batch ``number`` (from 0); False if it already was.

    ``changes`` are trip rows with a ``change`` (see :func:`tip_changes`).  A changed trip is
    its old row with -1 and its new row with 1.
    """
    spark, folder = changes.sparkSession, f"{store}/{BATCH}={int(number)}"
    if _is_written(spark, folder):
        return False
    if number <= _folded(spark, store)[1]:
        raise ValueError(f"batch {number} comes after the batches around it were folded")
    _write_once(tip_changes(changes, zones), folder)
    return True


def fold(spark: SparkSession, store: str, through: int) -> None:
    """Add up all batches up to number ``through``, so that readers need only the later ones besides.

    Call it once they have all been applied; one that is missing can't be applied afterwards.
    """
    folder = f"{store}/{FOLDED}/{THROUGH}={int(through)}"
    if through > _folded(spark, store)[1] and not _is_written(spark, folder):
        _write_once(_totals(spark, store, through), folder)


def read_stats(spark: SparkSession, store: str) -> DataFrame:
    """The statistics of the trips recorded now, as :func:`tessera.plans.taxi.route_month_tips` gives them."""
    total = F.when(F.col("tip_count") > 0, F.col("total_tip_amount"))
    return _totals(spark, store).where("trip_count > 0").select(
        *KEY, "trip_count", total.alias("total_tip_amount"),
        (total.cast("double") / F.col("trip_count")).alias("average_tip_per_trip"))


# DuckDB SQL stating the statistics of the trips without repeated rows.

DISTINCT_TRIP_TIPS_SQL = taxi.ROUTE_MONTH_TIPS_SQL.replace("FROM yellow_trips t", "FROM (SELECT DISTINCT * FROM yellow_trips) t")
