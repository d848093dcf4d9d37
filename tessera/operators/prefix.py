"""Distributed prefix maxima over a global order.

A window ordered over the whole table with no partition key runs in a single task.
Instead the rows are dealt into contiguous ranges of about equal row counts: each range
computes its running maximum in parallel, the per-range maxima (one row per range, a
bounded table) are turned into carried-in maxima, and the carry is broadcast back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.lineage import cut

# Bounds the carry table that is broadcast back: at most this many ranges.
MAX_RANGES = 100_000
ROWS_PER_RANGE = 2_000_000


def max_of_earlier(df: DataFrame, order: str, value: str, out: str = "prior_max",
                   rows_per_range: int = ROWS_PER_RANGE, max_ranges: int = MAX_RANGES) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows with a smaller ``order`` (NULL for the first).

    ``order`` must have distinct values (such as a line number); gaps and far-off values do
    not matter, as ranges are cut by row count.  The rows are written once with their range.
    """
    ranges = max(1, min(max_ranges, -(-df.count() // rows_per_range)))
    ranged = cut(df.repartitionByRange(ranges, order).withColumn("_range", F.spark_partition_id()))

    running = Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.max(value).over(running))

    per_range = ranged.groupBy("_range").agg(F.max(value).alias("_range_max"))
    # At most ``max_ranges`` rows: ordering them in one task is cheap and the result is
    # small enough to broadcast.
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_range.select("_range", F.max("_range_max").over(earlier).alias("_carry"))

    return (
        local.join(F.broadcast(carry), "_range")
        .withColumn(out, F.greatest(F.col("_local"), F.col("_carry")))
        .drop("_range", "_local", "_carry")
    )
