"""Exact medians of whole numbers per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lower_medians(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``keys``, ``rows`` and ``median``: per group its non-NULL values and their median, the lower
    middle one of an even number.

    Rows are first counted by their value, so even the largest group has no more rows to
    order than it has different values.
    """
    counted = rows.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_rows"))
    group = Window.partitionBy(*keys)
    up_to = F.sum("_rows").over(group.orderBy(value))
    return (counted.withColumn("_up_to", up_to).withColumn("_all", F.sum("_rows").over(group))
            .where("2 * _up_to >= _all").groupBy(*keys)
            .agg(F.first("_all").alias("rows"), F.min(value).alias("median")))
