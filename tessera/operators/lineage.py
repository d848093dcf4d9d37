"""Lineage cuts for iterative jobs.

An iteration writes its state as a Parquet table in the session's shared checkpoint
folder and continues from a plan that reads it back.  A lost executor then costs a
recompute of one round, not of every round since the start; the write is a single job
(a reliable RDD checkpoint computes its input twice unless it is also cached); and the
planner sees the state's real size, so a small state can be broadcast.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tessera.session import checkpoint_root


def cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and return a plan that reads it."""
    spark = df.sparkSession
    folder = f"{checkpoint_root(spark)}/states/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def is_empty(df: DataFrame) -> bool:
    """True when ``df`` has no rows; stops at the first row found."""
    return df.limit(1).count() == 0
