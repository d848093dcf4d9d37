"""Idempotent keyed loads into a stored Parquet table.

A load appends only the rows whose key the store does not hold yet, as a new partition
of the store.  Loading a batch again finds every key present and adds no rows, so any
split of the input into batches, loaded in any order and any number of times, leaves
exactly one row per key.  Rows that share a key are assumed to be copies of each other.

The new rows are written straight into their partition: the store's file listing is
fixed when the load is planned, so the write never reads its own output, and Spark's
commit protocol makes a failed load leave no rows behind.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

LOAD_COLUMN = "load_id"


def read_store(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The stored table without its load partition column, or None when nothing is stored.

    A store that exists but cannot be read is an error, not an empty store.
    """
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    df = df.drop(LOAD_COLUMN)
    if schema is not None:
        df = df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def upsert(spark: SparkSession, batch: DataFrame, path: str, key: Sequence[str], position: str | None = None) -> int:
    """Add the rows of ``batch`` whose ``key`` is not stored yet; return how many were added.

    ``position`` names a column that copies of a row agree on and that loads advance along,
    such as a block number.  Only stored rows within the batch's range of it are looked at,
    and Parquet statistics skip the files of other loads.  It is part of the key in effect: a
    key that comes back with another position is a new row.
    """
    key = list(key)
    fresh = batch
    stored = read_store(spark, path)
    if stored is not None:
        if position:
            low, high, missing = batch.agg(F.min(position), F.max(position), F.count_if(F.col(position).isNull())).first()
            within = F.col(position).between(F.lit(low), F.lit(high))
            stored = stored.where(within | F.col(position).isNull() if missing else within)
        held = stored.select(*[F.col(k).alias(f"_held_{k}") for k in key])
        match = None
        for k in key:
            cond = F.col(k).eqNullSafe(F.col(f"_held_{k}"))
            match = cond if match is None else match & cond
        fresh = fresh.join(held, match, "left_anti")
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    load = f"{path}/{LOAD_COLUMN}={stamp}-{uuid.uuid4().hex[:12]}"
    fresh.dropDuplicates(key).write.mode("errorifexists").parquet(load)
    return spark.read.parquet(load).count()
