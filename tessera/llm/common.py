"""Small helpers that several corpus operators share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.joins import sized_for_broadcast
from tessera.operators.lineage import cut
from tessera.session import checkpoint_root
from tessera.sources.tables import table_path

# ASCII upper case to lower case; other letters stay as they are.
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables, as stored."""
    return spark.read.parquet(table_path(tables_dir, name))


def slices(batches: Iterator[pa.RecordBatch], rows: int = 256, size: int = 32 << 20) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of at most ``rows`` rows and, if they have several, ``size`` bytes.

    So a task unpacks few texts at once, however long they are.
    """
    for batch in batches:
        start = 0
        while start < batch.num_rows:
            piece = batch.slice(start, rows)
            while piece.num_rows > 1 and piece.nbytes > size:
                piece = piece.slice(0, piece.num_rows // 2)
            start += piece.num_rows
            yield piece


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """``df`` with one row for each value of ``key``; rows without one stay.

    Keys hardly ever repeat, so only the rows of those that do are moved.
    """
    repeated = cut(df.groupBy(F.col(key).alias("_key")).count().where("count > 1 and _key is not null").select("_key"))
    repeated, found = sized_for_broadcast(repeated), F.col(key) == F.col("_key")
    return df.join(repeated, found, "left_anti").unionAll(df.join(repeated, found, "left_semi").dropDuplicates([key]))


def share_file(spark: SparkSession, payload: bytes, name: str) -> str:
    """Write ``payload`` to the shared checkpoint folder and hand it to every executor.

    Returns the name under which a task finds its own copy with ``SparkFiles.get``.  An
    executor that joins later fetches the file too.
    """
    sc = spark.sparkContext
    name = f"{name}-{uuid.uuid4().hex}"
    path = sc._jvm.org.apache.hadoop.fs.Path(f"{checkpoint_root(spark)}/files/{name}")
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    out = fs.create(path)
    out.write(bytearray(payload))
    out.close()
    sc.addFile(fs.makeQualified(path).toString())
    return name


def deal_in_order(df: DataFrame, key: str, before: bool = False, after: bool = False,
                  around: bool = False) -> DataFrame:
    """Rows in ascending order of ``key``, one range of keys per partition, with neighbours.

    Adds the column ``role``: 0 for a range's own rows.  With ``after`` each range ends with
    a copy of the first row of the next one (role 1); with ``before`` it begins with a copy
    of the last row of the range before it (role -1).  With ``around`` the last range is
    followed by the first.  Ranges are cut by row count, whatever the keys' values, and only
    their end points reach the driver.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ends = (df.select(key).repartitionByRange(parts, key).groupBy(F.spark_partition_id())
            .agg(F.min(key).alias("first"), F.max(key).alias("last")).collect())
    ends.sort(key=lambda row: row["first"])
    if not ends:
        return df.withColumn("role", F.lit(0))
    kind = object if isinstance(ends[0]["first"], str) else np.int64
    first, last = (np.array([row[name] for row in ends], dtype=kind) for name in ("first", "last"))
    count = len(ends)

    @F.pandas_udf("long")
    def place(keys: pd.Series) -> pd.Series:
        """Four times the key's range, plus 1 for its first and 2 for its last row."""
        values = keys.to_numpy(dtype=kind)
        found = np.searchsorted(first, values, side="right") - 1
        return pd.Series(found * 4 + (first[found] == values) + 2 * (last[found] == values))

    at = F.col("place")
    index = F.shiftright(at, 2).cast("int")
    copies = [F.struct(index.alias("range"), F.lit(0).alias("role"))]
    none = F.lit(None).cast("struct<range:int,role:int>")
    if after:
        target = F.when(index > 0, index - 1).when(F.lit(around), F.lit(count - 1))
        copies.append(F.when(at.bitwiseAND(1).eqNullSafe(1) & target.isNotNull(),
                             F.struct(target.alias("range"), F.lit(1).alias("role"))).otherwise(none))
    if before:
        target = F.when(index < count - 1, index + 1).when(F.lit(around), F.lit(0))
        copies.append(F.when(at.bitwiseAND(2).eqNullSafe(2) & target.isNotNull(),
                             F.struct(target.alias("range"), F.lit(-1).alias("role"))).otherwise(none))
    return (df.select(F.struct("*").alias("row"), F.col(key).alias("key"))
            .withColumn("place", place("key"))
            .withColumn("copy", F.explode(F.array_compact(F.array(*copies))))
            .repartitionById(count, F.col("copy.range"))
            .sortWithinPartitions("copy.role", "key")
            .select("row.*", "copy.role"))
