"""Typed reads of the input tables.

A table is read with its declared schema and typed once, by column name.  A missing
column is an error (the header does not match the schema); a value that does not fit
its declared type becomes NULL.  Columns the schema does not declare are not carried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera import schemas


class SchemaMismatch(ValueError):
    """The columns of a file do not match the declared schema."""


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def table_pattern(root: str, name: str) -> str:
    """A glob that matches exactly table ``name`` (a file or a folder) under ``root``.

    File stream sources need a folder or a glob, not a single file path; a one-letter
    character class turns the table path into a glob without widening what it matches.
    """
    return f"{root.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name, casting with ``try_cast`` where types differ.

    Casting to the type a column already has is a no-op, so Parquet filters and column
    pruning still reach the scan.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SchemaMismatch(f"missing columns {missing}; found {sorted(present)}")
    cols = []
    for field in schema.fields:
        col = F.col(f"`{field.name}`")
        if present[field.name] != field.dataType:
            col = col.try_cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read one table (file, folder or glob) and type it against ``schema``.

    ``fmt`` is ``parquet`` (or any self-describing format) or ``csv``.  CSV is read with the
    declared schema and a header check that fails on a mismatch.
    """
    if fmt == "csv":
        from tessera.sources.csv_files import read_csv

        return read_csv(spark, path, schema)
    return conform(spark.read.format(fmt).load(path), schema)


def table_location(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    """Where table ``name`` is read from, and in which format.

    By default ``<root>/<name>.parquet``.  A session setting ``tessera.table.<name>.path``
    points one table elsewhere (a file, folder or glob, for example a folder of monthly CSV
    exports); its format comes from ``tessera.table.<name>.format`` or, failing that, from
    a ``.csv`` ending of the path.
    """
    path = spark.conf.get(f"tessera.table.{name}.path", None)
    if not path:
        return table_path(root, name), "parquet"
    fmt = spark.conf.get(f"tessera.table.{name}.format", None)
    if not fmt:
        fmt = "csv" if path.rstrip("/").lower().endswith(".csv") else "parquet"
    return path, fmt


def stream_location(spark: SparkSession, root: str, name: str) -> str:
    """Where a file stream reads table ``name`` from: a folder or pattern of Parquet files."""
    path, fmt = table_location(spark, root, name)
    if fmt != "parquet":
        raise ValueError(f"a stream of {name} needs Parquet files, not {fmt}: {path}")
    return table_pattern(root, name) if path == table_path(root, name) else path


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` with its declared schema (see :func:`table_location`)."""
    path, fmt = table_location(spark, root, name)
    return read_table(spark, path, schemas.TABLES[name], fmt)
