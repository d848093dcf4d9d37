r"""Headered CSV files: typed reads with a header check, and writes into run-stamped folders.

The options below make a write followed by a read an exact round trip: NULL is written
as ``\N`` and the empty string as a quoted empty field, so the two stay distinct (a text
value that is exactly ``\N`` reads back as NULL); quotes are doubled as in RFC 4180;
timestamps keep their microseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multiline: bool = False) -> DataFrame:
    """Read headered CSV (a file, folder or glob) with a declared schema.

    ``enforceSchema=false`` makes Spark compare every file's header with the schema's
    field names and fail on a mismatch, instead of binding columns by position.  Values
    that do not parse become NULL.  ``multiline`` is needed only for text with line
    breaks, and makes files unsplittable.
    """
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("enforceSchema", "false")
        .option("mode", "PERMISSIVE")
        .option("multiLine", str(multiline).lower())
        .csv(path)
    )


def write_csv(df: DataFrame, folder: str, single_file: bool = False, files: int | None = None) -> str:
    """Write ``df`` as headered CSV into ``folder`` and return it.

    Each task writes its own file.  With ``files`` the rows are dealt evenly to that many.
    ``single_file`` funnels everything through one task, so use it only for small results.
    """
    out = df.coalesce(1) if single_file else df.repartition(files) if files else df
    writer = out.write.mode("errorifexists").options(**CSV_OPTIONS)
    writer.csv(folder)
    return folder
