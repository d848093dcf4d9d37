"""Repeated-row detection.

Finding repeated rows exactly needs every row compared with every other, which means a
shuffle keyed by the whole row.  Rows can be wide (long text columns), so the search runs
in two passes: first only a 64-bit hash of each row is shuffled and counted (map-side),
then only the rows whose hash was seen more than once are grouped exactly.  A hash
collision can only add candidates, never hide a repeat, so the answer is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.joins import sized_for_broadcast
from tessera.operators.lineage import cut


def repeated_rows(df: DataFrame, columns: Sequence[str] | None = None, copies: str = "copies") -> DataFrame:
    """One row per distinct value of ``columns`` (all by default) seen at least twice.

    Grouping treats NULL as equal to NULL.  Counts are aggregated map-side before each
    shuffle, so a row copied millions of times costs one partial count per task.
    """
    cols = [F.col(f"`{c}`") for c in (columns or df.columns)]
    hashed = df.select(*cols, F.xxhash64(*cols).alias("_row_hash"))
    # Written once to the shared folder: the size check and the semi-join below then
    # read the (small) candidate table instead of hashing the whole input twice.
    candidates = cut(
        hashed.groupBy("_row_hash").agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1).select("_row_hash")
    )
    suspects = hashed.join(sized_for_broadcast(candidates), "_row_hash", "left_semi")
    return (
        suspects.groupBy("_row_hash", *cols)
        .agg(F.count(F.lit(1)).alias(copies))
        .where(F.col(copies) > 1)
        .drop("_row_hash")
    )
