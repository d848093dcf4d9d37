"""Joins against small dimension tables, broadcast only behind a row-count check, and joins of
large tables whose rows are grouped afterwards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.lineage import cut

# A dimension with at most this many rows is shipped to every task instead of shuffling
# the fact table.  The zone lookup has a few hundred rows and never grows.
MAX_BROADCAST_ROWS = 200_000
# A key of more rows than this is divided among several tasks.
MAX_ROWS_OF_A_KEY = 250_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Every task counts its own rows, so ``df`` should be cheap to read: a stored table, or
    one that :func:`tessera.operators.lineage.cut` has written.
    """
    return df.count() <= max_rows


def sized_for_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``df`` with a broadcast hint when its row count is proven at most ``max_rows``
    (default :data:`MAX_BROADCAST_ROWS`), else unchanged.

    Without the hint Spark plans a shuffle join, and adaptive execution can still switch
    to a broadcast at run time from the measured size.
    """
    return F.broadcast(df) if has_at_most(df, max_rows or MAX_BROADCAST_ROWS) else df


def dealt_by_key(rows: DataFrame, others: DataFrame, key: str, within: str,
                 max_rows: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Both tables dealt to tasks by ``key`` and ``part``, a new column.

    Joining them on the two, and grouping ``rows`` by the two and ``within``, then needs no
    further shuffle.  ``part`` is 0, except that a key of more than ``max_rows`` rows (default
    :data:`MAX_ROWS_OF_A_KEY`) has a part for every ``max_rows`` of them.  Its ``rows`` are
    divided by ``within``, whose equal values stay together; its ``others`` go to every part.
    """
    max_rows = max_rows or MAX_ROWS_OF_A_KEY
    # Keys are counted by a 64-bit hash: a collision can only divide a key without need.
    key_hash = F.xxhash64(key)
    sizes = rows.groupBy(key_hash.alias("_key")).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > max_rows)
    busy = sized_for_broadcast(cut(sizes.select("_key", F.ceil(F.col("_rows") / max_rows).alias("_parts"))))
    parts = F.coalesce("_parts", F.lit(1))

    def dealt(df: DataFrame, part: Column) -> DataFrame:
        return df.join(busy, key_hash == F.col("_key"), "left").select(*df.columns, part.alias("part")).repartition(key, "part")

    return dealt(rows, F.pmod(F.xxhash64(within), parts)), dealt(others, F.explode(F.sequence(F.lit(0), parts - 1)))
