"""Shards of nearly equal size in which equal texts stay together.

Documents with the same text form a group that isn't divided.  Groups enter shards by
best-fit decreasing: the largest first, each into the shard with the least room that still
holds it.  The capacity is the least with which the given number of shards suffices.

Groups of equal size are interchangeable, so what is packed is how many groups there are of
each size.  That takes one step for each size and shard at most, however many groups there
are.  Then the groups of a size are numbered and dealt to the shards that got them.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import read
from tessera.operators.joins import sized_for_broadcast
from tessera.operators.lineage import cut

# A text whose copies outweigh an average shard by more than this factor can't stay whole if
# the shards shall be nearly equal.  Its documents are split, into parts of about a
# sixteenth of an average shard.
LARGEST = 1.1
SPLIT = 16
# Rows numbered together, about.
NUMBERED = 10_000

Run = tuple[int, int, int]


def best_fit_decreasing(sizes: list[tuple[int, int]], capacity: int, most: int) -> list[Run] | None:
    """Pack ``sizes`` (size and count, largest first) into at most ``most`` bins, or give None.

    Each run of the result is a size, a bin and how many of that size it got.  The bins'
    remaining room is kept in order, and the tightest that fits is found by halving.  It
    stays the tightest while more of the same size fit.
    """
    room: list[tuple[int, int]] = []
    opened, runs = 0, []
    for size, count in sizes:
        while count:
            at = bisect_left(room, (size, -1))
            if at < len(room):
                left, number = room.pop(at)
            elif opened < most and size <= capacity:
                left, number, opened = capacity, opened, opened + 1
            else:
                return None
            held = min(count, left // size) if size else count
            insort(room, (left - held * size, number))
            runs.append((size, number, held))
            count -= held
    return runs


def pack_shards(sizes: list[tuple[int, int]], shards: int) -> list[Run]:
    """:func:`best_fit_decreasing` for the least capacity that needs at most ``shards`` bins.

    A group above the average has a bin of its own, and the others share the remaining bins.
    """
    if not sizes:
        return []
    (largest, count), total = sizes[0], sum(size * count for size, count in sizes)
    if shards > 1 and largest * shards > total:
        rest = [(largest, count - 1)] * (count > 1) + sizes[1:]
        return [(largest, 0, 1)] + [(size, number + 1, held) for size, number, held in pack_shards(rest, shards - 1)]
    low, step, best = max(largest, -(-total // shards)) - 1, 1, None
    while best is None:
        best, low, step = best_fit_decreasing(sizes, low + step, shards), low + step, 2 * step
    low, high = low - step // 2, low
    while high - low > 1:
        middle = (low + high) // 2
        runs = best_fit_decreasing(sizes, middle, shards)
        best, low, high = (runs, low, middle) if runs else (best, middle, high)
    return best


def numbered(rows: DataFrame, by: str, key: str, count: int, name: str) -> DataFrame:
    """Number the rows of each value of ``by`` without gaps, from 0.

    ``key`` tells the rows of one value apart.  They are dealt to cells of bounded size, and
    each cell is numbered from where the one before it ends.
    """
    cells = max(1, count // NUMBERED)
    found = rows.withColumn("_cell", F.pmod(F.xxhash64(key), F.lit(cells)))
    before = Window.partitionBy(by).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = found.groupBy(by, "_cell").count().select(
        by, "_cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(by, "_cell").orderBy(key))
    return (found.withColumn("_place", place).join(sized_for_broadcast(cut(starts)), [by, "_cell"])
            .withColumn(name, F.col("_start") + F.col("_place") - 1).drop("_cell", "_start", "_place"))


def shard(documents: DataFrame, id_col: str, shards: int, text_col: str = "text", overhead: int = 8) -> DataFrame:
    """Assign every row to a shard from 0 to ``shards`` - 1.

    Result: ``id_col``; ``size``, the text's UTF-8 bytes plus ``overhead``; ``text_crc32``;
    ``shard``; and ``slot``, the row's gapless number in its shard, from 0.  Null texts count
    as empty ones.  Repeated rows are all placed.  Equal groups are dealt by a hash.
    """
    text = F.coalesce(text_col, F.lit(""))
    rows = cut(documents.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + F.lit(overhead).cast("long")).alias("size"),
        F.crc32(text).alias("crc"), F.xxhash64(text).alias("hash")))
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    average = max(1, total // shards)
    same_text = ["hash", "crc", "size"]
    texts = rows.groupBy(same_text).agg(F.sum("size").alias("all"))
    # No more than ``shards`` texts can outweigh a shard.
    heavy = F.broadcast(cut(texts.where(F.col("all") > LARGEST * average).select(
        *same_text, F.ceil(F.col("all") * SPLIT / average).cast("int").alias("parts"))))
    part = F.coalesce(F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"), F.lit(0))
    items = rows.join(heavy, same_text, "left").select(
        "id", "size", "crc", F.struct("hash", "crc", "size", part.alias("part")).alias("item"))
    groups = cut(items.groupBy("item").agg(F.sum("size").alias("all")))

    sizes = groups.groupBy("all").count().orderBy(F.desc("all")).collect()
    ranks, dealt = {}, []
    for size, number, held in pack_shards([tuple(row) for row in sizes], shards):
        first = ranks.get(size, 0)
        ranks[size] = first + held
        dealt.append((size, first, first + held, number))
    runs = documents.sparkSession.createDataFrame(dealt, "all long, first long, end long, shard int")
    within = (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end"))
    placed = (numbered(groups, "all", "item", sum(row["count"] for row in sizes), "rank")
              .join(sized_for_broadcast(runs), "all").where(within).select("item", "shard"))
    return numbered(items.join(placed, "item"), "shard", "id", count // shards, "slot").select(
        F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard", "slot")


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """All documents in ``shards`` shards of nearly equal bytes."""
    placed = shard(read(spark, tables_dir, "documents"), "doc_id", shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
