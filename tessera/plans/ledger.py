"""Ledger exports: block dates, the transaction-to-block join, daily activity and exact fees.

Blocks and transactions are both fact tables, so their join is left to the planner and
adaptive execution (no forced broadcast).  Block rows are narrowed to the columns a
query needs before the join, date ranges are turned into raw epoch-second filters that
reach the scan, and aggregates run map-side before their shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.dates import epoch_range_of_days, utc_date_from_epoch
from tessera.functions.money import exact_wei_sum, wei_product
from tessera.operators.distinct import distinct_estimate
from tessera.operators.duplicates import repeated_rows


def with_block_date(blocks: DataFrame) -> DataFrame:
    """Blocks with ``block_date``, the UTC day of their epoch-second ``timestamp``."""
    return blocks.withColumn("block_date", utc_date_from_epoch("timestamp"))


def blocks_in_days(blocks: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Blocks whose UTC day lies in ``[start, end)``, filtered on the raw timestamp."""
    if start is None and end is None:
        return blocks
    lo, hi = epoch_range_of_days(start or "0001-01-01", end or "9999-12-31")
    return blocks.where((F.col("timestamp") >= F.lit(lo)) & (F.col("timestamp") < F.lit(hi)))


def joined(txs: DataFrame, blocks: DataFrame, block_columns=("block_date",), start: str | None = None,
           end: str | None = None) -> DataFrame:
    """Transactions joined to blocks on ``block_hash = hash``: one row per matching pair.

    ``block_columns`` are taken from the block (``block_date`` is derived on the block row,
    so blocks sharing a timestamp never multiply each other's rows).  ``start``/``end``
    restrict the block's UTC day before the join.
    """
    b = with_block_date(blocks_in_days(blocks, start, end)).select(
        F.col("hash").alias("_block_hash"), *block_columns)
    return txs.join(b, txs["block_hash"] == b["_block_hash"]).drop("_block_hash")


def largest_blocks(blocks: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` block rows with the largest size (numeric, NULLs last), ties by miner then hash."""
    return (
        blocks.select("miner", "size", "hash")
        .orderBy(F.col("size").desc_nulls_last(), F.col("miner").asc(), F.col("hash").asc())
        .limit(k)
        .select("miner", "size")
    )


def block_dates(blocks: DataFrame) -> DataFrame:
    """Each block row's ``timestamp`` with its UTC ``block_date``."""
    return blocks.select("timestamp", utc_date_from_epoch("timestamp").alias("block_date"))


def join_row_count(txs: DataFrame, blocks: DataFrame) -> DataFrame:
    """``n_rows`` of the transaction-to-block join, without shipping joined rows.

    Both sides are first counted per hash (map-side), so the join sees one row per hash
    and the answer is the sum of the products of the counts.
    """
    t = txs.groupBy(F.col("block_hash").alias("h")).agg(F.count(F.lit(1)).alias("t"))
    b = blocks.groupBy(F.col("hash").alias("h")).agg(F.count(F.lit(1)).alias("b"))
    return t.join(b, "h").agg(F.coalesce(F.sum(F.col("t") * F.col("b")), F.lit(0)).cast("bigint").alias("n_rows"))


# The days that the daily reports cover: from the first up to, not including, the second.
ACTIVITY_DAYS = ("2015-09-01", "2015-10-01")
FEE_DAYS = ("2015-10-01", "2015-11-01")


def within_days(rows: DataFrame, start: str, end: str) -> DataFrame:
    """Rows whose ``block_date`` lies in ``[start, end)``; prunes a table partitioned by it."""
    return rows.where((F.col("block_date") >= F.lit(start).cast("date")) & (F.col("block_date") < F.lit(end).cast("date")))


def activity_per_day(rows: DataFrame) -> DataFrame:
    """Per ``block_date`` of joined rows: distinct block numbers and distinct senders."""
    return (
        rows.groupBy("block_date")
        .agg(F.count_distinct("block_number").alias("block_count"),
             F.count_distinct("from_address").alias("unique_senders"))
        .orderBy("block_date")
    )


def daily_chain_activity(txs: DataFrame, blocks: DataFrame, start: str = ACTIVITY_DAYS[0],
                         end: str = ACTIVITY_DAYS[1]) -> DataFrame:
    """Per UTC day in ``[start, end)``: distinct block numbers and distinct senders among joined rows."""
    return activity_per_day(
        joined(txs.select("block_hash", "block_number", "from_address"), blocks, start=start, end=end))


def daily_first_tx_fees(txs: DataFrame, blocks: DataFrame, start: str = FEE_DAYS[0], end: str = FEE_DAYS[1],
                        tx_index: int = 0) -> DataFrame:
    """Per UTC day in ``[start, end)``: exact total fee of the joined transactions at ``tx_index``."""
    first = txs.where(F.col("transaction_index") == F.lit(tx_index)).select("block_hash", "gas", "gas_price")
    rows = joined(first, blocks, start=start, end=end)
    return fees_per_day(rows.select("block_date", wei_product("gas", "gas_price").alias("fee")))


def fees_per_day(rows: DataFrame) -> DataFrame:
    """Per ``block_date``: the exact total of ``fee``."""
    return rows.groupBy("block_date").agg(exact_wei_sum("fee").alias("total_transaction_fee")).orderBy("block_date")


def transactions_with_blocks(txs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Every joined transaction with its block's miner and date and its exact fee, ready to be
    written by date.

    The join leaves every date in every task, which would write one file per task and
    date.  A rebalance on the date groups each date's rows into few tasks, and adaptive
    execution splits a busy date over several tasks and merges quiet ones, so files come
    out at the advisory size without a sampling pass over the join.  Fees are computed once
    rows are in their place, so they are neither moved nor sorted.
    """
    rows = joined(
        txs.select("hash", "block_hash", "block_number", "transaction_index", "from_address",
                   "to_address", "value", "gas", "gas_price"),
        blocks, block_columns=("miner", "block_date"))
    placed = rows.hint("rebalance", "block_date").sortWithinPartitions("block_date")
    return placed.withColumn("fee", wei_product("gas", "gas_price"))


def miner_block_totals(blocks: DataFrame) -> DataFrame:
    """Per miner: block rows and total size, largest first."""
    return (
        blocks.groupBy("miner")
        .agg(F.count(F.lit(1)).alias("block_count"), F.sum("size").cast("bigint").alias("total_size"))
        .orderBy(F.col("total_size").desc_nulls_last(), F.col("miner").asc())
    )


def daily_tx_fees(txs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Per UTC day: joined transactions and their exact total fee."""
    rows = joined(txs.select("block_hash", "gas", "gas_price"), blocks)
    return rows.groupBy("block_date").agg(
        F.count(F.lit(1)).alias("tx_count"),
        exact_wei_sum(wei_product("gas", "gas_price")).alias("total_fee"))


def miner_daily_fees(txs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Per (miner, UTC day): joined transactions and their exact total fee."""
    rows = joined(txs.select("block_hash", "gas", "gas_price"), blocks, block_columns=("miner", "block_date"))
    return rows.groupBy("miner", "block_date").agg(
        F.count(F.lit(1)).alias("tx_count"),
        exact_wei_sum(wei_product("gas", "gas_price")).alias("total_fee"))


def unmatched_transactions(txs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Transaction rows whose ``block_hash`` is NULL or matches no block hash."""
    return (
        txs.select("hash", "block_hash", "block_number")
        .join(blocks.select(F.col("hash").alias("_bh")), F.col("block_hash") == F.col("_bh"), "left_anti")
    )


def block_tx_count_check(blocks: DataFrame, txs: DataFrame) -> DataFrame:
    """Blocks whose declared ``transaction_count`` differs from the distinct transaction
    indexes found for their hash (or is NULL)."""
    found = txs.groupBy(F.col("block_hash").alias("hash")).agg(
        F.count_distinct("transaction_index").alias("found_count"))
    return (
        blocks.select("number", "hash", "transaction_count")
        .join(found, "hash", "left")
        .withColumn("found_count", F.coalesce(F.col("found_count"), F.lit(0).cast("bigint")))
        .where(F.col("transaction_count").isNull() | (F.col("transaction_count") != F.col("found_count")))
        .select("number", "hash", "transaction_count", "found_count")
    )


def blocks_per_day(blocks: DataFrame) -> DataFrame:
    """Per UTC day: block rows, empty blocks and total size."""
    return with_block_date(blocks).groupBy("block_date").agg(
        F.count(F.lit(1)).alias("block_count"),
        F.count(F.when(F.col("transaction_count") == 0, F.lit(1))).alias("empty_blocks"),
        F.sum("size").cast("bigint").alias("total_size"),
    )


def miner_share_daily(blocks: DataFrame) -> DataFrame:
    """Per UTC day and miner: block rows and their share of the day's block rows.

    Counted per (day, miner) first; the day total is then a window over that small
    table, whose partitions hold one row per miner active that day.
    """
    per_miner = with_block_date(blocks).groupBy("block_date", "miner").agg(F.count(F.lit(1)).alias("block_count"))
    day = Window.partitionBy("block_date")
    return per_miner.withColumn("share", F.col("block_count") / F.sum("block_count").over(day))


def top_senders(txs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` senders with the most distinct transaction hashes, ties by address."""
    return (
        txs.where(F.col("from_address").isNotNull())
        .groupBy("from_address").agg(F.count_distinct("hash").alias("tx_count"))
        .orderBy(F.col("tx_count").desc(), F.col("from_address").asc())
        .limit(k)
    )


def daily_unique_senders_approx(txs: DataFrame) -> DataFrame:
    """Per UTC day of ``block_timestamp``: estimated distinct senders.

    Each day keeps one sketch of bounded size that merges map-side, so busy days cost no more
    than quiet ones.
    """
    dated = txs.select(utc_date_from_epoch("block_timestamp").alias("tx_date"), "from_address")
    return distinct_estimate(dated, ["tx_date"], "from_address", "approx_senders")


def gas_price_percentiles(txs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day of ``block_timestamp``: transactions and approximate 50th, 90th and 99th
    percentile gas prices.

    Each estimate is a gas price present in that day's data whose rank is within
    ``1 / accuracy`` of the requested fraction; the sketches merge map-side, so a busy day
    costs a bounded summary per task, not its full list of prices.
    """
    q = F.percentile_approx("gas_price", [0.5, 0.9, 0.99], accuracy)
    return (
        txs.groupBy(utc_date_from_epoch("block_timestamp").alias("tx_date"))
        .agg(F.count(F.lit(1)).alias("tx_count"), q.alias("_q"))
        .select("tx_date", "tx_count", *[F.col("_q")[i].alias(name) for i, name in
                                         enumerate(("p50_gas_price", "p90_gas_price", "p99_gas_price"))])
    )


def duplicate_transactions(txs: DataFrame) -> DataFrame:
    """Transaction rows occurring more than once (all columns equal), with ``copies``."""
    return repeated_rows(txs).select("hash", "block_hash", "copies")


def reorged_heights(blocks: DataFrame) -> DataFrame:
    """Block heights carried by more than one distinct block hash."""
    return (
        blocks.groupBy("number").agg(F.count_distinct("hash").alias("versions"))
        .where(F.col("versions") > 1)
    )


# DuckDB SQL stating the same results over tables registered under their own names.

_DATE = "(DATE '1970-01-01' + CAST(floor(b.\"timestamp\" / 86400) AS INTEGER))"
_FEE = "CAST(CAST(t.gas AS HUGEINT) * CAST(t.gas_price AS HUGEINT) AS DECIMAL(38,0))"
_JOINED = f"""
SELECT t.*, b.miner, {_DATE} AS block_date, {_FEE} AS fee
FROM eth_transactions t JOIN eth_blocks b ON t.block_hash = b.hash
"""

LARGEST_BLOCKS_SQL = "SELECT miner, size FROM eth_blocks ORDER BY size DESC NULLS LAST, miner, hash LIMIT 10"

BLOCK_DATES_SQL = f"SELECT b.\"timestamp\", {_DATE} AS block_date FROM eth_blocks b"

TX_BLOCK_COUNT_SQL = "SELECT count(*) AS n_rows FROM eth_transactions t JOIN eth_blocks b ON t.block_hash = b.hash"

DAILY_CHAIN_ACTIVITY_SQL = f"""
SELECT block_date, count(DISTINCT block_number) AS block_count, count(DISTINCT from_address) AS unique_senders
FROM ({_JOINED}) WHERE block_date >= DATE '2015-09-01' AND block_date < DATE '2015-10-01'
GROUP BY 1 ORDER BY 1
"""

DAILY_FIRST_TX_FEES_SQL = f"""
SELECT block_date, CAST(sum(fee) AS DECIMAL(38,0)) AS total_transaction_fee
FROM ({_JOINED}) WHERE block_date >= DATE '2015-10-01' AND block_date < DATE '2015-11-01' AND transaction_index = 0
GROUP BY 1 ORDER BY 1
"""

MINER_BLOCK_TOTALS_SQL = """
SELECT miner, count(*) AS block_count, CAST(sum(size) AS BIGINT) AS total_size
FROM eth_blocks GROUP BY 1 ORDER BY total_size DESC NULLS LAST, miner
"""

DAILY_TX_FEES_SQL = f"""
SELECT block_date, count(*) AS tx_count, CAST(sum(fee) AS DECIMAL(38,0)) AS total_fee FROM ({_JOINED}) GROUP BY 1
"""

MINER_DAILY_FEES_SQL = f"""
SELECT miner, block_date, count(*) AS tx_count, CAST(sum(fee) AS DECIMAL(38,0)) AS total_fee
FROM ({_JOINED}) GROUP BY 1, 2
"""

UNMATCHED_TRANSACTIONS_SQL = """
SELECT t.hash, t.block_hash, t.block_number FROM eth_transactions t
WHERE NOT EXISTS (SELECT 1 FROM eth_blocks b WHERE b.hash = t.block_hash)
"""

BLOCK_TX_COUNT_CHECK_SQL = """
SELECT b.number, b.hash, b.transaction_count, coalesce(f.found_count, 0) AS found_count
FROM eth_blocks b
LEFT JOIN (SELECT block_hash, count(DISTINCT transaction_index) AS found_count
           FROM eth_transactions GROUP BY 1) f ON f.block_hash = b.hash
WHERE b.transaction_count IS NULL OR b.transaction_count <> coalesce(f.found_count, 0)
"""

BLOCKS_PER_DAY_SQL = f"""
SELECT {_DATE} AS block_date, count(*) AS block_count,
       count(*) FILTER (WHERE b.transaction_count = 0) AS empty_blocks,
       CAST(sum(b.size) AS BIGINT) AS total_size
FROM eth_blocks b GROUP BY 1
"""

MINER_SHARE_DAILY_SQL = f"""
SELECT block_date, miner, block_count,
       CAST(block_count AS DOUBLE) / sum(block_count) OVER (PARTITION BY block_date) AS share
FROM (SELECT {_DATE} AS block_date, b.miner, count(*) AS block_count FROM eth_blocks b GROUP BY 1, 2)
"""

TOP_SENDERS_SQL = """
SELECT from_address, count(DISTINCT hash) AS tx_count FROM eth_transactions
WHERE from_address IS NOT NULL GROUP BY 1 ORDER BY tx_count DESC, from_address LIMIT 10
"""

DUPLICATE_TRANSACTIONS_SQL = """
SELECT hash, block_hash, copies FROM (SELECT *, count(*) AS copies FROM eth_transactions GROUP BY ALL HAVING count(*) > 1)
"""

REORGED_HEIGHTS_SQL = """
SELECT number, count(DISTINCT hash) AS versions FROM eth_blocks GROUP BY 1 HAVING count(DISTINCT hash) > 1
"""

TRANSACTIONS_WITH_BLOCKS_SQL = f"""
SELECT hash, block_hash, block_number, transaction_index, from_address, to_address, value, gas, gas_price,
       miner, block_date, fee
FROM ({_JOINED})
"""

STORED_TRANSACTIONS_SQL = """
SELECT DISTINCT hash, block_hash, block_number, transaction_index, from_address, gas, gas_price FROM eth_transactions
"""
