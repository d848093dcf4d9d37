"""What every address of the ledger sent, received, paid and earned.

Where several blocks compete for a height, one of them stands and only its transactions
count.  Each counted transaction becomes one posting for every role: its sender, its
receiver and the miner of its block.  What some pay in fees others earn, so the two totals
are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.money import WEI, exact_wei_sum, wei_product
from tessera.operators.joins import dealt_by_key

AMOUNTS = ["sent", "received", "fees_paid", "fees_earned"]


def settled(blocks: DataFrame) -> DataFrame:
    """Block rows with ``stands``: true for the winner of each height.

    It is the block of the greatest total difficulty (unknown ones last), then of the lowest
    timestamp, then of the smallest hash.
    """
    best_first = Window.partitionBy("number").orderBy(F.col("total_difficulty").desc_nulls_last(), "timestamp", "hash")
    return blocks.where("number is not null").withColumn("stands", F.col("hash") == F.first("hash").over(best_first))


def statement(txs: DataFrame, standing: DataFrame) -> DataFrame:
    """Per address: amounts sent and received, fees paid and earned, and the change of its balance.

    ``standing`` has one block for each height.  Copies of a transaction row count once; they are
    dropped where their block is joined, so transactions move once.  A busy address costs one
    partial row per task, as postings are added up before they move.
    """
    blocks = standing.select(F.col("hash").alias("block_hash"), "miner").distinct()
    dealt, miners = dealt_by_key(txs, blocks, "block_hash", "hash")
    once = dealt.groupBy("block_hash", "part", "hash").agg(
        *[F.first(name).alias(name) for name in ("from_address", "to_address", "value", "gas", "gas_price")])
    counted = once.join(miners, ["block_hash", "part"]).withColumn("fee", wei_product("gas", "gas_price"))

    def posting(address: str, **amounts: str) -> Column:
        zero = F.lit(0).cast(WEI)
        return F.struct(F.col(address).alias("address"),
                        *[(F.col(amounts[name]) if name in amounts else zero).cast(WEI).alias(name) for name in AMOUNTS])

    postings = F.array(posting("from_address", sent="value", fees_paid="fee"), posting("to_address", received="value"),
                       posting("miner", fees_earned="fee"))
    return (
        counted.select(F.explode(postings).alias("posting")).select("posting.*").where(F.col("address").isNotNull())
        .groupBy("address").agg(*[F.coalesce(exact_wei_sum(name), F.lit(0).cast(WEI)).alias(name) for name in AMOUNTS])
        .withColumn("balance_change", (F.col("received") + F.col("fees_earned") - F.col("sent") - F.col("fees_paid")).cast(WEI))
    )


# DuckDB SQL stating the same results over tables registered under their own names.

SETTLED_SQL = """
SELECT *, row_number() OVER (PARTITION BY number ORDER BY total_difficulty DESC NULLS LAST, "timestamp", hash) = 1 AS stands
FROM eth_blocks
"""

ACCOUNT_STATEMENT_SQL = f"""
WITH counted AS (
  SELECT DISTINCT t.hash, t.block_hash, t.from_address, t.to_address, t.value, b.miner,
         CAST(CAST(t.gas AS HUGEINT) * t.gas_price AS DECIMAL(38,0)) AS fee
  FROM eth_transactions t JOIN ({SETTLED_SQL}) b ON t.block_hash = b.hash AND b.stands),
postings AS (
  SELECT from_address AS address, value AS sent, 0 AS received, fee AS fees_paid, 0 AS fees_earned FROM counted
  UNION ALL SELECT to_address, 0, value, 0, 0 FROM counted WHERE to_address IS NOT NULL
  UNION ALL SELECT miner, 0, 0, 0, fee FROM counted)
SELECT address, CAST(sum(sent) AS DECIMAL(38,0)) AS sent, CAST(sum(received) AS DECIMAL(38,0)) AS received,
       CAST(sum(fees_paid) AS DECIMAL(38,0)) AS fees_paid, CAST(sum(fees_earned) AS DECIMAL(38,0)) AS fees_earned,
       CAST(sum(received) + sum(fees_earned) - sum(sent) - sum(fees_paid) AS DECIMAL(38,0)) AS balance_change
FROM postings GROUP BY address
"""
