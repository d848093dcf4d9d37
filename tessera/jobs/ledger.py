"""Ledger queries over a folder of tables, the whole daily report job and incremental loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import schemas
from tessera.operators import keyed_store
from tessera.operators.lineage import cut
from tessera.plans import accounts, ledger
from tessera.plans import money_trail as trails
from tessera.session import run_folder
from tessera.sources.tables import load

BLOCK_KEY = ("hash",)
TRANSACTION_KEY = ("hash", "block_hash")


def _blocks(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "eth_blocks")


def _txs(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "eth_transactions")


def largest_blocks(spark: SparkSession, root: str) -> DataFrame:
    return ledger.largest_blocks(_blocks(spark, root))


def block_dates(spark: SparkSession, root: str) -> DataFrame:
    return ledger.block_dates(_blocks(spark, root))


def tx_block_count(spark: SparkSession, root: str) -> DataFrame:
    return ledger.join_row_count(_txs(spark, root), _blocks(spark, root))


def daily_chain_activity(spark: SparkSession, root: str) -> DataFrame:
    return ledger.daily_chain_activity(_txs(spark, root), _blocks(spark, root))


def daily_first_tx_fees(spark: SparkSession, root: str) -> DataFrame:
    return ledger.daily_first_tx_fees(_txs(spark, root), _blocks(spark, root))


def miner_block_totals(spark: SparkSession, root: str) -> DataFrame:
    return ledger.miner_block_totals(_blocks(spark, root))


def daily_tx_fees(spark: SparkSession, root: str) -> DataFrame:
    return ledger.daily_tx_fees(_txs(spark, root), _blocks(spark, root))


def miner_daily_fees(spark: SparkSession, root: str) -> DataFrame:
    return ledger.miner_daily_fees(_txs(spark, root), _blocks(spark, root))


def block_tx_count_check(spark: SparkSession, root: str) -> DataFrame:
    return ledger.block_tx_count_check(_blocks(spark, root), _txs(spark, root))


def blocks_per_day(spark: SparkSession, root: str) -> DataFrame:
    return ledger.blocks_per_day(_blocks(spark, root))


def miner_share_daily(spark: SparkSession, root: str) -> DataFrame:
    return ledger.miner_share_daily(_blocks(spark, root))


def top_senders(spark: SparkSession, root: str) -> DataFrame:
    return ledger.top_senders(_txs(spark, root))


def daily_unique_senders_approx(spark: SparkSession, root: str) -> DataFrame:
    return ledger.daily_unique_senders_approx(_txs(spark, root))


def gas_price_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return ledger.gas_price_percentiles(_txs(spark, root))


def duplicate_transactions(spark: SparkSession, root: str) -> DataFrame:
    return ledger.duplicate_transactions(_txs(spark, root))


def reorged_heights(spark: SparkSession, root: str) -> DataFrame:
    return ledger.reorged_heights(_blocks(spark, root))


def unmatched_transactions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write transactions that match no block into a quarantine folder; return them read back."""
    out = out or run_folder(spark, "unmatched_transactions")
    ledger.unmatched_transactions(_txs(spark, root), _blocks(spark, root)).write.parquet(out)
    return spark.read.parquet(out)


def write_enriched_transactions(enriched: DataFrame, path: str) -> None:
    """Write the enriched transaction table partitioned by ``block_date``."""
    enriched.write.mode("errorifexists").partitionBy("block_date").parquet(path)


def transactions_with_blocks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write transactions enriched with miner, date and fee, partitioned by block date; read back."""
    out = out or run_folder(spark, "transactions_with_blocks")
    enriched = ledger.transactions_with_blocks(_txs(spark, root), _blocks(spark, root))
    write_enriched_transactions(enriched, out)
    return spark.read.schema(enriched.schema).parquet(out).select(
        "hash", "block_hash", "block_number", "transaction_index", "from_address", "to_address",
        "value", "gas", "gas_price", "miner", "block_date", "fee")


def ledger_daily_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The whole ledger job.

    Writes the largest blocks and the block dates, then the enriched transaction table
    (the join, done once, partitioned by block date).  The joined row count, the
    September activity and the October first-transaction fees are read from that table;
    their date ranges prune partitions instead of re-joining.  Returns the October fees.
    """
    out = out or run_folder(spark, "ledger_daily_report")
    blocks, txs = _blocks(spark, root), _txs(spark, root)
    ledger.largest_blocks(blocks).coalesce(1).write.parquet(f"{out}/largest_blocks")
    ledger.block_dates(blocks).write.parquet(f"{out}/block_dates")
    joined = ledger.transactions_with_blocks(txs, blocks)
    write_enriched_transactions(joined, f"{out}/transactions_with_blocks")

    enriched = spark.read.schema(joined.schema).parquet(f"{out}/transactions_with_blocks")
    enriched.agg(F.count(F.lit(1)).alias("n_rows")).write.parquet(f"{out}/tx_block_count")
    activity = ledger.activity_per_day(ledger.within_days(enriched, *ledger.ACTIVITY_DAYS))
    activity.write.parquet(f"{out}/daily_chain_activity")
    first = ledger.within_days(enriched, *ledger.FEE_DAYS).where("transaction_index = 0")
    ledger.fees_per_day(first).write.parquet(f"{out}/daily_first_tx_fees")
    return spark.read.parquet(f"{out}/daily_first_tx_fees").orderBy("block_date")


def account_statement(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The whole account job.

    Settles heights with competing blocks, writes the block rows that do not stand to
    ``<out>/replaced_blocks``, and returns what every address sent, received, paid and earned.
    """
    out = out or run_folder(spark, "account_statement")
    blocks = cut(accounts.settled(_blocks(spark, root)))
    blocks.where("not stands").drop("stands").write.parquet(f"{out}/replaced_blocks")
    return accounts.statement(_txs(spark, root), blocks.where("stands"))


def money_trail(spark: SparkSession, root: str, source: str | None = None) -> DataFrame:
    return trails.money_trail(_txs(spark, root), source)


def load_ledger_batch(spark: SparkSession, blocks: DataFrame, txs: DataFrame, store: str) -> tuple[int, int]:
    """Upsert one export batch into the stored ledger at ``store``; returns rows added.

    Blocks are keyed by hash, transactions by (hash, block_hash).  Reloading a batch adds
    nothing.
    """
    added_blocks = keyed_store.upsert(spark, blocks, f"{store}/blocks", BLOCK_KEY, "number")
    added_txs = keyed_store.upsert(spark, txs, f"{store}/transactions", TRANSACTION_KEY, "block_number")
    return added_blocks, added_txs


def stored_transactions(spark: SparkSession, store: str) -> DataFrame:
    """The stored transaction table."""
    return keyed_store.read_store(spark, f"{store}/transactions", schemas.ETH_TRANSACTIONS)


def stored_blocks(spark: SparkSession, store: str) -> DataFrame:
    """The stored block table."""
    return keyed_store.read_store(spark, f"{store}/blocks", schemas.ETH_BLOCKS)


def ledger_incremental_load(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Load the block and transaction exports under ``root`` into the ledger store and
    return the stored transactions."""
    store = store or run_folder(spark, "ledger_store")
    load_ledger_batch(spark, _blocks(spark, root), _txs(spark, root), store)
    return stored_transactions(spark, store).select(
        "hash", "block_hash", "block_number", "transaction_index", "from_address", "gas", "gas_price")
