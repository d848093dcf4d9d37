"""Ledger queries against their DuckDB statements."""

import pytest

from tessera.jobs import ledger
from tessera.plans import accounts
from tessera.plans import ledger as sql
from tests.sqlcheck import assert_same, data_dir

CASES = [
    (ledger.block_dates, sql.BLOCK_DATES_SQL),
    (ledger.tx_block_count, sql.TX_BLOCK_COUNT_SQL),
    (ledger.miner_block_totals, sql.MINER_BLOCK_TOTALS_SQL),
    (ledger.daily_tx_fees, sql.DAILY_TX_FEES_SQL),
    (ledger.miner_daily_fees, sql.MINER_DAILY_FEES_SQL),
    (ledger.unmatched_transactions, sql.UNMATCHED_TRANSACTIONS_SQL),
    (ledger.block_tx_count_check, sql.BLOCK_TX_COUNT_CHECK_SQL),
    (ledger.blocks_per_day, sql.BLOCKS_PER_DAY_SQL),
    (ledger.duplicate_transactions, sql.DUPLICATE_TRANSACTIONS_SQL),
    (ledger.reorged_heights, sql.REORGED_HEIGHTS_SQL),
    (ledger.miner_share_daily, sql.MINER_SHARE_DAILY_SQL),
    (ledger.transactions_with_blocks, sql.TRANSACTIONS_WITH_BLOCKS_SQL),
    (ledger.ledger_incremental_load, sql.STORED_TRANSACTIONS_SQL),
    (ledger.account_statement, accounts.ACCOUNT_STATEMENT_SQL),
]

ORDERED = [
    (ledger.largest_blocks, sql.LARGEST_BLOCKS_SQL),
    (ledger.daily_chain_activity, sql.DAILY_CHAIN_ACTIVITY_SQL),
    (ledger.daily_first_tx_fees, sql.DAILY_FIRST_TX_FEES_SQL),
    (ledger.ledger_daily_report, sql.DAILY_FIRST_TX_FEES_SQL),
    (ledger.top_senders, sql.TOP_SENDERS_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, dataset, query, statement):
    root = data_dir(dataset)
    assert_same(query(spark, root), root, statement)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,statement", ORDERED, ids=[c[0].__name__ for c in ORDERED])
def test_ordered_matches_sql_in_order(spark, dataset, query, statement):
    root = data_dir(dataset)
    assert_same(query(spark, root), root, statement, ordered=True)
