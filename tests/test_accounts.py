"""Account statements of small ledgers made up for the tests."""

from decimal import Decimal

import pytest

from tessera.operators import joins
from tessera.plans import accounts

BLOCKS = "number long, hash string, miner string, total_difficulty decimal(38,0), timestamp long"
TXS = ("hash string, block_hash string, from_address string, to_address string, value decimal(38,0), gas long, "
       "gas_price long")


def test_one_block_stands_for_each_height(spark):
    rows = [(1, "b", "m", 5, 9), (1, "a", "m", 4, 1), (1, "c", "m", None, 0),      # greatest total difficulty
            (2, "e", "m", 7, 3), (2, "d", "m", 7, 4),                              # then the lowest timestamp
            (3, "g", "m", None, 3), (3, "f", "m", None, 3), (4, "h", "m", 1, 1)]   # then the smallest hash
    rows = [(*row[:3], None if row[3] is None else Decimal(row[3]), row[4]) for row in rows]
    found = accounts.settled(spark.createDataFrame(rows, BLOCKS))
    assert {row["hash"] for row in found.where("stands").collect()} == {"b", "e", "f", "h"}
    assert found.count() == len(rows) and found.columns[:5] == ["number", "hash", "miner", "total_difficulty", "timestamp"]


def test_heights_are_settled_in_one_shuffle_whatever_their_rows(spark):
    rows = [(1, "a", "m", None, 1), (1, "a", "m", None, 1), (1, "b", "m", None, 2),   # copies stand together
            (None, "c", "m", None, 1),                                                # no height: left out
            (2, None, "m", None, 1), (2, "d", "m", None, 1)]                          # a winner without a hash: unknown
    found = accounts.settled(spark.createDataFrame(rows, BLOCKS))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan
    assert sorted((r["hash"] or "", r.stands) for r in found.collect()) == [("", None), ("a", True), ("a", True), ("b", False), ("d", None)]


def test_every_role_of_an_address_counts(spark):
    blocks = spark.createDataFrame([(1, "b", "pool", Decimal(1), 1)], BLOCKS)
    most = 10**37
    txs = [("t1", "b", "x", "y", most, 10, 3), ("t1", "b", "x", "y", most, 10, 3),  # a repeated row
           ("t2", "b", "x", "x", 5, 1, 1), ("t3", "b", "pool", None, 7, 2, 2),      # to itself, and to nobody
           ("t4", "gone", "z", "y", 1, 1, 1)]                                       # in a block that doesn't stand
    txs = [(*row[:4], Decimal(row[4]), *row[5:]) for row in txs]
    found = accounts.statement(spark.createDataFrame(txs, TXS), blocks)
    assert {row[0]: tuple(map(int, row[1:])) for row in found.collect()} == {
        "x": (most + 5, 5, 31, 0, -most - 31), "y": (0, most, 0, 0, most), "pool": (7, 0, 4, 35, 24)}


@pytest.mark.parametrize("most", [2, joins.MAX_ROWS_OF_A_KEY])
def test_a_busy_block_and_odd_rows_count_the_same(spark, monkeypatch, most):
    monkeypatch.setattr(joins, "MAX_ROWS_OF_A_KEY", most)  # at 2, three blocks are divided among tasks
    blocks = [(1, "b", "pool", Decimal(1), 1), (1, "b", "pool", Decimal(1), 1), (2, "c", "c pool", None, 1),
              (3, "d", None, None, 1), (4, None, "nobody", None, 1), (5, "empty", "idle", None, 1)]
    txs = [(f"t{i % 20}", "b", f"a{i % 3}", "y", 1, 2, 3) for i in range(40)]                    # every row twice
    txs += [(f"t{i}", "c", "x", None, 5, 1, 1) for i in range(4)] + [(None, "c", "x", "y", 5, 1, 1)] * 2
    txs += [("u", "d", None, "y", None, None, 1)] * 3 + [("v", None, "z", "z", 1, 1, 1), ("w", "gone", "z", "z", 1, 1, 1)]
    txs = [(*row[:4], None if row[4] is None else Decimal(row[4]), *row[5:]) for row in txs]
    standing, rows = spark.createDataFrame(blocks, BLOCKS), spark.createDataFrame(txs, TXS)
    found = {row[0]: tuple(map(int, row[1:])) for row in accounts.statement(rows, standing).collect()}
    assert found == {"a0": (7, 0, 42, 0, -49), "a1": (7, 0, 42, 0, -49), "a2": (6, 0, 36, 0, -42), "x": (25, 0, 5, 0, -30),
                     "y": (0, 25, 0, 0, 25), "pool": (0, 0, 0, 120, 120), "c pool": (0, 0, 0, 5, 5)}
    assert accounts.statement(rows.limit(0), standing).count() == 0


def test_transactions_are_dealt_to_tasks_once(spark):
    rows = spark.createDataFrame([("t", "b", "x", "y", Decimal(1), 1, 1)], TXS)
    found = accounts.statement(rows, spark.createDataFrame([(1, "b", "pool", Decimal(1), 1)], BLOCKS))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(block_hash" in plan and "Exchange hashpartitioning(hash" not in plan
