"""Money trails on random ledgers made up for the tests, against plain Python."""

import random
from decimal import Decimal

import pytest

from tessera.plans import money_trail

TXS = "from_address string, to_address string, value decimal(38,0), block_number long, transaction_index long"


def trail(rows, source):
    reached = {}
    while True:
        offers = {}
        for sender, receiver, value, *place in rows:
            if receiver and value > 0 and receiver[-3:] != source:
                since = (-1, -1) if sender[-3:] == source else reached.get(sender[-3:])
                if since and tuple(place) > since:
                    offers[receiver[-3:]] = min(offers.get(receiver[-3:], tuple(place)), tuple(place))
        offers = {account: min(place, reached.get(account, place)) for account, place in offers.items()}
        if offers == reached:
            return reached
        reached = offers


@pytest.mark.parametrize("seed", range(3))
def test_trails_equal_brute_force(spark, seed):
    draw = random.Random(seed)
    address = lambda: f"0x{draw.randint(0, 9)}a{draw.randint(10, 45)}"
    rows = [(address(), draw.choice([address(), address(), None]), Decimal(draw.randint(0, 3)), draw.randint(1, 12), draw.randint(0, 2))
            for _ in range(90)]
    found = money_trail.money_trail(spark.createDataFrame(rows + rows[:9], TXS), "a20")
    assert {row[0]: tuple(row[1:]) for row in found.collect()} == trail(rows, "a20")


def test_the_widest_sender_is_the_default(spark):
    one = Decimal(1)
    rows = [("xaaa", "xccc", one, 1, 0), ("xaaa", "xaaa", one, 1, 1), ("xbbb", "xccc", one, 2, 0), ("xbbb", "xddd", one, 3, 0),
            ("xbbb", "xeee", Decimal(0), 1, 0), ("xddd", "xfff", one, 3, 0), ("xddd", "xggg", one, 3, 1)]
    txs = spark.createDataFrame(rows, TXS)
    assert {tuple(row) for row in money_trail.money_trail(txs).collect()} == {("ccc", 2, 0), ("ddd", 3, 0), ("ggg", 3, 1)}
    assert money_trail.money_trail(txs.limit(0)).collect() == []
