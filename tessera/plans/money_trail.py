"""Where an account's money can have gone through later transfers.

Money moves on only by transfers after the one that brought it, so what matters for each
account is the earliest place in the chain at which it was reached.  Accounts whose place
became earlier in one round pass the money on in the next, until none does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.joins import sized_for_broadcast
from tessera.operators.lineage import cut, is_empty

ACCOUNT_LENGTH = 3


def transfers(txs: DataFrame) -> DataFrame:
    """``sender, receiver, place``: transfers of value between different accounts, each place once.

    An address's account is named by its last characters.
    """
    account = lambda address: F.right(F.col(address), F.lit(ACCOUNT_LENGTH))
    return (txs.where("to_address is not null and value > 0")
            .select(account("from_address").alias("sender"), account("to_address").alias("receiver"),
                    F.struct("block_number", "transaction_index").alias("place"))
            .where("sender <> receiver").distinct())


def widest_sender(moves: DataFrame) -> str | None:
    """The account that sends to the most other accounts; of several the smallest."""
    counted = moves.select("sender", "receiver").distinct().groupBy("sender").count()
    first = counted.orderBy(F.desc("count"), "sender").first()
    return first and first["sender"]


def money_trail(txs: DataFrame, source: str | None = None) -> DataFrame:
    """``account, first_block, first_index``: every account that the source's money can have
    reached, with the earliest place; by default the source is :func:`widest_sender`."""
    moves = cut(transfers(txs))
    source = source or widest_sender(moves)
    first = lambda df: df.groupBy(F.col("receiver").alias("account")).agg(F.min("place").alias("place"))
    state = cut(first(moves.where(F.col("sender") == F.lit(source))).withColumn("earlier", F.lit(True)))
    onward = moves.where((F.col("sender") != F.lit(source)) & (F.col("receiver") != F.lit(source)))
    while not is_empty(moved := state.where("earlier")):
        reached = sized_for_broadcast(moved.select(F.col("account").alias("sender"), F.col("place").alias("_since")))
        offers = first(onward.join(reached, "sender").where("place > _since"))
        known = state.select("account", "place", F.col("place").alias("_before"))
        merged = known.unionByName(offers.withColumn("_before", F.lit(None).cast(known.schema["place"].dataType)))
        state = cut(merged.groupBy("account").agg(F.min("place").alias("place"), F.max("_before").alias("_before"))
                    .select("account", "place", (F.col("_before").isNull() | (F.col("place") < F.col("_before"))).alias("earlier")))
    return state.select("account", F.col("place.block_number").alias("first_block"), F.col("place.transaction_index").alias("first_index"))
