"""A key holding a third of the rows: results stay whole and exact, and the join is split."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tessera import schemas
from tessera.plans import ledger

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_hot_block_hash_join_is_split_and_exact(spark):
    n_hot, n_other, day = 3000, 6000, 1443657600
    tx_rows = [(f"t{i}", "hot" if i < n_hot else f"h{i % 300}", 0, "a", 21000, 1_000_000_007 + i)
               for i in range(n_hot + n_other)]
    txs = spark.createDataFrame(tx_rows, "hash string, block_hash string, transaction_index bigint, "
                                         "from_address string, gas bigint, gas_price bigint").repartition(8)
    txs = txs.select(*[F.col(f.name) if f.name in txs.columns else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in schemas.ETH_TRANSACTIONS.fields])
    block_rows = [("hot", "m", day)] + [(f"h{i}", "m", day + 86400 * (i % 3)) for i in range(300)]
    blocks = spark.createDataFrame(block_rows, "hash string, miner string, timestamp bigint")
    saved = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    try:
        for k, v in SKEW_CONF.items():
            spark.conf.set(k, v)
        df = ledger.daily_tx_fees(txs, blocks)
        got = {r.block_date.isoformat(): (r.tx_count, r.total_fee) for r in df.collect()}
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    want = {}
    day_of = {h: ts for h, _, ts in block_rows}
    for _, bh, _, _, gas, price in tx_rows:
        d = dt.date(1970, 1, 1) + dt.timedelta(days=day_of[bh] // 86400)
        count, total = want.get(d.isoformat(), (0, Decimal(0)))
        want[d.isoformat()] = (count + 1, total + Decimal(gas) * Decimal(price))
    assert got == want
    assert "skew=true" in plan
