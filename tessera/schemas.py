"""Declared schemas of the input tables.

Inputs are typed once at the boundary, by column name, against these schemas
(see :func:`tessera.sources.tables.read_table`).  Column names keep the names the
exports use.
"""

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DoubleType()
_NTZ = T.TimestampNTZType()
_TS = T.TimestampType()
_WEI = T.DecimalType(38, 0)


def _schema(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TAXI_ZONES = _schema(
    ("LocationID", _I),
    ("Borough", _S),
    ("Zone", _S),
    ("service_zone", _S),
)

YELLOW_TRIPS = _schema(
    ("VendorID", _I),
    ("tpep_pickup_datetime", _NTZ),
    ("tpep_dropoff_datetime", _NTZ),
    ("passenger_count", _L),
    ("trip_distance", _D),
    ("RatecodeID", _L),
    ("store_and_fwd_flag", _S),
    ("PULocationID", _I),
    ("DOLocationID", _I),
    ("payment_type", _L),
    ("fare_amount", _D),
    ("extra", _D),
    ("mta_tax", _D),
    ("tip_amount", _D),
    ("tolls_amount", _D),
    ("improvement_surcharge", _D),
    ("total_amount", _D),
    ("congestion_surcharge", _D),
    ("airport_fee", _D),
)

GREEN_TRIPS = _schema(
    ("VendorID", _I),
    ("lpep_pickup_datetime", _NTZ),
    ("lpep_dropoff_datetime", _NTZ),
    ("store_and_fwd_flag", _S),
    ("RatecodeID", _L),
    ("PULocationID", _I),
    ("DOLocationID", _I),
    ("passenger_count", _L),
    ("trip_distance", _D),
    ("fare_amount", _D),
    ("extra", _D),
    ("mta_tax", _D),
    ("tip_amount", _D),
    ("tolls_amount", _D),
    ("ehail_fee", _D),
    ("improvement_surcharge", _D),
    ("total_amount", _D),
    ("payment_type", _L),
    ("trip_type", _L),
    ("congestion_surcharge", _D),
)

ETH_BLOCKS = _schema(
    ("number", _L),
    ("hash", _S),
    ("nonce", _S),
    ("miner", _S),
    ("difficulty", _WEI),
    ("total_difficulty", _WEI),
    ("size", _L),
    ("extra_data", _S),
    ("gas_limit", _L),
    ("gas_used", _L),
    ("timestamp", _L),
    ("transaction_count", _L),
    ("logs_bloom", _S),
)

ETH_TRANSACTIONS = _schema(
    ("hash", _S),
    ("nonce", _L),
    ("block_hash", _S),
    ("block_number", _L),
    ("transaction_index", _L),
    ("from_address", _S),
    ("to_address", _S),
    ("value", _WEI),
    ("gas", _L),
    ("gas_price", _L),
    ("input", _S),
    ("block_timestamp", _L),
)

LOG_LINES = _schema(
    ("line_no", _L),
    ("value", _S),
    ("timestamp", _TS),
)

# Field names of one comma-separated log record, in position order.
LOG_RECORD_FIELDS = ("idx", "hostname", "time", "method", "resource", "responsecode", "bytes")

TABLES = {
    "taxi_zones": TAXI_ZONES,
    "yellow_trips": YELLOW_TRIPS,
    "green_trips": GREEN_TRIPS,
    "eth_blocks": ETH_BLOCKS,
    "eth_transactions": ETH_TRANSACTIONS,
    "log_lines": LOG_LINES,
    "month_log_lines": LOG_LINES,
}
