"""Jobs that write and read back return an empty table, not an error, when no row is left."""

import pytest
from pyspark.sql import functions as F

from tessera import schemas
from tessera.functions.money import exact_dollar_sum
from tessera.jobs import ledger, taxi
from tessera.streaming.log_monitor import run_for
from tests.sqlcheck import data_dir


@pytest.fixture()
def emptied(spark, tmp_path):
    """A table folder whose trips and transactions have no rows."""
    for name, schema in schemas.TABLES.items():
        path = f"{data_dir('sf0.001')}/{name}.parquet"
        table = spark.read.parquet(path)
        (table.limit(0) if name in ("yellow_trips", "eth_transactions") else table).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("job", [taxi.trip_quarantine, taxi.taxi_tip_report, taxi.csv_roundtrip,
                                 ledger.transactions_with_blocks, ledger.ledger_daily_report])
def test_no_rows_keep_their_columns(spark, emptied, job):
    empty = job(spark, emptied)
    assert empty.count() == 0
    assert empty.dtypes == job(spark, data_dir("sf0.001")).dtypes


def test_clean_trips_of_an_empty_table(spark, emptied, scratch):
    taxi.trip_quarantine(spark, emptied, f"{scratch}/out")
    clean = taxi.read_clean_trips(spark, f"{scratch}/out")
    assert clean.count() == 0 and clean.columns == schemas.YELLOW_TRIPS.fieldNames()


def test_large_amounts_stay_in_the_sum(spark):
    amounts = spark.createDataFrame([(12_345_678_901.0,), (1.0,), (None,)], "amount double")
    assert str(amounts.agg(exact_dollar_sum("amount")).first()[0]) == "12345678902.00"


def test_csv_files_are_several(spark, scratch):
    taxi.csv_roundtrip(spark, data_dir("sf0.001"), f"{scratch}/csv")
    assert spark.read.csv(f"{scratch}/csv/files/*.csv").select(F.input_file_name()).distinct().count() > 1


def test_a_failure_of_any_stream_is_raised(spark, scratch):
    rate = spark.readStream.format("rate").load()
    start = lambda df, name: df.writeStream.format("noop").option("checkpointLocation", f"{scratch}/{name}").start()
    broken = rate.select(F.raise_error(F.lit("broken on purpose")).alias("x"))
    with pytest.raises(Exception, match="broken on purpose"):
        run_for([start(rate, "good"), start(broken, "bad")], 6)
