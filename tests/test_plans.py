"""Physical plans: broadcast dimension joins, top-k without a full sort, pushed filters, no Python."""

from tessera.jobs import ledger, taxi
from tessera.plans import ledger as ledger_plans
from tessera.plans import taxi as taxi_plans
from tessera.sources.tables import load
from tests.sqlcheck import data_dir


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_zone_joins_are_broadcast(spark):
    p = plan(taxi.trips_with_zones(spark, data_dir("sf0.001")))
    assert p.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in p


def test_trips_are_dealt_to_months_before_zone_names_widen_them(spark):
    trips, zones = (load(spark, data_dir("sf0.001"), name) for name in ("yellow_trips", "taxi_zones"))
    p = plan(taxi_plans.routed_by_month(trips, zones))
    assert p.count("Exchange hashpartitioning(month") == 1
    assert p.rindex("BroadcastHashJoin") < p.index("Exchange hashpartitioning(month")  # the plan's last step comes first
    assert p.index("AS route") < p.index("Sort [month(") < p.index("BroadcastHashJoin")


def test_fees_are_computed_after_transactions_are_placed_and_sorted_by_date(spark):
    txs, blocks = (load(spark, data_dir("sf0.001"), name) for name in ("eth_transactions", "eth_blocks"))
    p = plan(ledger_plans.transactions_with_blocks(txs, blocks))  # the last step comes first
    assert p.index("AS fee") < p.index("Sort [block_date") < p.index("Exchange hashpartitioning(block_date")


def test_top_k_uses_take_ordered(spark):
    for df in (taxi.top_tip_routes(spark, data_dir("sf0.001")), ledger.largest_blocks(spark, data_dir("sf0.001"))):
        assert "TakeOrderedAndProject" in plan(df)


def test_filters_and_pruning_reach_the_scan(spark):
    p = plan(taxi.short_expensive_trips_daily(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(fare_amount), IsNotNull(trip_distance)" in p
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz,trip_distance:double,fare_amount:double>" in p
    p = plan(ledger.daily_first_tx_fees(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(timestamp,1443657600)" in p and "EqualTo(transaction_index,0)" in p


def test_no_python_evaluation(spark):
    for df in (taxi.route_month_tips(spark, data_dir("sf0.001")), ledger.daily_tx_fees(spark, data_dir("sf0.001"))):
        p = plan(df)
        assert "Python" not in p and "ArrowEval" not in p


def test_aggregates_combine_before_their_shuffles(spark):
    root = data_dir("sf0.001")
    p = plan(taxi.route_month_tips(spark, root))
    assert p.index("partial_count") > p.index("Exchange hashpartitioning(month")
    p = plan(ledger.tx_block_count(spark, root))
    # both sides are counted per hash before they meet
    assert p.count("partial_count") >= 2


def test_join_count_never_ships_joined_rows(spark):
    p = plan(ledger.tx_block_count(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<block_hash:string>" in p and "ReadSchema: struct<hash:string>" in p
