"""Whole jobs: their side outputs equal the single queries on the same input."""

from tessera.jobs import ledger, streams, taxi, weblogs, zone_graph
from tests.sqlcheck import data_dir


def same(a, b):
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.select(*a.columns).collect()))


def test_taxi_job_side_outputs(spark, scratch):
    root = data_dir("sf0.001")
    out = f"{scratch}/taxi"
    stats = taxi.taxi_tip_report(spark, root, out)
    same(stats, taxi.route_month_tips(spark, root))
    same(spark.read.parquet(f"{out}/trip_count"), taxi.yellow_trip_count(spark, root))
    same(spark.read.parquet(f"{out}/short_expensive_trips_daily"), taxi.short_expensive_trips_daily(spark, root))
    same(spark.read.parquet(f"{out}/zero_tip_routes"), taxi.zero_tip_routes(spark, root))
    assert ([tuple(r) for r in spark.read.parquet(f"{out}/top_tip_routes").collect()]
            == [tuple(r) for r in taxi.top_tip_routes(spark, root).collect()])
    routed = spark.read.parquet(f"{out}/trips_with_route")
    same(routed, taxi.trips_with_route(spark, root))


def test_ledger_job_side_outputs(spark, scratch):
    root = data_dir("sf0.01")
    out = f"{scratch}/ledger"
    fees = ledger.ledger_daily_report(spark, root, out)
    assert [tuple(r) for r in fees.collect()] == [tuple(r) for r in ledger.daily_first_tx_fees(spark, root).collect()]
    same(spark.read.parquet(f"{out}/largest_blocks"), ledger.largest_blocks(spark, root))
    same(spark.read.parquet(f"{out}/block_dates"), ledger.block_dates(spark, root))
    same(spark.read.parquet(f"{out}/tx_block_count"), ledger.tx_block_count(spark, root))
    same(spark.read.parquet(f"{out}/daily_chain_activity"), ledger.daily_chain_activity(spark, root))


def test_graph_job_side_outputs(spark, scratch):
    root = data_dir("sf0.001")
    out = f"{scratch}/graph"
    result = zone_graph.zone_graph_analysis(spark, root, out)
    ranks = {r.id: r.pagerank for r in zone_graph.zone_pagerank(spark, root).collect()}
    hops = {int(r.id_to_landmark.split("->")[0]): r.shortest_distance for r in zone_graph.hops_to_landmark(spark, root).collect()}
    for r in result.collect():
        assert abs(r.pagerank - ranks[r.id]) < 1e-9 and r.shortest_distance == hops[r.id]
    same(spark.read.parquet(f"{out}/green_trip_count"), taxi.green_trip_count(spark, root))
    same(spark.read.parquet(f"{out}/graph_triplets"), zone_graph.graph_triplets(spark, root))
    same(spark.read.parquet(f"{out}/same_area_trip_count"), zone_graph.same_area_trip_count(spark, root))
    top = [r.id for r in spark.read.parquet(f"{out}/top_pagerank").collect()]
    assert top == [r.id for r in zone_graph.top_pagerank(spark, root).collect()]


def test_log_job_side_outputs(spark, scratch):
    from tessera.streaming.log_monitor import latest_per_key

    root = data_dir("sf0.001")
    out = f"{scratch}/logs"
    final = streams.log_stream_monitor(spark, root, out)
    same(final, weblogs.successful_gets_by_host(spark, root))
    same(spark.read.parquet(f"{out}/records"), weblogs.parse_logs(spark, root))
    keys = {"host_request_counts": ["window_start", "window_end", "hostname"],
            "host_bytes": ["window_start", "window_end", "hostname"],
            "gif_request_counts": ["window_start", "window_end"]}
    for name, key in keys.items():
        same(latest_per_key(spark, f"{out}/{name}", key), getattr(weblogs, name)(spark, root))
