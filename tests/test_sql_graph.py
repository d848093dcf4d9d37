"""Zone-graph queries against their DuckDB statements (recursive queries for paths and ranks)."""

import pytest

from tessera.jobs import zone_graph
from tessera.plans import zone_graph as sql
from tests.sqlcheck import assert_same, data_dir

CASES = [
    (zone_graph.graph_vertices, sql.GRAPH_VERTICES_SQL),
    (zone_graph.graph_edges, sql.GRAPH_EDGES_SQL),
    (zone_graph.graph_triplets, sql.GRAPH_TRIPLETS_SQL),
    (zone_graph.same_area_trips, sql.SAME_AREA_TRIPS_SQL),
    (zone_graph.same_area_trip_count, sql.SAME_AREA_TRIP_COUNT_SQL),
    (zone_graph.hops_to_landmark, sql.HOPS_TO_LANDMARK_SQL),
    (zone_graph.hops_to_landmarks, sql.HOPS_TO_LANDMARKS_SQL),
    (zone_graph.zone_pagerank, sql.ZONE_PAGERANK_SQL),
    (zone_graph.zone_degrees, sql.ZONE_DEGREES_SQL),
    (zone_graph.zone_edge_weights, sql.ZONE_EDGE_WEIGHTS_SQL),
    (zone_graph.zones_reachable_from, sql.ZONES_REACHABLE_FROM_SQL),
    (zone_graph.zone_components, sql.ZONE_COMPONENTS_SQL),
    (zone_graph.zone_triangles, sql.ZONE_TRIANGLES_SQL),
    (zone_graph.travel_times_to_landmark, sql.TRAVEL_TIMES_TO_LANDMARK_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, dataset, query, statement):
    root = data_dir(dataset)
    assert_same(query(spark, root), root, statement)


def test_top_pagerank_in_order(spark):
    root = data_dir("sf0.01")
    assert_same(zone_graph.top_pagerank(spark, root), root, sql.TOP_PAGERANK_SQL, ordered=True)


def test_whole_graph_job(spark):
    root = data_dir("sf0.001")
    assert_same(zone_graph.zone_graph_analysis(spark, root), root, sql.ZONE_GRAPH_ANALYSIS_SQL)


def test_yellow_graph_pagerank(spark):
    root = data_dir("sf0.001")
    assert_same(zone_graph.yellow_zone_pagerank(spark, root), root, sql.YELLOW_ZONE_PAGERANK_SQL)


def test_travel_time_job_writes_the_median_of_every_pair(spark, scratch):
    root = data_dir("odd")
    zone_graph.travel_times_to_landmark(spark, root, scratch + "/out")
    assert_same(spark.read.parquet(f"{scratch}/out/pair_travel_times"), root, sql.PAIR_TRAVEL_TIMES_SQL)
