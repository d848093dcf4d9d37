"""Zone-graph queries over a folder of tables and the whole trip-graph job."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import graph
from tessera.operators.lineage import cut
from tessera.plans import taxi, zone_graph
from tessera.session import run_folder
from tessera.sources.tables import load


def _vertices(spark: SparkSession, root: str) -> DataFrame:
    return zone_graph.vertices(load(spark, root, "taxi_zones"))


def _graph(spark: SparkSession, root: str, trips: str = "green_trips") -> tuple[DataFrame, DataFrame]:
    verts = _vertices(spark, root)
    return verts, zone_graph.edges(load(spark, root, trips), verts)


def graph_vertices(spark: SparkSession, root: str) -> DataFrame:
    return _vertices(spark, root)


def graph_edges(spark: SparkSession, root: str) -> DataFrame:
    return _graph(spark, root)[1]


def graph_triplets(spark: SparkSession, root: str) -> DataFrame:
    return zone_graph.triplets(zone_graph.trip_ends(load(spark, root, "green_trips")), _vertices(spark, root))


def same_area_trips(spark: SparkSession, root: str) -> DataFrame:
    return zone_graph.same_area_trips(zone_graph.trip_ends(load(spark, root, "green_trips")), _vertices(spark, root))


def same_area_trip_count(spark: SparkSession, root: str) -> DataFrame:
    return taxi.row_count(same_area_trips(spark, root))


def hops_to_landmark(spark: SparkSession, root: str) -> DataFrame:
    verts, e = _graph(spark, root)
    return zone_graph.hops_to_landmark(verts, e)


def hops_to_landmarks(spark: SparkSession, root: str) -> DataFrame:
    verts, e = _graph(spark, root)
    return zone_graph.hops_to_landmarks(verts, e)


def zone_pagerank(spark: SparkSession, root: str) -> DataFrame:
    verts, e = _graph(spark, root)
    return zone_graph.zone_pagerank(verts, e)


def top_pagerank(spark: SparkSession, root: str) -> DataFrame:
    return zone_graph.top_pagerank(zone_pagerank(spark, root))


def yellow_zone_pagerank(spark: SparkSession, root: str) -> DataFrame:
    verts, e = _graph(spark, root, "yellow_trips")
    return zone_graph.zone_pagerank(verts, e)


def zone_degrees(spark: SparkSession, root: str) -> DataFrame:
    verts, e = _graph(spark, root)
    return zone_graph.degrees(verts, e)


def zone_edge_weights(spark: SparkSession, root: str) -> DataFrame:
    return zone_graph.edge_weights(_graph(spark, root)[1])


def zone_components(spark: SparkSession, root: str) -> DataFrame:
    verts, e = _graph(spark, root)
    return zone_graph.zone_components(verts, e)


def zone_triangles(spark: SparkSession, root: str) -> DataFrame:
    verts, e = _graph(spark, root)
    return zone_graph.zone_triangles(verts, e)


def zones_reachable_from(spark: SparkSession, root: str) -> DataFrame:
    verts, e = _graph(spark, root)
    return zone_graph.zones_reachable_from(verts, e)


def travel_times_to_landmark(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The whole travel-time job: writes the median time of every zone pair to
    ``<out>/pair_travel_times`` and returns every zone's shortest total time to the landmark."""
    out = out or run_folder(spark, "travel_times_to_landmark")
    verts = _vertices(spark, root)
    times = zone_graph.pair_travel_times(load(spark, root, "green_trips"), verts)
    times.write.parquet(f"{out}/pair_travel_times")
    return zone_graph.travel_times_to_landmark(verts, spark.read.schema(times.schema).parquet(f"{out}/pair_travel_times"))


def zone_graph_analysis(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The whole trip-graph job.

    Builds the graph once and collapses it to trip counts per ordered zone pair (at most
    one row per pair, however many trips), checkpointed; the same-area count, the hop
    search and PageRank all run on that table.  Writes the green trip count, the triplets, the
    same-area trip count and the top 5 ranks, and returns ``id, shortest_distance,
    pagerank`` for every vertex.  The hop search and PageRank are independent loops of
    small jobs, so they are submitted from two threads and share the cluster.
    """
    out = out or run_folder(spark, "zone_graph_analysis")
    trips = load(spark, root, "green_trips")
    verts = _vertices(spark, root)
    edges = zone_graph.edges(trips, verts)
    pairs = cut(graph.pair_counts(edges))

    taxi.row_count(trips).write.parquet(f"{out}/green_trip_count")
    zone_graph.triplets(zone_graph.trip_ends(trips), verts).write.parquet(f"{out}/graph_triplets")
    zone_graph.same_area_trip_count(pairs, verts).write.parquet(f"{out}/same_area_trip_count")

    def hops() -> None:
        zone_graph.hops_to_landmarks(verts, pairs, [zone_graph.LANDMARK]).select(
            "id", F.col("distance").alias("shortest_distance")).write.parquet(f"{out}/hops_to_landmark")

    def ranks() -> None:
        zone_graph.zone_pagerank(verts, pairs, weight="trips").write.parquet(f"{out}/pagerank")

    with ThreadPoolExecutor(max_workers=2) as pool:
        for done in [pool.submit(hops), pool.submit(ranks)]:
            done.result()
    ranks_table = spark.read.parquet(f"{out}/pagerank")
    zone_graph.top_pagerank(ranks_table).coalesce(1).write.parquet(f"{out}/top_pagerank")
    return spark.read.parquet(f"{out}/hops_to_landmark").join(ranks_table, "id", "left").select(
        "id", "shortest_distance", "pagerank")
