"""The zone graph: zones are vertices, each trip is a directed edge from pickup to drop-off."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.dates import seconds_between
from tessera.operators import graph
from tessera.operators.median import lower_medians

LANDMARK = 1


def vertices(zones: DataFrame) -> DataFrame:
    """Typed vertex table: ``id, borough, zone, service_zone``; zones without an id are dropped."""
    return zones.where(F.col("LocationID").isNotNull()).select(
        F.col("LocationID").cast("int").alias("id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.col("service_zone").alias("service_zone"),
    )


def trip_ends(trips: DataFrame) -> DataFrame:
    """One ``(src, dst)`` row per trip, whatever its ends; joins with the vertices drop unknown ones."""
    return trips.select(F.col("PULocationID").cast("int").alias("src"), F.col("DOLocationID").cast("int").alias("dst"))


def edges(trips: DataFrame, verts: DataFrame) -> DataFrame:
    """One ``(src, dst)`` edge per trip whose two ends are vertices (parallel edges and loops kept)."""
    return graph.edges_between_known(trip_ends(trips), verts)


def triplets(e: DataFrame, verts: DataFrame) -> DataFrame:
    """Every edge with the full records of both end zones (``src_*``, ``dst_*``)."""
    return graph.triplets(e, verts)


def same_area_trip_count(pairs: DataFrame, verts: DataFrame) -> DataFrame:
    """``n_rows``: edges whose ends share borough and service zone, from collapsed pair counts."""
    t = graph.triplets(pairs, verts.select("id", "borough", "service_zone"))
    same = (F.col("src_borough") == F.col("dst_borough")) & (F.col("src_service_zone") == F.col("dst_service_zone"))
    return t.where(same).agg(F.coalesce(F.sum("trips"), F.lit(0)).cast("bigint").alias("n_rows"))


def same_area_trips(e: DataFrame, verts: DataFrame) -> DataFrame:
    """Edges whose ends share borough and service zone (NULL never matches)."""
    t = graph.triplets(e, verts.select("id", "borough", "service_zone"))
    return t.where(
        (F.col("src_borough") == F.col("dst_borough")) & (F.col("src_service_zone") == F.col("dst_service_zone"))
    ).select("src_id", "dst_id", F.col("src_borough").alias("borough"), F.col("src_service_zone").alias("service_zone"))


def hops_to_landmark(verts: DataFrame, e: DataFrame, landmark: int = LANDMARK) -> DataFrame:
    """For every vertex: ``'<id>-><landmark>'`` and the fewest directed hops to the landmark."""
    d = graph.hops_to(verts, e, [landmark])
    return d.select(
        F.concat_ws("->", F.col("id").cast("string"), F.col("landmark").cast("string")).alias("id_to_landmark"),
        F.col("distance").alias("shortest_distance"),
    )


def hops_to_landmarks(verts: DataFrame, e: DataFrame, landmarks: Sequence[int] = (1, 113, 200)) -> DataFrame:
    """Fewest directed hops from every vertex to each landmark (one search for all of them)."""
    return graph.hops_to(verts, e, landmarks)


def pair_travel_times(trips: DataFrame, verts: DataFrame, pickup: str = "lpep_pickup_datetime",
                      dropoff: str = "lpep_dropoff_datetime") -> DataFrame:
    """``src, dst, trips, length``: per ordered zone pair, its trips of a second or more and their
    median time in whole seconds (the lower middle one of an even number).
    """
    timed = trips.select(F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst"),
                         F.floor(seconds_between(pickup, dropoff)).alias("seconds")).where("seconds >= 1")
    medians = lower_medians(timed, ["src", "dst"], "seconds").withColumnsRenamed({"rows": "trips", "median": "length"})
    for end in ("src", "dst"):
        medians = medians.join(verts.select(F.col("id").cast("int").alias(end)).distinct(), end, "left_semi")
    return medians.select("src", "dst", "trips", "length")


def travel_times_to_landmark(verts: DataFrame, pair_times: DataFrame, landmark: int = LANDMARK) -> DataFrame:
    """``id, travel_seconds``: from every zone the shortest total time to the landmark."""
    return graph.shortest_to(verts, pair_times, landmark).withColumnRenamed("total", "travel_seconds")


def zone_triangles(verts: DataFrame, e: DataFrame) -> DataFrame:
    """Per zone: the zones linked to it in either direction, and the triangles it forms with them."""
    return graph.triangles(verts, e)


def zone_pagerank(verts: DataFrame, e: DataFrame, reset: float = 0.17, tol: float = 0.01,
                  weight: str | None = None) -> DataFrame:
    """Delta-propagation PageRank of every vertex, ranks summing to the vertex count."""
    return graph.pagerank(verts, e, reset=reset, tol=tol, weight=weight)


def top_pagerank(ranks: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest ranks, ties by id."""
    return ranks.orderBy(F.col("pagerank").desc(), F.col("id").asc()).limit(k)


def zones_reachable_from(verts: DataFrame, e: DataFrame, source: int = 113) -> DataFrame:
    """Vertices reachable from ``source`` with their fewest forward hops (source itself at 0)."""
    return graph.reachable_from(verts, e, source)


def zone_components(verts: DataFrame, e: DataFrame) -> DataFrame:
    """Weakly connected components of the trip graph, labelled by their smallest zone id,
    with the number of zones in each."""
    comp = graph.components(verts, e)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select("id", "component", "component_size")


def edge_weights(e: DataFrame) -> DataFrame:
    """Parallel edges collapsed into ``src, dst, trips, share``."""
    return graph.edge_weights(e)


def degrees(verts: DataFrame, e: DataFrame) -> DataFrame:
    """Per vertex: out/in degree and distinct out/in neighbours."""
    return graph.degrees(e, verts)


# DuckDB SQL stating the same results over tables registered under their own names.

_VERTICES = "SELECT LocationID AS id, Borough AS borough, Zone AS zone, service_zone FROM taxi_zones WHERE LocationID IS NOT NULL"
_EDGES = """
SELECT g.PULocationID AS src, g.DOLocationID AS dst FROM green_trips g
WHERE g.PULocationID IN (SELECT LocationID FROM taxi_zones) AND g.DOLocationID IN (SELECT LocationID FROM taxi_zones)
"""

GRAPH_VERTICES_SQL = _VERTICES

GRAPH_EDGES_SQL = _EDGES

GRAPH_TRIPLETS_SQL = f"""
SELECT s.id AS src_id, s.borough AS src_borough, s.zone AS src_zone, s.service_zone AS src_service_zone,
       d.id AS dst_id, d.borough AS dst_borough, d.zone AS dst_zone, d.service_zone AS dst_service_zone
FROM ({_EDGES}) e JOIN ({_VERTICES}) s ON e.src = s.id JOIN ({_VERTICES}) d ON e.dst = d.id
"""

SAME_AREA_TRIPS_SQL = f"""
SELECT src_id, dst_id, src_borough AS borough, src_service_zone AS service_zone FROM ({GRAPH_TRIPLETS_SQL})
WHERE src_borough = dst_borough AND src_service_zone = dst_service_zone
"""

SAME_AREA_TRIP_COUNT_SQL = f"SELECT count(*) AS n_rows FROM ({SAME_AREA_TRIPS_SQL})"


def hops_sql(landmarks=(1, 113, 200), depth: int = 1000) -> str:
    """Fewest directed hops from every vertex to each landmark, as a recursive query."""
    marks = ", ".join(str(int(m)) for m in landmarks)
    return f"""
WITH RECURSIVE e AS (SELECT DISTINCT src, dst FROM ({_EDGES}) WHERE src <> dst),
walk(id, landmark, d) AS (
  SELECT id, id, 0 FROM ({_VERTICES}) WHERE id IN ({marks})
  UNION
  SELECT e.src, walk.landmark, walk.d + 1 FROM walk JOIN e ON e.dst = walk.id WHERE walk.d < {depth}
),
best AS (SELECT id, landmark, min(d) AS d FROM walk GROUP BY 1, 2)
SELECT v.id, l.landmark, CAST(best.d AS INTEGER) AS distance
FROM ({_VERTICES}) v CROSS JOIN (SELECT unnest([{marks}]) AS landmark) l
LEFT JOIN best ON best.id = v.id AND best.landmark = l.landmark
"""


HOPS_TO_LANDMARKS_SQL = hops_sql((1, 113, 200))

HOPS_TO_LANDMARK_SQL = f"""
SELECT concat(CAST(id AS VARCHAR), '->', CAST(landmark AS VARCHAR)) AS id_to_landmark, distance AS shortest_distance
FROM ({hops_sql((1,))})
"""

ZONES_REACHABLE_FROM_SQL = f"""
WITH RECURSIVE e AS (SELECT DISTINCT src, dst FROM ({_EDGES}) WHERE src <> dst),
walk(id, d) AS (
  SELECT id, 0 FROM ({_VERTICES}) WHERE id = 113
  UNION
  SELECT e.dst, walk.d + 1 FROM walk JOIN e ON e.src = walk.id WHERE walk.d < 1000
)
SELECT id, CAST(min(d) AS INTEGER) AS hops FROM walk GROUP BY 1
"""


def pagerank_sql(edges_sql: str = _EDGES, reset: float = 0.17, tol: float = 0.01) -> str:
    """Delta-propagation PageRank as a recursive query over (round, id, delta)."""
    return f"""
WITH RECURSIVE v AS (SELECT id FROM ({_VERTICES})),
w AS (SELECT src, dst, CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY src) AS share
      FROM ({edges_sql}) GROUP BY src, dst),
pr(round, id, delta) AS (
  SELECT 0, id, CAST({reset} AS DOUBLE) FROM v
  UNION ALL
  SELECT pr.round + 1, w.dst, {1.0 - reset} * sum(pr.delta * w.share)
  FROM pr JOIN w ON w.src = pr.id WHERE pr.delta > {tol} GROUP BY pr.round, w.dst
),
ranks AS (SELECT v.id, {reset} + coalesce(sum(pr.delta) FILTER (WHERE pr.round > 0), 0) AS rank
          FROM v LEFT JOIN pr ON pr.id = v.id GROUP BY v.id)
SELECT id, rank * (SELECT count(*) FROM ranks) / (SELECT sum(rank) FROM ranks) AS pagerank FROM ranks
"""


ZONE_PAGERANK_SQL = pagerank_sql()

TOP_PAGERANK_SQL = f"SELECT * FROM ({ZONE_PAGERANK_SQL}) ORDER BY pagerank DESC, id LIMIT 5"

YELLOW_ZONE_PAGERANK_SQL = pagerank_sql(_EDGES.replace("green_trips", "yellow_trips"))

ZONE_DEGREES_SQL = f"""
WITH e AS ({_EDGES}),
o AS (SELECT src AS id, count(*) AS out_degree, count(DISTINCT dst) AS out_neighbors FROM e GROUP BY 1),
i AS (SELECT dst AS id, count(*) AS in_degree, count(DISTINCT src) AS in_neighbors FROM e GROUP BY 1)
SELECT v.id, coalesce(o.out_degree, 0) AS out_degree, coalesce(i.in_degree, 0) AS in_degree,
       coalesce(o.out_neighbors, 0) AS out_neighbors, coalesce(i.in_neighbors, 0) AS in_neighbors
FROM ({_VERTICES}) v LEFT JOIN o ON o.id = v.id LEFT JOIN i ON i.id = v.id
"""

ZONE_EDGE_WEIGHTS_SQL = f"""
SELECT src, dst, count(*) AS trips, CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY src) AS share
FROM ({_EDGES}) GROUP BY src, dst
"""

ZONE_COMPONENTS_SQL = f"""
WITH RECURSIVE e AS (SELECT src AS a, dst AS b FROM ({_EDGES}) UNION SELECT dst, src FROM ({_EDGES})),
walk(id, label) AS (
  SELECT id, id FROM ({_VERTICES})
  UNION
  SELECT e.b, walk.label FROM walk JOIN e ON e.a = walk.id
),
comp AS (SELECT id, min(label) AS component FROM walk GROUP BY id)
SELECT id, component, count(*) OVER (PARTITION BY component) AS component_size FROM comp
"""

ZONE_GRAPH_ANALYSIS_SQL = f"""
SELECT h.id, h.distance AS shortest_distance, p.pagerank
FROM ({hops_sql((1,))}) h JOIN ({ZONE_PAGERANK_SQL}) p ON p.id = h.id
"""

PAIR_TRAVEL_TIMES_SQL = f"""
SELECT src, dst, count(*) AS trips, quantile_disc(seconds, 0.5) AS length
FROM (SELECT PULocationID AS src, DOLocationID AS dst,
             (epoch_us(lpep_dropoff_datetime) - epoch_us(lpep_pickup_datetime)) // 1000000 AS seconds FROM green_trips)
WHERE seconds >= 1 AND src IN (SELECT id FROM ({_VERTICES})) AND dst IN (SELECT id FROM ({_VERTICES}))
GROUP BY src, dst
"""

# The key keeps one row per zone, so a shorter time replaces the one found before.
TRAVEL_TIMES_TO_LANDMARK_SQL = f"""
WITH RECURSIVE e AS ({PAIR_TRAVEL_TIMES_SQL}),
best(id, total) USING KEY (id) AS (
  SELECT id, CAST(0 AS BIGINT) FROM ({_VERTICES}) WHERE id = {LANDMARK}
  UNION
  SELECT e.src, min(best.total + e.length)
  FROM best JOIN e ON e.dst = best.id LEFT JOIN recurring.best AS known ON known.id = e.src
  WHERE known.total IS NULL OR best.total + e.length < known.total
  GROUP BY e.src
)
SELECT v.id, best.total AS travel_seconds FROM ({_VERTICES}) v LEFT JOIN best ON best.id = v.id
"""

ZONE_TRIANGLES_SQL = f"""
WITH l AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM ({_EDGES}) WHERE src <> dst),
t AS (SELECT x.a, x.b, y.b AS c FROM l x JOIN l y ON x.b = y.a JOIN l z ON z.a = x.a AND z.b = y.b),
corners AS (SELECT unnest([a, b, c]) AS id FROM t), ends AS (SELECT unnest([a, b]) AS id FROM l)
SELECT v.id, (SELECT count(*) FROM ends WHERE ends.id = v.id) AS link_count,
       (SELECT count(*) FROM corners WHERE corners.id = v.id) AS triangle_count
FROM ({_VERTICES}) v
"""
