"""Graph operators on plain DataFrames.

A graph is two DataFrames: ``vertices(id, ...)`` and ``edges(src, dst)``, one edge row
per observation, so parallel edges and self-loops are kept (or collapsed pair counts, see
:func:`pair_counts`).  Iterative algorithms run a driver loop of joins and aggregations;
only a stop flag or a scalar total reaches the driver, and the state is checkpointed to
the shared folder every few rounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.joins import sized_for_broadcast
from tessera.operators.lineage import cut, is_empty

MAX_ROUNDS = 10_000
# Rounds planned lazily between two checkpoints.  Extra rounds after convergence change
# nothing (an empty frontier reaches nothing; no sender means no change), so the stop
# test only needs to run at checkpoints.
ROUNDS_PER_CHECKPOINT = 6


class NoConvergence(RuntimeError):
    """An iterative algorithm hit its round limit before its stop condition."""


def edges_between_known(pairs: DataFrame, vertices: DataFrame) -> DataFrame:
    """Keep edges whose two ends are vertex ids; NULL or unknown ends drop the edge."""
    ids = sized_for_broadcast(vertices.select("id").where(F.col("id").isNotNull()))
    known = pairs.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
    return known.join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi").select("src", "dst")


def triplets(edges: DataFrame, vertices: DataFrame, prefix_src: str = "src_", prefix_dst: str = "dst_") -> DataFrame:
    """Each edge with every vertex column of both ends, prefixed ``src_`` and ``dst_``,
    followed by the edge's own columns other than ``src`` and ``dst``."""
    v = sized_for_broadcast(vertices)
    src = v.select(*[F.col(c).alias(prefix_src + c) for c in vertices.columns])
    dst = v.select(*[F.col(c).alias(prefix_dst + c) for c in vertices.columns])
    extra = [c for c in edges.columns if c not in ("src", "dst")]
    return (
        edges.join(src, edges["src"] == src[prefix_src + "id"])
        .join(dst, edges["dst"] == dst[prefix_dst + "id"])
        .select(*src.columns, *dst.columns, *extra)
    )


def _multiplicity(weight: str | None):
    return F.lit(1).cast("bigint") if weight is None else F.col(weight).cast("bigint")


def pair_counts(edges: DataFrame, weight: str | None = None) -> DataFrame:
    """Parallel edges collapsed: ``src, dst, trips`` (the number of edges, or the sum of
    ``weight`` when edges already carry a multiplicity).

    The count is aggregated map-side, so a hub vertex costs one partial row per task and
    pair.  The result has at most one row per ordered vertex pair whatever the number of
    edge rows, so every algorithm below can run on it instead of on the raw edges.
    """
    return edges.groupBy("src", "dst").agg(F.sum(_multiplicity(weight)).alias("trips"))


def edge_weights(edges: DataFrame, weight: str | None = None) -> DataFrame:
    """One row per ordered pair with an edge: ``src, dst, trips`` and ``share`` of ``src``'s out-edges."""
    out = Window.partitionBy("src")
    return pair_counts(edges, weight).withColumn("share", F.col("trips") / F.sum("trips").over(out))


def degrees(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Per vertex: out/in edge counts and distinct out/in neighbours; zeros when isolated."""
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    out = pairs.groupBy(F.col("src").alias("id")).agg(
        F.sum("n").alias("out_degree"), F.count(F.lit(1)).alias("out_neighbors"))
    inn = pairs.groupBy(F.col("dst").alias("id")).agg(
        F.sum("n").alias("in_degree"), F.count(F.lit(1)).alias("in_neighbors"))
    zero = F.lit(0).cast("bigint")
    return (
        vertices.select("id").join(out, "id", "left").join(inn, "id", "left")
        .select(
            "id",
            F.coalesce("out_degree", zero).cast("bigint").alias("out_degree"),
            F.coalesce("in_degree", zero).cast("bigint").alias("in_degree"),
            F.coalesce("out_neighbors", zero).alias("out_neighbors"),
            F.coalesce("in_neighbors", zero).alias("in_neighbors"),
        )
    )


def triangles(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, link_count, triangle_count`` of every vertex, whatever the edges' direction and number.

    Each link points from the end with fewer links to the one with more.  A triangle is then
    found once, from its least linked corner, and even a hub has few links that lead away:
    no vertex has more than the square root of twice all links.
    """
    links = cut(edges.where("src <> dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct())
    degree = cut(links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("links")))
    for end in ("a", "b"):
        links = links.join(degree.select(F.col("id").alias(end), F.struct("links", "id").alias(f"_{end}")), end)
    links = cut(links.select(F.least("_a", "_b").alias("low"), F.greatest("_a", "_b").alias("high")))
    second = links.select("low", F.col("high").alias("third"))
    closing = links.select(F.col("low").alias("high"), F.col("high").alias("third"))
    found = links.join(second, "low").where("high < third").join(closing, ["high", "third"])
    corners = found.select(F.explode(F.array("low.id", "high.id", "third.id")).alias("id")).groupBy("id").agg(
        F.count(F.lit(1)).alias("triangles"))
    zero = F.lit(0).cast("bigint")
    return vertices.select("id").join(degree, "id", "left").join(corners, "id", "left").select(
        "id", F.coalesce("links", zero).alias("link_count"), F.coalesce("triangles", zero).alias("triangle_count"))


def _with_first_edge(table: DataFrame, key: str, other: str) -> DataFrame:
    """Mark exactly one row per ``key`` (the one with the smallest ``other``) as ``_first``.

    A round joins every vertex to its out-edges and must emit the vertex's own state once,
    not once per edge; the mark says which joined row carries it.
    """
    firsts = table.groupBy(key).agg(F.min(other).alias("_min"))
    return (
        table.join(firsts, key)
        .withColumn("_first", F.col(other) == F.col("_min"))
        .drop("_min")
    )


def _propagate(state: DataFrame, table: DataFrame, on, carry: list, message: list) -> DataFrame:
    """One round's rows: every state row once (``carry``) plus one ``message`` per matched edge.

    ``state`` is left-joined to the edge ``table`` on ``on``; rows without a match and the
    first matched edge of each vertex emit ``carry``, matched edges emit ``message``.
    Both are structs with the same fields; the result has one row per emitted struct.
    """
    joined = state.join(table, on, "left")
    matched = F.col("_first").isNotNull()
    rows = F.array(
        F.when(~matched | F.col("_first"), F.struct(*carry)),
        F.when(matched, F.struct(*message)),
    )
    return joined.select(F.explode(rows).alias("_row")).where(F.col("_row").isNotNull()).select("_row.*")


def bfs_levels(seeds: Sequence[int], vertices: DataFrame, edges: DataFrame, forward: bool) -> DataFrame:
    """Fewest hops from each seed to every vertex, or from every vertex to each seed.

    ``seeds`` is a short list of vertex ids (a seed that is no vertex reaches nothing).
    With ``forward`` a hop goes from ``src`` to ``dst``; otherwise it goes backwards, which
    gives the hops *to* each seed.  The state holds one row per (vertex, seed) with
    ``hops`` NULL until reached, and is also the result.  A round joins the vertices
    reached in the previous round to their hop edges and keeps the minimum per (vertex,
    seed): one shuffle, and the state is read once.  Parallel edges and self-loops never
    change a distance, so the hop table is the distinct non-loop pairs (bounded by the
    vertex count squared; broadcast only when its row count is proven small).
    """
    frm, to = ("src", "dst") if forward else ("dst", "src")
    pairs = edges.where(F.col("src") != F.col("dst")).select(
        F.col(frm).alias("_from"), F.col(to).alias("_to")).distinct()
    hop = sized_for_broadcast(cut(_with_first_edge(pairs, "_from", "_to")))
    seed_list = F.array(*[F.lit(int(s)) for s in dict.fromkeys(seeds)])
    state = cut(
        vertices.select(F.col("id").cast("int").alias("id")).distinct()
        .select("id", F.explode(seed_list).alias("seed"))
        .select("id", "seed", F.when(F.col("id") == F.col("seed"), F.lit(0)).alias("hops"))
    )
    level = 0
    while True:
        if is_empty(state.where(F.col("hops") == F.lit(level))):
            return state
        for _ in range(ROUNDS_PER_CHECKPOINT):
            on = (F.col("id") == F.col("_from")) & (F.col("hops") == F.lit(level))
            rows = _propagate(
                state, hop, on,
                carry=[F.col("id").alias("id"), F.col("seed").alias("seed"), F.col("hops").alias("hops")],
                message=[F.col("_to").alias("id"), F.col("seed").alias("seed"), F.lit(level + 1).alias("hops")])
            state = rows.groupBy("id", "seed").agg(F.min("hops").alias("hops"))
            level += 1
        state = cut(state)


def shortest_to(vertices: DataFrame, edges: DataFrame, landmark: int) -> DataFrame:
    """``(id, total)``: the least sum of ``length`` over all directed paths from each vertex to ``landmark``.

    ``edges`` has one row per ordered pair (``src, dst, length``), and lengths are positive.
    The landmark itself has 0, and a vertex without a path NULL.  A path over more edges may
    be shorter, so totals are corrected: a vertex whose total fell in one round offers its
    neighbours a new one in the next, until none falls.
    """
    backwards = edges.where("src <> dst").select(F.col("dst").alias("_from"), F.col("src").alias("_to"), "length")
    steps = sized_for_broadcast(cut(_with_first_edge(backwards, "_from", "_to")))
    start = F.when(F.col("id") == F.lit(landmark), F.lit(0).cast("bigint"))
    state = cut(vertices.select("id").distinct().select("id", start.alias("total"), start.isNotNull().alias("fell")))
    while not is_empty(state.where("fell")):
        for _ in range(ROUNDS_PER_CHECKPOINT):
            rows = _propagate(
                state, steps, (F.col("id") == F.col("_from")) & F.col("fell"),
                carry=[F.col("id").alias("id"), F.col("total").alias("total"), F.col("total").alias("before")],
                message=[F.col("_to").alias("id"), (F.col("total") + F.col("length")).alias("total"),
                         F.lit(None).cast("bigint").alias("before")])
            least = rows.groupBy("id").agg(F.min("total").alias("total"), F.max("before").alias("before"))
            fell = F.col("total").isNotNull() & (F.col("before").isNull() | (F.col("total") < F.col("before")))
            state = least.select("id", "total", fell.alias("fell"))
        state = cut(state)
    return state.select("id", "total")


def hops_to(vertices: DataFrame, edges: DataFrame, landmarks: Sequence[int]) -> DataFrame:
    """``(id, landmark, distance)`` for every vertex and landmark; NULL when unreachable.

    A landmark that is not a vertex reaches nothing, so its distances are all NULL.
    """
    levels = bfs_levels(landmarks, vertices, edges, forward=False)
    return levels.select("id", F.col("seed").alias("landmark"), F.col("hops").cast("int").alias("distance"))


def reachable_from(vertices: DataFrame, edges: DataFrame, source: int) -> DataFrame:
    """``(id, hops)`` for every vertex reachable from ``source`` along directed edges."""
    levels = bfs_levels([source], vertices, edges, forward=True)
    return levels.where(F.col("hops").isNotNull()).select("id", F.col("hops").cast("int").alias("hops"))


def components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Weakly connected components: ``(id, component)``, the smallest vertex id reachable
    along edges in either direction.

    Label propagation: every vertex starts with its own id; each round, vertices whose
    label dropped in the previous round send it to their neighbours, and every vertex keeps
    the minimum it has seen.  The loop stops when no label changes.  Messages are
    combined map-side, so a hub with many neighbours receives one partial minimum per task.
    """
    undirected = (
        edges.select(F.col("src").alias("_from"), F.col("dst").alias("_to"))
        .unionByName(edges.select(F.col("dst").alias("_from"), F.col("src").alias("_to")))
        .where(F.col("_from") != F.col("_to")).distinct()
    )
    links = sized_for_broadcast(cut(_with_first_edge(undirected, "_from", "_to")))
    state = cut(vertices.select(F.col("id").cast("int").alias("id")).distinct().select(
        "id", F.col("id").alias("component"), F.lit(True).alias("changed")))
    while True:
        if is_empty(state.where(F.col("changed"))):
            return state.select("id", "component")
        for _ in range(ROUNDS_PER_CHECKPOINT):
            rows = _propagate(
                state, links, (F.col("id") == F.col("_from")) & F.col("changed"),
                carry=[F.col("id").alias("id"), F.col("component").alias("component"),
                       F.col("component").alias("previous")],
                message=[F.col("_to").alias("id"), F.col("component").alias("component"),
                         F.lit(None).cast("int").alias("previous")])
            merged = rows.groupBy("id").agg(F.min("component").alias("component"), F.max("previous").alias("previous"))
            state = merged.select("id", "component", (F.col("component") < F.col("previous")).alias("changed"))
        state = cut(state)


def pagerank(vertices: DataFrame, edges: DataFrame, reset: float = 0.17, tol: float = 0.01,
             max_rounds: int = MAX_ROUNDS, weight: str | None = None) -> DataFrame:
    """PageRank by delta propagation, scaled so the ranks sum to the number of vertices.

    Every vertex starts with ``rank = delta = reset``.  Each round, vertices whose delta
    exceeds ``tol`` send ``delta * share`` along their out-edges (``share`` is the
    fraction of the sender's edges going to that neighbour, parallel edges and loops
    counted); a vertex's new delta is ``(1 - reset)`` times what it received and is
    added to its rank.  The loop stops when no vertex sends.  Vertices without
    out-edges keep their rank.  ``weight`` names a multiplicity column when the edges
    are already collapsed (see :func:`pair_counts`).

    A round reads the state once: each vertex is joined to its collapsed out-edges (the
    edge table is broadcast when its row count is proven small), emits its own rank once
    and one message per edge it sends along, and one aggregation per vertex merges them.
    The state is checkpointed every few rounds; only a stop flag and, at the end, the
    rank total reach the driver.
    """
    weights = sized_for_broadcast(cut(_with_first_edge(
        edge_weights(edges, weight).select("src", "dst", "share"), "src", "dst")))
    senders_ids = weights.select(F.col("src").alias("id")).distinct().withColumn("has_out", F.lit(True))
    state = cut(
        vertices.select("id").distinct().join(senders_ids, "id", "left").select(
            "id",
            F.lit(float(reset)).alias("rank"),
            F.lit(float(reset)).alias("delta"),
            F.coalesce(F.col("has_out"), F.lit(False)).alias("has_out"),
        )
    )
    damping = 1.0 - float(reset)
    sending = (F.col("delta") > F.lit(float(tol))) & F.col("has_out")
    rounds = 0
    while rounds < max_rounds:
        if is_empty(state.where(sending)):
            total, count = state.agg(F.sum("rank"), F.count(F.lit(1))).first()
            scale = count / total if total else 0.0
            return state.select("id", (F.col("rank") * F.lit(scale)).alias("pagerank"))
        for _ in range(ROUNDS_PER_CHECKPOINT):
            rows = _propagate(
                state, weights, (F.col("id") == F.col("src")) & sending,
                carry=[F.col("id").alias("id"), F.col("rank").alias("rank"), F.col("has_out").alias("has_out"),
                       F.lit(0.0).alias("received")],
                message=[F.col("dst").alias("id"), F.lit(None).cast("double").alias("rank"),
                         F.lit(None).cast("boolean").alias("has_out"), (F.col("delta") * F.col("share")).alias("received")])
            merged = rows.groupBy("id").agg(
                F.max("rank").alias("rank"), F.max("has_out").alias("has_out"), F.sum("received").alias("received"))
            new_delta = F.lit(damping) * F.col("received")
            state = merged.select("id", (F.col("rank") + new_delta).alias("rank"), new_delta.alias("delta"), "has_out")
            rounds += 1
        state = cut(state)
    raise NoConvergence(f"PageRank did not converge in {max_rounds} rounds")
