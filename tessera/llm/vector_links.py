"""Near-duplicate vectors by counting collisions in one-dimensional projections.

Vectors that point almost the same way lie close together in every random projection.  For
each vector a window around its own value is opened in many sorted projections, and pairs
that meet in enough of these windows are verified by their cosine.  How many are enough
follows from the recall asked for.

To keep the work near the size of the input, windows are only opened among vectors that
share a cell of a few further projections.  Several independent tables of cells make up for
pairs that a cell border parts.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import one_per_key, read
from tessera.llm.components import connected_components
from tessera.operators.lineage import cut

LEAST_COSINE = 0.95
# Share of the pairs at the least cosine that must be found; closer pairs are found more often.
RECALL = 0.99
# Projections whose windows are counted, and half a window's width in standard deviations of
# the difference between two vectors at the least cosine.  Narrow windows in more projections
# hold fewer unrelated vectors than wide ones in few.
WINDOWS, HALF_WIDTH = 24, 1.0
# Width of a cell, for projections of unit vectors with a spread of 1.
CELL_WIDTH = 1.6
# Vectors compared with each other in one task, about.  Fuller cells are divided.
BLOCK = 3_000
SEED = 7


def normal(x: float) -> float:
    return 0.5 * (1 + math.erf(x / math.sqrt(2)))


def met_in(count: int) -> float:
    """The chance that a pair at the least cosine meets in at least so many windows."""
    inside = 2 * normal(HALF_WIDTH) - 1
    return sum(math.comb(WINDOWS, n) * inside**n * (1 - inside) ** (WINDOWS - n) for n in range(count, WINDOWS + 1))


def least_count(recall: float) -> int:
    """The windows in which a pair at the least cosine is found at least with this probability."""
    return max(n for n in range(WINDOWS + 1) if met_in(n) >= recall)


def tables_for(count: int, distance: float, recall: float) -> tuple[int, int]:
    """Guarding projections of a cell, and independent tables of cells, for ``count`` vectors."""
    # Chances that two unrelated vectors, or two at this distance, share a cell in one projection.
    apart = 0.42
    near = 1 - distance * math.sqrt(2 / math.pi) / CELL_WIDTH
    guards = max(0, math.ceil(math.log(max(1, count / BLOCK)) / -math.log(apart)))
    return guards, math.ceil(math.log(1 - recall) / math.log(1 - near**guards)) if guards else 1


class Forest:
    """Components among the vectors of one task."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        """Join pairs; every vector always knows its component's first one."""
        while len(a):
            x, y = self.root[a], self.root[b]
            apart = x != y
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            if len(a):
                np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
                while (deeper := self.root[self.root]).tobytes() != self.root.tobytes():
                    self.root = deeper


def collisions(own: np.ndarray, others: np.ndarray, half_width: float) -> np.ndarray:
    """In how many projections each of ``others`` (columns) lies in the window around each of ``own`` (rows).

    Both have a row for each projection.  ``others`` is sorted in each, so a window is a run
    of neighbours whose ends are found by halving.
    """
    met = np.zeros((own.shape[1], others.shape[1]), np.int8)
    for centres, places in zip(own, others):
        order = np.argsort(places, kind="stable")
        places = places[order]
        begins = np.searchsorted(places, centres - half_width, "left").tolist()
        ends = np.searchsorted(places, centres + half_width, "right").tolist()
        for counts, begin, end in zip(met, begins, ends):
            counts[order[begin:end]] += 1
    return met


def compare(table: pa.Table, least_cosine: float, needed: int, half_width: float) -> pa.Table:
    """Links within one block of a cell: for each vector their number, and one of its component."""
    ids = table.column("id").to_numpy()
    order = np.argsort(ids, kind="stable")
    table, ids = table.take(pa.array(order)), ids[order]
    size, number = len(ids), table.column("table")[0].as_py()
    matrix = lambda name: np.stack(table.column(name).to_numpy()) if size else np.zeros((0, 1))
    vectors, windows, cells = matrix("vector"), matrix("windows"), matrix("cells")
    copies, part = table.column("copies").to_numpy(), table.column("part").to_numpy()
    first, second = table.column("low")[0].as_py(), table.column("high")[0].as_py()
    links, forest = np.zeros(size, np.int64), Forest(size)
    # Windows are opened around the vectors of one part, among those of the same or another one.
    left, right = np.flatnonzero(part == first), np.flatnonzero(part == second)
    places = np.ascontiguousarray(windows.T)
    for start in range(0, len(left), 256):
        own, others = left[start:start + 256], right[start if first == second else 0:]
        a, b = np.nonzero(collisions(places[:, own], places[:, others], half_width) >= needed)
        a, b = own[a], others[b]
        if first == second:
            once = a < b
            a, b = a[once], b[once]
        for cut_at in range(0, len(a), 100_000):
            x, y = a[cut_at:cut_at + 100_000], b[cut_at:cut_at + 100_000]
            good = np.einsum("ij,ij->i", vectors[x], vectors[y]) >= least_cosine
            # A pair counts in the first table that has it in one cell.
            good &= ~(cells[x, :number] == cells[y, :number]).any(axis=1)
            x, y = x[good], y[good]
            np.add.at(links, x, copies[y])
            np.add.at(links, y, copies[x])
            forest.join(x, y)
    linked = np.flatnonzero(links)
    return pa.table({"id": ids[linked], "links": links[linked], "root": ids[forest.root[linked]]})


def link_vectors(vectors: DataFrame, id_col: str, vector_col: str, least_cosine: float = LEAST_COSINE,
                 recall: float = RECALL) -> DataFrame:
    """Link vectors whose cosine is at least ``least_cosine``.

    Result, one row for each vector: ``id_col``; ``n_links``, the other vectors it is linked
    with; ``component_id``, the smallest id that links lead to, its own included; ``kept``,
    true where both ids are equal.  Vectors that are null, empty, zero or hold null or
    non-finite values link with nothing, and vectors of different lengths never link.  Ids
    must be whole numbers; of rows with the same id one counts.
    """
    rows = one_per_key(vectors, id_col).select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
        & F.exists("vector", lambda x: x != 0)
    keyed = rows.select("id", F.when(usable, F.struct(F.xxhash64("vector").alias("a"), F.hash("vector").alias("b")))
                        .alias("value"))
    classes = cut(keyed.where("value is not null").groupBy("value").agg(F.min("id").alias("first"), F.count("*").alias("copies")))
    count = classes.count()
    distance = math.sqrt(2 * (1 - least_cosine))
    needed, half_width = least_count(recall), HALF_WIDTH * distance
    # Cell borders and windows may together lose no more pairs than the recall allows.
    guards, tables = tables_for(count, distance, recall / met_in(needed))

    def placed(batches):
        """The unit vector, its place in the counted projections, and its cell in each table."""
        drawn: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            raw = batch.column("vector").to_pylist()
            units, windows, cells = [], [], []
            for vector in raw:
                x = np.array(vector)
                x = x / np.abs(x).max()
                x /= np.linalg.norm(x)
                if len(x) not in drawn:
                    draw = np.random.default_rng([SEED, len(x)])
                    drawn[len(x)] = (draw.standard_normal((len(x), WINDOWS + guards * tables)), draw.random(guards * tables))
                directions, shifts = drawn[len(x)]
                places = x @ directions
                inside = np.floor(places[WINDOWS:] / CELL_WIDTH + shifts).astype(np.int64).reshape(tables, guards)
                key = np.full(tables, len(x), np.int64)
                for i in range(guards):
                    key = key * 1_000_003 + inside[:, i]
                units.append(x)
                windows.append(places[:WINDOWS].astype(np.float32))
                cells.append(key)
            yield pa.record_batch([batch.column("id"), batch.column("copies"), pa.array(units, pa.list_(pa.float64())),
                                   pa.array(windows, pa.list_(pa.float32())), pa.array(cells, pa.list_(pa.int64()))],
                                  ["id", "copies", "vector", "windows", "cells"])

    firsts = rows.join(classes.select(F.col("first").alias("id"), "copies"), "id")
    points = cut(firsts.mapInArrow(placed, "id long, copies long, vector array<double>, windows array<float>, cells array<long>"))
    in_cells = points.select("id", F.posexplode("cells").alias("table", "cell"))
    # A cell with too many vectors is dealt into parts, and every two parts meet in a block.
    # Blocks are dealt out by themselves, so many tasks share a crowded cell.
    crowded = (in_cells.groupBy("table", "cell").count()
               .where("count > 1").withColumn("parts", F.ceil(F.col("count") / BLOCK).cast("int")).drop("count"))
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    blocks = (in_cells.join(crowded, ["table", "cell"]).withColumn("part", part)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("id", "table", "cell", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
              .join(points, "id").repartition("table", "cell", "low", "high"))

    def run(table):
        return compare(table, least_cosine, needed, half_width)

    found = cut(blocks.groupBy("table", "cell", "low", "high").applyInArrow(run, "id long, links long, root long"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("id", "root"))
    return (keyed.join(classes, "value", "left").withColumn("first", F.coalesce("first", "id"))
            .join(links.withColumnRenamed("id", "first"), "first", "left")
            .join(components.withColumnRenamed("node", "first"), "first", "left")
            .select(F.col("id").alias(id_col),
                    (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
                    F.coalesce("component", "first").alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, whatever their labels."""
    return link_vectors(read(spark, tables_dir, "embeddings"), "vec_id", "embedding")
