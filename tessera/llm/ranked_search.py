"""Ranked lexical search of many queries over all documents, by masks of matched terms.

A document's score for a query depends on which of the query's terms it holds, and on how
often.  Documents are read in blocks.  Bitmaps tell which documents of a block hold a term,
and for each query the block's documents are grouped by the mask of terms that they match.
No document of a group can score more than the sum of its terms' greatest shares in the
block.  Groups are scored from the highest such maximum down, until the next group's maximum
is below the worst score that is still among the best.

Scores are whole numbers, so they don't depend on the order of additions.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import read, slices
from tessera.llm.licenses import words_of
from tessera.operators.lineage import cut

# Documents whose groups are formed together.
BLOCK = 2_048
# Queries that are handed to every task at once.
QUERIES = 2_000
# Weight of a document's length, in hundredths, and how soon repeats of a term saturate, in thousandths.
LENGTH_SHARE, SATURATION = 75, 8
UNIT = 1_000_000


def term_weight(documents: int, holding: int) -> int:
    """The weight of a term that ``holding`` of ``documents`` hold, in thousandths."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def shares(times: np.ndarray, lengths: np.ndarray, documents: int, total: int) -> np.ndarray:
    """What a term adds to a document's score per weight, for its ``times`` in texts of ``lengths`` terms."""
    long = 100 - LENGTH_SHARE + LENGTH_SHARE * lengths * documents // total
    return 1000 * UNIT * times // (1000 * times + SATURATION * long)


class Queries:
    """Queries in one numbering of their terms."""

    def __init__(self, rows: list[tuple[object, str | None]]):
        counted = [(number, Counter(words_of(text))) for number, text in rows]
        self.terms = sorted(set().union(*(found for _, found in counted)))
        self.number_of = {term: number for number, term in enumerate(self.terms)}
        self.rows = [(number, np.array([self.number_of[term] for term in found], np.int64),
                      np.array(list(found.values()), np.int64)) for number, found in counted if found]


class Best:
    """The best documents of one query so far, in order."""

    def __init__(self, count: int):
        self.count = count
        self.scores = np.empty(0, np.int64)
        self.ids = np.empty(0, np.int64)

    @property
    def least(self) -> int:
        """The score that a further document must reach."""
        return int(self.scores[-1]) if len(self.scores) == self.count else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        scores, ids = np.concatenate([self.scores, scores[good]]), np.concatenate([self.ids, ids[good]])
        order = np.lexsort((ids, -scores))[:self.count]
        self.scores, self.ids = scores[order], ids[order]


def grouped(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Documents ordered so that those with equal columns in ``bitmaps`` are neighbours, and where each group begins."""
    packed = np.zeros((bitmaps.shape[1], -(-len(bitmaps) // 64) * 8), np.uint8)
    packed[:, :-(-len(bitmaps) // 8)] = np.packbits(bitmaps, axis=0).T
    masks = packed.view(np.uint64)
    order = np.lexsort(masks.T)
    masks = masks[order]
    return order, np.flatnonzero(np.append(True, (masks[1:] != masks[:-1]).any(axis=1)))


def search_block(ids: np.ndarray, held: np.ndarray, queries: Queries, weights: np.ndarray, best: list[Best]) -> None:
    """Offer the documents of a block to every query.

    ``held`` has a row for each term and a column for each document: the share that the term
    adds to its score, 0 where the document lacks it.
    """
    greatest = held.max(axis=1).astype(np.int64)
    bitmaps = held > 0
    for (_, terms, repeats), found in zip(queries.rows, best):
        gains = weights[terms] * repeats
        useful = greatest[terms] * gains > 0
        terms, gains = terms[useful], gains[useful]
        if not len(terms) or int((greatest[terms] * gains).sum()) < found.least:
            continue
        matched = bitmaps[terms]
        order, begins = grouped(matched)
        most = (greatest[terms] * gains) @ matched[:, order[begins]]
        ends = np.append(begins[1:], len(order))
        ranked = np.argsort(-most, kind="stable")
        at = 0
        while at < len(ranked) and most[ranked[at]] >= found.least:
            # Groups are often small, so some are scored in one step.
            step = ranked[at:at + 32]
            step = step[most[step] >= found.least]
            members = np.concatenate([order[begins[group]:ends[group]] for group in step])
            found.add(gains @ held[np.ix_(terms, members)].astype(np.int64), ids[members])
            at += 32


def postings(documents: DataFrame, id_col: str, text_col: str, queries: Queries) -> DataFrame:
    """``id``, ``length`` in terms, and number and repeats of each query term of every document with terms."""
    number_of = queries.number_of

    def run(batches):
        for batch in slices(batches):
            rows = []
            for document, text in zip(*(column.to_pylist() for column in batch.columns)):
                words = words_of(text)
                if words:
                    found = {number_of[word]: times for word, times in Counter(words).items() if word in number_of}
                    rows.append((document, len(words), list(found), list(found.values())))
            if rows:
                kinds = (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64()))
                yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                                      ["id", "length", "terms", "times"])

    return (documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, "id long, length long, terms array<int>, times array<long>"))


def search_all(documents: DataFrame, id_col: str, text_col: str, queries: Queries, count: int) -> DataFrame:
    """The ``count`` best documents of each query, by its number."""
    found = cut(postings(documents, id_col, text_col, queries))
    documents_held, total = found.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = dict(found.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([term_weight(documents_held, holding.get(term, 0)) for term in range(len(queries.terms))], np.int64)

    def blocks(batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in slices(batches, rows=BLOCK):
            ids, lengths = batch.column("id").to_numpy(), batch.column("length").to_numpy()
            terms, times = batch.column("terms"), batch.column("times").flatten().to_numpy()
            document = np.repeat(np.arange(len(ids)), np.diff(terms.offsets.to_numpy()))
            held = np.zeros((len(queries.terms), len(ids)), np.int32)
            held[terms.flatten().to_numpy(), document] = shares(times, lengths[document], documents_held, total)
            yield ids, held

    def run(batches):
        best = [Best(count) for _ in queries.rows]
        for ids, held in blocks(batches):
            search_block(ids, held, queries, weights, best)
        for (number, _, _), top in zip(queries.rows, best):
            yield pa.record_batch([pa.array([number] * len(top.ids), pa.int64()), pa.array(top.ids), pa.array(top.scores)],
                                  ["query", "id", "score"])

    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return (found.mapInArrow(run, "query long, id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count))


def search(documents: DataFrame, id_col: str, queries: DataFrame, query_col: str, text_col: str = "text",
           query_text_col: str = "text", count: int = 10) -> DataFrame:
    """The ``count`` best documents for every query: ``query_col``, ``rank`` from 1, ``id_col`` and ``score``.

    Terms are runs of ASCII letters, digits and all characters beyond ASCII; only A-Z are
    lower-cased.  A term that a query repeats counts as often.  Equal scores are ranked by
    id.  Documents that share no weighty term with a query are not ranked for it, so null
    and empty texts never are.  A query row given twice gets its ranking twice, and a
    document row given twice is ranked twice.  Document ids must be whole numbers.

    Queries are handed to tasks in blocks, each of which reads the documents anew.
    """
    asked = cut(queries.select(F.col(query_col).alias("asked"), F.col(query_text_col).alias("text"))
                .repartition(1 + queries.count() // QUERIES).select(
                    F.monotonically_increasing_id().alias("query"), F.spark_partition_id().alias("block"), "asked", "text"))
    results = [search_all(documents, id_col, text_col, Queries(
        [(row["query"], row["text"]) for row in asked.where(F.col("block") == block["block"]).select("query", "text").collect()]), count)
        for block in asked.select("block").distinct().collect()]
    kind = documents.schema[id_col].dataType
    if not results:
        return asked.select(F.col("asked").alias(query_col), F.lit(0).alias("rank"), F.lit(None).cast(kind).alias(id_col),
                            F.lit(0).cast("long").alias("score"))
    found = results[0]
    for more in results[1:]:
        found = found.unionAll(more)
    return found.join(asked.select("query", "asked"), "query").select(
        F.col("asked").alias(query_col), "rank", F.col("id").cast(kind).alias(id_col), "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each benchmark item, the ten documents that match its words best."""
    return search(read(spark, tables_dir, "documents"), "doc_id", read(spark, tables_dir, "benchmark"), "item_id")
