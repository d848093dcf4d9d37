"""Rankings are compared with scores computed document by document."""

import math
import random
import re
from collections import Counter

import pytest

from tessera.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {letter: letter + 32 for letter in range(65, 91)}


def terms(text):
    return [term.translate(LOWER) for term in TERM.findall(text or "")]


def ranked(documents, queries, count=10):
    held = [(i, Counter(terms(text))) for i, text in documents if terms(text)]
    total = sum(found.total() for _, found in held)
    holding = Counter(term for _, found in held for term in found)
    weight = lambda term: math.floor(1000 * math.log((2 * len(held) + 2) / (2 * holding[term] + 1)))
    result = []
    for number, text in queries:
        scores = []
        for i, found in held:
            long = 100 - 75 + 75 * found.total() * len(held) // total
            score = sum(weight(t) * (10**9 * found[t] // (1000 * found[t] + 8 * long)) for t in terms(text) if t in found)
            scores += [(-score, i)] * (score > 0)
        result += [(number, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:count], 1)]
    return sorted(result, key=str)


@pytest.mark.parametrize("block", [ranked_search.QUERIES, 3])
def test_rankings_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(ranked_search, "QUERIES", block)
    monkeypatch.setattr(ranked_search, "BLOCK", 64)
    draw = random.Random(5)
    words = ["a", "The", "the", "42", "straße", "ÉTÉ", "été"] + [f"w{i}" for i in range(90)]
    some = lambda most: " - ".join(draw.choices(words, [1 / (i + 1) for i in range(len(words))], k=draw.randint(0, most)))
    documents = [(i, some(40)) for i in range(500)]
    # Ties, empty and null texts, and a long one.
    documents += [(900 + i, documents[i % 3][1]) for i in range(40)] + [(600, None), (601, ""), (602, ". _ !"), (603, some(9) * 5_000)]
    queries = [(i, some(90)) for i in range(8)] + [(8, None), (9, "nowhere"), (10, "w7"), (11, "W7 w7, w8")]
    frame = spark.createDataFrame([(*row, "x", 1.0) for row in documents], "id long, text string, terms string, score double").repartition(5)
    found = ranked_search.search(frame, "id", spark.createDataFrame(queries, "item int, text string"), "item").collect()
    assert sorted(map(tuple, found), key=str) == ranked(documents, queries)


def test_repeated_rows(spark):
    documents = spark.createDataFrame([(1, "red"), (1, "red"), (2, "blue"), (3, "green")], "id long, text string")
    queries = spark.createDataFrame([("q", "red"), ("q", "red")], "item string, text string")
    found = ranked_search.search(documents, "id", queries, "item").collect()
    assert sorted((row["item"], row["rank"], row["id"]) for row in found) == [("q", 1, 1)] * 2 + [("q", 2, 1)] * 2


def test_empty_tables(spark):
    documents, queries = (spark.createDataFrame(rows, "id long, text string") for rows in ([(1, "a b")], [(2, "a")]))
    none = spark.createDataFrame([], "id long, text string")
    for left, right in ((none, queries), (documents, none), (none, none)):
        found = ranked_search.search(left, "id", right.withColumnRenamed("id", "item"), "item")
        assert found.columns == ["item", "rank", "id", "score"] and found.collect() == []


def test_items_of_a_folder_of_tables(spark, test_data):
    read = lambda name: [tuple(row)[:2] for row in spark.read.parquet(f"{test_data}/odd/{name}.parquet").collect()]
    found = ranked_search.benchmark_matches(spark, f"{test_data}/odd").collect()
    assert sorted(map(tuple, found), key=str) == ranked(read("documents"), read("benchmark"))
