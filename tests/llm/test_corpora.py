"""Operators that relate texts to each other: shards, secrets, duplicates, packing, the pipeline."""

import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tessera.llm import near_duplicates, secret_scan, sequence_packing, sharding, vector_links
from tessera.llm.components import connected_components


def test_shards_are_even_and_keep_groups(spark):
    draw = random.Random(3)
    texts = ["x" * draw.randint(0, 400) + str(i // 3) for i in range(600)] + [None, "", "big" * 2_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    placed = sharding.shard(rows, "id", 5).toPandas()
    assert sorted(placed["id"]) == list(range(len(texts)))
    totals = placed.groupby("shard")["size"].sum()
    assert len(totals) == 5 and totals.max() < 1.02 * totals.min()
    assert placed.assign(text=placed["id"].map(lambda i: texts[i] or "")).groupby("text")["shard"].nunique().max() == 1
    for _, slots in placed.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    assert sharding.shard(rows.limit(0), "id", 5).count() == 0


def test_a_group_larger_than_a_shard_is_split(spark):
    rows = spark.createDataFrame([(i, "copy" if i < 300 else f"text {i}") for i in range(600)], "id long, text string")
    totals = sharding.shard(rows, "id", 4).groupBy("shard").sum("size").toPandas()["sum(size)"]
    assert totals.max() < 1.1 * totals.min()


def test_secrets_and_their_owners(spark):
    # Made-up credentials.
    copied, own = "AKIA" + "X" * 16, "AKIA" + "Y7" * 8
    rows = [(i, f"owner{i}", f"é {copied} end") for i in range(3)] + [
        (3, "owner1", f'Password = "{own}" and api_key:short token:longenough'), (4, None, None), (5, "owner1", ""), (6, None, "0" * 23)]
    texts = spark.createDataFrame(rows, "id long, owner string, text string")
    found = {(row.id, row.kind, row.start, row.end): row.live for row in secret_scan.find(texts, "id", "owner").collect()}
    text = rows[3][2]
    at = lambda part: text.index(part)
    assert found == {(i, "access", 2, 22): False for i in range(3)} | {
        (3, "assign", 0, at(own) + 20): True, (3, "access", at(own), at(own) + 20): True,
        (3, "assign", at("token"), len(text)): True}
    masked = {row.id: row.text for row in secret_scan.redact(texts, "id", "owner").collect()}
    assert masked[3] == '[secret]" and api_key:short [secret]'
    assert masked[0] == rows[0][2] and masked[4] is None and masked[5] == ""


def test_components(spark):
    links = [(5, 4), (4, 3), (9, 8), (7, 7), (3, 5), (10, 9), (20, 5), (20, 19)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {tuple(row) for row in found.collect()} == {(4, 3), (5, 3), (20, 3), (19, 3), (9, 8), (10, 8)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(5)
    texts = [None, "", " \t", "one", "ONE", "two words"]
    for _ in range(12):
        base = [f"w{draw.randint(0, 300)}" for _ in range(60)]
        for _ in range(draw.randint(1, 12)):
            edited = list(base)
            for _ in range(draw.randint(0, 6)):
                edited[draw.randrange(60)] = "new"
            texts.append(" ".join(edited))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append(set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} if words else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = {row.id: row for row in near_duplicates.near_duplicates(rows, "id", words=2).collect()}
    assert [found[i].component_id for i in range(len(texts))] == root
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert all(row.kept == (row.id == row.component_id) for row in found.values())


def test_signatures_tell_long_texts_apart(spark):
    draw = random.Random(6)
    words = [[f"w{draw.randint(0, 10**6)}" for _ in range(2_000)] for _ in range(6)]
    texts = [" ".join(w) for w in words] + [" ".join(words[0][:1_900])]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = {row.id: np.frombuffer(row.signature, np.uint8) for row in near_duplicates.sketch(rows, 2).collect()}
    least = near_duplicates.least_equal_minima(near_duplicates.LEAST_PERCENT)
    alike = {(a, b) for a in found for b in found if a < b and (found[a] == found[b]).sum() >= least}
    assert alike == {(0, 6)}


def test_vector_links_equal_brute_force(spark):
    draw = np.random.default_rng(1)
    base = draw.standard_normal((60, 16))
    vectors = np.concatenate([base, base + 0.1 * draw.standard_normal(base.shape), base[:5], 3 * base[:5]])
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 0.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1_000 + i, v) for i, v in enumerate(odd)]
    found = {row.id: row for row in vector_links.link_vectors(
        spark.createDataFrame(rows, "id long, v array<double>"), "id", "v").collect()}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = (units @ units.T >= 0.95).sum(axis=1) - 1
    assert abs(sum(found[i].n_links for i in range(len(vectors))) - expected.sum()) <= 0.02 * expected.sum()
    assert all(found[i].n_links <= n for i, n in enumerate(expected))
    assert all(found[i].n_links == 0 and found[i].kept for i in range(1_000, 1_000 + len(odd)))


@pytest.mark.parametrize("count", [1_200, 4_000])
def test_links_near_the_least_cosine_are_found_from_both_sides(spark, count):
    """In one block of vectors, and across cells whose vectors are dealt into parts."""
    draw = np.random.default_rng(2)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    one, other = unit(draw.standard_normal((count, 64))), draw.standard_normal((count, 64))
    other = unit(other - (one * other).sum(axis=1, keepdims=True) * one)
    cosine = draw.uniform(0.9501, 0.96, (count, 1))
    vectors = np.concatenate([one, cosine * one + np.sqrt(1 - cosine**2) * other])
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, v array<double>")
    links = vector_links.link_vectors(rows, "id", "v").toPandas().sort_values("id")["n_links"].to_numpy()
    assert (links[:count] == links[count:]).all()
    assert links[:count].mean() >= vector_links.RECALL


def test_packing_places_every_token_once(spark):
    draw = random.Random(9)
    sizes = [0, None, 40_000] + [draw.randint(1, 6_000) for _ in range(300)]
    rows = spark.createDataFrame(list(enumerate(sizes)), "id long, size long")
    placed = sequence_packing.pack(rows, "id", rows["size"]).toPandas()
    assert placed.groupby("id")["length"].sum().to_dict() == {i: n for i, n in enumerate(sizes) if n}
    for _, pieces in placed.sort_values("offset").groupby("sequence"):
        assert pieces["offset"].tolist() == [0, *pieces["length"].cumsum().tolist()[:-1]]
        length = pieces["sequence_length"].iloc[0]
        assert length == min(n for n in sequence_packing.LENGTHS if n >= pieces["length"].sum())


def test_packing_costs_little_more_than_the_best(spark):
    lengths, cost, draw, ratios = (4, 8, 16), sequence_packing.cost, random.Random(4), []

    def best(sizes, used=()):
        """The least cost over all ways to deal the sizes to sequences."""
        if not sizes:
            return sum(cost(min(n for n in lengths if n >= total)) for total in used)
        rest, size = sizes[1:], sizes[0]
        ways = [best(rest, (*used, size))]
        ways += [best(rest, (*used[:i], used[i] + size, *used[i + 1:])) for i in range(len(used)) if used[i] + size <= lengths[-1]]
        return min(ways)

    for _ in range(40):
        sizes = sorted((draw.randint(1, 12) for _ in range(7)), reverse=True)
        ratios.append(sum(map(cost, sequence_packing.best_fit(sizes, lengths)[2])) / best(sizes))
    assert max(ratios) < 1.35 and np.mean(ratios) < 1.08


def test_equal_sizes_are_packed_as_one_by_one():
    draw = random.Random(8)
    for _ in range(50):
        sizes = sorted((draw.choice([1, 2, 3, 5, 8]) for _ in range(60)), reverse=True)
        capacity, room = draw.randint(8, 30), []
        for size in sizes:
            fits = [left for left in room if left >= size]
            room.remove(min(fits)) if fits else None
            room.append((min(fits) if fits else capacity) - size)
        packed = sharding.best_fit_decreasing(sorted(Counter(sizes).items(), reverse=True), capacity, len(room))
        held = Counter()
        for size, number, count in packed:
            held[number] += size * count
        assert sorted(capacity - total for total in held.values()) == sorted(room)
        assert sharding.best_fit_decreasing(sorted(Counter(sizes).items(), reverse=True), capacity, len(room) - 1) is None


def test_one_row_for_each_vector_given_twice(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.01]), (3, [0.0, 1.0])]
    found = vector_links.link_vectors(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v").collect()
    assert sorted(map(tuple, found)) == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]


def test_pipeline_without_documents_and_with_repeated_rows(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    text = "people talk about the weather and the water under the house"
    for name, rows, count in (("none", [], 0), ("twice", [(1, text, "en", "a", 1)] * 2 + [(2, "rain", "en", "a", 1)], 2)):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / name / "documents.parquet"))
        packed = corpus_pipeline.run(spark, str(tmp_path / name))
        assert packed.count() == count and {"doc_id", "sequence", "content"} <= set(packed.columns)
        assert sequence_packing.document_sequences(spark, str(tmp_path / name)).count() == len(rows)


def test_pipeline_stages(spark, tmp_path):
    # Made-up prose, with copies, a text without letters and a made-up credential.
    words = "the house and water with thing over under many rivers where people talk about weather".split()
    text = lambda i: " ".join(words[(i * i + j * (i + 1)) % len(words)] for j in range(40))
    rows = [(i, text(i), "en", "a", 1) for i in range(12)] + [
        (20, text(3), "en", "b", 1), (21, "123", "en", "b", 1), (22, None, None, "b", None),
        (23, text(13) + " token=abcdef123", "en", "c", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
    kept = {row.doc_id: row.text for row in docs.collect()}
    assert {21, 22, 20}.isdisjoint(kept) and {3, 23} <= set(kept)
    assert kept[23].endswith("[secret]")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row.doc_id: bytes(row.content).decode() for row in packed} == kept
