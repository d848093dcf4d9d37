"""Near-duplicate texts: MinHash candidates, exact confirmation, connected components.

Every text becomes a set of hashed word shingles.  Texts with equal sets form a class and go
on as one.  The minima of many universal hash functions are cut into bands; classes that
share a band are candidates.  Signatures sort most false candidates out, the full sets
confirm the rest, and links that hold make up components.

A band shared by many texts is not turned into all of its pairs.  First each text is compared
with the smallest id in the band.  Texts that then still lie in other components than the
bulk of their band are compared with a few more of its members, and those that remain with
all of them, block by block.  So no link between components is missed, while a large group
of near copies costs a few comparisons for each member.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import LOWER, read, slices
from tessera.llm.components import connected_components
from tessera.operators.joins import sized_for_broadcast
from tessera.operators.lineage import cut

SHINGLE_WORDS = 5
# Two texts are near duplicates from this Jaccard similarity on, in percent.
LEAST_PERCENT = 80
# At 80 % similarity a pair misses all of 24 bands of 5 minima once in 14,000 times.
BANDS, BAND_ROWS = 24, 5
HASHES = BANDS * BAND_ROWS
# Signatures may fall short of the least similarity by this many standard deviations, which
# one pair in fifty million exceeds.  Unrelated texts stay far below even so.
SLACK = 6
# Members of its largest component that a text outside it is compared with before all others.
PIVOTS = 4
# Texts of one band that are compared in one task, on either side.
BLOCK = 200
# Longer texts are hashed in pieces of about so many bytes.
PIECE = 1 << 16


class Shingler:
    """Sets of hashed shingles, and their minima under ``HASHES`` universal hash functions."""

    def __init__(self, words: int):
        self.words = words
        self.powers = self.inverses = np.ones(0, np.uint64)
        draw = np.random.default_rng(20_240_229)
        self.factors = draw.integers(0, 1 << 63, (HASHES, 1), np.uint64) * np.uint64(2) + np.uint64(1)
        self.shifts = draw.integers(0, 1 << 63, (HASHES, 1), np.uint64)
        self.letters = draw.integers(1, 1 << 63, 256, np.uint64)

    def word_hashes(self, raw: bytes) -> np.ndarray:
        """A hash of each word, from differences of one running sum over all letters."""
        x = np.frombuffer(raw, np.uint8)
        inside = np.zeros(len(x) + 2, np.int8)
        inside[1:-1] = (x != 32) & ((x < 9) | (x > 13))
        edges = np.diff(inside)
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        if len(x) > len(self.powers):
            size, base = max(PIECE * 2, len(x)), 0x9E3779B97F4A7C15
            self.powers = np.cumprod(np.full(size, base, np.uint64))
            self.inverses = np.cumprod(np.full(size, pow(base, -1, 1 << 64), np.uint64))
        total = np.zeros(len(x) + 1, np.uint64)
        np.cumsum(self.letters[x] * self.powers[:len(x)], out=total[1:])
        return (total[ends] - total[starts]) * self.inverses[starts] if len(starts) else np.zeros(0, np.uint64)

    def shingles(self, text: str | None) -> np.ndarray:
        """The sorted distinct shingles; a text of fewer words is one shingle, one without words has none."""
        raw = (text or "").encode("utf-8", "replace").translate(LOWER)
        found, start = [], 0
        while start < len(raw):
            end = start + PIECE
            while end < len(raw) and raw[end] not in b" \t\n\v\f\r":
                end += 1
            found.append(self.word_hashes(raw[start:end]))
            start = end
        words = np.concatenate(found) if found else np.zeros(0, np.uint64)
        width = min(self.words, len(words))
        if not width:
            return words
        mixed = np.full(len(words) - width + 1, width, np.uint64)
        for i in range(width):
            mixed = (mixed ^ words[i:i + len(mixed)]) * np.uint64(0xD6E8FEB86659FD93)
            mixed ^= mixed >> np.uint64(32)
        return np.unique(mixed)

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        least = np.full(HASHES, np.iinfo(np.uint64).max)
        for start in range(0, len(shingles), 2048):
            np.minimum(least, (shingles[start:start + 2048] * self.factors + self.shifts).min(axis=1), out=least)
        return least

    def bands(self, minima: np.ndarray) -> np.ndarray:
        """One key for each band, which also tells the bands apart."""
        mixed = np.arange(BANDS, dtype=np.uint64)
        for i in range(BAND_ROWS):
            mixed = (mixed ^ minima[i::BAND_ROWS]) * np.uint64(0xD6E8FEB86659FD93)
            mixed ^= mixed >> np.uint64(32)
        return mixed.view(np.int64)

    def signature(self, minima: np.ndarray) -> bytes:
        """A byte of each minimum, mixed first: the minima of a large set all begin with zeros."""
        return (minima * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(56)).astype(np.uint8).tobytes()


def sketch(texts: DataFrame, words: int) -> DataFrame:
    """For each row of (id, text): its number of shingles, a digest of the set, bands and signature."""

    def run(batches):
        shingler = Shingler(words)
        for batch in slices(batches):
            sets = [shingler.shingles(text) for text in batch.column(1).to_pylist()]
            minima = [shingler.minima(s) for s in sets]
            yield pa.record_batch([
                batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                pa.array([shingler.bands(m) if len(s) else None for m, s in zip(minima, sets)], pa.list_(pa.int64())),
                pa.array([shingler.signature(m) for m in minima], pa.binary())],
                ["id", "n_shingles", "digest", "bands", "signature"])

    return texts.mapInArrow(run, "id long, n_shingles long, digest binary, bands array<long>, signature binary")


def full_sets(texts: DataFrame, words: int) -> DataFrame:
    def run(batches):
        shingler = Shingler(words)
        for batch in slices(batches, 64):
            sets = [shingler.shingles(text).view(np.int64) for text in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])

    return texts.mapInArrow(run, "id long, shingles array<long>")


def least_equal_minima(percent: int) -> int:
    """Equal minima that a pair of the least similarity has at least, but for rare exceptions."""
    share = percent / 100
    return int(HASHES * share - SLACK * (HASHES * share * (1 - share)) ** 0.5)


def confirm(pairs: DataFrame, data: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are alike enough; signatures rule most others out before."""
    least = least_equal_minima(percent)

    def alike(batches):
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(-1, HASHES) for i in (2, 3))
            yield batch.select([0, 1]).filter(pa.array((a == b).sum(axis=1) >= least))

    side = lambda name, value: data.select(F.col("id").alias(name), F.col(value).alias(f"{value}_{name}"))
    likely = (pairs.join(side("a", "signature"), "a").join(side("b", "signature"), "b")
              .select("a", "b", "signature_a", "signature_b").mapInArrow(alike, "a long, b long"))
    both = likely.join(side("a", "shingles"), "a").join(side("b", "shingles"), "b")
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.size("shingles_a") + F.size("shingles_b") - shared
    return both.where(100 * shared.cast("long") >= percent * union.cast("long")).select("a", "b")


def divided_bands(members: DataFrame, found: DataFrame) -> DataFrame:
    """The members of bands that still hold several components; ``main`` is the band's largest one.

    A band of two has no more to give: its only pair has been compared.
    """
    labelled = members.join(found.withColumnRenamed("node", "id"), "id", "left").select(
        "band", "id", F.coalesce("component", "id").alias("component"))
    parts = labelled.groupBy("band", "component").count()
    bands = parts.groupBy("band").agg(
        F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("parts"),
        F.sum("count").alias("size"), (F.sum("count") - F.max("count")).alias("outside")).where("parts > 1 and size > 2")
    return cut(labelled.join(bands.drop("parts"), "band"))


def compare_blocks(outside: pa.Table, members: pa.Table, percent: int, least: int) -> pa.Table:
    """For each text outside the largest component, one confirmed link to each other component of the block."""
    links = []
    if outside.num_rows and members.num_rows:
        others = members.to_pydict()
        other_signatures = np.frombuffer(b"".join(others["signature"]), np.uint8).reshape(-1, HASHES)
        other_bands, components = np.array(others["bands"]), np.array(others["component"])
        sets = [np.array(s) for s in others["shingles"]]
        for x in outside.to_pylist():
            equal = (other_signatures == np.frombuffer(x["signature"], np.uint8)).sum(axis=1)
            # A pair is compared in the first band that it shares.
            number = x["bands"].index(x["band"])
            earlier = (other_bands[:, :number] == np.array(x["bands"][:number])).any(axis=1)
            likely = np.flatnonzero((equal >= least) & (components != x["component"]) & ~earlier)
            own, reached = np.array(x["shingles"]), set()
            for i in likely[np.argsort(-equal[likely], kind="stable")]:
                if components[i] not in reached:
                    shared = len(np.intersect1d(own, sets[i], assume_unique=True))
                    if 100 * shared >= percent * (len(own) + len(sets[i]) - shared):
                        reached.add(components[i])
                        links.append((x["id"], others["id"][i]))
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def confirm_rest(divided: DataFrame, data: DataFrame, percent: int) -> DataFrame:
    """Links between the components of each band: all texts outside the largest against all members."""
    least = least_equal_minima(percent)
    blocks = lambda size: F.ceil(F.col(size) / BLOCK).cast("int")
    place = lambda size: F.pmod(F.xxhash64("id"), blocks(size)).cast("int")
    every = lambda size: F.explode(F.sequence(F.lit(0), blocks(size) - 1))
    key = ["band", "i", "j"]
    outside = divided.where("component != main").withColumn("i", place("outside")).withColumn("j", every("size"))
    members = divided.withColumn("j", place("size")).withColumn("i", every("outside"))
    sides = [side.select(*key, "id", "component", F.lit(is_outside).alias("outside"))
             for side, is_outside in ((outside, True), (members, False))]

    def run(block):
        chosen = block.column("outside")
        return compare_blocks(block.filter(chosen), block.filter(pc.invert(chosen)), percent, least)

    return sides[0].union(sides[1]).join(data, "id").groupBy(*key).applyInArrow(run, "a long, b long")


def near_duplicates(documents: DataFrame, id_col: str, text_col: str = "text", words: int = SHINGLE_WORDS,
                    percent: int = LEAST_PERCENT) -> DataFrame:
    """Group near-duplicate texts.

    Result, one row for each document: ``id_col``; ``n_shingles``, the size of its set;
    ``component_id``, the smallest id that links lead to, its own included; and ``kept``, true
    for the one document of each component that has this id.  Texts that are null, empty or
    without words link with nothing.  Ids must be whole numbers; rows repeated with the same
    id and text get the same result.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = cut(sketch(texts, words))
    with_words = rows.where("n_shingles > 0")
    classes = cut(with_words.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")))
    firsts = classes.select(F.col("first").alias("id"))
    banded = with_words.select("id", F.explode("bands").alias("band")).join(firsts, "id", "left_semi")
    shared = (banded.groupBy("band").agg(F.min("id").alias("center"), F.max("id").alias("top"))
              .where("center < top").drop("top"))
    members = cut(banded.join(shared, "band").select("band", "id", "center").distinct())
    ids = cut(members.select("id").distinct())
    small = sized_for_broadcast(ids)
    sets = full_sets(texts.join(small, "id", "left_semi"), words).dropDuplicates(["id"])
    data = cut(rows.join(small, "id", "left_semi").select("id", "bands", "signature").dropDuplicates(["id"]).join(sets, "id"))

    stars = members.where("id > center").select(F.col("center").alias("a"), F.col("id").alias("b")).distinct()
    found = connected_components(confirm(stars, data, percent))

    divided = divided_bands(members, found)
    draws = F.array(*(F.struct(F.xxhash64("id", F.lit(i)).alias("draw"), "id") for i in range(PIVOTS)))
    pivots = divided.where("component = main").select("band", F.posexplode(draws).alias("number", "drawn")) \
        .groupBy("band", "number").agg(F.min("drawn")["id"].alias("a"))
    more = divided.where("component != main").select("band", F.col("id").alias("b")).join(pivots, "band")
    found = connected_components(found.union(confirm(more.select("a", "b").distinct(), data, percent)))
    found = connected_components(found.union(confirm_rest(divided_bands(members, found), data, percent)))

    copies = classes.where("first < last").select("digest", "first")
    result = rows.select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("digest")).alias("digest"))
    return (result.join(copies, "digest", "left").withColumn("first", F.coalesce("first", "id"))
            .join(found.withColumnRenamed("node", "first"), "first", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "first").alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, by pairs of neighbouring words."""
    return near_duplicates(read(spark, tables_dir, "documents"), "doc_id", words=2)
