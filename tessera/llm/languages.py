"""Language identification with bit-sliced Bloom filters over letter n-grams.

One filter table serves all languages: each slot holds a bit mask with one bit for each
language.  Looking up an n-gram ANDs the masks of its slots and gives at once every
language whose training texts hold it.  Counting those bits over a text and taking away
what false positives add decides on its language.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read, slices

UNKNOWN = "und"
# Texts learned from for each language, about; more add little.
SAMPLE = 1_000
# An n-gram belongs to a language if at least this share of its sampled texts hold it, and
# at least this part of the share that it has in the language that uses it most: quotations
# and wrong labels spread rare n-grams over all languages.
LEAST_SHARE = 0.004
LEAST_PART = 0.15
ORDERS = (3, 4)
SLOTS = 1 << 20
PROBES = 3
# Long texts are read in pieces of so many letters, which bounds the memory of a task.
PIECE = 1 << 18


# For each code point, whether it is a letter.
LETTERS = np.array([chr(c).isalpha() for c in range(sys.maxunicode + 1)])


def grams(text: str) -> np.ndarray:
    """Hashes of the text's n-grams, repeats included, over lower-case letters and single blanks."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    is_letter = LETTERS[points]
    keep = is_letter.copy()
    keep[1:] |= is_letter[:-1]
    keep[0] = True
    points = np.where(is_letter, points, 32)[keep].astype(np.uint64)
    found = []
    for order in ORDERS:
        count = len(points) - order + 1
        if count > 0:
            mixed = np.full(count, order, np.uint64)
            for i in range(order):
                mixed = (mixed ^ points[i:i + count]) * np.uint64(0x9E3779B97F4A7C15)
                mixed ^= mixed >> np.uint64(29)
            found.append(mixed)
    return np.concatenate(found) if found and is_letter.any() else np.zeros(0, np.uint64)


def slots(hashes: np.ndarray, probe: int) -> np.ndarray:
    return (hashes >> np.uint64(probe * 21)).astype(np.int64) & (SLOTS - 1)


@dataclass
class Filters:
    """The learned languages (most frequent first), their filter masks and false-positive rates."""

    languages: list[str]
    masks: np.ndarray
    false_rate: np.ndarray

    @classmethod
    def build(cls, languages: list[str], hashes: np.ndarray, owner: np.ndarray) -> Filters:
        """Filters of the n-grams ``hashes``, each of the language numbered ``owner``."""
        words = max(1, -(-len(languages) // 64))
        masks = np.zeros((SLOTS, words), np.uint64)
        full = np.zeros(len(languages))
        for number in range(len(languages)):
            bit = np.uint64(1 << number % 64)
            for probe in range(PROBES):
                masks[slots(hashes[owner == number], probe), number // 64] |= bit
            full[number] = np.count_nonzero(masks[:, number // 64] & bit) / SLOTS
        return cls(languages, masks, full ** PROBES)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and the share of the text's n-grams that it knows.

        ``und`` and 0 without letters or without any learned language.  Ties go to the
        language with more training texts.
        """
        hits, total = np.zeros(len(self.languages)), 0
        for start in range(0, len(text or ""), PIECE):
            hashes = grams(text[start:start + PIECE])
            total += len(hashes)
            known = self.masks[slots(hashes, 0)]
            for probe in range(1, PROBES):
                known &= self.masks[slots(hashes, probe)]
            for number in range(len(self.languages)):
                hits[number] += np.count_nonzero(known[:, number // 64] & np.uint64(1 << number % 64))
        if not total or not self.languages:
            return UNKNOWN, 0.0
        share = (hits / total - self.false_rate) / (1 - self.false_rate)
        best = int(np.argmax(share))
        return self.languages[best], float(min(1.0, max(0.0, share[best])))


def learn(labelled: DataFrame, id_col: str, text_col: str = "text", lang_col: str = "lang",
          sample: int = SAMPLE) -> Filters:
    """Fit the filters on about ``sample`` labelled texts of each language.

    The sample is drawn by a hash of the id.  Rows without a text or a language are left
    out; without any rows there are no languages.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")) \
        .where("text is not null and lang is not null")
    counts = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    languages = sorted(counts, key=lambda lang: (-counts[lang], lang))
    if not languages:
        return Filters.build([], np.zeros(0, np.uint64), np.zeros(0, int))
    sizes = F.create_map(*(F.lit(x) for lang in languages for x in (lang, counts[lang])))
    drawn = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) * sizes[F.col("lang")] < sample * (1 << 30))

    def count_grams(batches):
        """How many texts of this task hold each n-gram, by language."""
        held: dict[str, list[np.ndarray]] = {}
        for batch in slices(batches):
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                pieces = [np.unique(grams(text[i:i + PIECE])) for i in range(0, len(text), PIECE)]
                held.setdefault(lang, []).append(np.unique(np.concatenate([np.zeros(0, np.uint64), *pieces])))
        for lang, found in held.items():
            hashes, texts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.record_batch([pa.array([lang] * len(hashes)), pa.array(hashes.view(np.int64)), pa.array(texts)],
                                  ["lang", "gram", "texts"])

    known = (drawn.select("text", "lang").mapInArrow(count_grams, "lang string, gram long, texts long")
             .groupBy("lang", "gram").agg(F.sum("texts").alias("texts"))
             .where(F.col("texts") >= LEAST_SHARE * F.least(F.lit(sample), sizes[F.col("lang")])).toPandas())
    known["share"] = known["texts"] / known["lang"].map(lambda lang: min(sample, counts[lang]))
    known = known[known["share"] >= LEAST_PART * known.groupby("gram")["share"].transform("max")]
    number = {lang: i for i, lang in enumerate(languages)}
    return Filters.build(languages, known["gram"].to_numpy(np.int64).view(np.uint64),
                         known["lang"].map(number).to_numpy(int))


def predicted(spark: SparkSession, filters: Filters, text_col: str = "text") -> Column:
    """A struct column with ``lang_pred`` and ``score`` (0 to 1); see :meth:`Filters.predict`."""
    shared = spark.sparkContext.broadcast((filters.languages, filters.masks, filters.false_rate))

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        filters = Filters(*shared.value)
        for texts in batches:
            yield pd.DataFrame([filters.predict(text) for text in texts], columns=["lang_pred", "score"])

    return predict(text_col)


def is_held_out(id_col: str) -> Column:
    """One document in five is kept out of the learning, to measure the predictions on."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document with filters learned from the others' labels."""
    documents = read(spark, tables_dir, "documents")
    filters = learn(documents.where(~is_held_out("doc_id")), "doc_id")
    return documents.select("doc_id", is_held_out("doc_id").alias("held_out"),
                            predicted(spark, filters).alias("found")).select("doc_id", "held_out", "found.*")
