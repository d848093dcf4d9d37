"""License scan: an exact set-similarity join of license templates with blocks of text.

A template matches a block of neighbouring words if the block holds at least a given part of
the template's words.  Words are ordered by how many texts hold them, the rarest first.  A
block that meets the threshold must then hold one of a template's first few words, so only
blocks around those words are looked at; every other block is ruled out unseen, and none
that matches is missed.  Where such a word stands in the order also bounds how many words the
two can share, as only those that come after it can follow.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import license_texts
from tessera.llm.common import read, slices

# ASCII letters in lower case, digits and all other bytes from 128 on make up words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))


@dataclass(frozen=True)
class Template:
    """A license's wording.  A ``phrase`` counts only where its words stand consecutively."""

    label: str
    words: tuple[bytes, ...]
    threshold: float
    phrase: bool

    @classmethod
    def of(cls, label: str, text: str, threshold: float = 0.8, phrase: bool = False) -> Template:
        return cls(label, tuple(words_of(text)), 1.0 if phrase else threshold, phrase)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


# Short names of licenses, as people write them in passing.
PHRASES = [
    Template.of("mit", "under the mit license", phrase=True),
    Template.of("apache-2", "apache license version 2", phrase=True),
    Template.of("cc-by-nc", "cc by nc", phrase=True),
]
# Opening sentences of the notices that the licenses ask for.
NOTICES = [
    Template.of("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
                       "software and associated documentation files, to deal in the Software without restriction"),
    Template.of("apache-2", "Licensed under the Apache License, Version 2.0; you may not use this file except in "
                            "compliance with the License. You may obtain a copy of the License at"),
    Template.of("gpl-3", "This work is licensed under the GNU General Public License, version 3"),
    Template.of("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of "
                       "the GNU General Public License as published by the Free Software Foundation"),
    Template.of("bsd", "Redistribution and use in source and binary forms, with or without modification, are "
                       "permitted provided that the following conditions are met"),
    Template.of("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    Template.of("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]


# Whole texts of licenses that are short enough to be copied into files.
TEXTS = [Template.of("mit", license_texts.MIT), Template.of("isc", license_texts.ISC),
         Template.of("bsd", license_texts.BSD_2), Template.of("zlib", license_texts.ZLIB)]


def text_counts(texts: DataFrame, text_col: str, vocabulary: set[bytes]) -> Counter[bytes]:
    """In how many texts each word of ``vocabulary`` occurs, over all rows."""

    def run(batches):
        found: Counter[bytes] = Counter()
        for batch in slices(batches):
            for text in batch.column(0).to_pylist():
                found.update(vocabulary.intersection(words_of(text)))
        yield pa.record_batch([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())],
                              ["word", "texts"])

    counted = texts.select(text_col).mapInArrow(run, "word binary, texts long").groupBy("word").agg(F.sum("texts"))
    return Counter({bytes(row[0]): row[1] for row in counted.collect()})


class Matcher:
    """The templates' prefix index: for each word, the templates that must be looked at for it."""

    def __init__(self, templates: list[Template], texts_with: Counter[bytes]):
        self.templates = templates
        self.sets = [frozenset(t.words) for t in templates]
        self.needed = [math.ceil(t.threshold * len(s) - 1e-9) for t, s in zip(templates, self.sets)]
        self.index: dict[bytes, list[tuple[int, int]]] = {}
        # The rarest word of all comes first; each template's words keep this order.
        every = sorted(set().union(*self.sets), key=lambda w: (texts_with[w], w))
        self.order = {word: place for place, word in enumerate(every)}
        self.ordered = [sorted(words, key=self.order.__getitem__) for words in self.sets]
        for number, (words, ordered) in enumerate(zip(self.sets, self.ordered)):
            for rank, word in enumerate(ordered[:len(words) - self.needed[number] + 1]):
                self.index.setdefault(word, []).append((number, rank))

    def find(self, words: list[bytes]) -> list[tuple[str, bool, int, int, float]]:
        """(label, phrase, first word, words, containment) of every match, in order of place.

        For a template of n words, blocks begin at every n-th word and are 2n words long, so
        any passage of n words lies whole in one of them.  A phrase is given at its exact places.
        """
        if self.index.keys().isdisjoint(words):
            return []
        blocks: dict[tuple[int, int], int] = {}
        for place, word in enumerate(words):
            for number, rank in self.index.get(word, ()):
                block = place // len(self.templates[number].words)
                for key in ((number, block), (number, block - 1)):
                    if key[1] >= 0:
                        blocks[key] = min(rank, blocks.get(key, rank))
        found = []
        for (number, block), rank in blocks.items():
            template, needed, size = self.templates[number], self.needed[number], len(self.templates[number].words)
            held = words[block * size:(block + 2) * size]
            # Too short a block can't match, nor one with too few words from its rarest common word on.
            first = self.order[self.ordered[number][rank]]
            held_after = [word for word in set(held) if self.order.get(word, -1) >= first]
            if len(held_after) < needed:
                continue
            shared = len(self.sets[number].intersection(held_after))
            if shared < needed:
                continue
            if template.phrase:
                found += [(template.label, True, block * size + i, size, 1.0)
                          for i in range(size) if tuple(held[i:i + size]) == template.words]
            else:
                found.append((template.label, False, block * size, len(held), shared / len(self.sets[number])))
        return sorted(found, key=lambda match: (match[2], match[0], match[3]))


MATCH = "struct<label:string,phrase:boolean,first_word:long,words:long,containment:double>"


def scan(texts: DataFrame, id_col: str, text_col: str = "text",
         templates: list[Template] | None = None) -> DataFrame:
    """``id_col``, ``n_words`` and ``matches`` (an array, in order of place) of every row.

    Null and empty texts have no words and no matches.
    """
    templates = templates or PHRASES + NOTICES + TEXTS
    vocabulary = {word for template in templates for word in template.words}
    matcher = Matcher(templates, text_counts(texts, text_col, vocabulary))
    matches = pa.list_(pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("first_word", pa.int64()),
                                  ("words", pa.int64()), ("containment", pa.float64())]))
    names = [field.name for field in matches.value_type]

    def run(batches):
        for batch in slices(batches):
            words = [words_of(text) for text in batch.column(1).to_pylist()]
            found = [[dict(zip(names, match)) for match in matcher.find(w)] for w in words]
            yield pa.record_batch([batch.column(0), pa.array([len(w) for w in words], pa.int64()),
                                   pa.array(found, matches)], ["id", "n_words", "matches"])

    kind = texts.schema[id_col].dataType.simpleString()
    return (texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}, n_words long, matches array<{MATCH}>").withColumnRenamed("id", id_col))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which licenses each document names or carries a notice of, and where it names them."""
    found = scan(read(spark, tables_dir, "documents"), "doc_id")
    places = F.filter("matches", lambda m: m["phrase"])
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    starts = F.transform(places, lambda m: m["first_word"])
    return found.select("doc_id", "n_words", F.size(places).cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels(places).alias("base_labels"), labels(F.col("matches")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("matches", lambda m: m["containment"])),
                                   F.lit(0.0)).alias("score"))
