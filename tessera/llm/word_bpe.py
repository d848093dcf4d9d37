"""Byte-pair encoding and decoding through a compiled lexicon of the corpus's frequent words.

The most frequent words of a corpus are encoded once and compiled into a minimal acyclic
automaton: words share their beginnings and endings, and the path of a word gives its
position in the sorted word list, hence its token ids.  Every task memory-maps its
executor's copy of that file.  A word that the lexicon lacks is merged by the byte-pair
rules, so the result never depends on what the lexicon holds.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read, share_file, slices
from tessera.operators.lineage import cut

# Words compiled into the lexicon.  It bounds the file (about 2 MB) and the driver's work.
LEXICON_WORDS = 50_000
# Encoded words that a task remembers before it starts afresh.
REMEMBERED_WORDS = 400_000

# Letters up to which a plain search for the next merge beats a queue.
SHORT_WORD = 256

# How the vocabulary splits lower-cased text into words; white space is dropped.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")


# Letters and numbers that Unicode got after version 16, by code point.  The vocabulary's own
# splitter doesn't know them and takes them for signs.
UNKNOWN_LETTERS = """
558 58b-58c 88f c5c cdc 208f 209d-209f a7ce-a7cf a7d2 a7d4 a7dd a7e2 a7f1 ab6c-ab6d 107bb-107bf 10940-10959
10ec5-10ec7 10ed9-10eee 11b0a 11db0-11ddb 11de0-11de9 11df1 1246f 12475-1247f 12550-12686 16ea0-16eb8 16ebb-16ed3
16ff2-16ff6 187f8-187ff 18cd6-18cda 18d09-18d20 18d80-18df2 18e00-19191 191a0-191d2 1b123-1b128 1b168 1d6a6
1df1f-1df24 1df2b-1df81 1df90-1df96 1dfcd-1dfff 1e6c0-1e6de 1e6e0-1e6e2 1e6e4-1e6e5 1e6e7-1e6ed 1e6f0-1e6f4
1e6fe-1e6ff 2b73a-2b73f 2b81e 2cea2-2cead 323b0-33479 3d000-3fc3f
"""
# Capital letters that Python doesn't know yet, and how far on their small letters are.
NEW_CAPITALS = {0x1C89: 1, 0xA7CB: -42_343, 0xA7CC: 1, 0xA7CE: 1, 0xA7D2: 1, 0xA7D4: 1, 0xA7DA: 1, 0xA7DC: -42_561,
                **dict.fromkeys(range(0x10D50, 0x10D66), 32), **dict.fromkeys(range(0x16EA0, 0x16EB9), 27)}


@cache
def for_new_letters() -> tuple[regex.Pattern, regex.Pattern, dict[int, int]]:
    """How to find texts with these letters, to split them, and to lower-case them."""
    unknown = "".join("-".join(chr(int(end, 16)) for end in part.split("-")) for part in UNKNOWN_LETTERS.split())
    letter, number = rf"[\p{{L}}--[{unknown}]]", rf"[\p{{N}}--[{unknown}]]"
    split = rf"(?V1)'s|'t|'re|'ve|'m|'ll|'d|{letter}+|{number}|[^\p{{White_Space}}{letter}{number}]+"
    return (regex.compile(f"[{unknown}{''.join(map(chr, NEW_CAPITALS))}]"), regex.compile(split),
            {capital: capital + on for capital, on in NEW_CAPITALS.items()})


def within_latin_1(text: str) -> bool:
    """True if all characters have code points below 256; as quick as copying the text."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


def byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte value.

    Printable bytes stand for themselves; the others take the code points from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return [chr(b) if b in plain else chr(256 + rest.index(b)) for b in range(256)]


class WordBpe:
    """The rules of one tokenizer file: vocabulary, merges, and marked tokens."""

    def __init__(self, definition: str):
        data = json.loads(definition)
        vocabulary, end = data["model"]["vocab"], data["model"]["end_of_word_suffix"]
        marked = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.tokens = {i: t for t, i in [*vocabulary.items(), *marked.items()]}
        self.marked = marked
        self.split_marked = regex.compile("(" + "|".join(map(regex.escape, marked)) + ")") if marked else None
        letters = byte_letters()
        self.inner = [vocabulary[x] for x in letters]
        self.final = [vocabulary[x + end] for x in letters]
        self.merges = {}
        for rank, pair in enumerate(data["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[vocabulary[left], vocabulary[right]] = (rank, vocabulary[left + right])
        self.ranks = {pair: rank for pair, (rank, _) in self.merges.items()}
        self.joined = [joined for _, joined in self.merges.values()]

    def merge(self, word: str) -> tuple[int, ...]:
        """Token ids of one word: always join the pair of the lowest rank, the leftmost first."""
        raw = word.encode("utf-8", "replace")
        ids = [self.inner[b] for b in raw[:-1]] + [self.final[raw[-1]]]
        return self.merge_short(ids) if len(ids) <= SHORT_WORD else self.merge_long(ids)

    def merge_short(self, ids: list[int]) -> tuple[int, ...]:
        rank_of, none = self.ranks.get, len(self.joined)
        ranks = [rank_of(pair, none) for pair in zip(ids, ids[1:])]
        while ranks and (least := min(ranks)) < none:
            i = ranks.index(least)
            ids[i:i + 2] = [self.joined[least]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank_of((ids[i - 1], ids[i]), none)
            if i < len(ranks):
                ranks[i] = rank_of((ids[i], ids[i + 1]), none)
        return tuple(ids)

    def merge_long(self, ids: list[int | None]) -> tuple[int, ...]:
        after = [*range(1, len(ids)), -1]
        before = [*range(-1, len(ids) - 1)]
        merges = self.merges
        queue = [(*merges[pair], i, pair) for i, pair in enumerate(zip(ids, ids[1:])) if pair in merges]
        heapq.heapify(queue)
        while queue:
            _, joined, i, pair = heapq.heappop(queue)
            j = after[i] if ids[i] is not None else -1
            if j < 0 or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j] = joined, None
            after[i] = k = after[j]
            if k >= 0:
                before[k] = i
            for left, right in ((before[i], i), (i, k)):
                if left >= 0 and right >= 0 and (pair := (ids[left], ids[right])) in merges:
                    heapq.heappush(queue, (*merges[pair], left, pair))
        return tuple(i for i in ids if i is not None)

    def words(self, text: str) -> list[str]:
        """The text's words in order; a marked token stands for itself."""
        found = []
        for piece in self.split_marked.split(text) if self.split_marked else [text]:
            if piece in self.marked:
                found.append(piece)
            elif piece:
                # A capital sigma becomes the same small letter everywhere in a word.
                piece, pattern = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower(), WORD
                if not within_latin_1(piece):
                    new, split, lower = for_new_letters()
                    if new.search(piece):
                        piece, pattern = piece.translate(lower), split
                found += pattern.findall(piece)
        return found


def compile_lexicon(entries: dict[str, tuple[int, ...]]) -> bytes:
    """The automaton of ``entries`` (word to token ids) as one block of 32-bit integers.

    Words are added in byte order; a finished state that equals an earlier one is replaced
    by it, which keeps the automaton minimal.  Each edge holds the number of words that sort
    before those behind it, so the sum along a path is the word's position.
    """
    words = sorted((w.encode("utf-8"), ids) for w, ids in entries.items() if w)
    known: dict[tuple, int] = {}
    states: list[tuple[bool, tuple, int]] = []

    def finish(final: bool, edges: list[tuple[int, int]]) -> int:
        signature = (final, tuple(edges))
        if signature not in known:
            known[signature] = len(states)
            states.append((final, signature[1], final + sum(states[target][2] for _, target in edges)))
        return known[signature]

    path: list[list] = [[False, []]]
    last = b""
    for word, _ in words:
        shared = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        while len(path) > shared + 1:
            done = finish(*path.pop())
            path[-1][1].append((last[len(path) - 1], done))
        path += [[False, []] for _ in range(len(word) - shared)]
        path[-1][0] = True
        last = word
    while len(path) > 1:
        done = finish(*path.pop())
        path[-1][1].append((last[len(path) - 1], done))
    root = finish(*path.pop())

    edges = []
    for number, (final, out, _) in enumerate(states):
        skipped = int(final)
        for label, target in out:
            edges.append((number * 256 + label, target, skipped))
            skipped += states[target][2]
    table = np.array(edges, np.int32).reshape(-1, 3)
    final = np.array([state[0] for state in states], np.int32)
    starts = np.cumsum([0, *(len(ids) for _, ids in words)])
    ids = np.array([i for _, found in words for i in found], np.int32)
    head = [root, len(table), len(final), len(words), len(ids), max((len(w) for w, _ in words), default=0)]
    return b"".join(np.ascontiguousarray(x, np.int32).tobytes() for x in (head, table.T, final, starts, ids))


class Lexicon:
    """A memory-mapped file of :func:`compile_lexicon`; looks up many words at once."""

    def __init__(self, path: str):
        data = np.memmap(path, np.int32, "r")
        self.root, edges, states, words, ids, self.longest = map(int, data[:6])
        cuts = np.cumsum([6, edges, edges, edges, states, words + 1, ids])
        self.keys, self.targets, self.skipped, self.final, self.starts, self.ids = (
            data[a:b] for a, b in zip(cuts, cuts[1:]))

    def find(self, words: list[str]) -> list[tuple[int, ...] | None]:
        """Token ids of each word, or None where the lexicon lacks it."""
        if not len(self.keys) or not words:
            return [None] * len(words)
        raw = [w.encode("utf-8", "replace") for w in words]
        lengths = np.array([len(w) for w in raw])
        letters = np.zeros((len(raw), self.longest), np.uint8)
        fits = np.flatnonzero(lengths <= self.longest)
        flat = np.frombuffer(b"".join(raw[i] for i in fits), np.uint8)
        letters[np.repeat(fits, lengths[fits]),
                np.arange(len(flat)) - np.repeat(np.cumsum(lengths[fits]) - lengths[fits], lengths[fits])] = flat
        state, position, alive = np.full(len(raw), self.root), np.zeros(len(raw), np.int64), lengths <= self.longest
        for depth in range(self.longest):
            at = np.flatnonzero(alive & (lengths > depth))
            if not len(at):
                break
            key = (state[at] * 256 + letters[at, depth]).astype(np.int32)
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            good = self.keys[edge] == key
            alive[at[~good]] = False
            at, edge = at[good], edge[good]
            state[at] = self.targets[edge]
            position[at] += self.skipped[edge]
        alive &= self.final[state] == 1
        position[~alive] = 0
        a, b = self.starts[position].tolist(), self.starts[position + 1].tolist()
        return [tuple(self.ids[x:y].tolist()) if ok else None for ok, x, y in zip(alive.tolist(), a, b)]


def frequent_words(texts: DataFrame, text_col: str = "text", count: int = LEXICON_WORDS) -> list[str]:
    """The most frequent runs of letters over all texts, lower-cased: ``count`` of them at most.

    How often a word must occur follows from how many words occur how often.  Only the words
    that do are sent to the driver; of equally frequent ones all are taken or none.
    """
    words = texts.select(F.explode(F.regexp_extract_all(F.lower(text_col), F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
    counted = cut(words.groupBy("word").agg(F.count("*").alias("times")).where("times > 1"))
    least = taken = 0
    for row in counted.groupBy("times").count().orderBy(F.desc("times")).toLocalIterator():
        taken += row["count"]
        if taken > count:
            break
        least = row["times"]
    return [row["word"] for row in counted.where(F.col("times") >= least).select("word").collect()] if least else []


class Encoder:
    """What a task needs to encode: the rules, the lexicon, and the words it has met.

    It remembers ``show(token ids)`` of each word, so what is made of a word's ids is made once.
    """

    def __init__(self, definition: str, lexicon_file: str, show: Callable[[WordBpe, tuple[int, ...]], object]):
        self.bpe = WordBpe(definition)
        self.lexicon = Lexicon(SparkFiles.get(lexicon_file))
        self.show = show
        self.known: dict[str, object] = {}

    def encode(self, texts: Iterable[str | None]) -> Iterator[list]:
        """What is remembered of each word, for all words of each text in order."""
        split = [self.bpe.words(text or "") for text in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        if not self.known:
            self.known = {token: self.show(self.bpe, (i,)) for token, i in self.bpe.marked.items()}
        new = list(set().union(*split).difference(self.known))
        for word, ids in zip(new, self.lexicon.find(new)):
            self.known[word] = self.show(self.bpe, ids or self.bpe.merge(word))
        for words in split:
            yield list(map(self.known.__getitem__, words))


class Codec:
    """Encodes and decodes the texts of a table with one tokenizer file."""

    def __init__(self, spark: SparkSession, tokenizer_path: str, words: list[str]):
        with open(tokenizer_path, encoding="utf-8") as file:
            definition = file.read()
        bpe = WordBpe(definition)
        # A word counts only if the splitting rules leave it whole.
        entries = {w: bpe.merge(w) for w in words if bpe.words(w) == [w]}
        self.file = share_file(spark, compile_lexicon(entries), "lexicon")
        self.definition = spark.sparkContext.broadcast(definition)

    def encode(self, texts: DataFrame, id_col: str, text_col: str = "text") -> DataFrame:
        """``id_col`` and ``token_ids`` of every row; a null or empty text has no tokens."""
        definition, file = self.definition, self.file

        def run(batches):
            encoder = Encoder(definition.value, file, lambda bpe, ids: ids)
            for batch in slices(batches):
                ids = pa.array([list(chain.from_iterable(words)) for words in encoder.encode(batch.column(1).to_pylist())],
                               pa.list_(pa.int32()))
                yield pa.record_batch([batch.column(0), ids], ["id", "token_ids"])

        kind = texts.schema[id_col].dataType.simpleString()
        return (texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                .mapInArrow(run, f"id {kind}, token_ids array<int>").withColumnRenamed("id", id_col))

    def decode(self, encoded: DataFrame, id_col: str, ids_col: str = "token_ids") -> DataFrame:
        """``id_col`` and ``text``: the tokens' strings, joined by single blanks."""
        definition = self.definition

        def run(batches):
            tokens = WordBpe(definition.value).tokens
            for batch in slices(batches):
                texts = [" ".join([tokens[i] for i in ids or []]) for ids in batch.column(1).to_pylist()]
                yield pa.record_batch([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])

        kind = encoded.schema[id_col].dataType.simpleString()
        return (encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
                .mapInArrow(run, f"id {kind}, text string").withColumnRenamed("id", id_col))

    def round_trip(self, texts: DataFrame, id_col: str, text_col: str = "text") -> DataFrame:
        """Encode and decode every text in one pass, and return digests of both results.

        Columns: ``id_col``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by
        blanks) and ``decoded_sha256``.  A null text counts as empty; repeated rows give
        repeated results.
        """
        definition, file = self.definition, self.file

        def run(batches):
            encoder = Encoder(definition.value, file, lambda bpe, ids: (
                len(ids), " ".join(map(str, ids)), " ".join([bpe.tokens[i] for i in ids])))
            digest = lambda strings: hashlib.sha256(" ".join(strings).encode("utf-8")).hexdigest()
            count, coded_word, decoded_word = map(itemgetter, range(3))
            for batch in slices(batches):
                rows = [(sum(map(count, words)), digest(map(coded_word, words)), digest(map(decoded_word, words)))
                        for words in encoder.encode(batch.column(1).to_pylist())]
                counts, coded, decoded = zip(*rows)
                yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64()), pa.array(coded), pa.array(decoded)],
                                      ["id", "n_tokens", "ids_sha256", "decoded_sha256"])

        kind = texts.schema[id_col].dataType.simpleString()
        return (texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                .mapInArrow(run, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
                .withColumnRenamed("id", id_col))


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Encode and decode all documents; digests show that ids and texts equal another encoder's.

    ``tokenizer_path`` defaults to the word-level vocabulary in the folder TOKENIZER_DIR.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents = read(spark, tables_dir, "documents")
    return Codec(spark, path, frequent_words(documents)).round_trip(documents, "doc_id")
