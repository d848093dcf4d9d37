"""Queries over a whole folder of tables, with nulls, repeats and long texts, against plain Python."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm import languages, licenses, near_duplicates, secret_scan, sharding, vector_links, word_bpe

LOWER = {letter: letter + 32 for letter in range(65, 91)}
sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def root(test_data):
    return f"{test_data}/odd"


@pytest.fixture(scope="module")
def texts(spark, root):
    rows = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()
    return {row.doc_id: row.text or "" for row in rows}


def by_id(df):
    rows = df.collect()
    found = {row[0]: row for row in rows}
    assert len(found) == len(rows)
    return found


def components(nodes, links):
    """The smallest node that links lead to, for each node."""
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    root = {}
    for node in sorted(nodes):
        waiting = [node] * (node not in root)
        while waiting:
            root[at := waiting.pop()] = node
            waiting += [other for other in near[at] if other not in root]
    return root


def test_token_digests(spark, root, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    coded = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    assert {row[:4] for row in by_id(word_bpe.token_digests(spark, root)).values()} == {
        (i, len(e.ids), sha(" ".join(map(str, e.ids))), sha(tokenizer.decode(e.ids, skip_special_tokens=False)))
        for i, e in zip(texts, coded)}


def test_document_shards(spark, root, texts):
    found = by_id(sharding.document_shards(spark, root))
    assert {i: (row.size, row.text_crc32, row.law, row.grown_shard) for i, row in found.items()} == {
        i: (len(text.encode()) + 8, zlib.crc32(text.encode()), "bytes", None) for i, text in texts.items()}
    slots, held = defaultdict(list), Counter()
    for row in found.values():
        slots[row.shard].append(row.slot)
        held[row.shard] += row.size
    assert sorted(slots) == list(range(24)) and all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert max(held.values()) <= 1.01 * min(held.values())
    assert len({(texts[i], row.shard) for i, row in found.items()}) == len(set(texts.values()))


def test_document_languages(spark, root, texts):
    found = by_id(languages.document_languages(spark, root))
    told = {row.doc_id: row.lang for row in spark.read.parquet(f"{root}/documents.parquet").collect()}
    assert {i: row.held_out for i, row in found.items()} == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in texts}
    assert all(row.lang_pred == "und" for i, row in found.items() if not any(map(str.isalpha, texts[i])))
    judged = [row.lang_pred == told[i] for i, row in found.items() if row.held_out and told[i] and any(map(str.isalpha, texts[i]))]
    assert np.mean(judged) > 0.95 and {row.lang_pred for row in found.values()} <= {*told.values(), "und"}


def test_document_licenses(spark, root, texts):
    phrases = {("under", "the", "mit", "license"): "mit", ("apache", "license", "version", "2"): "apache-2", ("cc", "by", "nc"): "cc-by-nc"}
    found = by_id(licenses.document_licenses(spark, root))
    for i, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(LOWER))
        places = sorted((at, label) for phrase, label in phrases.items() for at in range(len(words))
                        if tuple(words[at:at + len(phrase)]) == phrase)
        row, labels = found[i], {label for _, label in places}
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (
            len(words), len(places), places[0][0] if places else None, places[-1][0] if places else None, ",".join(sorted(labels)))
        assert labels <= set(row.labels.split(",")) | {""} and row.labels == ",".join(sorted(set(row.labels.split(","))))


def test_document_secrets(spark, root, texts):
    kinds = [("assign", r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
             ("access", "(AKIA[A-Z0-9]+)", 20), ("hex", "([0-9a-f]+)", 24)]
    found = by_id(secret_scan.document_secrets(spark, root))
    for i, text in texts.items():
        spans = sorted((match.start(), order, f"{kind}:{match.start()}:{match.end()}") for order, (kind, pattern, least) in
                       enumerate(kinds) for match in re.finditer(pattern, text) if len(match[1]) >= least)
        counts, row = Counter(order for _, order, _ in spans), found[i]
        assert (row.n_assign, row.n_access, row.n_hex) == (counts[0], counts[1], counts[2])
        assert row.base_sha256 == sha(",".join(span for *_, span in spans))
        assert {span for *_, span in spans} <= set(row.spans.split(","))


def test_document_duplicates(spark, root, texts):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text.translate(LOWER))
        sets[i] = frozenset(zip(words, words[1:])) or frozenset([tuple(words)] if words else [])
    first = {}
    for i in sorted(sets):
        first.setdefault(sets[i], i)
    links = [(i, first[own]) for i, own in sets.items() if own]
    # Sets of too different sizes can't be alike, so each is compared with the next larger ones.
    kept = sorted((own for own in first if own), key=len)
    for at, own in enumerate(kept):
        for other in kept[at + 1:]:
            if 100 * len(own) < 80 * len(other):
                break
            if 100 * len(own & other) >= 80 * len(own | other):
                links.append((first[own], first[other]))
    root_of = components(sets, links)
    assert {i: (row.n_shingles, row.component_id, row.kept) for i, row in
            by_id(near_duplicates.document_duplicates(spark, root)).items()} == {
        i: (len(own), root_of[i], root_of[i] == i) for i, own in sets.items()}


def test_embedding_duplicates(spark, root):
    rows = {row.vec_id: row.embedding for row in spark.read.parquet(f"{root}/embeddings.parquet").collect()}
    usable = {i: np.array(v, float) for i, v in rows.items() if v and None not in v and np.isfinite(v).all() and any(v)}
    ids, units = list(usable), np.stack([v / np.linalg.norm(v) for v in usable.values()])
    links = [(ids[a], ids[b]) for a, b in np.argwhere(np.triu(units @ units.T >= 0.95, 1))]
    counts, root_of = Counter(i for pair in links for i in pair), components(rows, links)
    assert {i: tuple(row[1:4]) for i, row in by_id(vector_links.embedding_duplicates(spark, root)).items()} == {
        i: (counts[i], root_of[i], root_of[i] == i) for i in rows}
