"""Operators that read one text at a time: encoding, digests, languages, licenses, page text."""

import os
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tessera.llm import fingerprints, languages, licenses, page_text, word_bpe

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made-up texts with marked tokens, capitals without a small twin, accents and odd blanks.
ODD_TEXTS = ["", " ", "a", "It's HERE<|endoftext|>now", "ΣΑΣ İx ǅ é é", "x" * 3_000, "12 34!!??　\x85tab\t", "🙂 naïve—test"]


@pytest.fixture(scope="module")
def bpe():
    with open(VOCABULARY, encoding="utf-8") as file:
        return word_bpe.WordBpe(file.read())


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(VOCABULARY)
    found.no_truncation()
    found.no_padding()
    return found


def encode(bpe, text):
    return [i for w in bpe.words(text) for i in ([bpe.marked[w]] if w in bpe.marked else bpe.merge(w))]


@settings(max_examples=300, deadline=None)
@given(text=st.text(alphabet="abcdeNRST' éßΣΩ12!?<|>\n\t", max_size=60))
def test_merging_equals_the_tokenizers_library(bpe, tokenizer, text):
    assert encode(bpe, text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_every_code_point_equals_the_tokenizers_library(bpe, tokenizer):
    points = [chr(i) for i in range(0x110000) if not 0xD800 <= i < 0xE000]
    texts = [" ".join(f"a{c}b !{c}1" for c in points[at:at + 64]) for at in range(0, len(points), 64)]
    for text, coded in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False)):
        assert encode(bpe, text) == coded.ids


def test_words_for_the_lexicon(spark):
    texts = spark.createDataFrame([("a a a a b b b c c",), ("d d e",), (None,)], "text string")
    assert sorted(word_bpe.frequent_words(texts, count=4)) == ["a", "b", "c", "d"]
    # Equally frequent words are taken together or not at all.
    assert sorted(word_bpe.frequent_words(texts, count=3)) == ["a", "b"]
    assert word_bpe.frequent_words(texts.limit(0)) == []


def test_long_words_merge_like_short_ones(bpe):
    for word in ("the", "thethe" * 30, "a"):
        ids = [bpe.inner[b] for b in word.encode()[:-1]] + [bpe.final[word.encode()[-1]]]
        assert bpe.merge_long(list(ids)) == bpe.merge_short(list(ids))


def test_lexicon_gives_exactly_its_entries(bpe, tmp_path):
    entries = {w: bpe.merge(w) for w in ["the", "then", "a", "antenna", "ante", "été", "zoo"]}
    path = tmp_path / "lexicon"
    path.write_bytes(word_bpe.compile_lexicon(entries))
    asked = [*entries, "th", "thena", "zo", "x" * 99]
    assert word_bpe.Lexicon(str(path)).find(asked) == [entries.get(w) for w in asked]
    path.write_bytes(word_bpe.compile_lexicon({}))
    assert word_bpe.Lexicon(str(path)).find(["a"]) == [None]


def test_encode_then_decode(spark, tokenizer):
    rows = [(i, text) for i, text in enumerate([None, *ODD_TEXTS, *ODD_TEXTS])]
    texts = spark.createDataFrame(rows, "id long, text string")
    codec = word_bpe.Codec(spark, VOCABULARY, word_bpe.frequent_words(texts))
    encoded = codec.encode(texts, "id")
    ids = {row.id: row.token_ids for row in encoded.collect()}
    decoded = {row.id: row.text for row in codec.decode(encoded, "id").collect()}
    for i, text in rows:
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert ids[i] == expected
        assert decoded[i] == tokenizer.decode(expected, skip_special_tokens=False)
    assert codec.round_trip(texts.limit(0), "id").count() == 0


def test_digests_of_equal_near_and_other_texts():
    text = " ".join(f"word{i * 7919 % 1000}" for i in range(400))
    edited = text.replace("word7", "changed")
    other = " ".join(f"thing{i * 104729 % 1000}" for i in range(400))
    mark = fingerprints.digest(text)
    assert fingerprints.likeness(mark, fingerprints.digest(text)) == 1.0
    assert 0 <= fingerprints.likeness(mark, fingerprints.digest(other)) < fingerprints.likeness(mark, fingerprints.digest(edited)) < 1
    assert fingerprints.likeness(fingerprints.digest(""), fingerprints.digest("")) == 1.0


def test_fingerprints_of_a_table(spark):
    rows = spark.createDataFrame([(1, "abc", "x"), (2, None, "x"), (2, None, "x"), (3, "é" * 700_000, "x")], "id long, text string, fingerprint string")
    found = sorted((row.id, row.fingerprint) for row in fingerprints.fingerprints(rows, "id").collect())
    assert found == [(1, fingerprints.digest("abc")), *[(2, fingerprints.digest(""))] * 2, (3, fingerprints.digest("é" * 700_000))]
    assert fingerprints.fingerprints(rows.limit(0), "id").collect() == []


def test_languages_of_held_out_texts(spark):
    # Made-up sentences from small vocabularies.
    words = {"en": "the house and water with thing over", "de": "das haus und wasser mit dinge über"}
    rows = [(i, " ".join(w[(i * j) % 7] for j in range(1, 12)), lang)
            for lang, line in words.items() for w in [line.split()] for i in range(40)]
    filters = languages.learn(spark.createDataFrame([*rows, (999, None, "en"), (998, "x", None)], "id long, text string, lang string"), "id")
    assert filters.predict("with the water over the house")[0] == "en"
    assert filters.predict("mit dinge und das wasser")[0] == "de"
    for nothing in (None, "", "123 !?"):
        assert filters.predict(nothing) == ("und", 0.0)
    empty = languages.learn(spark.createDataFrame([], "id long, text string, lang string"), "id")
    assert empty.predict("the house") == ("und", 0.0)


def test_license_places_and_notices(spark):
    rows = [
        (1, "Released UNDER the\nMIT-License. Again: under the mit license"),
        (2, "the license of mit stands under review"),
        (3, "CC BY-NC and Apache License, Version 2.0"),
        (4, None), (5, ""),
        (6, "so. " * 500 + "Redistribution and use in source or binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ]
    found = {row.id: row for row in licenses.scan(spark.createDataFrame(rows, "id long, text string"), "id").collect()}
    places = {i: [(m.label, m.first_word) for m in row.matches if m.phrase] for i, row in found.items()}
    assert places == {1: [("mit", 1), ("mit", 6)], 2: [], 3: [("cc-by-nc", 0), ("apache-2", 4)], 4: [], 5: [], 6: []}
    assert found[4].n_words == found[5].n_words == 0
    assert {m.label for m in found[6].matches} == {"bsd"}


def test_license_blocks_equal_brute_force():
    """Every block that shares enough words with a template is found, and no other."""
    draw = random.Random(3)
    words = [f"w{i}".encode() for i in range(40)]
    templates = [licenses.Template(f"t{i}", tuple(draw.choices(words, k=draw.randint(4, 12))), 0.7, False) for i in range(12)]
    counts = Counter({word: draw.randint(0, 50) for word in words})
    matcher = licenses.Matcher(templates, counts)
    for _ in range(60):
        text = draw.choices(words, k=draw.randint(0, 60))
        expected = []
        for template in templates:
            size, own = len(template.words), set(template.words)
            for start in range(0, len(text), size):
                held = text[start:start + 2 * size]
                if len(own & set(held)) >= 0.7 * len(own) - 1e-9:
                    expected.append((template.label, start, len(own & set(held)) / len(own)))
        assert sorted((label, start, share) for label, _, start, _, share in matcher.find(text)) == sorted(expected)


def test_whole_license_texts(spark):
    text = licenses.license_texts.ISC.replace("author", "owner").lower()
    (row,) = licenses.scan(spark.createDataFrame([(1, "Some code. " * 50 + text)], "id long, text string"), "id").collect()
    assert {match.label for match in row.matches} == {"isc"}


PAGE = """<html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
<div class="menu"><a href="/">Home</a></div>%s<div id="comments"><p>Nice!</p></div><footer>&copy; site</footer>"""


def test_marked_articles():
    page = PAGE % "<article><header><h1>A &amp; B</h1></header><p>One <b>two\n three<br>four<p>five</article>"
    lines = page_text.lines_of(page)
    assert page_text.main_text(lines, lines) == "A & B\nOne two three four\nfive"
    assert page_text.main_text(page_text.lines_of(None), []) == ""


def test_lines_shared_with_the_nearest_page_go(spark):
    page = lambda *own: PAGE % ("<div>All our news</div>" + "".join(f"<p>{x}</p>" for x in own) + "<div>Call us today</div>")
    rows = [(1, "http://a.org/x/1", page("Rain is expected in the north", "Winds stay weak")),
            (2, "http://a.org/x/2", page("The match ended without a goal", "Both sides are content")),
            (3, "http://b.org/x/1", page("Only page of its site")), (4, None, None), (5, "http://b.org/none", "")]
    found = {row.id: row.text for row in page_text.extract(
        spark.createDataFrame(rows, "id long, url string, html string"), "id").collect()}
    assert found[1] == "Rain is expected in the north\nWinds stay weak"
    assert found[2] == "The match ended without a goal\nBoth sides are content"
    assert found[3] == "All our news\nOnly page of its site\nCall us today"
    assert found[4] == found[5] == ""


@pytest.mark.parametrize("wrapper", ["layout with-sidebar", "no-sidebar", "modal", "search page"])
def test_wrappers_of_an_article_and_its_header_stay(wrapper):
    page = PAGE % f"""<div class="{wrapper}"><div class="sidebar">Other news</div><article><div class="entry-header">Title</div>
        <p>Text</p><div class="comment-list"><p>Nice</p></div><form>Search</form><article class="comment">Good</article></article></div>"""
    assert page_text.main_text(page_text.lines_of(page)) == "Title\nText"


def test_doubtful_parts_of_an_article_go_if_the_site_repeats_them(spark):
    page = lambda *own: PAGE % ("<article><div class='entry-header'>%s</div><p>Quote</p><p>%s</p><div class='post-share-hint'>Tell friends</div></article>" % own)
    rows = [(i, f"http://a.org/{i}", page(f"Title {i}", f"Text {i}")) for i in range(4)]
    found = page_text.extract(spark.createDataFrame(rows, "id long, url string, html string"), "id").collect()
    assert {row.id: row.text for row in found} == {i: f"Title {i}\nQuote\nText {i}" for i in range(4)}


def test_copies_keep_their_text_and_short_articles_lose_long_notices(spark):
    notices = "<div>%s</div><div>%s</div>" % ("We use your data for many things " * 9, "Call us today " * 9)
    page = lambda own: PAGE % (notices + f"<p>{own}</p>")
    rows = [(1, "http://a.org/1", page("Rain")), (2, "http://a.org/2", page("Snow")), (3, "http://a.org/3", page("Snow")),
            (4, "http://a.org/4", page("Wind")), (4, "http://a.org/4", page("Wind")), (5, "http://a.org/5", page("Hail")),
            (6, "http://b.org/1", "<p>Alone</p>"), (7, "http://b.org/1", "<p>Alone</p>")]
    pages = spark.createDataFrame([(*row, "mine", 0) for row in rows], "id long, url string, html string, text string, role int")
    found = sorted((row.id, row.text) for row in page_text.extract(pages, "id").collect())
    assert found == [(1, "Rain"), (2, "Snow"), (3, "Snow"), (4, "Wind"), (4, "Wind"), (5, "Hail"), (6, "Alone"), (7, "Alone")]
    assert page_text.extract(pages.limit(0), "id").collect() == []


@settings(max_examples=200, deadline=None)
@given(a=st.lists(st.sampled_from("abcd"), max_size=12), b=st.lists(st.sampled_from("abcd"), max_size=12))
def test_shared_lines_are_a_longest_common_subsequence(a, b):
    longest = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            longest[i + 1][j + 1] = longest[i][j] + 1 if x == y else max(longest[i][j + 1], longest[i + 1][j])
    # At once, and divided until nothing is left to divide.
    for table in (1 << 26, 1):
        found = [a[i] for i in sorted(page_text.shared_lines(a, b, table))]
        rest = iter(b)
        assert len(found) == longest[-1][-1] and all(x in rest for x in found)
