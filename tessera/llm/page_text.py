"""Main text of web pages, by markup and by comparison with the nearest pages of the same site.

Pages are ordered by host and path, so a page's neighbours are those with the nearest
addresses.  The lines of a page are aligned with those of the nearer neighbour by their
longest common subsequence.  Lines that both share, and that the neighbour on the other side
has too, come from the site and not from the page, and go.

Markup narrows down what is compared.  Elements that hold menus, adverts, forms and the like
never count.  Where a page marks its article, only the article counts, and of its lines only
those in elements of doubtful purpose are compared: sites quote the same passage in several
articles.
"""

from __future__ import annotations

import html
import os.path
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import deal_in_order, read, slices

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>""", re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Elements whose whole content isn't text of the page.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "math", "object"}
HIDDEN = RAW | {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu"}
# Elements that begin and end a block of text.
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "dd", "details", "dialog", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr", "html", "li",
    "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
# Blocks that people leave open, and elements that have no end.
OPEN = {"p", "li", "dd", "dt", "td", "th", "tr", "hr", "body", "html"}
# Words in class names, ids and roles that tell that an element isn't part of the text, and
# words that say nothing about it.
FURNITURE = re.compile(r"""(?x)ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|alert|popup|modal
    |menu|nav|navbar|navigation|breadcrumbs?|sidebar|complementary|footer|header|masthead|contentinfo|search
    |comments?|replies|disqus|respond|share|sharing|social|related|recommended|newsletter|subscribe|signup|login""", re.I)
NEUTRAL = re.compile(r"(?x)site|page|side|bar|top|bottom|left|right|list|item|items|box|area|block|slot|unit|section|widget|links"
                     r"|buttons?|form|wrapper|container|inner|outer|main|global|primary|secondary|\d*", re.I)


def purpose(told: str, in_article: bool) -> int:
    """What an element's class names, id and role say: 2 for furniture, 1 for a doubt, 0 for text.

    A name counts as a whole.  ``site-footer`` is furniture, but ``with-sidebar`` and
    ``entry-header`` only raise a doubt.  So does the header of an article.
    """
    found = 0
    for name in told.lower().replace("side-bar", "sidebar").split():
        parts = re.split(r"[-_]+", name)
        named = [part for part in parts if FURNITURE.fullmatch(part)]
        if named:
            sure = all(part in named or NEUTRAL.fullmatch(part) for part in parts)
            found = max(found, 2 if sure and not (in_article and named == ["header"]) else 1)
    return found


class Line(NamedTuple):
    text: str
    in_article: bool
    # In an element of doubtful purpose within the article, or nothing but links.
    doubtful: bool
    # In an element outside the article that looks like furniture, but may hold the article.
    wrapped: bool


def lines_of(page: str | None) -> list[Line]:
    """The page's blocks of text in order, without those in elements of no interest."""
    page = page or ""
    lines: list[Line] = []
    parts: list[str] = []
    # Open elements that matter: name, then whether hidden, in an article, doubtful, wrapped.
    stack: list[tuple[str, bool, bool, bool, bool]] = []
    hidden = in_article = doubtful = wrapped = False
    links = plain = 0

    def end_block() -> None:
        nonlocal links, plain
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            lines.append(Line(text, in_article, doubtful or links > 0 and not plain, wrapped))
        parts.clear()
        links = plain = 0

    def add(text: str) -> None:
        nonlocal links, plain
        if text and not hidden:
            parts.append(text)
            if not text.isspace():
                links, plain = links + in_link, plain + (not in_link)

    at, in_link = 0, False
    while match := TOKEN.search(page, at):
        add(page[at:match.start()])
        at = match.end()
        closing, name, attributes = match[1], (match[2] or "").lower(), match[3] or ""
        if not name:
            continue
        if name in RAW and not closing:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name == "a":
            in_link = not closing
        elif name == "br":
            add(" ")
        elif name in BLOCKS or name in HIDDEN:
            end_block()
            if name in OPEN or attributes.endswith("/"):
                continue
            if closing:
                depth = next((i for i in reversed(range(len(stack))) if stack[i][0] == name), None)
                if depth is not None:
                    del stack[depth:]
            else:
                told = " ".join(filter(None, (x for found in ATTRIBUTE.findall(attributes) for x in found[1:])))
                if name in ("article", "main") or "articlebody" in attributes.lower():
                    # Comments and teasers are often articles of their own.
                    aside = name == "article" and re.search(r"comment|teaser|related", told, re.I)
                    stack.append((name, hidden or bool(aside), True, doubtful, wrapped))
                else:
                    says = purpose(told, in_article)
                    around = not in_article and (says == 2 or name in ("form", "header"))
                    out = name in HIDDEN and (in_article or name != "form") or in_article and says == 2
                    stack.append((name, hidden or out, in_article, doubtful or in_article and says == 1, wrapped or around))
            _, hidden, in_article, doubtful, wrapped = stack[-1] if stack else ("", False, False, False, False)
            in_link = False
    add(page[at:])
    end_block()
    return lines


def rows_of(held: list[str], others: list[str]) -> Iterator[int]:
    """For each beginning of ``held``, how its longest common subsequence with ``others`` grows.

    Each bit of a row stands for a line of ``others``, so a row costs a few long-integer
    steps.  The zeros in a row's lowest bits count how long the subsequence is there.
    """
    places: dict[str, int] = {}
    for i, line in enumerate(others):
        places[line] = places.get(line, 0) | 1 << i
    row = full = (1 << len(others)) - 1
    yield row
    for line in held:
        hit = row & places.get(line, 0)
        row = ((row + hit) | (row - hit)) & full
        yield row


def lengths(held: list[str], others: list[str]) -> np.ndarray:
    """Length of the longest common subsequence of ``held`` and each beginning of ``others``."""
    *_, row = rows_of(held, others)
    bits = np.unpackbits(np.frombuffer(row.to_bytes(len(others) // 8 + 1, "little"), np.uint8), bitorder="little")
    return np.concatenate([[0], np.cumsum(1 - bits[:len(others)].astype(np.int64))])


def shared_lines(lines: list[str], others: list[str], table: int = 1 << 26) -> set[int]:
    """Positions in ``lines`` of a longest common subsequence with ``others``.

    Texts whose rows would take more than ``table`` bits are divided where the best
    subsequences of both halves meet, so memory grows with their lines and not with the
    square.
    """
    both = set(lines) & set(others)
    found: set[int] = set()
    parts = [([i for i, line in enumerate(lines) if line in both], [line for line in others if line in both])]
    while parts:
        places, others = parts.pop()
        held = [lines[i] for i in places]
        if len(held) > 1 and len(held) * len(others) > table:
            half = len(held) // 2
            end = int(np.argmax(lengths(held[:half], others) + lengths(held[half:][::-1], others[::-1])[::-1]))
            parts += [(places[:half], others[:end]), (places[half:], others[end:])]
            continue
        rows, end = list(rows_of(held, others)), len(others)
        for number in range(len(held), 0, -1):
            while end and rows[number] >> (end - 1) & 1:
                end -= 1
            if not end:
                break
            mask = (1 << end) - 1
            if (~rows[number] & mask).bit_count() > (~rows[number - 1] & mask).bit_count():
                found.add(places[number - 1])
                end -= 1
    return found


def from_site(lines: list[str], nearest: list[str], other: list[str] | None) -> set[int]:
    """Positions of the lines that come from the site: those that a page shares with both its neighbours.

    A copy of the page on one side then takes nothing away, as the page on the other side
    lacks its text.  The first and last page of a site have one neighbour; it decides alone.
    Where neighbours have nothing but the page's own lines, no difference can be seen.
    """
    shared = shared_lines(lines, nearest)
    if other is not None:
        held = set(other)
        shared = {i for i in shared if lines[i] in held}
    return shared if len(shared) < len(lines) else set()


def main_text(lines: list[Line], nearest: list[Line] = (), other: list[Line] | None = None) -> str:
    """The article of a page, given its lines and those of the nearest pages of its site."""
    marked = [line for line in lines if line.in_article]
    # An element that looks like furniture may be wrapped around the whole article.
    article = [line for line in marked if not line.wrapped] or marked
    own = article or [line for line in lines if not line.wrapped and not line.doubtful]
    if article and not any(line.doubtful for line in article):
        return "\n".join(line.text for line in own)
    texts = lambda some: [line.text for line in some]
    shared = from_site(texts(own), texts(nearest), None if other is None else texts(other))
    return "\n".join(line.text for i, line in enumerate(own) if i not in shared or article and not line.doubtful)


def nearer(path: str, before: str | None, after: str | None) -> int:
    """Which of two paths shares the longer beginning with ``path``: -1, 1, or 0 if there is none."""
    if before is None and after is None:
        return 0
    shared = [-1 if other is None else len(os.path.commonprefix([path, other])) for other in (before, after)]
    return -1 if shared[0] >= shared[1] else 1


def compare_neighbours(batches):
    """For pages in order of their address, with neighbours at both ends: the main text of each."""

    def page(row):
        key, page_id, url, content, role = row
        host, path, _ = key.rsplit(" ", 2)
        return host, path, role, page_id, url, lines_of(content)

    def finish(before, this, after):
        near = [other if other and other[0] == this[0] else None for other in (before, after)]
        side = nearer(this[1], *(other and other[1] for other in near))
        nearest, other = (near if side < 0 else near[::-1]) if side else (None, None)
        text = main_text(this[5], nearest[5] if nearest else [], other and other[5])
        return this[3], this[4], text, len(text)

    before = this = None
    rows: list[tuple] = []
    for batch in slices(batches):
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            after = page(row)
            if this and this[2] == 0:
                rows.append(finish(before, this, after))
            before, this = this, after
        if rows:
            yield as_batch(rows)
            rows = []
    if this and this[2] == 0:
        yield as_batch([finish(before, this, None)])


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = (pa.array(column, kind) for column, kind in
               zip(zip(*rows), (pa.int64(), pa.string(), pa.string(), pa.int64())))
    return pa.record_batch(list(columns), ["id", "url", "text", "n_chars"])


def extract(pages: DataFrame, id_col: str, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id_col``, ``url``, ``text`` and ``n_chars`` (code points) of the main text of every page.

    Blocks are joined by line ends.  A null or empty page has an empty text.  Pages without
    an address count as one site.  Ids must be whole numbers.
    """
    url = F.coalesce(url_col, F.lit(""))
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#\s]*)", 1))
    path = F.regexp_replace(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^?#]*)", 1), r"\s", "+")
    key = F.concat_ws(" ", host, path, F.lpad(F.col(id_col).cast("string"), 20, "0"))
    rows = pages.select(key.alias("key"), F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    return (deal_in_order(rows, "key", before=True, after=True)
            .mapInArrow(compare_neighbours, "id long, url string, text string, n_chars long")
            .withColumnRenamed("id", id_col))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract(read(spark, tables_dir, "pages"), "page_id")
