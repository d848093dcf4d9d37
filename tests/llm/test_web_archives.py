"""Archives are compared with what went into them, and with archives that another writer made."""

import gzip
import hashlib
import json
from base64 import b32encode

import pytest

from tessera.llm import web_archives

SCHEMA = "page_id long, url string, html string, digest string, archive int"
# Made-up pages: copies, empty and null ones, an address with a line end, a long page, a repeated row.
PAGES = [
    (7, "https://a.example/1", "<p>one</p>"), (3, "https://b.example/2", "<p>one</p>"), (9, None, "<p>one</p>"),
    (4, "https://a.example/x\r\ny", ""), (5, "https://a.example/3", None), (6, "https://ä.example/ö", "WARC/1.1\r\n\r\n" * 3),
    (8, "https://a.example/4", "ß" * 300_000), (11, "u", "twice"), (11, "u", "twice"),
]


def digest(text):
    return b32encode(hashlib.sha1(text.encode()).digest()).decode()


@pytest.fixture()
def pages(spark):
    return spark.createDataFrame([(*page, "mine", 1) for page in PAGES], SCHEMA).repartition(3)


def test_every_page_comes_back(spark, pages, scratch):
    whole = web_archives.write_archives(pages, "page_id", scratch)
    found = web_archives.read_records(web_archives.with_members(whole, scratch)).toPandas()
    texts = {page_id: html or "" for page_id, _, html in PAGES}
    first = {text: min(i for i, other in texts.items() if other == text) for text in texts.values()}
    assert sorted(found["record_id"]) == sorted(f"<urn:page:{page[0]}>" for page in PAGES)
    for row in found.itertuples():
        page_id = int(row.record_id[10:-1])
        text = texts[page_id]
        repeats = first[text] != page_id
        assert (row.record_type, row.payload_digest, row.payload_bytes) == (
            "revisit" if repeats else "response", digest(text), len(text.encode()))
        assert row.refers_to == (f"<urn:page:{first[text]}>" if repeats else None)
        assert row.payload is None if repeats else bytes(row.payload).decode() == text
    assert set(found.loc[found["record_id"] == "<urn:page:4>", "target_uri"]) == {"https://a.example/x%0D%0Ay"}


def test_short_payloads_can_all_be_kept(pages, scratch):
    whole = web_archives.write_archives(pages, "page_id", scratch, least_bytes=1)
    found = web_archives.read_records(web_archives.with_members(whole, scratch), with_payload=False)
    kinds = {row["record_id"]: row["record_type"] for row in found.collect()}
    assert kinds["<urn:page:5>"] == "response" and kinds["<urn:page:7>"] == "revisit"


def test_each_record_can_be_read_alone(spark, pages, scratch):
    whole = web_archives.write_archives(pages.coalesce(1), "page_id", scratch)
    (before,), (after,) = whole.collect(), web_archives.with_members(whole, scratch).collect()
    assert (before["records"], before["bytes"]) == (after["records"], after["bytes"]) == (len(PAGES), before["bytes"])
    entries = [json.loads(line) for line in open(after["archive"] + ".index")]
    data = open(after["archive"], "rb").read()
    alone = [gzip.decompress(data[e["offset"]:e["offset"] + e["length"]]) for e in entries]
    assert all(record.startswith(b"WARC/1.1\r\n") for record in alone)
    # The records are those of the archive that was compressed as a whole.
    assert b"".join(alone) == gzip.open(before["archive"]).read()


def test_archives_of_other_writers(spark, scratch):
    # A made-up archive with a record that isn't a web page, in two members that part within a record.
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:x:1>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    path = f"{scratch}/other.warc.gz"
    with open(path, "wb") as file:
        file.write(gzip.compress(info * 2 + info[:30]) + gzip.compress(info[30:]))
    archives = spark.createDataFrame([(path,)], "archive string")
    found = web_archives.read_records(web_archives.with_members(archives, scratch)).collect()
    assert [(row["record_type"], bytes(row["payload"]), row["payload_digest"]) for row in found] == [("warcinfo", b"hello", None)] * 3
    with open(path, "wb") as file:
        file.write(gzip.compress(info[:-6]))
    with pytest.raises(Exception, match="ends within a record"):
        web_archives.with_members(archives, scratch)


def test_no_pages(spark, scratch):
    whole = web_archives.write_archives(spark.createDataFrame([], SCHEMA), "page_id", scratch)
    assert web_archives.read_records(web_archives.with_members(whole, scratch)).collect() == []


def test_pages_of_a_folder_of_tables(spark, test_data):
    found = web_archives.archived_pages(spark, f"{test_data}/odd").toPandas()
    pages = spark.read.parquet(f"{test_data}/odd/pages.parquet").toPandas()
    assert sorted(zip(found["page_id"], found["payload_bytes"], found["payload_digest"])) == sorted(
        (i, len((html or "").encode()), digest(html or "")) for i, html in zip(pages["page_id"], pages["html"]))
