"""Web archives in WARC format whose records can be read one by one.

A crawler that compresses a whole archive as one gzip stream leaves a file that can only be
read from its beginning.  :func:`with_members` inflates such a stream once, rewrites every
record as a gzip member of its own, and writes an index of the members' offsets beside the
archive.  From then on any record can be read alone, and many tasks can share one archive.

Tasks write straight to a folder that all executors reach: a mounted path or a store that
pyarrow knows (hdfs, s3, gs, abfs).  Each attempt of a task writes files of its own, and only
those of the attempts that Spark accepted are named in the returned tables, so a lost
executor leaves at most files that nobody reads.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import islice
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read, slices
from tessera.operators.joins import sized_for_broadcast
from tessera.operators.lineage import cut
from tessera.session import run_folder

# Bytes of records after which a task begins another archive, as crawlers do.
ARCHIVE_BYTES = 1 << 30
# Bytes of records that one task reads through an index, about, and the part of an archive that
# isn't divided further.
TASK_BYTES, SPAN = 32 << 20, 4 << 20
CHUNK = 1 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"

ARCHIVES = "archive string, records long, bytes long"
RECORDS = ("record_id string, record_type string, target_uri string, payload_digest string, payload_bytes long, "
           "refers_to string, payload binary")


def place(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path, and the path in it."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def head_of(fields: dict[str, object]) -> bytes:
    """A record's header lines; fields without a value are left out."""
    # A line end or blank in an address would begin a new field.
    clean = lambda value: re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", str(value))
    lines = [f"{name}: {value if name == 'Content-Type' else clean(value)}" for name, value in fields.items()
             if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode("utf-8", "replace")


def fields_of(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """The next record's header as written and by lower-case field name; None at the end."""
    line = stream.readline()
    while line and not line.strip():
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"no record begins with {line[:40]!r}")
    lines = [line]
    while lines[-1].strip():
        lines.append(stream.readline())
    if not lines[-1]:
        raise ValueError("the archive ends within a record's header")
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines[1:-1])
    return b"".join(lines), {name.strip().lower(): value.strip() for name, _, value in pairs}


def body_of(stream: BinaryIO, length: int) -> Iterator[bytes]:
    """The next ``length`` bytes in pieces, so a long record never lies in memory whole."""
    while length:
        piece = stream.read(min(length, CHUNK))
        if not piece:
            raise ValueError("the archive ends within a record")
        length -= len(piece)
        yield piece


def with_first_copies(pages: DataFrame, id_col: str, url_col: str, html_col: str, least_bytes: int) -> DataFrame:
    """``id``, ``url`` and UTF-8 ``payload`` with its SHA-1 ``digest`` and, for copies, the id of the first."""
    payload = F.encode(F.coalesce(html_col, F.lit("")), "utf-8")
    rows = (pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
            .withColumn("digest", F.unhex(F.sha1("payload"))))
    firsts = cut(rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
                 .agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    refers_to = F.when(F.col("first") != F.col("id"), F.col("first"))
    return rows.join(sized_for_broadcast(firsts), "digest", "left").select("id", "url", "payload", "digest", refers_to)


def write_archives(pages: DataFrame, id_col: str, folder: str, url_col: str = "url", html_col: str = "html",
                   least_bytes: int = 0) -> DataFrame:
    """Write a record for every page to archives in ``folder``, each compressed as one stream.

    Of pages with the same payload of at least ``least_bytes`` bytes, the one with the
    smallest id keeps it and the others refer to that one.  Null pages have an empty payload.
    Rows repeated with their id are all written, and alike.  Returns the archives written,
    with their records and bytes before compression; a table without rows gives none.
    """
    source = with_first_copies(pages, id_col, url_col, html_col, least_bytes)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def record(page_id, url, payload, digest, first) -> bytes:
        block = HTTP_HEAD.format(len(payload)).encode() + (payload if first is None else b"")
        return head_of({
            "WARC-Type": "response" if first is None else "revisit",
            "WARC-Record-ID": f"<urn:page:{page_id}>",
            "WARC-Date": date,
            "WARC-Target-URI": url,
            "WARC-Payload-Digest": f"sha1:{b32encode(digest).decode()}",
            "WARC-Profile": None if first is None else SAME_PAYLOAD,
            "WARC-Refers-To": None if first is None else f"<urn:page:{first}>",
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": len(block),
        }) + block + b"\r\n\r\n"

    def run(batches):
        store, root = place(folder)
        store.create_dir(root)
        rows = (row for batch in slices(batches) for row in zip(*(column.to_pylist() for column in batch.columns)))
        row = next(rows, None)
        while row:
            name, records, size = f"whole-{uuid.uuid4().hex}.warc.gz", 0, 0
            with store.open_output_stream(f"{root}/{name}", compression=None) as file, \
                    gzip.GzipFile(fileobj=file, mode="wb", compresslevel=6) as stream:
                while row and size < ARCHIVE_BYTES:
                    data = record(*row)
                    stream.write(data)
                    records, size = records + 1, size + len(data)
                    row = next(rows, None)
            yield pa.record_batch([[f"{folder}/{name}"], [records], [size]], ["archive", "records", "bytes"])

    return cut(source.mapInArrow(run, ARCHIVES))


def with_members(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives so that every record is a gzip member of its own, and index them.

    ``archives`` names gzip-compressed WARC files in its column ``archive``, however they were
    compressed.  Each is inflated once, in a stream, and its records keep their bytes.  The
    index lies beside the new archive under the same name with ``.index`` added; each of its
    lines gives a record's offset, length, id and type as JSON.  A damaged archive is an error.
    """

    def rewrite(path: str) -> tuple[str, int, int]:
        source, inside = place(path)
        store, root = place(folder)
        store.create_dir(root)
        name, records, size = f"members-{uuid.uuid4().hex}.warc.gz", 0, 0
        with source.open_input_stream(inside, compression=None) as packed, gzip.GzipFile(fileobj=packed) as whole, \
                store.open_output_stream(f"{root}/{name}", compression=None) as file, \
                store.open_output_stream(f"{root}/{name}.index", compression=None) as index:
            while found := fields_of(whole):
                head, fields = found
                begin, member = file.tell(), zlib.compressobj(6, zlib.DEFLATED, 31)
                length = int(fields["content-length"])
                file.write(member.compress(head))
                for piece in body_of(whole, length):
                    file.write(member.compress(piece))
                file.write(member.compress(b"\r\n\r\n") + member.flush())
                records, size = records + 1, size + len(head) + length + 4
                entry = {"offset": begin, "length": file.tell() - begin, "id": fields.get("warc-record-id"),
                         "type": fields.get("warc-type")}
                index.write(json.dumps(entry).encode() + b"\n")
        return f"{folder}/{name}", records, size

    def run(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                yield pa.record_batch([[value] for value in rewrite(path)], ["archive", "records", "bytes"])

    # An archive can't be divided before it has members, so each is one task's work.
    return cut(archives.select("archive").repartition(max(1, archives.count())).mapInArrow(run, ARCHIVES))


def read_records(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """All records of the archives that :func:`with_members` wrote, read through their indexes.

    Columns: ``record_id``, ``record_type``, ``target_uri``, ``payload_digest`` (SHA-1 in
    base 32), ``payload_bytes``, ``refers_to`` (a record id, for records that repeat the
    payload of another) and ``payload`` (null for those, or without ``with_payload``).  What
    a record doesn't state is null.  A payload that lacks its record's digest is an error.
    """

    def entries(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, inside = place(path)
                with store.open_input_stream(f"{inside}.index", compression=None) as file, io.BufferedReader(file) as lines:
                    while part := [json.loads(line) for line in islice(lines, 10_000)]:
                        yield pa.record_batch([[path] * len(part), [entry["offset"] for entry in part],
                                               [entry["length"] for entry in part]], ["archive", "offset", "length"])

    def record(data: bytes) -> tuple:
        stream = io.BytesIO(gzip.decompress(data))
        _, fields = fields_of(stream)
        block, http = io.BytesIO(stream.read(int(fields["content-length"]))), {}
        if fields.get("content-type", "").startswith("application/http"):
            while line := block.readline().strip():
                name, _, value = line.decode("latin-1").partition(":")
                http[name.lower()] = value.strip()
        repeats, payload = fields["warc-type"] == "revisit", block.read()
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
        if digest and not repeats and b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"the payload of {fields['warc-record-id']} is damaged")
        size = http.get("content-length") if repeats else len(payload)
        return (fields["warc-record-id"], fields["warc-type"], fields.get("warc-target-uri"), digest,
                None if size is None else int(size), fields.get("warc-refers-to"),
                None if repeats or not with_payload else payload)

    kinds = [pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]
    names = [part.split()[0] for part in RECORDS.split(", ")]

    def run(batches):
        path = file = None
        for batch in slices(batches):
            rows = []
            for archive, offset, length in zip(*(column.to_pylist() for column in batch.columns)):
                if archive != path:
                    store, inside = place(archive)
                    path, file = archive, store.open_input_file(inside)
                file.seek(offset)
                rows.append(record(file.read(length)))
            yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)

    # The index is small beside what it points at, so the number of tasks follows from the records.
    tasks = 1 + archives.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0] // TASK_BYTES
    return (archives.select("archive").mapInArrow(entries, "archive string, offset long, length long")
            .repartition(tasks, "archive", F.floor(F.col("offset") / SPAN)).sortWithinPartitions("archive", "offset")
            .mapInArrow(run, RECORDS))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, make the archives readable record by record, and read them back."""
    folder = run_folder(spark, "web_archives")
    whole = write_archives(read(spark, tables_dir, "pages"), "page_id", folder)
    page = lambda column: F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).cast("long")
    return read_records(with_members(whole, folder), with_payload=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))
