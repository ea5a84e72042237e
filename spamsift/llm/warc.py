"""Write web pages to WARC archives, index them by URL in two levels, and read them back."""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spamsift.llm.storage import stored
from spamsift.session import new_table_dir

#: Payloads of fewer bytes are always written in full.
MIN_REVISIT_BYTES = 1000
#: Captures per compressed index block.
BLOCK_LINES = 2000
#: An archive is closed beyond this size.
_ARCHIVE_BYTES = 1 << 30
_CAPTURE = ["key", "page_id", "file", "offset", "length"]


def url_key(url: str | None) -> str:
    """The URL with its host reversed, so that a domain's pages sort together: ``com,example)/path?query``."""
    try:
        parts = urlsplit((url or "").strip())
        host = ",".join(reversed((parts.hostname or "").split("."))) + (f":{parts.port}" if parts.port else "")
    except ValueError:
        return url or ""
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One gzip member with one record; a revisit keeps the HTTP headers and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    headers = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
               f"WARC-Date: {date}", f"WARC-Target-URI: {quote(url or '', safe=''':/?#[]@!$&'()*+,;=%~''')}",
               f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}"]
    if refers_to is not None:
        headers += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    headers += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    packer = zlib.compressobj(4, wbits=31)
    return packer.compress("\r\n".join(headers).encode() + block + b"\r\n\r\n") + packer.flush()


def _parsed(member: bytes) -> dict:
    head, _, rest = zlib.decompress(member, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(fields[name][10:-1]) if len(fields.get(name, "")) > 11 else None
    digest = base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex()
    found = {"page_id": number("WARC-Record-ID"), "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"),
             "payload_bytes": int(http.rpartition(b": ")[2]), "payload_digest": digest, "payload": None}
    if found["record_type"] == "response":
        if len(payload) != found["payload_bytes"] or hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"the payload of page {found['page_id']} does not match its record")
        found["payload"] = payload
    return found


def write_archives(pages: DataFrame) -> DataFrame:
    """Write one record per page and return the captures: ``key``, ``page_id``, ``file``, ``offset``, ``length``.

    Of pages with equal payloads of at least ``MIN_REVISIT_BYTES``, the one with the largest ``page_id`` is
    written in full; the others become revisits of it.  Archives lie in the shared folder.  A task that runs again writes
    new files, and only files named in the result count.

    Reads ``page_id`` (an integer), ``url`` and ``html``; other columns are ignored.  A null ``html`` is an empty payload.
    A page without an id is always written in full.
    """
    folder, date = new_table_dir(pages.sparkSession, "archives"), datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha1("html"))
    # Equal payloads are matched on narrow rows, so a payload that many pages share moves no text.
    large = pages.where(F.octet_length("html") >= MIN_REVISIT_BYTES).select("page_id", "digest")
    newest = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = large.join(newest, "digest").where("page_id < refers_to").distinct()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        out, name, offset = None, "", 0
        for batch in batches:
            found = []
            for page_id, url, html, digest, refers_to in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "digest", "refers_to"))):
                if out is None:
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                record = _record(page_id, url, html.encode(), digest, refers_to, date)
                out.write(record)
                found.append((url_key(url), page_id, f"{folder}/{name}", offset, len(record)))
                offset += len(record)
                if offset > _ARCHIVE_BYTES:
                    out.close()
                    out = None
            # A capture is passed on once its bytes are on their way; the file is closed before the task ends.
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) if i != 1 else pa.array(c, pa.int64()) for i, c in enumerate(zip(*found))], _CAPTURE)
        if out is not None:
            out.close()

    return stored(pages.join(revisits, ["page_id", "digest"], "left")
                  .mapInArrow(write, "key string, page_id long, file string, offset long, length long"), "captures")


def write_index(captures: DataFrame) -> DataFrame:
    """Sort captures by key into compressed blocks and return one row per index file: ``first_key``, ``file``.

    A file ends with its sparse directory, the first key and the place of every block, and with
    that directory's length.
    """
    folder = new_table_dir(captures.sparkSession, "capture-index")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        name, directory, offset, lines = f"{uuid.uuid4().hex}.cdx", [], 0, []
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            def close_block() -> int:
                block = zlib.compress(json.dumps(lines).encode())
                directory.append((lines[0][0], offset, len(block)))
                out.write(block)
                lines.clear()
                return offset + len(block)

            for batch in batches:
                for capture in zip(*(batch.column(c).to_pylist() for c in _CAPTURE)):
                    lines.append(capture)
                    if len(lines) == BLOCK_LINES:
                        offset = close_block()
            if lines:
                offset = close_block()
            packed = zlib.compress(json.dumps(directory).encode())
            out.write(packed + len(packed).to_bytes(8, "big"))
        if directory:
            yield pa.RecordBatch.from_arrays([pa.array([directory[0][0]]), pa.array([f"{folder}/{name}"])], ["first_key", "file"])

    return stored(captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
                  .mapInArrow(write, "first_key string, file string"), "index_files")


class _IndexFile:
    """One index file: its directory in memory, and the block that was read last."""

    def __init__(self, uri: str) -> None:
        files, path = FileSystem.from_uri(uri)
        self.data = files.open_input_file(path)
        size = self.data.size()
        length = int.from_bytes(self.data.read_at(8, size - 8), "big")
        self.directory = json.loads(zlib.decompress(self.data.read_at(length, size - 8 - length)))
        self.first_keys = [entry[0] for entry in self.directory]
        self.number, self.lines, self.keys = -1, [], []

    def captures(self, key: str) -> Iterator[list]:
        # A key may begin in the block before the first that starts with it.
        for number in range(max(0, bisect_left(self.first_keys, key) - 1), bisect_right(self.first_keys, key)):
            if number != self.number:
                _, offset, length = self.directory[number]
                self.number, self.lines = number, json.loads(zlib.decompress(self.data.read_at(length, offset)))
                self.keys = [line[0] for line in self.lines]
            yield from self.lines[bisect_left(self.keys, key):bisect_right(self.keys, key)]


def look_up(urls: DataFrame, index: DataFrame) -> DataFrame:
    """Captures of every distinct URL in column ``url``, by binary search in the index.

    Only the first key of each index file is sent to all tasks: one row per task that wrote the index.
    """
    known = sorted(tuple(r) for r in index.select("first_key", "file").collect())
    first_keys, names = [k for k, _ in known], [f for _, f in known]

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([url_key(u) for u in batch.column("url").to_pylist()], pa.string())], ["key"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, at = None, -1
        found: list[list] = []
        schema = pa.schema([("key", pa.string()), ("page_id", pa.int64()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
        packed = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), schema.types)], schema=schema)
        for batch in batches:
            for key in batch.column("key").to_pylist():
                for number in range(max(0, bisect_left(first_keys, key) - 1), bisect_right(first_keys, key)):
                    if number != at:
                        opened, at = _IndexFile(names[number]), number
                    for capture in opened.captures(key):
                        found.append(capture)
                        if len(found) == 10_000:
                            yield packed()
                            found.clear()
        if found:
            yield packed()

    return (urls.select("url").mapInArrow(keys, "key string").distinct().repartitionByRange("key").sortWithinPartitions("key")
            .mapInArrow(search, "key string, page_id long, file string, offset long, length long"))


def read_records(captures: DataFrame) -> DataFrame:
    """Read each capture's record by its byte range: ``page_id``, ``record_type``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` (hex SHA-1) and ``payload`` (null for a revisit; the others describe the full payload)."""
    schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, data = None, None
        for batch in (b.slice(i, 1000) for b in batches for i in range(0, len(b), 1000)):
            found = []
            for file, offset, length in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))):
                if file != name:
                    files, path = FileSystem.from_uri(file)
                    name, data = file, files.open_input_file(path)
                found.append(_parsed(data.read_at(length, offset)))
            yield pa.RecordBatch.from_pylist(found, schema)

    return (captures.select("file", "offset", "length").repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
            .mapInArrow(read, "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"))


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archive and index all pages, then read the records of all their URLs back through the index."""
    return read_records(look_up(pages, write_index(write_archives(pages))))
