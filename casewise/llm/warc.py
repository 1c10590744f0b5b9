"""WARC archives of pages with a two-level capture index.

Archives are gzipped WARC files in a shared folder, one per task, with a gzip member for each
record.  The index lists captures by URL key, the host reversed (``org,example)/path``), in
compressed blocks.  Each index file ends with a sparse directory, the first key of every block.
A lookup finds the index file by its key range, the block by binary search in the directory,
and reads only that block and the byte ranges of the records it names.

Of pages with equal payloads the one with the largest id is stored in full; the others become
revisit records that refer to it.  A null page has an empty payload, a null URL an empty key.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.llm.common import new_folder, stored, table

#: Captures in one compressed index block.
BLOCK_LINES = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def opened(folder: str):
    """The file system of ``folder`` and its path there."""
    from pyarrow import fs

    if folder.startswith("file:"):
        folder = "/" + folder[5:].lstrip("/")
    return fs.FileSystem.from_uri(folder)


def url_key(url: str | None) -> str:
    """``https://www.Example.org/a?b`` to ``org,example,www)/a?b``."""
    rest = (url or "").partition("://")[2]
    cut = min((at for at in map(rest.find, "/?#") if at >= 0), default=len(rest))
    return ",".join(reversed(rest[:cut].lower().split("."))) + ")" + rest[cut:] if rest else ""


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page: dict) -> bytes:
    """A gzipped WARC record: a response with its payload, or a revisit without."""
    payload, revisit = page["payload"], page["refers_to"] is not None
    digest = base64.b32encode(page["digest"]).decode()
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {page['size']}\r\n\r\n").encode()
    body = http + (b"" if revisit else payload)
    head = {"WARC-Type": "revisit" if revisit else "response",
            "WARC-Record-ID": f"<urn:page:{page['page_id']}>",
            "WARC-Date": "1970-01-01T00:00:00Z",
            "WARC-Target-URI": json.dumps(page["url"] or "")[1:-1],
            "WARC-Payload-Digest": f"sha1:{digest}",
            "Content-Type": "application/http; msgtype=response", "Content-Length": len(body)}
    if revisit:
        head |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:page:{page['refers_to']}>"}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + body + b"\r\n\r\n", 1,
                         mtime=0)


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of a gzipped record."""
    def fields(block: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in block.decode().split("\r\n")[1:])

    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    warc = fields(head)
    http, _, payload = rest[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, fields(http), payload


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes a record for each row of ``pages`` (``page_id``, ``url``, ``html``) below
    ``folder`` and returns the stored list of captures: key, file, offset, length.

    A task that runs again writes a new file; the list names the files that count.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"))
    rows = rows.withColumns({"digest": F.unhex(F.sha1("payload")), "size": F.length("payload")})
    largest = rows.groupBy("digest", "size").agg(F.max("page_id").alias("response_id"))
    same = F.col("page_id").eqNullSafe(F.col("response_id"))
    rows = rows.join(largest, ["digest", "size"]).select(
        "page_id", "url", "digest", "size", F.when(~same, F.col("response_id")).alias("refers_to"),
        F.when(same, F.col("payload")).alias("payload"))
    names = ["key", "file", "offset", "length"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, top = opened(folder)
        name, at, out = f"pages-{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            if out is None:
                files.create_dir(top)
                out = files.open_output_stream(f"{top}/{name}", compression=None)
            found = []
            for page in batch.to_pylist():
                data = record(page)
                out.write(data)
                found.append((url_key(page["url"]), name, at, len(data)))
                at += len(data)
            if found:
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*found))], names=names)
        if out is not None:
            out.close()

    return stored(rows.mapInArrow(write, "key string, file string, offset long, length long"),
                  "warc-captures")


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Writes the sorted index of ``captures`` below ``folder`` and returns its stored list of
    files with the first key of each; there is one file per range of keys."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, top = opened(folder)
        name, at, lines, blocks, out = f"index-{uuid.uuid4().hex}.cdx.gz", 0, [], [], None

        def flush() -> int:
            data = gzip.compress("\n".join(lines).encode(), 1, mtime=0)
            blocks.append((json.loads(lines[0])[0], at, len(data)))
            out.write(data)
            lines.clear()
            return len(data)

        for batch in batches:
            if out is None:
                files.create_dir(top)
                out = files.open_output_stream(f"{top}/{name}", compression=None)
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                lines.append(json.dumps(row))
                if len(lines) == BLOCK_LINES:
                    at += flush()
        if lines:
            at += flush()
        if blocks:
            footer = gzip.compress(json.dumps(blocks).encode(), mtime=0)
            out.write(footer + len(footer).to_bytes(8, "big"))
            yield pa.RecordBatch.from_arrays([pa.array([blocks[0][0]]), pa.array([name])],
                                             names=["first_key", "file"])
        if out is not None:
            out.close()

    ordered = captures.repartitionByRange("key").sortWithinPartitions("key", "file", "offset")
    return stored(ordered.mapInArrow(write, "first_key string, file string"), "warc-index")


class Lookup:
    """Reads captures by key through the index."""

    def __init__(self, folder: str, parts: list[tuple[str, str]]) -> None:
        self.files, self.top = opened(folder)
        self.parts = sorted(parts)
        self.directory = lru_cache(4)(self._directory)
        self.block = lru_cache(4)(self._block)
        self.open = lru_cache(64)(lambda name: self.files.open_input_file(f"{self.top}/{name}"))

    def read(self, name: str, offset: int, length: int) -> bytes:
        file = self.open(name)
        file.seek(offset)
        return file.read(length)

    def _directory(self, name: str) -> list:
        end = self.open(name).size()
        size = int.from_bytes(self.read(name, end - 8, 8), "big")
        return json.loads(gzip.decompress(self.read(name, end - 8 - size, size)))

    def _block(self, name: str, at: int) -> list:
        _, offset, length = self.directory(name)[at]
        text = gzip.decompress(self.read(name, offset, length)).decode()
        return [json.loads(line) for line in text.split("\n")]

    def captures(self, key: str) -> Iterator[bytes]:
        """The records of ``key``: from the last block that starts before it, onwards."""
        part = max(bisect_right(self.parts, key, key=lambda p: p[0]) - 1, 0)
        for _, name in self.parts[part:]:
            blocks = self.directory(name)
            first = bisect_right(blocks, key, key=lambda b: b[0]) - 1
            while first > 0 and blocks[first][0] == key:
                first -= 1
            for at in range(max(first, 0), len(blocks)):
                if blocks[at][0] > key:
                    return
                for found, file, offset, length in self.block(name, at):
                    if found == key:
                        yield self.read(file, offset, length)


def read_captures(urls: DataFrame, folder: str, index: DataFrame) -> DataFrame:
    """The captures of each distinct ``url`` of ``urls``, read back from the archives; length and
    digest are those of the payload that was read, or what a revisit says of it.

    The list of index files is as long as the index has key ranges, a setting of the session.
    """
    parts = [tuple(row) for row in index.select("first_key", "file").collect()]
    schema = ("page_id long, url_key string, payload_bytes long, payload_digest string, "
              "record_type string, refers_to long, payload binary")
    names = [f.strip().split()[0] for f in schema.split(",")]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(),
             pa.binary()]

    def number(uri: str | None) -> int | None:
        value = uri and uri.rsplit(":", 1)[1].rstrip(">")
        return None if value in (None, "None") else int(value)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup, rows, size = Lookup(folder, parts), [], 0

        def pack() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

        for batch in batches:
            for key in batch.column(0).to_pylist():
                for data in lookup.captures(key):
                    warc, http, payload = parse_record(data)
                    if warc["WARC-Type"] == "response":
                        length, digest = len(payload), base32_sha1(payload)
                    else:
                        length = int(http["Content-Length"])
                        digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
                    rows.append((number(warc["WARC-Record-ID"]), key, length, digest,
                                 warc["WARC-Type"], number(warc.get("WARC-Refers-To")), payload))
                    size += len(payload)
                    if size > 1 << 24 or len(rows) >= 10_000:
                        yield pack()
                        rows, size = [], 0
        if rows:
            yield pack()

    as_key = F.udf(lambda url: url_key(url))
    keys = urls.select(as_key("url").alias("key")).distinct()
    keys = keys.repartitionByRange("key").sortWithinPartitions("key")
    return keys.mapInArrow(read, schema)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives every page and reads all of them back by their URLs."""
    pages, folder = table(spark, tables_dir, "pages"), new_folder(spark, "warc")
    index = write_index(write_archives(pages, folder), folder)
    return read_captures(pages, folder, index).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key")
