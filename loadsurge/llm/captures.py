"""Web archives with a two-level index.

Pages are written as WARC records, each compressed on its own, one archive a task.
The index holds one line per record under its reversed-host address, sorted and
cut into compressed blocks; each index file ends with the first key of each of its
blocks, and a list of the files' first keys is all that a reader holds.  A lookup
searches the list, then the file's block directory, then the block, and reads only
the bytes of the record it wants.

Archives are written under new names in the session's shared folder, and only the
files of tasks that ended well are named in the index, so a lost executor leaves
an unused file at worst.
"""

from __future__ import annotations

import base64
import bisect
import datetime
import decimal
import hashlib
import itertools
import json
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsurge.llm.batches import slices
from loadsurge.operators.ordering import shared_folder, stable
from loadsurge.sources.tables import read_table

BLOCK = 2000  # index lines in a block
TASK_BYTES = 128 << 20  # compressed records that one task reads back
_ENTRY = "key string, file string, offset long, length long"
_CAPTURE = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
            "record_type": pa.string(), "refers_to": pa.int64(), "payload": pa.binary()}


@dataclass(frozen=True)
class Archive:
    """An index's files in key order (first key, path, and where the block directory lies) and the bytes of all records."""

    files: tuple[tuple[str, str, int, int], ...]
    size: int = 0


def capture_key(url: Column, page_id: Column) -> Column:
    """Address with its host reversed (``org,example,www)/path``), then the page number in sortable form."""
    known = F.coalesce(url, F.lit(""))
    host = F.lower(F.regexp_extract(known, r"(?s)^.*?://([^/?#]*)", 1))
    rest = F.regexp_replace(known, r"(?s)^.*?://[^/?#]*", "")
    number = F.coalesce(F.lpad((page_id.cast("decimal(20,0)") + F.lit(decimal.Decimal(1 << 63))).cast("string"), 20, "0"), F.lit(""))
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest, F.lit(" "), number)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a shared folder and the path inside it."""
    if uri.startswith("/"):
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri("file://" + uri[5:] if uri.startswith("file:/") and not uri.startswith("file://") else uri)


def record(page: dict, digest: str, date: str) -> bytes:
    """One compressed WARC record: the full page, or a reference to the record it repeats."""
    payload, revisits = page["payload"], page["refers_to"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if revisits is not None else http + payload
    url = "".join(c if c > " " else f"%{ord(c):02X}" for c in page["url"] or "")
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if revisits is None else 'revisit'}", f"WARC-Target-URI: {url}",
        f"WARC-Date: {date}", f"WARC-Record-ID: <urn:page:{page['page_id']}>", f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}",
    ]
    if revisits is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{revisits}>"]
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n") + packer.flush()


def parse(data: bytes) -> dict:
    """The capture that a compressed record holds; a damaged payload raises an error."""
    head, body = zlib.decompress(data, 31).split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = body[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    number = lambda name: None if (n := fields[name][len("<urn:page:") : -1]) == "None" else int(n)
    digest, revisits = fields["WARC-Payload-Digest"].removeprefix("sha1:"), "WARC-Refers-To" in fields
    if not revisits and digest != payload_digest(payload):
        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
    return {
        "page_id": number("WARC-Record-ID"), "payload_bytes": int(http.rsplit(b": ", 1)[1]), "payload_digest": digest,
        "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To") if revisits else None,
        "payload": None if revisits else payload,
    }


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def with_revisits(pages: DataFrame, smallest: int = 0) -> DataFrame:
    """Add ``refers_to``: of pages with equal payloads of at least ``smallest`` bytes, the smallest page id, null on that page itself.

    Only repeated payloads are joined back, by page, so payloads are not moved
    for them as long as these pages are few.
    """
    rows = pages.select("page_id", "url", F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"))
    digests = rows.filter(F.length("payload") >= smallest).select("page_id", F.unhex(F.sha1("payload")).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    again = digests.join(first, "digest").filter("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()
    keyed = rows.join(again.select("page_id", F.col("digest").alias("_digest"), "refers_to"), "page_id", "left")
    # a page number given to several payloads must only match its own
    own = F.col("_digest").isNull() | (F.unhex(F.sha1("payload")) == F.col("_digest"))
    return keyed.withColumn("refers_to", F.when(own, F.col("refers_to"))).drop("_digest")


def write(pages: DataFrame, folder: str, smallest: int = 0) -> Archive:
    """Write every page to archives below ``folder`` and index them.

    A null page is written with an empty payload, a null address as an empty one.
    Repeated rows are written each for itself; pages that share an address and a
    page number are filed under one key.  An empty table gives an empty archive.
    """
    date = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    folder = f"{folder.rstrip('/')}/captures-{uuid.uuid4()}"
    keyed = with_revisits(pages, smallest).withColumn("key", capture_key(F.col("url"), F.col("page_id")))

    def archive(batches):
        files, base = open_folder(folder)
        files.create_dir(base, recursive=True)
        name, out, offset = f"{uuid.uuid4()}.warc.gz", None, 0
        for batch in slices(batches, "payload", 8 << 20):
            out = out or files.open_output_stream(f"{base}/{name}", compression=None)
            entries = []
            for page in batch.to_pylist():
                data = record(page, payload_digest(page["payload"]), date)
                out.write(data)
                entries.append((page["key"], name, offset, len(data)))
                offset += len(data)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*entries)], ["key", "file", "offset", "length"])
        if out:
            out.close()

    entries = stable(keyed.mapInArrow(archive, _ENTRY))

    def index(batches):
        files, base = open_folder(folder)
        name, out, offset, blocks, lines = f"{base}/{uuid.uuid4()}.index", None, 0, [], []

        def close_block():
            nonlocal offset, lines
            data = zlib.compress(json.dumps(lines).encode(), 1)
            out.write(data)
            blocks.append((lines[0][0], offset, len(data)))
            offset, lines = offset + len(data), []

        for batch in batches:
            out = out or files.open_output_stream(name, compression=None)
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                lines.append(row)
                if len(lines) == BLOCK:
                    close_block()
        if out:
            if lines:
                close_block()
            data = zlib.compress(json.dumps(blocks).encode(), 1)
            out.write(data)
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (blocks[0][0], name.rsplit("/", 1)[1], offset, len(data))], ["key", "file", "offset", "length"])

    sorted_entries = entries.repartitionByRange("key").sortWithinPartitions("key")
    # one row for each index file, however many pages there are
    rows = sorted_entries.mapInArrow(index, _ENTRY).collect()
    size = entries.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    return Archive(tuple(sorted((r.key, f"{folder}/{r.file}", r.offset, r.length) for r in rows)), size)


class Reader:
    """Lookups in one archive from one task; keeps the directory and block last read."""

    def __init__(self, archive: Archive):
        self.archive, self.first = archive, [f[0] for f in archive.files]
        self.handles: dict[str, pa.NativeFile] = {}
        self.at_file = self.at_block = None

    def read(self, path: str, offset: int, length: int) -> bytes:
        if path not in self.handles:
            if len(self.handles) >= 200:
                self.handles.pop(next(iter(self.handles))).close()
            files, inside = open_folder(path)
            self.handles[path] = files.open_input_file(inside)
        return self.handles[path].read_at(length, offset)

    def find(self, key: str) -> Iterator[dict]:
        """Every capture under ``key``, one at a time."""
        number = bisect.bisect_right(self.first, key) - 1
        if number < 0:
            return
        _, path, offset, length = self.archive.files[number]
        if self.at_file != number:
            self.directory = json.loads(zlib.decompress(self.read(path, offset, length)))
            self.at_file, self.at_block = number, None
        # a key's lines may begin at the end of the block before the first that starts with it
        block = max(0, bisect.bisect_left(self.directory, key, key=lambda b: b[0]) - 1)
        while block < len(self.directory) and self.directory[block][0] <= key:
            if self.at_block != block:
                self.lines = json.loads(zlib.decompress(self.read(path, *self.directory[block][1:])))
                self.at_block = block
            for at in range(bisect.bisect_left(self.lines, key, key=lambda x: x[0]), len(self.lines)):
                found, file, offset, length = self.lines[at]
                if found != key:
                    return
                yield parse(self.read(f"{path.rsplit('/', 1)[0]}/{file}", offset, length))
            block += 1


def look_up(archive: Archive, keys: DataFrame, payload: bool = True) -> DataFrame:
    """Every capture under the keys in column ``key``; keys without one give no row, repeated keys count once.

    Keys are sorted first, so neighbouring lookups share the blocks they read.
    The number of tasks follows the bytes of the archive, not those of the keys.
    """
    names = [n for n in _CAPTURE if payload or n != "payload"]

    def run(batches):
        reader = Reader(archive)
        for batch in batches:
            captures = (c for key in batch.column(0).to_pylist() for c in reader.find(key))
            while found := list(itertools.islice(captures, 256)):
                yield pa.RecordBatch.from_arrays([pa.array([c[n] for c in found], _CAPTURE[n]) for n in names], names)

    kinds = {"payload": "binary", "payload_digest": "string", "record_type": "string"}
    schema = ", ".join(f"{n} {kinds.get(n, 'long')}" for n in names)
    tasks = max(keys.sparkSession.sparkContext.defaultParallelism, archive.size // TASK_BYTES)
    return keys.select("key").distinct().repartitionByRange(tasks, "key").sortWithinPartitions("key").mapInArrow(run, schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, then read each back through the index."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    archive = write(pages, shared_folder(spark))
    return look_up(archive, pages.select(capture_key(F.col("url"), F.col("page_id")).alias("key")), payload=False)
