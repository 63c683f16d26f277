"""Web archives: WARC files written by tasks, and a two-level capture index to find records in them.

Each task writes gzip members, one for each record, to a file of its own and reports where they lie.
A payload that several pages share is stored once; the others revisit it. The index sorts captures by
reversed-host URL key into compressed blocks. A sparse directory keeps one row for each block, so a
lookup searches the directory of one index part, and reads one block and the record's byte range.

Files are reached through Arrow's file systems by URI, so the folder must be one that all executors
see. A task that runs again writes a new file; only files named in the index count.

Defined results: a null payload is empty; a null URL is archived under an empty one; rows that share a
``page_id`` are records of their own."""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commitpulse.llm.tables import materialise, read
from commitpulse.llm.url_filters import host_of
from commitpulse.session import shared_dir

CAPTURE = "url_key string, page_id long, file string, offset long, length long"
BLOCK_LINES = 1000       # captures in a compressed index block
FLUSH_BYTES = 4 << 20    # payload bytes after which a task hands on what it has read


def payload_digest(data: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def url_key(url: Column) -> Column:
    """Key that sorts a host's captures together: reversed host, then path and query."""
    url = F.coalesce(url, F.lit(""))
    rest = F.regexp_extract(url, r"(?i)^[a-z][a-z0-9+.-]*://[^/?#]*([^#]*)", 1)
    return F.concat(F.array_join(F.reverse(F.split(host_of(url), r"\.")), ","), F.lit(")"), rest)


def _record(page_id: int | None, url: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One gzip member with a response record, or a revisit that keeps the HTTP headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", "WARC-Date: 1970-01-01T00:00:00Z",
            f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%')}", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    pack = zlib.compressobj(3, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


def parse_record(member: bytes) -> dict:
    """Fields of one record; ``payload`` is None for a revisit."""
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length"))
    number = lambda name: int(fields[name][10:-1]) if fields.get(name, "")[10:-1] else None
    response = fields["WARC-Type"] == "response"
    return {"page_id": number("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "payload_bytes": size,
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"), "record_type": fields["WARC-Type"],
            "refers_to": number("WARC-Refers-To"), "payload": payload if response else None}


def write_archive(pages: DataFrame, folder: str, payload: str = "html", least_bytes: int = 0) -> DataFrame:
    """Archive ``pages`` (page_id, url, payload text) below ``folder``; returns a row for each record
    with its URL key, file, offset and length.

    Of equal payloads of at least ``least_bytes``, the one with the smallest ``page_id`` is stored."""
    body = F.coalesce(F.encode(F.col(payload), "UTF-8"), F.lit(b""))
    pages = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), url_key(F.col("url")).alias("url_key"), body.alias("body"))
    digest = F.when(F.length("body") >= least_bytes, F.unhex(F.sha1("body"))).alias("digest")
    shared = materialise(pages.select("page_id", digest).dropna().groupBy("digest").agg(F.min("page_id").alias("first"),
                         F.max("page_id").alias("last")).where("first < last").select("digest", "first"), "shared-payloads")
    pages = pages.select("*", digest).join(shared, "digest", "left").select(
        "page_id", "url", "url_key", "body", F.when(F.col("page_id") > F.col("first"), F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pafs.FileSystem.from_uri(folder)
        name, out, offset = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            places = []
            if out is None and batch.num_rows:
                store.create_dir(root, recursive=True)
                out = store.open_output_stream(f"{root}/{name}", compression=None)
            columns = [batch.column(c) for c in ("page_id", "url", "body", "refers_to")]
            for i in range(batch.num_rows):
                page_id, url, data, refers_to = (c[i].as_py() for c in columns)
                member = _record(page_id, url, data, payload_digest(data), refers_to)
                out.write(member)
                places.append((offset, len(member)))
                offset += len(member)
            yield pa.RecordBatch.from_arrays(
                [batch.column("url_key"), batch.column("page_id"), pa.array([name] * len(places), pa.string()),
                 pa.array([p[0] for p in places], pa.int64()), pa.array([p[1] for p in places], pa.int64())],
                ["url_key", "page_id", "file", "offset", "length"])
        if out is not None:
            out.close()

    return materialise(pages.mapInArrow(write, CAPTURE), "captures")


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Sort ``captures`` into index parts of compressed blocks below ``folder``; returns the sparse
    directory: part, first_key, last_key, offset, length."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pafs.FileSystem.from_uri(folder)
        name, out, offset, waiting = f"{uuid.uuid4().hex}.idx", None, 0, []

        def block(rows: list[dict]) -> tuple:
            nonlocal offset
            data = zlib.compress("\n".join(json.dumps(list(r.values())) for r in rows).encode(), 6)
            out.write(data)
            offset += len(data)
            return name, rows[0]["url_key"], rows[-1]["url_key"], offset - len(data), len(data)

        for batch in batches:
            if out is None and batch.num_rows:
                store.create_dir(root, recursive=True)
                out = store.open_output_stream(f"{root}/{name}", compression=None)
            waiting += batch.to_pylist()
            done = [block(waiting[i:i + BLOCK_LINES]) for i in range(0, len(waiting) - BLOCK_LINES + 1, BLOCK_LINES)]
            waiting = waiting[len(done) * BLOCK_LINES:]
            yield _rows(done, DIRECTORY_COLUMNS)
        if waiting:
            yield _rows([block(waiting)], DIRECTORY_COLUMNS)
        if out is not None:
            out.close()

    order = ["url_key", "page_id", "file", "offset"]
    return materialise(captures.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        write, "part string, first_key string, last_key string, offset long, length long"), "directory")


DIRECTORY_COLUMNS = {"part": pa.string(), "first_key": pa.string(), "last_key": pa.string(), "offset": pa.int64(), "length": pa.int64()}
CAPTURE_COLUMNS = {"url_key": pa.string(), "page_id": pa.int64(), "file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
RECORD_COLUMNS = {"page_id": pa.int64(), "url": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
                  "record_type": pa.string(), "refers_to": pa.int64(), "payload": pa.binary()}


def _rows(rows: Iterable[tuple], columns: dict[str, pa.DataType]) -> pa.RecordBatch:
    values = list(zip(*rows, strict=True)) or [[] for _ in columns]
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, columns.values(), strict=True)], list(columns))


def _read_range(source: pa.NativeFile, offset: int, length: int) -> bytes:
    source.seek(offset)
    return source.read(length)


def _block_lines(data: bytes) -> list[tuple]:
    return [tuple(json.loads(line)) for line in zlib.decompress(data).decode().split("\n")]


def index_captures(directory: DataFrame, folder: str) -> DataFrame:
    """All captures of the index, read block by block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pafs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{root}/{row['part']}") as source:
                    yield _rows(_block_lines(_read_range(source, row["offset"], row["length"])), CAPTURE_COLUMNS)

    return directory.mapInArrow(run, CAPTURE)


def find_captures(urls: DataFrame, directory: DataFrame, folder: str) -> DataFrame:
    """Captures of the addresses in ``urls`` (column ``url``), through the index.

    The driver keeps the first and last key of each index part, one row for each task that wrote the
    index. Each task then searches the directory of its part and reads the blocks it needs."""
    parts = directory.groupBy("part").agg(F.min("first_key").alias("first"), F.max("last_key").alias("last")).orderBy("first").collect()
    keys = urls.select(url_key(F.col("url")).alias("url_key")).distinct()
    ranges = F.array(*[F.struct(F.lit(p["part"]).alias("part"), F.lit(p["first"]).alias("first"), F.lit(p["last"]).alias("last")) for p in parts])
    asked = (keys.select("url_key", F.explode(F.filter(ranges, lambda p: F.col("url_key").between(p["first"], p["last"]))).alias("p"))
             .select("url_key", "p.part")) if parts else keys.select("url_key", F.lit("").alias("part")).limit(0)

    def search(asked: pa.Table, blocks: pa.Table) -> pa.Table:
        found, rows = [], sorted(blocks.to_pylist(), key=lambda b: b["offset"])
        if asked.num_rows and rows:
            store, root = pafs.FileSystem.from_uri(folder)
            firsts, wanted, needed = [b["first_key"] for b in rows], set(asked["url_key"].to_pylist()), set()
            for key in wanted:
                at = bisect_right(firsts, key) - 1
                while at >= 0 and rows[at]["last_key"] >= key:
                    needed.add(at)
                    at -= 1
            with store.open_input_file(f"{root}/{rows[0]['part']}") as source:
                for at in sorted(needed):
                    lines = _block_lines(_read_range(source, rows[at]["offset"], rows[at]["length"]))
                    found += [line for line in lines if line[0] in wanted]
        return pa.Table.from_batches([_rows(found, CAPTURE_COLUMNS)])

    return asked.groupBy("part").cogroup(directory.groupBy("part")).applyInArrow(search, CAPTURE)


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """The archived records of ``captures``, each by its byte range, file by file in order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pafs.FileSystem.from_uri(folder)
        name, source = None, None
        for batch in batches:
            found, size = [], 0
            for row in batch.to_pylist():
                if row["file"] != name:
                    name, source = row["file"], store.open_input_file(f"{root}/{row['file']}")
                record = parse_record(_read_range(source, row["offset"], row["length"]))
                found.append(tuple(record.values()))
                size += len(record["payload"] or b"")
                if size >= FLUSH_BYTES:
                    yield _rows(found, RECORD_COLUMNS)
                    found, size = [], 0
            yield _rows(found, RECORD_COLUMNS)

    kind = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
            "refers_to long, payload binary")
    return captures.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset").mapInArrow(run, kind)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, index the archive, and read every record back through the index."""
    folder = f"{shared_dir(spark).rstrip('/')}/archive-{uuid.uuid4().hex}"
    directory = write_index(write_archive(read(spark, base_dir, "pages"), folder), folder)
    return read_records(index_captures(directory, folder), folder).drop("payload", "url")
