"""Web archives in which equal payloads are stored once.

Pages with the same payload digest are resolved to one original. It is written
as a response record, the others as revisit records that name it. Records are
gzip members of their own, so any reader can seek to them. Archives are written
by the tasks that hold the pages, under a name of the attempt, and only those of
successful attempts are listed.
"""

from __future__ import annotations

import hashlib
import io
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from aqilake.llm.textbytes import pieces
from aqilake.session import new_run_folder

#: Payloads below this size are not worth a revisit record.
LEAST_BYTES = 1000
#: An archive is closed once it has this many compressed bytes.
ARCHIVE_BYTES = 256 << 20
READ_BYTES = 1 << 20
BATCH_ROWS = 2000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def originals(pages: DataFrame, key: str, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """``digest`` and ``original`` (the largest key) of every payload of some size that several pages have.

    ``pages`` has ``key``, ``digest`` and ``bytes``. Only these headers are shuffled, one for each digest and task.
    """
    large = pages.where(F.col("bytes") >= least_bytes)
    found = large.groupBy("digest").agg(F.max(key).alias("original"), F.min(key).alias("_other"))
    return found.where("original <> _other").drop("_other")


def record(kind: str, page: str, url: str, digest: str, refers_to: str | None, date: str, payload: bytes) -> bytes:
    """One WARC record. The payload is the block of a resource-like response; revisits have none."""
    response = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + (payload if kind == "response" else b"")
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:page:{page}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": "sha1:" + b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{head}Content-Length: {len(response)}\r\n\r\n".encode() + response + b"\r\n\r\n"


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def write_archives(pages: DataFrame, folder: str, date: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write ``page``, ``url``, ``html``, ``digest``, ``refers_to`` rows; return ``path`` and ``records`` of each archive.

    The folder is a path or URI that every executor can write to.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        store, base = pyarrow.fs.FileSystem.from_uri(folder) if ":" in folder else (pyarrow.fs.LocalFileSystem(), folder)
        name = f"{context.partitionId():06d}-{context.taskAttemptId()}"
        store.create_dir(base, recursive=True)
        out, paths, counts, size = None, [], [], 0
        for batch in pieces(batches, "html", 16 << 20):
            for row in batch.to_pylist():
                if out is None:
                    paths.append(f"{folder}/{name}-{len(paths):04d}.warc.gz")
                    counts.append(0)
                    out, size = store.open_output_stream(f"{base}/{paths[-1].rpartition('/')[2]}", compression=None), 0
                kind = "response" if row["refers_to"] is None else "revisit"
                url = "".join((row["url"] or "about:blank").split())
                data = _gzip(record(kind, row["page"], url, row["digest"], row["refers_to"], date, (row["html"] or "").encode()))
                out.write(data)
                counts[-1] += 1
                size += len(data)
                if size >= archive_bytes:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(counts, pa.int64())], names=["path", "records"])

    return pages.select("page", "url", "html", "digest", "refers_to").mapInArrow(write, "path string, records bigint")


class _Members(io.RawIOBase):
    """The decompressed bytes of a file of gzip members, read in small steps."""

    def __init__(self, source) -> None:
        self.source, self.unpacker, self.left = source, zlib.decompressobj(31), b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while True:
            if self.unpacker.eof:
                self.left, self.unpacker = self.unpacker.unused_data or self.left, zlib.decompressobj(31)
            data = self.left or self.source.read(READ_BYTES)
            if not data:
                return 0
            got = self.unpacker.decompress(data, len(buffer))
            self.left = b"" if self.unpacker.eof else self.unpacker.unconsumed_tail
            if got:
                buffer[: len(got)] = got
                return len(got)


def parse_records(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an open archive."""
    stream = io.BufferedReader(_Members(source), READ_BYTES)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no record starts with {line[:40]!r}")
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {fields.get('warc-record-id')} is cut off")
        yield fields, block


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of the archives in column ``path``.

    ``page``, ``record_type``, ``url``, ``refers_to`` (null for responses),
    ``payload_digest`` (hexadecimal SHA-1, checked against the payload of
    responses) and ``payload`` (null for revisits).
    """
    schema = "page string, record_type string, url string, refers_to string, payload_digest string, payload binary"
    names = [x.split()[0] for x in schema.split(", ")]
    types = [pa.string()] * 5 + [pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, inner = pyarrow.fs.FileSystem.from_uri(path) if ":" in path else (pyarrow.fs.LocalFileSystem(), path)
                rows: list[tuple] = []
                size = 0
                with store.open_input_stream(inner, compression=None) as source:
                    for fields, block in parse_records(source):
                        kind = fields["warc-type"]
                        digest = _hex(fields["warc-payload-digest"])
                        payload = block.partition(b"\r\n\r\n")[2] if kind == "response" else None
                        if payload is not None and hashlib.sha1(payload).hexdigest() != digest:
                            raise ValueError(f"{path}: the payload of {fields['warc-record-id']} doesn't match its digest")
                        rows.append((_page(fields["warc-record-id"]), kind, fields.get("warc-target-uri"), _page(fields.get("warc-refers-to")), digest, payload))
                        size += len(block)
                        if len(rows) >= BATCH_ROWS or size >= 16 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    return archives.select("path").mapInArrow(read, schema)  # as many tasks as wrote them


def _page(record_id: str | None) -> str | None:
    return record_id and record_id.removeprefix("<urn:page:").removesuffix(">")


def _hex(digest: str) -> str:
    from base64 import b32decode

    return b32decode(digest.removeprefix("sha1:")).hex()


def archive_pages(
    pages: DataFrame,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    least_bytes: int = LEAST_BYTES,
    date: str = "2000-01-01T00:00:00Z",
    folder: str | None = None,
) -> DataFrame:
    """Write the pages as deduplicated archives; return ``path`` and ``records`` of each.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    largest key is the response and the others revisit it. Null pages have an
    empty payload, null addresses become about:blank. Repeated rows are written
    as often as they occur, those of an original as responses. An empty table
    gives no archive. ``date`` is the capture time in every header. The archives
    stay in ``folder``, by default a new one in the shared scratch folder.
    """
    folder = folder or new_run_folder(pages.sparkSession, "warc")
    payload: Column = F.coalesce(F.col(html), F.lit(""))
    read = pages.select(F.col(key).alias("_key"), F.col(url).cast("string").alias("url"), payload.alias("html"))
    marked = read.select("*", F.sha1(F.col("html").cast("binary")).alias("digest"), F.octet_length("html").alias("bytes"))
    found = originals(marked.select("_key", "digest", "bytes"), "_key", least_bytes)
    revisit = F.when(F.col("_key") != F.col("original"), F.col("original").cast("string"))
    ready = marked.join(found, "digest", "left").select(
        F.coalesce(F.col("_key").cast("string"), F.lit("")).alias("page"), "url", "html", "digest", revisit.alias("refers_to")
    )
    return write_archives(ready, folder, date)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Each record with the ``payload_bytes`` of its full payload; revisits take it from the response that they name."""
    headers = records.select("page", "record_type", "payload_digest", "refers_to", F.octet_length("payload").alias("own_bytes"))
    responses = headers.where("record_type = 'response'").groupBy(F.col("page").alias("refers_to"), "payload_digest").agg(F.max("own_bytes").alias("bytes"))
    return headers.join(responses, ["refers_to", "payload_digest"], "left").select(
        "page", F.coalesce("own_bytes", "bytes").cast("bigint").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"
    )
