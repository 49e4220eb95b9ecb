"""WARC archives: writing, normalising monolithic gzip files, and reading by offset.

Many archives are one gzip stream over all records, so no record can be read
without inflating everything before it. The normaliser inflates such a stream
once, writes every record as a gzip member of its own, and lists the members'
offsets in a sidecar index; readers then go straight to the records they
want. Memory stays at one block of a record, whatever the archive's size.

Files are written by the tasks themselves to a folder that all machines share.
A repeated task writes new files under new names, and only the files named in
the result of the task that counted are used later.

Defined cases: a null payload is empty. Of equal payloads of at least
``LEAST_SHARED`` bytes every row with the largest ``page_id`` is a response
and the others are revisits of it; a null id is below all others. Line breaks
in a URL are percent-encoded, and a null URL is left out.
"""

from __future__ import annotations

import gzip
import hashlib
import os
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.workers import prepare_workers
from stockroom.session import ensure_checkpoint_dir, run_folder

#: Payloads below this many bytes are always stored in full.
LEAST_SHARED = 1000
#: A new archive begins after this many bytes of payload.
ARCHIVE_BYTES = 256 << 20
BLOCK = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_URN = "urn:x-page:"


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a URI or an absolute path."""
    return fs.FileSystem.from_uri(folder) if ":/" in folder else (fs.LocalFileSystem(), folder)


def record(page_id: int | None, url: str | None, payload: bytes, size: int, sha1: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; with ``refers_to`` a revisit, which keeps the page's HTTP headers but not its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    revisit = refers_to is not None
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{PAGE_URN}{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{sha1}",
        "Content-Type: application/http; msgtype=response",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {url.replace(chr(13), '%0D').replace(chr(10), '%0A')}")
    if revisit:
        head += [f"WARC-Refers-To: <{PAGE_URN}{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    block = http if revisit else http + payload
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode("utf-8", "replace") + block + b"\r\n\r\n"


def read_headers(stream: BinaryIO) -> tuple[bytes, dict[str, str]]:
    """Header lines up to the empty line, as they stand and by lower-case name; nothing at the end of the stream."""
    raw, fields = [], {}
    while line := stream.readline():
        raw.append(line)
        if not line.strip():
            if fields or len(raw) > 1:
                break
            raw.clear()  # the empty lines that end the record before
            continue
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower() if colon else "version"] = value.strip() if colon else name.strip()
    return b"".join(raw), fields


def _one_column(values: list, name: str, kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(values, kind)], [name])


def write_monolithic(pages: DataFrame, folder: str, level: int = 3) -> DataFrame:
    """Archive pages as WARC files that are one gzip stream each; returns their paths.

    ``pages`` has ``page_id``, ``url``, ``payload`` (binary), ``payload_bytes``,
    ``payload_digest`` and ``refers_to``.
    """
    prepare_workers(pages.sparkSession)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = open_folder(folder)
        system.create_dir(base, recursive=True)
        paths, size, out = [], 0, None
        for batch in batches:
            for row in zip(*[batch.column(c) for c in ("page_id", "url", "payload", "payload_bytes", "payload_digest", "refers_to")]):
                if out is None:
                    paths.append(f"whole-{TaskContext.get().taskAttemptId():08d}-{len(paths):04d}.warc.gz")
                    file = system.open_output_stream(f"{base}/{paths[-1]}", compression=None)
                    out = gzip.GzipFile(fileobj=file, mode="wb", compresslevel=level, mtime=0)
                data = record(*[value.as_py() for value in row], date)
                out.write(data)
                size += len(data)
                if size >= ARCHIVE_BYTES:
                    out.close(), file.close()
                    out, size = None, 0
        if out is not None:
            out.close(), file.close()
        yield _one_column(paths, "archive", pa.string())

    return pages.mapInArrow(write, "archive string")


def split_members(source: BinaryIO, target: BinaryIO, level: int = 3) -> Iterator[tuple[int, int, str, str]]:
    """Copy all records of a gzip stream as one member each; yields (offset, length, type, record id)."""
    records, offset = gzip.GzipFile(fileobj=source, mode="rb"), 0
    while True:
        raw, fields = read_headers(records)
        if not fields:
            return
        packer = zlib.compressobj(level, zlib.DEFLATED, 31)
        length = target.write(packer.compress(raw))
        left = int(fields["content-length"])
        while left:
            block = records.read(min(left, BLOCK))
            if not block:
                raise ValueError(f"record {fields.get('warc-record-id')} ends before its content")
            length += target.write(packer.compress(block))
            left -= len(block)
        length += target.write(packer.compress(b"\r\n\r\n") + packer.flush())
        yield offset, length, fields["warc-type"], fields["warc-record-id"]
        offset += length


def normalise(archives: DataFrame, folder: str, level: int = 3) -> DataFrame:
    """Rewrite each monolithic ``archive`` with one member a record and a sidecar ``.idx``; returns the new names."""
    prepare_workers(archives.sparkSession)

    def rewrite(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = open_folder(folder)
        for batch in batches:
            names = []
            for source in batch.column("archive").to_pylist():
                names.append(f"records-{TaskContext.get().taskAttemptId():08d}-{source.removeprefix('whole-')}")
                with (
                    system.open_input_stream(f"{base}/{source}", compression=None, buffer_size=BLOCK) as packed,
                    system.open_output_stream(f"{base}/{names[-1]}", compression=None, buffer_size=BLOCK) as members,
                    system.open_output_stream(f"{base}/{names[-1]}.idx", compression=None, buffer_size=BLOCK) as index,
                ):
                    for entry in split_members(packed, members, level):
                        index.write(("\t".join(map(str, entry)) + "\n").encode())
            yield _one_column(names, "archive", pa.string())

    return archives.mapInArrow(rewrite, "archive string")


def read_member(archive: fs.FileSystem, offset: int, length: int) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and stored payload of the record at an offset."""
    archive.seek(offset)
    data = zlib.decompress(archive.read(length), 31)
    head, _, rest = data.partition(b"\r\n\r\n")
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    fields = [
        {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in part.decode("utf-8", "replace").split("\r\n"))}
        for part in (head, http)
    ]
    return fields[0], fields[1], payload


def _page(urn: str | None) -> int | None:
    number = (urn or "").strip("<>").removeprefix(PAGE_URN)
    return int(number) if number else None


def read_records(archives: DataFrame, folder: str) -> DataFrame:
    """One row per record of normalised archives, read through their indexes.

    Stored payloads are hashed again; a digest that differs from the record's
    own stops the job.
    """
    prepare_workers(archives.sparkSession)
    kinds = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64()}

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = open_folder(folder)
        for name in (n for batch in batches for n in batch.column("archive").to_pylist()):
            with system.open_input_stream(f"{base}/{name}.idx", compression=None) as file:
                index = [line.split("\t") for line in file.read().decode().splitlines()]
            with system.open_input_file(f"{base}/{name}") as archive:
                for first in range(0, len(index), 1000):
                    rows = []
                    for offset, length, kind, _ in index[first : first + 1000]:
                        warc, http, payload = read_member(archive, int(offset), int(length))
                        sha1 = warc["warc-payload-digest"].removeprefix("sha1:")
                        if kind == "response" and hashlib.sha1(payload).hexdigest() != sha1:
                            raise ValueError(f"{name}: the payload at {offset} does not have its digest")
                        rows.append((_page(warc["warc-record-id"]), int(http["content-length"]), sha1, kind, _page(warc.get("warc-refers-to"))))
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds.values())], list(kinds))

    return archives.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_pages(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write pages to ``folder`` as WARC files, normalise them, and return the archives' names.

    Equal payloads are stored once: the page with the largest id keeps it and
    the others become revisit records.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    payload = F.encode(F.coalesce(pages[html], F.lit("")), "UTF-8")
    rows = pages.select(
        pages[page_id].cast("long").alias("page_id"),
        pages[url].cast("string").alias("url"),
        payload.alias("payload"),
        F.octet_length(payload).cast("long").alias("payload_bytes"),
        F.sha1(payload).alias("payload_digest"),
    )
    shared = (
        rows.where(F.col("payload_bytes") >= LEAST_SHARED)
        .groupBy("payload_digest")
        .agg(F.max("page_id").alias("first_id"), F.count(F.lit(1)).alias("pages"))
        .where("pages > 1")
        .select("payload_digest", "first_id")
    )
    stored_elsewhere = F.coalesce(F.col("page_id") != F.col("first_id"), F.col("first_id").isNotNull())
    marked = rows.join(shared, "payload_digest", "left").withColumn("refers_to", F.when(stored_elsewhere, F.col("first_id")))
    return normalise(write_monolithic(marked, folder).checkpoint(), folder).checkpoint()


def page_archive_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages of the folder and list the records that the archives then hold."""
    folder = run_folder(spark, "archives")
    pages = spark.read.parquet(os.path.join(source_dir, "pages.parquet"))
    return read_records(archive_pages(pages, folder), folder)
