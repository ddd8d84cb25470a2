"""WARC archives: a writer, and a reader that splits compressed files.

Each record is a gzip member of its own.  A reading task gets a byte range of
a file, looks for the gzip magic number, and takes a candidate for a member
only if it decodes to a WARC header; compressed data can hold the same bytes
by chance.  A task owns the records that start inside its range and reads the
last one past the end, so every record is read exactly once whatever the
ranges are.

Files are opened with ``pyarrow.fs``, which reaches the local file system,
HDFS and object stores by URI.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_folder
from ..sources.tables import table
from .words import row_slices

MAGIC = b"\x1f\x8b\x08"
CHUNK = 1 << 18
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string"


def _location(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri) if ":" in uri else (fs.LocalFileSystem(), uri)


def _page_uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(uri: str | None) -> int | None:
    number = (uri or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def encode_record(row: dict, date: str) -> bytes:
    """One record as a gzip member.  A revisit keeps the HTTP headers, which
    state the payload's length, without the payload."""
    payload = row["payload"]
    revisit = row["record_type"] == "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {row['record_type']}",
        f"WARC-Record-ID: {_page_uri(row['page_id'])}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(row['digest'])).decode()}",
    ]
    if row["url"] is not None:
        head.append(f"WARC-Target-URI: {' '.join(row['url'].split())}")
    if revisit:
        head += [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: {_page_uri(row['refers_to'])}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, *, least_revisit: int = 0) -> DataFrame:
    """Writes ``page_id``, ``url`` and ``html`` as archives into ``folder``,
    one file for each task, and returns ``path``, ``bytes`` and ``records``.

    Of pages with equal payloads of at least ``least_revisit`` bytes, the one
    with the largest id is stored and the others revisit it.  Repeated rows
    with that id are all stored.  A NULL html is an empty payload.

    A file appears under its name only when complete, and a task that runs
    again replaces it by an equal one.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    stored = rows.groupBy("digest").agg(F.max("page_id").alias("stored"))
    again = ~F.col("page_id").eqNullSafe(F.col("stored")) & (F.octet_length("payload") >= least_revisit)
    records = rows.join(stored, "digest").select(
        "page_id", "url", "payload", "digest",
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.when(again, F.col("stored")).alias("refers_to"),
    )

    def run(batches):
        store, root = _location(folder)
        store.create_dir(root, recursive=True)
        task = TaskContext.get()
        path = f"{root}/records-{task.partitionId():06d}.warc.gz"
        part, records = f"{path}.{task.taskAttemptId()}.part", 0
        with store.open_output_stream(part, compression=None) as out:
            for b in row_slices(batches, 200):
                for row in b.to_pylist():
                    out.write(encode_record(row, date))
                    records += 1
            size = out.tell()
        store.move(part, path)
        yield pa.RecordBatch.from_pydict({"path": [path.rpartition("/")[2]], "bytes": [size], "records": [records]})

    listing = f"{folder}/listing"
    records.mapInArrow(run, "path string, bytes bigint, records bigint").write.parquet(listing)
    return pages.sparkSession.read.parquet(listing).withColumn("path", F.concat(F.lit(f"{folder}/"), "path"))


def members(file, start: int, end: int) -> Iterator[bytes]:
    """The decoded WARC records whose gzip members start in [start, end)."""
    at = start
    held, base = b"", start  # bytes of the file from ``base`` on
    while at < end:
        if len(held) - (at - base) < len(MAGIC):
            file.seek(at)
            held, base = file.read(CHUNK), at
            if len(held) < len(MAGIC):
                return
        found = held.find(MAGIC, at - base)
        if found < 0:
            at = base + len(held) - len(MAGIC) + 1
            held, base = held[-len(MAGIC) + 1 :], at
            more = _read(file, at + len(held))
            if not more:
                return
            held += more
            continue
        at = base + found
        if at >= end:
            return
        decoded, after = _decode(file, held[found:], at)
        if decoded is None:
            at += 1
        else:
            yield decoded
            if after - base > len(held):
                held, base = b"", after
            at = after


def _read(file, at: int) -> bytes:
    file.seek(at)
    return file.read(CHUNK)


def _decode(file, held: bytes, at: int) -> tuple[bytes | None, int]:
    """The record that starts at ``at`` and the offset after it, or None if no
    record starts there."""
    unpack, parts, seen = zlib.decompressobj(31), [], 0
    end = at + len(held)
    while True:
        try:
            parts.append(unpack.decompress(held))
        except zlib.error:
            return None, at
        seen += len(parts[-1])
        if seen >= 5 and not b"".join(parts[:8])[:5] == b"WARC/":
            return None, at
        if unpack.eof:
            return (b"".join(parts), end - len(unpack.unused_data)) if seen >= 5 else (None, at)
        held = _read(file, end)
        end += len(held)
        if not held:
            return None, at


def _fields(head: bytes) -> dict[str, str]:
    return {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode().split("\r\n")[1:])}


def parse_record(record: bytes) -> dict:
    """A record's fields, with the payload's digest checked if it is there."""
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = _fields(head)
    http, _, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
    digest = warc["warc-payload-digest"].removeprefix("sha1:")
    if warc["warc-type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged payload in {warc['warc-record-id']}")
    return {
        "page_id": _page_id(warc["warc-record-id"]),
        "url": warc.get("warc-target-uri"),
        "record_type": warc["warc-type"],
        "refers_to": _page_id(warc.get("warc-refers-to")),
        "payload_bytes": int(_fields(http)["content-length"]),
        "payload_digest": digest,
        "payload": payload if warc["warc-type"] == "response" else None,
    }


def read_archives(files: DataFrame, *, range_bytes: int = 16 << 20, payload: bool = True) -> DataFrame:
    """The records of the archives in ``files`` (``path`` and ``bytes``), read
    in ranges of ``range_bytes``; with or without the ``payload``."""
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(range_bytes).cast("long"))
    ranges = files.select("path", F.explode(starts).alias("start"))
    schema = RECORD + ", payload binary" * payload
    names = [x.split()[0] for x in schema.split(", ")]

    def run(batches):
        for b in batches:
            for r in b.to_pylist():
                store, path = _location(r["path"])
                with store.open_input_file(path) as file:
                    held: list[dict] = []
                    for record in members(file, r["start"], r["start"] + range_bytes):
                        held.append({n: x for n, x in parse_record(record).items() if n in names})
                        if len(held) == 200:
                            yield pa.RecordBatch.from_pylist(held, arrow)
                            held = []
                    yield pa.RecordBatch.from_pylist(held, arrow)

    kinds = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    arrow = pa.schema([(n, kinds[k]) for n, k in (x.split() for x in schema.split(", "))])
    # A range's row is tiny and stands for megabytes, so Spark must not merge the
    # tasks: with a number of their own they stay.
    count = ranges.count()
    return ranges.repartition(max(count, 1), "path", "start").mapInArrow(run, schema)


def page_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives all pages, each payload once, and lists the records that a
    reader finds in the archives."""
    files = write_archives(table(spark, tables_dir, "pages"), run_folder(spark, "warc"))
    return read_archives(files, payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
