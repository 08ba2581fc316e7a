"""Web archives (WARC) whose payloads are read and written in chunks.

Payloads equal to one that is stored elsewhere become revisit records. An archive is read as
a table of chunks: record, chunk number, bytes, and the digest so far. So no
payload needs to fit in memory at once.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from base64 import b32decode, b32encode
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.common import saved, slices
from stratum.session import run_dir

CHUNK_BYTES = 1 << 20
ARCHIVE_BYTES = 1 << 28
DATE = "1970-01-01T00:00:00Z"
CHUNKS = ("record_id string, record_type string, refers_to string, uri string, payload_bytes long, "
          "chunk int, data binary, bytes_so_far long, digest_so_far string, last boolean")


def plan_revisits(pages: DataFrame, least_bytes: int = 1000, id_col: str = "page_id", payload_col: str = "html", uri_col: str = "url") -> DataFrame:
    """``id``, ``uri``, ``payload`` and ``refers_to``: null where the payload is stored, else the id that stores it.

    Of equal payloads of at least ``least_bytes``, the one with the largest id is stored. A null payload is
    empty. A null id refers to any other; null ids alone are all stored.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(uri_col).alias("uri"), F.coalesce(F.col(payload_col), F.lit("")).alias("payload"))
    rows = rows.withColumn("key", F.when(F.octet_length("payload") >= least_bytes, F.unhex(F.sha2("payload", 256))))
    keep = (rows.where("key is not null").groupBy("key").agg(F.max("id").alias("keep"), F.count("*").alias("n"))
            .where("n > 1").select("key", "keep"))
    return rows.join(keep, "key", "left").select("id", "uri", "payload", F.when(~F.col("keep").eqNullSafe(F.col("id")), F.col("keep")).alias("refers_to"))


def _head(record_id: str, kind: str, uri: str | None, digest: bytes, length: int, refers_to: str | None) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    lines = [b"WARC/1.1", f"WARC-Type: {kind}".encode(), f"WARC-Record-ID: <urn:page:{record_id}>".encode(), f"WARC-Date: {DATE}".encode(),
             b"WARC-Target-URI: " + b" ".join((uri or "").encode().split()), b"WARC-Payload-Digest: sha1:" + b32encode(digest), b"Content-Type: application/http; msgtype=response"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>".encode(), b"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines.append(f"Content-Length: {len(http) + (length if refers_to is None else 0)}".encode())
    return b"\r\n".join(lines) + b"\r\n\r\n" + http


def write_archives(rows: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Writes ``rows`` (see :func:`plan_revisits`) as compressed archives below ``folder``; returns their ``path`` and ``records``.

    Each attempt of a task writes files of its own, and only those of attempts that succeed are listed.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        name, part, out, size, count, done = f"{base}/{TaskContext.get().partitionId():06d}-{TaskContext.get().taskAttemptId()}", 0, None, 0, 0, []
        for batch in slices(batches, 64):
            for record_id, uri, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    out, size, count = store.open_output_stream(f"{name}-{part}.warc.gz", compression=None), 0, 0
                kind, own = ("response", memoryview(payload)) if refers_to is None else ("revisit", memoryview(b""))
                with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=1, mtime=0) as member:
                    member.write(_head(record_id or "", kind, uri, hashlib.sha1(payload).digest(), len(payload), refers_to))
                    for start in range(0, len(own), CHUNK_BYTES):
                        member.write(own[start:start + CHUNK_BYTES])
                    member.write(b"\r\n\r\n")
                size, count = size + len(own), count + 1
                if size >= archive_bytes:
                    out.close()
                    done.append((f"{name}-{part}.warc.gz", count))
                    out, part = None, part + 1
        if out is not None:
            out.close()
            done.append((f"{name}-{part}.warc.gz", count))
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())], ["path", "records"])

    return saved(rows.select(F.col("id").cast("string"), "uri", F.col("payload").cast("binary"), F.col("refers_to").cast("string"))
                 .mapInArrow(run, "path string, records long"), f"{folder}-list")


def read_records(stream: io.BufferedIOBase, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple]:
    """The chunks of all records of an uncompressed archive stream, in the columns of ``CHUNKS``."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {line[:40]!r}")
        head = dict(x.rstrip(b"\r\n").split(b": ", 1) for x in iter(stream.readline, b"\r\n"))
        left, payload_bytes = int(head[b"Content-Length"]), 0
        while left:
            line = stream.readline()
            left -= len(line)
            if line.lower().startswith(b"content-length:"):
                payload_bytes = int(line.split(b":")[1])
            if line == b"\r\n":
                break
        page = [x[10:-1].decode() if x else None for x in (head[b"WARC-Record-ID"], head.get(b"WARC-Refers-To"))]
        fixed = page[0], head[b"WARC-Type"].decode(), page[1], head[b"WARC-Target-URI"].decode(), payload_bytes
        stored, so_far, chunk, sha = b32decode(head[b"WARC-Payload-Digest"][5:]).hex(), 0, 0, hashlib.sha1()
        while left:
            data = stream.read(min(left, chunk_bytes))
            if not data:
                raise ValueError(f"record {page[0]} ends early")
            left, so_far = left - len(data), so_far + len(data)
            sha.update(data)
            if not left and sha.hexdigest() != stored:
                raise ValueError(f"record {page[0]} does not match its digest")
            yield *fixed, chunk, data, so_far, sha.hexdigest(), not left
            chunk += 1
        if not chunk:
            yield *fixed, 0, b"", 0, stored, True
        stream.read(4)


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunk table of the archives listed in ``path``; see ``CHUNKS``. A revisit is one empty chunk with the digest it names."""
    names = [x.split()[0] for x in CHUNKS.split(", ")]
    kinds = [pa.string()] * 4 + [pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            store, name = fs.FileSystem.from_uri(path)
            rows, size = [], 0
            with store.open_input_stream(name, compression=None) as raw, io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 18) as stream:
                for row in read_records(stream, chunk_bytes):
                    rows.append(row)
                    size += len(row[6]) + 200
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    # A given number keeps Spark from merging the short list into one task.
    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(run, CHUNKS)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Writes every page to archives, reads them back, and lists what each record holds."""
    folder = f"{run_dir(spark, 'archives')}/warc"
    listed = write_archives(plan_revisits(spark.read.parquet(f"{root}/pages.parquet")), folder)
    return (read_archives(listed).where("last")
            .select(F.col("record_id").try_cast("long").alias("page_id"), "payload_bytes", F.col("digest_so_far").alias("payload_digest"),
                    "record_type", F.col("refers_to").try_cast("long").alias("refers_to")))
