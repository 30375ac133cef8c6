"""Writes web pages as WARC archives and reads such archives in splits.

Every record is a gzip member of its own.  A reader's task gets a byte range of a file, searches it for gzip's
magic number, and takes a place for the start of a record only if it decodes to a WARC header.  A task reads the
records that start in its range to their end, even beyond it, so each record has one owner and large files spread over
many tasks.

Writers put each task's file into a shared folder under a new name.  Only files that finished tasks report
reach the folder's list, from which readers start; what a lost executor leaves behind isn't read.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.tables import read_table, written
from shelfscope.session import fresh_path

MAGIC = b"\x1f\x8b\x08"
MIN_SHARED_BYTES = 100
SPLIT_BYTES = 32 << 20
BLOCK = 1 << 20
RECORDS = "page_id string, record_type string, refers_to string, uri string, payload_bytes long, payload_digest string, payload binary"


def with_revisits(pages: DataFrame, id_col: str, payload_col: str) -> DataFrame:
    """Adds ``payload_digest`` and ``refers_to``: the smallest id with the same payload, if that is another row's.

    Payloads under MIN_SHARED_BYTES stand alone.  Only digests are grouped, after partial aggregation.  The shared ones
    are stored, which leaves the join free to split a payload with very many copies over many tasks.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    pages = pages.withColumn("payload_digest", F.sha2(payload, 256))
    shared = written(pages.where(F.octet_length(payload) >= MIN_SHARED_BYTES).groupBy("payload_digest").agg(
        F.min(id_col).alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "shared-payloads")
    joined = pages.join(shared, "payload_digest", "left")
    return joined.withColumn("refers_to", F.when(F.col("refers_to") < F.col(id_col), F.col("refers_to")))


def record(page_id: object, uri: str | None, payload: bytes, digest: str, refers_to: object, date: str) -> bytes:
    """One compressed record; a revisit keeps the HTTP header with the full length, but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    header = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if uri is None else quote(uri, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in header.items() if v is not None)
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + body + b"\r\n\r\n", 5)


def write_warc(pages: DataFrame, folder: str, id_col: str = "page_id", uri_col: str = "url", payload_col: str = "html") -> None:
    """Writes a record per row below ``folder``, a new folder in storage that all executors reach.

    NULL payloads are empty, NULL addresses are left out.  Repeated rows share the smallest id and are all responses.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(f"{root}/records", recursive=True)
        name, size = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{root}/records/{name}", compression=None) as out:
            for batch in batches:
                for page_id, uri, payload, digest, refers_to in zip(*batch.columns):
                    size += out.write(record(page_id.as_py(), uri.as_py(), (payload.as_py() or "").encode(), digest.as_py(), refers_to.as_py(), date))
        yield pa.RecordBatch.from_pydict({"name": [name], "bytes": [size]})

    given = pages.select(F.col(id_col).alias("id"), F.col(uri_col).alias("uri"), F.col(payload_col).alias("payload"))
    rows = with_revisits(given, "id", "payload").select("id", "uri", "payload", "payload_digest", "refers_to")
    rows.mapInArrow(write, "name string, bytes long").write.parquet(f"{folder}/files")


def members(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """The decoded WARC records that start in [start, end)."""
    data, base = b"", start  # ``data`` holds the file's bytes from ``base`` on
    file.seek(start)
    while True:
        at = data.find(MAGIC)
        if at < 0:
            base, data = base + max(0, len(data) - 2), data[-2:]
        else:
            base, data = base + at, data[at:]
        if base >= end:
            return
        if at < 0 or len(data) < 4096:
            more = file.read(BLOCK)
            data += more
            if not more and (at < 0 or not data):
                return
            if at < 0:
                continue
        decoder, parts = zlib.decompressobj(31), []
        try:
            parts.append(decoder.decompress(data[:4096]))
            if not parts[0].startswith(b"WARC/"):
                raise zlib.error("not a record")
        except zlib.error:
            base, data = base + 1, data[1:]
            continue
        read, rest = min(4096, len(data)), data[4096:]
        while not decoder.eof:
            rest = rest or file.read(BLOCK)
            if not rest:
                raise EOFError(f"record at byte {base} is cut off")
            parts.append(decoder.decompress(rest))
            read, rest = read + len(rest), b""
        left = decoder.unused_data + rest
        base, data = base + read - len(decoder.unused_data), left
        yield b"".join(parts)


def named(value: str | None) -> str | None:
    """The id in a record's address: a page id where ``record`` wrote one, else the whole address without brackets."""
    return (value or "").strip("<>").removeprefix("urn:page:") or None


def fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name; indented lines go on with the value above them."""
    lines = head.decode("utf-8", "replace").replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}


def parse(text: bytes) -> Iterator[tuple]:
    """The fields, as in RECORDS, of each record of a member; most members hold one.

    The payload of an HTTP message is what follows its header, as transferred; that of any other record is its whole block.
    Without a digest in the header, the payload's SHA-256 stands in; other digests than SHA-256 keep their label.
    """
    at = 0
    while text.startswith(b"WARC/", at):
        start = text.index(b"\r\n\r\n", at) + 4
        about = fields(text[at : start - 4])
        at = start + int(about["content-length"])
        payload, length = text[start:at], None
        if about.get("content-type", "").lower().startswith("application/http"):
            http, _, payload = payload.partition(b"\r\n\r\n")
            length = fields(http).get("content-length", "")
        revisit = about["warc-type"] == "revisit"
        digest = about.get("warc-payload-digest") or (None if revisit else hashlib.sha256(payload).hexdigest())
        yield (named(about.get("warc-record-id")), about["warc-type"], named(about.get("warc-refers-to")), about.get("warc-target-uri"),
               int(length) if revisit and length and length.isdecimal() else len(payload),
               digest and digest.removeprefix("sha256:"), None if revisit else payload)
        while text.startswith(b"\r\n", at):
            at += 2


def read_warc(spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The records of a folder that ``write_warc`` filled; columns as in RECORDS, payload NULL for revisits."""
    files = spark.read.schema("name string, bytes long").parquet(f"{folder}/files")
    return read_files(files.select(F.concat(F.lit(f"{folder}/records/"), "name").alias("path"), "bytes"), split_bytes)


def read_archives(spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The records of all ``.warc.gz`` files below ``path``, whoever wrote them; columns as in RECORDS.

    All types of records are returned, ``warcinfo`` and ``request`` among them.  A record's id is its address where it
    names no page.  A folder without such files gives an empty table.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").option("recursiveFileLookup", True).load(path)
    return read_files(files.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("bytes")), split_bytes)


def read_files(files: DataFrame, split_bytes: int) -> DataFrame:
    """The records of the files in ``files`` (path, bytes), read in ranges of ``split_bytes``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [column.split()[0] for column in RECORDS.split(", ")]
        types = [{"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[c.split()[1]] for c in RECORDS.split(", ")]

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for splits in batches:
            for path, start, end in zip(*(c.to_pylist() for c in splits.columns)):
                rows, size = [], 0
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as file:
                    for text in members(file, start, end):
                        rows += parse(text)
                        size += len(text)
                        if size > 16 * BLOCK:
                            yield batch(rows)
                            rows, size = [], 0
                if rows:
                    yield batch(rows)

    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(split_bytes).cast("long")))
    splits = files.where("bytes > 0").select("path", starts.alias("start")).withColumn("end", F.col("start") + split_bytes)
    # One small row stands for megabytes, so the rows are dealt out over all tasks.
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return splits.repartition(tasks, "path", "start").mapInArrow(read, RECORDS)


def page_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all pages, reads the archives back, and reports each page's record and payload digest."""
    folder = fresh_path(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages", "page_id", "url", "html"), folder)
    digest = F.when(F.col("record_type") == "response", F.sha2("payload", 256)).otherwise(F.col("payload_digest"))
    return read_warc(spark, folder).select(
        F.col("page_id").cast("long"), "payload_bytes", digest.alias("payload_digest"), "record_type",
        F.col("refers_to").cast("long"))
