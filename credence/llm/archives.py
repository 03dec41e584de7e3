"""WARC archives of web pages, with one gzip member per record and an offset index.

A crawler's archive may come as one gzip stream over the whole file, which can
only be read from its start. ``normalise`` inflates such a stream once, writes
every record again as a gzip member of its own, and notes each member's offset
and length in an index, so that readers can fetch single records. Records
whose payload another record already holds become revisits, which name that
record instead of repeating the payload.

Archives are files of a store that pyarrow's file systems reach (a shared
folder, HDFS, object stores). A task writes under a fresh name, and only names
that finished tasks return are ever read, so lost or repeated tasks do no harm.
"""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.session import run_folder, table_path

CHUNK = 1 << 18
# An archive is closed once its payloads have this many bytes.
ARCHIVE_BYTES = 32_000_000
GZIP = 31  # zlib's window bits for the gzip format
LEVEL = 3


def sha1_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _header(fields: dict[str, object]) -> bytes:
    """A record's header; line breaks in values would end a field and are written as spaces."""
    lines = (f"{k}: {' '.join(str(v).splitlines())}" for k, v in fields.items())
    return ("WARC/1.1\r\n" + "\r\n".join(lines) + "\r\n\r\n").encode()


def _record(page_id: int, url: str, payload: bytes, digest: str) -> bytes:
    return _header({
        "WARC-Type": "response", "WARC-Record-ID": f"<urn:page:{page_id}>", "WARC-Target-URI": url,
        "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "text/html", "Content-Length": len(payload)}) + payload + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives of one gzip stream each under ``folder``.

    Returns archive, page_id, payload_bytes and payload_digest of every record
    written. The result is lazy: write it to a table once, as each evaluation
    writes new archives. A NULL html is an empty payload, a NULL url an empty one.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        out = None
        for batch in batches:
            rows = []
            for page_id, url, html in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    name, size, packer = f"{uuid.uuid4().hex}.warc.gz", 0, zlib.compressobj(LEVEL, wbits=GZIP)
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                payload = html or b""
                digest = sha1_digest(payload)
                out.write(packer.compress(_record(page_id, url or "", payload, digest)))
                rows.append((name, page_id, len(payload), digest))
                size += len(payload)
                if size >= ARCHIVE_BYTES:
                    out.write(packer.flush())
                    out.close()
                    out = None
            yield pa.record_batch([pa.array(c, t) for c, t in zip(
                zip(*rows, strict=True), (pa.string(), pa.int64(), pa.int64(), pa.string()), strict=True)],
                names=["archive", "page_id", "payload_bytes", "payload_digest"])
        if out is not None:
            out.write(packer.flush())
            out.close()

    rows = pages.select(F.col("page_id").cast("long"), "url", F.col("html").cast("binary"))
    return rows.mapInArrow(write, "archive string, page_id long, payload_bytes long, payload_digest string")


class _Inflated(io.RawIOBase):
    """The bytes of a gzip file, of one member or many, inflated as they are read."""

    def __init__(self, file):
        self.file, self.packed, self.plain = file, b"", b""
        self.inflater = zlib.decompressobj(wbits=GZIP)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while not self.plain:
            if self.inflater.eof:
                self.packed = self.inflater.unused_data
                self.inflater = zlib.decompressobj(wbits=GZIP)
            self.packed = self.packed or self.file.read(CHUNK)
            if not self.packed:
                return 0
            self.plain = self.inflater.decompress(self.packed, CHUNK)
            self.packed = self.inflater.unconsumed_tail if not self.inflater.eof else b""
        n = min(len(buffer), len(self.plain))
        buffer[:n] = self.plain[:n]
        self.plain = self.plain[n:]
        return n


def read_records(file) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of a gzipped archive, read once from start to end."""
    stream = io.BufferedReader(_Inflated(file), CHUNK)
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        fields = {}
        while (line := stream.readline().decode("utf-8", "replace").rstrip("\r\n")):
            name, _, value = line.partition(":")
            fields[name] = value.strip()
        yield fields, stream.read(int(fields["Content-Length"]))


def normalise(archives: DataFrame, source: str, target: str) -> DataFrame:
    """Rewrite archives under ``source`` with one gzip member per record under ``target``.

    ``archives`` has one row per archive: its name, and ``revisits``, an array
    of (page_id, refers_to) for the records to turn into revisits. Beside each
    archive a tab-separated index NAME.idx lists page_id, offset and length of
    the members. Returns the new names; lazy like ``write_archives``.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(source)
        goal, goal_root = FileSystem.from_uri(target)
        for batch in batches:
            for row in batch.to_pylist():
                refers = {r["page_id"]: r["refers_to"] for r in row["revisits"] or ()}
                name, offset, index = f"{uuid.uuid4().hex}.warc.gz", 0, []
                with (store.open_input_stream(f"{root}/{row['archive']}", compression=None) as packed,
                      goal.open_output_stream(f"{goal_root}/{name}", compression=None) as out):
                    for fields, block in read_records(packed):
                        page = fields["WARC-Record-ID"].removeprefix("<urn:page:").removesuffix(">")
                        if page.isdigit() and int(page) in refers:
                            fields |= {"WARC-Type": "revisit", "Content-Length": "0", "Payload-Length": len(block),
                                       "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                                       "WARC-Refers-To": f"<urn:page:{refers[int(page)]}>"}
                            block = b""
                        packer = zlib.compressobj(LEVEL, wbits=GZIP)
                        member = packer.compress(_header(fields) + block + b"\r\n\r\n") + packer.flush()
                        out.write(member)
                        index.append(f"{page}\t{offset}\t{len(member)}\n")
                        offset += len(member)
                with goal.open_output_stream(f"{goal_root}/{name}.idx", compression=None) as out:
                    out.write("".join(index).encode())
                yield pa.record_batch({"archive": [name]})

    return archives.select("archive", "revisits").mapInArrow(rewrite, "archive string")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """The records of normalised archives, each fetched by its place in the index.

    Payload size and digest of a response are computed from what was read;
    those of a revisit are the ones it states for the payload it refers to.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("archive").to_pylist():
                with store.open_input_stream(f"{root}/{name}.idx", compression=None) as file:
                    index = [tuple(map(int, line.split(b"\t"))) for line in file.read().splitlines()]
                rows = []
                with store.open_input_file(f"{root}/{name}") as file:
                    for page, offset, length in index:
                        fields, block = next(read_records(io.BytesIO(file.read_at(length, offset))))
                        revisit = fields["WARC-Type"] == "revisit"
                        rows.append((page, int(fields["Payload-Length"]) if revisit else len(block),
                                     fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else sha1_digest(block),
                                     fields["WARC-Type"],
                                     int(fields["WARC-Refers-To"][10:-1]) if revisit else None))
                yield pa.record_batch([pa.array(c, t) for c, t in zip(
                    zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()), strict=True)],
                    names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return archives.select("archive").mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def revisits(records: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Per archive, its records that repeat a payload, and the record to refer to.

    Of records with equal payloads of at least ``least_bytes`` bytes, the one
    with the largest page_id keeps its payload.
    """
    payload = ["payload_digest", "payload_bytes"]
    kept = (records.where(F.col("payload_bytes") >= least_bytes).groupBy(*payload)
            .agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n"))
    repeated = records.join(kept, payload).where("page_id < refers_to")
    listed = repeated.groupBy("archive").agg(F.collect_list(F.struct("page_id", "refers_to")).alias("revisits"))
    return records.select("archive").distinct().join(listed, "archive", "left")


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Archive ``pages`` under ``folder`` without repeated payloads, and read the archives back.

    Page ids are expected to be unique; a row without one is not archived.
    """
    spark = pages.sparkSession
    raw, final = f"{folder}/raw", f"{folder}/warc"
    for store, path in map(FileSystem.from_uri, (raw, final)):
        store.create_dir(path, recursive=True)
    write_archives(pages.where("page_id IS NOT NULL"), raw).write.parquet(f"{folder}/records")
    records = spark.read.parquet(f"{folder}/records")
    # Rows are few and small but stand for whole archives: one task each.
    tasks = max(1, records.select("archive").distinct().count())
    normalise(revisits(records).repartitionByRange(tasks, "archive"), raw, final).write.parquet(f"{folder}/archives")
    return read_archives(spark.read.parquet(f"{folder}/archives"), final)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page as its WARC record says, after writing and reading the archives."""
    return archive_pages(spark.read.parquet(table_path(base_dir, "pages")), run_folder(spark, "page_archives"))
