"""WARC archives: written by many tasks, read back in byte ranges.

Each record is a gzip member of its own.  A reading task looks for the gzip
magic number in its range, accepts a member only if it decodes to a WARC
header, and owns the records that start inside the range; the last one may end
beyond it.  So one large archive is read by as many tasks as it has ranges.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from pennant.llm.stored import stored

#: Payloads from this size on are stored once; further copies refer to them.
REVISIT_BYTES = 1000
#: An archive file is closed once it is this large, and read in ranges of RANGE_BYTES.
FILE_BYTES = 1 << 30
RANGE_BYTES = 8 << 20

_MAGIC = b"\x1f\x8b\x08"
_READ = 1 << 16


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[5:]
    return fs.FileSystem.from_uri(uri)


def _member(page_id: int | None, url: str | None, html: str | None, response: int | None) -> bytes:
    payload = (html or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    fields = [
        ("WARC-Type", "response" if response is None else "revisit"),
        ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
        # A header line ends at a line break, so an address keeps none.
        ("WARC-Target-URI", " ".join((url or "").split())),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("X-Payload-Length", len(payload)),
        ("Content-Type", "application/http; msgtype=response"),
    ]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if response is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{response}>"), ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
        payload = b""
    block = http + payload
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in [*fields, ("Content-Length", len(block))]) + "\r\n"
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row of ``pages (page_id, url, html)`` into new files under ``folder``.

    Of pages with equal payloads of at least 1000 bytes, the one with the
    largest id is stored as ``response`` and the others as ``revisit`` records
    that refer to it; smaller payloads are always stored.  Rows that repeat the
    largest id are all stored.  Null html is an empty payload.

    Returns the files that make up the archive: ``path, bytes, records``.  Files
    that a failed task left behind are not among them.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.when(F.octet_length("html") >= REVISIT_BYTES, F.sha1(F.encode("html", "UTF-8"))))
    copies = pages.where("digest is not null").groupBy("digest").agg(F.max("page_id").alias("response"), F.count("*").alias("n")).where("n > 1")
    # Pages that are stored whole whatever their digest spread over the join instead of meeting at null.
    key = F.coalesce("digest", F.xxhash64("page_id").cast("string"))
    marked = pages.withColumn("digest", key).join(copies.drop("n"), "digest", "left").select(
        "page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("response")), F.col("response")).alias("response"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        out, done = None, []

        def close() -> None:
            if out:
                done.append((name, out.tell(), records))
                out.close()

        records, name = 0, ""
        store.create_dir(root, recursive=True)
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None or out.tell() >= FILE_BYTES:
                    close()
                    name, records = f"pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                out.write(_member(*row))
                records += 1
        close()
        if done:
            names, sizes, counts = zip(*done)
            yield pa.RecordBatch.from_arrays(
                [pa.array([f"{folder}/{n}" for n in names]), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64())], names=["path", "bytes", "records"])

    return stored(marked.mapInArrow(run, "path string, bytes long, records long"), "archive-files")


def records_in_range(data: pa.NativeFile, start: int, end: int) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, header fields and block of each record that starts from ``start`` up to ``end``."""
    held, at = b"", start  # bytes read but not used, and the offset of the first
    data.seek(start)

    def more() -> bool:
        nonlocal held
        new = data.read(_READ)
        held += new
        return bool(new)

    while at < end:
        found = held.find(_MAGIC)
        if found < 0:
            drop = max(0, len(held) - len(_MAGIC) + 1)  # the magic number may lie across two reads
            at, held = at + drop, held[drop:]
            if not more():
                return
            continue
        at, held = at + found, held[found:]
        if at >= end:
            return
        unpacker, parts, size, used = zlib.decompressobj(wbits=31), [], 0, 0
        valid = True
        try:
            while not unpacker.eof:
                if used == len(held):
                    used, kept = 0, held
                    held = data.read(_READ)
                    size += len(kept)
                    if not held:
                        valid = False
                        break
                piece = unpacker.decompress(held[used:])
                used = len(held) - len(unpacker.unused_data)
                parts.append(piece)
                if sum(map(len, parts[:2])) >= 5 and not b"".join(parts[:2]).startswith(b"WARC/"):
                    valid = False
                    break
        except zlib.error:
            valid = False
        record = b"".join(parts)
        if not valid or not record.startswith(b"WARC/") or b"\r\n\r\n" not in record:
            at += 1  # not a record: go on behind this magic number
            data.seek(at)
            held = b""
            continue
        head, _, block = record.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
        yield at, fields, block[: int(fields.get("Content-Length", len(block)))]
        at, held = at + size + used, held[used:]


_RECORDS = "path string, offset long, record_type string, record_id string, url string, refers_to string, payload_bytes long, payload_sha1 string, payload binary"


def read_archives(spark: SparkSession, files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The records of the archives listed in ``files (path, bytes)``, by byte ranges.

    ``payload`` is what a response carries behind its HTTP header, and null for
    a revisit.  Length and SHA-1 of a response are taken from the payload
    itself; those of a revisit from its header.
    """
    ranges = files.where("bytes > 0").select("path", F.explode(F.expr(f"sequence(0L, bytes - 1, {range_bytes}L)")).alias("start"))
    # A stated number of partitions: the rows are tiny, the work behind them is not.
    ranges = ranges.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "path", "start")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in _RECORDS.split(", ")]
        kinds = [pa.int64() if " long" in c else pa.binary() if " binary" in c else pa.string() for c in _RECORDS.split(", ")]
        make = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                store, name = _open(path)
                rows, held = [], 0
                with store.open_input_file(name) as data:
                    for offset, fields, block in records_in_range(data, start, start + range_bytes):
                        payload = block.partition(b"\r\n\r\n")[2] if fields["WARC-Type"] == "response" else None
                        if payload is None:
                            size = int(fields["X-Payload-Length"]) if "X-Payload-Length" in fields else None
                            label = fields.get("WARC-Payload-Digest", "").partition("sha1:")[2]
                            digest = base64.b32decode(label).hex() if label else None
                        else:
                            size, digest = len(payload), hashlib.sha1(payload).hexdigest()
                        rows.append((path, offset, fields["WARC-Type"], fields.get("WARC-Record-ID"), fields.get("WARC-Target-URI"),
                                     fields.get("WARC-Refers-To"), size, digest, payload))
                        held += size or 0
                        if held >= 1 << 22 or len(rows) >= 5000:
                            yield make(rows)
                            rows, held = [], 0
                if rows:
                    yield make(rows)

    return ranges.mapInArrow(run, _RECORDS)
