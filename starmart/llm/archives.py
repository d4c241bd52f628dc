"""Web archives (WARC) with a Zstandard dictionary, written and read by tasks.

Every archive file starts with a skippable frame that holds a dictionary built
from the file's own first records; each record then is a frame of its own, so
records compress well although readers can fetch them one at a time. Pages with
an equal payload of at least 100 bytes are stored once: the one with the
smallest page_id is a response record, the others are revisits that refer to it.

Tasks write straight to shared storage under names used only once and return
them in a manifest, which is stored. A task that is run again writes new files,
and files that the manifest does not list are never read. A NULL page counts as
an empty payload, a NULL address is left out of the record. Rows that repeat a
page_id are all written, each judged by its own payload. Pages without an id are
always stored. Other columns do not matter, and an empty table gives no archive.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.tables import new_root, read_stored, write_table

#: Payloads shorter than this are always stored.
LEAST_SHARED_BYTES = 100
DICTIONARY_BYTES = 64 << 10
#: A dictionary is built from at most so much of a file's first records.
SAMPLE_BYTES = 4 << 20
#: Uncompressed size from which a task starts its next file.
FILE_BYTES = 512 << 20
#: Archives are dealt out evenly to at most so many tasks.
MOST_READERS = 20_000
#: Leading bytes of the frame that holds the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
ARCHIVE_DATE = "1970-01-01T00:00:00Z"

_RECORDS = (
    "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload binary"
)


def _open_storage(path: str) -> tuple[fs.FileSystem, str]:
    path = re.sub(r"^file:/+", "/", path)
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def _record(page_id: int | None, url: str | None, html: str | None, refers_to: int | None) -> bytes:
    payload = (html or "").encode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": ARCHIVE_DATE,
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        # An extension field: a revisit does not hold the payload it measures.
        "X-Payload-Length": str(len(payload)),
        "Content-Type": "application/http; msgtype=response",
    }
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"\s", "%20", url)
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    if refers_to is None:
        block += payload
    else:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
    fields["Content-Length"] = str(len(block))
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary of the samples, or None where there are too few to build one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        return None


def _write_file(records: Iterator[bytes], folder: str) -> tuple[str, int]:
    """Write one archive from the next records; returns its path and the number of records."""
    first, size = [], 0
    for record in records:
        first.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    storage, root = _open_storage(folder)
    storage.create_dir(root, recursive=True)
    name = f"{uuid.uuid4().hex}.warc.zst"
    learned = _dictionary(first)
    packer = zstandard.ZstdCompressor(level=3, dict_data=learned)
    count = 0
    with storage.open_output_stream(f"{root}/{name}", compression=None) as out:
        content = learned.as_bytes() if learned else b""
        out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
        for record in chain(first, records):
            out.write(packer.compress(record))
            count += 1
            size += len(record) if count > len(first) else 0
            if count >= len(first) and size >= FILE_BYTES:
                break
    return f"{folder}/{name}", count


def _revisits(pages: DataFrame, root: str) -> DataFrame:
    """Pages whose payload an earlier page has too, with the payload's digest, and that page."""
    spark = pages.sparkSession
    payload = F.col("html").cast("string")
    large = pages.where(F.octet_length(payload) >= LEAST_SHARED_BYTES).select("page_id", F.sha2(payload, 256).alias("digest"))
    write_table(large, root, "digests")
    large = read_stored(spark, root, "digests")
    shared = large.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
    write_table(shared.where("refers_to < last").drop("last"), root, "shared_payloads")
    shared = read_stored(spark, root, "shared_payloads")
    found = large.join(shared, "digest").where("page_id != refers_to")
    write_table(found.select(F.col("page_id").alias("revisit"), "digest", "refers_to").distinct(), root, "revisits")
    return read_stored(spark, root, "revisits")


def write_archives(pages: DataFrame) -> DataFrame:
    """Write all pages to archive files in shared storage; returns the stored manifest (path, records)."""
    spark = pages.sparkSession
    pages = pages.select("page_id", "url", "html")
    root = new_root(spark, "archives")
    revisits = _revisits(pages, root)
    folder = f"{root}/files"

    def write(batches):
        records = (_record(*row) for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for record in records:
            path, count = _write_file(chain([record], records), folder)
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})

    # One id can stand for several payloads, of which only some are copies.
    same = (F.col("page_id") == F.col("revisit")) & (F.sha2(F.col("html").cast("string"), 256) == F.col("digest"))
    rows = pages.join(revisits, same, "left").select(
        F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string"), "refers_to"
    )
    write_table(rows.mapInArrow(write, "path string, records bigint"), root, "manifest")
    return read_stored(spark, root, "manifest")


def _read_file(path: str) -> Iterator[tuple]:
    """The records of an archive, unpacked one after the other."""
    storage, path = _open_storage(path)
    with storage.open_input_stream(path, compression=None) as file:
        kind, size = struct.unpack("<II", file.read(8))
        if kind != DICTIONARY_FRAME:
            raise ValueError(f"{path} does not start with a dictionary")
        learned = zstandard.ZstdCompressionDict(file.read(size)) if size else None
        unpacked = zstandard.ZstdDecompressor(dict_data=learned).stream_reader(file, read_across_frames=True, closefd=False)
        waiting = b""

        def take(count: int) -> bytes:
            nonlocal waiting
            parts = [waiting]
            have = len(waiting)
            while have < count and (more := unpacked.read(max(1 << 16, count - have))):
                parts.append(more)
                have += len(more)
            data = b"".join(parts)
            waiting = data[count:]
            return data[:count]

        while True:
            head = b""
            while b"\r\n\r\n" not in head:
                more = take(1 << 12)
                if not more:
                    break
                head += more
            if not head:
                return
            head, _, rest = head.partition(b"\r\n\r\n")
            waiting = rest + waiting
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            block = take(int(fields["Content-Length"]) + 4)[:-4]
            payload = block.partition(b"\r\n\r\n")[2]
            digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
            stored = fields["WARC-Type"] == "response"
            if stored and hashlib.sha256(payload).hexdigest() != digest:
                raise ValueError(f"{path}: {fields['WARC-Record-ID']} is damaged")
            number = re.compile(r"<urn:page:(-?\d*)>").fullmatch
            page_id = number(fields["WARC-Record-ID"])[1]
            yield (
                int(page_id) if page_id else None, fields.get("WARC-Target-URI"), int(fields["X-Payload-Length"]), digest,
                fields["WARC-Type"], None if stored else int(number(fields["WARC-Refers-To"])[1]), payload if stored else None,
            )


def read_archives(manifest: DataFrame) -> DataFrame:
    """The records of all archives of a manifest; a revisit has no payload but names the page that has it."""

    def read(batches):
        names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, size = [], 0
                for row in _read_file(path):
                    rows.append(row)
                    size += row[2]
                    if size > 4 << 20 or len(rows) == 2000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    # A fixed number of partitions, or Spark would merge the few paths into one and read all archives in one task.
    tasks = min(max(1, manifest.count()), MOST_READERS)
    return manifest.select("path").repartition(tasks).mapInArrow(read, _RECORDS)
