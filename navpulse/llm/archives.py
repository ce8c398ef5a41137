"""Web pages in WARC files packaged as ZIP archives, written and read by range.

An archive stores ``archive/data.warc.gz``, with one gzip member per record, and
``indexes/index.cdxj``, which says where each record lies. Both are stored without
further compression, so a reader finds them through the ZIP's central directory
and fetches single records from the archive file, without unpacking it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navpulse.llm.storage import Workspace

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
ARCHIVE_BYTES = 32 << 20
SHARED_BYTES = 1000
READ_BYTES = 4 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(page: dict, written: str) -> bytes:
    """A response with its page, or a revisit that names the response with the same payload."""
    revisit = page["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}\r\n\r\n".encode()
    block = http if revisit else http + page["payload"]
    digest = base64.b32encode(bytes.fromhex(page["payload_digest"])).decode()
    url = "".join(c for c in page["url"] or "" if c not in "\r\n")
    name = f"urn:uuid:{uuid.uuid4()}" if page["id"] is None else f"urn:page:{page['id']}"
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{name}>", f"WARC-Target-URI: {url}",
            f"WARC-Date: {written}", f"WARC-Payload-Digest: sha1:{digest}"]
    if revisit:
        head += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: <urn:page:{page['refers_to']}>"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Page id, type, reference and payload of one record.

    A response's payload is measured and hashed, and ``intact`` says whether that
    agrees with the record's headers. A revisit has only the headers' values.
    """
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    stated = next(int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
    page = lambda name: int(fields[name][10:-1]) if fields.get(name, "").startswith("<urn:page:") else None
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    revisit = fields["WARC-Type"] == "revisit"
    found = (stated, digest) if revisit else (len(payload), hashlib.sha1(payload).hexdigest())
    return {"id": page("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"),
            "payload_bytes": found[0], "payload_digest": found[1], "payload": None if revisit else payload, "intact": None if revisit else found == (stated, digest)}


class _Sink(io.RawIOBase):
    """What ``zipfile`` needs of an output stream that cannot seek."""

    def __init__(self, stream):
        self.stream = stream

    def writable(self) -> bool:
        return True

    def write(self, data) -> int:
        self.stream.write(data)
        return len(data)


def _locate(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder)


def _write_archive(folder: str, pages: Iterator[dict], archive_bytes: int) -> tuple[str, int]:
    """Write pages to a new archive until it is full; returns its address and its number of records.

    Pages that no longer fit stay in the iterator for the next archive.
    """
    store, path = _locate(folder)
    name, written = f"{uuid.uuid4().hex}.wacz", datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    index, offset = [], 0
    with store.open_output_stream(f"{path}/{name}") as stream, zipfile.ZipFile(_Sink(stream), "w", zipfile.ZIP_STORED) as archive:
        with archive.open(DATA, "w", force_zip64=True) as out:
            for page in pages:
                packed = gzip.compress(_record(page, written), compresslevel=1, mtime=0)
                out.write(packed)
                index.append(json.dumps({"page": page["id"], "offset": offset, "length": len(packed)}))
                offset += len(packed)
                if offset >= archive_bytes:
                    break
        archive.writestr(INDEX, "\n".join(index))
    return f"{folder}/{name}", len(index)


def zip_members(file, size: int) -> dict[str, tuple[int, int]]:
    """Where each stored member's bytes begin and how many there are, from the ZIP's directories."""
    def read(at: int, length: int) -> bytes:
        file.seek(at)
        return file.read(length)

    tail_at = max(0, size - 65557)
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP archive: it has no end of central directory")
    count, length, start = struct.unpack("<HII", tail[end + 10 : end + 20])
    locator = tail_at + end - 20
    if locator >= 0 and (found := read(locator, 20)).startswith(b"PK\x06\x07"):
        record = read(struct.unpack("<Q", found[8:16])[0], 56)
        count, length, start = struct.unpack("<QQQ", record[32:56])
    directory, at, members = read(start, length), 0, {}
    for _ in range(count):
        method, packed, full, name_size, extra_size, comment_size = struct.unpack("<H8xIIHHH", directory[at + 10 : at + 34])
        (local,) = struct.unpack("<I", directory[at + 42 : at + 46])
        name = directory[at + 46 : at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, width = struct.unpack("<HH", extra[:4])
            if kind == 1:  # ZIP64: 64-bit values of the fields that did not fit, in this order
                wide = iter(struct.unpack(f"<{width // 8}Q", extra[4 : 4 + width // 8 * 8]))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                local = next(wide) if local == 0xFFFFFFFF else local
            extra = extra[4 + width :]
        if method == 0:
            name_size_here, extra_size_here = struct.unpack("<HH", read(local + 26, 4))
            members[name] = (local + 30 + name_size_here + extra_size_here, full)
        at += 46 + name_size + struct.unpack("<HH", directory[at + 30 : at + 34])[0] + comment_size
    return members


def _read_archive(address: str) -> Iterator[dict]:
    """Records of one archive, fetched in ranges of a few megabytes."""
    folder, _, name = address.rpartition("/")
    store, path = _locate(folder)
    with store.open_input_file(f"{path}/{name}") as file:
        members = zip_members(file, file.size())
        start, length = members[INDEX]
        file.seek(start)
        places = [json.loads(line) for line in file.read(length).decode().splitlines()]
        base, held, held_at = members[DATA][0], b"", 0
        for place in places:
            if place["offset"] + place["length"] > held_at + len(held):
                held_at = place["offset"]
                file.seek(base + held_at)
                held = file.read(min(max(READ_BYTES, place["length"]), members[DATA][1] - held_at))
            yield parse_record(gzip.decompress(held[place["offset"] - held_at :][: place["length"]]))


def write_archives(
    pages: DataFrame, space: Workspace, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", archive_bytes: int = ARCHIVE_BYTES
) -> DataFrame:
    """Write one record per page; returns the archives' addresses and record counts.

    Of pages with equal payloads of ``SHARED_BYTES`` or more, the one with the
    largest id holds the payload and the others refer to it. Null HTML is an empty
    payload. Pages without an id, and repeated rows of the page that others refer to,
    hold their own payload. Other columns are ignored. A task that is run again writes new archives; only those of the
    attempt that succeeded are in the result. An archive that has reached ``archive_bytes`` is followed by another.
    """
    payload = F.coalesce(F.col(html_col).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("payload_digest", F.sha1("payload")).withColumn("payload_bytes", F.octet_length("payload").cast("long"))
    shared = rows.where(F.col("payload_bytes") >= SHARED_BYTES).groupBy("payload_digest").agg(F.max("id").alias("newest"), F.count("*").alias("n"))
    shared = space.keep(shared.where("n > 1").select("payload_digest", "newest"), "shared-payloads")
    refers = F.when((F.col("payload_bytes") >= SHARED_BYTES) & (F.col("newest") != F.col("id")), F.col("newest"))
    rows = rows.join(shared, "payload_digest", "left").withColumn("refers_to", refers).drop("newest")
    folder = space.path("archives")
    store, path = _locate(folder)
    store.create_dir(path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = (row for batch in batches for at in range(0, batch.num_rows, 500) for row in batch.slice(at, 500).to_pylist())
        for first in rest:
            address, n = _write_archive(folder, chain([first], rest), archive_bytes)
            yield pa.RecordBatch.from_arrays([pa.array([address]), pa.array([n], pa.int64())], ["archive", "records"])

    return space.keep(rows.mapInArrow(write, "archive string, records long"), "archive-list")


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the archives: id, url, type, reference, and payload with its length and digest.

    ``intact`` is false for a response whose payload differs from what its headers
    state; length and digest are those of the payload as read.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary(), "intact": pa.bool_()}
        for batch in batches:
            for address in batch.column(0).to_pylist():
                held = []
                for record in _read_archive(address):
                    held.append(record)
                    if len(held) == 500:
                        yield pa.RecordBatch.from_pylist(held, pa.schema(kinds))
                        held = []
                if held:
                    yield pa.RecordBatch.from_pylist(held, pa.schema(kinds))

    fields = "id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary, intact boolean"
    # One task for each archive: their addresses are too short for Spark to see how much there is to read.
    return archives.select("archive").repartition(max(1, archives.count())).mapInArrow(read, fields)
