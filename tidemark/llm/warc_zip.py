"""Web archives packed in ZIP files: writing them, and reading single records in place.

A package holds an archive (WARC records, each compressed by itself) and an index with the place
of every record.  Both members are stored, not compressed, so a record can be read with one range
request once the ZIP's directory has told where the archive begins.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_work_dir
from .staging import staged

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/records.jsonl"
#: A package is closed once its archive has this many bytes.
PACKAGE_BYTES = 64 << 20
#: Payloads below this size are never replaced by a reference to an equal one.
LEAST_SHARED = 100
RECORD = "id string, type string, refers_to string, payload_digest string, payload_bytes bigint, payload binary"


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "file:///", path)))


def warc_record(id: str, url: str, html: bytes, refers_to: str | None, date: str) -> bytes:
    """A response with the page, or a revisit that names the response with an equal payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + html
    more = "" if refers_to is None else (
        f"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"
        f"WARC-Refers-To: <urn:page:{refers_to}>\r\n")
    head = (f"WARC/1.1\r\nWARC-Type: {'response' if refers_to is None else 'revisit'}\r\nWARC-Record-ID: <urn:page:{id}>\r\n"
            f"WARC-Target-URI: {re.sub(r'[\x00-\x20]', '', url)}\r\nWARC-Date: {date}\r\n{more}"
            f"WARC-Payload-Digest: sha256:{hashlib.sha256(html).hexdigest()}\r\n"
            f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n")
    return head.encode() + block + b"\r\n\r\n"


def write_packages(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z",
                   package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write ``pages`` (id, url, html, refers_to: strings) as ZIP packages; returns their paths.

    Each attempt of a task writes files of its own; only those of finished tasks are returned.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_system(folder)
        store.create_dir(root, recursive=True)

        def close(archive: bytearray, index: list[str]) -> pa.RecordBatch:
            name = f"{uuid.uuid4().hex}.wacz"
            with store.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                package.writestr(ARCHIVE, bytes(archive))
                package.writestr(INDEX, "\n".join(index))
            return pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([len(index)])], ["path", "records"])

        archive, index = bytearray(), []
        for batch in batches:
            for row in range(batch.num_rows):
                id, url, html, refers_to = (batch.column(c)[row].as_py() for c in ("id", "url", "html", "refers_to"))
                record = gzip.compress(warc_record(id or "", url or "", (html or "").encode(), refers_to, date), 3)
                index.append(json.dumps({"offset": len(archive), "length": len(record)}))
                archive += record
                if len(archive) >= package_bytes:
                    yield close(archive, index)
                    archive, index = bytearray(), []
        if index:
            yield close(archive, index)

    return staged(pages.select("id", "url", "html", "refers_to").mapInArrow(write, "path string, records bigint"), "packages")


def zip_members(file) -> dict[str, tuple[int, int]]:
    """Where the stored members of a ZIP file lie: name to (offset of the data, length).

    Reads the end of the file, the central directory and the members' own headers, in ZIP or ZIP64 form.
    """

    def read(at: int, n: int) -> bytes:
        file.seek(at)
        return file.read(n)

    size = file.size()
    tail_at = max(0, size - (1 << 16) - 22)
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    length, start = struct.unpack_from("<II", tail, end + 12)
    locator = end - 20
    if locator >= 0 and tail[locator:locator + 4] == b"PK\6\7":
        record = read(struct.unpack_from("<Q", tail, locator + 8)[0], 56)
        length, start = struct.unpack_from("<QQ", record, 40)
    directory, at, members = read(start, length), 0, {}
    while at < len(directory):
        method, packed, full, name_n, extra_n, note_n, header = (
            struct.unpack_from(f"<{kind}", directory, at + place)[0]
            for kind, place in (("H", 10), ("I", 20), ("I", 24), ("H", 28), ("H", 30), ("H", 32), ("I", 42)))
        name = directory[at + 46: at + 46 + name_n].decode()
        extra = directory[at + 46 + name_n: at + 46 + name_n + extra_n]
        spot = 0
        while spot + 4 <= len(extra):
            tag, n = struct.unpack_from("<HH", extra, spot)
            if tag == 1:  # values that don't fit 32 bits, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, spot + 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            spot += 4 + n
        if method == 0:
            members[name] = (header + 30 + sum(struct.unpack("<HH", read(header + 26, 4))), packed)
        at += 46 + name_n + extra_n + note_n
    return members


def parse_record(data: bytes) -> tuple:
    """The columns of RECORD from one WARC record."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    id, refers_to = (fields[f].removeprefix("<urn:page:").removesuffix(">") if f in fields else None
                     for f in ("WARC-Record-ID", "WARC-Refers-To"))
    return (id or None, fields["WARC-Type"], refers_to,
            fields["WARC-Payload-Digest"].removeprefix("sha256:"),
            int(re.search(rb"Content-Length: (\d+)", http)[1]), payload if fields["WARC-Type"] == "response" else None)


def read_packages(packages: DataFrame, records_per_batch: int = 500) -> DataFrame:
    """All records of the packages at ``path``, each fetched by its own range."""
    names = [x.split()[0] for x in RECORD.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, name = file_system(path)
                with store.open_input_file(name) as file:
                    members = zip_members(file)
                    begin, length = members[INDEX]
                    file.seek(begin)
                    places, rows = [json.loads(line) for line in file.read(length).splitlines()], []
                    for k, place in enumerate(places, 1):
                        file.seek(members[ARCHIVE][0] + place["offset"])
                        rows.append(parse_record(gzip.decompress(file.read(place["length"]))))
                        if len(rows) == records_per_batch or k == len(places):
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                            rows = []

    types = [pa.string()] * 4 + [pa.int64(), pa.binary()]
    return packages.select("path").repartition(packages.sparkSession.sparkContext.defaultParallelism).mapInArrow(read, RECORD)


def archive_pages(pages: DataFrame, id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write every page to packages in the cluster's shared folder; returns the packages' paths.

    Of pages with equal payloads of at least LEAST_SHARED bytes, the one with the smallest id is stored and the
    others refer to it; repeated rows of that page are stored again.  A null page is empty; a null id is written as none.
    """
    digest = F.sha2(F.coalesce(html, F.lit("")), 256)
    rows = pages.select(F.col(id).alias("id"), F.col(url).alias("url"), F.col(html).alias("html"), digest.alias("digest"))
    first = (rows.filter(F.octet_length("html") >= LEAST_SHARED).groupBy("digest")
             .agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1").select("digest", "first"))
    linked = rows.join(first, "digest", "left").select(
        F.col("id").cast("string"), "url", "html", F.when(F.col("id") != F.col("first"), F.col("first")).cast("string").alias("refers_to"))
    return write_packages(linked, new_work_dir(pages.sparkSession, "web-archive"))
