"""Web archives packed in ZIP files: write them, and read single records by byte range.

Each ZIP stores a compressed WARC file as it is, with an index of its records beside it. The
reader finds both through the ZIP's directory and then fetches only the bytes of the records
it is after, so nothing is extracted and one large archive is read by many tasks.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcheck.llm import words as W
from haulcheck.session import read_table, run_folder

# Payloads from this size on are stored once; other records with them only refer there.
REVISIT_BYTES = 1000
ARCHIVE_BYTES = 256 << 20
# Neighbouring records fetched in one read.
READ_BYTES = 4 << 20

WARC_MEMBER, INDEX_MEMBER = "archive/data.warc.gz", "indexes/index.cdxj"


class Member(NamedTuple):
    """A file in a ZIP archive: where its stored bytes begin, and how many there are."""

    name: str
    method: int
    start: int
    size: int


def _extra(fields: bytes, wanted: int) -> bytes:
    at = 0
    while at + 4 <= len(fields):
        kind, size = struct.unpack_from("<HH", fields, at)
        if kind == wanted:
            return fields[at + 4:at + 4 + size]
        at += 4 + size
    return b""


def read_directory(file) -> list[Member]:
    """Members of an open ZIP file, from its central directory, ZIP64 or not."""
    size = file.size()
    tail_at = max(0, size - 65557 - 20)
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP archive: it has no end-of-directory record")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07":
        file.seek(struct.unpack_from("<Q", tail, end - 12)[0])
        count, length, start = struct.unpack_from("<QQQ", file.read(56), 32)
    file.seek(start)
    directory, members, at = file.read(length), [], 0
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, names, extras, comments = struct.unpack_from("<IIHHH", directory, at + 20)
        head, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + names].decode("utf-8", "replace")
        wide = _extra(directory[at + 46 + names:at + 46 + names + extras], 1)
        # Only fields too large for 32 bits are there, in this order.
        if full == 0xFFFFFFFF:
            wide = wide[8:]
        if packed == 0xFFFFFFFF:
            packed, wide = struct.unpack_from("<Q", wide)[0], wide[8:]
        if head == 0xFFFFFFFF:
            head = struct.unpack_from("<Q", wide)[0]
        file.seek(head + 26)
        members.append(Member(name, method, head + 30 + sum(struct.unpack("<HH", file.read(4))), packed))
        at += 46 + names + extras + comments
    return members


def open_folder(uri: str) -> tuple[FileSystem, str]:
    """The file system of an address and the path in it; Hadoop's names for S3 are understood."""
    return FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", uri))


def record_ranges(file) -> Iterator[tuple[int, int]]:
    """Start and length in the ZIP file of every record, by index; without one, by reading.

    Archives must be stored, not compressed once more: a compressed one has no record that
    could be read alone, and raises ``ValueError``. An index may be compressed.
    """
    members = read_directory(file)
    archives = {m.name: m for m in members if re.search(r"\.warc(\.gz)?$", m.name)}
    for m in archives.values():
        if m.method:
            raise ValueError(f"{m.name} is compressed in its ZIP archive")
    indexed = set()
    for index in (m for m in members if re.search(r"\.cdxj?$", m.name)):
        file.seek(index.start)
        data = file.read(index.size)
        for line in (zlib.decompress(data, -15) if index.method else data).splitlines():
            if b"{" in line:
                entry = json.loads(line[line.index(b"{"):])
                name = next((n for n in archives if f"/{n}".endswith(f"/{entry['filename']}")), None)
                if name is None:
                    raise ValueError(f"{index.name} names {entry['filename']}, which the ZIP archive lacks")
                indexed.add(name)
                yield archives[name].start + int(entry["offset"]), int(entry["length"])
    for name, m in archives.items():
        if name not in indexed:
            yield from (_walk if name.endswith(".gz") else _walk_plain)(file, m)


def _walk_plain(file, member: Member) -> Iterator[tuple[int, int]]:
    """Records of a WARC file that isn't compressed."""
    at, end = member.start, member.start + member.size
    while at < end:
        head = b""
        while b"\r\n\r\n" not in head:
            file.seek(at + len(head))
            part = file.read(min(1 << 12, end - at - len(head)))
            if not part:
                raise ValueError(f"{member.name} ends within a record")
            head += part
        head = head[:head.index(b"\r\n\r\n") + 4]
        size = len(head) + int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", head)[1]) + 4
        if at + size > end:
            raise ValueError(f"{member.name} ends within a record")
        yield at, size
        at += size


def _walk(file, member: Member) -> Iterator[tuple[int, int]]:
    """Records of a WARC file compressed record by record."""
    at, end = member.start, member.start + member.size
    while at < end:
        unpack, here = zlib.decompressobj(31), at
        while not unpack.eof:
            file.seek(here)
            part = file.read(min(1 << 16, end - here))
            if not part:
                raise ValueError(f"{member.name} ends within a record")
            unpack.decompress(part)
            here += len(part)
        here -= len(unpack.unused_data)
        yield at, here - at
        at = here


def _record(row: dict) -> bytes:
    digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
    # Line breaks would end a header; in an address they are escaped.
    url = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row["url"] or "")
    payload = (row["html"] or "").encode()
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    refers = row["keeper"] is not None and row["keeper"] != row["id"]
    body = http if refers else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if refers else 'response'}",
            f"WARC-Record-ID: <urn:page:{'' if row['id'] is None else row['id']}>",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Target-URI: {url}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(body)}"]
    if refers:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{row['keeper']}>"]
    return gzip.compress("\r\n".join([*head, "\r\n"]).encode() + body + b"\r\n\r\n", 3, mtime=0)


def _write(batches: Iterator[pa.RecordBatch], folder: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Write a task's records to archives under new names; only finished ones are told."""
    fs, root = open_folder(folder)
    fs.create_dir(root, recursive=True)
    rows = (row for batch in W.slices(batches, "html") for row in batch.to_pylist())
    row = next(rows, None)
    while row is not None:
        name, index, at = f"{uuid.uuid4().hex}.zip", [], 0
        with fs.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w") as archive:
            with archive.open(WARC_MEMBER, "w", force_zip64=True) as warc:
                while row is not None and at < limit:
                    record = _record(row)
                    warc.write(record)
                    index.append(json.dumps({"url": row["url"], "filename": "data.warc.gz",
                                             "offset": str(at), "length": str(len(record))}))
                    at += len(record)
                    row = next(rows, None)
            archive.writestr(INDEX_MEMBER, "".join(f"- 19700101000000 {x}\n" for x in index))
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([len(index)])],
                                         ["archive", "n_records"])


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url",
                   html: str = "html", limit: int = ARCHIVE_BYTES) -> DataFrame:
    """Write a record for each page to ZIP archives in ``folder``; returns their list.

    ``folder`` must be open to all executors. Of pages with equal payloads of
    ``REVISIT_BYTES`` or more, the one with the largest id holds the payload, the others
    refer to it. A null payload counts as empty, a null address too; a page without an id
    never holds a payload for others. Equal ids hold their payload each. The list is kept
    beside the archives, so what a failed task left behind is never read.
    """
    rows = pages.select(F.col(page_id).cast("long").alias("id"), F.col(url).alias("url"),
                        F.col(html).alias("html")).withColumn("digest", F.sha1(F.coalesce("html", F.lit(""))))
    keepers = rows.where(F.octet_length("html") >= REVISIT_BYTES).groupBy("digest").agg(
        F.max("id").alias("keeper"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    rows.join(keepers, "digest", "left").mapInArrow(
        lambda b: _write(b, folder, limit), "archive string, n_records long").write.parquet(f"{folder}/list")
    return pages.sparkSession.read.parquet(f"{folder}/list")


def _locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of neighbouring records: the archive, and start and length of each."""
    for batch in batches:
        for path in batch.column("archive").to_pylist():
            fs, name = open_folder(path)
            runs: list[list[int]] = []
            with fs.open_input_file(name) as file:
                for start, length in sorted(record_ranges(file)):
                    if not runs or start + length - runs[-1][0] > READ_BYTES:
                        runs.append([])
                    runs[-1] += (start, length)
            yield pa.RecordBatch.from_arrays(
                [pa.array([path] * len(runs), pa.string()), pa.array(runs, pa.list_(pa.int64()))],
                ["archive", "ranges"])


def parse_record(packed: bytes) -> dict:
    """A record's headers and payload; a revisit's payload is null."""
    data = gzip.decompress(packed) if packed[:2] == b"\x1f\x8b" else packed
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (
        x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])}
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    stated = re.search(rb"(?i)content-length: *(\d+)", http)
    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex() if revisit \
        else hashlib.sha1(payload).hexdigest()
    return {"record_type": fields["warc-type"], "record_id": fields["warc-record-id"].strip("<>"),
            "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
            "url": fields.get("warc-target-uri"), "payload_digest": digest,
            "payload_bytes": int(stated[1]) if revisit and stated else len(payload),
            "payload": None if revisit else payload}


_RECORD = pa.schema([("record_type", pa.string()), ("record_id", pa.string()), ("refers_to", pa.string()),
                     ("url", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                     ("payload", pa.binary())])


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, ranges in zip(batch.column("archive").to_pylist(), batch.column("ranges").to_pylist()):
            fs, name = open_folder(path)
            with fs.open_input_file(name) as file:
                file.seek(ranges[0])
                data = file.read(ranges[-2] + ranges[-1] - ranges[0])
            rows = [parse_record(data[i - ranges[0]:i - ranges[0] + n])
                    for i, n in zip(ranges[::2], ranges[1::2])]
            yield from pa.Table.from_pylist(rows, _RECORD).to_batches()


def read_archives(archives: DataFrame) -> DataFrame:
    """All records in the ZIP archives that column ``archive`` lists.

    Columns: ``record_type``, ``record_id``, ``refers_to``, ``url``, ``payload_digest``
    (hexadecimal SHA-1), ``payload_bytes`` and ``payload``. A revisit states digest and size
    of the payload it refers to and has none itself.
    """
    parts = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = archives.select("archive").mapInArrow(_locate, "archive string, ranges array<long>")
    return runs.repartition(parts, F.xxhash64("archive", "ranges")).mapInArrow(
        _fetch, "record_type string, record_id string, refers_to string, url string, "
                "payload_digest string, payload_bytes long, payload binary")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and tell what each record holds."""
    folder = run_folder(spark, "web-archives")
    records = read_archives(write_archives(read_table(spark, tables_dir, "pages"), folder))

    def page(name: str):
        return F.regexp_extract(name, r"(-?\d+)$", 1).try_cast("long")

    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", page("refers_to").alias("refers_to"))
