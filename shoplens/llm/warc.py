"""Write web pages as WARC archives and read chosen records back by byte range.

Each record is a gzip member of its own, so any record can be read alone. Writing
yields an index with a row per record: archive, byte offset, length, URL and digest of the payload.
Readers choose records from the index first. The chosen byte ranges are sorted within
each archive, ranges that lie close together are fetched in one read, and only those
records are unpacked.

Of pages with the same payload one is stored whole, as a ``response``; the others are
``revisit`` records that name it and hold the HTTP header alone.

Tasks write archives straight to the shared folder, each attempt under a name of its own; the
index lists only what successful tasks wrote, so a lost executor leaves unused files at most.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.files import file_system
from shoplens.llm.tables import join_ids, saved
from shoplens.sources.storage import run_folder

ARCHIVE_BYTES = 1_000_000_000  # an archive is closed once it has grown to this size
SPAN_BYTES = 64_000_000  # records starting in the same span of an archive are read by one task
GAP_BYTES = 100_000  # unwanted bytes read rather than starting another read
READ_BYTES = 8_000_000  # most bytes fetched in one read, unless a single record is longer

INDEX = "folder string, file string, offset long, length long, record_type string, page_id long, url string, payload_digest string"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"
_ANY = "".join(chr(c) for c in range(0x21, 0x7F))  # characters a header may hold as they are
_ID_BITS = 64


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None, digest: str) -> str:
    """A UUID of the custom version 8: 58 bits of the digest, then the page's id; a random one for a page without id."""
    if page_id is None:
        return "<urn:uuid:%s>" % uuid.uuid4()
    free = int.from_bytes(base64.b32decode(digest)[:8]) >> 6 << _ID_BITS | page_id % (1 << _ID_BITS)
    low = free % (1 << 62)
    middle = (free >> 62) % (1 << 12)
    return "<urn:uuid:%s>" % uuid.UUID(int=(free >> 74) << 80 | 8 << 76 | middle << 64 | 2 << 62 | low)


def page_of(record: str) -> int | None:
    """The page id in a record id; None for a random one."""
    whole = uuid.UUID(record.strip("<>").removeprefix("urn:uuid:")).int
    if whole >> 76 & 15 != 8:
        return None
    free = (whole >> 64) % (1 << 12) << 62 | whole % (1 << 62)
    signed = free % (1 << _ID_BITS)
    return signed - (1 << _ID_BITS) if signed >> (_ID_BITS - 1) else signed


def _record(kind: str, fields: dict[str, str | None], block: bytes) -> bytes:
    """One gzip member with a whole record; fields without a value are left out."""
    head = ["WARC/1.1", "WARC-Type: " + kind, *["%s: %s" % f for f in fields.items() if f[1] is not None]]
    head += ["Content-Length: %d" % len(block), "", ""]
    return gzip.compress("\r\n".join(head).encode() + block + b"\r\n\r\n", compresslevel=4, mtime=0)


@dataclass
class ArchiveWriter:
    """Appends records to one archive file."""

    folder: str
    date: str

    def __post_init__(self):
        store, path = file_system(self.folder)
        store.create_dir(path, recursive=True)
        self.file, self.offset = "pages-%s.warc.gz" % uuid.uuid4().hex, 0
        self._out = store.open_output_stream("%s/%s" % (path, self.file), compression=None)
        info = {"WARC-Record-ID": record_id(None, ""), "WARC-Date": self.date, "WARC-Filename": self.file}
        self._append("warcinfo", info | {"Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n")

    def _append(self, kind: str, fields: dict[str, str | None], block: bytes) -> tuple[int, int]:
        data = _record(kind, fields, block)
        self._out.write(data)
        at, self.offset = self.offset, self.offset + len(data)
        return at, len(data)

    def add(self, page_id: int | None, url: str | None, payload: bytes, original: int | None) -> tuple:
        """Write a page, as a revisit of page ``original`` if there is one, and return its index row."""
        digest, kind = _digest(payload), "response" if original is None else "revisit"
        target = quote(url, safe=_ANY) if url else "about:blank"
        fields = {
            "WARC-Record-ID": record_id(page_id, digest),
            "WARC-Date": self.date,
            "WARC-Target-URI": target,
            "WARC-Payload-Digest": "sha1:" + digest,
            "Content-Type": "application/http;msgtype=response",
        }
        if original is not None:
            fields["WARC-Refers-To"] = record_id(original, digest)
            fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html;charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
        at, length = self._append(kind, fields, http if original is not None else http + payload)
        return self.folder, self.file, at, length, kind, page_id, url, digest

    def close(self) -> None:
        self._out.close()


def _write(batches: Iterator[pa.RecordBatch], folder: str, date: str, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    writer = None
    for batch in batches:
        rows = []
        for page_id, url, html, original in zip(*batch.columns, strict=True):
            if writer is None or writer.offset >= ARCHIVE_BYTES:
                if writer is not None:
                    writer.close()
                writer = ArchiveWriter(folder, date)
            payload = html.as_buffer().to_pybytes() if html.is_valid else b""
            rows.append(writer.add(page_id.as_py(), url.as_py(), payload, original.as_py()))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
    if writer is not None:
        writer.close()


_INDEX_ROWS = pa.schema(
    [
        (name, pa.int64() if kind == "long" else pa.string())
        for name, kind in (column.split(" ") for column in INDEX.split(", "))
    ]
)


def write_archives(pages: DataFrame, folder: str, *, least_bytes: int = 0, date: datetime | None = None) -> DataFrame:
    """Write a record for every row of ``page_id``, ``url`` and ``html`` to archives in ``folder``; return their saved index.

    Of rows whose html is equal and has ``least_bytes`` or more in UTF-8, the one with the largest
    page_id is stored whole and the others refer to it. Null html is an empty payload. Rows that tie for the largest
    id, and equal rows that all lack an id, are each stored whole. Other columns are ignored.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html")
    )
    content = F.coalesce("html", F.lit(""))
    long_enough = F.when(F.octet_length(content) >= least_bytes, F.unhex(F.sha1(content.cast("binary"))))
    keyed = rows.withColumn("same", long_enough)
    stored = keyed.filter("same IS NOT NULL").groupBy("same").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
    repeated = saved(stored.filter("n > 1 AND original IS NOT NULL").drop("n"), "repeated_payloads")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))
    ready = join_ids(keyed, repeated, "same", "left").select("page_id", "url", F.col("html").cast("binary"), refers.alias("original"))
    stamp = (date or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return saved(ready.mapInArrow(partial(_write, folder=folder, date=stamp, schema=_INDEX_ROWS), INDEX), "archive_index")


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def parse_record(member: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC header, HTTP header and payload of one packed page record."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, _fields(http), payload


def coalesced(ranges: list[tuple[int, int]]) -> Iterator[tuple[int, int, int]]:
    """Join sorted (offset, length) ranges into reads: number of ranges, offset and length of each read."""
    count = start = end = 0
    for offset, length in ranges:
        if count and (offset - end > GAP_BYTES or offset + length - start > READ_BYTES):
            yield count, start, end - start
            count = 0
        if not count:
            start, end = offset, offset
        count, end = count + 1, max(end, offset + length)
    if count:
        yield count, start, end - start


def _read(batches: Iterator[pa.RecordBatch], payloads: bool) -> Iterator[pa.RecordBatch]:
    """Read the records of sorted index rows: folder, file, offset, length, url."""
    handle, opened = None, None
    for batch in batches:
        rows = list(zip(*[c.to_pylist() for c in batch.columns], strict=True))
        first = 0
        while first < len(rows):
            place = rows[first][:2]
            last = next((i for i in range(first, len(rows)) if rows[i][:2] != place), len(rows))
            if place != opened:
                store, path = file_system(place[0])
                handle, opened = store.open_input_file("%s/%s" % (path, place[1])), place
            for count, start, length in coalesced([row[2:4] for row in rows[first:last]]):
                data = handle.read_at(length, start)
                out = []
                for _, _, offset, size, url in rows[first : first + count]:
                    fields, http, payload = parse_record(data[offset - start : offset - start + size])
                    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
                    if kind == "response" and (_digest(payload) != digest or len(payload) != int(http["Content-Length"])):
                        raise ValueError("damaged record at byte %d of %s/%s" % (offset, *place))
                    refers = fields.get("WARC-Refers-To")
                    row = page_of(fields["WARC-Record-ID"]), url, kind, refers and page_of(refers), int(http["Content-Length"]), digest
                    out.append((*row, payload if kind == "response" else None) if payloads else row)
                first += count
                kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
                names = [c.split(" ")[0] for c in RECORDS.split(", ")] + ["payload"]
                columns = list(zip(*out, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names[: len(columns)])


def read_records(index: DataFrame, *, payloads: bool = True) -> DataFrame:
    """Read the records that the given rows of an index name, and check each stored payload against its digest.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (page_id of the record that holds a revisit's payload),
    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1), both of the full payload, and with ``payloads`` the
    ``payload`` itself, null for revisits. Filter the index to read a part of the archives.
    """
    span = F.floor(F.col("offset") / SPAN_BYTES)
    wanted = index.select("folder", "file", "offset", "length", "url")
    near = wanted.repartition("folder", "file", span).sortWithinPartitions("folder", "file", "offset")
    return near.mapInArrow(partial(_read, payloads=payloads), RECORDS + (", payload binary" if payloads else ""))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every row of ``pages`` in ``folder`` and describe each record as read back from the archives."""
    index = write_archives(spark.read.parquet(folder + "/pages.parquet"), run_folder(spark, "web_archives"))
    return read_records(index, payloads=False)
