"""Archives of made-up pages: an exact round trip, and the format read with plain Python."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os

import pytest

from shoplens.llm import files, warc

SCHEMA = "page_id long, url string, html string, offset string, same int, original string"


@pytest.fixture(scope="module")
def rows():
    long = "<p>" + "wörd " * 200_000
    html = ["<a>", "<b>", "<a>", "", None, "\r\n\r\n", long, "é", "<a>", long + "x"]
    made = [(i, "http://h/%d" % i, text, "x", 1, "y") for i, text in enumerate(html)]
    return made + [(-7, "bad url\r\nWARC-Type: é", "<b>", "x", 1, "y"), (20, None, "only", None, None, None), (None, "http://n/", "<a>", "x", 1, "y"), (None, "u", "z", "", 1, "")]


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_round_trip(spark, rows, scratch_dir):
    index = warc.write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3), scratch_dir)
    got = {(r.page_id, r.url): r for r in warc.read_records(index).collect()}
    assert len(got) == len(rows)
    for page_id, url, html, *_ in rows:
        payload, read = (html or "").encode(), got[page_id, url]
        original = max((r[0] for r in rows if r[0] is not None and (r[2] or "") == (html or "")), default=None)
        assert (read.payload_bytes, read.payload_digest) == (len(payload), digest(payload))
        assert read.refers_to == (original if original != page_id else None)
        assert read.record_type == ("response" if read.refers_to is None else "revisit")
        assert read.payload == (payload if read.refers_to is None else None)
    chosen = warc.read_records(index.filter("url = 'http://h/7'")).collect()
    assert [(r.page_id, bytes(r.payload)) for r in chosen] == [(7, "é".encode())]


def test_short_payloads_are_stored_whole(spark, rows, scratch_dir):
    index = warc.write_archives(spark.createDataFrame(rows, SCHEMA), scratch_dir, least_bytes=4)
    assert {r.record_type for r in index.select("record_type").collect()} == {"response"}


def test_records_are_gzip_members_in_order(spark, rows, scratch_dir):
    index = warc.write_archives(spark.createDataFrame(rows, SCHEMA).coalesce(1), scratch_dir).orderBy("offset").collect()
    with open(os.path.join(scratch_dir, index[0].file), "rb") as handle:
        packed = handle.read()
    assert index[-1].offset + index[-1].length == len(packed)
    assert all(a.offset + a.length == b.offset for a, b in zip(index, index[1:]))
    whole = gzip.decompress(packed)
    assert whole.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n") and whole.endswith(b"\r\n\r\n")
    head = gzip.decompress(packed[index[0].offset :][: index[0].length]).partition(b"\r\n\r\n")[0].decode()
    assert "WARC-Type: " + index[0].record_type in head.split("\r\n")


def test_damage_is_noticed(spark, scratch_dir):
    index = warc.write_archives(spark.createDataFrame([(1, "u", "text", "", 1, "")], SCHEMA), scratch_dir)
    place = index.first()
    fields = {"WARC-Record-ID": warc.record_id(1, digest(b"text")), "WARC-Payload-Digest": "sha1:" + digest(b"text")}
    with open(os.path.join(scratch_dir, place.file), "r+b") as handle:  # made-up damage: another payload under the same digest
        handle.seek(place.offset)
        member = warc._record("response", fields, b"HTTP/1.1 200 OK\r\nContent-Length: 4\r\n\r\ntxet")
        handle.write(member.ljust(place.length, b"\0")[: max(place.length, len(member))])
    with pytest.raises(Exception, match="damaged record"):
        warc.read_records(index).collect()


def test_near_ranges_are_read_together():
    ranges = [(0, 10), (10, 5), (20 + warc.GAP_BYTES, 5), (10**7, warc.READ_BYTES + 1), (2 * 10**7, 1)]
    assert list(warc.coalesced(ranges)) == [(2, 0, 15), (1, 20 + warc.GAP_BYTES, 5), (1, 10**7, warc.READ_BYTES + 1), (1, 2 * 10**7, 1)]
    assert list(warc.coalesced([])) == []


@pytest.mark.parametrize("page_id", [0, 1, -1, 2**63 - 1, -(2**63)])
def test_record_ids_hold_page_ids(page_id):
    assert warc.page_of(warc.record_id(page_id, digest(b"x"))) == page_id


def test_no_pages(spark, scratch_dir):
    assert warc.read_records(warc.write_archives(spark.createDataFrame([], SCHEMA), scratch_dir)).count() == 0


def test_folders_are_named_as_spark_names_them(scratch_dir):
    for name in (scratch_dir, "file:" + scratch_dir, "file://" + scratch_dir):
        assert files.file_system(name)[1] == scratch_dir
    assert files.file_system("s3a://bucket/some/folder?region=eu-west-1")[1] == "bucket/some/folder"
