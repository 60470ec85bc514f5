"""All pages and archives in these tests, including the corrupt ones, are synthetic."""

import gzip
import itertools
import random
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpora import fail_first_task_attempt, generate_text, table
from waybook.llm.warc_reader import DAMAGED_RECORD_TYPE, _GzipMemberReader, read_warc
from waybook.llm.warc_writer import write_warc

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def member(block: bytes, level: int = 6) -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nX: a\r\n b\r\nX: c\r\nContent-Length: {len(block)}"
    return gzip.compress(header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n", level)


def test_pages_round_trip_with_duplicates_as_revisits_of_lowest_id(
    spark, tmp_path, as_if_large
):
    duplicate_html, short_html = "é" * 50, "x" * 99
    rows = [(n, f"http://a.example/{n}", duplicate_html) for n in range(5, 60)]
    rows += [(1, None, short_html), (2, "http://a.example/ñ b\r\nX: y", short_html)]
    rows += [(3, "", None), (4, "", "")]
    rows += [
        rows[0],
        (None, None, duplicate_html),
        (70, None, "\r\n\r\nWARC/1.1\r\n" + generate_text(1, 90_000)),
    ]
    write_warc(
        fail_first_task_attempt(table(spark, rows, PAGES_SCHEMA)),
        tmp_path / "w",
        file_bytes=2000,
    )

    records = read_warc(spark, tmp_path / "w", split_bytes=3001).collect()
    actual = Counter(
        (
            r.headers.get("page-id"),
            r.record_type,
            r.headers.get("refers-to-page-id"),
            r.payload,
        )
        for r in records
    )
    assert actual == Counter(
        (
            (page_id and str(page_id), "revisit", "5", b"")
            if html == duplicate_html and page_id != 5
            else (str(page_id), "response", None, (html or "").encode())
        )
        for page_id, _, html in rows
    )
    by_page_id = {record.headers.get("page-id"): record for record in records}
    assert (
        by_page_id["6"].headers["warc-refers-to"]
        == by_page_id["5"].headers["warc-record-id"]
    )
    assert by_page_id["6"].http_headers["content-length"] == "100"
    assert by_page_id["2"].target_uri == "http://a.example/%C3%B1%20b%0D%0AX:%20y"
    assert by_page_id["1"].target_uri == "about:blank"


@pytest.mark.parametrize("split_bytes", [997, 65_536, 10**9])
def test_reads_each_record_once_when_payloads_contain_nested_archives(
    spark, tmp_path, split_bytes
):
    rng = random.Random(1)
    nested_archive = b"".join(member(rng.randbytes(900)) for _ in range(150))
    blocks = [
        b"first",
        nested_archive,
        b"\x1f\x8b\x08" * 500,
        b"",
        member(b"inner"),
        *[b"plain"] * 30,
    ]
    members = [member(block, level=0) for block in blocks]
    (tmp_path / "a b.warc.gz").write_bytes(b"".join(members))
    (tmp_path / "empty.warc.gz").touch()

    records = sorted(
        read_warc(spark, tmp_path, split_bytes).collect(), key=lambda r: r.offset
    )
    assert [record.payload for record in records] == blocks
    assert [r.offset for r in records] == [
        0,
        *itertools.accumulate(map(len, members[:-1])),
    ]
    assert records[0].headers["x"] == "a b, c"


def test_split_can_start_at_any_byte_offset(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(
        member(b"one") + member(b"two") + member(b"three")
    )
    payloads = [record.payload for record in read_warc(spark, tmp_path, 1).collect()]
    assert sorted(payloads) == [b"one", b"three", b"two"]


@pytest.mark.parametrize("damaged", [member(b"cut")[:-5], b"junk" + member(b"after")])
def test_corrupt_archive_raises_by_default(spark, tmp_path, damaged):
    (tmp_path / "a.warc.gz").write_bytes(member(b"whole") * 3 + damaged)
    with pytest.raises(Exception, match="a.warc.gz is damaged"):
        read_warc(spark, tmp_path, 50).collect()


@pytest.mark.parametrize("split_bytes", [701, 50_000, 10**9])
def test_salvage_mode_reads_valid_records_once_and_reports_corrupt_records(
    spark, tmp_path, split_bytes
):
    rng = random.Random(2)
    blocks = [rng.randbytes(1000) for _ in range(400)]
    members = list(map(member, blocks))
    corrupt_members = {
        0: b"junk",
        100: members[100][:500] + bytes(20) + members[100][520:],
        200: members[200][:300],
        300: gzip.compress(b"WARC/1.0\r\nWARC-Type: resource\r\n\r\nno length"),
        399: members[399][:-5],
    }
    members = [
        corrupt_members.get(n, valid_member) for n, valid_member in enumerate(members)
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))

    rows = (
        read_warc(spark, tmp_path, split_bytes, salvage=True).sort("offset").collect()
    )
    assert [row.offset for row in rows] == [
        0,
        *itertools.accumulate(map(len, members[:-1])),
    ]
    assert [row.payload for row in rows] == [
        None if n in corrupt_members else blocks[n] for n in range(400)
    ]
    skipped_bytes = [
        int(row.headers["skipped-bytes"])
        for row in rows
        if row.record_type == DAMAGED_RECORD_TYPE
    ]
    assert skipped_bytes == list(map(len, corrupt_members.values()))


def test_rejects_multi_record_gzip_member_without_full_decompression():
    record = gzip.decompress(member(random.Random(3).randbytes(50_000)))
    reader = _GzipMemberReader(pa.BufferReader(gzip.compress(record * 400, 0)))
    tracemalloc.start()
    try:
        with pytest.raises(ValueError, match="exactly one record"):
            reader.record_at(0)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < reader.size / 10


def test_long_headers_round_trip(spark, tmp_path):
    url = "http://a.example/" + random.Random(4).randbytes(100_000).hex()
    write_warc(table(spark, [(1, url, "body")], PAGES_SCHEMA), tmp_path / "w")
    (record,) = read_warc(spark, tmp_path / "w", split_bytes=10_000).collect()
    assert (record.target_uri, record.payload) == (url, b"body")


def test_empty_input_produces_no_records(spark, tmp_path):
    write_warc(table(spark, [], PAGES_SCHEMA), tmp_path / "w")
    assert read_warc(spark, tmp_path / "w").isEmpty()
