"""Test WARC archives with round trips and an independent reader. All corruption is intentional."""

import gzip
import random
import tracemalloc
import zlib
from base64 import b32encode
from datetime import UTC, datetime
from hashlib import sha1

import pytest

from comeback.llm import queries, warc
from comeback.llm.page_archives import (
    archive_pages,
    index_archived_pages,
    build_page_chunks,
)
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import PAGE_SCHEMA, generate_text, with_conflicting_columns

LONG_TEXT = generate_text(random.Random(11), 1_000, "zh") * 300
EMBEDDED_WARC_HEADER = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00"
# (page_id, url, html, expected ID of the page that its revisit record refers to)
ROWS = [
    (1, "http://a.example/", "same", 7),
    (7, "http://b.example/a b\r\nWARC-Type: revisit", "same", None),
    (None, "http://c.example/", "same", 7),
    (-2, None, None, 3),
    (3, "", "", None),
    (4, "http://a.example/東京", EMBEDDED_WARC_HEADER, None),
    (4, "http://a.example/東京", EMBEDDED_WARC_HEADER, None),
    (5, "http://a.example/long", LONG_TEXT, 6),
    (6, "http://a.example/long", LONG_TEXT, None),
]


def digest(payload):
    return b32encode(sha1(payload).digest()).decode()


def expected_index_row(page_id, html, refers_to):
    payload = (html or "").encode()
    record_type = "revisit" if refers_to else "response"
    return page_id, len(payload), digest(payload), record_type, refers_to, True


def read_gzip_members(archive_dir):
    """Yield the decompressed gzip members of all archives in a directory."""
    for data in (file.read_bytes() for file in archive_dir.glob("*.warc.gz")):
        while data:
            decompressor = zlib.decompressobj(wbits=31)
            yield decompressor.decompress(data)
            data = decompressor.unused_data


@pytest.fixture(scope="module")
def pages(spark):
    return with_conflicting_columns(
        make_df(spark, [row[:3] for row in ROWS], PAGE_SCHEMA)
    )


@pytest.fixture(scope="module")
def folder(pages, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "with space"
    fetched_at = datetime(2024, 5, 6, tzinfo=UTC)
    assert archive_pages(
        pages, str(archive_dir), fetched_at, chunk_bytes=70_001
    ) == len(ROWS)
    return archive_dir


def test_pages_round_trip_with_deduplicated_payloads(spark, folder):
    index = index_archived_pages(warc.read_chunks(spark, str(folder)))
    assert_same_rows(
        index.drop("url"), [expected_index_row(row[0], *row[2:]) for row in ROWS]
    )
    assert (
        sum(member.count(LONG_TEXT.encode()) for member in read_gzip_members(folder))
        == 1
    )


def test_each_gzip_member_is_a_spec_compliant_record(folder):
    records = list(read_gzip_members(folder))
    assert len(records) == len(ROWS)
    for record in records:
        header, _, block = record.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (version, fields["WARC-Date"]) == ("WARC/1.1", "2024-05-06T00:00:00Z")
        assert len(fields) == len(lines)
        assert block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        assert ("WARC-Profile" in fields) == (fields["WARC-Type"] == "revisit")


def test_chunks_respect_size_limit_and_include_running_digest(spark, folder):
    chunks = warc.read_chunks(spark, str(folder), chunk_bytes=500_000)
    chunks = chunks.where("record_id LIKE '<urn:page:6:%'")
    payload = b""
    for chunk_number, chunk in enumerate(sorted(chunks.collect())):
        payload += chunk.data
        assert len(chunk.data) <= 500_000
        assert (chunk.chunk_number, chunk.bytes_so_far) == (chunk_number, len(payload))
        assert (chunk.digest_so_far, chunk.is_last) == (
            digest(payload),
            payload == LONG_TEXT.encode(),
        )
    assert payload == LONG_TEXT.encode()


def test_shuffled_chunks_with_duplicates_produce_same_records(spark, folder, tmp_path):
    chunks = warc.read_chunks(spark, str(folder), chunk_bytes=100_000).repartition(7)
    warc.write_chunks(chunks, str(tmp_path / "copy"))
    assert sorted(read_gzip_members(tmp_path / "copy")) == sorted(
        set(read_gzip_members(folder))
    )


def test_reads_large_record_with_bounded_memory(tmp_path):
    with gzip.open(tmp_path / "huge.gz", "wb", 1) as file:
        file.writelines(
            [b"WARC/1.0\r\ncontent-length: 64000000\r\n\r\n", bytes(64_000_000)]
        )
    tracemalloc.start()
    with gzip.open(tmp_path / "huge.gz") as file:
        assert (
            sum(len(row[5]) for row in warc._read_records(file, "huge", 100_000))
            == 64_000_000
        )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 2_000_000


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(
    pages, without_broadcasts
):
    revisits = build_page_chunks(pages, min_revisit_bytes=5).where(
        "warc_header LIKE '%WARC-Profile%'"
    )
    assert [row.record_id.split(":")[2] for row in revisits.collect()] == ["5"]


def test_incomplete_record_fails_on_write_and_read(spark, pages, folder, tmp_path):
    with pytest.raises(Exception, match="lacks its chunks|out of order"):
        warc.write_chunks(
            build_page_chunks(pages).where("chunk_number <> 1"), str(tmp_path / "out")
        )
    assert not list(tmp_path.iterdir())
    (tmp_path / "cut.warc").write_bytes(max(read_gzip_members(folder), key=len)[:-100])
    with pytest.raises(Exception, match="ends inside record"):
        warc.read_chunks(spark, str(tmp_path)).collect()


def test_detects_corrupted_payload(spark, folder, tmp_path):
    (tmp_path / "altered.warc").write_bytes(
        b"".join(read_gzip_members(folder)).replace(b"same", b"s4me")
    )
    index = index_archived_pages(warc.read_chunks(spark, str(tmp_path)))
    assert [row.page_id for row in index.collect() if not row.intact] == [7]


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert archive_pages(make_df(spark, [], PAGE_SCHEMA), str(tmp_path / "out")) == 0
    assert (
        index_archived_pages(warc.read_chunks(spark, str(tmp_path / "out"))).collect()
        == []
    )


def test_sample_pages_round_trip(spark, small_dir):
    pages = queries.read_table(spark, small_dir, "pages").collect()
    index = queries.archive_index(spark, small_dir).select(
        "page_id", "payload_digest", "url"
    )
    expected = [(page.page_id, digest(page.html.encode()), page.url) for page in pages]
    assert_same_rows(index, expected)
