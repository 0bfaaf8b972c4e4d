"""Tests for WARC archives on synthetic pages: lossless round trips, and index lookups that match a full scan."""

import base64
import gzip
import hashlib
from datetime import UTC, datetime

import pytest

from flightlake.llm.capture_index import url_key
from flightlake.llm.task_files import AtomicTaskFile
from flightlake.llm.warc import WarcArchive
from tests.compare import assert_same_rows
from tests.llm.corpora import generate_text, table

SCHEMA = "page_id long, url string, html string"

PAGES = [
    *(
        (
            page_id,
            f"https://{'ab'[page_id % 2]}.example.org/{page_id}",
            f"<p>{page_id % 70}</p>",
        )
        for page_id in range(100)
    ),
    *(
        (page_id, "http://busy.example.com/", f"<p>visit {page_id}</p>")
        for page_id in range(100, 160)
    ),
    (200, None, None),
    (201, "", ""),
    (202, "http://example.org", "WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\né🙂\0"),
    (203, "http://example.organic/", generate_text(1, 200_000)),
    *[(204, "http://example.net/twice", "said twice")] * 2,
    (None, "http://example.net/no-id", "said twice"),
    (-7, "http://example.net/a b\r\né", "odd address"),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("warc")


@pytest.fixture(scope="module")
def archive(spark, folder):
    archive = WarcArchive(spark, str(folder))
    captured_at = datetime(2024, 2, 1, tzinfo=UTC)
    archive.write(
        table(spark, PAGES, SCHEMA),
        captured_at=captured_at,
        file_bytes=8000,
        captures_per_block=4,
    )
    return archive


def read_page_ids(archive, captures_df):
    return sorted(row.page_id for row in archive.read(captures_df).collect())


def test_round_trip(spark, archive):
    expected = []
    for page_id, url, html in PAGES:
        payload = (html or "").encode()
        canonical_id = min(
            other_id
            for other_id, _, other_html in PAGES
            if (other_html or "") == (html or "") and other_id is not None
        )
        length_and_digest = (
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        url = url and url.replace(" b\r\né", "%20b%0D%0A%C3%A9")
        record = (
            ("response", None, *length_and_digest, payload)
            if page_id == canonical_id
            else ("revisit", canonical_id, *length_and_digest, None)
        )
        expected.append((page_id, url, *record))
    assert_same_rows(
        archive.read(archive.index.captures_of(table(spark, PAGES, SCHEMA))), expected
    )


def test_files_use_standard_warc_format(archive, folder):
    files = list((folder / "warc").iterdir())
    record_count = 0
    assert len(files) > 3
    for file in files:
        remaining = gzip.decompress(file.read_bytes())
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and b"\r\nWARC-Date: 2024-02-01T00:00:00Z\r\n" in header
            )
            content_length = int(header.rpartition(b"Content-Length: ")[2])
            assert remaining[content_length : content_length + 4] == b"\r\n\r\n"
            remaining = remaining[content_length + 4 :]
            record_count = record_count + 1
    assert record_count == len(PAGES)


def test_index_lookup_by_url_and_domain(spark, archive):
    urls = [
        ("HTTPS://www.busy.example.com:443#top",),
        ("http://b.example.org/7",),
        ("http://b.example.org/8",),
    ]
    assert read_page_ids(
        archive, archive.index.captures_of(table(spark, urls, "url string"))
    ) == [7, *range(100, 160)]
    domains_df = table(spark, [("Example.org",), ("absent.example",)], "domain string")
    assert read_page_ids(archive, archive.index.captures_under(domains_df)) == [
        *range(100),
        202,
    ]


def test_url_key_canonicalization(spark):
    expected = {
        "https://www.Example.org/a?y=2&x=1#top": "org,example,)/a?x=1&y=2",
        "http://user@m.example.org:8080": "org,example,m,:8080)/",
        "example.org./a@b": "org,example,)/a@b",
        None: ",)/",
    }
    assert (
        dict(
            table(spark, list(zip(expected)), "url string")
            .select("url", url_key("url"))
            .collect()
        )
        == expected
    )


def test_small_payloads_are_not_written_as_revisit_records(spark, tmp_path):
    pages_df = table(
        spark, [(1, "a", "x"), (2, "b", "x"), (3, "c", "xyz"), (4, "d", "xyz")], SCHEMA
    )
    archive = WarcArchive(spark, tmp_path.as_uri())
    archive.write(pages_df, min_revisit_bytes=3)
    records_df = archive.read(archive.index.captures_of(pages_df))
    assert dict(records_df.select("page_id", "refers_to").collect()) == {
        1: None,
        2: None,
        3: None,
        4: 3,
    }


def test_task_retry_does_not_duplicate_files(tmp_path):
    for _ in range(2):
        file = AtomicTaskFile(str(tmp_path))
        file.append(b"same content")
        name = file.finish(".bin")
    assert [path.name for path in tmp_path.iterdir()] == [name]


def test_empty_input(spark, tmp_path):
    archive = WarcArchive(spark, str(tmp_path))
    archive.write(table(spark, [], SCHEMA))
    assert archive.read(
        archive.index.captures_of(table(spark, PAGES, SCHEMA))
    ).isEmpty()
