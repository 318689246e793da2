"""Test WARC archive validity, round trips and range reads. All URLs are synthetic."""

import gzip
import hashlib
import io
from datetime import datetime

import duckdb
import pytest

from fairlead.llm import jobs
from fairlead.llm.capture_index import search_index, url_key, write_index
from fairlead.llm.warc import read_captures, read_domains, write_archive
from fairlead.operators.frames import literal_frame
from tests.llm.corpus import with_clashing_columns
from tests.support import to_multiset, evaluate_expression

CAPTURED_AT = datetime(2026, 5, 4, 12)
LARGE, SMALL = "é" * 500, "x" * 999
ADVERSARIAL_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00" * 100_000

# (page ID, URL, HTML, expected record type, expected ID of the referenced page)
PAGES = [
    (1, "http://a.example/1", LARGE, "revisit", 9),
    (None, "http://b.example/", LARGE, "revisit", 9),
    (9, "https://www.shop.a.example:8080/9", LARGE, "response", None),
    (2, "http://ab.example/2", SMALL, "response", None),
    (3, "http://ab.example/3", SMALL, "response", None),
    (3, "http://ab.example/3", SMALL, "response", None),
    (4, None, None, "response", None),
    (5, "no url\r\nWARC-Type: revisit", "", "response", None),
    (6, "http://ü.example/日本", ADVERSARIAL_PAYLOAD, "response", None),
    *(
        (page_id, "http://hot.example/", f"<p>{page_id}", "response", None)
        for page_id in range(10, 60)
    ),
]


def make_pages_df(spark, rows):
    schema = "page_id long, url string, html string"
    return with_clashing_columns(
        literal_frame(spark, [row[:3] for row in rows], schema)
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("archive") / "100% [odd] name"
    pages_df = make_pages_df(spark, PAGES).repartition(3)
    write_archive(pages_df, str(folder), CAPTURED_AT, file_bytes=2_000, block_lines=3)
    return folder


def test_round_trip_returns_each_page_once_with_full_payload(spark, archive):
    captures_df = read_captures(make_pages_df(spark, PAGES), str(archive)).drop("url")
    expected = [
        (page_id, record_type, refers_to, (html or "").encode())
        for page_id, _, html, record_type, refers_to in PAGES
    ]
    assert to_multiset(captures_df) == to_multiset(expected)


def test_archive_files_parse_as_valid_warc(archive):
    records = []
    for file in archive.glob("records/*.warc.gz"):
        stream = io.BytesIO(gzip.decompress(file.read_bytes()))
        while version := stream.readline():
            header_lines = iter(stream.readline, b"\r\n")
            headers = dict(line.decode()[:-2].split(": ", 1) for line in header_lines)
            payload = stream.read(int(headers["Content-Length"])).split(b"\r\n\r\n", 1)[
                1
            ]
            assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
            records.append((headers, payload))
    payloads = {headers["WARC-Record-ID"]: payload for headers, payload in records}
    assert len(records) == len(PAGES)
    assert len(list(archive.glob("records/*"))) > 3
    for headers, payload in records:
        if headers["WARC-Type"] == "revisit":
            assert payload == b""
            payload = payloads[headers["WARC-Refers-To"]]
        assert (
            headers["WARC-Payload-Digest"]
            == f"sha1:{hashlib.sha1(payload).hexdigest()}"
        )


def test_lookups_by_url_and_by_domain(spark, archive):
    lookup_urls = ["HTTPS://www.A.example:443/1#x", "http://c.example"]
    urls_df = literal_frame(spark, zip(lookup_urls), "url string")
    assert to_multiset(read_captures(urls_df, str(archive))) == to_multiset(
        [(1, "http://a.example/1", "revisit", 9, LARGE.encode())]
    )
    domains_df = literal_frame(
        spark, [("a.example",), ("shop.a.example",)], "domain string"
    )
    assert to_multiset(
        read_domains(domains_df, str(archive)).select("page_id")
    ) == to_multiset([(1,), (9,)])


def test_index_lookup_reads_only_matching_block(spark, tmp_path):
    entries_df = spark.range(1_000).selectExpr(
        "lpad(id, 4, '0') AS key", "string(id) AS entry"
    )
    write_index(entries_df, str(tmp_path), block_lines=10)
    # The first block of every file is deliberately corrupted for this test.
    for file in tmp_path.glob("blocks/*.gz"):
        file.write_bytes(bytes(20) + file.read_bytes()[20:])
    keys_df = literal_frame(
        spark, [("0999",), ("0999",), ("0998x",), ("9",), (None,)], "key string"
    )
    assert to_multiset(search_index(keys_df, str(tmp_path))) == to_multiset(
        [("0999", "999")]
    )


def test_url_key_canonicalizes_urls(spark):
    expected = {
        "https://www.Example.org:443/a?y=2&x=1#top": "org,example)/a?x=1&y=2",
        "http://user:pw@blog.example.org.:8080": "org,example,blog:8080)/",
        "example.org?q=a b": "org,example)/?q=a%20b",
        "http://[::1]:80/x": "[::1])/x",
        None: ")/",
    }
    assert evaluate_expression(spark, url_key("x"), expected) == expected


def test_empty_archive_overwrites_existing_archive(spark, tmp_path):
    pages_df = make_pages_df(spark, PAGES[:3])
    write_archive(pages_df, str(tmp_path), CAPTURED_AT)
    write_archive(pages_df.limit(0), str(tmp_path), CAPTURED_AT)
    assert read_captures(pages_df, str(tmp_path)).count() == 0


def test_page_archiving_matches_reference_sql(spark, medium_folder):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_folder}/pages.parquet").create_view("pages")
        expected = connection.sql(jobs.ARCHIVED_PAGES_SQL).fetchall()
    assert to_multiset(jobs.run_page_archiving(spark, medium_folder)) == to_multiset(
        expected
    )
