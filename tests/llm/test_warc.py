"""Tests for WARC archives and their merged capture index. All pages are synthetic test data."""

import gzip
import random
from base64 import b32encode
from hashlib import sha1

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from daymark.llm import loser_tree
from daymark.llm.capture_index import (
    read_capture_index,
    read_payloads,
    write_capture_index,
)
from daymark.llm.capture_lines import build_url_key
from daymark.llm.queries import archived_pages
from daymark.llm.warc import write_archives
from tests.llm.corpora import make_df_with_conflicting_columns, random_text
from tests.tables import TODAY, make_df, nulls_last, collect_rows, sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string, seconds bigint"
RESULT_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)
HOT_URL = "http://www.example.org/news"
ROWS = [
    *((n, HOT_URL, f"edition {n % 7}", TODAY - 3600 * n) for n in range(1, 201)),
    *(
        (n, f"https://s{n % 9}.example.com/{n}", random_text(n, 60), TODAY)
        for n in range(201, 400)
    ),
    (-5, None, None, None),
    (-4, "", "", 0),
    (
        -3,
        "http://example.com/é ü\r\nWARC-Type: forged",
        "é😀\r\n\r\nWARC/1.1\r\n\r\n",
        1,
    ),
    *[(-2, "http://[broken", "twice", 2)] * 2,
    (-1, "http://example.com/long", random_text(0, 200_000), 3),
    (None, "http://example.com/unnamed", "twice", 4),
]


def expected_digest(payload):
    return b32encode(sha1(payload).digest()).decode()


def expected_captures(rows, min_revisit_bytes=0):
    captures = []
    for page_id, _, html, *_ in rows:
        payload = (html or "").encode()
        original_id = min(
            row[0]
            for row in rows
            if (row[2] or "") == (html or "") and row[0] is not None
        )
        is_revisit = page_id != original_id and len(payload) >= min_revisit_bytes
        type_and_reference = (
            ("revisit", original_id) if is_revisit else ("response", None)
        )
        captures.append(
            (page_id, len(payload), expected_digest(payload), *type_and_reference)
        )
    return sorted(captures, key=nulls_last)


def write_test_archives(pages_df, folder, **options):
    write_archives(
        pages_df, f"{folder}/archives", F.timestamp_seconds("seconds"), **options
    )


def build_and_read_index(spark, folder, **options):
    write_capture_index(spark, f"{folder}/archives", f"{folder}/index", **options)
    return read_capture_index(spark, f"{folder}/index")


@pytest.fixture(scope="module")
def crawl(spark, tmp_path_factory):
    """Write many small archives and index them with short runs to force a multi-pass merge."""
    folder = tmp_path_factory.mktemp("crawl")
    write_test_archives(
        make_df_with_conflicting_columns(spark, ROWS, PAGES_SCHEMA),
        folder,
        archive_bytes=30_000,
    )
    build_and_read_index(spark, folder, parts=6, run_lines=20, fan_in=3)
    return folder


@pytest.mark.parametrize("k", [0, 1, 2, 3, 7, 8, 33])
def test_loser_tree_merges_k_sorted_runs(k):
    rng = random.Random(k)
    runs = [
        sorted(rng.randbytes(rng.randrange(2)) for _ in range(rng.randrange(9)))
        for _ in range(k)
    ]
    assert list(loser_tree.merge(runs)) == sorted(item for run in runs for item in run)


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("HTTPS://me@WWW.Example.org:443/A/?b=2&a=1#top", "org,example)/a?a=1&b=2"),
        ("http://blog.example.org:8080", "org,example,blog:8080)/"),
        ("about:blank", "about:blank"),
    ],
)
def test_url_keys(url, key):
    assert build_url_key(url) == key


def test_deduplicates_payloads_including_edge_case_rows(spark, crawl):
    captures_df = read_capture_index(spark, f"{crawl}/index")
    assert sorted_rows(captures_df.select(*RESULT_COLUMNS)) == expected_captures(ROWS)
    response_ids = {row[0] for row in expected_captures(ROWS) if row[3] == "response"}
    expected_payloads = [
        (row[0], (row[2] or "").encode()) for row in ROWS if row[0] in response_ids
    ]
    assert sorted_rows(read_payloads(captures_df, f"{crawl}/archives")) == sorted(
        expected_payloads
    )


def test_index_partitions_are_globally_sorted_and_balanced_despite_url_skew(crawl):
    partitions = [
        file.read_bytes().splitlines() for file in sorted(crawl.glob("index/part-*"))
    ]
    lines = [line for partition in partitions for line in partition]
    assert lines == sorted(lines)
    assert len(lines) == len(ROWS)
    assert max(map(len, partitions)) < len(ROWS) / 4


def test_url_history_is_ordered_by_capture_time(spark, crawl):
    history_df = read_capture_index(
        spark, f"{crawl}/index", "https://example.org/news/"
    )
    actual = collect_rows(history_df.select("page_id", F.unix_seconds("captured_at")))
    assert actual == [(n, TODAY - 3600 * n) for n in range(200, 0, -1)]


def test_archives_are_valid_gzip_and_revisits_reference_stored_responses(crawl):
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in crawl.glob("archives/*.gz")
    )
    headers = []
    while content:
        header, _, content = content.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        assert version == "WARC/1.1"
        headers.append(dict(line.split(": ", 1) for line in lines))
        content = content[int(headers[-1]["Content-Length"]) + 4 :]
    headers_by_id = {header["WARC-Record-ID"]: header for header in headers}
    assert {header["WARC-Type"] for header in headers} == {
        "warcinfo",
        "response",
        "revisit",
    }
    for revisit in (header for header in headers if header["WARC-Type"] == "revisit"):
        original = headers_by_id[revisit["WARC-Refers-To"]]
        assert original["WARC-Type"] == "response"
        assert original["WARC-Payload-Digest"] == revisit["WARC-Payload-Digest"]


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [
        (n, HOT_URL, html, 0) for n, html in enumerate(["abc", "abc", "abcé", "abcé"])
    ]
    write_test_archives(
        make_df(spark, PAGES_SCHEMA, rows), tmp_path, min_revisit_bytes=5
    )
    assert sorted_rows(
        build_and_read_index(spark, tmp_path).select(*RESULT_COLUMNS)
    ) == expected_captures(rows, 5)


def test_indexing_fails_on_truncated_archive(spark, tmp_path):
    write_test_archives(make_df(spark, PAGES_SCHEMA, ROWS[:1]), tmp_path)
    (file,) = tmp_path.glob("archives/*.gz")
    file.write_bytes(file.read_bytes()[:-5])
    with pytest.raises(PythonException, match="cut off"):
        build_and_read_index(spark, tmp_path)


def test_empty_input_produces_empty_index(spark, tmp_path):
    write_test_archives(make_df(spark, PAGES_SCHEMA, []), tmp_path)
    assert build_and_read_index(spark, tmp_path).isEmpty()


def test_archived_pages_returns_every_page(spark, sample_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    ]
    assert sorted_rows(
        archived_pages(spark, sample_dir).select(*RESULT_COLUMNS)
    ) == expected_captures(rows)
