"""Test WARC round trips and the capture index. All pages and URLs are synthetic."""

import base64
import gzip
import hashlib
import random
from datetime import datetime, timedelta, timezone
from itertools import chain
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from shelfcast.llm.capture_index import (
    CAPTURES_PER_TASK,
    build_capture_index,
    merge_runs,
    url_key,
)
from shelfcast.llm.queries import warc_round_trip
from shelfcast.llm.warc import read_archives, write_archives
from tests.llm.support import create_test_df
from tests.support import configured, collect_sorted_rows

PAGE_SCHEMA = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("html", pa.string())]
)


def compute_payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=9))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(merge_runs(runs)) == sorted(chain(*runs))


def test_round_trip_query_returns_every_page(spark, small_dir):
    pages = pq.read_table(f"{small_dir}/pages.parquet").sort_by("page_id").to_pylist()
    payloads = {page["page_id"]: page["html"].encode() for page in pages}
    expected = [
        (i, len(html), compute_payload_digest(html), "response", None)
        for i, html in payloads.items()
    ]
    assert [
        row[:5] for row in collect_sorted_rows(warc_round_trip(spark, small_dir))
    ] == expected


def test_round_trip_preserves_edge_case_pages(spark, tmp_path):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"
    cases = [
        (None, "http://a.example/", warc_like_html, 2),
        (1, None, None, None),
        (2, "http://a.example/x y\r\nWARC-Type: z", warc_like_html, None),
        (2, "http://a.example/x y\r\nWARC-Type: z", warc_like_html, None),
        (3, "", "", 1),
        (4, "http://é.example/", warc_like_html, 2),
        (5, "no url", random.Random(0).randbytes(2_000_000).hex(), None),
    ]
    archives = write_archives(
        create_test_df(spark, [case[:3] for case in cases], PAGE_SCHEMA),
        f"{tmp_path}/a b",
    )
    records = build_capture_index(read_archives(archives)).orderBy("page_id").collect()
    assert [row.url for row in records[1:3]] == [
        None,
        "http://a.example/x%20y%0D%0AWARC-Type:%20z",
    ]
    for row, (page_id, _, html, refers_to) in zip(records, cases, strict=True):
        payload = (html or "").encode()
        assert (row.page_id, row.refers_to) == (page_id, refers_to)
        assert (row.payload_bytes, row.payload_digest) == (
            len(payload),
            compute_payload_digest(payload),
        )
        assert row.record_type == ("revisit" if refers_to else "response")
        gzip_member = Path(row.archive.removeprefix("file:")).read_bytes()[
            row.offset :
        ][: row.length]
        stored_payload = b"" if refers_to else payload
        assert gzip.decompress(gzip_member).endswith(
            b"\r\n\r\n%b\r\n\r\n" % stored_payload
        )


def test_capture_numbering_continues_across_archives_and_range_partitions(
    spark, tmp_path
):
    start = datetime(2024, 3, 10, tzinfo=timezone.utc)
    urls = [f"http://{host}.example/" for host in ("a", "hot", "z")]
    urls.append("HTTPS://www.hot.example:443#top")
    pages = [
        (i, urls[i % 4], "same", start + timedelta(hours=i * 7 % 120))
        for i in range(120)
    ]
    pages_df = create_test_df(
        spark, pages, PAGE_SCHEMA.append(pa.field("time", pa.timestamp("us", "UTC")))
    )
    settings = {
        CAPTURES_PER_TASK.key: 20,
        "spark.sql.session.timeZone": "America/Denver",
    }
    with configured(spark, settings):
        archives = write_archives(
            pages_df,
            f"{tmp_path}/a",
            time_col="time",
            archive_bytes=5000,
            min_revisit_bytes=5,
        )
        index = build_capture_index(read_archives(archives))
        columns = ("position", "page_id", "capture_no", "timestamp", "record_type")
        actual = collect_sorted_rows(index.select(*columns))
    histories = [
        sorted((page[3], page[0]) for page in pages if f"{host}.example" in page[1])
        for host in ("/a", "hot", "/z")
    ]
    captures = [
        (i, capture_no, f"{time:%Y%m%d%H%M%S}")
        for history in histories
        for capture_no, (time, i) in enumerate(history)
    ]
    assert archives.count() > 4
    assert actual == [
        (position, *capture, "response") for position, capture in enumerate(captures)
    ]


def test_url_key_canonicalizes_urls(spark):
    expected = {
        "https://www.Example.com:443/A?b=1&a=2#c": "com,example)/a?a=2&b=1",
        "http://user@m.example.org:8080": "org,example,m:8080)/",
        "example.net/?": "net,example)/",
        None: "",
    }
    keys = create_test_df(spark, enumerate(expected)).select("text", url_key("text"))
    assert dict(keys.collect()) == expected


def test_read_ignores_orphan_files_and_raises_on_corrupt_archive(spark, tmp_path):
    archives = write_archives(
        create_test_df(spark, [(1, "http://a.example/", "x")], PAGE_SCHEMA),
        str(tmp_path),
    )
    (archive,) = tmp_path.glob("*.warc.gz")
    (tmp_path / "failed-attempt.warc.gz").write_bytes(archive.read_bytes())
    assert collect_sorted_rows(read_archives(archives).select("payload")) == [(b"x",)]
    # Truncate the archive to simulate corruption.
    archive.write_bytes(archive.read_bytes()[:-9])
    with pytest.raises(PythonException, match="is damaged at byte 0"):
        read_archives(archives).collect()


def test_empty_input_produces_empty_index(spark, tmp_path):
    archives = write_archives(create_test_df(spark, [], PAGE_SCHEMA), str(tmp_path))
    assert build_capture_index(read_archives(archives)).collect() == []
