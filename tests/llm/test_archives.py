"""Test that WARC archives round-trip and the merged index matches a global sort of captures."""

import base64
import gzip
import hashlib
from collections import Counter
from operator import itemgetter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from skyledger.llm import loser_tree, queries, warc
from skyledger.llm.capture_index import build_capture_histories, url_key
from tests.llm.corpus import EDGE_CASE_PAGES, table
from tests.support import (
    NOW,
    assert_same_rows,
    select_columns,
    read_table,
    collect_rows,
    collect_sorted_values,
)


def brute_force(pages: list[dict]) -> list[dict]:
    expected = []
    for page in pages:
        payload = (page["html"] or "").encode()
        same_payload_ids = [
            other["page_id"]
            for other in pages
            if (other["html"] or "") == (page["html"] or "")
        ]
        first_id = min(
            (page_id for page_id in same_payload_ids if page_id is not None),
            default=None,
        )
        is_first = first_id == page["page_id"]
        expected.append(
            dict(
                page_id=page["page_id"],
                payload_bytes=len(payload),
                payload_digest=base64.b32encode(
                    hashlib.sha1(payload).digest()
                ).decode(),
                record_type="response" if is_first else "revisit",
                refers_to=None if is_first else first_id,
            )
        )
    return expected


def assert_valid_capture_histories(captures: list[dict]) -> None:
    captures = sorted(captures, key=itemgetter("position"))
    assert [capture["position"] for capture in captures] == list(range(len(captures)))
    keys = list(map(itemgetter("url_key", "timestamp"), captures))
    assert keys == sorted(keys)
    visits = Counter()
    for capture in captures:
        visits[capture["url_key"]] += 1
        assert capture["visit"] == visits[capture["url_key"]]


def test_records_match_brute_force(spark, corpus_dir):
    result_df = queries.archived_captures(spark, corpus_dir)
    actual = collect_rows(result_df)
    assert_same_rows(
        select_columns(actual, *result_df.columns[:5]),
        brute_force(read_table(corpus_dir, "pages")),
    )
    assert_valid_capture_histories(actual)


@pytest.fixture
def folder(spark, tmp_path):
    warc.write_archives(
        table(spark, EDGE_CASE_PAGES, "pages"), str(tmp_path), NOW, file_bytes=900
    )
    return tmp_path


def test_writes_valid_warc_files(folder):
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in (folder / "files").iterdir()
    )
    records = []
    while content:
        header, _, content = content.partition(b"\r\n\r\n")
        version, *lines = header.decode("ascii").split("\r\n")
        records.append(dict(line.split(": ", 1) for line in lines))
        length = int(records[-1]["Content-Length"])
        assert (version, content[length : length + 4]) == ("WARC/1.1", b"\r\n\r\n")
        content = content[length + 4 :]
    response_ids = {
        r["WARC-Record-ID"] for r in records if r["WARC-Type"] == "response"
    }
    assert {
        r["WARC-Refers-To"] for r in records if r["WARC-Type"] == "revisit"
    } < response_ids
    assert [record["WARC-Date"] for record in records] == [
        "2024-04-08T12:00:00Z"
    ] * len(EDGE_CASE_PAGES)


def test_index_locates_every_payload(spark, folder):
    index_df = build_capture_histories(warc.read_archives(spark, str(folder)))
    fetched_df = warc.fetch_records(
        str(folder), index_df.filter("record_type = 'response'")
    )
    assert set(collect_sorted_values(fetched_df, "payload")) == {
        (page["html"] or "").encode() for page in EDGE_CASE_PAGES
    }


def test_reading_truncated_archive_raises(spark, folder):
    # Truncate one file to simulate corruption.
    file = min((folder / "files").iterdir())
    file.write_bytes(file.read_bytes()[:-9])
    with pytest.raises(Exception, match="ends inside the record"):
        warc.read_archives(spark, str(folder)).collect()


def test_merges_sorted_runs_when_histories_span_ranges(spark, tmp_path):
    pages_df = spark.range(1500, numPartitions=4).select(
        col("id").alias("page_id"),
        expr("concat('http://site', if(id % 2 = 0, 50, id % 97), '.example/')").alias(
            "url"
        ),
        expr("string(id % 40)").alias("html"),
        expr("timestamp_seconds(id * 7919 % 1000 * 3600)").alias("fetched_at"),
    )
    warc.write_archives(pages_df, str(tmp_path), NOW)
    records_df = warc.read_archives(spark, str(tmp_path))
    captures = collect_rows(
        build_capture_histories(
            records_df.union(records_df), run_bytes=30_000, block_lines=3
        )
    )
    assert_valid_capture_histories(captures)
    assert Counter(capture["page_id"] for capture in captures) == dict.fromkeys(
        range(1500), 2
    )
    assert min(capture["timestamp"] for capture in captures) == "19700101000000"


@pytest.mark.parametrize(
    "url, key",
    [
        (
            "https://user@WWW.Blog.Example.org:443/A/?b=2&a=1#top",
            "org,example,blog)/a?a=1&b=2",
        ),
        ("http://example.org", "org,example)/"),
        ("example.org:8080/a b?", "org,example:8080)/a%20b"),
        ("http://[::1]/x", "[::1])/x"),
        ("", ")/"),
    ],
)
def test_url_keys(url, key):
    assert url_key(url) == key


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.text(max_size=2))))
def test_loser_tree_merges_sorted_runs(runs):
    merged = loser_tree.merge_sorted_runs([iter(sorted(run)) for run in runs])
    assert list(merged) == sorted(line for run in runs for line in run)
