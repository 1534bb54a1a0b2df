"""All pages and URLs in this file are synthetic test data."""

import gzip
import hashlib
import random
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from furrow.llm.capture_index import build_capture_histories, merge_runs, url_key
from furrow.llm.queries import archived_pages
from furrow.llm.warc import read_pages, read_records, write_archives
from tests.builders import collect_rows
from tests.llm.corpus import read_table_rows, with_clashing_columns

PAGES_SCHEMA = "page_id long, url string, html string"
LARGE, SMALL = "é" * 500, "x" * 999


def to_local_path(path):
    return Path(path.removeprefix("file:"))


def test_archived_pages_returns_every_page(spark, archive):
    payloads = {
        page["page_id"]: page["html"].encode()
        for page in read_table_rows(archive, "pages")
    }
    archived_df = archived_pages(spark, archive)
    assert collect_rows(archived_df.drop("url_key", "capture_number", "position")) == [
        (page_id, len(payload), hashlib.sha1(payload).hexdigest(), "response", None)
        for page_id, payload in sorted(payloads.items())
    ]
    assert [
        position for _, position in collect_rows(archived_df, "url_key", "position")
    ] == list(range(1, len(payloads) + 1))


def test_large_payloads_are_deduplicated_and_all_pages_round_trip(spark, tmp_path):
    adversarial_html = (
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\0"
        + random.Random(1).randbytes(1_000_000).hex()
    )
    pages = [
        (1, "http://a/", LARGE),
        (1, "http://a/", LARGE),
        (9, "http://b/", LARGE),
        (None, "http://c/", LARGE),
    ]
    pages += [
        (2, "http://d/", SMALL),
        (3, "http://d/", SMALL),
        (4, None, None),
        (-5, "http://e/ \r\nX: é", adversarial_html),
    ]
    files_df = write_archives(
        with_clashing_columns(spark.createDataFrame(pages, PAGES_SCHEMA)),
        str(tmp_path),
        file_bytes=600,
    )

    records_df = read_records(files_df)
    assert collect_rows(
        records_df.filter("payload_bytes < 2000"),
        "page_id",
        "payload_bytes",
        "record_type",
        "refers_to",
    ) == [
        (None, 1000, "response", None),
        (1, 1000, "revisit", 9),
        (1, 1000, "revisit", 9),
        (2, 999, "response", None),
        (3, 999, "response", None),
        (4, 0, "response", None),
        (9, 1000, "response", None),
    ]
    assert (
        records_df.filter("page_id = 1").first().payload_digest
        == hashlib.sha1(LARGE.encode()).hexdigest()
    )
    expected = [
        *pages[:-2],
        (4, "about:blank", ""),
        (-5, "http://e/%20%0D%0AX:%20é", adversarial_html),
    ]
    assert Counter(collect_rows(read_pages(files_df).drop("fetched_at"))) == Counter(
        expected
    )


def test_record_can_be_read_by_offset(spark, tmp_path):
    noon = datetime(2026, 3, 1, 12, tzinfo=UTC)
    pages_df = spark.createDataFrame(
        [(n, f"http://a/{n}", LARGE, noon) for n in (1, 2)],
        f"{PAGES_SCHEMA}, fetched_at timestamp",
    )
    revisit, response = sorted(
        read_records(write_archives(pages_df.coalesce(1), str(tmp_path))).collect()
    )
    compressed_record = to_local_path(revisit.path).read_bytes()[
        revisit.offset : revisit.offset + revisit.length
    ]
    header_text, _, content_block = (
        gzip.decompress(compressed_record).decode().partition("\r\n\r\n")
    )
    version, *header_lines = header_text.split("\r\n")
    headers = dict(line.split(": ", 1) for line in header_lines)
    assert (version, headers["WARC-Date"]) == ("WARC/1.1", "2026-03-01T12:00:00Z")
    assert (headers["WARC-Refers-To"], headers["WARC-Refers-To-Target-URI"]) == (
        response.record_id,
        "http://a/2",
    )
    assert (
        content_block[int(headers["Content-Length"]) :] == "\r\n\r\n"
        and LARGE not in content_block
    )


def test_truncated_file_error_includes_filename(spark, tmp_path):
    files_df = write_archives(
        spark.createDataFrame([(1, "http://a/", LARGE)], PAGES_SCHEMA), str(tmp_path)
    )
    warc_path = to_local_path(files_df.first().path)
    warc_path.write_bytes(warc_path.read_bytes()[:-9])
    with pytest.raises(PythonException, match=f"{warc_path.name} is damaged"):
        read_records(files_df).collect()


def test_empty_input_produces_empty_index(spark, tmp_path):
    assert build_capture_histories(
        read_records(
            write_archives(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path))
        )
    ).isEmpty()


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "https://user:pw@WWW2.Example.org.:443/A/?y=2&x=1#top": "org,example)/a?x=1&y=2",
        "http://example.org": "org,example)/",
        "http://blog.example.org:8080/?": "org,example,blog:8080)/",
        "no scheme/x": "no%20scheme)/x",
        None: ")/",
    }
    urls_df = spark.createDataFrame([(url,) for url in expected_keys], "url string")
    assert dict(urls_df.select("url", url_key(F.col("url"))).collect()) == expected_keys


@given(st.lists(st.lists(st.text("ab", max_size=3)), max_size=13))
def test_loser_tree_merges_arbitrary_sorted_runs(runs):
    assert list(merge_runs([iter(sorted(run)) for run in runs])) == sorted(
        line for run in runs for line in run
    )


def test_capture_histories_are_sorted_across_runs_blocks_and_ranges(spark):
    rng = random.Random(3)
    hosts = ["hot"] * 40 + [f"h{i}" for i in range(60)] + ["é", "😀", "￿"]
    captures = [
        (f"http://{rng.choice(hosts)}.test/", f"{rng.randint(1000, 3000)}-01-01")
        for _ in range(9_000)
    ]
    captures += [captures[0]] * 1_500 + [(None, None)]
    records_df = spark.createDataFrame(
        pa.table(list(zip(*captures)), ["url", "fetched_at"])
    ).repartition(3)
    index = sorted(
        build_capture_histories(with_clashing_columns(records_df), 1_000).collect(),
        key=lambda row: row.position,
    )

    assert [row.position for row in index] == list(range(1, len(captures) + 1))
    assert Counter((row.url, row.fetched_at) for row in index) == Counter(captures)
    assert [(row.url_key, row.timestamp) for row in index] == sorted(
        (row.url_key, row.timestamp) for row in index
    )
    capture_counts = Counter()
    for row in index:
        capture_counts[row.url_key] += 1
        assert row.capture_number == capture_counts[row.url_key]
