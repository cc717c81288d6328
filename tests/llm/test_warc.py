"""Tests for WARC archives, read back both through the index and with plain gzip."""

import gzip
import random
import zlib
from datetime import UTC, datetime
from hashlib import sha256

import pytest

from gridharvest.llm import queries, warc, warc_records
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    random_text,
    with_clashes,
    with_duplicate_and_null_id_rows,
)
from tests.support import assert_same_rows, create_df, to_sorted_tuples

SCHEMA = "page_id bigint, url string, html string"
# Synthetic pages. One mimics a record boundary, and two duplicate pairs straddle the 100-byte deduplication threshold.
HTML_BODIES = [
    *EDGE_CASE_TEXTS,
    "\r\n\r\nWARC/1.1\r\n\r\n",
    random_text(random.Random(1), 50_000),
    *["é" * 50, "x" * 99] * 2,
    None,
]
URLS = [
    None,
    "",
    "https://example.com/a b\r\nWARC-Type: forged",
    "https://example.com/ü?x=%20",
]
PAGES = [
    (page_id, URLS[page_id % 4], html)
    for page_id, html in enumerate([*HTML_BODIES, *["a" * 3000] * 20])
]
EXPECTED_REVISITS = {11: 9} | dict.fromkeys(range(14, 34), 6)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("warc") / "crawl 1"
    pages_df = with_clashes(
        create_df(spark, SCHEMA, with_duplicate_and_null_id_rows(PAGES))
    )
    warc.write_archives(
        pages_df, str(output_dir), datetime(2025, 3, 1, tzinfo=UTC), file_bytes=3000
    )
    return output_dir


def test_every_page_round_trips_as_response_or_revisit(spark, folder):
    index_df = warc.read_index(spark, str(folder))
    assert_same_rows(
        index_df.select("page_id", "url", "refers_to"),
        [(n, url, EXPECTED_REVISITS.get(n)) for n, url, _ in PAGES],
    )
    assert_same_rows(
        warc.read_records(index_df).select("page_id", "record_type", "payload"),
        [
            (
                (n, "revisit", None)
                if n in EXPECTED_REVISITS
                else (n, "response", (html or "").encode())
            )
            for n, _, html in PAGES
        ],
    )


def test_output_files_are_standard_gzipped_warc(folder):
    files = list(folder.glob("archives/*.warc.gz"))
    record_types = []
    for file in files:
        with gzip.open(file) as archive:
            while version := archive.readline():
                headers = dict(
                    line.decode().rstrip().split(": ", 1)
                    for line in iter(archive.readline, b"\r\n")
                )
                assert archive.read(int(headers["Content-Length"])).startswith(
                    b"HTTP/1.1 200"
                )
                assert (version, archive.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
                assert headers["WARC-Date"] == "2025-03-01T00:00:00Z"
                record_types.append(headers["WARC-Type"])
    assert len(files) > 2 and (len(record_types), record_types.count("revisit")) == (
        len(PAGES),
        len(EXPECTED_REVISITS),
    )
    assert set(record_types) == {"response", "revisit"}


def test_index_is_built_for_own_and_third_party_archives(spark, folder, tmp_path):
    columns = ["page_id", "record_type", "payload_digest", "offset", "length"]
    rebuilt_df = warc.index_archives(spark, str(folder), str(tmp_path / "rebuilt"))
    assert to_sorted_tuples(rebuilt_df, *columns) == to_sorted_tuples(
        warc.read_index(spark, str(folder)), *columns
    )

    record = b"WARC/1.0\r\nwarc-type:warcinfo\r\nWARC-Record-ID: <urn:x>\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    (tmp_path / "other crawl.warc.gz").write_bytes(gzip.compress(record) * 2)
    records_df = warc.read_records(
        warc.index_archives(spark, str(tmp_path), str(tmp_path / "other"))
    )
    assert (
        to_sorted_tuples(records_df, "page_id", "record_type", "payload")
        == [(None, "warcinfo", b"hi")] * 2
    )


def test_selected_revisit_includes_referenced_response(spark, folder):
    index_df = warc.read_index(spark, str(folder))
    response, revisit = sorted(
        warc.read_records(
            warc.include_referenced_responses(index_df.filter("page_id = 11"), index_df)
        ).collect()
    )
    assert (revisit.refers_to_record, response.payload) == (
        response.record_id,
        ("é" * 50).encode(),
    )


def test_range_reads_coalesce_across_small_gaps_up_to_size_limit(spark):
    locations = [
        ("a", 0, 10),
        ("a", 0, 10),
        ("a", 15, 10),
        ("a", 31, 69),
        ("a", 100, 10),
        ("b", 10, 5),
        (None, 1, 1),
    ]
    selection_df = create_df(
        spark, "file string, offset bigint, length bigint", locations
    )
    ranges = to_sorted_tuples(
        warc.plan_range_reads(selection_df, gap_bytes=5, range_bytes=100),
        "file",
        "start",
        "stop",
        "size(records)",
    )
    assert sorted(ranges) == [
        ("a", 0, 25, 2),
        ("a", 31, 100, 1),
        ("a", 100, 110, 1),
        ("b", 10, 15, 1),
    ]


def test_empty_input_produces_empty_index(spark, tmp_path):
    assert (
        warc.read_records(
            warc.write_archives(create_df(spark, SCHEMA, []), str(tmp_path))
        ).collect()
        == []
    )


def test_truncated_record_raises():
    truncated = warc_records.serialize_record(
        1, None, "0", b"payload", None, "2025-03-01T00:00:00Z"
    )[:-1]
    with pytest.raises(zlib.error):
        warc_records.parse_record(truncated)
    with pytest.raises(ValueError, match="ends within"):
        list(warc_records.iter_gzip_members([truncated]))


def test_round_trip_report_matches_in_memory_deduplication(spark, tmp_path):
    create_df(spark, SCHEMA, PAGES[::-1]).write.parquet(str(tmp_path / "pages.parquet"))
    first_id_by_payload, expected = {}, []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append(
            (page_id, len(payload), sha256(payload).hexdigest(), *type_and_ref)
        )
    assert_same_rows(queries.warc_round_trip(spark, str(tmp_path)), expected)


def test_duplicate_page_ids_yield_same_single_record_regardless_of_order(
    spark, tmp_path
):
    pages = [(1, "a", "first"), (1, "b", "second")]
    payloads = []
    for step in (1, -1):
        index_df = warc.write_archives(
            create_df(spark, SCHEMA, pages[::step]), str(tmp_path / str(step))
        )
        payloads += to_sorted_tuples(warc.read_records(index_df), "payload")
    assert len(payloads) == 2 and len(set(payloads)) == 1
