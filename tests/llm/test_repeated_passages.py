"""Test suffix arrays against naive sorting, and repeated passage removal against a brute-force sliding window."""

import random
import re
import tracemalloc
from hashlib import sha256
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow.fs import LocalFileSystem

from gridharvest.llm import queries, spill
from gridharvest.llm.induced_sorting import iter_sorted_suffixes
from gridharvest.llm.repeated_passages import remove_repeats, find_repeated_ranges
from gridharvest.llm.spill import Pages, SpillConfig, SpillQueue
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_duplicate_and_null_id_rows,
)
from tests.support import assert_same_rows, to_sorted_tuples


def brute_force_repeated_passages(
    rows: list[tuple], length: int
) -> dict[int, tuple[list[tuple], bytes]]:
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                removal_mask[start : start + length] = b"x" * length
            seen.add(window)
        ranges = [match.span() for match in re.finditer(b"x+", removal_mask)]
        results[doc_id] = ranges, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
    return results


@settings(max_examples=80, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.lists(st.sampled_from(b"\0ab\xff"), max_size=9), st.integers(1, 9)
        ),
        max_size=6,
    ),
    st.sampled_from([1, 5, 100]),
    st.sampled_from([3, 16, 1000]),
)
def test_suffix_order_and_lcp_match_naive_sort_for_any_batch_size(
    tmp_path_factory, repeats, max_lcp, batch_size
):
    text = b"".join(bytes(pattern) * count for pattern, count in repeats)
    with Pages(
        SpillConfig(
            str(tmp_path_factory.getbasetemp()),
            batch_size,
            memory=1024 if max_lcp > 5 else 128,
        )
    ) as pages:
        batches = list(
            iter_sorted_suffixes(np.frombuffer(text, np.uint8), max_lcp, pages)
        )
    suffix_array = sorted(range(len(text) + 1), key=lambda start: text[start:])
    expected = [
        (b, min(max_lcp, len(commonprefix([text[a:], text[b:]]))))
        for a, b in pairwise(suffix_array)
    ]
    assert [
        pair for positions, lcp in batches for pair in zip(positions, lcp)
    ] == expected


class FakeObjectStore:
    """Fake file system that supports only whole-file put, get and delete, and asserts that no path is written twice."""

    def __init__(self):
        self.local, self.names = LocalFileSystem(), set()
        self.open_input_stream, self.delete_file = (
            self.local.open_input_stream,
            self.local.delete_file,
        )

    def from_uri(self, uri: str) -> tuple:
        return self, uri.removeprefix("store:")

    def open_output_stream(self, path: str, **options):
        assert path not in self.names
        self.names.add(path)
        return self.local.open_output_stream(path, **options)


def test_shard_larger_than_memory_spills_to_object_store_and_cleans_up(
    tmp_path, monkeypatch
):
    monkeypatch.setattr(spill, "FileSystem", FakeObjectStore())
    data = np.frombuffer(random_text(random.Random(1), 30_000).encode() * 2, np.uint8)
    with Pages(SpillConfig(f"store:{tmp_path}", 8192, memory=len(data) // 3)) as pages:
        n_repeats = sum(
            np.sum(lcp == 100) for _, lcp in iter_sorted_suffixes(data, 100, pages)
        )
    assert n_repeats == len(data) // 2 - 99
    assert pages.bytes_spilled > 16 * len(data) and not list(tmp_path.iterdir())


def test_sort_peak_memory_is_below_half_the_suffix_array_size(tmp_path):
    data = np.frombuffer(random_text(random.Random(1), 30_000).encode() * 2, np.uint8)
    tracemalloc.start()
    try:
        with Pages(SpillConfig(str(tmp_path), 512, memory=1 << 18)) as pages:
            n_repeats = sum(
                np.sum(lcp == 100) for _, lcp in iter_sorted_suffixes(data, 100, pages)
            )
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_repeats == len(data) // 2 - 99
    assert peak < 8 * len(data) / 2


def test_spill_queue_merges_many_runs_in_order_within_batch_limit(tmp_path):
    keys = np.random.default_rng(1).permutation(5000)
    queue = SpillQueue(Pages(SpillConfig(str(tmp_path), 200, 8000)))
    for run in np.split(keys, 100):
        queue.push([np.column_stack([np.sort(run), -np.sort(run)])])
    batches = list(queue.drain())
    assert max(map(len, batches)) <= 200
    assert np.concatenate(batches).tolist() == [[key, -key] for key in range(5000)]


def test_removal_matches_brute_force_for_duplicates_shared_passages_and_periodic_texts(
    spark,
):
    rng = random.Random(1)
    shared_passage = random_text(rng, 60)
    long_text = random_text(rng, 15_000)
    min_length_text = "".join(rng.choices("abcdef", k=100))
    texts = [
        f"{random_text(rng, 10)} {shared_passage} {random_text(rng, 10)}"
        for _ in range(400)
    ]
    texts += [
        long_text,
        long_text.replace("ab", "ba"),
        long_text,
        *EDGE_CASE_TEXTS * 2,
        "xyz" * 5000,
        "q" * 101,
        random_text(rng, 7) * 4,
    ]
    texts += [
        f"1{min_length_text}1",
        f"2{min_length_text}2",
        f"3{min_length_text[1:]}3",
        min_length_text[:50],
        min_length_text[50:],
        random_text(rng, 30) * 2,
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    expected = brute_force_repeated_passages(rows, 100) | {
        None: ([], texts[-1].encode())
    }
    actual = remove_repeats(
        make_documents_df(spark, with_duplicate_and_null_id_rows(rows))
    ).collect()
    assert len(actual) == len(with_duplicate_and_null_id_rows(rows))
    assert {
        row.doc_id: (list(map(tuple, row.removed)), row.kept) for row in actual
    } == expected


@pytest.mark.parametrize("length", [2, 11])
def test_ranges_are_exact_over_many_shards_and_small_batches(spark, tmp_path, length):
    rng = random.Random(length)
    rows = [
        (doc_id, "".join(rng.choices("aab" if length > 2 else "abcdefgé", k=doc_id)))
        for doc_id in range(60)
    ]
    expected = [
        (doc_id, *span)
        for doc_id, (ranges, _) in brute_force_repeated_passages(rows, length).items()
        for span in ranges
    ]
    assert_same_rows(
        find_repeated_ranges(
            make_documents_df(spark, rows),
            length,
            500,
            SpillConfig(str(tmp_path), 64, 1024),
        ),
        expected,
    )


def test_preserves_partially_repeated_multibyte_characters(spark):
    # In UTF-8, the characters before the digits share their last byte, and those after the digits share their first.
    docs_df = make_documents_df(spark, [(1, "é12345é"), (2, "ĩ12345ü")])
    assert to_sorted_tuples(
        remove_repeats(docs_df, 5, whole_characters=True), "string(kept)"
    ) == [("é12345é",), ("ĩü",)]


def test_duplicate_ids_use_lexicographically_smallest_text(spark):
    docs_df = make_documents_df(
        spark, [(1, "zzzzz abcde"), (1, "12345 vwxyz"), (2, "abcde-12345")]
    )
    assert to_sorted_tuples(find_repeated_ranges(docs_df, 5)) == [(2, 6, 11)]


def test_report_matches_brute_force_on_sample_documents(spark, test_data):
    rows = to_sorted_tuples(
        spark.read.parquet(str(test_data / "sf0.001" / "documents.parquet")),
        "doc_id",
        "text",
    )
    sizes = {doc_id: len((text or "").encode()) for doc_id, text in rows}
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(retained_bytes),
            len(ranges),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (ranges, retained_bytes) in brute_force_repeated_passages(
            rows, 100
        ).items()
    ]
    assert_same_rows(
        queries.repeated_passages(spark, str(test_data / "sf0.001")), expected
    )


def test_empty_table_returns_no_rows(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []
