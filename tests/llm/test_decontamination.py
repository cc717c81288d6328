"""Test Wu-Manber search against a brute-force sliding-window reference."""

import random
import re

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from gridharvest.llm.decontamination import find_contamination
from gridharvest.llm.wu_manber import WuManber
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_duplicate_and_null_id_rows,
)
from tests.support import assert_same_rows, create_df, to_sorted_tuples

SCHEMA = "item_id bigint, text string"


def words_of(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination(doc_id: int, text: str | None, items: list[tuple]) -> tuple:
    words = words_of(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item in items:
        window_size = min(len(item := words_of(item)), 10)
        windows = {
            tuple(item[start : start + window_size])
            for start in range(len(item) - window_size + 1)
            if window_size
        }
        for start in range(len(words)):
            if tuple(words[start : start + window_size]) in windows:
                matched_positions.update(range(start, start + window_size))
                item_ids.add(item_id)
    return (
        doc_id,
        len(words),
        sorted(matched_positions),
        sorted(map(str, item_ids - {None})),
    )


@pytest.mark.parametrize("length", [1, 2, 3, 4, 10])
def test_finds_all_occurrences_with_small_alphabet(length):
    rng = np.random.default_rng(length)
    text = rng.integers(0, 2, 1000)
    patterns = np.unique(rng.integers(0, 2, (length, length)), axis=0)
    expected = np.argwhere(
        (sliding_window_view(text, length)[:, None] == patterns).all(axis=2)
    )
    assert sorted(zip(*WuManber(patterns).search(text))) == list(map(tuple, expected))


def test_shift_table_skips_unrelated_text():
    rng = np.random.default_rng(1)
    matcher = WuManber(rng.integers(0, 5000, (1000, 10)))
    assert (
        len(matcher.unskipped(sliding_window_view(rng.integers(0, 5000, 50_000), 10)))
        < 500
    )


@pytest.mark.parametrize("part_bytes", [300, 1 << 20])
def test_matches_reference_regardless_of_benchmark_chunk_size(spark, part_bytes):
    rng = random.Random(1)
    item_words = random_text(rng, 30).split()
    full_text = " ".join(item_words)
    ten_words = ", ".join(item_words[5:15])
    nine_words = " ".join(item_words[:9])
    items = [
        (9, full_text),
        (10, ten_words),
        (9, "one_two"),
        (None, "中文"),
        (3, None),
        (4, " ?! "),
        (5, "ha " * 10),
        (10, ten_words),
    ]
    texts = [
        nine_words,
        " ".join(item_words[9:14]),
        ten_words,
        f"{random_text(rng, 30_000)} {full_text}",
        "HA-" * 25,
        *EDGE_CASE_TEXTS,
        full_text * 2,
    ]
    rows = list(enumerate(texts))
    actual = find_contamination(
        make_documents_df(spark, with_duplicate_and_null_id_rows(rows)),
        create_df(spark, SCHEMA, items),
        10,
        part_bytes,
    )
    assert_same_rows(actual, [reference_contamination(*row, items) for row in rows])


def test_broadcasts_one_benchmark_chunk_at_a_time(spark, monkeypatch):
    original_broadcast = spark.sparkContext.broadcast
    broadcasts = []
    active_counts = []

    def spy_broadcast(value):
        broadcasts.append(original_broadcast(value))
        active_counts.append(
            sum(broadcast._jbroadcast.isValid() for broadcast in broadcasts)
        )
        return broadcasts[-1]

    monkeypatch.setattr(spark.sparkContext, "broadcast", spy_broadcast)
    rng = random.Random(1)
    rows = [(doc_id, random_text(rng, 12)) for doc_id in range(12)]
    actual = find_contamination(
        make_documents_df(spark, rows),
        create_df(spark, SCHEMA, rows[:10]),
        part_bytes=300,
    )
    assert_same_rows(actual, [reference_contamination(*row, rows[:10]) for row in rows])
    assert len(broadcasts) > 2 and max(active_counts) == 1


def test_duplicate_ids_merge_matches_and_keep_max_word_count(spark):
    docs = make_documents_df(
        spark, [(1, "a b c"), (1, "x y z d e"), (1, "a"), (2, "b")]
    )
    actual = find_contamination(
        docs, create_df(spark, SCHEMA, [(7, "a b"), (8, "d e"), (9, "c x")])
    )
    assert to_sorted_tuples(actual) == [
        (1, 5, [0, 1, 3, 4], ["7", "8"]),
        (2, 1, [], []),
    ]


def test_handles_empty_documents_or_benchmark(spark):
    assert to_sorted_tuples(
        find_contamination(
            make_documents_df(spark, [(1, "a b")]), create_df(spark, SCHEMA, [])
        )
    ) == [(1, 2, [], [])]
    assert (
        to_sorted_tuples(
            find_contamination(
                make_documents_df(spark, []), create_df(spark, SCHEMA, [(1, "a b")])
            )
        )
        == []
    )
