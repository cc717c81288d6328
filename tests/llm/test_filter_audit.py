"""Test the byte transducer against Python string functions, and the filter audit against sequential filtering."""

import random
import re
import tracemalloc
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridharvest.llm.byte_transducer import COUNT_COLUMNS, ByteTransducer
from gridharvest.llm.filter_audit import (
    SYMBOLS,
    audit_filters,
    compute_document_metrics,
)
from gridharvest.llm.span_table import SpanHashTable
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    random_text,
    with_clashes,
    with_duplicate_and_null_id_rows,
)
from tests.support import assert_same_rows, create_df, to_sorted_tuples

DOCUMENTS = "doc_id bigint, text string, lang string"
LABELS = "doc_id bigint, quality int, toxic int"
# Synthetic fuzz input: complete characters, plus bytes at the boundaries of the valid UTF-8 ranges.
BYTE_FRAGMENTS = [
    *(fragment.encode() for fragment in [*"aA# \n\x0b\x1c\0é中😀", "x" * 7, "y" * 70]),
    *(
        bytes([byte])
        for byte in b"\x80\x8f\x90\x9f\xa0\xbf\xc1\xc2\xe0\xe1\xed\xf0\xf1\xf4\xf5"
    ),
]


def reference_counts(text: bytes) -> list[int]:
    words = text.split()
    decoded = text.decode(errors="replace")
    n_uppercase = len(re.findall("[A-Z]", decoded))
    n_symbols = sum(map(decoded.count, SYMBOLS))
    return [len(words), len(set(words)), n_uppercase, len(decoded), n_symbols]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(BYTE_FRAGMENTS), max_size=60).map(b"".join), max_size=6
    ),
    st.sampled_from([1, 7, 999]),
)
def test_counts_match_utf8_decoder_for_any_bytes_and_chunk_size(texts, chunk_bytes):
    counts = ByteTransducer(SYMBOLS, chunk_bytes).count(pa.array(texts, pa.binary()))
    assert counts.tolist() == [reference_counts(text) for text in texts]


def test_distinct_word_count_is_exact_when_all_hashes_collide(monkeypatch):
    monkeypatch.setattr(
        SpanHashTable,
        "_hashes",
        lambda self, owners, starts, sizes: np.zeros(len(starts), np.int64),
    )
    words = [
        f"{'x' * prefix_len}{letter}{'x' * suffix_len}"
        for prefix_len in (0, 7, 8, 63, 99)
        for letter in "ab"
        for suffix_len in (0, 9)
    ]
    texts = [" ".join(words * 3).encode(), " ".join(words[:5]).encode()]
    assert ByteTransducer(SYMBOLS, 500).count(pa.array(texts)).tolist() == [
        reference_counts(text) for text in texts
    ]


@pytest.mark.parametrize(
    "text",
    [(random_text(random.Random(1), 50_000) + " ").encode() * 50, b"x" * 16_000_000],
    ids=len,
)
def test_peak_memory_is_bounded_for_long_text(text):
    texts = pa.array([b"one", text, b""])
    tracemalloc.start()
    counts = ByteTransducer(SYMBOLS).count(texts)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert counts.tolist() == [reference_counts(text) for text in texts.to_pylist()]
    assert peak < 3 * len(text)


def reference_audit(rows: list[tuple], labels: list[tuple]) -> list[tuple]:
    def get_failed_filters(doc_id, text):
        n_words, n_distinct, n_uppercase, n_chars, n_symbols = reference_counts(
            (text or "").encode()
        )
        earlier_texts = [
            other_text or ""
            for other_id, other_text, _ in rows
            if None not in (doc_id, other_id) and other_id < doc_id
        ]
        failure_flags = [
            n_words < 200,
            2 * n_distinct < n_words,
            100 * n_uppercase > 3 * n_chars,
            n_symbols,
            (text or "") in earlier_texts,
        ]
        return {
            filter_id for filter_id, failed in zip("ABCDE", failure_flags) if failed
        }

    quality_ids, toxic_ids = (
        {label[0] for label in labels if label[index] == 1} - {None} for index in (1, 2)
    )
    evaluated_docs = [
        (lang or "", doc_id, get_failed_filters(doc_id, text))
        for doc_id, text, lang in rows
    ]
    result, shapley = [], Counter()
    for lang in {lang for lang, *_ in evaluated_docs}:
        lang_docs = [
            (doc_id, failures)
            for doc_lang, doc_id, failures in evaluated_docs
            if doc_lang == lang
        ]
        for order in permutations("ABCDE"):
            remaining = lang_docs
            for step, filter_id in enumerate(order, 1):
                removed_ids = [
                    doc_id for doc_id, failures in remaining if filter_id in failures
                ]
                remaining = [
                    (doc_id, failures)
                    for doc_id, failures in remaining
                    if filter_id not in failures
                ]
                failure_sets = [
                    failures for _, failures in lang_docs if filter_id in failures
                ]
                removed_by_label = [
                    sum(doc_id in labelled_ids for doc_id in removed_ids)
                    for labelled_ids in (quality_ids, toxic_ids)
                ]
                counts = (
                    len(remaining),
                    len(removed_ids),
                    len(failure_sets) - len(removed_ids),
                    failure_sets.count({filter_id}),
                    *removed_by_label,
                )
                result.append((lang, "".join(order), step, *counts, filter_id))
                shapley[lang, filter_id] += len(removed_ids)
    return [(*row[:-1], shapley[row[0], row[-1]], row[-1]) for row in result]


def test_audit_matches_sequential_filtering_for_every_order(spark):
    rng = random.Random(2)
    hundred_words = " ".join(f"w{n}" for n in range(100))
    boundary_texts = [
        f"{hundred_words} {hundred_words}",
        f"{hundred_words} {hundred_words} w0",
        "AAA" + "é" * 97,
        "AAA" + "é" * 96,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        *(random_text(rng, size) for size in (199, 200, 300, 30_000)),
    ]
    texts += [
        transform(random_text(rng, 250))
        for transform in (str.upper, "{} |".format, lambda text: f"{text.title()} #")
    ]
    rows = with_duplicate_and_null_id_rows(
        [
            (n, text, rng.choice(["en", "de", "", None]))
            for n, text in enumerate(texts * 2)
        ]
    )
    rows.append((3, random_text(rng, 220), "fr"))
    labels = [
        (rng.choice([*range(40), None]), *rng.choices([0, 1, None], k=2))
        for _ in range(60)
    ]
    docs_df = with_clashes(create_df(spark, DOCUMENTS, rows)).selectExpr(
        "*", "1 AS part", "1 AS counts", "1 AS is_copy"
    )
    audit_df = audit_filters(
        compute_document_metrics(docs_df.repartition(3)),
        with_clashes(create_df(spark, LABELS, labels)),
    )
    assert_same_rows(audit_df, reference_audit(rows, labels))


def test_audit_handles_custom_filters_and_empty_tables(spark):
    empty_labels_df = create_df(spark, LABELS, [])
    assert audit_filters(
        compute_document_metrics(create_df(spark, DOCUMENTS, [])), empty_labels_df
    ).isEmpty()

    metrics_df = compute_document_metrics(
        create_df(spark, DOCUMENTS, [(1, "a? a?", "en"), (2, "a? a?", "en")]),
        symbols="?",
    )
    assert to_sorted_tuples(metrics_df, *COUNT_COLUMNS, "is_copy") == [
        (2, 1, 0, 5, 2, False),
        (2, 1, 0, 5, 2, True),
    ]
    audit_df = audit_filters(
        metrics_df, empty_labels_df, {"q": "n_symbols > 1", "c": "is_copy"}
    )
    assert to_sorted_tuples(
        audit_df, "filter_order", "filter", "removed", "shapley"
    ) == [
        ("cq", "c", 1, 1),
        ("cq", "q", 1, 3),
        ("qc", "c", 0, 1),
        ("qc", "q", 2, 3),
    ]
    with pytest.raises(ValueError, match="single letter"):
        audit_filters(metrics_df, empty_labels_df, {"copy": "is_copy"})
