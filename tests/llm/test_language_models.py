"""Test PPM and the unigram baseline against naive reference implementations."""

import random
from collections import Counter, defaultdict
from math import log2, log10
from zlib import crc32

import pytest

from gridharvest.llm.blocks import DocumentBlocks
from gridharvest.llm.ppm import compute_code_lengths, train_ppm
from gridharvest.llm.queries import language_model_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_duplicate_and_null_id_rows,
)
from tests.support import assert_same_rows, to_sorted_tuples


def iter_contexts_and_symbols(text: str | None, order: int):
    padded = ("start",) * order + (*(text or "").encode(), "end")
    for position in range(order, len(padded)):
        yield [
            padded[position - length : position] for length in range(order, -1, -1)
        ], padded[position]


def train_reference_ppm(training_texts: list, order: int):
    counts_by_context = defaultdict(Counter)
    for text in training_texts:
        for contexts, symbol in iter_contexts_and_symbols(text, order):
            for context in contexts:
                counts_by_context[context][symbol] += 1

    def compute_probability(contexts: list, symbol) -> float:
        escape_prob, excluded = 1, set()
        for counts in filter(None, map(counts_by_context.get, contexts)):
            total = sum(
                count
                for candidate, count in counts.items()
                if candidate not in excluded
            ) + len(counts)
            if symbol in counts:
                return escape_prob * counts[symbol] / total
            escape_prob, excluded = (
                escape_prob * len(counts) / total,
                excluded | counts.keys(),
            )
        return escape_prob / (257 - len(excluded))

    return lambda text: -sum(
        log2(compute_probability(*step))
        for step in iter_contexts_and_symbols(text, order)
    )


def tokens(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), "end"]


@pytest.mark.parametrize("order", [0, 6])
def test_code_lengths_match_reference_ppm_with_escapes_and_exclusions(spark, order):
    rng = random.Random(order)
    training_texts = [
        *(random_text(rng, 30) for _ in range(10)),
        "abracadabra",
        "abracadabra",
        None,
    ]
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *training_texts[:2], "abracadabrx", random_text(rng, 50)]
        )
    )
    model = train_ppm(make_documents_df(spark, enumerate(training_texts)), order)
    reference_code_length = train_reference_ppm(training_texts, order)
    assert_same_rows(
        compute_code_lengths(
            DocumentBlocks(
                make_documents_df(
                    spark,
                    [(3, "a greater text"), *with_duplicate_and_null_id_rows(rows)],
                ),
                500,
            ),
            model,
        ),
        [
            (doc_id, len((text or "").encode()) + 1, reference_code_length(text))
            for doc_id, text in rows
        ],
    )


def test_unigram_and_ppm_models_use_only_training_folds(spark, tmp_path):
    rng = random.Random(1)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "To be " * 12_000,
                *(f"to BE {random_text(rng, 20)}\x0bone" for _ in range(30)),
            ]
        )
    )
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    held_out_ids = {
        doc_id for doc_id, _ in rows if crc32(str(doc_id).encode()) % 7 == 2
    }
    training_texts = [text for doc_id, text in rows if doc_id not in held_out_ids]
    counts = Counter(token for text in training_texts for token in tokens(text))
    reference_code_length = train_reference_ppm(training_texts, 4)

    def build_expected_row(doc_id: int, text: str | None) -> tuple:
        token_counts = [counts[token] for token in tokens(text)]
        unigram_log_prob = sum(
            log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        return (
            doc_id,
            doc_id in held_out_ids,
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
            unigram_log_prob,
            -reference_code_length(text) * log10(2),
        )

    assert held_out_ids
    scores_df = language_model_scores(spark, str(tmp_path)).drop("bits_per_symbol")
    assert_same_rows(scores_df, [build_expected_row(*row) for row in rows])


def test_empty_table_yields_uniform_model_and_no_scores(spark, tmp_path):
    (actual,) = to_sorted_tuples(
        compute_code_lengths(
            DocumentBlocks(make_documents_df(spark, [(1, "ab")]), 500),
            train_ppm(make_documents_df(spark, [])),
        )
    )
    assert actual == pytest.approx((1, 3, 3 * log2(257)))
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert language_model_scores(spark, str(tmp_path)).collect() == []
