"""Test subword hashing and model logits against reference implementations, and predictions on held-out texts."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridharvest.llm.language_id import identify_languages, train_language_model
from gridharvest.llm.queries import language_predictions
from gridharvest.llm.subwords import hash_subwords
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_clashes,
    with_duplicate_and_null_id_rows,
)
from tests.support import create_df, to_sorted_tuples

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
# Synthetic languages. The first two share most of their syllables, so texts of one or two words can be ambiguous.
SYLLABLES = {
    "north": "ka ri to na mi su lo pe".split(),
    "south": "ka ri to na mi su vé du".split(),
    "east": "жа ни ко ру ше да".split(),
}
UNSEEN_LANGUAGE_SYLLABLES = ["gha zub wyx ofq ach".split(), "λα μι κο ρυ".split()]


def random_language_text(rng: random.Random, syllables: list[str], n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def to_binary_array(texts) -> pa.Array:
    return pa.array([text.encode() for text in texts], pa.binary())


def reference_subwords(text: str):
    for word in map(" {} ".format, re.findall(r"[^\W\d]+", text.lower())):
        for stop in range(2, len(word) + 1):
            yield from filter(
                str.strip,
                (word[stop - size : stop] for size in range(1, min(stop, 4) + 1)),
            )


def compute_hash_buckets(
    texts: list[str], chunk_size: int = 1000, bits: int = 30
) -> list[list[int]]:
    buckets_by_text = defaultdict(list)
    for text_indices, offsets, buckets in hash_subwords(
        to_binary_array(texts), 4, bits, chunk_size
    ):
        for text_index, text_buckets in zip(
            text_indices, np.split(buckets, offsets[1:-1])
        ):
            buckets_by_text[text_index] += text_buckets.tolist()
    return [buckets_by_text[text_index] for text_index in range(len(texts))]


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = random.Random(1)
    languages = ["north"] * 700 + ["south"] * 300 + ["east"] * 6
    rows = [
        (n, random_language_text(rng, SYLLABLES[lang], rng.randint(5, 150)), lang)
        for n, lang in enumerate(languages)
    ]
    return with_duplicate_and_null_id_rows(
        [
            *rows,
            (2000, "unlabelled", None),
            (2001, None, "mute"),
            (2002, "12 + 3", "mute"),
            rows[0],
        ]
    )


@pytest.fixture(scope="module")
def model(spark, corpus):
    return train_language_model(with_clashes(create_df(spark, LABELLED_SCHEMA, corpus)))


@pytest.mark.parametrize("stretch", [1, 5, 1000])
def test_subwords_map_one_to_one_to_buckets_for_any_chunk_size(stretch):
    texts = ["", "A", "Über-all, 12 über中文 x", "?!", "a b  aaaaaaa"]
    subwords = [list(reference_subwords(text)) for text in texts]
    buckets = compute_hash_buckets(texts, stretch)
    assert [*map(len, buckets)] == [*map(len, subwords)]
    pairs = {*zip(sum(subwords, []), sum(buckets, []))}
    assert (
        len(pairs)
        == len({subword for subword, _ in pairs})
        == len({bucket for _, bucket in pairs})
    )


def test_logits_are_a_linear_function_of_the_mean_embedding(model):
    classifier = model.classifier
    texts = [
        "kari tona",
        "жани unknown",
        random_language_text(random.Random(2), SYLLABLES["south"], 9000),
    ]
    embedding_indices = [
        classifier.row_of_bucket[buckets]
        for buckets in compute_hash_buckets(texts, bits=classifier.training.bucket_bits)
    ]
    mean_embeddings = np.array(
        [
            classifier.embeddings[indices].mean(axis=0, dtype=float)
            for indices in embedding_indices
        ]
    )
    expected = mean_embeddings @ classifier.weights + classifier.bias
    assert classifier.weigh(to_binary_array(texts)).logits == pytest.approx(
        expected, abs=1e-2
    )


def test_identifies_unseen_texts_including_rare_languages(model):
    rng = random.Random(3)
    assert model.languages == sorted(SYLLABLES)
    for language, syllables in SYLLABLES.items():
        predictions = model.identify(
            to_binary_array(
                random_language_text(rng, syllables, 60) for _ in range(100)
            )
        ).to_pylist()
        assert {row["lang_pred"] for row in predictions} == {language}
        assert sum(row["rejected"] for row in predictions) <= 5


def test_short_text_scores_are_calibrated_and_low_confidence_predictions_are_rejected(
    model,
):
    rng = random.Random(4)
    true_langs = rng.choices(["north", "south"], [7, 3], k=4000)
    predictions = model.identify(
        to_binary_array(
            random_language_text(rng, SYLLABLES[lang], rng.randint(1, 6))
            for lang in true_langs
        )
    )
    predicted_langs, scores, rejected = (
        column.to_numpy(zero_copy_only=False) for column in predictions.flatten()
    )
    is_correct = predicted_langs == true_langs
    for low, high in [(0, 0.8), (0.8, 0.97), (0.97, 1)]:
        in_bin = (scores > low) & (scores <= high)
        assert is_correct[in_bin].mean() == pytest.approx(
            scores[in_bin].mean(), abs=0.08
        )
    assert is_correct[~rejected].mean() > 0.96 and is_correct[rejected].mean() < 0.8


@pytest.mark.parametrize("syllables", UNSEEN_LANGUAGE_SYLLABLES)
def test_rejects_unseen_language(model, syllables):
    rng = random.Random(5)
    predictions = model.identify(
        to_binary_array(
            random_language_text(rng, syllables, size) for size in (5, 50, 5000)
        )
    )
    assert all(
        row["rejected"] and row["lang_pred"] in SYLLABLES
        for row in predictions.to_pylist()
    )


def test_scores_long_text_without_truncation_in_bounded_memory(model):
    rng = random.Random(6)
    texts = to_binary_array(
        [
            random_language_text(rng, SYLLABLES["north"], 20_000)
            + random_language_text(rng, SYLLABLES["south"], 50_000) * 60
        ]
    )
    tracemalloc.start()
    (prediction,) = model.identify(texts).to_pylist()
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (prediction["lang_pred"], prediction["rejected"]) == ("south", False)
    assert peak < 25_000_000


def test_capped_training_sample_is_independent_of_row_order_and_partitioning(
    spark, corpus
):
    first_model, second_model = (
        train_language_model(
            create_df(spark, LABELLED_SCHEMA, rows).repartition(n_partitions),
            max_passages=60,
        )
        for rows, n_partitions in [(corpus, 1), (corpus[::-1], 5)]
    )
    assert np.array_equal(
        first_model.classifier.embeddings, second_model.classifier.embeddings
    )
    assert first_model.identify(to_binary_array(["жани кору шеда"])).field(
        "lang_pred"
    ).to_pylist() == ["east"]


def test_handles_edge_case_rows_and_empty_tables(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 + 3 = 15", "\N{COMBINING ACUTE ACCENT}", "ⅷ ²", "中"]
    rows = with_duplicate_and_null_id_rows(list(enumerate(texts))) + [(0, "vé du vé")]
    predictions = identify_languages(
        make_documents_df(spark, rows).selectExpr("*", "1 AS lang_pred"), model
    ).collect()
    assert Counter((row.doc_id, row.text) for row in predictions) == Counter(rows)
    for row in predictions:
        assert row.label == "label"
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)

    assert identify_languages(make_documents_df(spark, []), model).isEmpty()
    for training_rows, expected in [
        ([], ("und", 0.0)),
        ([(1, "word", "only")], ("only", 1.0)),
    ]:
        minimal_model = train_language_model(
            create_df(spark, LABELLED_SCHEMA, training_rows)
        )
        assert to_sorted_tuples(
            identify_languages(make_documents_df(spark, [(1, "text")]), minimal_model),
            "lang_pred",
            "score",
        ) == [expected]


def test_held_out_predictions_are_accurate_with_masked_labels(
    spark, test_data, tmp_path
):
    docs_df = spark.read.parquet(str(test_data / "sf0.01" / "documents.parquet"))
    masked_lang_expr = (
        "IF(crc32(binary(string(doc_id))) % 4 = 2, 'secret', lang) AS lang"
    )
    pq.write_table(
        docs_df.selectExpr("doc_id", "text", masked_lang_expr).toArrow(),
        tmp_path / "documents.parquet",
    )
    predictions = (
        language_predictions(spark, str(tmp_path))
        .join(docs_df, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert len(predictions) > 200
    assert np.mean([row.lang_pred == row.lang for row in predictions]) > 0.98
    assert np.mean([row.rejected for row in predictions]) < 0.03
