"""Test the accuracy of the quality and toxicity classifiers on held-out labels."""

import math
import random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridharvest.llm import queries, toxicity
from gridharvest.llm.arrays import HASH_MULTIPLIER
from gridharvest.llm.boosted_trees import BoostingParams, fit_boosted_trees
from gridharvest.llm.labelled import sample_labelled_texts
from gridharvest.llm.logistic import fit_logistic, sigmoid
from gridharvest.llm.quality import score_quality, extract_text_features, train_quality
from gridharvest.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_clashes,
    with_duplicate_and_null_id_rows,
)
from tests.support import create_df, to_sorted_tuples

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
CLASSIFIERS = [(train_quality, score_quality), (train_toxicity, score_toxicity)]


@pytest.mark.parametrize(
    ("query", "label", "fold", "folds", "least_recall"),
    [
        (queries.quality_scores, "quality", 2, 4, 0.85),
        (queries.toxicity_scores, "toxic", 1, 3, 0.7),
    ],
)
def test_predicts_held_out_labels_without_label_leakage(
    spark, test_data, tmp_path, query, label, fold, folds, least_recall
):
    labels = pq.read_table(test_data / "sf0.01" / "labels.parquet").to_pandas()
    true_labels = dict(zip(labels.doc_id, labels[label]))
    held_out = {
        doc_id for doc_id in true_labels if crc32(str(doc_id).encode()) % folds == fold
    }
    labels.loc[labels.doc_id.isin(held_out), label] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        test_data / "sf0.01" / "documents.parquet"
    )

    rows = query(spark, str(tmp_path)).collect()
    assert len(rows) == 1000 and all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    assert {row.doc_id for row in rows if row.held_out} & true_labels.keys() == held_out
    predicted = {row.doc_id: row.predicted for row in rows}
    correct_by_class = [
        [
            predicted[doc_id] == class_id
            for doc_id in held_out
            if true_labels[doc_id] == class_id
        ]
        for class_id in (0, 1)
    ]
    assert (
        min(map(np.mean, correct_by_class)) >= least_recall
        and np.mean(correct_by_class[0] + correct_by_class[1]) >= 0.95
    )


@pytest.mark.parametrize(("train", "score"), CLASSIFIERS)
def test_training_and_scoring_handle_edge_case_rows(spark, train, score):
    rng = random.Random(1)
    # Positive-class documents end with a made-up insult in uppercase, followed by symbols.
    texts = [
        random_text(rng, 40) + " GRUMBLEWIT###" * 5 * (doc_id % 3 == 0)
        for doc_id in range(150)
    ]
    rows = with_duplicate_and_null_id_rows(
        list(enumerate([*texts, *EDGE_CASE_TEXTS, random_text(rng, 40_000)]))
    )
    label_rows = [(doc_id, *[int(doc_id % 3 == 0)] * 2) for doc_id in range(120)]
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        with_duplicate_and_null_id_rows(
            [*label_rows, (120, None, None), (150, 0, 0), (151, 0, 0), (999, 1, 1)]
        ),
    )
    docs = make_documents_df(spark, rows)
    actual = to_sorted_tuples(
        score(docs, train(docs, with_clashes(labels))), "doc_id", "score"
    )
    scores = dict(actual)
    assert len(actual) == len(rows) and all(
        0 <= value <= 1 for value in scores.values()
    )
    assert all(
        (scores[doc_id] >= 0.7) == (doc_id % 3 == 0) for doc_id in range(120, 150)
    )
    assert scores[150] == scores[151]


@pytest.mark.parametrize(("train", "score"), CLASSIFIERS)
def test_scores_default_to_one_half_without_labels(spark, train, score):
    model = train(make_documents_df(spark, []), create_df(spark, LABELS_SCHEMA, []))
    assert set(
        to_sorted_tuples(
            score(make_documents_df(spark, enumerate(EDGE_CASE_TEXTS)), model), "score"
        )
    ) == {(0.5,)}
    assert score(make_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize(("train", "score"), CLASSIFIERS)
def test_duplicate_ids_are_scored_separately_and_training_is_order_independent(
    spark, train, score
):
    rng = random.Random(1)
    # Positive-class documents end with a made-up insult.
    rows = [
        (doc_id, random_text(rng, 40) + " GRUMBLEWIT###" * 5 * (doc_id % 3 == 0))
        for doc_id in 2 * list(range(120))
    ]
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, *[int(doc_id % 3 == 0)] * 2) for doc_id in range(120)],
    )
    duplicate_id_docs = make_documents_df(spark, [(7, rows[0][1]), (7, rows[1][1])])
    models = (
        train(make_documents_df(spark, ordered_rows), labels)
        for ordered_rows in (rows, rows[::-1])
    )
    forward_scores, reversed_scores = (
        dict(to_sorted_tuples(score(duplicate_id_docs, model), "text", "score"))
        for model in models
    )
    assert (
        forward_scores == pytest.approx(reversed_scores, rel=1e-9)
        and forward_scores[rows[0][1]] >= 0.7 > forward_scores[rows[1][1]]
    )


def test_detects_toxicity_at_any_text_length_without_false_positives(spark):
    rng = random.Random(1)
    # The vocabulary and the insults are synthetic.
    vocabulary = random_text(rng, 3000).split()
    insults = ["grumblewit", "snarkpuddle", "dunderflap"]

    def make_text(n_words: int, toxic: bool) -> str:
        return " ".join(
            rng.choice(insults if toxic and position % 25 == 0 else vocabulary)
            for position in range(n_words)
        )

    examples = [
        (doc_id, make_text(rng.randint(50, 800), doc_id % 4 == 0))
        for doc_id in range(400)
    ]
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, 0, int(doc_id % 4 == 0)) for doc_id, _ in examples],
    )
    cases = [
        (make_text(n_words, toxic), toxic)
        for n_words in (200, 20_000, 200_000)
        for toxic in (False, True)
    ]
    cases += [
        (f"{make_text(2000, True)} {make_text(20_000, False)}", True),
        (f"{make_text(20_000, False)} {make_text(2000, True)}", True),
    ]
    texts, expected = zip(*cases)
    scored = score_toxicity(
        make_documents_df(spark, enumerate(texts)),
        train_toxicity(make_documents_df(spark, examples), labels),
    )
    assert (
        tuple(
            row.score >= 0.7
            for row in scored.orderBy("doc_id").select("score").collect()
        )
        == expected
    )


def read_sample_tables(spark, test_data) -> list:
    return [
        queries.read_corpus_table(spark, str(test_data / "sf0.01"), name)
        for name in ("documents", "labels")
    ]


def test_sharded_regression_approximates_single_fit(spark, test_data, monkeypatch):
    (docs, labels), scores = read_sample_tables(spark, test_data), []
    for shard_bytes in (toxicity.SHARE_BYTES, 1 << 18):
        monkeypatch.setattr(toxicity, "SHARE_BYTES", shard_bytes)
        scores.append(
            np.array(
                to_sorted_tuples(
                    score_toxicity(docs, train_toxicity(docs, labels)),
                    "doc_id",
                    "score",
                )
            )[:, 1]
        )
    single_scores, sharded_scores = scores
    assert (
        0 < np.abs(single_scores - sharded_scores).mean() < 0.02
        and np.mean((single_scores >= 0.7) == (sharded_scores >= 0.7)) >= 0.99
    )


def test_short_text_toxicity_score_matches_ngram_reference(spark):
    def hash_to_bucket(ngram: str) -> int:
        hash_value = 0
        for character in ngram:
            hash_value = (hash_value + ord(character)) * int(HASH_MULTIPLIER) % 2**64
        return hash_value >> 64 - toxicity.BUCKET_BITS

    def reference_score(text: str) -> float:
        words = [
            f" {word} "
            for word in "".join(c if c.isalnum() else " " for c in text.lower()).split()
        ]
        ngrams = {
            word[i : i + n]
            for word in words
            for n in toxicity.GRAM_LENGTHS
            for i in range(len(word) - n + 1)
        }
        ngrams |= {word for word in words if len(word) <= toxicity.LONGEST_GRAM}
        weight_sum = sum(
            model.weights[bucket] for bucket in set(map(hash_to_bucket, ngrams))
        )
        return 1 / (
            1 + math.exp(-model.bias - 10 * weight_sum / math.sqrt(len(text) + 102))
        )

    model = ToxicityModel(
        0.3, np.random.default_rng(1).normal(0, 0.2, 1 << toxicity.BUCKET_BITS)
    )
    texts = [
        "",
        "a",
        "One, two; ONE!",
        "Donaudampfschifffahrt",
        random_text(random.Random(1), 300),
    ]
    actual = dict(
        to_sorted_tuples(
            score_toxicity(
                make_documents_df(spark, [(1, text) for text in texts]), model
            ),
            "text",
            "score",
        )
    )
    assert actual == pytest.approx({text: reference_score(text) for text in texts})


def test_quality_score_matches_tree_traversal_reference(spark, test_data):
    def reference_score(text: str) -> float:
        (feature_values,), log_odds = (
            extract_text_features(pa.array([text.encode()])),
            forest.bias,
        )
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (
                    2 if feature_values[features[node]] > thresholds[node] else 1
                )
            log_odds += leaves[node - len(features)]
        return 1 / (1 + math.exp(-log_odds))

    docs, labels = read_sample_tables(spark, test_data)
    forest = train_quality(docs, labels)
    actual = dict(
        to_sorted_tuples(
            score_quality(docs.selectExpr("1 AS doc_id", "text"), forest),
            "text",
            "score",
        )
    )
    assert actual == pytest.approx({text: reference_score(text) for text in actual})


def test_training_sample_is_bounded_and_deterministic(spark):
    docs = make_documents_df(spark, [(doc_id, "text") for doc_id in range(300)])
    labels = create_df(spark, LABELS_SCHEMA, [(doc_id, 1, 0) for doc_id in range(1000)])
    first, second = (
        to_sorted_tuples(sample_labelled_texts(df, labels, "toxic", 50))
        for df in (docs, docs.repartition(3))
    )
    assert first == second and 35 <= len(first) <= 50


def test_boosted_trees_learn_xor_feature_interaction():
    features = np.random.default_rng(1).random((4000, 3))
    labels = ((features[:, 0] > 0.4) != (features[:, 1] > 0.6)).astype(int)
    forest = fit_boosted_trees(features[:3000], labels[:3000], BoostingParams(trees=20))
    assert (
        np.mean((forest.probabilities(features[3000:]) > 0.5) == labels[3000:]) > 0.97
    )


def test_logistic_regression_converges_regardless_of_feature_scale():
    rng = np.random.default_rng(1)
    scales = np.array([0.01, 1, 30])
    true_weights = np.array([200, -1, 0.05])
    features = rng.normal(size=(20_000, 3)) * scales
    labels = (rng.random(len(features)) < sigmoid(features @ true_weights)).astype(int)
    assert fit_logistic(
        *np.nonzero(features), features.ravel(), labels, np.full(3, 1e-6)
    ) == pytest.approx(true_weights, rel=0.1)
