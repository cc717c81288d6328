"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from gridharvest.llm.crowds import build_shingle_profiles, split_buckets_by_features
from gridharvest.llm.minhash import HASHES_PER_BATCH, MinHash
from gridharvest.llm.near_duplicates import (
    find_near_duplicate_groups,
    remove_near_duplicates,
)
from gridharvest.workspace import stored
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_duplicate_and_null_id_rows,
)
from tests.support import assert_same_rows, to_sorted_tuples


def brute_force_near_duplicates(
    rows: list[tuple], threshold_percent: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        shingles[doc_id] = (
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
            if words
            else set()
        )
    component_ids = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        n_shared = len(shingles[a] & shingles[b])
        if n_shared and 100 * n_shared >= threshold_percent * (
            len(shingles[a]) + len(shingles[b]) - n_shared
        ):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = {
                doc_id: low if component_id == high else component_id
                for doc_id, component_id in component_ids.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in component_ids.items()
    ]


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = random_text(rng, 1)
    return " ".join(words)


def compute_signatures(minhash: MinHash, texts: list[str]) -> np.ndarray:
    return np.array(
        [np.frombuffer(minhash.sketch(text.encode())[2], np.uint8) for text in texts]
    )


def test_groups_match_brute_force_for_dense_cluster_near_threshold(spark):
    rng = random.Random(1)
    base_text = random_text(rng, 150)
    words = random_text(rng, 400).split()
    long_text = random_text(rng, 30_000)
    cluster = [
        apply_random_edits(rng, base_text, rng.randint(1, 4)) for _ in range(120)
    ]
    cluster += [apply_random_edits(rng, text, 1) for text in cluster[:30]]
    cluster += [
        f"{base_text} {random_text(rng, n_words)}" for n_words in range(1, 60, 2)
    ]
    chain = [" ".join(words[start : start + 100]) for start in range(0, 100, 5)]
    # Jaccard similarity 17/20 is exactly at the threshold, and 16/19 is just below it.
    borderline = [
        " ".join(words[start:stop])
        for start, stop in [(300, 321), (300, 324), (350, 370), (350, 373)]
    ]
    texts = [
        *cluster,
        *chain,
        *borderline,
        long_text,
        apply_random_edits(rng, long_text, 50),
        *EDGE_CASE_TEXTS * 2,
        *["ONE two"] * 100,
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -5))
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, with_duplicate_and_null_id_rows(rows)),
        MinHash(0.85),
        tile_features=8000,
    )
    assert_same_rows(groups_df, brute_force_near_duplicates(rows, 85))


def build_lsh_buckets(spark, texts: list[str], minhash: MinHash):
    profiles_df = build_shingle_profiles(
        make_documents_df(spark, enumerate(texts)), minhash
    )
    profiles_df = profiles_df.selectExpr(
        "*", "doc_id AS group", "element_at(before, -1) AS n_shingles"
    )
    return split_buckets_by_features(stored(profiles_df), minhash)


def generate_templated_texts(
    rng: random.Random, n_texts: int, n_values: int
) -> list[str]:
    """Generate 300-word texts from one template with ten variable slots, similar to product pages."""
    parts = [random_text(rng, 29) for _ in range(10)]
    slots = [random_text(rng, n_values).split() for _ in parts]
    return [
        " ".join(f"{part} {rng.choice(values)}" for part, values in zip(parts, slots))
        for _ in range(n_texts)
    ]


def test_texts_sharing_only_boilerplate_are_not_candidate_pairs(spark):
    rng = random.Random(3)
    passage = random_text(rng, 84)
    shared_suffix = random_text(rng, 40)
    # The passage has 80 shingles, so a text with 20 additional shingles is exactly at the threshold.
    texts = [
        f"{passage} {suffix}"
        for suffix in (
            "",
            random_text(rng, 20),
            random_text(rng, 21),
            shared_suffix,
            shared_suffix,
        )
    ]
    bucket_members_df = (
        build_lsh_buckets(spark, texts, MinHash(0.8))
        .groupBy("bucket")
        .agg({"doc_id": "collect_set"})
    )
    assert {frozenset(members) for _, members in bucket_members_df.collect()} == {
        frozenset({0, 1}),
        frozenset({3, 4}),
    }


def test_finds_all_near_duplicates_among_templated_texts(spark):
    rng = random.Random(4)
    texts = generate_templated_texts(rng, 700, 9) + generate_templated_texts(rng, 60, 2)
    rows = list(
        enumerate(texts + [text[: rng.randrange(1400, 1900)] for text in texts[:40]])
    )
    expected = brute_force_near_duplicates(rows, 85)
    assert 100 < sum(not kept for *_, kept in expected) < 500
    assert_same_rows(
        find_near_duplicate_groups(make_documents_df(spark, rows), MinHash(0.85)),
        expected,
    )


def test_candidate_pairs_grow_subquadratically_for_templated_texts(spark):
    def count_candidate_pairs(n_texts: int) -> float:
        bucket_sizes_df = (
            build_lsh_buckets(
                spark,
                generate_templated_texts(random.Random(5), n_texts, 30),
                MinHash(0.85),
            )
            .groupBy("bucket")
            .count()
        )
        return bucket_sizes_df.selectExpr("sum(count * (count - 1) / 2)").first()[0]

    assert count_candidate_pairs(16_000) < 1.5 * 8 * count_candidate_pairs(2_000)


def test_duplicate_ids_keep_the_row_used_for_grouping(spark):
    rng = random.Random(6)
    rows = [
        (doc_id, random_text(rng, 10 + n)) for doc_id in range(20) for n in range(3)
    ] + [(30, "x"), (31, "X")]
    docs_df = make_documents_df(
        spark, with_duplicate_and_null_id_rows(rows)
    ).repartition(3)
    representatives = to_sorted_tuples(
        find_near_duplicate_groups(docs_df).filter("kept"), "doc_id", "n_shingles"
    )
    deduplicated_df = remove_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes and len(representatives) == 21
    assert (
        to_sorted_tuples(
            deduplicated_df, "doc_id", "greatest(size(split(text, ' ')) - 4, 1)"
        )
        == representatives
    )


def test_empty_table_has_no_groups(spark):
    groups_df = find_near_duplicate_groups(make_documents_df(spark, []))
    assert (groups_df.columns, groups_df.collect()) == (
        ["doc_id", "n_shingles", "component_id", "kept"],
        [],
    )


def test_sequential_test_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs_early():
    rng, minhash = random.Random(2), MinHash(0.8)
    texts = [random_text(rng, 104).split() for _ in range(300)]
    original, similar, dissimilar = (
        compute_signatures(minhash, [" ".join(words[:n]) for words in texts])
        for n in (104, 84, 14)
    )
    assert len(minhash.plausible(original, similar)) == 300
    assert (minhash.band_keys(original) == minhash.band_keys(similar)).any(axis=1).all()
    assert (original == similar).mean() == pytest.approx(0.8, abs=0.01)
    assert len(minhash.plausible(original, dissimilar)) == 0
    assert (
        (original == dissimilar)[:, :HASHES_PER_BATCH].sum(axis=1)
        < minhash.fewest_matches[0]
    ).mean() > 0.95


def test_higher_false_negative_rate_uses_fewer_bands_and_prunes_earlier():
    high_recall = MinHash(miss=1e-6)
    low_recall = MinHash(miss=0.01)
    assert (
        low_recall.bands < high_recall.bands
        and low_recall.fewest_matches[0] > high_recall.fewest_matches[0]
    )
