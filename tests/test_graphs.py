"""Tests for root finding, connected components and spelling variants, compared with brute-force results."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from gridharvest.operators.graphs import find_roots, find_connected_components
from gridharvest.operators.spelling import find_misspellings, standardize_labels
from gridharvest.workspace import checkpointed, stored
from tests.support import LANDED_AT, assert_same_rows, create_df


def groups_of(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        component_by_node.update(
            dict.fromkeys(
                merged := component_by_node[src] | component_by_node[dst], merged
            )
        )
    return set(component_by_node.values())


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        diagonal, costs[0] = costs[0], i
        for j, target_char in enumerate(target, 1):
            diagonal, costs[j] = costs[j], min(
                costs[j] + 1, costs[j - 1] + 1, diagonal + (source_char != target_char)
            )
    return costs[-1]


def extract_digits(label: str) -> list[str]:
    return [char for char in label if char in "0123456789"]


@pytest.mark.parametrize("length", [0, 3, 4, 70])
def test_find_roots_resolves_chains_and_excludes_cycles(spark, length):
    chain = [(node, node - 1 if node else None) for node in range(length + 1)]
    cycles = [(-1, -1), (-2, -3), (-3, -4), (-4, -2), (-5, -2)]
    assert_same_rows(
        find_roots(create_df(spark, "node int, parent int", chain + cycles)),
        [(n, 0, n) for n, _ in chain],
    )


@pytest.mark.parametrize("keep", [checkpointed, stored])
def test_finds_connected_components_of_paths_stars_and_random_edges(spark, keep):
    rng = random.Random(4)
    edges = [*pairwise(range(60)), *((100, leaf) for leaf in range(101, 140))]
    edges += [tuple(rng.sample(range(200, 300), 2)) for _ in range(45)]
    nodes_by_component = defaultdict(list)
    for node, component_id in find_connected_components(
        create_df(spark, "a int, b int", edges), keep
    ).collect():
        nodes_by_component[component_id].append(node)
    expected = groups_of({node for edge in edges for node in edge}, edges)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


def test_spelling_variant_clusters_match_brute_force(spark):
    rng = random.Random(5)
    labels = [
        "".join(rng.choices("abAB12 ü\N{GRINNING FACE}", k=rng.randint(1, 5)))
        for _ in range(400)
    ]
    labels += [
        "Tier 1",
        "Tier 2",
        "Tier 12",
        "Tier",
        "TIER 1",
        "Tir 1",
        "x" * 300,
        "x" * 299,
        None,
        "",
    ]
    rows = [
        {"row_id": n, "issuer_id": 1, "kpi": label, "published_at": LANDED_AT}
        for n, label in enumerate(labels)
    ]
    counts = Counter(filter(None, labels))
    edges = [
        (a, b)
        for a, b in combinations(counts, 2)
        if extract_digits(a) == extract_digits(b)
        and edit_distance(a.lower(), b.lower()) <= 1
    ]
    expected = [
        (
            label,
            counts[label],
            min(component, key=lambda member: (-counts[member], member)),
            len(component),
        )
        for component in groups_of(counts, edges)
        for label in component
    ]
    assert_same_rows(
        standardize_labels(create_df(spark, "published_kpis", rows + rows[:50])),
        expected,
    )


def test_misspellings_map_to_nearest_frequent_form(spark):
    rng = random.Random(6)
    weights = {
        "".join(rng.choices("aab1", k=rng.randint(4, 12))): rng.choice([1, 1, 30, 50])
        for _ in range(400)
    }
    expected = []
    for form, weight in weights.items():
        candidates = [
            (edit_distance(form, correction), -weights[correction], correction)
            for correction in weights
            if weights[correction] >= 10 * weight
            and len(correction) >= 5
            and extract_digits(correction) == extract_digits(form)
        ]
        if candidates := [
            candidate
            for candidate in candidates
            if candidate[0] <= (1 if len(candidate[2]) < 9 else 2)
        ]:
            expected.append((form, min(candidates)[2]))
    assert len(expected) > 50
    assert_same_rows(
        find_misspellings(
            create_df(spark, "form string, weight int", list(weights.items())),
            min_weight=3,
        ),
        expected,
    )
