"""Tests comparing keyword trie matching with Python's `in` operator."""

import random
import re

import pytest

from gridharvest.functions.keywords import TRIE_DEPTH
from gridharvest.operators.topics import Topics
from tests.support import assert_same_rows, create_df
from tests.test_scaling import get_query_plan


def get_actual_and_expected_hits(
    spark, keywords: dict[str, list[str]], texts: list[str | None]
):
    matcher = Topics(
        create_df(
            spark,
            "topic_spec",
            [(topic, "", "", None, terms) for topic, terms in keywords.items()],
        )
    )
    expected = {
        (page_no, topic, keyword)
        for page_no, text in enumerate((text or "").lower() for text in texts)
        for topic, terms in keywords.items()
        for keyword in terms
        if keyword and keyword in text
    }
    return matcher.keyword_hits(
        create_df(spark, "page_no int, text string", list(enumerate(texts)))
    ), list(expected)


@pytest.mark.parametrize(
    "keywords",
    [
        {
            "a": ["air", "ai", "a", "repair", "pair", "air"],
            "b": ["air", "airs", "irr", None, "", "Air"],
            "c": [],
        },
        {
            "signs": [
                "co₂",
                "(t)",
                ".*",
                "\\e",
                "${x}",
                "o'c",
                "[",
                "🌍",
                "🌍🌍",
                "a\nb",
                "a b",
                " ",
            ]
        },
        {"long": ["ab" * 150, "ab" * 100, "ba"]},
        {"nested": ["a" * length for length in range(1, 201)]},
        {"none": [""]},
        {},
    ],
    ids=["overlapping", "signs", "long", "nested", "no keyword", "no topic"],
)
def test_keywords_match_at_any_position(spark, keywords):
    texts = [
        "REPAIRS",
        "airr",
        "ai",
        "CO₂ (t) \\E ${x} o'clock [",
        "x🌍🌍.*",
        "a\nb",
        "ab" * 160,
        "a" * 150,
        "",
        None,
    ]
    assert_same_rows(*get_actual_and_expected_hits(spark, keywords, texts))


def test_keywords_exceeding_trie_depth_do_not_disable_trie_matching(spark, capsys):
    prefix = "it's 🌍 ${x}\\ " * TRIE_DEPTH
    keywords = {
        "long": [
            prefix + "air",
            prefix + "sea",
            prefix[:TRIE_DEPTH],
            prefix[: TRIE_DEPTH + 1],
        ],
        "short": ["it", "air"],
    }
    hits, expected = get_actual_and_expected_hits(
        spark,
        keywords,
        [f"{prefix}{prefix}AIR", prefix[:TRIE_DEPTH], prefix, "sea", None],
    )
    assert get_query_plan(hits, capsys).count("regexp_extract_all(") == 1
    assert_same_rows(hits, expected)


def test_ten_thousand_keywords_use_one_regex_search_and_no_shuffle(spark, capsys):
    rng = random.Random(1)

    def generate_text(length: int) -> str:
        return "".join(rng.choices("abcde ", k=length))

    keywords = {
        f"topic {i}": [generate_text(rng.randrange(3, 12))] for i in range(10_000)
    }
    hits, expected = get_actual_and_expected_hits(
        spark, keywords, [generate_text(300) for _ in range(40)]
    )
    plan = get_query_plan(hits, capsys)
    assert plan.count("regexp_extract_all(") == 1
    assert not re.search("Contains|hashpartitioning|Python", plan)
    assert len(expected) > 10_000
    assert_same_rows(hits, expected)
