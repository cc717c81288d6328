"""Tests comparing page range operations with Python sets, and covering ranges too large to explode."""

import random
from collections import Counter
from itertools import combinations

import pytest

from gridharvest.operators.manifest import find_overlapping_rows
from gridharvest.operators.page_ranges import join_on_page_ranges, compute_page_coverage
from gridharvest.plans import grids, learned, pages, quality
from gridharvest.session import overridden
from tests.support import (
    assert_same_rows,
    create_df,
    make_raw_cells,
    to_sorted_tuples,
    write_input_tables,
)
from tests.test_scaling import SEVEN_PARTITIONS_CONF, get_query_plan

MAX_INT64 = 2**63 - 1


@pytest.fixture(scope="module")
def lists() -> list[tuple[int, str, str, set[int]]]:
    """Return (position, document, page list, page set) tuples with adjacent, nested, duplicate and reversed ranges."""
    rng, rows = random.Random(5), []
    for position in range(150):
        starts = [rng.randrange(700) for _ in range(rng.randrange(4))]
        ranges = [
            (start, start + rng.choice([0, 0, 1, 2, 9, 300, 300, 5000]))
            for start in starts
        ]
        page_list = ";".join(
            "{}-{}".format(*rng.sample(bounds, 2)) for bounds in ranges
        )
        page_set = {page for start, end in ranges for page in range(start, end + 1)}
        rows.append((position, rng.choice("aab"), page_list, page_set))
    return rows


def create_manifest_df(spark, *rows: tuple):
    return create_df(
        spark,
        "manifest",
        [(position, "2024", doc, page_list) for position, doc, page_list, *_ in rows],
    )


def test_overlaps_match_page_set_intersections(spark, lists):
    expected = [
        (left[0], right[0], left[1], len(shared_pages), min(shared_pages), True)
        for left, right in combinations(lists, 2)
        if left[1] == right[1] and (shared_pages := left[3] & right[3])
    ]
    with overridden(spark, SEVEN_PARTITIONS_CONF):
        assert_same_rows(
            find_overlapping_rows(create_manifest_df(spark, *lists)), expected
        )


def test_overlaps_are_computed_without_exploding_ranges(spark):
    rows = enumerate(
        ["1-20232024", f"5-{MAX_INT64}", "2;20232024-20232030", f"{MAX_INT64}"]
    )
    overlaps = find_overlapping_rows(
        create_manifest_df(
            spark, *((position, "a", page_list) for position, page_list in rows)
        )
    )
    assert to_sorted_tuples(
        overlaps, "first_pos", "second_pos", "shared_pages", "first_shared_page"
    ) == [
        (0, 1, 20232020, 5),
        (0, 2, 2, 2),
        (1, 2, 7, 20232024),
        (1, 3, 1, MAX_INT64),
    ]
    assert find_overlapping_rows(create_manifest_df(spark)).isEmpty()


@pytest.mark.parametrize("stretch", [1, 64, 1 << 16])
def test_page_coverage_counts_documents_and_lists_per_page(spark, lists, stretch):
    lists = [
        *lists,
        (0, "c", f"{MAX_INT64 - 1}-{MAX_INT64}", {MAX_INT64 - 1, MAX_INT64}),
    ]
    n_lists = Counter(page for *_, page_set in lists for page in page_set)
    n_docs = Counter(
        page
        for _, page in {
            (doc, page) for _, doc, _, page_set in lists for page in page_set
        }
    )
    manifest_df = create_manifest_df(spark, *lists).withColumnRenamed("pdf_path", "doc")
    assert_same_rows(
        compute_page_coverage(manifest_df, stretch=stretch),
        [(page, n_docs[page], n) for page, n in n_lists.items()],
    )


def test_page_coverage_explodes_shared_range_only_once(spark):
    manifest_df = spark.range(5000).selectExpr(
        "string(id % 100) AS doc", "'1-2000000' AS pages"
    )
    assert to_sorted_tuples(
        compute_page_coverage(manifest_df).groupBy("n_docs", "n_lists").count()
    ) == [(100, 5000, 2_000_000)]


def test_range_join_returns_only_existing_pages(spark, lists):
    existing_pages = [
        (doc, page_no)
        for doc in "abc"
        for page_no in [-3, *range(0, 6000, 17), MAX_INT64]
    ]
    manifest_df = create_manifest_df(spark, *lists).withColumnRenamed("pdf_path", "doc")
    joined_df = join_on_page_ranges(
        create_df(spark, "doc string, page_no bigint", existing_pages), manifest_df
    )
    expected = [
        (row[0], page_no)
        for row in lists
        for doc, page_no in existing_pages
        if doc == row[1] and page_no in row[3]
    ]
    assert_same_rows(joined_df.select("manifest_pos", "page_no"), expected)


@pytest.fixture(scope="module")
def folders(tmp_path_factory) -> list[str]:
    """Return two input directories that differ only in where the page range ends: the last page or MAX_INT64."""
    table = [["", "A", "B"], ["Wells", "1", "2"], ["Rain", "3", "4"]]
    return [
        write_input_tables(
            tmp_path_factory.mktemp("ranges"),
            manifest=[(1, "2023", "a.pdf", f"2-{end_page}", "water")],
            report_files=[
                ("a.pdf", 1, "2023", "report"),
                ("b.pdf", 1, "2024", "report"),
            ],
            topic_spec=[("water", "Nature", "Water", None, ["wells"])],
            page_text=[
                (doc, page_no, "Wells, see p. 1")
                for doc in ("a.pdf", "b.pdf")
                for page_no in (1, 2, 3)
            ],
            raw_cells=[
                cell
                for doc in ("a.pdf", "b.pdf")
                for block in "13"
                for cell in make_raw_cells(table, doc, block)
            ],
        )
        for end_page in (3, MAX_INT64)
    ]


@pytest.mark.parametrize(
    "report",
    [
        pages.follow_page_references,
        pages.suggest_topic_keywords,
        learned.learn_page_topics,
        quality.unlisted_table_pages,
        grids.carry_manifest_forward,
    ],
    ids=lambda report: report.__name__,
)
def test_range_beyond_last_page_does_not_change_report(spark, folders, report):
    expected, actual = (
        to_sorted_tuples(report(spark, input_dir)) for input_dir in folders
    )
    assert expected == actual != []


def test_unlisted_page_text_is_filtered_before_first_shuffle(spark, folders, capsys):
    plan_above_scan = get_query_plan(
        pages.suggest_topic_keywords(spark, folders[0]), capsys
    ).partition("page_text.parquet")[0]
    assert (
        "BroadcastHashJoin"
        in plan_above_scan.rpartition("Exchange hashpartitioning")[2]
    )
