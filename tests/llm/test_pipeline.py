"""Test each pipeline stage on documents with injected data quality issues."""

import random

import pytest

from corpus_pipeline import STAGES, run
from gridharvest.workspace import stored
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    random_text,
    with_duplicate_and_null_id_rows,
)
from tests.support import create_df, to_sorted_tuples


def write_input(
    spark, input_dir, rows: list, labels: list, benchmark_items: list
) -> str:
    docs_df = make_documents_df(spark, rows).selectExpr(
        "bigint(length(text)) AS n_chars", "*"
    )
    docs_df.write.parquet(f"{input_dir}/documents.parquet")
    create_df(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{input_dir}/labels.parquet"
    )
    create_df(spark, "item_id bigint, text string", benchmark_items).write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    return str(input_dir)


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(1)
    # Every third labelled document contains a synthetic toxic word.
    texts = {
        doc_id: random_text(rng, 60) + " grumblewit" * (doc_id % 3 == 0)
        for doc_id in range(90)
    }
    original = random_text(rng, 200)
    passage = random_text(rng, 60)
    return texts | {
        100: f"grumblewit {random_text(rng, 50)}",
        101: original,
        102: original,
        103: f"{original} again",
        104: f"{random_text(rng, 60)} [{passage}é",
        105: f"Before ({passage}ü after",
        106: passage[:200],
        107: f"{random_text(rng, 40)} One, two, three, four, five, six, seven, eight, nine, ten!",
        108: None,
        109: "",
        110: random_text(rng, 30_000),
    }


@pytest.fixture(scope="module")
def results(spark, texts, tmp_path_factory) -> list:
    labels = [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(90)]
    benchmark_items = [
        (1, "zero one two three four five six seven eight nine ten"),
        (None, None),
    ]
    input_dir = write_input(
        spark,
        tmp_path_factory.mktemp("corpus"),
        with_duplicate_and_null_id_rows(list(texts.items())),
        labels,
        benchmark_items,
    )
    results = [spark.read.parquet(f"{input_dir}/documents.parquet")]
    for _, stage in STAGES:
        results.append(stored(stage(spark, results[-1], input_dir)))
    return results


def test_each_stage_drops_only_expected_documents(results):
    ids_by_stage = [
        {doc_id for (doc_id,) in to_sorted_tuples(df, "doc_id")} for df in results
    ]
    dropped_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids == [
        {*range(0, 90, 3), 100},
        {102, 103, None},
        {106},
        {107},
        set(),
    ]
    assert results[2].count() == len(ids_by_stage[2])


def test_removes_only_repeated_passage_and_preserves_columns(results, texts):
    assert all(df.dtypes == results[0].dtypes for df in results[:-1])
    assert set(to_sorted_tuples(results[-2].select(CONFLICTING_COLUMNS))) == {
        tuple(CONFLICTING_COLUMNS)
    }
    cleaned_rows = to_sorted_tuples(results[-2], "doc_id", "text", "n_chars")
    assert [row for row in cleaned_rows if row[1] != texts[row[0]]] == [
        (105, "Before (ü after", 15)
    ]


def test_tokenized_output_round_trips(results):
    rows = results[-1].collect()
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in rows)
    assert {row.doc_id for row in rows if not row.token_ids} == {108, 109}


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    assert run(spark, write_input(spark, tmp_path, [], [], [])).collect() == []
