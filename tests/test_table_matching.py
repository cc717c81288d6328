"""Tests for carrying manifest pages forward, checked against reference SQL that compares all pairs of tables."""

import random

from gridharvest.operators import table_matching
from gridharvest.operators.grids import build_grids
from gridharvest.plans.equivalent_sql import equivalent_sql
from gridharvest.plans.grids import carry_manifest_forward
from gridharvest.workspace import stored
from tests.support import (
    assert_same_rows,
    create_df,
    make_raw_cells,
    open_duckdb,
    shuffles,
    to_sorted_tuples,
    write_input_tables,
)

TABLE_LABEL_VARIANTS = [
    ["Power", "Heat", "Steam", "Fuel", "Total"],
    ["Total", "Fuel", "STEAM", "Heat", "Power", "Power"],
    ["Power", "Heat", "Steam", "Cooling", "Total"],
    ["Rain", "Wells", "Total"],
]


def test_tables_are_deduplicated_by_label_set_before_matching(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(1)
    cells = []
    files = []
    manifest = []
    n_compared = []
    for issuer_id, year, variants in [
        (1, 2022, TABLE_LABEL_VARIANTS),
        (1, 2023, TABLE_LABEL_VARIANTS),
        (1, 2024, TABLE_LABEL_VARIANTS[2:]),
        (2, 2023, TABLE_LABEL_VARIANTS),
    ]:
        doc = f"{issuer_id}-{year}.pdf"
        files.append(
            {"doc": doc, "issuer_id": issuer_id, "year": str(year), "kind": "report"}
        )
        for page in range(1, 81):
            cells += make_raw_cells(
                [
                    ["Site", "x", "y"],
                    *([label, "1", "2"] for label in rng.choice(variants)),
                ],
                doc,
                str(page),
            )
        for topic, pages in [
            ("energy", f"{year % 7 + 3}-20"),
            ("heat", str(year % 50)),
            ("", "1-80"),
        ]:
            manifest.append(
                {
                    "manifest_pos": len(manifest),
                    "pdf_path": doc,
                    "pages": pages,
                    "table_name": topic,
                }
            )
    input_dir = write_input_tables(
        tmp_path, raw_cells=cells, report_files=files, manifest=manifest
    )

    def similar_grids_spy(labels, min_similarity):
        n_compared.append(labels.select("grid").distinct().count())
        return original_similar_grids(labels, min_similarity)

    original_similar_grids = table_matching._similar_grids
    monkeypatch.setattr(table_matching, "_similar_grids", similar_grids_spy)
    expected = (
        open_duckdb(input_dir)
        .execute(equivalent_sql("carry_manifest_forward"))
        .fetchall()
    )
    assert_same_rows(carry_manifest_forward(spark, input_dir), expected)
    assert len(expected) > 100 and len({row[3] for row in expected}) > 1
    assert n_compared == [3 + 3 + 2 + 3]


def test_labels_are_matched_by_numeric_id_and_only_between_consecutive_years(
    spark, tmp_path
):
    # Use random labels so they don't compress. The last year is 64 years after the one that would match (1985).
    rng, years = random.Random(1), (1983, 1984, 2049)
    labels = [["x" + rng.randbytes(1000).hex() for _ in range(10)] for _ in range(60)]
    files = [
        (f"{issuer}-{year}", issuer, str(year), "report")
        for year in years
        for issuer in range(60)
    ]
    tables = [
        [["Site", "x", "y"], *([label, "1", "2"] for label in issuer_labels)]
        for issuer_labels in labels
    ]
    grids_df = build_grids(
        create_df(
            spark,
            "raw_cells",
            [
                cell
                for doc, issuer, *_ in files
                for cell in make_raw_cells(tables[issuer], doc)
            ],
        )
    )
    grids_df = stored(grids_df)
    with shuffles(spark, tmp_path) as shuffle_metrics:
        matches_df = table_matching.find_matching_tables(
            grids_df, create_df(spark, "report_files", files)
        )
        actual = to_sorted_tuples(matches_df, "doc", "next_doc", "similarity")
    assert_same_rows(
        actual, [(f"{issuer}-1983", f"{issuer}-1984", 1.0) for issuer in range(60)]
    )
    assert shuffle_metrics.bytes < 3 * len(files) * 10 * 2000
