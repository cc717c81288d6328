"""Tests for the extraction job's output files, read without Spark where possible."""

import csv
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gridharvest.__main__ import main, discover_reports
from gridharvest.operators.quality import sample_rows
from gridharvest.plans.resumable import extract_in_batches, read_completed_batches
from tests.support import (
    LANDED_AT,
    make_raw_cells,
    to_sorted_tuples,
    write_input_tables,
)

INPUT_TABLES = {
    "manifest": [
        (1, "2024", "a.pdf", "1;2", "water", "Nature", "Water", "Intake, net¹"),
        (2, "2024", "gone.pdf", "1", "water", "Nature", "Water", None),
    ],
    "report_files": [
        ("a.pdf", 1, "2024", "report"),
        ("b.pdf", 1, "2023", "report", "b-overview.pdf"),
        ("b-overview.pdf", 1, "2023", "overview"),
        ("c.pdf", 2, "2023", "report"),
    ],
    "topic_spec": [("water", "Nature", "Water", None, ["water"])],
    "page_text": [("b-overview.pdf", 1, "Water: see p. 7")],
    "raw_cells": [
        *make_raw_cells(
            [
                ["", "North", "South"],
                ["Wells (m3)", "12 500 000", "0,5"],
                ["Rain", "n/a"],
            ]
        ),
        *make_raw_cells([["", "A", "B"], ["Wells", "1", "2"]], "b.pdf", "7", "stream"),
    ],
}


def get_latest_edition_dir(output_dir: Path) -> Path:
    return max(output_dir.glob("edition-*/_SUCCESS")).parent


def read_csv_files(csv_dir: Path) -> list[list[list[str]]]:
    return [
        list(csv.reader(path.read_text("utf-8").splitlines()))
        for path in sorted(csv_dir.glob("*.csv"))
    ]


def read_csv_records(csv_dir: Path) -> list[list[str]]:
    return [record for records in read_csv_files(csv_dir) for record in records[1:]]


def read_qa_summary(edition_dir: Path) -> dict[str, list]:
    return {
        section.name: [
            json.loads(line)
            for path in sorted(section.glob("*.json"))
            for line in path.read_text().splitlines()
        ]
        for section in (edition_dir / "qa_summary").iterdir()
    }


def read_published_outputs(output_dir: Path, *extra_dirs: str) -> dict[str, list[str]]:
    """Return the sorted records of each published output, asserting that the only other directories are `extra_dirs`."""
    edition_dir = get_latest_edition_dir(output_dir)
    outputs = {
        name: read_csv_records(edition_dir / name)
        for name in ("manifest", "todo", "events", "kpis_csv")
    }
    outputs |= {
        name: pq.read_table(edition_dir / name).to_pylist()
        for name in ("kpis", "raw_tables", "failures")
    }
    assert {*outputs, "qa_summary", *extra_dirs} == {
        path.name for path in edition_dir.glob("[a-z]*")
    }
    return {
        name: sorted(map(repr, records))
        for name, records in (outputs | read_qa_summary(edition_dir)).items()
    }


def make_edit_row(edit_id: int, kind: str, manifest_pos: int, *fields: str) -> tuple:
    return edit_id, manifest_pos, kind, *(*fields, *[None] * 7)[:7], LANDED_AT


@pytest.mark.parametrize("installments", [2, 8])
def test_resumed_extraction_defers_late_arriving_cells(spark, tmp_path, installments):
    input_dir = write_input_tables(tmp_path / "in", **INPUT_TABLES)
    output_dir = str(tmp_path / "out")
    extract_in_batches(spark, input_dir, output_dir, installments, stop_after=1)
    late_cells = [
        {**cell, "row_idx": 9}
        for cell in INPUT_TABLES["raw_cells"]
        if cell["row_idx"] == 1
    ]
    write_input_tables(
        tmp_path / "in",
        **{**INPUT_TABLES, "raw_cells": INPUT_TABLES["raw_cells"] + late_cells},
    )
    assert extract_in_batches(spark, input_dir, output_dir)
    assert read_completed_batches(spark, output_dir).count() == 5


def test_cli_discovers_and_writes_reports(spark, landed, tmp_path):
    assert {
        "unpivot_grids",
        "kpi_rollup",
        "learn_page_topics",
    } <= discover_reports().keys()
    assert (
        main(
            [
                "report",
                "split_page_blocks",
                landed,
                "--output",
                str(tmp_path / "blocks"),
            ]
        )
        == 0
    )
    assert "block_name" in pq.read_table(tmp_path / "blocks").column_names
