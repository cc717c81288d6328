"""Tests for manifest CSV parsing and validation, using Python's CSV reader as the reference."""

import csv
import io

import pyarrow.parquet as pq
import pytest

from gridharvest.plans.manifest import read_manifest_files, validate_manifest_files
from gridharvest.sources.tables import MANIFEST_FIELDS
from tests.support import assert_same_rows, to_sorted_tuples, write_input_tables

HEADER = ",".join(MANIFEST_FIELDS)
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
EDGE_CASE_FILES = [
    None,
    "",
    BYTE_ORDER_MARK,
    HEADER,
    f'{BYTE_ORDER_MARK}\r\n"year"{HEADER[4:]}\r\n\r\n2024,a\\b.pdf,"1,2",t,"x\r\ny\nz","say ""so""", NA\r\n',
    f'notes,{HEADER}\nfirst,"NA",na,007,,#N/A N/A,"",second\n""\n \n,,\n',
    f'{HEADER}\n2024,5" pipe.pdf,1\n2025,"{"long, " * 20_000}"',
    f"{HEADER}\n1,2,3,4,5,6,7,\n",
    f" {HEADER.upper()}\n1",
]


def parse_header_and_records(csv_text):
    records = [
        record
        for record in csv.reader(
            io.StringIO((csv_text or "").removeprefix(BYTE_ORDER_MARK), newline="")
        )
        if record
    ]
    return (records[0], records[1:]) if records else ([], [])


def get_expected_validation_result(csv_text):
    header, records = parse_header_and_records(csv_text)
    missing_columns = [name for name in MANIFEST_FIELDS if name not in header]
    n_long_records = sum(len(record) > len(header) for record in records)
    return (
        missing_columns,
        len(records),
        n_long_records,
        not missing_columns and not n_long_records,
    )


@pytest.fixture(scope="module")
def uploads(test_data, tmp_path_factory):
    csv_texts = (
        EDGE_CASE_FILES
        + pq.read_table(test_data / "sf0.01" / "manifest_files.parquet")[
            "csv_text"
        ].to_pylist()
    )
    rows = [
        (file_id, "same/name.csv", csv_text)
        for file_id, csv_text in enumerate(csv_texts)
    ]
    return csv_texts, write_input_tables(
        tmp_path_factory.mktemp("uploads"), manifest_files=rows
    )


def test_validates_each_file_and_quarantines_invalid_files(spark, uploads, tmp_path):
    csv_texts, input_dir = uploads
    validation_df = validate_manifest_files(spark, input_dir, str(tmp_path))
    assert_same_rows(
        validation_df,
        [
            (file_id, *get_expected_validation_result(csv_text))
            for file_id, csv_text in enumerate(csv_texts)
        ],
    )
    quarantine = pq.read_table(tmp_path / "checked_uploads" / "verdict=quarantine")
    quarantined_files = {
        row["file_id"]: row["csv_text"] for row in quarantine.to_pylist()
    }
    assert quarantined_files == {
        file_id: csv_text
        for file_id, csv_text in enumerate(csv_texts)
        if not get_expected_validation_result(csv_text)[-1]
    }


def test_deleted_upload_is_not_read_on_rerun(spark, tmp_path):
    files = [(file_id, "manifest.csv", f"{HEADER}\n2024\n") for file_id in (1, 2)]
    for uploaded in (files, files[:1]):
        input_dir = write_input_tables(
            tmp_path / f"with-{len(uploaded)}", manifest_files=uploaded
        )
        actual = to_sorted_tuples(
            read_manifest_files(spark, input_dir, str(tmp_path / "landing")), "file_id"
        )
        assert actual == [file[:1] for file in uploaded]
