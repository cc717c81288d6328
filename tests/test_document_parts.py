"""Tests for partitioning landed tables by document."""

import shutil
from pathlib import Path

import pytest
from gridharvest.plans.landing import LARGE_TABLES, partition_landed_tables
from gridharvest.sources.tables import read_table, table_file
from tests.support import to_sorted_tuples, write_input_tables
from tests.test_extraction_job import INPUT_TABLES


def copy_without_large_tables(source_dir: str, target_dir: Path) -> str:
    return str(
        shutil.copytree(
            source_dir,
            target_dir,
            ignore=shutil.ignore_patterns(*map(table_file, LARGE_TABLES)),
        )
    )


def test_later_loads_reuse_existing_partition_layout(spark, tmp_path):
    source_dir = write_input_tables(tmp_path / "delivery", **INPUT_TABLES)
    partitioned_dir = str(tmp_path / "parts")
    assert partition_landed_tables(
        spark, write_input_tables(tmp_path / "nothing"), partitioned_dir, n_parts=2
    ).isEmpty()
    partition_landed_tables(spark, source_dir, partitioned_dir, n_parts=3)
    partition_landed_tables(spark, source_dir, partitioned_dir, n_parts=7)
    assert {
        path.name.partition("=")[0] for path in tmp_path.glob("parts/*/doc_hash*")
    } == {"doc_hash_3"}
    assert read_table(spark, partitioned_dir, "raw_cells").count() == 2 * len(
        INPUT_TABLES["raw_cells"]
    )
    with pytest.raises(ValueError, match="isn't partitioned by document"):
        partition_landed_tables(spark, partitioned_dir, source_dir)
