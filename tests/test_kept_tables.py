"""Tests for the storage size of the tables a run checkpoints to build its outputs."""

from pathlib import Path

from gridharvest.plans.run import ExtractionRun
from tests.support import write_input_tables


def test_sorted_checkpoint_is_smaller_than_array_checkpoint(spark, tmp_path):
    rows_expr = "transform(sequence(1, 12), n -> array('', 'a|b', string(hash(id, n) % 99), string(hash(n, id) % 9999), ''))"
    position_exprs = [
        "id * 7 % 500 AS manifest_pos",
        "1 AS block_pos",
        "1 AS table_no",
        "0 AS rows_before",
    ]
    tables = spark.range(500).selectExpr(
        *position_exprs,
        "array('a', 'b', 'c', 'd', 'e') AS labels",
        f"{rows_expr} AS rows",
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    run = ExtractionRun(spark, write_input_tables(tmp_path))

    def measure_checkpoint_bytes(in_order: bool) -> int:
        existing_files, run.tables = set(checkpoint_dir.glob("*/rdd-*/part-*")), tables
        run.keep_tables(in_order)
        return sum(
            file.stat().st_size
            for file in set(checkpoint_dir.glob("*/rdd-*/part-*")) - existing_files
        )

    array_bytes = measure_checkpoint_bytes(in_order=False)
    assert 0 < measure_checkpoint_bytes(in_order=True) < 0.8 * array_bytes
    assert run.tables.select(tables.columns).collect() == sorted(tables.collect())
