"""Resumable batch extraction that can be interrupted at any point without reprocessing completed documents.

The first run snapshots the work list and the input it needs, split into batches (the `installment` column). Rows
that arrive later are left for the next extraction, regardless of the batch count. Each batch is written to its own
directory, which is marked complete only after the whole write succeeds.
"""

from pyspark.sql import DataFrame, SparkSession

from gridharvest.functions.expressions import aliased_columns
from gridharvest.operators.cascade import CandidateTables, select_tables
from gridharvest.operators.dataset import build_kpi_rows
from gridharvest.operators.grids import build_grids
from gridharvest.operators.quality import compute_document_totals
from gridharvest.operators.scaling import build_range_predicates, prefilter_by_key_hash
from gridharvest.plans.inputs import landed
from gridharvest.plans.run import ExtractionRun
from gridharvest.session import overridden
from gridharvest.sinks.keyed_table import write_part
from gridharvest.sources.files import list_completed_parts
from gridharvest.sources.tables import BLOCK_KEY, SCHEMAS
from gridharvest.workspace import new_temp_path

DEFAULT_NUM_BATCHES = 8

# Batches are ranges of this expression, so cells and pages can be assigned to a batch without a join.
_BATCH_ASSIGNMENT_EXPR = "hash(doc)"
# A task writes up to this many batch partitions concurrently and falls back to sorting only beyond that.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


def extract_in_batches(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    installments: int = DEFAULT_NUM_BATCHES,
    stop_after: int | None = None,
) -> list[int]:
    """Process the pending batches, at most `stop_after` of them if given, and return their IDs.

    `installments` sets the batch count on the first run only; resumed runs reuse the persisted work list.
    """
    run = ExtractionRun(spark, input_dir)
    if not list_completed_parts(spark, output_dir, "work_list"):
        _write_partitioned_by_batch(
            run.blocks,
            dict(
                enumerate(
                    build_range_predicates(
                        run.blocks, _BATCH_ASSIGNMENT_EXPR, installments
                    )
                )
            ),
            output_dir,
            "work_list",
        )
    work_list_df = spark.read.parquet(f"{output_dir}/work_list-0")
    batch_predicates = _build_batch_predicates(work_list_df)

    for table_name, join_keys in {"raw_cells": BLOCK_KEY, "page_text": ["doc"]}.items():
        if not list_completed_parts(spark, output_dir, table_name):
            filtered_df = prefilter_by_key_hash(
                landed(spark, input_dir, table_name).drop("landed_at"),
                work_list_df,
                join_keys,
            )
            _write_partitioned_by_batch(
                filtered_df, batch_predicates, output_dir, table_name, "installment"
            )

    def read_batch_input(table_name: str, batch_id: int) -> DataFrame:
        snapshot_df = spark.read.schema(
            f"{SCHEMAS[table_name]}, installment int"
        ).parquet(f"{output_dir}/{table_name}-0")
        return snapshot_df.filter(f"installment = {batch_id}").drop("landed_at")

    pending_ids = sorted(
        batch_predicates.keys() - list_completed_parts(spark, output_dir, "installment")
    )[:stop_after]
    for batch_id in pending_ids:
        candidates = CandidateTables(
            build_grids(read_batch_input("raw_cells", batch_id))
        )
        tables_df = select_tables(
            work_list_df.filter(batch_predicates[batch_id]),
            candidates,
            read_batch_input("page_text", batch_id),
        )
        write_part(build_kpi_rows(tables_df), output_dir, "installment", batch_id)
    return pending_ids


def read_completed_batches(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the dataset rows of all completed batches."""
    completed_ids = list_completed_parts(spark, output_dir, "installment")
    return spark.read.parquet(
        *(f"{output_dir}/installment-{batch_id}" for batch_id in completed_ids)
    )


def resume_stopped_extraction(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract about half of the documents, stop, resume, and return the output row counts per document."""
    output_dir = output_dir or new_temp_path(spark, "installments")
    extract_in_batches(spark, input_dir, output_dir, installments=2, stop_after=1)
    extract_in_batches(spark, input_dir, output_dir)
    return compute_document_totals(read_completed_batches(spark, output_dir))


def _write_partitioned_by_batch(
    df: DataFrame,
    batch_predicates: dict[int, str],
    output_dir: str,
    table_name: str,
    *partition_columns: str,
) -> None:
    when_clauses = " ".join(
        f"WHEN {predicate} THEN {batch_id}"
        for batch_id, predicate in batch_predicates.items()
    )
    assigned_df = df.selectExpr("*", f"CASE {when_clauses} END AS installment").filter(
        "installment IS NOT NULL"
    )
    with overridden(df.sparkSession, _CONCURRENT_WRITER_CONF):
        write_part(assigned_df, output_dir, table_name, 0, *partition_columns)


def _build_batch_predicates(work_list_df: DataFrame) -> dict[int, str]:
    """Map each batch ID to the SQL predicate that selects its documents. An empty work list yields one empty batch."""
    bounds_df = work_list_df.groupBy("installment").agg(
        *aliased_columns(
            low=f"min({_BATCH_ASSIGNMENT_EXPR})", high=f"max({_BATCH_ASSIGNMENT_EXPR})"
        )
    )
    batch_predicates = {
        batch_id: f"{_BATCH_ASSIGNMENT_EXPR} BETWEEN {low} AND {high}"
        for batch_id, low, high in bounds_df.collect()
    }
    return batch_predicates or {0: "false"}
