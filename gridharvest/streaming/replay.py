"""Replay an existing input table through a streaming job, for backfills or testing."""

from collections.abc import Callable

from pyspark.sql import SparkSession

from gridharvest.operators.scaling import build_range_predicates
from gridharvest.sources.files import make_folder
from gridharvest.sources.tables import read_table
from gridharvest.streaming.live_table import LiveTable, read_inbox

DELIVERIES = 3


def replay_as_stream(
    spark: SparkSession,
    input_folder: str,
    table_name: str,
    job_factory: Callable[..., LiveTable],
    job_folder: str,
    n_batches: int = DELIVERIES,
) -> LiveTable:
    """Append a table to the job's inbox in batches, in arrival order. The job runs and stops after each batch."""
    source_df = read_table(spark, input_folder, table_name)
    arrival_column = "landed_at" if "landed_at" in source_df.columns else "row_id"
    inbox_path = f"{job_folder}/inbox"
    make_folder(spark, inbox_path)
    live_table = job_factory(read_inbox(spark, inbox_path, table_name), job_folder)
    for batch_predicate in build_range_predicates(source_df, arrival_column, n_batches):
        source_df.filter(batch_predicate).write.mode("append").parquet(inbox_path)
        live_table.catch_up()
    return live_table
