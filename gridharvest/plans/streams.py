"""Replay the streaming jobs over already landed tables and return each job's final result table.

To run a job against files as they arrive, see `gridharvest.streaming` or `python -m gridharvest watch`.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridharvest.operators.topics import Topics
from gridharvest.plans.inputs import read_landed_tables
from gridharvest.session import SMALL_TASKS_CONF, tune_session
from gridharvest.streaming import attempts, grids, manifest, published
from gridharvest.streaming.live_table import LiveTable
from gridharvest.streaming.replay import replay_as_stream
from gridharvest.workspace import new_temp_path


def _replay_and_read(
    spark: SparkSession, folder: str, table_name: str, job: Callable[..., LiveTable]
) -> DataFrame:
    return replay_as_stream(
        tune_session(spark, SMALL_TASKS_CONF),
        folder,
        table_name,
        job,
        new_temp_path(spark, "stream"),
    ).read()


def stream_unpivot_grids(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally build the long-format indicator table from the stream of grid cells."""
    return _replay_and_read(spark, folder, "raw_cells", grids.live_indicators)


def stream_block_engines(spark: SparkSession, folder: str) -> DataFrame:
    """Track the parser selected for each page block as grids arrive, and which blocks need the text fallback."""
    return _replay_and_read(spark, folder, "raw_cells", grids.live_block_engines)


def stream_topic_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally build each topic's page list from the stream of overview document pages."""
    report_files_df, topic_spec_df = read_landed_tables(
        spark, folder, "report_files", "topic_spec"
    )
    job = partial(
        manifest.live_topic_pages,
        report_files=report_files_df,
        topics=Topics(topic_spec_df),
    )
    return _replay_and_read(spark, folder, "page_text", job)


def stream_manifest_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the version history of each edited manifest row from the stream of edits."""
    return _replay_and_read(spark, folder, "manifest_edits", manifest.live_history)


def stream_qa_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain running row counts per year and category as published rows are loaded."""
    return _replay_and_read(spark, folder, "published_kpis", published.live_row_counts)


def stream_duplicate_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return alerts for publications that contain a duplicate indicator name for a year."""
    return _replay_and_read(
        spark, folder, "published_kpis", published.live_duplicate_alerts
    )


def stream_engine_error_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate errors and empty results per table parser and hour."""
    return _replay_and_read(spark, folder, "engine_attempts", attempts.live_error_rates)


def stream_retry_watch(spark: SparkSession, folder: str) -> DataFrame:
    """Match each failed or empty lattice attempt to its retry, keeping attempts that have none yet."""
    return _replay_and_read(spark, folder, "engine_attempts", attempts.live_retries)
