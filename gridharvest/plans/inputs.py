"""Helpers for reading landed tables from a job's input folder."""

from pyspark.sql import DataFrame, SparkSession

from gridharvest.operators.grids import build_grids
from gridharvest.session import SMALL_TASKS_CONF, tune_session
from gridharvest.sources.tables import read_table


def landed(
    spark: SparkSession, folder: str, name: str, documents: DataFrame | None = None
) -> DataFrame:
    """Read a landed table. Also applies any `session.TUNING_CONF` and `SMALL_TASKS_CONF` settings not already set."""
    return read_table(tune_session(spark, SMALL_TASKS_CONF), folder, name, documents)


def read_landed_tables(
    spark: SparkSession, folder: str, *names: str
) -> list[DataFrame]:
    """Read multiple landed tables and return them in the order given."""
    tune_session(spark, SMALL_TASKS_CONF)
    return [read_table(spark, folder, name) for name in names]


def read_landed_grids(spark: SparkSession, folder: str) -> DataFrame:
    """Read all landed cells and assemble them into grids with their detected layout."""
    return build_grids(landed(spark, folder, "raw_cells"))
