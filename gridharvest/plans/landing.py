"""Partition landed tables by document so that runs over a few documents avoid a full scan."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from gridharvest.functions.expressions import aliased_columns, quoted
from gridharvest.plans.inputs import landed
from gridharvest.sources.document_parts import (
    DEFAULT_DOC_PARTITIONS,
    get_partition_column,
    write_partitioned_by_document,
)
from gridharvest.sources.tables import SCHEMAS, table_path
from gridharvest.workspace import new_temp_path, run_concurrently

# These tables hold the document content and account for nearly all of the input volume.
LARGE_TABLES = ("raw_cells", "page_text")


def partition_landed_tables(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    n_parts: int = DEFAULT_DOC_PARTITIONS,
) -> DataFrame:
    """Append a batch of cells and pages to the landing folder `output`, partitioned by document.

    Runs over that folder read only the partitions their manifest needs. Returns the resulting document, row and file
    counts per partition, which help detect oversized or fragmented partitions.
    """
    output = output or new_temp_path(spark, "landed")

    def append_table(name: str) -> DataFrame:
        write_partitioned_by_document(
            landed(spark, folder, name), table_path(output, name), n_parts
        )
        table = spark.read.schema(SCHEMAS[name]).parquet(table_path(output, name))
        group_cols = aliased_columns(
            landed_table=quoted(name), part=get_partition_column(table) or "0"
        )
        doc_file_counts = table.groupBy(
            *group_cols, "doc", "_metadata.file_name"
        ).count()
        agg_cols = aliased_columns(
            n_docs="count(DISTINCT doc)",
            n_rows="sum(count)",
            n_files="count(DISTINCT file_name)",
        )
        return doc_file_counts.groupBy("landed_table", "part").agg(*agg_cols)

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(append_table, name) for name in LARGE_TABLES)
        ),
    )
