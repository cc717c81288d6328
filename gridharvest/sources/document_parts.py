"""Hash partitioning of landed tables by `doc`, so that a run scans only the partitions that hold its documents.

The partition column name encodes the partition count, as in `doc_hash_64=17`, so readers need no other
layout metadata. A table without such a column is read in full.
"""

import re

from pyspark.sql import DataFrame

from gridharvest.sources.files import exists

DEFAULT_DOC_PARTITIONS = 64
MAX_DOC_PARTITIONS = 1 << 16

_PARTITION_COLUMN_PATTERN = re.compile(r"doc_hash_([1-9][0-9]{0,4})")


def write_partitioned_by_document(
    df: DataFrame, path: str, num_partitions: int = DEFAULT_DOC_PARTITIONS
) -> None:
    """Append rows to a partitioned table. `num_partitions` applies to new tables only; existing ones keep their layout.

    A partition skewed by one large document is split across several tasks, both on write and on later reads.
    """
    if not 0 < num_partitions <= MAX_DOC_PARTITIONS:
        raise ValueError(
            f"A table can have 1 to {MAX_DOC_PARTITIONS} parts, not {num_partitions}."
        )
    spark = df.sparkSession
    partition_column = f"doc_hash_{num_partitions}"
    if exists(spark, path):
        existing_df = spark.read.schema(df.schema).parquet(path)
        if not get_partition_column(existing_df) and existing_df.inputFiles():
            raise ValueError(f"The table {path} isn't partitioned by document.")
        partition_column = get_partition_column(existing_df) or partition_column
    rebalanced_df = df.selectExpr("*", _doc_partition_expr(partition_column)).hint(
        "rebalance", partition_column
    )
    rebalanced_df.sortWithinPartitions(partition_column, "doc").write.partitionBy(
        partition_column
    ).mode("append").parquet(path)


def get_partition_column(df: DataFrame) -> str | None:
    """Return the document-hash partition column of a freshly read table, or None if it has none."""
    return next(filter(_PARTITION_COLUMN_PATTERN.fullmatch, df.columns), None)


def prune_partitions(df: DataFrame, documents_df: DataFrame | None) -> DataFrame:
    """Skip the partitions that cannot contain any `doc` in `documents_df`, and drop the partition column.

    The partition count is bounded, so the IDs are collected into a static scan filter. Dynamic partition pruning would
    avoid that small job, but it silently falls back to a full scan whenever it can't reuse a broadcast.
    """
    partition_column = get_partition_column(df)
    if partition_column is None:
        return df
    if documents_df is not None:
        partition_ids = [
            partition_id
            for (partition_id,) in documents_df.selectExpr(
                _doc_partition_expr(partition_column)
            )
            .distinct()
            .collect()
        ]
        df = df.filter(
            f"{partition_column} IN ({', '.join(map(str, [-1, *partition_ids]))})"
        )
    return df.drop(partition_column)


def _doc_partition_expr(partition_column: str) -> str:
    return f"int(pmod(xxhash64(doc), {_PARTITION_COLUMN_PATTERN.fullmatch(partition_column)[1]})) AS {partition_column}"
