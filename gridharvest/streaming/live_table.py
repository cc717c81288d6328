"""Shared components of the streaming jobs: a file source and an incrementally updated result table.

Rows can arrive days late or be redelivered, and none may be dropped, so watermarks are not used. Instead, each
job keeps minimal state per key or an indexed log, and each micro-batch updates only the keys it contains.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridharvest.session import is_local_mode, overridden
from gridharvest.sinks.keyed_table import KeyedTable
from gridharvest.sources.tables import SCHEMAS

BYTES_PER_BATCH = 64 << 30


def read_inbox(
    spark: SparkSession,
    inbox_dir: str,
    table_name: str,
    max_bytes_per_trigger: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files that arrive in `inbox_dir`, using the table's declared schema."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        .parquet(inbox_dir)
    )


def _upsert(table: KeyedTable, batch: DataFrame, batch_id: int) -> None:
    table.replace(batch, version=batch_id)


class LiveTable:
    """A persisted table and the streaming query that keeps it up to date.

    `process_batch` writes each micro-batch of `changes_df` using the batch ID as the table version. A batch
    replayed after a restart therefore overwrites its own output, so no rows are lost or duplicated. `view` is
    applied at read time.
    """

    def __init__(
        self,
        changes_df: DataFrame,
        output_dir: str,
        key: list[str],
        process_batch: Callable[[KeyedTable, DataFrame, int], None] = _upsert,
        view: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._spark = changes_df.sparkSession
        table = KeyedTable(self._spark, f"{output_dir}/table", key)
        self._table = table
        self._view = view
        self._writer = (
            changes_df.writeStream.outputMode("update")
            .option("checkpointLocation", f"{output_dir}/progress")
            .foreachBatch(lambda batch, batch_id: process_batch(table, batch, batch_id))
        )

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Start a query that updates the table at the trigger interval `every` until it is stopped."""
        return self._begin(processingTime=every)

    def catch_up(self) -> None:
        """Process all data that has arrived since the last checkpoint, then stop."""
        self._begin(availableNow=True).awaitTermination()

    def read(self) -> DataFrame:
        """Return the result as of the last committed micro-batch."""
        return self._view(self._table.read())

    def _begin(self, **trigger_options) -> StreamingQuery:
        """Start the query. Each partition opens and commits a state store, so local mode uses at most one per core."""
        num_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        if is_local_mode(self._spark):
            num_partitions = min(
                num_partitions, self._spark.sparkContext.defaultParallelism
            )
        with overridden(
            self._spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            return self._writer.trigger(**trigger_options).start()
