"""An append-only Parquet log of a stream's rows, with only its index kept in the state store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from gridharvest.functions.expressions import aliased_columns
from gridharvest.sources.files import exists
from gridharvest.workspace import measured


class IndexedLog:
    """A log of a stream's rows that lets each micro-batch look up the history of only its own keys.

    Each input file becomes one partition (`part`) of the log, so writes need no shuffle. A streaming aggregation
    tracks the partitions that contain each key. A new key therefore reads no earlier files, and a late row reads only
    the partitions containing its key, regardless of how long the stream has been running.
    """

    def __init__(self, rows: DataFrame, log_dir: str, key: list[str]):
        self._rows = rows
        self._folder = log_dir
        self._key = key

    @property
    def entries(self) -> DataFrame:
        """The stream whose micro-batches are passed to `append`: the input rows plus one index entry per key."""
        with_partition_df = self._rows.selectExpr(
            "*", "hex(xxhash64(current_timestamp(), input_file_name())) AS part"
        )
        index_df = with_partition_df.groupBy(*self._key).agg(
            *aliased_columns(parts="collect_set(part)")
        )
        return with_partition_df.unionByName(index_df, allowMissingColumns=True)

    def append(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Append a micro-batch and return its keys and all rows logged for them. A replay adds only duplicates."""
        index_partition = f"index-{batch_id}"
        batch, observation = measured(batch, parts="collect_set(part)")
        batch.fillna({"part": index_partition}).write.partitionBy("part").mode(
            "append"
        ).parquet(self._folder)
        has_rows = exists(batch.sparkSession, f"{self._folder}/part={index_partition}")
        index_df = self._read(
            [index_partition] if has_rows else [], batch.select(*self._key, "parts")
        )
        # Collects one name per directory to read, which is smaller than the file listing Spark holds for the scan.
        indexed_partitions = {
            partition
            for (partition,) in index_df.selectExpr("explode(parts)")
            .distinct()
            .collect()
        }
        # This batch's partitions contain only its own keys, so only earlier partitions need a join with the index.
        batch_partitions = observation.get["parts"] if has_rows else []
        logged_df = self._read(batch_partitions, self._rows).dropna(subset=self._key)
        if earlier_partitions := sorted(
            indexed_partitions.difference(batch_partitions)
        ):
            logged_df = logged_df.unionByName(
                self._of_keys(self._read(earlier_partitions, self._rows), index_df)
            )
        return index_df.select(self._key), logged_df

    def _of_keys(self, df: DataFrame, index_df: DataFrame) -> DataFrame:
        """Semi-join to the index, prefiltering by key hash because Spark can broadcast far more hashes than keys."""
        key_hash = xxhash64(*self._key)
        prefiltered_df = df.join(
            index_df.select(key_hash.alias("wanted")),
            key_hash == col("wanted"),
            "left_semi",
        )
        return prefiltered_df.join(index_df, self._key, "left_semi")

    def _read(self, partitions: list[str], template_df: DataFrame) -> DataFrame:
        spark = self._rows.sparkSession
        paths = [f"{self._folder}/part={partition}" for partition in partitions]
        return spark.read.schema(template_df.schema).parquet(
            *paths, recursiveFileLookup=True
        )
