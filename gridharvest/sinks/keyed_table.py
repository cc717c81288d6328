"""Upserts and deletes on plain Parquet, for clusters without a table format that supports MERGE."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridharvest.operators.scaling import attach
from gridharvest.sources.files import list_completed_parts

MAX_MERGE_FAN_IN = 16


def write_part(
    df: DataFrame, base_dir: str, prefix: str, part_number: int, *partition_columns: str
) -> None:
    """Overwrite the subdirectory `<prefix>-<part_number>`. `list_completed_parts` lists it only once committed."""
    writer = (
        df.write.partitionBy(*partition_columns)
        .mode("overwrite")
        .option("partitionOverwriteMode", "static")
    )
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
        f"{base_dir}/{prefix}-{part_number}"
    )


class KeyedTable:
    """A merge-on-read Parquet table in which all rows for a key are replaced atomically.

    Each version is a separate directory holding only the changed keys, so write cost scales with the change and
    earlier data is never modified. Reads resolve each key to the latest committed version that contains it. To limit
    the directories scanned, every `merged_at_once` versions are compacted, and compacted parts are merged in tiers of
    the same fan-in, so a row is rewritten only a few times. Requires non-null keys and a single writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        key: list[str],
        merged_at_once: int = MAX_MERGE_FAN_IN,
    ):
        self._spark = spark
        self._folder = table_dir
        self._key = key
        self._merged_at_once = merged_at_once
        self._schema = None

    def replace(
        self,
        df: DataFrame,
        cleared: DataFrame | None = None,
        version: int | None = None,
    ) -> int:
        """Replace all rows for the keys in `df`, delete any other keys in `cleared`, and return the version written.

        Rewriting the latest version is idempotent, so a stream can pass its batch ID as `version`.
        """
        if version is None:
            version = max(self._finished("change"), default=-1) + 1
        records_df = df.selectExpr("*", "true AS _is_row")
        if cleared is not None:
            records_df = records_df.unionByName(
                cleared.selectExpr(*self._key, "false AS _is_row"),
                allowMissingColumns=True,
            )
        records_df = records_df.selectExpr("*", f"{version}L AS _version")
        write_part(records_df, self._folder, "change", version)
        self._schema = records_df.schema
        if (
            start_version := self._first_merged(version)
        ) < version and version not in self._finished("merged"):
            write_part(
                self._latest(self._parts(since=start_version)),
                self._folder,
                "merged",
                version,
            )
        return version

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._finished("change"))

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later versions."""
        return self._rows(self._latest(self._parts()))

    def written(self, version: int) -> DataFrame:
        """Return the rows written by the given version."""
        return self._rows(self._scan([f"change-{version}"]))

    def _finished(self, prefix: str) -> list[int]:
        return list_completed_parts(self._spark, self._folder, prefix)

    def _first_merged(self, end_version: int) -> int:
        """Return the first version covered by the compaction that is due after `end_version`."""
        num_versions = 1
        while (end_version + 1) % (num_versions * self._merged_at_once) == 0:
            num_versions *= self._merged_at_once
        return end_version + 1 - num_versions

    def _parts(self, since: int = 0) -> list[str]:
        """Return the minimal list of directories that covers the versions from `since` onward, oldest first."""
        compacted_versions = set(self._finished("merged"))
        parts = []
        versions = sorted(compacted_versions.union(self._finished("change")))
        while versions and (end_version := versions[-1]) >= since:
            parts.insert(
                0,
                (
                    f"merged-{end_version}"
                    if end_version in compacted_versions
                    else f"change-{end_version}"
                ),
            )
            start_version = (
                self._first_merged(end_version)
                if end_version in compacted_versions
                else end_version
            )
            versions = [version for version in versions if version < start_version]
        if not parts:
            raise FileNotFoundError(
                f"Nothing has been written to the table {self._folder}."
            )
        return parts

    def _latest(self, parts: list[str]) -> DataFrame:
        """Return each key's latest records. The oldest part is scanned only once, and the newest needs no join."""
        newest_df = self._scan(parts[-1:])
        if len(parts) == 1:
            return newest_df
        older_df = self._scan(parts[:-1])
        latest_versions_df = (
            self._scan(parts[1:])
            .groupBy(*self._key)
            .agg(F.max("_version").alias("_latest"))
        )
        current_df = attach(older_df, latest_versions_df, self._key, "left").filter(
            "_latest IS NULL OR _latest = _version"
        )
        return current_df.selectExpr(*newest_df.columns).union(newest_df)

    def _scan(self, parts: list[str]) -> DataFrame:
        paths = [f"{self._folder}/{part}" for part in parts]
        self._schema = self._schema or self._spark.read.parquet(paths[0]).schema
        return self._spark.read.schema(self._schema).parquet(*paths)

    @staticmethod
    def _rows(records_df: DataFrame) -> DataFrame:
        return records_df.filter("_is_row").drop("_is_row", "_version")
