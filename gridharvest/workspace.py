"""Materialise intermediate results in a folder shared by all executors.

Data written here survives executor loss. The folder is configured with
`spark.checkpoint.dir`, which is optional only in local mode.
"""

import atexit
import shutil
import sys
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession

from gridharvest.functions.expressions import aliased_columns, quoted
from gridharvest.session import is_local_mode

T = TypeVar("T")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's shared folder, setting it as the checkpoint directory if none is set."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        folder = tempfile.mkdtemp(prefix="gridharvest-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subdirectory of the shared folder."""
    return f"{get_shared_folder(spark)}/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to truncate lineage, preserving partitioning and row order."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, folder: str | None = None, name: str = "rows") -> DataFrame:
    """Write `rows` as the Parquet table `name` under `folder` (a new temp path by default) and read it back.

    Unlike a checkpoint, this gives downstream steps column pruning and accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{folder or new_temp_path(spark, 'stage')}/{name}"
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class BucketedTable:
    """A bucketed Parquet table that can be joined on its keys without a shuffle.

    It has one bucket per shuffle partition, so input already shuffled by the same keys writes one file per bucket. The
    table is registered in the catalog only while rows are being appended.
    """

    def __init__(self, spark: SparkSession, keys: list[str]):
        conf_keys = (
            "spark.sql.shuffle.partitions",
            "spark.sql.sources.bucketing.maxBuckets",
        )
        n_buckets = min(int(spark.conf.get(conf_key)) for conf_key in conf_keys)
        location = quoted(new_temp_path(spark, "stage"))
        self._layout = f"CLUSTERED BY ({', '.join(keys)}) INTO {n_buckets} BUCKETS LOCATION {location}"

    def add(self, rows: DataFrame) -> DataFrame:
        """Append `rows` and return the full table. The schema must match that of previous appends."""
        spark = rows.sparkSession
        name = f"gridharvest_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {name} ({rows.schema.toNullable().toDDL()}) USING parquet {self._layout}"
        )
        try:
            rows.write.insertInto(name)
            return spark.table(name)
        finally:
            spark.sql(f"DROP TABLE {name}")


def measured(rows: DataFrame, **aggregates: str) -> tuple[DataFrame, Observation]:
    """Return `rows` with an `Observation` that computes the aggregates during the write, without an extra pass.

    Write the returned DataFrame unchanged before reading `get`: retried tasks count once only in a job's final stage.
    """
    observation = Observation()
    return rows.observe(observation, *aliased_columns(**aggregates)), observation


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that executors don't need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
