"""Spark session setup and performance tuning. None of these settings affects job results."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

TUNING_CONF = {
    # Data can be heavily skewed toward one document or issuer, so split skewed join partitions even if
    # that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Cells are small on disk but CPU-intensive to process, so spread even a few megabytes across all cores.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Streams accept arbitrarily late data, so keep their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# The landed tables repeat long keys, so rows are many times larger in memory than in Parquet or shuffle
# files. With Spark's default partition sizes, tasks would spill nearly all of their input.
SMALL_TASKS_CONF = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}
PARTITIONS_PER_CORE = 8
# 32 MB Bloom filters for work lists that are too large to broadcast. Not worth the overhead for other joins.
LARGE_BLOOM_FILTER_CONF = {
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1g",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "64000000",
    "spark.sql.optimizer.runtime.bloomFilter.maxNumItems": "64000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": "256000000",
    "spark.sql.optimizer.runtime.bloomFilter.maxNumBits": "256000000",
}

_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every column operation slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Start a tuned session. Master, memory and `spark.checkpoint.dir` come from `spark-submit` or `overrides`."""
    builder = SparkSession.builder.appName("gridharvest").config(
        map={**_STARTUP_CONF, **(overrides or {})}
    )
    return tune_session(builder.getOrCreate())


def tune_session(
    spark: SparkSession, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Apply `TUNING_CONF`, `extra_conf` and a core-based shuffle partition count, skipping keys that are already set."""
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = (
        num_cores if is_local_mode(spark) else max(200, PARTITIONS_PER_CORE * num_cores)
    )
    settings = {
        **TUNING_CONF,
        **(extra_conf or {}),
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings within a `with` block and restore them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def use_large_bloom_filters(spark: SparkSession) -> AbstractContextManager[None]:
    """Apply `LARGE_BLOOM_FILTER_CONF` within a `with` block, skipping keys that are already set."""
    missing_settings = {
        key: value
        for key, value in LARGE_BLOOM_FILTER_CONF.items()
        if spark.conf.get(key, None) is None
    }
    return overridden(spark, missing_settings)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"
