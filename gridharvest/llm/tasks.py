"""Helpers for running Python on Arrow batches of text and checkpointing results so they survive executor loss."""

import ctypes
import gc
import sys
from collections.abc import Callable, Iterator
from functools import cache
from io import BytesIO
from pathlib import Path
from zipfile import ZipFile

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.types import StructType

import gridharvest
from gridharvest.session import overridden, tune_session
from gridharvest.sources.files import make_folder, put_file
from gridharvest.workspace import checkpointed, new_temp_path

Batches = Iterator[pa.RecordBatch]

# SQL expression for a document's text as UTF-8 bytes. Null is treated as empty.
TEXT_BYTES = "binary(coalesce(string(text), ''))"
# Use smaller batches than Spark's 64 MB default, because the arrays derived from a batch multiply its memory usage.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20
# Disable AQE empty relation propagation, which ends a join once one side is empty but leaves the other side's stages
# running. Their tasks can then hang fetching deleted shuffle files, each holding a core until the network timeout.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.optimizer.excludedRules": "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply tuning defaults without overriding existing settings, and ship this package to the executors."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    _ship_package(spark.sparkContext)
    return tune_session(spark)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text` (as bytes), dropping rows with a null id."""
    return docs.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT_BYTES} AS text").filter(
        "doc_id IS NOT NULL"
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Prepare the session and apply `func` with `mapInArrow`, releasing unused worker memory before and after."""

    def wrapper(batches: Batches) -> Batches:
        gc.collect()
        _release_memory()
        yield from func(batches)
        _release_memory()

    prepare_session(df.sparkSession)
    return df.mapInArrow(wrapper, schema)


def with_computed_column(
    df: DataFrame,
    name: str,
    data_type: str,
    func: Callable[[pa.Array], pa.Array],
    input_expr: str = TEXT_BYTES,
) -> DataFrame:
    """Add or replace a column by applying `func` as an Arrow UDF to `input_expr`, which defaults to the text."""

    def compute(values: pa.Array) -> pa.Array:
        _release_memory()
        return func(values)

    prepare_session(df.sparkSession)
    # The UDF is marked nondeterministic only to stop Spark from re-evaluating it for each reference to the column.
    return df.withColumn(
        name, arrow_udf(compute, data_type).asNondeterministic()(expr(input_expr))
    )


def repartition_fixed(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` with a fixed count to prevent AQE coalescing, as byte size understates compute cost."""
    spark = prepare_session(df.sparkSession)
    return df.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *keys)


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to the shared folder and delete its upstream shuffle files."""
    with overridden(prepare_session(df.sparkSession), _SHUFFLE_CLEANUP_CONF):
        return checkpointed(df.select("*"))


def create_task_folder(spark: SparkSession, purpose: str) -> str:
    """Create a subfolder of the shared folder and return a URI that tasks can open with PyArrow."""
    return make_folder(spark, new_temp_path(spark, purpose)).replace(
        "s3a://", "s3://", 1
    )


def _release_memory() -> None:
    """Return unused memory to the OS. Workers are reused across jobs, so each allocator would stay at its peak size."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


@cache
def _ship_package(context: SparkContext) -> None:
    root = Path(gridharvest.__file__).parent
    # If the package isn't a directory, it was imported from an archive that spark-submit has already distributed.
    if root.is_dir():
        with ZipFile(buffer := BytesIO(), "w", strict_timestamps=False) as archive:
            for source in root.rglob("*.py"):
                archive.write(source, source.relative_to(root.parent))
        spark = SparkSession.active()
        context.addPyFile(
            put_file(
                spark, f"{new_temp_path(spark, 'gridharvest')}.zip", buffer.getvalue()
            )
        )
