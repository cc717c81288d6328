"""Test helpers for building small input tables and comparing results."""

import json
import math
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gridharvest.session import overridden
from gridharvest.sources.tables import SCHEMAS, table_path

LANDED_AT = datetime(2025, 3, 10)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def create_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from dicts or tuples. Missing columns are null, except `landed_at`, which has a default."""
    fields = {
        name: _ARROW_TYPES[type_name]
        for name, type_name in map(str.split, SCHEMAS.get(schema, schema).split(", "))
    }
    records = [row if isinstance(row, dict) else dict(zip(fields, row)) for row in rows]
    return pa.Table.from_pylist(
        [{"landed_at": LANDED_AT, **record} for record in records], pa.schema(fields)
    )


def create_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame. `schema` is either a DDL string or the name of a landed table."""
    return spark.createDataFrame(
        create_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_input_tables(input_dir: Path, **tables: list) -> str:
    """Write the input tables as Parquet and return the directory path. Unspecified tables are written empty."""
    input_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])),
            table_path(str(input_dir), name),
        )
    return str(input_dir)


def make_raw_cells(
    rows: list[list],
    doc="a.pdf",
    page_block="1",
    engine="lattice",
    table_idx=0,
    source_page=None,
    first_row=0,
):
    """Flatten a grid, given as a list of rows, into raw cell records."""
    grid_key = {
        "doc": doc,
        "page_block": page_block,
        "engine": engine,
        "table_idx": table_idx,
    }
    return [
        {
            **grid_key,
            "source_page": source_page or page_block,
            "row_idx": row_idx,
            "col_idx": col_idx,
            "text": text,
        }
        for row_idx, row in enumerate(rows, first_row)
        for col_idx, text in enumerate(row)
    ]


def open_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(table_path(input_dir, name)).create_view(name)
    return connection


def to_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order, optionally selecting `columns` first."""
    return _sort_rows(rows.selectExpr(*columns) if columns else rows)


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that both inputs contain the same rows, ignoring order and floating-point rounding error."""
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


@contextmanager
def shuffles(spark: SparkSession, scratch: Path) -> Iterator[SimpleNamespace]:
    """Measure the shuffle `records` and `bytes` written in a `with` block, with automatic broadcast joins disabled."""
    jvm = spark._jvm
    context = spark._jsc.sc()
    metrics = SimpleNamespace(records=0, bytes=0)
    log_dir = Path(tempfile.mkdtemp(dir=scratch))
    log_conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener_cls = jvm.org.apache.spark.scheduler.EventLoggingListener
    listener = listener_cls(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), log_conf
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            yield metrics
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (log_dir / "events").read_bytes().splitlines()):
        write_metrics = event.get("Task Metrics", {}).get("Shuffle Write Metrics", {})
        metrics.records += write_metrics.get("Shuffle Records Written", 0)
        metrics.bytes += write_metrics.get("Shuffle Bytes Written", 0)


def _values_match(one, other) -> bool:
    return (
        math.isclose(one, other, rel_tol=1e-9)
        if type(one) is type(other) is float
        else one == other
    )


def _sort_rows(rows: DataFrame | list) -> list[tuple]:
    def floats_last_key(row: tuple) -> tuple:
        return repr([value for value in row if type(value) is not float]), [
            v for v in row if type(v) is float
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=floats_last_key,
    )
