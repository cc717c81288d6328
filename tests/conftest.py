import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gridharvest.session import build_session
from gridharvest.sources.tables import SCHEMAS
from tests.awkward_rows import EDGE_CASE_ROWS
from tests.support import open_duckdb, write_input_tables

# The tests run many short queries, so the optimising (C2) JIT compiler is not worth its overhead.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.codegen.cache.maxEntries": "2000",
            # Use a time zone with DST to verify that results don't depend on the session time zone.
            "spark.sql.session.timeZone": "Europe/Berlin",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def landed(test_data, tmp_path_factory) -> str:
    """Create an input folder containing the smallest sample tables plus the edge-case rows."""
    tables = {
        name: pq.read_table(test_data / "sf0.001" / f"{name}.parquet").to_pylist()
        + EDGE_CASE_ROWS.get(name, [])
        for name in SCHEMAS
    }
    return write_input_tables(tmp_path_factory.mktemp("landed"), **tables)


@pytest.fixture(scope="session")
def duck(landed):
    return open_duckdb(landed)
