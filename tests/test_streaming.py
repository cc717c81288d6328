"""Tests for streaming jobs with out-of-order and duplicate rows, restarting after every micro-batch."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gridharvest.__main__ import main
from gridharvest.plans.equivalent_sql import equivalent_sql
from gridharvest.sources.tables import table_path
from gridharvest.streaming.attempts import live_retries
from gridharvest.streaming.grids import live_indicators
from gridharvest.streaming.indexed_log import IndexedLog
from gridharvest.streaming.live_table import LiveTable, read_inbox
from gridharvest.streaming.manifest import live_history
from gridharvest.streaming.published import live_duplicate_alerts, live_row_counts
from tests.support import (
    LANDED_AT,
    create_arrow_table,
    assert_same_rows,
    make_raw_cells,
    to_sorted_tuples,
)


def ingest_file(spark, base_dir: Path, job, table_name: str, rows: list):
    """Write the rows to a new inbox file, run a new instance of the job, and return its output table."""
    inbox = base_dir / "inbox"
    inbox.mkdir(exist_ok=True)
    pq.write_table(
        create_arrow_table(table_name, rows),
        inbox / f"{len(list(inbox.iterdir()))}.parquet",
    )
    live_table = job(read_inbox(spark, str(inbox), table_name), str(base_dir))
    live_table.catch_up()
    return live_table.read()


@pytest.mark.parametrize(
    ("job", "name", "statement"),
    [
        (
            lambda cells_df, output_dir: live_indicators(
                cells_df, output_dir, band_rows=8
            ),
            "raw_cells",
            "unpivot_grids",
        ),
        (live_history, "manifest_edits", "stream_manifest_history"),
        (live_duplicate_alerts, "published_kpis", "stream_duplicate_kpis"),
        (live_retries, "engine_attempts", "stream_retry_watch"),
    ],
)
def test_out_of_order_and_duplicate_rows_match_batch_result(
    spark, landed, duck, tmp_path, job, name, statement
):
    rows = pq.read_table(table_path(landed, name)).to_pylist()
    random.Random(3).shuffle(rows)
    n_late_rows = max(len(rows) // 50, 20)
    ingest_file(spark, tmp_path, job, name, rows[n_late_rows:])
    result_df = ingest_file(spark, tmp_path, job, name, rows[: 2 * n_late_rows])
    assert_same_rows(result_df, duck.execute(equivalent_sql(statement)).fetchall())


def test_late_cells_can_retract_all_rows_of_a_grid(spark, tmp_path):
    cells = make_raw_cells([["", "A", "B"], ["Wells", "1", "2", "word", "word"]])
    assert (
        ingest_file(spark, tmp_path, live_indicators, "raw_cells", cells[:-2]).count()
        == 2
    )
    assert ingest_file(
        spark, tmp_path, live_indicators, "raw_cells", cells[-2:]
    ).isEmpty()
    (state_row,) = (
        spark.read.format("statestore").load(str(tmp_path / "progress")).collect()
    )
    assert "Wells" not in str(
        state_row
    ), "the state should hold one entry for the grid, and none of its cells"


def test_indexed_log_reads_earlier_files_only_for_matching_keys(spark, tmp_path):
    key_batches = [
        range(1000 * batch_no, 1000 * batch_no + 1000) for batch_no in range(20)
    ] + [[], [7, 3007, 10**6]]
    (tmp_path / "inbox").mkdir()
    for batch_no, keys in enumerate(key_batches):
        pq.write_table(
            create_arrow_table("key bigint", list(zip(keys))),
            file := tmp_path / "inbox" / f"{batch_no}.parquet",
        )
        os.utime(file, (batch_no, batch_no))
    stream_df = (
        spark.readStream.schema("key bigint")
        .option("maxFilesPerTrigger", 1)
        .parquet(str(tmp_path / "inbox"))
    )
    log = IndexedLog(stream_df, str(tmp_path / "log"), ["key"])
    scan_stats = []

    def record_scan_stats(_, batch_df, batch_id):
        _, logged_df = log.append(batch_df, batch_id)
        scan_stats.append(
            (
                sum("part=index" not in file for file in logged_df.inputFiles()),
                logged_df.count(),
            )
        )

    LiveTable(log.entries, str(tmp_path), ["key"], record_scan_stats).catch_up()
    assert scan_stats == [(1, 1000)] * 20 + [(0, 0), (3, 5)]


def test_replaying_logged_batch_is_idempotent(spark, tmp_path):
    cells = make_raw_cells([["", "A", "B"], ["Wells", "1", "2"], ["Rain", "3", "4"]])
    ingest_file(spark, tmp_path, live_indicators, "raw_cells", cells[:6])
    for commit_file in (tmp_path / "progress" / "commits").iterdir():
        commit_file.unlink()
    values = to_sorted_tuples(
        ingest_file(spark, tmp_path, live_indicators, "raw_cells", cells[6:]),
        "value_num",
    )
    assert values == [(1.0,), (2.0,), (3.0,), (4.0,)]


def test_written_but_uncommitted_batch_is_counted_once(spark, tmp_path):
    rows = [
        {"row_id": row_id, "issuer_id": 1, "year": "2020", "published_at": LANDED_AT}
        for row_id in range(3)
    ]
    ingest_file(spark, tmp_path, live_row_counts, "published_kpis", rows[:2])
    # Simulate a crash just before the first batch is committed to the checkpoint.
    for commit_file in (tmp_path / "progress" / "commits").iterdir():
        commit_file.unlink()
    assert to_sorted_tuples(
        ingest_file(spark, tmp_path, live_row_counts, "published_kpis", rows[1:]),
        "year",
        "n_rows",
    ) == [("2020", 3)]


def test_job_run_once_from_cli_can_resume_as_long_running_query(
    spark, tmp_path, capsys
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    rows = [
        {"row_id": row_id, "issuer_id": 1, "year": "2020", "published_at": LANDED_AT}
        for row_id in range(3)
    ]
    pq.write_table(
        create_arrow_table("published_kpis", rows[:2]), inbox / "first.parquet"
    )
    assert main(["watch", "row-counts", str(inbox), str(tmp_path), "--once"]) == 0
    assert "2020" in capsys.readouterr().out

    pq.write_table(create_arrow_table("published_kpis", rows), inbox / "second.parquet")
    live_table = live_row_counts(
        read_inbox(spark, str(inbox), "published_kpis"), str(tmp_path)
    )
    query = live_table.start(every="1 second")
    try:
        query.processAllAvailable()
        assert to_sorted_tuples(live_table.read(), "n_rows") == [(3,)]
    finally:
        query.stop()
