"""Incremental loads that keep the dataset up to date as reports, pages, cells and manifest edits arrive.

Each load is published as a new edition (version) of the output folder (see `sinks.editions`), containing:

    values/     the dataset, stored as the work list plus the values of the blocks this load computed (see `reuse`)
    changes/    the change feed of added and removed records, for downstream databases or dashboards
    load.json   the load number, watermark and processing counts

Values are stored separately from manifest metadata, so edits that only renumber or relabel don't rewrite any values.
"""

import json
from dataclasses import asdict, dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gridharvest.functions.times import timestamp_literal
from gridharvest.operators.changes import changed_listings, net_changes
from gridharvest.operators.dataset import (
    ROW_POSITION_COLUMNS,
    block_values,
    build_records_from_listed_values,
)
from gridharvest.operators.manifest import apply_edits
from gridharvest.operators.overviews import DEFAULT_YEAR
from gridharvest.plans.inputs import read_landed_tables
from gridharvest.plans.reuse import MAX_EDITIONS, BlockStore
from gridharvest.plans.run import ExtractionRun
from gridharvest.sinks.editions import edition_folder, new_edition, published_editions
from gridharvest.sources.files import get_file, put_file
from gridharvest.workspace import measured, new_temp_path, stored

# Cutoff times for the replayed loads. A final load with no cutoff ingests the remaining data.
LOAD_CUTOFFS = (datetime(2025, 3, 24), datetime(2025, 3, 25))


@dataclass(frozen=True)
class Load:
    """Metadata and metrics for one incremental load. Load numbers start at 1."""

    load_no: int = 0
    landed_before: datetime = datetime.min
    blocks_worked_out: int = 0
    records_changed: int = 0


def run_incremental_load(
    spark: SparkSession,
    folder: str,
    output: str,
    landed_before: datetime = datetime.max,
    year: str = DEFAULT_YEAR,
    max_editions: int = MAX_EDITIONS,
) -> Load:
    """Update the dataset in `output` with the data that landed before `landed_before`, and write the change feed.

    The result matches a full run on the same input with its manifest edits applied. Only blocks that are newly listed
    or have received cells or pages since the previous load are read, and only those that changed are recomputed.

    The watermark never moves backward. A load that doesn't advance it checks every block instead, which also detects
    rows corrected in place. If nothing changed, it publishes nothing and returns the previous load's number.
    A failed load also publishes nothing, and the next load catches up. When loads run concurrently, the first to
    finish commits and the others raise `OvertakenError`, so no change is emitted twice.
    """
    store = BlockStore(spark, output, "values", block_values, max_editions)
    base_edition_no = store.edition_no
    previous_work_list = store.work_list
    previous_load = _read_load_metadata(spark, output, base_edition_no)
    watermark = max(landed_before, previous_load.landed_before)
    watermark_advanced = (
        watermark > previous_load.landed_before or previous_work_list is None
    )
    manifest, edits = read_landed_tables(spark, folder, "manifest", "manifest_edits")
    edited_manifest = stored(
        apply_edits(
            manifest, edits.filter(f"landed_at < {timestamp_literal(watermark)}")
        )
    )
    run = ExtractionRun(spark, folder, edited_manifest, year, landed_before=watermark)

    with new_edition(spark, output) as edition:
        n_blocks = store.update(
            edition,
            run,
            since=previous_load.landed_before if watermark_advanced else None,
        )
        if not watermark_advanced and _have_same_rows(
            previous_work_list, store.work_list
        ):
            edition.withdraw()
            return replace(previous_load, blocks_worked_out=0, records_changed=0)
        listings = stored(
            changed_listings(
                (
                    store.work_list.limit(0)
                    if previous_work_list is None
                    else previous_work_list
                ),
                store.work_list,
            )
        )
        changes = net_changes(
            build_records_from_listed_values(store.with_rows(listings), "weight")
        )
        changes, metrics = measured(
            changes.selectExpr(f"{previous_load.load_no + 1} AS load_no", "*"),
            n_records="count(*)",
        )
        changes.write.parquet(f"{edition.folder}/changes")
        load = Load(
            previous_load.load_no + 1, watermark, n_blocks, metrics.get["n_records"]
        )
        put_file(
            spark,
            f"{edition.folder}/load.json",
            json.dumps(asdict(load), default=str).encode(),
        )
        edition.publish_after(base_edition_no, "values")
    return load


def read_current_dataset(spark: SparkSession, output: str) -> DataFrame:
    """Read a snapshot of the dataset as of the latest load. Subsequent loads don't affect the result."""
    store = BlockStore(spark, output, "values")
    if store.work_list is None:
        raise FileNotFoundError(f"No load has been published in {output}.")
    return build_records_from_listed_values(
        store.with_rows(store.work_list), *ROW_POSITION_COLUMNS
    )


def read_changes(spark: SparkSession, output: str) -> DataFrame:
    """Read each `load_no`'s changed records, without position columns; `delta` is the change in a record's count."""
    folders = (
        edition_folder(output, edition_no)
        for edition_no in published_editions(spark, output, "changes")
    )
    return spark.read.parquet(*(f"{folder}/changes" for folder in folders))


def extract_new_arrivals(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    load_cutoffs: tuple[datetime, ...] = LOAD_CUTOFFS,
) -> DataFrame:
    """Replay the landed tables as incremental loads in arrival order, and return the change feed."""
    output = output or new_temp_path(spark, "arrivals")
    for landed_before in (*load_cutoffs, datetime.max):
        run_incremental_load(spark, folder, output, landed_before)
    return read_changes(spark, output)


def _read_load_metadata(
    spark: SparkSession, output: str, edition_no: int | None
) -> Load:
    if edition_no is None:
        return Load()
    fields = json.loads(
        get_file(spark, f"{edition_folder(output, edition_no)}/load.json")
    )
    return Load(
        **fields | {"landed_before": datetime.fromisoformat(fields["landed_before"])}
    )


def _have_same_rows(before: DataFrame, after: DataFrame) -> bool:
    combined = before.unionByName(after).drop("stored_in")
    return combined.groupBy(*combined.columns).count().filter("count = 1").isEmpty()
