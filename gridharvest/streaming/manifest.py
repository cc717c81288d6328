"""Streaming jobs that keep the manifest up to date as edits and overview pages arrive."""

from pyspark.sql import DataFrame

from gridharvest.functions.expressions import aliased_columns
from gridharvest.functions.pages import format_page_list
from gridharvest.operators.manifest import build_version_history
from gridharvest.operators.overviews import find_topic_mentions
from gridharvest.operators.topics import Topics
from gridharvest.sinks.keyed_table import KeyedTable
from gridharvest.sources.tables import PAGE_KEY
from gridharvest.streaming.indexed_log import IndexedLog
from gridharvest.streaming.live_table import LiveTable


def live_topic_pages(
    page_text: DataFrame, folder: str, report_files: DataFrame, topics: Topics
) -> LiveTable:
    """Maintain a running count of matching pages and the list of pages they reference, per overview and topic."""
    overview_pages = page_text.join(
        report_files.filter("kind = 'overview'"), "doc", "left_semi"
    )
    page_lists = (
        find_topic_mentions(overview_pages, topics)
        .dropDuplicates([*PAGE_KEY, "table_name"])
        .selectExpr("doc", "table_name", "posexplode_outer(refs) AS (place, ref)")
        .groupBy("doc", "table_name")
        .agg(
            *aliased_columns(
                matched_pages="count_if(coalesce(place, 0) = 0)",
                pages=format_page_list("collect_set(ref)"),
            )
        )
    )
    return LiveTable(page_lists, folder, ["doc", "table_name"])


def live_history(edits: DataFrame, folder: str) -> LiveTable:
    """Maintain the version history of edited manifest rows. Each micro-batch rebuilds it for the rows it edits."""
    edit_log = IndexedLog(edits, f"{folder}/edits", ["manifest_pos"])

    def update_history(history: KeyedTable, batch_df: DataFrame, batch_id: int) -> None:
        _, logged_edits = edit_log.append(batch_df, batch_id)
        history.replace(build_version_history(logged_edits), version=batch_id)

    return LiveTable(edit_log.entries, folder, ["edit_id"], update_history)
