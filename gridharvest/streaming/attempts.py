"""Streaming jobs that monitor table parser attempts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr

from gridharvest.functions.expressions import aliased_columns, quoted
from gridharvest.functions.times import truncate_to_hour, interval_since_epoch
from gridharvest.sinks.keyed_table import KeyedTable
from gridharvest.sources.tables import BLOCK_KEY, LATTICE, STREAM
from gridharvest.streaming.indexed_log import IndexedLog
from gridharvest.streaming.live_table import LiveTable

RETRY_WINDOW = "INTERVAL 600 SECONDS"


def live_error_rates(attempts: DataFrame, folder: str) -> LiveTable:
    """Aggregate attempts, errors, empty results, error rate and mean duration per parser and start hour."""
    group_keys = ["engine", "hour_start"]
    rates_df = (
        attempts.selectExpr(
            "attempt_id",
            "engine",
            "status",
            "duration_ms",
            f"{truncate_to_hour('started_at')} AS hour_start",
        )
        .dropDuplicates(["attempt_id"])
        .groupBy(*group_keys)
        .agg(
            *aliased_columns(
                n_attempts="count(*)",
                n_errors="count_if(status = 'error')",
                n_empty="count_if(status = 'empty')",
                error_rate="count_if(status = 'error') / count(*)",
                mean_ms="avg(duration_ms)",
            )
        )
    )
    return LiveTable(rates_df, folder, group_keys)


def live_retries(attempts: DataFrame, folder: str) -> LiveTable:
    """Match each failed or empty lattice attempt to its block's first `stream` attempt within `RETRY_WINDOW`, if any.

    A stream-stream outer join would withhold an unmatched attempt until the watermark passed, and then
    miss a late retry. Instead, attempts are logged by block and time bucket (`slot`), retries are also logged
    in the preceding bucket, and a bucket's matches are recomputed whenever it changes.
    """

    def time_bucket_expr(timestamp_expr: str) -> str:
        return f"{interval_since_epoch(timestamp_expr)} div {RETRY_WINDOW}"

    buckets_expr = f"sequence({time_bucket_expr(f'IF(is_retry, started_at - {RETRY_WINDOW}, started_at)')}, {time_bucket_expr('started_at')})"
    bucketed_df = (
        attempts.selectExpr("*", f"engine = {quoted(STREAM)} AS is_retry")
        .filter(
            f"is_retry OR engine = {quoted(LATTICE)} AND status IN ('error', 'empty')"
        )
        .selectExpr(
            *BLOCK_KEY,
            "attempt_id",
            "is_retry",
            "status",
            "started_at",
            f"explode({buckets_expr}) AS slot",
        )
    )
    log = IndexedLog(bucketed_df, f"{folder}/attempts", [*BLOCK_KEY, "slot"])

    def process_batch(table: KeyedTable, batch: DataFrame, batch_id: int) -> None:
        _, logged_df = log.append(batch, batch_id)
        table.replace(_with_retries(logged_df.distinct()), version=batch_id)

    return LiveTable(log.entries, folder, ["attempt_id"], process_batch)


def _with_retries(bucketed_df: DataFrame) -> DataFrame:
    latest_first_window = Window.partitionBy(*BLOCK_KEY, "slot").orderBy(
        *map(desc, ["started_at", "is_retry", "attempt_id"])
    )
    next_retry = expr(
        "last(IF(is_retry, struct(attempt_id, status, started_at), NULL), true)"
    ).over(latest_first_window)
    return (
        bucketed_df.withColumn("retry", next_retry)
        .filter("NOT is_retry")
        .withColumn(
            "retry",
            expr(f"IF(retry.started_at <= started_at + {RETRY_WINDOW}, retry, NULL)"),
        )
        .selectExpr(
            "attempt_id",
            *BLOCK_KEY,
            "retry.attempt_id AS retry_id",
            "retry.status AS retry_status",
            "retry.started_at AS retry_started_at",
        )
    )
