"""Command-line interface: `python -m gridharvest <command> ...`."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridharvest.operators.overviews import DEFAULT_YEAR
from gridharvest.operators.topics import Topics
from gridharvest.plans import (
    arrivals,
    cells,
    drill,
    extraction,
    figures,
    grids,
    history,
    landing,
    learned,
    manifest,
    pages,
    quality,
    resumable,
)
from gridharvest.plans.inputs import landed, read_landed_tables
from gridharvest.session import build_session
from gridharvest.sinks.editions import OvertakenError, current_edition
from gridharvest.sinks.qa_summary import show_summary
from gridharvest.sinks.raw_tables import read_raw_tables, write_table_files
from gridharvest.sources.document_parts import DEFAULT_DOC_PARTITIONS
from gridharvest.streaming.attempts import live_error_rates, live_retries
from gridharvest.streaming.grids import live_block_engines, live_indicators
from gridharvest.streaming.live_table import read_inbox
from gridharvest.streaming.manifest import live_history, live_topic_pages
from gridharvest.streaming.published import live_duplicate_alerts, live_row_counts

# Maps each streaming job name to its function and the source table expected in its inbox.
STREAMING_JOBS = {
    "indicators": (live_indicators, "raw_cells"),
    "block-engines": (live_block_engines, "raw_cells"),
    "topic-pages": (live_topic_pages, "page_text"),
    "manifest-history": (live_history, "manifest_edits"),
    "row-counts": (live_row_counts, "published_kpis"),
    "duplicate-alerts": (live_duplicate_alerts, "published_kpis"),
    "error-rates": (live_error_rates, "engine_attempts"),
    "retries": (live_retries, "engine_attempts"),
}


def discover_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in `plans` whose first parameters are `spark` and `folder`, keyed by name."""
    return {
        name: function
        for module in (
            cells,
            grids,
            pages,
            manifest,
            extraction,
            drill,
            quality,
            history,
            figures,
            learned,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    attempts = landed(spark, args.input, "engine_attempts") if args.attempts else None
    extraction.extract_kpi_dataset(
        spark,
        args.input,
        args.output,
        args.manifest,
        args.year,
        attempts,
        args.write_back,
        args.reuse,
        args.gzip,
    )
    edition = current_edition(spark, args.output)
    show_summary(spark, edition)
    print(f"\nPublished {edition}")


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    load = arrivals.run_incremental_load(
        spark, args.input, args.output, args.landed_before, args.year
    )
    print(
        f"Load {load.load_no}: {load.blocks_worked_out} blocks worked out, {load.records_changed} records changed."
    )


def _current(spark: SparkSession, args: argparse.Namespace) -> None:
    print(f"{current_edition(spark, args.run_output, args.name)}/{args.name}")


def _resume(spark: SparkSession, args: argparse.Namespace) -> None:
    completed = resumable.extract_in_batches(
        spark, args.input, args.output, args.installments, args.stop_after
    )
    print(
        f"Finished installments {completed}."
        if completed
        else "Nothing was left to do."
    )


def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    landing.partition_landed_tables(spark, args.delivery, args.input, args.parts).sort(
        "n_rows", ascending=False
    ).show()


def _table_files(spark: SparkSession, args: argparse.Namespace) -> None:
    edition = current_edition(spark, args.run_output, "raw_tables")
    write_table_files(
        read_raw_tables(spark, edition, args.year, args.topic), args.output
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    result = discover_reports()[args.name](spark, args.input)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    job, table = STREAMING_JOBS[args.job]
    if job is live_topic_pages:
        if not args.input:
            raise ValueError(
                "topic-pages needs --input for the list of files and the topics."
            )
        report_files, topic_spec = read_landed_tables(
            spark, args.input, "report_files", "topic_spec"
        )
        job = partial(job, report_files=report_files, topics=Topics(topic_spec))
    live_table = job(read_inbox(spark, args.inbox, table), args.output)
    if args.once:
        live_table.catch_up()
        live_table.read().show(truncate=40)
    else:
        live_table.start().awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gridharvest", description="Extract indicators from the tables in reports."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, summary: str, /, **positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        for positional, help_text in positionals.items():
            subparser.add_argument(positional, help=help_text)
        return subparser

    io_args = {"input": "folder of the landed tables", "output": "folder to write to"}
    year_opts = {
        "default": DEFAULT_YEAR,
        "help": "the year whose unlisted reports get manifest rows from their overviews",
    }

    extract = add_command(
        "extract", _extract, "run the whole extraction on landed tables", **io_args
    )
    extract.add_argument(
        "--manifest",
        help="a manifest CSV file or folder, in place of the landed manifest",
    )
    extract.add_argument(
        "--no-write-back",
        dest="write_back",
        action="store_false",
        help="add no rows to that CSV",
    )
    extract.add_argument("--year", **year_opts)
    extract.add_argument(
        "--attempts",
        action="store_true",
        help="read engine_attempts too, and report parser errors",
    )
    extract.add_argument(
        "--reuse",
        action="store_true",
        help="lay out only blocks changed since the last such run",
    )
    extract.add_argument(
        "--gzip",
        action=argparse.BooleanOptionalAction,
        help="compress CSV and summary, or don't",
    )

    load = add_command(
        "load",
        _load,
        "bring a stored dataset up to date with what has landed",
        **io_args,
    )
    load.add_argument(
        "--landed-before",
        type=datetime.fromisoformat,
        default=datetime.max,
        help="a time in UTC",
    )
    load.add_argument("--year", **year_opts)

    resume = add_command(
        "resume", _resume, "start or continue an extraction in installments", **io_args
    )
    resume.add_argument(
        "--installments", type=int, default=resumable.DEFAULT_NUM_BATCHES
    )
    resume.add_argument(
        "--stop-after", type=int, help="do at most this many installments now"
    )

    land_args = {
        "delivery": "folder with newly parsed raw_cells and page_text",
        "input": io_args["input"],
    }
    land = add_command(
        "land",
        _land,
        "add cells and pages to the landed tables, partitioned by document",
        **land_args,
    )
    land.add_argument(
        "--parts",
        type=int,
        default=DEFAULT_DOC_PARTITIONS,
        help="the number of parts of a new table",
    )

    export_args = {
        "run_output": "output folder of an extraction",
        "output": io_args["output"],
    }
    table_files = add_command(
        "table-files",
        _table_files,
        "write extracted tables as one CSV file each",
        **export_args,
    )
    table_files.add_argument("--year", help="only this year's tables")
    table_files.add_argument("--topic", help="only this topic's tables")

    current_args = {
        "run_output": export_args["run_output"],
        "name": "an output, such as kpis_csv or manifest",
    }
    add_command(
        "current",
        _current,
        "print where the published version of an output lies",
        **current_args,
    )

    report = add_command("report", _report, "show or save one report")
    report.add_argument(
        "name",
        choices=sorted(discover_reports()),
        metavar="name",
        help="one of: %(choices)s",
    )
    report.add_argument("input", help=io_args["input"])
    report.add_argument(
        "--output", help="save the report as Parquet in this new folder"
    )

    watch = add_command("watch", _watch, "keep a table current while files arrive")
    watch.add_argument("job", choices=STREAMING_JOBS)
    watch.add_argument("inbox", help="folder in which Parquet files arrive")
    watch.add_argument("output", help="folder for the table and the stream's progress")
    watch.add_argument("--input", help=io_args["input"])
    watch.add_argument(
        "--once",
        action="store_true",
        help="take in what has arrived, show the table and stop",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. On invalid input or a conflict with a concurrent load, print an error and return 1."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        args.action(build_session(), args)
    except (FileNotFoundError, ValueError, OvertakenError) as exc:
        print(f"error: {exc}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
