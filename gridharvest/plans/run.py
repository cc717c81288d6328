"""The extraction pipeline for one input directory, from the manifest to the long-format dataset."""

from datetime import datetime
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from gridharvest.functions.pages import page_blocks
from gridharvest.functions.times import timestamp_literal
from gridharvest.operators import cascade, diagnostics, overviews
from gridharvest.operators.dataset import build_kpi_rows
from gridharvest.operators.grids import build_grids
from gridharvest.operators.manifest import work_list
from gridharvest.operators.scaling import prefilter_by_key_hash
from gridharvest.operators.topics import Topics
from gridharvest.plans.inputs import landed
from gridharvest.session import use_large_bloom_filters
from gridharvest.sources.tables import BLOCK_KEY
from gridharvest.workspace import checkpointed, run_concurrently, stored


class _step(cached_property):
    """A thread-safe cached property that is computed only once, even under concurrent access."""

    def __get__(self, instance, owner=None):
        if instance is None:
            return self
        with instance._locks.setdefault(self.attrname, Lock()):
            return super().__get__(instance, owner)


class ExtractionRun:
    """An extraction pipeline with lazily evaluated steps, so a report computes only the steps it needs.

    `manifest_df` overrides the manifest in the input directory. Unlisted reports for `year` get manifest rows
    derived from their overviews; pass None to leave the manifest unchanged. A run that only reports on table
    selection can pass fewer `content` columns. `landed_before` restricts the input to rows ingested before that time.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        manifest_df: DataFrame | None = None,
        year: str | None = overviews.DEFAULT_YEAR,
        content: list[str] = cascade.TABLE_CONTENT_COLUMNS,
        landed_before: datetime | None = None,
    ):
        self.spark = spark
        self._folder = input_dir
        self._year = year
        self._content = content
        self._landed_before = landed_before
        self._locks: dict[str, Lock] = {}
        self.report_files = self.landed("report_files")
        self.listed = (
            landed(spark, input_dir, "manifest") if manifest_df is None else manifest_df
        )

    def landed(
        self, table_name: str, documents_df: DataFrame | None = None
    ) -> DataFrame:
        """Read a landed table of files, pages or cells. If it is partitioned, `documents_df` prunes the partitions."""
        df = landed(self.spark, self._folder, table_name, documents_df)
        return (
            df.filter(f"landed_at < {timestamp_literal(self._landed_before)}")
            if self._landed_before
            else df
        )

    @_step
    def topics(self) -> Topics:
        """The matcher for the topics in `topic_spec`."""
        return Topics(landed(self.spark, self._folder, "topic_spec"))

    @_step
    def manifest(self) -> DataFrame:
        """The manifest with rows appended for unlisted reports; the `origin` column identifies them."""
        return (
            overviews.append_rows(self.listed, self._proposed)
            if self._year
            else self.listed
        )

    @_step
    def todo(self) -> DataFrame:
        """The manual review items for the appended manifest rows."""
        return overviews.find_manual_review_items(
            self._unlisted, self._mentions, self._proposed
        )

    @_step
    def blocks(self) -> DataFrame:
        """The work list, materialized so that Spark has size statistics for it."""
        return stored(work_list(self.manifest, self.report_files))

    @_step
    def raw_cells(self) -> DataFrame:
        """The landed cells, which are not needed to build the work list."""
        return self.landed("raw_cells", self._documents)

    @_step
    def page_text(self) -> DataFrame:
        """The landed page text, used as a fallback for blocks without grids."""
        return self.landed("page_text", self._documents)

    @property
    def grids(self) -> DataFrame:
        """The grids built for the blocks in the manifest. Other cells are filtered out before cleaning and shuffling."""
        return build_grids(self.raw_cells, wanted=self._of_named_blocks)

    @_step
    def candidates(self) -> cascade.CandidateTables:
        """The grids that qualify as tables, materialized."""
        with use_large_bloom_filters(self.spark):
            return cascade.CandidateTables(self.grids, self._content)

    @_step
    def tables(self) -> DataFrame:
        """The tables selected for each block."""
        blocks_df, candidates = run_concurrently(
            self.spark, lambda: self.blocks, lambda: self.candidates
        )
        with use_large_bloom_filters(self.spark):
            return cascade.select_tables(blocks_df, candidates, self.page_text)

    @property
    def dataset(self) -> DataFrame:
        """The long-format dataset, with one row per indicator and value."""
        return build_kpi_rows(self.tables)

    def keep_mentions(self) -> None:
        """Materialize the overview search results, for jobs that need both the manifest and its review items."""
        self._unlisted = stored(self._unlisted)
        self._mentions = stored(self._mentions)

    def keep_tables(self, in_document_order: bool = False) -> DataFrame:
        """Materialize the selected tables, for jobs that derive several outputs from them."""
        self.tables = (
            cascade.sort_in_document_order(self.tables, keep=True)
            if in_document_order
            else checkpointed(self.tables)
        )
        return self.tables

    def events(self, attempts_df: DataFrame | None = None) -> DataFrame:
        """Return the run's warnings, including parser errors if `attempts_df` is given."""
        block_events_df = diagnostics.build_block_events(
            self.tables, self.blocks, attempts_df
        )
        return diagnostics.build_skipped_row_events(
            self.manifest, self.report_files
        ).unionByName(block_events_df)

    def parser_failures(self, attempts_df: DataFrame) -> DataFrame:
        """Return the failure reason for each parser that a block needed but that produced no tables."""
        return diagnostics.find_parser_failures(
            self.tables, self.blocks, self.raw_cells, attempts_df
        )

    def _of_named_blocks(self, cells_df: DataFrame) -> DataFrame:
        manifest_df = (
            self.listed.unionByName(self._proposed, allowMissingColumns=True)
            if self._year
            else self.listed
        )
        block_keys_df = manifest_df.selectExpr(
            "coalesce(pdf_path, '') AS doc",
            f"explode({page_blocks('pages')}) AS page_block",
        )
        return prefilter_by_key_hash(cells_df, block_keys_df, BLOCK_KEY)

    @_step
    def _documents(self) -> DataFrame:
        listed_docs_df = self.listed.selectExpr("coalesce(pdf_path, '') AS doc")
        return (
            listed_docs_df.union(self._unlisted.select("doc"))
            if self._year
            else listed_docs_df
        )

    @_step
    def _unlisted(self) -> DataFrame:
        return overviews.find_unlisted_reports(
            self.listed, self.report_files, self._year
        )

    @_step
    def _mentions(self) -> DataFrame:
        overview_docs_df = self._unlisted.selectExpr("overview AS doc").dropna()
        pages_df = prefilter_by_key_hash(
            self.landed("page_text", overview_docs_df), overview_docs_df, ["doc"]
        )
        return overviews.find_overview_mentions(self._unlisted, pages_df, self.topics)

    @_step
    def _proposed(self) -> DataFrame:
        """The proposed manifest rows before numbering. The work list and the grids are built from them concurrently."""
        return stored(
            overviews.propose_manifest_rows(self._unlisted, self._mentions, self.topics)
        )
