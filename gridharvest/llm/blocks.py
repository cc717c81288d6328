"""Look up corpus-wide values for every word or n-gram, without a broadcast or one row per occurrence.

Documents are hash-partitioned into blocks by ID. Each block emits one lookup *request* per distinct key,
Spark joins or aggregates the requests, and the *responses* are cogrouped with the block's texts. A key that
occurs in every document therefore produces only one row per block. Texts are shuffled only once per query.
"""

from collections.abc import Callable
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame

from gridharvest.llm.arrays import run_start_mask
from gridharvest.llm.tasks import select_id_and_text, prepare_session, repartition_fixed


class DocumentBlocks:
    """Documents partitioned into blocks of about `block_bytes` of text.

    Rows with a null `doc_id` are dropped. Rows are deduplicated by `doc_id`, keeping the text that sorts first.
    Per-block functions receive the block's `doc_id` and binary `text` columns, sorted by `doc_id`.
    """

    def __init__(self, docs: DataFrame, block_bytes: int):
        spark = prepare_session(docs.sparkSession)
        texts = select_id_and_text(docs)
        (total_bytes,) = texts.selectExpr("coalesce(sum(8 + length(text)), 0)").first()
        n_blocks = max(
            ceil(total_bytes / block_bytes), spark.sparkContext.defaultParallelism
        )
        self._rows = repartition_fixed(
            texts.selectExpr(f"pmod(xxhash64(doc_id), {n_blocks}) AS block", "*"),
            "block",
        )

    def ask(
        self, request_fn: Callable[[pa.RecordBatch], pa.Table], schema: str
    ) -> DataFrame:
        """Return each block's lookup requests, with a `block` column that the responses must preserve."""

        def build_requests(rows: pa.Table) -> pa.Table:
            requests = request_fn(_documents(rows))
            return requests.append_column(
                "block", pa.repeat(rows["block"][0], len(requests))
            )

        return self._rows.groupBy("block").applyInArrow(
            build_requests, f"{schema}, block long"
        )

    def ask_again(
        self,
        responses: DataFrame,
        request_fn: Callable[[pa.RecordBatch, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Return each block's follow-up requests, built from its documents and the previous responses."""

        def build_requests(rows: pa.Table, block_responses: pa.Table) -> pa.Table:
            requests = request_fn(_documents(rows), block_responses)
            return requests.append_column(
                "block", pa.repeat(rows["block"][0], len(requests))
            )

        responses_by_block = responses.toDF(*responses.columns).groupBy("block")
        return (
            self._rows.groupBy("block")
            .cogroup(responses_by_block)
            .applyInArrow(build_requests, f"{schema}, block long")
        )

    def answer(
        self,
        responses: DataFrame,
        result_fn: Callable[[pa.RecordBatch, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `result_fn` to each block's documents and responses."""

        def build_results(rows: pa.Table, block_responses: pa.Table) -> pa.Table:
            return result_fn(_documents(rows), block_responses)

        responses_by_block = responses.toDF(*responses.columns).groupBy("block")
        return (
            self._rows.groupBy("block")
            .cogroup(responses_by_block)
            .applyInArrow(build_results, schema)
        )


def _documents(rows: pa.Table) -> pa.RecordBatch:
    rows = rows.select(["doc_id", "text"]).sort_by(
        [("doc_id", "ascending"), ("text", "ascending")]
    )
    if not (is_first := run_start_mask(rows["doc_id"].to_numpy())).all():
        rows = rows.filter(is_first)
    return rows.combine_chunks().to_batches()[0]
