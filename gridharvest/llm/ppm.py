"""Code lengths from a byte-level prediction by partial matching model (PPMC, Moffat 1990) pretrained on a corpus.

A symbol is encoded in the longest context it followed in training. Each longer context seen in training emits an
escape, whose count is the number of distinct symbols in that context. After an escape, those symbols are excluded
from the next shorter context. Below the empty context, the model is uniform over the remaining symbols.

The trie is a table with one row per node. A node's key packs the symbols on its path, nine bits each, with the last
in the lowest bits. A symbol is either a byte value plus one, or the boundary marker that pads the start of a text
and is encoded at its end. The root key is 0.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from gridharvest.functions.expressions import aliased_columns, over
from gridharvest.llm.arrays import (
    distinct,
    flatten_binary_array,
    run_start_mask,
    iter_slices,
    aggregate_counts,
)
from gridharvest.llm.blocks import DocumentBlocks
from gridharvest.llm.tasks import (
    TEXT_BYTES,
    Batches,
    map_batches,
    checkpoint_and_cleanup,
)

ORDER, MAX_ORDER = 4, 6
SYMBOLS = _BOUNDARY = 257
_SYMBOL_BITS = 9
_SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class PpmModel:
    """A trained PPM model: the maximum context length and a trie table of `node`, `symbol_bits` and `escape_bits`.

    `symbol_bits` is the cost of the node's last symbol given the preceding ones. `escape_bits` is the cost of escaping
    from the node as a context, minus the bits saved by excluding its symbols from the next shorter context. They are
    null if the node never occurred as a symbol or as a context, respectively.
    """

    order: int
    trie: DataFrame


def train_ppm(docs: DataFrame, order: int = ORDER) -> PpmModel:
    """Build a trie of contexts up to `order` bytes long from each row's full `text`, treating nulls as empty."""
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {MAX_ORDER}.")

    def count_paths(batches: Batches) -> Batches:
        chunks = (
            batch["text"][row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"], _SLICE_BYTES)
        )
        return aggregate_counts(
            (
                np.unique_counts(_compute_context_keys(texts, order)[0])
                for texts in chunks
            ),
            "path",
        )

    def suffix_expr(node: str, n_symbols: str) -> str:
        return f"({node} & ~shiftleft(-1L, {_SYMBOL_BITS} * ({n_symbols})))"

    paths = map_batches(
        docs.selectExpr(f"{TEXT_BYTES} AS text"), count_paths, "path long, count long"
    )
    paths = paths.groupBy("path").agg(*aliased_columns(count="sum(count)"))
    edges = (
        paths.selectExpr("*", f"explode(sequence(0, {order})) AS depth")
        .groupBy(
            *aliased_columns(
                node=suffix_expr("path", "depth + 1"),
                shorter=suffix_expr("path", "depth"),
            )
        )
        .agg(*aliased_columns(count="sum(count)"))
        .selectExpr("*", f"shiftright(node, {_SYMBOL_BITS}) AS context")
    )
    # A context's total includes its escape count. It has at most one edge per symbol, so window partitions are small.
    edges = checkpoint_and_cleanup(
        edges.selectExpr("*", f"sum(count + 1) {over('context')} AS total")
    )
    lower_order_edges = edges.selectExpr(
        "node AS shorter", "count AS count_below", "total AS total_below"
    )
    lower_order_total = f"coalesce(max(total_below), {SYMBOLS})"
    excluded_count = "sum(coalesce(count_below, 1))"
    escape_bits = f"log2(max(total) / count(*)) - log2({lower_order_total} / greatest({lower_order_total} - {excluded_count}, 1))"
    contexts = (
        edges.join(lower_order_edges, "shorter", "left")
        .groupBy("context")
        .agg(*aliased_columns(escape_bits=escape_bits))
    )
    symbols = edges.selectExpr("node", "log2(total / count) AS symbol_bits")
    return PpmModel(
        order,
        checkpoint_and_cleanup(
            symbols.join(contexts.toDF("node", "escape_bits"), "node", "full")
        ),
    )


def compute_code_lengths(blocks: DocumentBlocks, model: PpmModel) -> DataFrame:
    """Return one row per document: `doc_id`, `n_symbols` (bytes plus the end marker) and the code length in `bits`.

    A null or empty text consists of just the end marker. An untrained model is uniform over all 257 symbols. Each
    block fetches only the trie nodes its texts visit, so the trie can be arbitrarily large. An empty input yields no
    rows. Texts are never truncated, and memory use is linear in text length.
    """
    order = model.order
    spare_bits = _SYMBOL_BITS * (MAX_ORDER - model.order)
    masks = [
        (1 << _SYMBOL_BITS * n_symbols) - 1 for n_symbols in range(order + 1, 0, -1)
    ]

    def get_visited_nodes(docs: pa.RecordBatch) -> pa.Table:
        path_chunks = [
            distinct(_compute_context_keys(docs["text"][row_slice], order)[0])
            for row_slice in iter_slices(docs["text"], _SLICE_BYTES)
        ]
        paths = distinct(np.concatenate(path_chunks))
        edges = np.concatenate([distinct(paths & mask) for mask in masks])
        return pa.table({"node": distinct(np.append(edges, edges >> _SYMBOL_BITS))})

    def score_block(docs: pa.RecordBatch, trie: pa.Table) -> pa.Table:
        # Missing nodes get index -1, which selects the appended default values.
        node_index = pd.Index(trie["node"].to_numpy())
        totals = []
        symbol_bits = np.append(trie["symbol_bits"].to_numpy(), np.nan)
        escape_bits = np.append(trie["escape_bits"].fill_null(0).to_numpy(), 0)

        def compute_bits(paths: np.ndarray, backoff_masks: list[int]) -> np.ndarray:
            bits = symbol_bits.take(node_index.get_indexer(paths))
            if len(escaped := np.flatnonzero(np.isnan(bits))):
                backoff_bits = (
                    compute_bits(paths[escaped] & backoff_masks[0], backoff_masks[1:])
                    if backoff_masks
                    else np.log2(SYMBOLS)
                )
                bits[escaped] = (
                    escape_bits[node_index.get_indexer(paths[escaped] >> _SYMBOL_BITS)]
                    + backoff_bits
                )
            return bits

        # Pack the text index into the spare bits and sort, so each distinct path is looked up only once per slice.
        for row_slice in iter_slices(docs["text"], _SLICE_BYTES, 1 << spare_bits):
            paths, symbol_counts = _compute_context_keys(docs["text"][row_slice], order)
            keys = np.sort(
                paths << spare_bits
                | np.repeat(np.arange(len(symbol_counts)), symbol_counts)
            )
            run_starts = np.flatnonzero(run_start_mask(keys >> spare_bits))
            bits = np.repeat(
                compute_bits(keys[run_starts] >> spare_bits, masks[1:]),
                np.diff(run_starts, append=len(keys)),
            )
            totals.append(np.bincount(keys & ((1 << spare_bits) - 1), bits))
        symbol_counts = np.diff(flatten_binary_array(docs["text"])[1]) + 1
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "n_symbols": symbol_counts,
                "bits": np.concatenate(totals),
            }
        )

    block_nodes = blocks.ask(get_visited_nodes, "node long").join(model.trie, "node")
    return blocks.answer(
        block_nodes, score_block, "doc_id long, n_symbols long, bits double"
    )


def _compute_context_keys(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed key of each symbol with its longest context, and the symbol count of each text."""
    data, offsets = flatten_binary_array(texts)
    symbols = np.insert(data.astype(np.int16) + 1, offsets[1:], _BOUNDARY)
    starts = offsets[:-1] + np.arange(len(texts))
    lagged_symbols = [symbols]
    paths = np.zeros(len(symbols), np.int64)
    for _ in range(order):
        lagged_symbols.append(np.roll(lagged_symbols[-1], 1))
        lagged_symbols[-1][starts] = _BOUNDARY
    for column in reversed(lagged_symbols):
        paths <<= _SYMBOL_BITS
        paths |= column
    return paths, np.diff(offsets) + 1
