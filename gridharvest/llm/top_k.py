"""Exact top-k search by inner product, with block-max pruning (Mallia, Suel and Tonellotto, 2024).

A vector's *terms* are its dimensions. Rows are ordered so that similar vectors are adjacent, then range-partitioned and
written once to the shared folder as *shards*, which are split into small *blocks*. Shards and blocks both keep each
term's minimum and maximum, which give an upper bound on a query's scores within them.

Each task takes a group of similar queries and reads shards directly from storage, so a search shuffles no indexed rows.
Each query first gets a threshold (its k-th best score) from the shard with the highest bound. It then visits only shards
and blocks whose bound reaches the threshold, best first, and scores the blocks from their forward index. Pruning is most
effective for sparse or clustered vectors, and saves almost nothing for dense, unstructured ones.
"""

import uuid
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from gridharvest.llm.arrays import expand_segments
from gridharvest.llm.block_max import (
    BLOCK_ROWS,
    LEAST_SCORE,
    BlockMaxIndex,
    cast_to_exact_dtype,
    score_upper_bounds,
)
from gridharvest.llm.similarity_order import BisectionTree, order_by_similarity
from gridharvest.llm.tasks import (
    Batches,
    map_batches,
    create_task_folder,
    with_computed_column,
)
from gridharvest.workspace import measured, stored

# Limits on the total vector components in a shard, in a query group, and in the sample used to order the rows.
SHARD_TERMS = 1 << 19
GROUP_TERMS = 1 << 18
SAMPLE_TERMS = 1 << 21
_SHARDS_PER_TASK, _SHARDS_AT_ONCE = 8, 256

_RESULT_COLUMNS = ["query_id", "rank", "vec_id", "score", "blocks_scored"]


def quantise_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return `vec_id` and `vector`, quantising each component x of `embedding` to floor(scale * x).

    Embeddings that are null or contain a null or non-finite component are dropped.
    """
    finite_df = embeddings.filter(
        "forall(embedding, x -> abs(double(x)) < double('inf'))"
    )
    return finite_df.selectExpr(
        "vec_id", f"transform(embedding, x -> floor({scale} * double(x))) AS vector"
    )


def search_top_k(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    shard_terms: int = SHARD_TERMS,
    group_terms: int = GROUP_TERMS,
) -> DataFrame:
    """Return each query's top `k` rows (all if there are fewer) as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs have `vec_id` and an integer `vector`. The row with the query's own id is excluded, and ties
    go to the smaller id. Null or missing components are treated as 0, and scores are clamped to the range of
    a long. Rows with a null id or vector are dropped, and duplicate ids are deduplicated by keeping the
    minimum vector. Other columns are ignored, and an empty input returns no rows.
    """
    return (
        VectorIndex(rows, shard_terms)
        .search(queries, k, group_terms)
        .drop("blocks_scored")
    )


class VectorIndex:
    """Reusable sharded vector index. Row order is derived from a sample and does not affect search results."""

    def __init__(self, rows: DataFrame, shard_terms: int = SHARD_TERMS):
        spark, (rows, self.n_rows, max_dim, n_terms) = (
            rows.sparkSession,
            _deduplicate_vectors(rows),
        )
        sample = (
            rows.orderBy(xxhash64("vec_id"))
            .limit(min(SAMPLE_TERMS // (max_dim + 1), 1 << 15))
            .toArrow()
        )
        self._tree = spark.sparkContext.broadcast(
            BisectionTree(_to_padded_matrix(sample["vector"].combine_chunks()))
        )
        folder = create_task_folder(spark, "vectors")

        def write_shards(batches: Batches) -> Batches:
            file_system, root = FileSystem.from_uri(folder)
            for ids, vectors in _iter_matrix_chunks(batches, shard_terms):
                order = order_by_similarity(vectors, BLOCK_ROWS)
                name = uuid.uuid4().hex
                with file_system.open_output_stream(
                    f"{root}/{name}", compression="zstd"
                ) as file:
                    file.write(np.column_stack([ids, vectors])[order])
                yield pa.record_batch(
                    {
                        "name": [name],
                        "least": [vectors.min(0)],
                        "greatest": [vectors.max(0)],
                    }
                )

        # Only shards listed in the manifest are read, so orphaned files from failed task attempts are harmless.
        ordered_df = self._in_order(rows, n_terms / shard_terms / _SHARDS_PER_TASK)
        manifest = stored(
            map_batches(
                ordered_df,
                write_shards,
                "name string, least array<long>, greatest array<long>",
            )
        )
        self._folder = folder
        self._directory = [
            file.replace("s3a:", "s3:", 1) for file in manifest.inputFiles()
        ]

    def search(
        self, queries: DataFrame, k: int, group_terms: int = GROUP_TERMS
    ) -> DataFrame:
        """Return the same results as `search_top_k`, plus a `blocks_scored` count for each query."""
        if k < 1:
            raise ValueError("k must be at least 1.")
        (queries, _, _, n_terms), folder, manifest_files = (
            _deduplicate_vectors(queries),
            self._folder,
            self._directory,
        )

        def search_partition(batches: Batches) -> Batches:
            for ids, vectors in _iter_matrix_chunks(batches, group_terms):
                yield _QueryGroupSearch(
                    ids, vectors, k, folder, manifest_files
                ).results()

        results_df = map_batches(
            self._in_order(queries, n_terms / group_terms),
            search_partition,
            " long, ".join(_RESULT_COLUMNS) + " long",
        )
        return results_df.withColumn("rank", col("rank").cast("int"))

    def _in_order(self, vectors: DataFrame, n_tasks: float) -> DataFrame:
        """Range-partition and sort vectors by similarity. Including the id in the key avoids skew from equal vectors."""
        tree = self._tree
        n_tasks = max(
            ceil(n_tasks), vectors.sparkSession.sparkContext.defaultParallelism
        )

        def assign_leaves(list_array: pa.Array) -> pa.Array:
            return pa.array(tree.value.leaves(_to_padded_matrix(list_array)))

        with_leaf_df = with_computed_column(
            vectors, "leaf", "long", assign_leaves, "vector"
        )
        return with_leaf_df.repartitionByRange(
            n_tasks, "leaf", "vec_id"
        ).sortWithinPartitions("leaf", "vec_id")


class _QueryGroupSearch:
    """Searches the shards for one group of queries, tracking each query's running top-k."""

    def __init__(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        folder: str,
        manifest_files: list[str],
    ):
        self._ids = ids
        self._queries = queries
        self._k = k
        self._directory = manifest_files
        self._file_system, self._root = FileSystem.from_uri(folder)
        self._best = [np.zeros((2, 0), np.int64)] * len(ids)
        self._kth = np.full(len(ids), LEAST_SCORE)
        self._blocks_scored = np.zeros(len(ids), np.int64)

    def results(self) -> pa.RecordBatch:
        max_bounds = np.full(len(self._ids), LEAST_SCORE)
        seed_shards = np.full(len(self._ids), "", object)
        widths = {}
        for name, width, bounds in self._shards():
            if (is_higher := bounds > max_bounds).any():
                max_bounds[is_higher], seed_shards[is_higher], widths[name] = (
                    bounds[is_higher],
                    name,
                    width,
                )
        for name, width in widths.items():
            self._visit(name, width, seed_shards == name)
        for name, width, bounds in self._shards():
            self._visit(name, width, (bounds >= self._kth) & (seed_shards != name))
        rows = (
            np.stack(
                np.broadcast_arrays(
                    query_id, np.arange(best.shape[1]) + 1, *best, n_blocks
                )
            )
            for query_id, best, n_blocks in zip(
                self._ids, self._best, self._blocks_scored
            )
        )
        return pa.record_batch(list(np.hstack(list(rows))), _RESULT_COLUMNS)

    def _shards(self) -> Iterator[tuple[str, int, np.ndarray]]:
        """Yield each shard's name, width and per-query upper bounds, highest bound first within each manifest batch."""
        for file in self._directory:
            for shards in filter(
                len,
                ds.dataset(file).to_batches(
                    batch_size=_SHARDS_AT_ONCE, use_threads=False
                ),
            ):
                min_max = _to_padded_matrix(shards["least"]), _to_padded_matrix(
                    shards["greatest"]
                )
                mins, maxs, queries = cast_to_exact_dtype(*min_max, self._queries)
                bounds = score_upper_bounds(mins, maxs, queries.T)
                widths = shards["least"].value_lengths().to_pylist()
                for shard_idx in np.argsort(~bounds.max(axis=1)).tolist():
                    yield shards["name"][shard_idx].as_py(), widths[shard_idx], bounds[
                        shard_idx
                    ]

    def _visit(self, name: str, width: int, query_mask: np.ndarray) -> None:
        if not query_mask.any():
            return
        with self._file_system.open_input_stream(
            f"{self._root}/{name}", compression="zstd"
        ) as file:
            rows = np.frombuffer(file.read(), np.int64).reshape(-1, 1 + width)
        vectors, queries = cast_to_exact_dtype(rows[:, 1:], self._queries)
        index = BlockMaxIndex(rows[:, 0], vectors)
        for query_idx in np.flatnonzero(query_mask).tolist():
            best, n_blocks = index.search(
                queries[query_idx], self._k, self._ids[query_idx], self._best[query_idx]
            )
            self._best[query_idx], self._kth[query_idx] = best, (
                best[1, -1] if best.shape[1] == self._k else LEAST_SCORE
            )
            self._blocks_scored[query_idx] += n_blocks


def _deduplicate_vectors(vectors: DataFrame) -> tuple[DataFrame, int, int, int]:
    """Materialise one vector per id, and return it with the row count, maximum dimension and total term count."""
    typed_df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    ).dropna()
    metric_exprs = {
        "n_rows": "count(*)",
        "longest": "max(size(vector))",
        "n_terms": "sum(1L + size(vector))",
    }
    deduped_df, metrics = measured(
        typed_df.groupBy("vec_id").agg(F.min("vector").alias("vector")), **metric_exprs
    )
    return stored(deduped_df), *(metrics.get[name] or 0 for name in metric_exprs)


def _iter_matrix_chunks(
    batches: Batches, max_terms: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ids and a padded matrix for each chunk of consecutive rows that fits in `max_terms` (at least one row)."""

    def to_arrays(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return rows["vec_id"].to_numpy(), _to_padded_matrix(rows["vector"])

    rows = None
    for batch in batches:
        rows = batch if rows is None else pa.concat_batches([rows, batch])
        while True:
            padded_sizes = np.maximum.accumulate(
                rows["vector"].value_lengths().to_numpy() + 1
            ) * np.arange(1, len(rows) + 1)
            if (
                size := max(np.searchsorted(padded_sizes, max_terms, "right"), 1)
            ) >= len(rows):
                break
            yield to_arrays(rows[:size])
            rows = rows[size:]
    if rows:
        yield to_arrays(rows)


def _to_padded_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert a list array to a zero-padded matrix with one row per vector."""
    sizes = list_array.value_lengths().to_numpy()
    vectors = np.zeros((len(list_array), sizes.max(initial=1)), np.int64)
    vectors[expand_segments(sizes)] = list_array.flatten().fill_null(0).to_numpy()
    return vectors
