"""A word unigram model with add-one smoothing, used as a baseline for other language models.

Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is added per text.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridharvest.llm.arrays import (
    expand_segments,
    iter_slices,
    split_words,
    aggregate_counts,
)
from gridharvest.llm.blocks import DocumentBlocks
from gridharvest.llm.tasks import (
    TEXT_BYTES,
    Batches,
    map_batches,
    checkpoint_and_cleanup,
)

# Words are never empty, so the end token can't collide with one.
END_TOKEN = b""
_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class UnigramModel:
    """A DataFrame of `token` and `count`, with the total token count and the vocabulary size."""

    counts: DataFrame
    tokens: int
    distinct: int


def train_unigrams(docs: DataFrame) -> UnigramModel:
    """Count the tokens in `text`, treating null as empty. Counts stay in a DataFrame regardless of vocabulary size."""

    def count_tokens(batches: Batches) -> Batches:
        chunks = _tokens(batch["text"] for batch in batches)
        return aggregate_counts(
            (tokens.value_counts().flatten() for tokens in chunks), "token"
        )

    partial_counts = map_batches(
        docs.selectExpr(f"{TEXT_BYTES} AS text"),
        count_tokens,
        "token binary, count long",
    )
    counts = checkpoint_and_cleanup(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    return UnigramModel(
        counts, *counts.selectExpr("coalesce(sum(count), 0)", "count(*)").first()
    )


def score_unigrams(blocks: DocumentBlocks, model: UnigramModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` (tokens seen in training) and `log10_probability` for each document.

    A token with count c has probability (c + 1) / (tokens + distinct + 1). A null or empty text has only the end token.
    """
    log_normaliser = np.log10(model.tokens + model.distinct + 1)

    def get_distinct_tokens(docs: pa.RecordBatch) -> pa.Table:
        return pa.table(
            {
                "token": pa.chunked_array(
                    map(pc.unique, _tokens([docs["text"]]))
                ).unique()
            }
        )

    def score_block(docs: pa.RecordBatch, token_counts: pa.Table) -> pa.Table:
        counts = np.append(token_counts["count"].to_numpy(), 0)
        columns = []

        def lookup_counts(tokens: pa.Array) -> np.ndarray:
            return counts[
                pc.index_in(tokens, token_counts["token"]).fill_null(-1).to_numpy()
            ]

        (end_count,) = lookup_counts(pa.array([END_TOKEN]))
        for chunk in iter_slices(docs["text"], _SLICE_BYTES):
            words, offsets = split_words(docs["text"][chunk])
            sizes = np.diff(offsets)
            word_counts = lookup_counts(words)
            doc_indices, _ = expand_segments(sizes)
            n_known = np.bincount(
                doc_indices[word_counts > 0], minlength=len(sizes)
            ) + (end_count > 0)
            log_probs = np.bincount(
                doc_indices, np.log10(word_counts + 1) - log_normaliser, len(sizes)
            ) + (np.log10(end_count + 1) - log_normaliser)
            columns.append((sizes + 1, n_known, log_probs))
        names = ["doc_id", "n_tokens", "n_known", "log10_probability"]
        return pa.table([docs["doc_id"], *map(np.concatenate, zip(*columns))], names)

    token_counts_df = blocks.ask(get_distinct_tokens, "token binary").join(
        model.counts, "token"
    )
    return blocks.answer(
        token_counts_df,
        score_block,
        "doc_id long, n_tokens long, n_known long, log10_probability double",
    )


def _tokens(arrays: Iterable[pa.Array]) -> Iterator[pa.Array]:
    for texts in arrays:
        for chunk in iter_slices(texts, _SLICE_BYTES):
            yield split_words(texts[chunk])[0]
        yield pa.repeat(END_TOKEN, len(texts))
