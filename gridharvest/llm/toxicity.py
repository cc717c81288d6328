"""Toxicity scoring with logistic regression on character n-grams scaled by naive Bayes log-count ratios.

The scaling follows Wang and Manning (2012). N-grams are extracted within space-padded words and hashed
into a fixed number of buckets, so the model's size doesn't depend on the corpus.

A long text is split into overlapping windows that cover all of it, and its odds are the mean of the window odds. This is
the log-sum-exp of their log odds minus the log of the window count: a uniformly toxic text keeps its score at any
length, one toxic passage can outweigh many clean ones, and a clean text's score isn't inflated by having more windows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridharvest.functions.expressions import aliased_columns
from gridharvest.llm.arrays import (
    HASH_MULTIPLIER,
    distinct,
    expand_segments,
    sizes_to_offsets,
    iter_slices,
)
from gridharvest.llm.labelled import sample_labelled_texts
from gridharvest.llm.logistic import fit_logistic, sigmoid
from gridharvest.llm.tasks import (
    Batches,
    map_batches,
    checkpoint_and_cleanup,
    repartition_fixed,
    with_computed_column,
)

# Training uses at most `TRAINING_ROWS` labelled documents, and the ratios are computed over all of them. The regression
# is fitted per shard of about `SHARE_BYTES` of text, and the weights are averaged (Mann et al., 2009).
TRAINING_ROWS, SHARE_BYTES = 200_000, 20 << 20
# Features are n-grams of these lengths, plus whole words of up to `LONGEST_GRAM` characters including padding.
GRAM_LENGTHS, LONGEST_GRAM = (4, 6, 8), 16
BUCKET_BITS = 22
# Maximum window length. Consecutive windows overlap by half.
WINDOW_CHARACTERS = 4096
# Pseudocount added to both counts of a ratio, and the G statistic below which a ratio is treated as noise and set to 0.
SMOOTHING, LEAST_EVIDENCE = 2.0, 12.0
# Ridge penalties: one for each n-gram's deviation from the shared weight, and one for the shared weight and the bias.
OWN_RIDGE, COMMON_RIDGE = 1.0, 0.1

_NUM_BUCKETS = 1 << BUCKET_BITS
_BUCKETS_PER_RANGE = 1 << 16
_WORD_BATCH_SIZE = 1 << 15
_SPACE = ord(" ")


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters: a bias and, for each bucket, its weight multiplied by its log-count ratio (16 MB)."""

    bias: float
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text in a binary array is toxic."""
        log_odds = np.full(len(texts), self.bias)
        for chunk in iter_slices(texts):
            n_windows, window_ids, buckets, values = _window_features(
                texts[chunk], self.weights
            )
            window_scores = np.bincount(
                window_ids, values * self.weights[buckets], n_windows.sum()
            )
            log_odds[chunk] += np.logaddexp.reduceat(
                window_scores, sizes_to_offsets(n_windows)[:-1]
            ) - np.log(n_windows)
        return sigmoid(log_odds)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS
) -> ToxicityModel:
    """Train a model to predict `labels.toxic` from the full text of at most `max_rows` labelled documents.

    Null ids and labels are ignored, and duplicate ids are deduplicated by keeping the minimum text. Unless both classes
    are present, every score is the smoothed fraction of toxic documents, which is 0.5 when there are no labels.
    """
    labelled = sample_labelled_texts(docs, labels, "toxic", max_rows)
    examples = checkpoint_and_cleanup(
        labelled.groupBy("doc_id", "label").agg(*aliased_columns(text="min(text)"))
    )
    n_rows, n_toxic, n_bytes = examples.selectExpr(
        "count(*)", "count_if(label = 1)", "sum(1 + length(text))"
    ).first()
    weights = np.zeros(_NUM_BUCKETS, np.float32)
    if n_toxic in (0, n_rows):
        return ToxicityModel(
            float(np.log((n_toxic + 0.5) / (n_rows - n_toxic + 0.5))), weights
        )
    n_shards = ceil(n_bytes / SHARE_BYTES)
    ratios = _compute_log_count_ratios(examples.coalesce(n_shards))
    bucket_weights, (shared_weight, bias) = np.split(
        _fit_mean_weights(examples, ratios, n_shards), [-2]
    )
    weights[ratios.buckets] = ratios.of(ratios.counts) * (
        bucket_weights + shared_weight
    )
    return ToxicityModel(float(bias), weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace `score`, the probability that the full `text` is toxic.

    Every row is kept, and a null or empty text is scored from the bias alone. An empty input returns no rows.
    No shuffle is needed, and a long text uses about 15 bytes of memory per input byte.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_computed_column(
        docs,
        "score",
        "double",
        lambda texts: pa.array(broadcast_model.value.probabilities(texts)),
    )


@dataclass(frozen=True)
class _LogCountRatios:
    """Clean and toxic document frequencies for a subset of buckets, with per-class totals over all buckets."""

    buckets: np.ndarray
    counts: np.ndarray
    totals: np.ndarray

    def of(self, counts: np.ndarray) -> np.ndarray:
        """Return the log-count ratio for each column of (clean, toxic) counts, or 0 where it isn't significant."""
        clean, toxic = rates = counts * (
            (self.totals.sum() + 2) / (self.totals[:, None] + 1)
        )
        g_statistic = 2 * (
            counts * np.log(np.maximum(rates, 1) / np.maximum(counts.sum(axis=0), 1))
        ).sum(axis=0)
        return np.log((toxic + SMOOTHING) / (clean + SMOOTHING)) * (
            g_statistic >= LEAST_EVIDENCE
        )


def _compute_log_count_ratios(examples: DataFrame) -> _LogCountRatios:
    """Count document frequencies per task, sum them by bucket range, and collect the buckets with a nonzero ratio."""

    def count_buckets(batches: Batches) -> Batches:
        counts = np.zeros((2, _NUM_BUCKETS), np.int32)
        for batch in batches:
            for chunk in iter_slices(batch["text"]):
                text_ids, buckets = _distinct_buckets(
                    *_to_code_points(batch["text"][chunk])
                )
                np.add.at(
                    counts.ravel(),
                    batch["label"][chunk].to_numpy()[text_ids] * _NUM_BUCKETS + buckets,
                    np.int32(1),
                )
        totals = counts.sum(axis=1)
        for start in range(0, _NUM_BUCKETS, _BUCKETS_PER_RANGE):
            range_counts = counts[:, start : start + _BUCKETS_PER_RANGE]
            yield pa.record_batch(
                {
                    "first": [start],
                    "counts": [range_counts.tobytes()],
                    "totals": [totals],
                }
            )

    def select_significant(group: pa.Table) -> pa.Table:
        counts = sum(
            np.frombuffer(partial.as_buffer(), np.int32) for partial in group["counts"]
        ).reshape(2, -1)
        ratios = _LogCountRatios(
            group["first"][0].as_py() + np.arange(_BUCKETS_PER_RANGE),
            counts,
            group["totals"].to_numpy().sum(),
        )
        is_significant = ratios.of(counts) != 0
        columns = [
            ratios.buckets[is_significant],
            *counts[:, is_significant],
            ratios.totals,
        ]
        return pa.table(
            [[column] for column in columns], ["buckets", "clean", "toxic", "totals"]
        )

    by_range = map_batches(
        examples, count_buckets, "first long, counts binary, totals array<long>"
    ).groupBy("first")
    significant_df = by_range.applyInArrow(
        select_significant,
        "buckets array<long>, clean array<int>, toxic array<int>, totals array<long>",
    )
    buckets, clean, toxic, totals = (
        column.combine_chunks().flatten().to_numpy()
        for column in significant_df.toArrow()
    )
    order = np.argsort(buckets)
    return _LogCountRatios(
        buckets[order], np.stack([clean, toxic])[:, order], totals[:2]
    )


def _fit_mean_weights(
    examples: DataFrame, ratios: _LogCountRatios, n_shards: int
) -> np.ndarray:
    """Fit each shard and return the mean weights: one per significant bucket, then the shared weight, then the bias.

    Ratios are leave-one-out: a document's own counts are excluded, so the regression sees it as unseen data.
    Its features are averaged over its windows, so the weights apply to a single window regardless of document length.
    """
    n_features = len(ratios.buckets)

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("doc_id")
        is_significant = np.zeros(_NUM_BUCKETS, bool)
        is_significant[ratios.buckets] = True
        texts = shard["text"].combine_chunks()
        labels = shard["label"].to_numpy()
        entries = []
        for chunk in iter_slices(texts):
            text_ids, buckets, values = _mean_features(texts[chunk], is_significant)
            rows = text_ids + chunk.start
            columns = np.searchsorted(ratios.buckets, buckets)
            own_counts = labels[rows] == [[0], [1]]
            entries.append(
                (
                    rows,
                    columns,
                    values * ratios.of(ratios.counts[:, columns] - own_counts),
                )
            )
        rows, columns, values = map(np.concatenate, zip(*entries))
        weights = fit_logistic(
            np.append(rows, np.tile(np.arange(len(labels)), 2)),
            np.append(columns, np.repeat([n_features, n_features + 1], len(labels))),
            np.concatenate(
                [values, np.bincount(rows, values, len(labels)), np.ones(len(labels))]
            ),
            labels,
            np.repeat([OWN_RIDGE, COMMON_RIDGE], [n_features, 2]),
        )
        return pa.table({"feature": np.arange(n_features + 2), "weight": weights})

    sharded_df = repartition_fixed(
        examples.selectExpr("*", f"pmod(xxhash64(doc_id), {n_shards}) AS share"),
        "share",
    )
    means_df = (
        sharded_df.groupBy("share")
        .applyInArrow(fit_shard, "feature long, weight double")
        .groupBy("feature")
        .avg("weight")
    )
    return means_df.toArrow().sort_by("feature")["avg(weight)"].to_numpy()


def _window_features(
    texts: pa.Array, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the window count per text, then the window index, bucket and value for each window's distinct buckets
    where `wanted` is nonzero. Values decrease with the square root of the window length.
    """
    code_points, lengths = _to_code_points(texts)
    # Split each text into equal segments so that each is hashed only once. Every adjacent pair forms a window.
    n_segments = np.maximum(-(-2 * lengths // WINDOW_CHARACTERS), 2)
    n_windows, (text_ids, positions) = n_segments - 1, expand_segments(n_segments)
    segment_ids, buckets = _distinct_buckets(
        code_points, (lengths[text_ids] + positions) // n_segments[text_ids], wanted
    )
    starts_window = (positions < n_windows[text_ids])[segment_ids]
    ends_window = (positions > 0)[segment_ids]
    keys = (segment_ids - text_ids[segment_ids]) << BUCKET_BITS | buckets
    keys = distinct(
        np.concatenate([keys[starts_window], keys[ends_window] - _NUM_BUCKETS])
    )
    values = np.repeat(10 / np.sqrt(2 * lengths / n_segments + 100), n_windows)
    return (
        n_windows,
        keys >> BUCKET_BITS,
        keys & (_NUM_BUCKETS - 1),
        values[keys >> BUCKET_BITS],
    )


def _mean_features(
    texts: pa.Array, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, bucket and mean value across windows for each text's distinct `wanted` buckets."""
    n_windows, window_ids, buckets, values = _window_features(texts, wanted)
    text_ids = expand_segments(n_windows)[0][window_ids]
    keys, inverse = np.unique(text_ids << BUCKET_BITS | buckets, return_inverse=True)
    return (
        keys >> BUCKET_BITS,
        keys & (_NUM_BUCKETS - 1),
        np.bincount(inverse, values / n_windows[text_ids]),
    )


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated lowercase code points, with spaces around and between words, and each text's length."""
    padded = [
        f" {text.decode(errors='replace').lower()} " for text in texts.to_pylist()
    ]
    lengths = np.array([len(text) for text in padded])
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    return (
        np.where(_word_char_mask().take(code_points, mode="clip"), code_points, _SPACE),
        lengths,
    )


def _distinct_buckets(
    code_points: np.ndarray, lengths: np.ndarray, wanted: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (segment index, bucket) pairs for consecutive segments, optionally only where `wanted` is nonzero.

    An n-gram is assigned to the segment in which it starts, so none are lost at segment boundaries.
    """
    spaces = np.flatnonzero(code_points == _SPACE)
    offsets = sizes_to_offsets(lengths)
    key_batches = []
    for first, last in pairwise([*spaces[::_WORD_BATCH_SIZE], spaces[-1]]):
        prefixes = np.repeat(
            np.arange(len(lengths)) << BUCKET_BITS, np.diff(offsets.clip(first, last))
        )
        keys = np.concatenate(
            [
                prefixes[starts] | buckets
                for starts, buckets in _hash_ngrams(code_points[first : last + 1])
            ]
        )
        key_batches.append(
            distinct(
                keys if wanted is None else keys[wanted[keys & (_NUM_BUCKETS - 1)] != 0]
            )
        )
    keys = (
        key_batches[0]
        if len(key_batches) == 1
        else distinct(np.concatenate(key_batches))
    )
    return keys >> BUCKET_BITS, keys & (_NUM_BUCKETS - 1)


def _hash_ngrams(code_points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram start positions and buckets for each length. The input must begin and end with a space."""
    # Count the characters from each position to its word's trailing space, inclusive.
    spaces = np.flatnonzero(code_points == _SPACE)
    remaining = (
        np.repeat(spaces[1:], np.diff(spaces)) - np.arange(len(code_points) - 1) + 1
    )
    starts = np.flatnonzero(remaining > 2)
    remaining = remaining[starts]
    is_word_start = code_points[starts] == _SPACE
    hashes = code_points[starts] * HASH_MULTIPLIER
    for length in range(2, LONGEST_GRAM + 1):
        hashes = (
            hashes + code_points.take(starts + (length - 1), mode="clip")
        ) * HASH_MULTIPLIER
        complete = np.flatnonzero(
            remaining >= length
            if length in GRAM_LENGTHS
            else is_word_start & (remaining == length)
        )
        yield starts[complete], (hashes[complete] >> (64 - BUCKET_BITS)).view(np.int64)
        if length == max(GRAM_LENGTHS):
            longer = np.flatnonzero(is_word_start & (remaining > length))
            hashes = hashes[longer]
            starts = starts[longer]
            remaining = remaining[longer]
            is_word_start = is_word_start[longer]


@cache
def _word_char_mask() -> np.ndarray:
    """Return a mask of alphanumeric code points. The last entry covers all code points beyond 16 bits, such as emoji."""
    return np.array(
        [*(chr(code_point).isalnum() for code_point in range(1 << 16)), True]
    )
