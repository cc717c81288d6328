"""Document quality scoring with gradient-boosted trees over features of the full text."""

from math import log1p
from string import ascii_lowercase, ascii_uppercase, digits, whitespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridharvest.functions.expressions import aliased_columns
from gridharvest.llm.boosted_trees import BoostingParams, Forest, fit_boosted_trees
from gridharvest.llm.labelled import sample_labelled_texts
from gridharvest.llm.tasks import with_computed_column

# Training runs in a single process, on the features of at most this many documents (about 15 MB).
MAX_TRAINING_ROWS = 100_000

# Byte classes whose relative frequencies are features. Non-ASCII bytes count as letters, and unlisted bytes as symbols.
BYTE_CLASSES = {
    "letters": ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    "capitals": ascii_uppercase.encode(),
    "digits": digits.encode(),
    "spaces": whitespace.encode(),
    "punctuation": b".,;:'\"()-",
    "exclamations": b"!?",
}
FEATURE_NAMES = [
    *BYTE_CLASSES,
    "symbols",
    "byte_entropy",
    "log_words",
    "word_length",
    "longest_word",
    "word_variety",
    "log_lines",
    "line_words",
    "repeated_lines",
    "repeated_line_bytes",
    "finished_lines",
]
_BYTE_CLASS_TABLE = np.array(
    [
        [*(byte in byte_class for byte_class in BYTE_CLASSES.values()), True].index(
            True
        )
        for byte in range(256)
    ]
)


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    boosting: BoostingParams = BoostingParams(),
) -> Forest:
    """Train a model to predict `labels.quality` from the texts of at most `max_rows` labelled documents.

    Null ids and labels are ignored. Rows that share an id are deduplicated by keeping the minimum feature vector.
    With no labels, the model scores every document 0.5.
    """

    def extract_feature_lists(texts: pa.Array) -> pa.Array:
        return pa.array(list(extract_text_features(texts)), pa.list_(pa.float64()))

    examples = sample_labelled_texts(docs, labels, "quality", max_rows)
    examples = with_computed_column(
        examples, "statistics", "array<double>", extract_feature_lists
    ).drop("text")
    table = (
        examples.groupBy("doc_id", "label")
        .agg(*aliased_columns(statistics="min(statistics)"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        table["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURE_NAMES))
    )
    return fit_boosted_trees(features, table["label"].to_numpy(), boosting)


def score_quality(docs: DataFrame, forest: Forest) -> DataFrame:
    """Add or replace `score`, the probability that `text` is of good quality.

    All rows are preserved, and null texts are scored as empty. An empty input yields no rows. No shuffle is needed,
    and long texts take about 15 bytes of memory per input byte.
    """
    return with_computed_column(
        docs,
        "score",
        "double",
        lambda texts: pa.array(forest.probabilities(extract_text_features(texts))),
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text in a binary array, in `FEATURE_NAMES` order. Empty texts yield all zeros."""
    return np.array([_compute_features(text) for text in texts.to_pylist()]).reshape(
        -1, len(FEATURE_NAMES)
    )


def _compute_features(text: bytes) -> list[float]:
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(
        len(text), 1
    )
    words = text.split()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    vocabulary = set(words)
    distinct_lines = set(lines)
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    line_bytes = sum(map(len, lines))
    return [
        *np.bincount(_BYTE_CLASS_TABLE, byte_freqs),
        -nonzero_freqs @ np.log2(nonzero_freqs),
        log1p(len(words)),
        _safe_divide(len(b"".join(words)), len(words)),
        max(map(len, vocabulary), default=0),
        _safe_divide(log1p(len(vocabulary)), log1p(len(words))),
        log1p(len(lines)),
        _safe_divide(len(words), len(lines)),
        _safe_divide(len(lines) - len(distinct_lines), len(lines)),
        _safe_divide(line_bytes - sum(map(len, distinct_lines)), line_bytes),
        _safe_divide(sum(line[-1] in b'.!?"' for line in lines), len(lines)),
    ]


def _safe_divide(numerator: float, denominator: float) -> float:
    return numerator / denominator if denominator else 0.0
