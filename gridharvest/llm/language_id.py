"""Language identification using averaged subword embeddings, with calibrated rejection of uncertain predictions."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, lit

from gridharvest.functions.expressions import aliased_columns, once, quoted
from gridharvest.llm.rejection import RejectionRule, fit_rejection_rule
from gridharvest.llm.subword_classifier import (
    SubwordClassifier,
    TrainingConfig,
    fit_classifier,
)
from gridharvest.llm.tasks import with_computed_column

# The ISO 639 code for an undetermined language.
UNDETERMINED = "und"
# Training runs in a single process, so the number and length of the passages are capped (about 6 MB in total).
TRAINING_PASSAGES = 30_000
PASSAGE_CHARACTERS = 200
MAX_LANGUAGES = 2_000

_HAS_LETTER = rf"string(text) RLIKE {quoted(r'\p{L}')}"
# One in this many texts is held out from training for calibration.
_CALIBRATION_INTERVAL = 5
_EXCERPT_WORDS = 6


@dataclass(frozen=True)
class LanguageIdModel:
    """A trained model: the sorted `languages`, their classifier, and the rule for rejecting unreliable predictions."""

    languages: list[str]
    classifier: SubwordClassifier
    rejection: RejectionRule

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return `lang_pred`, `score` and `rejected` for each text in a binary array."""
        evidence = self.classifier.weigh(texts)
        class_ids, scores, rejected = self.rejection.judge(evidence)
        is_unknown = (evidence.sizes == 0) | (not self.languages)
        predictions = pa.array([*self.languages, UNDETERMINED]).take(
            np.where(is_unknown, len(self.languages), class_ids)
        )
        columns = [
            predictions,
            np.where(is_unknown, 0.0, scores),
            rejected | is_unknown,
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "rejected"])


def train_language_model(
    docs: DataFrame,
    max_passages: int = TRAINING_PASSAGES,
    precision: float = 0.99,
    false_alarm_rate: float = 0.002,
    config: TrainingConfig = TrainingConfig(),
) -> LanguageIdModel:
    """Train a model to predict `lang` from `text`, on at most `max_passages` passages hash-sampled across whole texts.

    The sample is stratified with an equal quota per language, so rare languages are learned even when one language
    dominates; the corpus frequencies are restored as a class prior. A few words from each passage are added as an
    extra example, to train and calibrate on short texts. `precision` and `false_alarm_rate` are passed to
    `rejection.fit_rejection_rule`.

    Rows with a null language or no letters are ignored, as are all other columns. Duplicate texts are sampled only
    once. The model does not depend on row order. If trained on empty input, it predicts "und" for every text.
    """
    labelled_docs = docs.filter(f"lang IS NOT NULL AND {_HAS_LETTER}").selectExpr(
        "string(lang) AS lang",
        "string(text) AS text",
        once(
            n_passages=f"int(ceil(length(string(text)) / {PASSAGE_CHARACTERS}))",
            digest="xxhash64(text)",
        ),
    )
    lang_counts = labelled_docs.groupBy("lang").agg(
        *aliased_columns(n_texts="count(*)", n_passages="sum(n_passages)")
    )
    lang_counts = lang_counts.orderBy("lang").take(MAX_LANGUAGES + 1)
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} different values."
        )
    languages = [row.lang for row in lang_counts]
    fractions = {
        row.lang: max_passages / len(lang_counts) / row.n_passages
        for row in lang_counts
    }
    sample = _sample_passages(labelled_docs, fractions, max_passages)

    passages = sample["passage"].to_pylist()
    texts = pa.array(passages + _sample_excerpts(passages, config.seed), pa.binary())
    lang_to_id = {language: class_id for class_id, language in enumerate(languages)}
    classes = np.array(
        [lang_to_id[language] for language in sample["lang"].to_pylist()] * 2, int
    )
    held_out = np.array(sample["held_out"].to_pylist() * 2, bool)
    # If all of a language's texts would be held out, use them for training instead.
    held_out &= np.isin(classes, classes[~held_out])

    n_classes = max(len(languages), 1)
    classifier = fit_classifier(
        texts.filter(~held_out), classes[~held_out], n_classes, config
    )
    corpus_counts = np.array([row.n_texts for row in lang_counts] or [1])
    class_weights = corpus_counts / np.maximum(
        np.bincount(classes[~held_out], minlength=n_classes), 1
    )
    classifier = replace(classifier, bias=classifier.bias + np.log(class_weights))
    evidence = classifier.weigh(texts.filter(held_out))
    rejection = fit_rejection_rule(
        evidence,
        classes[held_out],
        class_weights[classes[held_out]],
        precision,
        false_alarm_rate,
    )
    return LanguageIdModel(languages, classifier, rejection)


def identify_languages(docs: DataFrame, model: LanguageIdModel) -> DataFrame:
    """Predict each row's language from its full `text` alone, adding or replacing these columns:

        lang_pred   the most likely trained language; ties go to the first in sorted order
        score       its calibrated probability
        rejected    whether confidence is too low, or the text appears to be in none of the trained languages

    A text that is null or has no letters gets "und" with score 0 and is rejected. All rows are kept, including
    duplicates, and empty input returns no rows. There is no shuffle, and texts of any length are processed in
    fixed-size chunks. The model is broadcast; its size is bounded by its number of buckets.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    fields = {"lang_pred": "string", "score": "double", "rejected": "boolean"}
    predictions = with_computed_column(
        docs,
        "lang_pred",
        ", ".join(map(" ".join, fields.items())),
        lambda texts: broadcast_model.value.identify(texts),
        f"binary(IF({_HAS_LETTER}, string(text), ''))",
    )
    return predictions.withColumns({name: col("lang_pred")[name] for name in fields})


def _sample_passages(
    labelled_docs: DataFrame, fractions: dict[str, float], max_passages: int
) -> pa.Table:
    """Sample about the given fraction of each language's passages. `held_out` is assigned per text, not per passage."""
    fraction_map = create_map(
        *(lit(item) for pair in fractions.items() for item in pair)
    ).cast("map<string, double>")
    return (
        labelled_docs.withColumn("share", fraction_map[col("lang")])
        .selectExpr("*", "explode(sequence(0, n_passages - 1)) AS place")
        .selectExpr(
            "*", f"pmod(xxhash64(digest, place), {1 << 52}) / {1 << 52} / share AS lot"
        )
        .filter("lot < 1")
        .selectExpr(
            "lot",
            "lang",
            f"binary(substr(text, place * {PASSAGE_CHARACTERS} + 1, {PASSAGE_CHARACTERS})) AS passage",
            f"pmod(digest, {_CALIBRATION_INTERVAL}) = 0 AS held_out",
        )
        .distinct()
        .orderBy("lot", "lang", "passage")
        .limit(max_passages)
        .toArrow()
    )


def _sample_excerpts(passages: list[bytes], seed: int) -> list[bytes]:
    """Sample a few consecutive words from each passage."""
    rng = np.random.default_rng(seed)
    rel_starts = rng.random(len(passages))
    lengths = rng.integers(1, _EXCERPT_WORDS + 1, len(passages))
    tokenized = map(bytes.split, passages)
    return [
        b" ".join(words[int(rel_start * len(words)) :][:length])
        for words, rel_start, length in zip(tokenized, rel_starts, lengths)
    ]
