"""Probability calibration and a rejection rule for unreliable predictions, both fitted on held-out texts."""

from dataclasses import dataclass
from itertools import product

import numpy as np

from gridharvest.llm.subword_classifier import ClassifierOutput, softmax

# Temperature search grid: the logit scale for the longest texts, and the exponent that reduces it for shorter ones.
_FACTORS = np.geomspace(1 / 4, 32, 22)
_POWERS = np.linspace(0, 1, 6)


@dataclass(frozen=True)
class TemperatureScaler:
    """Scales logits by a power of the text length, since a mean embedding carries no length information."""

    factor: float = 1.0
    power: float = 0.0
    # Lengths are clipped to this value because there is no calibration data for longer texts.
    longest: int = 1

    def scale(self, output: ClassifierOutput) -> np.ndarray:
        """Return the temperature-scaled logits."""
        relative_sizes = np.clip(output.sizes, 1, self.longest) / self.longest
        return output.logits * (self.factor * relative_sizes**self.power)[:, None]


@dataclass(frozen=True)
class RejectionRule:
    """Rejects a text if its top class probability is too low or its out-of-vocabulary subword rate is too high."""

    temperature: TemperatureScaler
    least_probability: float
    # One threshold per log2 length bucket: 1 subword, 2 to 3, 4 to 7, and so on.
    most_novelty: np.ndarray

    def judge(
        self, output: ClassifierOutput
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's predicted class (the first on ties), its probability, and a rejection flag."""
        probabilities = softmax(self.temperature.scale(output))
        confidence = probabilities.max(axis=1)
        is_outlier = output.novelty > self.most_novelty.take(
            _size_bucket(output.sizes), mode="clip"
        )
        return (
            probabilities.argmax(axis=1),
            confidence,
            is_outlier | (confidence < self.least_probability),
        )


def fit_rejection_rule(
    output: ClassifierOutput,
    labels: np.ndarray,
    weights: np.ndarray,
    precision: float,
    false_alarm_rate: float,
) -> RejectionRule:
    """Fit the temperature by maximum likelihood, then choose thresholds so that, on the held-out texts,

    * predictions that meet the probability threshold reach the target `precision`, and
    * at most a fraction `false_alarm_rate` is flagged as out-of-distribution.

    `weights` holds per-text sample weights. Temperature scaling never changes the predicted class.
    With no texts, the rule leaves logits unchanged and rejects nothing.
    """
    if not len(labels):
        return RejectionRule(TemperatureScaler(), 0.0, np.ones(1))
    weights = weights / weights.mean()

    def loss(temperature: TemperatureScaler) -> float:
        likelihoods = softmax(temperature.scale(output))[np.arange(len(labels)), labels]
        # Regularise towards unscaled logits, since a small or error-free sample barely constrains the temperature.
        return (
            -weights @ np.log(likelihoods + 1e-30)
            + np.log(temperature.factor) ** 2
            + temperature.power**2
        )

    max_size = max(output.sizes.max(), 1)
    temperature = min(
        (TemperatureScaler(*params, max_size) for params in product(_FACTORS, _POWERS)),
        key=loss,
    )
    probabilities = softmax(temperature.scale(output))
    min_probability = _fit_probability_threshold(
        probabilities, labels, weights, precision
    )
    return RejectionRule(
        temperature, min_probability, _fit_novelty_thresholds(output, false_alarm_rate)
    )


def _fit_probability_threshold(
    probabilities: np.ndarray, labels: np.ndarray, weights: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold that reaches `precision`, capped at `precision` as probabilities are calibrated."""
    by_confidence = np.argsort(-probabilities.max(axis=1), kind="stable")
    is_correct = (probabilities.argmax(axis=1) == labels)[by_confidence]
    meets_target = np.cumsum(
        weights[by_confidence] * is_correct
    ) >= precision * np.cumsum(weights[by_confidence])
    return float(
        probabilities[by_confidence[meets_target]].max(axis=1).min(initial=precision)
    )


def _fit_novelty_thresholds(
    output: ClassifierOutput, false_alarm_rate: float
) -> np.ndarray:
    """Fit one novelty threshold per length bucket, non-increasing with length because short texts vary more."""
    buckets = _size_bucket(output.sizes)
    limits = np.zeros(buckets.max() + 1)
    for bucket in np.unique(buckets):
        limits[bucket] = np.quantile(
            output.novelty[abs(buckets - bucket) <= 1],
            1 - false_alarm_rate,
            method="higher",
        )
    return np.maximum.accumulate(limits[::-1])[::-1]


def _size_bucket(sizes: np.ndarray) -> np.ndarray:
    return np.log2(np.maximum(sizes, 1)).astype(int)
