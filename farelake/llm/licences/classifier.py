"""Multinomial logistic regression on the unigrams and bigrams of a paragraph.

The model is fitted once on a bounded sample of labelled paragraphs. Inference uses only column
expressions: the weights are a literal, and out-of-vocabulary n-grams are dropped by a set lookup.
"""

from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    element_at,
    exp,
    get,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    transform,
    zip_with,
)

from farelake.llm.columns import collection_literal, sanitize_text
from farelake.llm.fitting import Adam, collect_deterministic_sample
from farelake.llm.licences.notices import UNKNOWN

_TRAINING_STEPS = 150
_LEARNING_RATE = 0.2
_L2_PENALTY = 1e-4
_HOLDOUT_INTERVAL = 4
_TEMPERATURES = np.geomspace(0.25, 4, 17)
_UNKNOWN_BIAS_OFFSETS = np.linspace(-3, 3, 13)


def words_in(paragraph: Column) -> Column:
    return regexp_extract_all(lower(paragraph), lit(r"[\p{L}\p{N}]+"), 0)


def word_pairs(words: Column) -> Column:
    """Return the bigram ending at each word, or null for the first word."""
    return transform(
        words, lambda word, index: concat(get(words, index - 1), lit(" "), word)
    )


def ngrams(words: Column, predicate: Callable[[Column], Column] = isnotnull) -> Column:
    """Return the distinct unigrams and bigrams that satisfy `predicate`."""
    return array_distinct(
        F.filter(concat(words, word_pairs(words)), lambda x: predicate(x))
    )


@dataclass(frozen=True)
class LicenceClassifier:
    """Calibrated weights by n-gram (most frequent first) and licence family (`UNKNOWN` first)."""

    families: Sequence[str]
    biases: Sequence[float]
    weights: Mapping[str, Sequence[float]]

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, max_examples: int = 5000, max_ngrams: int = 2000
    ) -> "LicenceClassifier":
        """Fit on up to `max_examples` rows of `family` and `text`; a null family means `UNKNOWN`.

        A quarter of the sample is held out to calibrate the probabilities, using one temperature
        shared by all families and a bias offset for the `UNKNOWN` class.
        """
        tokenized_df = labelled_df.select(
            coalesce("family", lit(UNKNOWN)).alias("family"),
            words_in(sanitize_text("text")).alias("words"),
        )
        sample = collect_deterministic_sample(
            tokenized_df.withColumn("ngrams", ngrams(col("words"))), max_examples
        )
        families = [UNKNOWN, *sorted({row.family for row in sample} - {UNKNOWN})]
        top_ngrams = Counter(
            ngram for row in sample for ngram in row.ngrams
        ).most_common(max_ngrams)
        vocabulary = [ngram for ngram, count in top_ngrams if count > 2]
        features = _build_feature_matrix([row.ngrams for row in sample], vocabulary)
        labels = np.eye(len(families))[[families.index(row.family) for row in sample]]
        holdout_mask = np.arange(len(sample)) % _HOLDOUT_INTERVAL == 0
        weights = _fit_weights(features[~holdout_mask], labels[~holdout_mask])
        weights = (
            _calibrate_weights(weights, features[holdout_mask], labels[holdout_mask])
            .round(4)
            .tolist()
        )
        return cls(families, weights[-1], dict(zip(vocabulary, weights)))

    def logits(self, known_ngrams: Column) -> Column:
        """Sum the bias and n-gram weights per family. All n-grams must be in the vocabulary."""
        weight_map = collection_literal(
            dict(self.weights), "map<string, array<double>>"
        )
        return aggregate(
            known_ngrams,
            collection_literal(list(self.biases), "array<double>"),
            lambda acc, ngram: zip_with(
                acc, weight_map[ngram], lambda total, weight: total + weight
            ),
        )

    def verdict(self, logits: Column) -> tuple[Column, Column]:
        """Return the predicted `family` and its probability as `confidence`."""
        max_logit = array_max(logits)
        position = array_position(logits, max_logit).cast("int")
        sum_exp = aggregate(
            logits, lit(0.0), lambda acc, logit: acc + exp(logit - max_logit)
        )
        family = element_at(lit(list(self.families)), position)
        return family.alias("family"), (1 / sum_exp).alias("confidence")


def _build_feature_matrix(
    paragraphs: Sequence[Collection[str]], vocabulary: Sequence[str]
) -> np.ndarray:
    """Build a binary paragraph-by-n-gram matrix with a final column of ones for the bias."""
    vocab_index = {ngram: index for index, ngram in enumerate(vocabulary)}
    features = np.zeros((len(paragraphs), len(vocabulary) + 1), np.float32)
    for row, row_ngrams in zip(features, paragraphs):
        row[
            [-1, *(vocab_index[ngram] for ngram in row_ngrams if ngram in vocab_index)]
        ] = 1
    return features


def _fit_weights(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    weights = np.zeros((features.shape[1], labels.shape[1]), np.float32)
    optimiser = Adam({"weights": weights})
    for _ in range(_TRAINING_STEPS):
        errors = (np.exp(_log_softmax(features @ weights)) - labels).astype(np.float32)
        gradient = features.T @ errors / max(len(features), 1)
        gradient[:-1] += _L2_PENALTY * weights[:-1]
        optimiser.step({"weights": gradient}, _LEARNING_RATE)
    return weights.astype(np.float64)


def _calibrate_weights(
    weights: np.ndarray, features: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    # Smooth the labels, as in Platt scaling, to avoid overconfidence on a perfectly classified sample.
    targets = (labels * len(labels) + 1 / labels.shape[1]) / (len(labels) + 1)
    logits = features @ weights
    unknown_mask = np.eye(labels.shape[1])[0]

    def loss(params: tuple[float, float]) -> float:
        temperature, bias_offset = params
        return -np.sum(
            targets * _log_softmax(logits / temperature + bias_offset * unknown_mask)
        )

    temperature, bias_offset = min(
        ((t, b) for t in _TEMPERATURES for b in _UNKNOWN_BIAS_OFFSETS), key=loss
    )
    calibrated = weights / temperature
    calibrated[-1] += bias_offset * unknown_mask
    return calibrated


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted_logits = np.maximum(logits - logits.max(axis=1, keepdims=True), -40)
    return shifted_logits - np.log(np.exp(shifted_logits).sum(axis=1, keepdims=True))
