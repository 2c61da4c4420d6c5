"""Rank document quality with a Bradley-Terry model and threshold at a quantile of the scores.

A document's raw score, `merit`, is a weighted sum of its text features. The probability that one
document is preferred to another is the logistic function of their difference in merit, so the
weights are fitted by logistic regression on feature differences. Merit only defines an ordering;
the cutoff is then derived from its distribution over the whole corpus.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    exp,
    floor,
    get,
    greatest,
    length,
    lit,
    log1p,
    regexp_count,
    size,
    sqrt,
    struct,
    zip_with,
)

from farelake.llm.columns import split_nonblank_lines, sanitize_text, split_words
from farelake.llm.fitting import collect_deterministic_sample, fit_logistic_regression
from farelake.llm.selection import DOCUMENT_KEY_COLUMNS, identity
from farelake.operators.joins import lookup_join
from farelake.storage.scratch import materialize

# Each pattern yields one feature, based on its match count per character.
_CHAR_CLASS_PATTERNS = (
    r"\p{Lu}",
    "[0-9]",
    "[.,;:]",
    "[!?]",
    r"[#*$%&@^~=+\\]",
    r"[|<>{}\[\]_]",
    r"\n",
)
_NUM_FEATURES = len(_CHAR_CLASS_PATTERNS) + 5
_PAIRS_PER_EXAMPLE = 4
_PENALTY_PER_PAIR = 1e-5
# Features lie between 0 and 1, so merit values fall into a bounded number of bins of this width.
_BIN_WIDTH = 1 / 256
_REFINEMENT_BINS = 4096
# A cutoff that keeps every document lies within this margin below the minimum merit.
_KEEP_ALL_MARGIN = 2.0


@dataclass(frozen=True)
class Ranker:
    """A linear ranking model with one weight per text feature."""

    weights: tuple[float, ...]

    @classmethod
    def from_preferences(cls, pairs: DataFrame, max_pairs: int = 100_000) -> "Ranker":
        """Fit on a sample of up to `max_pairs` text pairs, with `winner` preferred to `loser`."""
        winner_features_df = _extract_features(pairs, "winner", col("loser"))
        pair_features_df = _extract_features(
            winner_features_df, "loser", col("measures").alias("winner")
        )
        feature_diff = zip_with(
            "winner", "measures", lambda winner, loser: winner - loser
        )
        return cls._fit(
            _sample_features(
                pair_features_df.select(feature_diff.alias("measures")), max_pairs
            )
        )

    @classmethod
    def from_classes(cls, good: np.ndarray, bad: np.ndarray) -> "Ranker":
        """Fit on features, pairing each good example with a few bad ones instead of all of them."""
        num_pairs = (
            _PAIRS_PER_EXAMPLE * max(len(good), len(bad))
            if len(good) and len(bad)
            else 0
        )
        indices = np.arange(num_pairs)
        shuffled_indices = np.random.default_rng(0).permutation(indices)
        return cls._fit(
            good[indices % max(len(good), 1)] - bad[shuffled_indices % max(len(bad), 1)]
        )

    @classmethod
    def _fit(cls, feature_diffs: np.ndarray) -> "Ranker":
        penalty = _PENALTY_PER_PAIR * max(len(feature_diffs), 1)
        return cls(tuple(fit_logistic_regression(feature_diffs, penalty).tolist()))

    def merit(self, features: Column) -> Column:
        return sum(weight * features[i] for i, weight in enumerate(self.weights))


def rank_quality(
    docs: DataFrame,
    labels: DataFrame,
    ranker: Ranker | None = None,
    drop_share: float | None = None,
    score_threshold: float = 0.3,
    max_examples: int = 10_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score each input row, returning doc_id, text_hash, merit, score and kept.

    `labels` has doc_id and quality (1 good, 0 bad) for some documents. Unless a `ranker` is given,
    one is trained on up to `max_examples` labelled documents per class. The cutoff is the
    `drop_share` quantile of merit, or by default the quantile that misclassifies the fewest
    labels. The score increases with merit from 0 to 1 and equals `score_threshold` at the cutoff.

    Only the text is scored, and null is treated as empty. Identical texts get the same score, and
    ties at the cutoff are all kept. Null labels are ignored, and conflicting labels resolve to the
    minimum. Training needs both classes; otherwise every document is kept with the same score.
    Other columns are ignored, and empty input gives empty output.
    """
    if drop_share is not None and not 0 <= drop_share < 1:
        raise ValueError("drop_share must be at least 0 and below 1")
    valid_labels = labels.filter(col("quality").isin(0, 1)).groupBy("doc_id")
    valid_labels = valid_labels.agg(F.min("quality").alias("quality"))
    features_df = materialize(
        _extract_features(docs, text_column, *identity(id_column, text_column))
    )
    labelled_df = materialize(
        lookup_join(features_df, valid_labels, ["doc_id"], "text_hash", "inner")
    )
    if ranker is None:
        good, bad = (
            _sample_features(labelled_df.filter(col("quality") == label), max_examples)
            for label in (1, 0)
        )
        ranker = Ranker.from_classes(good, bad)
    merit = ranker.merit(col("measures"))
    combined_df = features_df.unionByName(labelled_df, allowMissingColumns=True)
    cutoff = _compute_cutoff(
        combined_df.select(merit.alias("merit"), "quality"), drop_share
    )
    score = 1 / (1 + exp(cutoff - merit) * (1 / score_threshold - 1))
    return features_df.select(
        *DOCUMENT_KEY_COLUMNS,
        merit.alias("merit"),
        score.alias("score"),
        (score >= score_threshold).alias("kept"),
    )


def _extract_features(
    df: DataFrame, text_column: str, *passthrough_columns: Column
) -> DataFrame:
    """Return the passthrough columns and `measures`, an array of language-agnostic text features."""
    text = sanitize_text(text_column)
    tokenized_df = df.select(
        struct(*passthrough_columns).alias("others"),
        array(
            *(regexp_count(text, lit(pattern)) for pattern in _CHAR_CLASS_PATTERNS)
        ).alias("marks"),
        length(text).alias("characters"),
        split_words(text).alias("words"),
        split_nonblank_lines(text).alias("lines"),
    )

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return numerator / greatest(denominator, lit(1))

    num_words = size("words")
    num_chars = col("characters")
    consecutive_repeats = F.filter("words", lambda word, i: word == get("words", i - 1))
    features = array(
        *(
            sqrt(safe_divide(col("marks")[i], num_chars))
            for i in range(len(_CHAR_CLASS_PATTERNS))
        ),
        sqrt(safe_divide(num_words, num_chars)),
        log1p(num_words) / (log1p(num_words) + math.log(1000)),
        # Vocabulary grows as a power of length (Heaps' law), so a log ratio works for any length.
        safe_divide(log1p(size(array_distinct("words"))), log1p(num_words)),
        safe_divide(size(consecutive_repeats), num_words),
        safe_divide(size("lines") - size(array_distinct("lines")), size("lines")),
    )
    return tokenized_df.select("others.*", features.alias("measures"))


def _sample_features(df: DataFrame, max_rows: int) -> np.ndarray:
    return np.reshape(
        [row.measures for row in collect_deterministic_sample(df, max_rows)],
        (-1, _NUM_FEATURES),
    )


class _Histogram(NamedTuple):
    """Merit bins in ascending order, each with its min, max, document count and label counts."""

    lowest: np.ndarray
    highest: np.ndarray
    documents: np.ndarray
    good: np.ndarray
    bad: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, bin_position: Column) -> "_Histogram":
        quality = col("quality")
        counts = map(count_if, (quality.isNull(), quality == 1, quality == 0))
        bins = (
            df.groupBy(floor(bin_position))
            .agg(F.min("merit"), F.max("merit"), *counts)
            .collect()
        )
        return cls(
            *np.reshape(sorted(row[1:] for row in bins), (-1, len(cls._fields))).T
        )

    def best_number_to_drop(self) -> int:
        """Return the drop count that misclassifies the fewest labels, breaking ties by widest gap."""
        net_errors = _exclusive_cumsum(self.good) - _exclusive_cumsum(self.bad)
        gaps = np.append(_KEEP_ALL_MARGIN, self.lowest[1:] - self.highest[:-1])
        return int(
            _exclusive_cumsum(self.documents)[np.lexsort((-gaps, net_errors))[0]]
        )


def _compute_cutoff(df: DataFrame, drop_share: float | None) -> float:
    """Return the exact `merit` quantile, midway between the last dropped and first kept document.

    `df` has one row per document, plus a second row with `quality` set if it is labelled. The bin
    containing the quantile is refined iteratively, which avoids a global sort.
    """
    merit = col("merit")
    histogram = _Histogram.of(df, merit / _BIN_WIDTH)
    if not (num_docs := histogram.documents.sum()):
        return 0.0
    num_to_drop = (
        histogram.best_number_to_drop()
        if drop_share is None
        else math.floor(drop_share * num_docs)
    )
    previous_max = histogram.lowest[0] - _KEEP_ALL_MARGIN
    while True:
        counts_below = _exclusive_cumsum(histogram.documents)
        bin_index = np.flatnonzero(counts_below <= num_to_drop)[-1]
        previous_max = histogram.highest[bin_index - 1] if bin_index else previous_max
        bin_min = float(histogram.lowest[bin_index])
        bin_max = float(histogram.highest[bin_index])
        num_to_drop -= counts_below[bin_index]
        if not num_to_drop or bin_min == bin_max:
            return float(previous_max + bin_min) / 2
        bin_position = (merit - bin_min) / (bin_max - bin_min) * _REFINEMENT_BINS
        histogram = _Histogram.of(
            df.filter(merit.between(bin_min, bin_max)), bin_position
        )


def _exclusive_cumsum(counts: np.ndarray) -> np.ndarray:
    return np.cumsum(counts) - counts
