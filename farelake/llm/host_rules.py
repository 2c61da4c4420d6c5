"""Document quality rules and filtering of hosts with high failure rates.

Raw failure rates are unreliable for small hosts, such as two failures in three documents. Each
host's rate is therefore shrunk towards the corpus mean using a beta prior estimated from all hosts.
Only DataFrame functions are used, and no text is shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    count,
    count_if,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from farelake.llm.columns import split_nonblank_lines, sanitize_text, split_words
from farelake.llm.selection import DOCUMENT_KEY_COLUMNS, identity
from farelake.operators.joins import lookup_join
from farelake.storage.scratch import materialize

_SYMBOL_PATTERN = "[#*$%&|<>]"
_NGRAM_SIZE = 3


@dataclass(frozen=True)
class QualityThresholds:
    """Quality rule thresholds. The base rules, length and repetition, reject a document outright.

    Symbols and duplicate lines also occur in valid tables and verse, so they count only towards the
    host's failure rate. `max_prior_documents` caps the effective sample size of the prior.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_100_words: int = 10
    max_duplicate_line_percent: int = 30
    max_host_failure_rate: float = 0.6
    max_prior_documents: float = 1000.0

    def base_failed(self) -> Column:
        n_words = col("n_words")
        is_repetitive = 100 * col("n_repeat_words") > self.max_repeat_percent * n_words
        return (n_words < self.min_words) | is_repetitive

    def any_failed(self) -> Column:
        too_many_symbols = 100 * col(
            "n_symbols"
        ) > self.max_symbols_per_100_words * col("n_words")
        too_many_dup_lines = 100 * col(
            "n_dup_lines"
        ) > self.max_duplicate_line_percent * col("n_lines")
        return self.base_failed() | too_many_symbols | too_many_dup_lines


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on a host's failure rate, defined by its mean and effective sample size."""

    mean: float
    documents: float

    @classmethod
    def of(cls, host_stats_df: DataFrame, max_documents: float) -> "BetaPrior":
        """Fit the prior to per-host `documents` and `failures` counts by the method of moments.

        The between-host variance in excess of sampling noise gives the intraclass correlation,
        which is 1 / (1 + documents) under a beta prior.
        """
        size = col("documents").cast("double")
        failures = col("failures").cast("double")
        terms = (lit(1), size, failures, size * size, failures * failures / size)
        n_hosts, n_docs, n_failures, size_sum_sq, host_sum_sq = host_stats_df.select(
            *map(F.sum, terms)
        ).first()
        if not n_hosts:
            return cls(0.0, max_documents)
        mean = n_failures / n_docs
        if n_hosts in (1, n_docs):
            return cls(mean, max_documents)
        ms_between = (host_sum_sq - n_docs * mean**2) / (n_hosts - 1)
        ms_within = (n_failures - host_sum_sq) / (n_docs - n_hosts)
        adjusted_size = (n_docs - size_sum_sq / n_docs) / (n_hosts - 1)
        strength = (
            adjusted_size * ms_within / (ms_between - ms_within)
            if ms_between > ms_within
            else max_documents
        )
        return cls(mean, min(max(strength, 1.0), max_documents))

    def shrink(self, failures: Column, documents: Column) -> Column:
        return (failures + self.mean * self.documents) / (documents + self.documents)


def evaluate_host_quality(
    docs_df: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
) -> DataFrame:
    """Return each row's `compute_text_signals` columns plus base_failed, host_failure_rate and kept.

    A document is kept unless it fails a base rule or its host's smoothed failure rate exceeds the
    threshold. Null or empty text has no words and fails. Rows with a null host get a null rate and
    are evaluated on the base rules only. Duplicate rows are counted separately, other columns are
    ignored, and empty input produces empty output.
    """
    signals_df = materialize(
        compute_text_signals(docs_df, id_column, text_column, host_column)
    )
    host_stats_df = materialize(
        signals_df.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(
            count("*").alias("documents"),
            count_if(thresholds.any_failed()).alias("failures"),
        )
    )
    prior = BetaPrior.of(host_stats_df, thresholds.max_prior_documents)
    failure_rate = prior.shrink(col("failures"), col("documents")).alias(
        "host_failure_rate"
    )
    host_failed = zeroifnull("host_failure_rate") > thresholds.max_host_failure_rate
    return lookup_join(
        signals_df, host_stats_df.select("host", failure_rate), ["host"], "doc_id"
    ).select(
        *signals_df.columns,
        thresholds.base_failed().alias("base_failed"),
        "host_failure_rate",
        (~thresholds.base_failed() & ~host_failed).alias("kept"),
    )


def compute_text_signals(
    docs_df: DataFrame, id_column: str, text_column: str, host_column: str
) -> DataFrame:
    """Return doc_id, text_hash, host and the following counts over each row's full text.

    n_words; word_chars (code points in words); n_symbols; n_lines (non-blank lines);
    n_dup_lines (non-blank lines that duplicate an earlier line); n_repeat_words (words covered by
    a trigram that occurs more than once in the text).
    """
    text = sanitize_text(text_column)
    tokenized_df = docs_df.select(
        *identity(id_column, text_column),
        col(host_column).cast("string").alias("host"),
        regexp_count(text, lit(_SYMBOL_PATTERN)).alias("symbols"),
        split_words(text).alias("words"),
        split_nonblank_lines(text).alias("lines"),
    ).withColumn("windows", _sorted_ngrams(col("words")))
    counts = {
        "n_words": F.size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": col("symbols"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_ngram_words(col("windows")),
    }
    return tokenized_df.select(
        *DOCUMENT_KEY_COLUMNS,
        "host",
        *(expr.cast("long").alias(name) for name, expr in counts.items()),
    )


def _sorted_ngrams(words: Column) -> Column:
    """Return each n-gram with its position, sorted so that duplicates are adjacent."""

    def build_ngram(_: Column, position: Column) -> Column:
        phrase = concat_ws(
            " ", *(words[position + offset] for offset in range(_NGRAM_SIZE))
        )
        return struct(phrase.alias("phrase"), position.alias("position"))

    ngram_count = greatest(F.size(words) - (_NGRAM_SIZE - 1), lit(0))
    return sort_array(transform(F.slice(words, 1, ngram_count), build_ngram))


def _count_repeated_ngram_words(ngrams: Column) -> Column:
    def is_duplicate(ngram: Column, index: Column) -> Column:
        prev_phrase, next_phrase = (
            get(ngrams, index + offset)["phrase"] for offset in (-1, 1)
        )
        return (ngram["phrase"] == prev_phrase) | (ngram["phrase"] == next_phrase)

    def get_word_positions(ngram: Column) -> Column:
        return array(*(ngram["position"] + offset for offset in range(_NGRAM_SIZE)))

    return F.size(
        array_distinct(
            flatten(transform(F.filter(ngrams, is_duplicate), get_word_positions))
        )
    )
