import random
import re
from collections import Counter

import numpy as np
import pytest

from farelake.llm.expected import HOST_QUALITY_RULES_SQL
from farelake.llm.host_rules import (
    BetaPrior,
    evaluate_host_quality,
    compute_text_signals,
)
from farelake.llm.queries import host_quality_rules
from tests.builders import make_dataframe
from tests.comparison import assert_same_table, count_row_occurrences, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    collect_by_id,
    documents,
    prose,
    rows_of,
    with_conflicting_columns,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

pytestmark = pytest.mark.concurrent


def compute_expected_counts(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_signal_counts_match_python_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "a\n", "<#> ", "A\t", "\n"]
    texts = EDGE_CASE_TEXTS + ["".join(rng.choices(fragments, k=n)) for n in range(40)]
    docs_df = with_conflicting_columns(documents(spark, texts))
    assert_native_plan(compute_text_signals(docs_df, "doc_id", "text", "source"))
    expected = [
        (doc_id, *compute_expected_counts(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    assert count_row_occurrences(
        evaluate_host_quality(docs_df), "doc_id", *COUNT_COLUMNS
    ) == Counter(expected)


def test_base_rules_at_threshold_boundaries(spark):
    def make_text(n_distinct: int, n_repeated: int) -> str:
        return " ".join([*map(str, range(n_distinct)), *["again"] * n_repeated])

    result_df = evaluate_host_quality(
        documents(
            spark,
            [make_text(49, 0), make_text(50, 0), make_text(25, 25), make_text(25, 26)],
        )
    )
    assert collect_by_id(result_df, "base_failed") == {
        0: True,
        1: False,
        2: False,
        3: True,
    }


def test_rejects_host_only_with_sufficient_evidence(spark):
    spam_text = prose(0).replace(" ", "### ")
    host_counts = {f"sound{n}": (38, 2) for n in range(12)} | {
        "farm": (3, 37),
        "tiny": (0, 1),
    }
    rows = [
        (text, host)
        for host, (n_clean, n_spam) in (
            host_counts | {"large": (380, 20), None: (1, 30)}
        ).items()
        for text in [prose(1)] * n_clean + [spam_text] * n_spam
    ]
    result_df = evaluate_host_quality(
        rows_of(spark, ((doc_id, *row) for doc_id, row in enumerate(rows)))
    )
    assert count_row_occurrences(
        result_df.filter("NOT kept"), "host", "base_failed"
    ) == {("farm", False): 40}


def test_beta_prior_recovers_true_distribution_parameters(spark):
    rng = np.random.default_rng(2)
    doc_counts = rng.integers(1, 60, 5000)
    failure_counts = rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts)))
    hosts_df = make_dataframe(
        spark, "documents bigint, failures bigint", zip(doc_counts, failure_counts)
    )
    prior = BetaPrior.of(hosts_df, 1000)
    assert (prior.mean, prior.documents) == pytest.approx((0.2, 10), rel=0.1)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, nothing_is_small):
    rows = [(1, prose(1), "s")] * 2 + [(None, prose(2), "s"), (None, None, None)]
    result_df = evaluate_host_quality(rows_of(spark, rows))
    assert count_row_occurrences(result_df, "doc_id", "kept") == {
        (1, True): 2,
        (None, True): 1,
        (None, False): 1,
    }
    assert evaluate_host_quality(documents(spark, [])).isEmpty()


def test_host_quality_rules_matches_reference_sql(spark, sample_dir):
    result_df = host_quality_rules(spark, sample_dir)
    assert_same_table(result_df, run_sql(HOST_QUALITY_RULES_SQL, sample_dir))
