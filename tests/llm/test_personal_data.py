"""Tests for PII detection and masking. All addresses, numbers and keys are synthetic."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from farelake.llm.pii import crf, lstm
from farelake.llm.pii.examples import generate_synthetic_examples
from farelake.llm.pii.patterns import BASE_KINDS, Span, find_base_spans
from farelake.llm.pii.scan import (
    default_tagger,
    detect_pii,
    mask_pii,
    train_tagger,
)
from farelake.llm.queries import personal_data
from tests.comparison import count_row_occurrences, get_executed_plan, collect_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    rows_of,
    with_conflicting_columns,
)


def find_expected_spans(text: str) -> list[Span]:
    def extract_digits(candidate: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", candidate)]

    def passes_luhn_check(candidate: str) -> bool:
        weighted = (
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(candidate)))
        )
        return sum(x - 9 * (x > 9) for x in weighted) % 10 == 0

    rules_by_kind = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda x: all(int(octet) <= 255 for octet in x.split(".")),
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda x: 14 <= len(extract_digits(x)) <= 19 and passes_luhn_check(x),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda x: 10 <= len(extract_digits(x)) <= 15,
        ),
    }
    spans = [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in rules_by_kind.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span.start)


def test_base_spans_match_reference_regexes():
    rng, seen_kinds = random.Random(1), set()
    fragments = [
        *"@@...-+_ é(٣a",
        "b.c",
        "0255",
        "256",
        "1.",
        "2.3",
        "4111",
        "11111111",
        "+1",
        "00",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(16)))
        assert find_base_spans(text) == find_expected_spans(text), text
        seen_kinds.update(span.kind for span in find_base_spans(text))
    assert seen_kinds == set(BASE_KINDS)


@pytest.mark.parametrize("unit", ["a", "7", "@a.b ", "a@", "+1 "])
def test_patterns_run_in_linear_time_on_near_matches(unit):
    assert find_base_spans(unit * 300_000) == []


def make_random_model(num_kinds: int = 2) -> tuple[np.random.Generator, np.ndarray]:
    rng = np.random.default_rng(2)
    transitions = crf.initial_transitions(num_kinds).astype(float)
    return rng, transitions + rng.normal(size=transitions.shape)


def score_path(
    scores: np.ndarray, transitions: np.ndarray, path: tuple[int, ...]
) -> float:
    tag_pairs = itertools.pairwise([0, *path, 0])
    return scores[range(len(path)), path].sum() + sum(
        transitions[pair] for pair in tag_pairs
    )


def test_crf_loss_and_viterbi_path_match_brute_force():
    rng, transitions = make_random_model()
    scores = rng.normal(size=(4, 5))
    tags = (1, 2, 0, 3)
    path_scores = {
        p: score_path(scores, transitions, p)
        for p in itertools.product(range(5), repeat=4)
    }
    loss, _, _ = crf.loss_with_gradient(
        scores[:, :, None], transitions, np.array(tags)[:, None]
    )
    assert loss == pytest.approx(
        np.logaddexp.reduce(list(path_scores.values())) - path_scores[tags]
    )
    assert tuple(crf.viterbi_decode(scores, transitions)) == max(
        path_scores, key=path_scores.get
    )


def test_decoding_candidate_ranges_matches_full_viterbi():
    rng, transitions = make_random_model()
    scores = rng.normal(size=(3000, 5))
    scores[:, 0] += np.repeat(rng.choice([9, 9, 9, 9, 2, -2], 1000), 3)
    candidate_ranges = crf.find_candidate_ranges(
        crf.max_gain_over_outside(scores[:, :, None], transitions)[:, 0], transitions
    )
    path = np.zeros(len(scores), int)
    for start, end in candidate_ranges:
        path[start:end] = crf.viterbi_decode(scores[start:end], transitions)
    assert len(candidate_ranges) > 50 and path.any()
    assert np.array_equal(path, crf.viterbi_decode(scores, transitions))


def test_gradients_match_finite_differences():
    rng, transitions = make_random_model()
    weights = {
        k: v.astype(float) for k, v in lstm.initial_weights(4, 5, 3, 2, rng).items()
    }
    weights["transitions"] = transitions
    symbols = rng.integers(4, size=(5, 2))
    tags = np.array([[1, 2, 2, 0, 3], [0, 3, 4, 1, 0]]).T

    def compute_loss_and_gradients() -> tuple[float, dict]:
        scores, backward = lstm.compute_scores_with_gradient(weights, symbols)
        assert lstm.compute_scores(weights, symbols) == pytest.approx(scores, abs=1e-5)
        loss, scores_grad, transitions_grad = crf.loss_with_gradient(
            scores, transitions, tags
        )
        return loss, backward(scores_grad) | {"transitions": transitions_grad}

    loss, gradients = compute_loss_and_gradients()
    for name, values in weights.items():
        perturbation = 1e-7 * rng.normal(size=values.shape)
        values += perturbation
        expected = pytest.approx(np.sum(gradients[name] * perturbation), rel=1e-3)
        assert compute_loss_and_gradients()[0] - loss == expected, name
        values -= perturbation


def test_tagger_has_high_precision_and_recall_on_held_out_spans():
    examples = generate_synthetic_examples(1500, seed=77)
    predictions = default_tagger().tag([text for text, _ in examples])
    actual = {(i, span) for i, spans in enumerate(predictions) for span in spans}
    expected = {(i, span) for i, (_, spans) in enumerate(examples) for span in spans}
    assert len(actual & expected) >= 0.93 * max(len(actual), len(expected))


def test_spans_are_not_split_at_window_boundaries():
    secret = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    filler = prose(3, 200)
    offsets = range(270, 680, 7)
    predictions = default_tagger().tag(
        [f"{filler[:offset]} {secret} {filler}" for offset in offsets]
    )
    assert predictions == [
        [Span("secret", offset + 1, offset + 41)] for offset in offsets
    ]


def test_finds_no_spans_in_edge_cases_and_scans_long_text_to_end(spark):
    long_text = f"{prose(4, 40_000)} 🚕 10.0.0.1"
    detected_df = detect_pii(
        with_conflicting_columns(documents(spark, [*EDGE_CASE_TEXTS, long_text]))
    )
    spans = collect_by_id(detected_df, "spans")
    trailing_span = {
        "kind": "ip",
        "start": len(long_text) - 8,
        "end": len(long_text),
        "base": True,
    }
    assert spans == dict(enumerate([[]] * len(EDGE_CASE_TEXTS) + [[trailing_span]]))


def test_masks_base_and_additional_spans_in_duplicate_rows(spark):
    text = "Ask zoë.k@mail.example.com or kim [at] example [dot] org, on (555) 010-7788 in 2021."
    masked_text = "Ask [EMAIL] or [EMAIL], on [PHONE] in 2021."
    docs_df = rows_of(
        spark, [(1, text, "s"), (1, text, "s"), (None, None, None), (2, "", "s")]
    )
    masked_df = mask_pii(with_conflicting_columns(docs_df))
    assert masked_df.columns == with_conflicting_columns(docs_df).columns
    assert count_row_occurrences(masked_df, "doc_id", "text") == {
        (1, masked_text): 2,
        (None, None): 1,
        (2, ""): 1,
    }
    assert mask_pii(documents(spark, [])).isEmpty()


def test_replaces_invalid_utf8_bytes(spark):
    # The leading 0xFF byte is intentionally invalid UTF-8.
    docs_df = spark.sql("SELECT string(x'ff') || ' 10.0.0.1' AS text")
    assert count_row_occurrences(mask_pii(docs_df)) == {("\ufffd [IP]",): 1}


def test_tagger_learns_new_pii_kind_from_labelled_dataframe(spark):
    def make_example(seed: int) -> tuple[str, list]:
        prefix = prose(seed, 8)
        text = f"{prefix} ZX/{7919 * seed % 9000 + 1000} {prose(-seed, 8)}"
        return text, [("badge", len(prefix) + 1, len(prefix) + 8)]

    edge_case_rows = [
        (None, []),
        ("plain", None),
        ("odd", [None, ("badge", 2, 99), (None, 0, 1)]),
    ]
    schema = "text string, spans array<struct<kind string, start int, end int>>"
    labelled_df = spark.createDataFrame(
        [*map(make_example, range(200)), *edge_case_rows], schema
    )
    text, spans = make_example(999)
    assert train_tagger(labelled_df, steps=80).tag([text]) == [spans]
    with pytest.raises(ValueError, match="labelled span"):
        train_tagger(labelled_df.limit(0))


def test_query_hashes_base_spans_and_does_not_flag_clean_documents(spark, sample_dir):
    texts = collect_by_id(spark.read.parquet(f"{sample_dir}/documents.parquet"), "text")
    result_df = personal_data(spark, sample_dir)
    assert get_executed_plan(result_df).count("ArrowEvalPython") == 1
    rows = collect_records(result_df)
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]]
        base_spans = [":".join(map(str, span)) for span in find_expected_spans(text)]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert sum(row[f"n_{kind}"] for kind in BASE_KINDS) == len(base_spans)
        assert set(base_spans) <= set(row["spans"].split(","))
        assert re.search("[0-9]", text) or not row["spans"]
