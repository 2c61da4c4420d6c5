"""Detect and mask PII in documents, in one pass without a shuffle."""

from bisect import bisect_right
from dataclasses import replace
from functools import cache, partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from farelake.llm.batches import map_slices
from farelake.llm.columns import sanitize_text
from farelake.llm.fitting import collect_deterministic_sample
from farelake.llm.pii.examples import REQUIRED_PATTERNS, generate_synthetic_examples
from farelake.llm.pii.patterns import Span, find_base_spans, sort_spans
from farelake.llm.pii.tagger import Tagger

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, base: boolean>>"
_NUM_SYNTHETIC_EXAMPLES = 20_000
_BYTES_PER_BATCH = 2 << 20


@cache
def default_tagger() -> Tagger:
    """Return a tagger for email, ip, card, phone, account and secret. Training takes a few seconds."""
    tagger = Tagger.train(generate_synthetic_examples(_NUM_SYNTHETIC_EXAMPLES))
    return replace(tagger, required_marks=REQUIRED_PATTERNS)


def train_tagger(
    labelled_df: DataFrame, max_examples: int = 20_000, **train_kwargs: int
) -> Tagger:
    """Train a tagger on up to `max_examples` rows of `text` and `spans` (kind, start, end).

    Rows with null text and spans with a null field are skipped. `train_kwargs` are passed to
    `Tagger.train`.
    """
    rows = collect_deterministic_sample(
        labelled_df.select("text", "spans").dropna(subset="text"), max_examples
    )

    def parse_valid_spans(spans: list | None) -> list[Span]:
        parsed_spans = (
            Span(span.kind, span.start, span.end) for span in spans or () if span
        )
        return [span for span in parsed_spans if None not in span]

    return Tagger.train(
        [(row.text, parse_valid_spans(row.spans)) for row in rows], **train_kwargs
    )


def detect_pii(
    docs: DataFrame, tagger: Tagger | None = None, text_column: str = "text"
) -> DataFrame:
    """Add or replace a `spans` column with the PII detected in each row's full text.

    Each span has kind, start, end (code points, end exclusive) and base, and spans are sorted by
    start. Base spans come from the regex patterns and are always included. A tagger span is
    included unless a base span fully contains it.

    Null or empty text has no spans. Rows are processed independently, so duplicate rows get
    identical spans and empty input gives empty output.
    """
    detect_batch = partial(_detect_spans, tagger or default_tagger())
    spans = map_slices(
        detect_batch, _SPANS_SCHEMA, sanitize_text(text_column), size=_BYTES_PER_BATCH
    )
    return docs.withColumn("spans", spans)


def mask_pii(
    docs: DataFrame, tagger: Tagger | None = None, text_column: str = "text"
) -> DataFrame:
    """Replace each span that `detect_pii` finds with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged and use the first span's placeholder. Null text stays null, and
    other columns are unchanged.
    """
    mask_batch = partial(_mask_texts, tagger or default_tagger())
    text = when(col(text_column).isNotNull(), sanitize_text(text_column))
    return docs.withColumn(
        text_column, map_slices(mask_batch, "string", text, size=_BYTES_PER_BATCH)
    )


def _detect_spans(tagger: Tagger, column: pa.Array) -> list[list[tuple]]:
    texts, spans_per_text = column.to_pylist(), []
    for text, tagger_spans in zip(texts, tagger.tag(texts)):
        base_spans = find_base_spans(text)
        extra_spans = set(_filter_uncovered_spans(tagger_spans, base_spans))
        spans_per_text.append(
            [
                (*span, span not in extra_spans)
                for span in sort_spans([*base_spans, *extra_spans])
            ]
        )
    return spans_per_text


def _filter_uncovered_spans(spans: list[Span], base_spans: list[Span]) -> list[Span]:
    starts = [span.start for span in base_spans]
    running_max_end = [0, *accumulate((span.end for span in base_spans), max)]
    return [
        span
        for span in spans
        if running_max_end[bisect_right(starts, span.start)] < span.end
    ]


def _mask_texts(tagger: Tagger, column: pa.Array) -> list[str | None]:
    masked_texts = []
    for text, spans in zip(
        column.to_pylist(), _detect_spans(tagger, column.fill_null(""))
    ):
        parts, cursor = [], 0
        for kind, start, end, _ in spans:
            if start >= cursor:
                parts += text[cursor:start], f"[{kind.upper()}]"
            cursor = max(cursor, end)
        masked_texts.append("".join(parts) + text[cursor:] if spans else text)
    return masked_texts
