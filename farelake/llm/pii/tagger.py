"""The BiLSTM-CRF tagger: training from labelled spans, and tagging texts of any length.

The network reads a text in overlapping windows. Each character takes its scores from the window
in which it has context on both sides, and one best path is then found through the whole text, so a
span that crosses windows comes out whole and no two windows can disagree.
"""

import re
import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from farelake.llm.batches import code_points, lengths_to_offsets
from farelake.llm.fitting import Adam
from farelake.llm.pii import crf, lstm
from farelake.llm.pii.patterns import Span

Example = tuple[str, Sequence[Span]]

# Non-ASCII characters map to one shared symbol for each of these Unicode categories.
_UNICODE_CATEGORIES = ("Lu", "L", "M", "N", "Z", "")
_NUM_SYMBOLS = 128 + len(_UNICODE_CATEGORIES)
_PADDING_SYMBOL = ord("\n")
_CONTEXT_SIZE = 32
_STRIDE = 320
_WINDOWS_PER_BATCH = 512
_TRAINING_WINDOW_SIZE = 96
_TRAINING_BATCH_SIZE = 32
_LEARNING_RATE = 0.03
_MAX_GRADIENT_NORM = 100.0


@dataclass(frozen=True)
class Tagger:
    """A trained model that reports spans whose log-odds versus no span are at least `min_lead`.

    Even an accurate model yields false positives over billions of characters. `required_marks`
    maps each kind to a pattern its spans must contain, such as a digit, to rule out plain words.
    """

    kinds: tuple[str, ...]
    alphabet: np.ndarray
    weights: lstm.Weights
    min_lead: float = 6.0
    required_marks: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def train(
        cls,
        examples: Sequence[Example],
        steps: int = 800,
        embedding: int = 8,
        hidden: int = 16,
        seed: int = 0,
    ) -> "Tagger":
        """Fit on random windows of the texts. Deterministic for the same examples and seed."""
        kinds = tuple(sorted({span.kind for _, spans in examples for span in spans}))
        if not kinds:
            raise ValueError("training needs at least one labelled span")
        rng = np.random.default_rng(seed)
        alphabet = _build_alphabet()
        symbols, tags = _build_training_stream(examples, kinds, alphabet)
        weights = lstm.initial_weights(
            _NUM_SYMBOLS, 2 * len(kinds) + 1, embedding, hidden, rng
        )
        weights["transitions"] = crf.initial_transitions(len(kinds))
        _init_char_class_embeddings(weights["embedding"], alphabet)
        optimiser = Adam(weights)
        timesteps = np.arange(_TRAINING_WINDOW_SIZE)[:, None]
        # A window must not start mid-span, as no valid path starts with an inside tag.
        valid_starts = np.flatnonzero((tags == crf.OUTSIDE_TAG) | (tags % 2 == 1))
        for step in range(steps):
            positions = (
                rng.choice(valid_starts, _TRAINING_BATCH_SIZE) + timesteps
            ) % len(symbols)
            learning_rate = _LEARNING_RATE * min(1, 2 * (1 - step / steps))
            optimiser.step(
                _compute_clipped_gradients(
                    weights, symbols[positions], tags[positions]
                ),
                learning_rate,
            )
        return cls(kinds, alphabet, weights)

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Predict the spans of each text, independently of the other texts in the batch."""
        offsets = _STRIDE * lengths_to_offsets(
            [-(-len(text) // _STRIDE) for text in texts]
        )
        windows = np.concatenate([self._windows(text) for text in texts])
        gains = np.empty((len(windows), _STRIDE), np.float32)
        for batch_slice, scores in self._scored(windows):
            gains[batch_slice] = crf.max_gain_over_outside(
                scores, self.weights["transitions"]
            ).T
        candidate_ranges = [
            (text_index, range_start, range_end)
            for text_index, (offset, text) in enumerate(zip(offsets, texts))
            for range_start, range_end in self._contested(
                gains.ravel()[offset : offset + len(text)]
            )
            + offset
        ]
        spans_per_text: list[list[Span]] = [[] for _ in texts]
        for text_index, kind, start, end in self._decode(windows, candidate_ranges):
            span = Span(
                kind, int(start - offsets[text_index]), int(end - offsets[text_index])
            )
            if re.search(
                self.required_marks.get(kind, ""),
                texts[text_index][span.start : span.end],
            ):
                spans_per_text[text_index].append(span)
        return spans_per_text

    def _windows(self, text: str) -> np.ndarray:
        symbols = np.full(
            len(text) + _STRIDE + 2 * _CONTEXT_SIZE, _PADDING_SYMBOL, np.uint8
        )
        self.alphabet.take(
            code_points(text), mode="clip", out=symbols[_CONTEXT_SIZE:][: len(text)]
        )
        return sliding_window_view(symbols, _STRIDE + 2 * _CONTEXT_SIZE)[
            : len(text) : _STRIDE
        ]

    def _scored(self, windows: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the slice and scores for each batch of windows, with the context trimmed off."""
        for batch_start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch_slice = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            yield batch_slice, lstm.compute_scores(
                self.weights, windows[batch_slice].T
            )[_CONTEXT_SIZE:-_CONTEXT_SIZE]

    def _contested(self, gains: np.ndarray) -> np.ndarray:
        return crf.find_candidate_ranges(gains, self.weights["transitions"])

    def _decode(
        self, windows: np.ndarray, candidate_ranges: list[tuple[int, int, int]]
    ) -> Iterator[tuple[int, str, int, int]]:
        """Decode candidate ranges. Rescoring their few windows is cheaper than caching all scores."""
        is_needed = np.zeros(len(windows), bool)
        for _, range_start, range_end in candidate_ranges:
            is_needed[range_start // _STRIDE : (range_end - 1) // _STRIDE + 1] = True
        transitions = self.weights["transitions"]
        emissions = np.empty((is_needed.sum(), _STRIDE, len(transitions)), np.float32)
        for batch_slice, scores in self._scored(windows[is_needed]):
            emissions[batch_slice] = scores.transpose(2, 0, 1)
        emissions = emissions.reshape(-1, len(transitions))
        skipped_chars = _STRIDE * np.cumsum(~is_needed)
        for text_index, range_start, range_end in candidate_ranges:
            scores = emissions[range_start - skipped_chars[range_start // _STRIDE] :][
                : range_end - range_start
            ]
            for kind_index, start, end, log_odds in crf.decode_spans(
                scores, transitions
            ):
                if log_odds >= self.min_lead:
                    yield text_index, self.kinds[
                        kind_index
                    ], range_start + start, range_start + end


def _compute_clipped_gradients(
    weights: lstm.Weights, symbols: np.ndarray, tags: np.ndarray
) -> lstm.Weights:
    scores, backward = lstm.compute_scores_with_gradient(weights, symbols)
    _, grad_scores, grad_transitions = crf.loss_with_gradient(
        scores, weights["transitions"], tags
    )
    grad_scores += crf.local_gradient(scores, tags)
    gradients = backward(grad_scores) | {"transitions": grad_transitions}
    global_norm = np.sqrt(sum(np.sum(gradient**2) for gradient in gradients.values()))
    return {
        name: values / max(1, global_norm / _MAX_GRADIENT_NORM)
        for name, values in gradients.items()
    }


def _build_alphabet() -> np.ndarray:
    """Build the symbol lookup table for BMP code points. Higher code points use the last entry."""

    def to_symbol(code_point: int) -> int:
        category = unicodedata.category(chr(code_point))
        category_symbols = (
            128 + i
            for i, prefix in enumerate(_UNICODE_CATEGORIES)
            if category.startswith(prefix)
        )
        return code_point if code_point < 128 else next(category_symbols)

    return np.array([to_symbol(code_point) for code_point in range(1 << 16)], np.uint8)


def _init_char_class_embeddings(embedding: np.ndarray, alphabet: np.ndarray) -> None:
    """Cluster the digit embeddings and the letter embeddings, so token shapes are learnt first."""
    latin1_chars = [chr(code_point) for code_point in range(256)]
    for is_member in (str.isdecimal, str.isalpha):
        class_symbols = np.unique(
            alphabet[[ord(char) for char in latin1_chars if is_member(char)]]
        )
        embedding[class_symbols] = (
            embedding[class_symbols[0]] + embedding[class_symbols] / 10
        )


def _build_training_stream(
    examples: Sequence[Example], kinds: tuple[str, ...], alphabet: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the examples, separated by newlines, and return their symbols and BIO tags."""
    stream = "".join(text + "\n" for text, _ in examples)
    tags = np.zeros(len(stream), np.uint8)
    for (text, spans), offset in zip(
        examples, lengths_to_offsets([len(text) + 1 for text, _ in examples])
    ):
        example_tags = tags[offset : offset + len(text)]
        for kind, start, end in sorted(spans, key=lambda span: span.start):
            if 0 <= start < end <= len(text) and not example_tags[start:end].any():
                example_tags[start:end] = 2 * kinds.index(kind) + 2
                example_tags[start] -= 1
    return alphabet.take(code_points(stream), mode="clip"), tags
