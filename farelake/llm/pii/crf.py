"""A linear-chain conditional random field (CRF) over BIO tags.

Tag 0 is the outside tag. Entity type k has begin tag 2k + 1 and inside tag 2k + 2. A path's score
is the sum of its emission and transition scores, with an outside tag before and after the text.
"""

from collections.abc import Iterator

import numpy as np

OUTSIDE_TAG = 0
_FORBIDDEN_TRANSITION_SCORE = -1e4


def initial_transitions(num_entity_types: int) -> np.ndarray:
    """Return a [from, to] transition matrix that scores valid BIO moves 0 and forbids the rest."""
    transitions = np.zeros((2 * num_entity_types + 1,) * 2, np.float32)
    for inside_tag in range(2, len(transitions), 2):
        transitions[:, inside_tag] = _FORBIDDEN_TRANSITION_SCORE
        transitions[inside_tag - 1 : inside_tag + 1, inside_tag] = 0
    return transitions


def loss_with_gradient(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood and its gradients for `scores` and `transitions`.

    `scores` has shape [time, tag, window] and `tags` has shape [time, window]. Uses the
    forward-backward algorithm, rescaled at each step.
    """
    length, num_tags, num_windows = scores.shape
    shifted_scores = (scores - scores.max(axis=1, keepdims=True)).astype(np.float64)
    outside = np.broadcast_to(
        np.eye(num_tags)[OUTSIDE_TAG, :, None], (1, num_tags, num_windows)
    )
    exp_scores = np.concatenate([outside, np.exp(shifted_scores), outside])
    exp_transitions = np.exp(transitions.astype(np.float64))

    forward = exp_scores.copy()
    scale = np.ones((length + 2, 1, num_windows))
    for time in range(1, length + 2):
        forward[time] *= exp_transitions.T @ forward[time - 1]
        scale[time] = forward[time].sum(axis=0)
        forward[time] /= scale[time]
    backward = np.ones_like(exp_scores)
    weighted_backward = exp_scores / scale
    for time in range(length + 1, 0, -1):
        weighted_backward[time] *= backward[time]
        backward[time - 1] = exp_transitions @ weighted_backward[time]

    one_hot = (
        np.pad(tags, ((1, 1), (0, 0)))[:, None] == np.arange(num_tags)[:, None]
    ).astype(np.float64)
    observed_counts = (one_hot[:-1] @ one_hot[1:].mT).sum(axis=0)
    expected_counts = exp_transitions * (forward[:-1] @ weighted_backward[1:].mT).sum(
        axis=0
    )
    loss = (
        np.log(scale).sum()
        - (one_hot[1:-1] * shifted_scores).sum()
        - (observed_counts * transitions).sum()
    )
    grad_scores = (forward * backward - one_hot)[1:-1].astype(scores.dtype)
    return float(loss), grad_scores, expected_counts - observed_counts


def local_gradient(scores: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Return the gradient of an auxiliary per-character softmax cross-entropy loss.

    The CRF likelihood alone leaves inside-tag scores high in ordinary text, since no path can reach
    them there. Adding this loss keeps `max_gain_over_outside` low, so `find_candidate_ranges`
    selects only a small part of each text.
    """
    exp_scores = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30))
    one_hot = tags[:, None] == np.arange(scores.shape[1])[:, None]
    return exp_scores / exp_scores.sum(axis=1, keepdims=True) - one_hot


def decode_spans(
    scores: np.ndarray, transitions: np.ndarray
) -> Iterator[tuple[int, int, int, float]]:
    """Yield (entity type, start, end, margin) for each span on a text's Viterbi path.

    The margin is the score gained over tagging the span as outside. `scores` has shape [time, tag].
    """
    path = viterbi_decode(scores, transitions)
    padded_path = np.pad(path, 1)
    margins = (
        transitions[padded_path[:-1], padded_path[1:]]
        - transitions[OUTSIDE_TAG, OUTSIDE_TAG]
    )
    margins[:-1] += scores[np.arange(len(path)), path] - scores[:, OUTSIDE_TAG]
    # A span ends at the next outside or begin tag.
    ends = np.flatnonzero((padded_path[1:] == OUTSIDE_TAG) | (padded_path[1:] % 2 == 1))
    for start in np.flatnonzero(path % 2).tolist():
        end = int(ends[np.searchsorted(ends, start, "right")])
        yield int(path[start]) // 2, start, end, float(margins[start : end + 1].sum())


def viterbi_decode(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the highest-scoring (Viterbi) tag path for `scores` of shape [time, tag]."""
    best_scores = np.empty(scores.shape)
    incoming_scores = transitions[OUTSIDE_TAG].astype(np.float64)
    for time, emissions in enumerate(scores):
        best_scores[time] = incoming_scores + emissions
        incoming_scores = (best_scores[time, :, None] + transitions).max(axis=0)
    path = np.empty(len(scores), np.int64)
    tag = OUTSIDE_TAG
    for time in reversed(range(len(scores))):
        path[time] = tag = (best_scores[time] + transitions[:, tag]).argmax()
    return path


def max_gain_over_outside(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the maximum score gain of any entity tag over outside, per time step and window."""
    transition_gains = (
        transitions[:, 1:].max(axis=0)[:, None] - transitions[OUTSIDE_TAG, OUTSIDE_TAG]
    )
    return np.stack(
        [
            (emissions[1:] + transition_gains).max(axis=0) - emissions[OUTSIDE_TAG]
            for emissions in scores
        ]
    )


def find_candidate_ranges(gains: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the (start, end) ranges where a text's Viterbi path may contain entity tags.

    A run of entity tags can be on the best path only if its total `max_gain_over_outside` is
    positive. All other positions are outside, so decoding only these ranges gives the same path.
    """
    exit_gain = (
        transitions[1:, OUTSIDE_TAG].max() - transitions[OUTSIDE_TAG, OUTSIDE_TAG]
    )
    if not len(gains) or gains.max() < min(0, -exit_gain):
        return np.empty((0, 2), np.int64)
    prefix_sums = np.concatenate([[0], np.cumsum(gains, dtype=np.float64)])
    suffix_max = np.maximum.accumulate(prefix_sums[::-1])[::-1]
    is_candidate = (
        suffix_max[1:] - np.minimum.accumulate(prefix_sums)[:-1] + exit_gain >= 0
    )
    return np.flatnonzero(np.diff(is_candidate, prepend=False, append=False)).reshape(
        -1, 2
    )
