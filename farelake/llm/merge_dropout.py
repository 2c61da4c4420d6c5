"""SentencePiece BPE encoding with seeded merge dropout (Provilkov et al., 2020), and decoding.

A text starts as single characters. A priority queue holds every adjacent pair that forms a
vocabulary piece, ordered by merge rank and then by position. Each popped candidate is either merged
or permanently dropped, based on a hash of the document key, its position and its piece id. Every
resulting segmentation represents the same text, so decoding is lossless.
"""

import heapq
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, xxhash64
from sentencepiece import SentencePieceProcessor

from farelake.llm.batches import code_points, map_slices, lengths_to_offsets
from farelake.llm.columns import sanitize_text

_SPACE_MARKER = "▁"
_NO_PIECE, _MERGED_AWAY = -1, -2
_NO_MERGE = np.iinfo(np.int32).max
# Runs up to these lengths are merged in vectorised batches. Longer runs each use their own heap.
_WIDTHS = (2, 4, 6, 8, 12, 16, 32, 64)
_RUNS_PER_BATCH = 1 << 14
_PROBE_TEXT = " A  ﬁne\ttest, déjà \U0001f9ed tokenised "


def encode_documents(
    docs: DataFrame,
    model_path: str,
    dropout: float = 0.1,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add an `ids` column with the piece ids of each full text, replacing any existing `ids`.

    Each merge is dropped with probability `dropout`. The randomness depends only on `seed` and the
    row id, so task retries are deterministic and a different seed produces a new epoch. Without
    dropout the ids match SentencePiece's, except that a literal U+2581 is encoded as bytes so that
    it round-trips.

    Null or empty text produces no ids. A null row id is hashed like any other key, duplicate rows
    get identical ids, and empty input produces empty output.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must be between 0 and 1")
    encode = partial(_encode, Vocabulary.load(model_path), dropout)
    key = xxhash64(lit(seed), id_column)
    return docs.withColumn(
        "ids", map_slices(encode, "array<int>", sanitize_text(text_column), key)
    )


def decode_ids(ids: Column, model_path: str) -> Column:
    """Decode arrays of piece ids to text. A null array decodes to null.

    Control, null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    piece_bytes = _build_piece_bytes(SentencePieceProcessor(model_file=model_path))
    return map_slices(partial(_decode, piece_bytes), "string", ids)


@dataclass(frozen=True)
class Vocabulary:
    """BPE lookup tables. `ranks` and `merged` end with a sentinel for pairs that cannot merge."""

    piece_of_character: np.ndarray
    piece_of_byte: np.ndarray
    inner_neighbours: pd.Index
    pairs: pd.Index
    ranks: np.ndarray
    merged: np.ndarray

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a BPE model. Lossless encoding requires byte fallback and no normalisation."""
        model = SentencePieceProcessor(model_file=path)
        pieces = {
            piece_bytes.decode(): piece
            for piece, piece_bytes in enumerate(_build_piece_bytes(model).to_pylist())
            if piece_bytes and not model.is_byte(piece)
        }
        characters = {
            ord(text): piece for text, piece in pieces.items() if len(text) == 1
        }
        piece_of_character = np.full(max(characters) + 2, _NO_PIECE, np.int32)
        piece_of_character[list(characters)] = list(characters.values())

        def get_pair_key(left: str, right: str) -> int | None:
            return (
                pieces[left] << 32 | pieces[right]
                if {left, right} <= pieces.keys()
                else None
            )

        splits = [(text, pos) for text in pieces for pos in range(1, len(text))]
        neighbours = {
            get_pair_key(text[pos - 1], text[pos]) for text, pos in splits
        } - {None}
        merges = {
            get_pair_key(text[:pos], text[pos:]): pieces[text] for text, pos in splits
        }
        merges.pop(None, None)
        merged = list(merges.values())
        ranks = np.unique(
            [-model.get_score(piece) for piece in merged], return_inverse=True
        )[1]
        vocabulary = cls(
            piece_of_character,
            np.array(
                [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
            ),
            pd.Index(sorted(neighbours)),
            pd.Index(list(merges)),
            np.array([*ranks, _NO_MERGE], np.int32),
            np.array([*merged, _NO_PIECE], np.int32),
        )
        probe_ids = _encode(vocabulary, 0.0, pa.array([_PROBE_TEXT]), pa.array([0]))
        if probe_ids.to_pylist() != [model.encode(_PROBE_TEXT)]:
            raise ValueError(
                f"{path} is not a BPE model with byte fallback and no normalisation"
            )
        return vocabulary

    def pair_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's index in `pairs`, or -1 if the two pieces cannot merge."""
        return self.pairs.get_indexer(_pair_keys(left, right))


class _Segmentation:
    """Piece ids of concatenated texts, each stored at the position of its first character."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        pieces: np.ndarray,
        keys: np.ndarray,
        dropout: float,
    ):
        self.pieces = pieces
        self._vocabulary = vocabulary
        self._keys = keys
        self._skip_below = int(dropout * 2**32)

    def merge_runs(self, starts: np.ndarray, lengths: np.ndarray) -> None:
        """Apply BPE merges to each run of characters until no candidates remain."""
        for prev_width, width in zip((1, *_WIDTHS), _WIDTHS):
            bucket_runs = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            for batch_start in range(0, len(bucket_runs), _RUNS_PER_BATCH):
                runs = bucket_runs[batch_start : batch_start + _RUNS_PER_BATCH]
                self._merge_in_step(starts[runs], lengths[runs], width)
        for run in np.flatnonzero(lengths > _WIDTHS[-1]):
            self._merge_by_heap(int(starts[run]), int(lengths[run]))

    def _goes_ahead(self, positions: np.ndarray, merged: np.ndarray) -> np.ndarray:
        return (
            _splitmix64_mix(self._keys[positions] + merged.astype(np.uint64)) >> 32
            >= self._skip_below
        )

    def _merge_in_step(
        self, starts: np.ndarray, lengths: np.ndarray, width: int
    ) -> None:
        """Merge a batch of runs with vectorised steps, using a sentinel-terminated row per run."""
        vocabulary = self._vocabulary
        columns = np.arange(width + 1)
        positions = (starts[:, None] + columns).ravel()
        occupied = np.flatnonzero(columns < lengths[:, None])
        cells = np.full(len(positions), _NO_PIECE, np.int32)
        cells[occupied] = self.pieces[positions[occupied]]
        prev_index = np.arange(-1, len(cells) - 1)
        next_index = np.arange(1, len(cells) + 1)
        merge_ranks = np.full(len(cells), _NO_MERGE, np.int32)
        merged_ids = np.empty_like(cells)

        def update_candidates(left: np.ndarray) -> None:
            pair = vocabulary.pair_of(cells[left], cells[next_index[left]])
            merge_ranks[left], merged_ids[left] = (
                vocabulary.ranks[pair],
                vocabulary.merged[pair],
            )

        update_candidates(occupied)
        rows = np.arange(len(starts))
        while len(rows):
            left = rows * len(columns) + merge_ranks.reshape(-1, len(columns)).take(
                rows, 0
            ).argmin(1)
            pending = merge_ranks[left] != _NO_MERGE
            rows, left = rows[pending], left[pending]
            merge_ranks[left] = _NO_MERGE
            left = left[self._goes_ahead(positions[left], merged_ids[left])]
            right = next_index[left]
            cells[left], cells[right], merge_ranks[right] = (
                merged_ids[left],
                _MERGED_AWAY,
                _NO_MERGE,
            )
            next_index[left] = next_index[right]
            prev_index[next_index[left]] = left
            previous = prev_index[left]
            update_candidates(np.concatenate([left, previous[cells[previous] >= 0]]))
        self.pieces[positions[occupied]] = cells[occupied]

    def _merge_by_heap(self, start: int, length: int) -> None:
        vocabulary = self._vocabulary
        cells = [*self.pieces[start : start + length].tolist(), _NO_PIECE]
        prev_index = list(range(-1, length))
        next_index = list(range(1, length + 2))
        heap: list[tuple[int, int, int, int, int]] = []

        def push_candidate(left: int) -> None:
            if (
                left >= 0
                and (key := cells[left] << 32 | cells[next_index[left]])
                in vocabulary.pairs
            ):
                pair = vocabulary.pairs.get_loc(key)
                rank = int(vocabulary.ranks[pair])
                heapq.heappush(
                    heap, (rank, left, cells[left], cells[next_index[left]], pair)
                )

        for left in range(length):
            push_candidate(left)
        while heap:
            _, left, left_piece, right_piece, pair = heapq.heappop(heap)
            right = next_index[left]
            merged = vocabulary.merged[pair : pair + 1]
            is_valid = cells[left] == left_piece and cells[right] == right_piece
            if is_valid and self._goes_ahead(np.array([start + left]), merged)[0]:
                cells[left], cells[right] = int(merged[0]), _MERGED_AWAY
                next_index[left] = next_index[right]
                prev_index[next_index[left]] = left
                push_candidate(prev_index[left])
                push_candidate(left)
        self.pieces[start : start + length] = cells[:-1]


def _encode(
    vocabulary: Vocabulary, dropout: float, texts: pa.Array, keys: pa.Array
) -> pa.Array:
    prefixed_texts = [text and " " + text for text in texts.to_pylist()]
    offsets = lengths_to_offsets([len(text) for text in prefixed_texts])
    characters = code_points("".join(prefixed_texts))
    pieces = vocabulary.piece_of_character.take(characters, mode="clip")

    # Characters that are never adjacent within a piece cannot merge, so split runs between them.
    is_boundary = np.ones(len(pieces) + 1, bool)
    is_boundary[1:-1] = (
        vocabulary.inner_neighbours.get_indexer(_pair_keys(pieces[:-1], pieces[1:])) < 0
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)

    # A character's key is the document key plus its offset in the document, shifted left 32 bits.
    base_keys = np.repeat(keys.to_numpy() - (offsets[:-1] << 32), np.diff(offsets))
    character_keys = (base_keys + (np.arange(len(pieces)) << 32)).view(np.uint64)
    segmentation = _Segmentation(vocabulary, pieces, character_keys, dropout)
    segmentation.merge_runs(boundaries[:-1], np.diff(boundaries))
    return _build_id_lists(vocabulary, segmentation.pieces, characters, offsets)


def _build_id_lists(
    vocabulary: Vocabulary,
    pieces: np.ndarray,
    characters: np.ndarray,
    offsets: np.ndarray,
) -> pa.Array:
    """Return each text's final piece ids, using byte fallback for out-of-vocabulary characters."""
    unknown = np.flatnonzero(pieces == _NO_PIECE)
    counts = (pieces != _MERGED_AWAY).astype(np.int64)
    counts[unknown] = 1 + np.searchsorted(
        [0x80, 0x800, 0x10000], characters[unknown], "right"
    )
    ids = np.repeat(pieces, counts)
    fallback_bytes = characters[unknown].tobytes().decode("utf-32-le").encode()
    ids[ids == _NO_PIECE] = vocabulary.piece_of_byte[
        np.frombuffer(fallback_bytes, np.uint8)
    ]
    return pa.ListArray.from_arrays(lengths_to_offsets(counts)[offsets], ids)


def _decode(spellings: pa.Array, lists: pa.Array) -> list[str | None]:
    ids = lists.flatten().fill_null(-1).to_numpy()
    piece_bytes = spellings.take(
        pa.array(ids, mask=(ids < 0) | (ids >= len(spellings)))
    ).fill_null(b"")
    offsets = lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())
    texts = pc.binary_join(
        pa.ListArray.from_arrays(offsets, piece_bytes, mask=lists.is_null()), b""
    )
    return [
        None if text is None else text.decode(errors="replace").removeprefix(" ")
        for text in texts.to_pylist()
    ]


def _build_piece_bytes(model: SentencePieceProcessor) -> pa.Array:
    """Return the decoded bytes of every piece, indexed by piece id."""

    def decode_piece(piece: int) -> bytes:
        if model.is_byte(piece):
            return bytes([int(model.id_to_piece(piece).strip("<>"), 16)])
        if model.is_control(piece) or model.is_unknown(piece) or model.is_unused(piece):
            return b""
        return model.id_to_piece(piece).replace(_SPACE_MARKER, " ").encode()

    return pa.array(
        [decode_piece(piece) for piece in range(model.vocab_size())], pa.binary()
    )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, so that every output bit depends on every input bit."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
