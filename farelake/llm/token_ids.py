"""Batch text tokenization with a cache, so that each distinct word is tokenized only once."""

import re
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from farelake.llm.batches import lengths_to_offsets, slices

_MAX_CACHE_BYTES = 24 << 20
# The tokenizer's memory usage is about 100 times the size of its input text.
_BYTES_PER_CALL = 32 << 10
# UTF-8 lead bytes of all whitespace characters.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_WORD_TERMINATORS = b".,;:!?\n"
_LATIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# A byte-level vocabulary maps each unprintable byte to a code point starting at U+0100.
_UNPRINTABLE_BYTES = (*range(0x21), *range(0x7F, 0xA1), 0xAD)
_BYTE_TO_UNICODE = {byte: 0x100 + n for n, byte in enumerate(_UNPRINTABLE_BYTES)}


class TokenEncoder:
    """Caching encoder that produces the same IDs as a `tokenizers` file, adding no special tokens.

    Byte-level tokens never cross the space before a word or a letter-to-punctuation boundary, so
    texts are split at these boundaries and the IDs of each piece are cached. Other tokenizer types
    receive whole texts.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _can_split_at_words(self._tokenizer)
        self.id_type = np.dtype(
            "<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        )
        self.forget()

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the token IDs of each UTF-8 text."""
        data = b"".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._by_words:
            is_boundary[_find_word_boundaries(np.frombuffer(data, np.uint8))] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        ids_per_word = self._ids_of(words.dictionary).take(words.indices)
        token_offsets = ids_per_word.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return np.split(ids_per_word.values.to_numpy(), token_offsets[1:])[:-1]

    def forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.from_numpy_dtype(self.id_type)))

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self.forget()
        cache_indices = np.array(pc.index_in(words, self._words).fill_null(-1))
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        new_ids = (
            self._tokenized(new_words[batch].to_pylist())
            for batch in slices(new_words, _BYTES_PER_CALL)
        )
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_indices)

    def _tokenized(self, words: list[bytes]) -> pa.Array:
        model_tokenize = self._tokenizer.model.tokenize

        def encode_word(word: bytes) -> list[int]:
            text = word.decode(errors="replace")
            # Plain words can skip pre-tokenization, which is most of the tokenizer's work.
            if self._by_words and _LATIN_WORD_PATTERN.fullmatch(text):
                byte_level_text = word.decode("latin-1").translate(_BYTE_TO_UNICODE)
                return [token.id for token in model_tokenize(byte_level_text)]
            return self._tokenizer.encode(text, add_special_tokens=False).ids

        ids_per_word = [encode_word(word) for word in words]
        flat_ids = np.fromiter(chain.from_iterable(ids_per_word), self.id_type)
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets([len(ids) for ids in ids_per_word]), flat_ids
        )


def _can_split_at_words(tokenizer: Tokenizer) -> bool:
    """Check for a byte-level tokenizer whose special tokens are angle-bracketed and never split."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            re.fullmatch(r"<[\w|/]+>", token.content) and not token.rstrip
            for token in added_tokens
        )
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return byte offsets of word starts (at a leading space or after a lone newline) and ends."""

    def is_in(values: np.ndarray, byte_set: bytes) -> np.ndarray:
        return np.isin(np.arange(256), list(byte_set)).take(values)

    positions = np.flatnonzero(data[1:-1] <= max(_WORD_TERMINATORS)) + 1
    before, current, after = (data[positions + offset] for offset in (-1, 0, 1))
    letters = string.ascii_letters.encode()
    is_leading_space = (current == ord(" ")) & ~is_in(
        after, _WHITESPACE_LEAD_BYTES + b"<"
    )
    is_word_end = is_in(before, letters) & is_in(current, _WORD_TERMINATORS)
    is_line_break = (
        is_in(before, letters + b".!?") & (current == ord("\n")) & is_in(after, letters)
    )
    return np.concatenate(
        [positions[is_leading_space | is_word_end], positions[is_line_break] + 1]
    )
