import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from farelake.llm.packing import (
    assemble_sequences,
    first_fit_decreasing,
    pack_documents,
)
from farelake.llm.queries import packed_pieces
from farelake.llm.token_ids import TokenEncoder
from farelake.llm.vocabularies import BYTE_BPE, vocabulary_path
from tests.comparison import count_row_occurrences, collect_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    rows_of,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return vocabulary_path(BYTE_BPE)


def encode_texts(path: str, texts) -> list[list[int]]:
    encodings = Tokenizer.from_file(path).encode_batch(
        list(texts), add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def get_sequence_lengths(pieces: list[dict]) -> list[int]:
    """Return each sequence's token count, asserting that its pieces are contiguous and non-empty."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]] and piece["length"] > 0
        lengths[piece["sequence_id"]] += piece["length"]
    return list(lengths.values())


@pytest.mark.parametrize("file_name", [BYTE_BPE, "word_bpe_49k.json"])
def test_word_cache_does_not_change_token_ids(file_name):
    rng = random.Random(1)
    path = vocabulary_path(file_name)
    fragments = [
        *"    \n\n\t,\x1c\x85\u00a0\u2003\u3000'.<7é漢🚕",
        "'s",
        "word",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(6000)]
    encoder = TokenEncoder(path)
    for batch in (texts[:3000], texts[3000:], [""], []):
        actual = encoder.encode([text.encode() for text in batch])
        assert [ids.tolist() for ids in actual] == encode_texts(path, batch)


def test_first_fit_decreasing_matches_linear_scan():
    rng = random.Random(2)
    for count in (0, 1, 2, 5, 64, 300):
        lengths, free_space, expected = (
            [rng.randint(1, 50) for _ in range(count)],
            [50] * count,
            [],
        )
        for item in sorted(range(count), key=lambda item: -lengths[item]):
            bin_index = next(
                i for i, space in enumerate(free_space) if space >= lengths[item]
            )
            expected.append(
                (item, 0, lengths[item], bin_index, 50 - free_space[bin_index])
            )
            free_space[bin_index] -= lengths[item]
        assert list(first_fit_decreasing(lengths, 50)) == expected


def test_splits_items_only_as_needed_to_meet_max_padding():
    placements = list(first_fit_decreasing([60] * 100, 100, max_padding=0.2))
    assert len({bin_index for *_, bin_index, _ in placements}) == 75
    assert Counter(length for _, _, length, _, _ in placements) == {
        60: 75,
        40: 25,
        20: 25,
    }


def test_pieces_reconstruct_edge_case_documents(spark, vocabulary):
    texts = EDGE_CASE_TEXTS + [prose(1, 9)] * 50 + [prose(n, n) for n in range(60)]
    docs_df = with_conflicting_columns(documents(spark, texts))
    options = {"capacity": 64, "group_bytes": 50_000}
    pieces = collect_records(pack_documents(docs_df, vocabulary, **options))
    ids_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        assert piece["start"] == len(ids_by_doc[piece["doc_id"]])
        ids_by_doc[piece["doc_id"]] += np.frombuffer(piece["ids"], "<u4").tolist()
    expected = encode_texts(vocabulary, (text or "" for text in texts))
    assert ids_by_doc == {doc_id: [*ids, 0] for doc_id, ids in enumerate(expected)}
    assert max(get_sequence_lengths(pieces)) == 64

    group_sizes = Counter(piece["sequence_id"] >> 32 for piece in pieces)
    assert len(group_sizes) > 3 and max(group_sizes.values()) < 1.3 * min(
        group_sizes.values()
    )
    repartitioned_pieces_df = pack_documents(
        docs_df.repartition(2), vocabulary, **options
    )
    assert count_row_occurrences(repartitioned_pieces_df) == Counter(
        tuple(piece.values()) for piece in pieces
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, vocabulary):
    pieces_df = pack_documents(
        rows_of(spark, [(1, "a", "s")] * 2 + [(None, None, None)]), vocabulary
    )
    assert set(count_row_occurrences(pieces_df, "doc_id", "length", "offset")) == {
        (1, 2, 0),
        (1, 2, 2),
        (None, 1, 4),
    }
    assert pack_documents(documents(spark, []), vocabulary).isEmpty()


def test_distributes_heavily_duplicated_row_across_all_groups(spark, vocabulary):
    docs_df = rows_of(spark, [(None, "same", None)] * 1500)
    pieces = collect_records(pack_documents(docs_df, vocabulary, group_bytes=20_400))
    group_sizes = Counter(piece["sequence_id"] >> 32 for piece in pieces)
    assert len(group_sizes) == 5 and max(group_sizes.values()) < 360


def test_pads_sequences_unless_length_is_power_of_two(spark, vocabulary):
    docs_df = documents(spark, ["a b c", "a b c", ""])
    sequences_df = assemble_sequences(
        pack_documents(docs_df, vocabulary, 6), capacity=6, pad_id=9
    )
    [ids] = encode_texts(vocabulary, ["a b c"])
    actual = [
        (np.frombuffer(row["ids"], "<u4").tolist(), row["piece_lengths"])
        for row in collect_records(sequences_df.sort("sequence_id"))
    ]
    assert actual == [([*ids, 0, 0, 9], [4, 1]), ([*ids, 0], [4])]


def test_query_packs_sample_with_under_one_percent_padding(
    spark, sample_dir, vocabulary
):
    texts = collect_by_id(spark.read.parquet(f"{sample_dir}/documents.parquet"), "text")
    ids_by_doc = {
        doc_id: np.array([*ids, 0], "<u4")
        for doc_id, ids in zip(texts, encode_texts(vocabulary, texts.values()))
    }
    pieces = collect_records(packed_pieces(spark, sample_dir))
    for piece in pieces:
        ids = ids_by_doc[piece["doc_id"]]
        assert piece["doc_tokens"] == len(ids)
        assert piece["ids_crc32"] == zlib.crc32(
            ids[piece["start"] :][: piece["length"]]
        )
    sequence_lengths = get_sequence_lengths(pieces)
    assert (
        sum(sequence_lengths)
        == sum(map(len, ids_by_doc.values()))
        > 0.99 * 1024 * len(sequence_lengths)
    )
    assert max(sequence_lengths) == 1024
