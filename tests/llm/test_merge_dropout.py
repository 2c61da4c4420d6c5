import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from farelake.llm import merge_dropout
from farelake.llm.merge_dropout import decode_ids, encode_documents
from farelake.llm.queries import dropout_pieces
from farelake.llm.vocabularies import SENTENCEPIECE_BPE, vocabulary_path
from tests.comparison import count_row_occurrences, collect_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    rows_of,
    with_conflicting_columns,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    "  leading and trailing  ",
    "<s> <unk> <0x41> 12345 ﬁ 漢字かな 𠀀",
    "x" + " " * 150 + "=" * 99 + "theretherein" * 30,
    "Internationalization considerations for tokenizers.",
]


@pytest.fixture(scope="module")
def model() -> str:
    return vocabulary_path(SENTENCEPIECE_BPE)


def encode_texts(spark, model_path: str, texts=TEXTS, **options) -> list[list[int]]:
    ids_by_doc = collect_by_id(
        encode_documents(
            with_conflicting_columns(documents(spark, texts)), model_path, **options
        ),
        "ids",
    )
    return [ids_by_doc[doc_id] for doc_id in range(len(texts))]


def test_zero_dropout_matches_sentencepiece(spark, model):
    expected = SentencePieceProcessor(model_file=model).encode(
        [text or "" for text in TEXTS]
    )
    assert encode_texts(spark, model, dropout=0) == expected


@pytest.mark.parametrize("dropout", [0.1, 0.6, 1])
def test_encoding_round_trips_with_dropout(spark, model, dropout):
    texts = [*TEXTS, "a ▁literal▁ mark"]
    encoded_df = encode_documents(documents(spark, texts), model, dropout)
    processor = SentencePieceProcessor(model_file=model)
    for row in collect_records(
        encoded_df.withColumn("decoded", decode_ids(col("ids"), model))
    ):
        assert row["decoded"] == processor.decode(row["ids"]) == (row["text"] or "")


def test_segmentation_is_determined_by_seed_and_doc_id(spark, model):
    first_ids, second_ids = encode_texts(spark, model, [prose(1)] * 2)
    assert first_ids != second_ids and [first_ids] != encode_texts(
        spark, model, [prose(1)], seed=1
    )
    reordered_df = rows_of(
        spark, [(None, prose(2), None), (0, prose(1), "s"), (0, prose(1), "s")]
    )
    reencoded_rows = collect_records(encode_documents(reordered_df.coalesce(1), model))
    assert [row["ids"] for row in reencoded_rows if row["doc_id"] == 0] == [
        first_ids
    ] * 2


def test_merge_skip_rate_matches_dropout(spark, model):
    [ids] = encode_texts(spark, model, [" ".join(["a"] * 20_000)], dropout=0.3)
    assert len(ids) / 20_000 - 1 == pytest.approx(0.3, abs=0.015)


def test_vectorized_and_heap_encoders_skip_same_merges(spark, model, monkeypatch):
    texts = [prose(seed) for seed in range(5)] + TEXTS[-4:]
    vectorized_ids = encode_texts(spark, model, texts, dropout=0.3)
    monkeypatch.setattr(merge_dropout, "_WIDTHS", (1,))
    assert encode_texts(spark, model, texts, dropout=0.3) == vectorized_ids


def test_decode_handles_null_special_and_invalid_ids(spark, model):
    processor = SentencePieceProcessor(model_file=model)
    word_ids = processor.encode("word")
    invalid_byte_id = processor.piece_to_id("<0xFF>")
    id_lists = [None, [], [1, None, *word_ids, -5, 10**6, 0, 2], [invalid_byte_id]]
    ids_df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id int, ids array<int>"
    )
    decoded = collect_by_id(
        ids_df.withColumn("text", decode_ids(col("ids"), model)), "text"
    )
    assert decoded == {0: None, 1: "", 2: "word", 3: "\ufffd"}


def test_accepts_empty_input_and_rejects_invalid_dropout(spark, model):
    assert encode_texts(spark, model, []) == []
    with pytest.raises(ValueError, match="dropout"):
        encode_texts(spark, model, dropout=2)


def test_query_round_trips_all_sample_documents(spark, sample_dir):
    doc_count = spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    assert count_row_occurrences(
        dropout_pieces(spark, sample_dir).select("round_trip")
    ) == {(True,): doc_count}
