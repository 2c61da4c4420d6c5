"""Tests for the corpus pipeline. The email address in the test documents is synthetic."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from farelake.llm.vocabularies import BYTE_BPE, vocabulary_path
from tests.builders import make_dataframe
from tests.comparison import count_row_occurrences, collect_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    rows_of,
    with_conflicting_columns,
)

STAGES = dict(corpus_pipeline.STAGES)
LABEL_SCHEMA = "doc_id bigint, quality int"

pytestmark = pytest.mark.concurrent


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    clean_texts = [prose(n) for n in range(30)]
    spam_texts = [prose(n).replace(" ", "$$$ ") for n in range(30, 36)]
    pii_text = f"{prose(40)} kim@example.org {prose(41)}"
    texts = [
        *clean_texts,
        *spam_texts,
        pii_text,
        clean_texts[3],
        "too short",
        "again " * 90,
        None,
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(doc_id, int(doc_id < 30)) for doc_id in range(10, 34)]
    make_dataframe(spark, LABEL_SCHEMA, labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    pieces = collect_records(corpus_pipeline.run(spark, str(tmp_path)).sort("start"))
    ids_by_doc = {piece["doc_id"]: [] for piece in pieces}
    for piece in pieces:
        ids_by_doc[piece["doc_id"]] += np.frombuffer(piece["ids"], "<u4").tolist()
    tokenizer = Tokenizer.from_file(vocabulary_path(BYTE_BPE))
    masked_text = pii_text.replace("kim@example.org", "[EMAIL]")
    decoded = {doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()}
    assert decoded == dict(enumerate(clean_texts)) | {36: masked_text}


@pytest.mark.parametrize(
    "name, staying",
    [
        ("quality_rules", [10, 20, 20, None]),
        ("quality_classifier", [*range(11), 20, 20, None, None]),
        ("near_dedup", [0, *range(3, 11), 20, None]),
        ("pii", [*range(11), 20, 20, None, None]),
        ("packing", [*range(11), 20, 20, None, None]),
    ],
)
def test_stage_handles_edge_case_rows_and_extra_columns(spark, tmp_path, name, staying):
    make_dataframe(spark, LABEL_SCHEMA, [(20, 1), (None, None)]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, prose(1)),
        (20, prose(1)),
        (None, prose(2)),
        (None, None),
    ]
    docs_df = with_conflicting_columns(rows_of(spark, ((*row, None) for row in rows)))
    result_df = STAGES[name](spark, docs_df, str(tmp_path))
    if name == "packing":
        result_df = result_df.filter("start = 0")
    else:
        assert result_df.dtypes == docs_df.dtypes
    assert count_row_occurrences(result_df.select("doc_id")) == {
        (doc_id,): staying.count(doc_id) for doc_id in staying
    }


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    make_dataframe(spark, LABEL_SCHEMA, []).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
