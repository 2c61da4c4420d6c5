import pytest
from pyspark.sql.functions import col, when

from farelake.llm.quality_ranker import Ranker, rank_quality
from farelake.llm.queries import is_held_out, quality_scores
from tests.builders import make_dataframe
from tests.comparison import assert_same_table, count_row_occurrences, collect_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    rows_of,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, quality int"

pytestmark = pytest.mark.concurrent


def make_spammy_text(text: str) -> str:
    return text.upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def ranker(spark) -> Ranker:
    pairs = [(prose(n), make_spammy_text(prose(-n))) for n in range(40)] + [
        (None, None)
    ]
    return Ranker.from_preferences(
        make_dataframe(spark, "winner string, loser string", pairs)
    )


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    scored_df = quality_scores(spark, sample_dir)
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    confusion_matrix = count_row_occurrences(
        scored_df.filter("held_out").join(labels_df, "doc_id"), "quality", "predicted"
    )
    assert (
        confusion_matrix[0, 0] > 9 * confusion_matrix[0, 1]
        and confusion_matrix[1, 1] > 49 * confusion_matrix[1, 0]
    )

    flipped_quality = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels_df.withColumn("quality", flipped_quality).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet").drop(
        "lang", "source"
    )
    docs_df.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_table(quality_scores(spark, str(tmp_path)), scored_df)


@pytest.mark.parametrize("share, dropped", [(0, 0), (0.25, 10)])
def test_ranks_unseen_texts_and_applies_quantile_threshold(
    spark, ranker, share, dropped
):
    texts = [
        make_spammy_text(prose(n)) if n < 110 else prose(n) for n in range(100, 140)
    ]
    ranked_df = rank_quality(
        documents(spark, texts), make_dataframe(spark, LABEL_SCHEMA, []), ranker, share
    )
    assert collect_by_id(ranked_df, "kept") == {
        doc_id: doc_id >= dropped for doc_id in range(40)
    }


def test_quantile_is_exact_for_nearly_equal_merit_scores(spark, ranker):
    scaled_ranker = Ranker(tuple(weight / 1e6 for weight in ranker.weights))
    docs_df = documents(spark, map(prose, range(200)))
    ranked_rows = collect_records(
        rank_quality(
            docs_df, make_dataframe(spark, LABEL_SCHEMA, []), scaled_ranker, 0.375
        ).sort("merit")
    )
    assert [row["kept"] for row in ranked_rows] == [False] * 75 + [True] * 125
    with pytest.raises(ValueError, match="drop_share"):
        rank_quality(
            docs_df, make_dataframe(spark, LABEL_SCHEMA, []), scaled_ranker, -0.1
        )


def test_keeps_all_documents_tied_at_threshold(spark, ranker):
    docs_df = rows_of(
        spark, [(None, prose(1), None)] * 9 + [(1, make_spammy_text(prose(2)), "s")]
    )
    ranked_df = rank_quality(
        docs_df, make_dataframe(spark, LABEL_SCHEMA, []), ranker, drop_share=0.5
    )
    assert count_row_occurrences(ranked_df, "doc_id", "kept") == {
        (None, True): 9,
        (1, False): 1,
    }


def test_scoring_handles_edge_case_texts_and_labels(spark, nothing_is_small):
    labels_df = make_dataframe(
        spark,
        LABEL_SCHEMA,
        [(0, 0), (9, 0), (9, 1), (10, 1), (3, None), (None, 1), (99, 0)],
    )
    ranked_df = rank_quality(
        with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS)), labels_df
    )
    scores = collect_by_id(ranked_df, "score")
    assert ranked_df.count() == len(EDGE_CASE_TEXTS) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[0] == scores[1] < 0.3 and scores[9] < 0.3 <= scores[10]


def test_keeps_all_documents_when_labels_have_one_class(spark):
    positive_labels_df = make_dataframe(spark, LABEL_SCHEMA, [(0, 1)])
    ranked_rows = collect_records(
        rank_quality(documents(spark, EDGE_CASE_TEXTS[:5]), positive_labels_df)
    )
    assert len({row["score"] for row in ranked_rows}) == 1 and all(
        row["kept"] for row in ranked_rows
    )
    assert rank_quality(documents(spark, []), positive_labels_df).isEmpty()
