"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are materialized to shared storage, so
losing an executor recomputes at most part of one stage. All stages except the last preserve their
input columns. Null text is treated as empty, and every stage accepts an empty DataFrame; see each
operator's docstring for other edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from farelake.llm.host_rules import evaluate_host_quality
from farelake.llm.packing import pack_documents
from farelake.llm.pii.scan import mask_pii
from farelake.llm.quality_ranker import rank_quality
from farelake.llm.queries import read_table, read_training_labels
from farelake.llm.selection import exclude_documents
from farelake.llm.simhash import drop_near_duplicates
from farelake.llm.vocabularies import BYTE_BPE, vocabulary_path
from farelake.storage.scratch import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents, and all documents from sources that mostly fail the rules."""
    return exclude_documents(docs, evaluate_host_quality(docs).filter(~col("kept")))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents ranked as low quality, based on the training labels in `sf_dir`."""
    return exclude_documents(
        docs,
        rank_quality(docs, read_training_labels(spark, sf_dir)).filter(~col("kept")),
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest doc_id in each near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mask_private_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]` and recompute n_chars."""
    return mask_pii(docs).withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 1024 tokens; return the chunks with their token ids."""
    chunks = pack_documents(docs, vocabulary_path(BYTE_BPE), capacity=1024)
    return chunks.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", drop_low_quality),
    ("near_dedup", keep_one_of_each_group),
    ("pii", mask_private_spans),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
