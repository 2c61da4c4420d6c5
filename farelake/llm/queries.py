"""Queries that run the corpus operators on a directory of Parquet tables with standard parameters.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality),
`pages` (page_id, url, html) and `embeddings` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    to_json,
    transform,
)

from farelake.llm.bit_sliced import top_k_search
from farelake.llm.columns import create_literal_df, sanitize_text
from farelake.llm.host_rules import evaluate_host_quality
from farelake.llm.html.extraction import extract_main_text
from farelake.llm.licences.scan import scan_licences
from farelake.llm.merge_dropout import decode_ids, encode_documents
from farelake.llm.packing import pack_documents
from farelake.llm.pii.patterns import BASE_KINDS
from farelake.llm.pii.scan import detect_pii
from farelake.llm.quality_ranker import rank_quality
from farelake.llm.simhash import cluster_by_simhash
from farelake.llm.url_filter import find_hosts_with_keywords, classify_urls
from farelake.llm.vocabularies import BYTE_BPE, SENTENCEPIECE_BPE, vocabulary_path
from farelake.storage.parquet import repartition_if_few_row_groups

# The (host, path, verdict) rules applied by `url_verdicts`.
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table, repartitioning it for parallelism if it has few row groups."""
    path = f"{data_dir}/{table}.parquet"
    df = spark.read.parquet(path)
    return repartition_if_few_row_groups(df, path, df.columns[0])


def is_held_out() -> Column:
    """Flag the 20% of doc_ids whose labels are held out for evaluation and never trained on."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet").filter(~is_held_out())


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the regex-matched spans."""

    def serialize_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        parts = transform(
            spans, lambda span: concat_ws(":", *(span[name] for name in fields))
        )
        return array_join(parts, ",")

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    base_spans = F.filter("spans", lambda span: span["base"])
    return detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality rule counts, and whether it and its host pass."""
    return evaluate_host_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "host",
        "host_failure_rate",
    )


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's confirmed licence families, and its notices as JSON."""
    return scan_licences(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        array_join("licences", ",").alias("licences"),
        size("notices").cast("long").alias("n_notices"),
        to_json("notices").alias("notices"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to a host blocklist."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    rules = create_literal_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return classify_urls(pages, rules, find_hosts_with_keywords(pages))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality score and label, training without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    return rank_quality(docs, read_training_labels(spark, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        col("kept").cast("int").alias("predicted"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours of each vector whose id is divisible by 20, excluding itself."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return top_k_search(
        vectors, vectors.filter(col("vec_id") % 20 == 0), k=20, scale=64
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def dropout_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids with BPE dropout, and check that they round-trip."""
    model_path = vocabulary_path(SENTENCEPIECE_BPE, tokenizer_dir)
    return encode_documents(
        read_table(spark, data_dir, "documents"), model_path
    ).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        (decode_ids(col("ids"), model_path) == sanitize_text("text")).alias(
            "round_trip"
        ),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token sequences and return each chunk's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(docs, vocabulary_path(BYTE_BPE, tokenizer_dir)).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest doc_id in its near-duplicate cluster."""
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    clusters_df = cluster_by_simhash(read_table(spark, data_dir, "documents"))
    return clusters_df.select("doc_id", fingerprint_hex, "component_id")
