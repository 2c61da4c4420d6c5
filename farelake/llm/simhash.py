"""Near-duplicate clustering with SimHash fingerprints (Charikar, 2002)."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from farelake.llm.batches import map_slices
from farelake.llm.columns import sanitize_text
from farelake.llm.multi_index import MAX_BUCKET_ROWS, hamming_components
from farelake.llm.selection import (
    DOCUMENT_KEY_COLUMNS,
    identity,
    keep_documents,
    exclude_documents,
)
from farelake.operators.joins import lookup_join
from farelake.storage.scratch import materialize

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return doc_id, text_hash, fingerprint (64 bits as a long) and component_id for each row.

    Fingerprints are linked if their Hamming distance is at most `max_distance`, and component_id
    is the smallest doc_id in the connected component. Fingerprints are deduplicated before the
    search.

    Text that is null or has no words gets fingerprint zero and is clustered normally. Duplicate
    rows are preserved. Rows with a null id are clustered but never supply the component_id, which
    is null only if all ids in the cluster are. Other columns are ignored, and empty input gives
    empty output.
    """
    fingerprint_expr = fingerprint(sanitize_text(text_column), shingle_words).alias(
        "fingerprint"
    )
    fingerprints_df = materialize(
        docs.select(*identity(id_column, text_column), fingerprint_expr)
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), count("*").alias("rows")
        )
    )
    components_df = hamming_components(distinct_df, max_distance, max_bucket_rows)
    # Most documents form singleton clusters, so filter those out before the joins below.
    duplicates_df = materialize(
        distinct_df.join(components_df, "fingerprint", "left")
        .filter(col("component").isNotNull() | (col("rows") > 1))
        .select(
            "fingerprint",
            "first",
            coalesce("component", "fingerprint").alias("component"),
        )
    )
    component_ids_df = duplicates_df.groupBy("component").agg(
        F.min("first").alias("component_id")
    )
    assigned_df = lookup_join(
        duplicates_df, component_ids_df, ["component"], "fingerprint"
    )
    clusters_df = materialize(assigned_df.select("fingerprint", "component_id"))
    return lookup_join(fingerprints_df, clusters_df, ["fingerprint"], "doc_id").select(
        *fingerprints_df.columns,
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each `cluster_by_simhash` cluster.

    All columns are preserved. Rows that share both that id and its text are deduplicated. If all
    ids in a cluster are null, one row is kept per distinct text.
    """
    columns = (id_column, text_column)
    clusters_df = cluster_by_simhash(docs, shingle_words, max_distance, *columns)
    is_canonical = col("doc_id").eqNullSafe(col("component_id")).alias("stays")
    key_counts_df = clusters_df.groupBy(*DOCUMENT_KEY_COLUMNS, is_canonical).count()
    duplicate_keys_df = materialize(
        key_counts_df.filter(~col("stays") | (col("count") > 1))
    )
    unique_df = exclude_documents(docs, duplicate_keys_df, *columns)
    dedup_keys_df = duplicate_keys_df.filter("stays")
    if dedup_keys_df.isEmpty():
        return unique_df
    exact_duplicates_df = keep_documents(docs, dedup_keys_df, *columns).select(
        *identity(*columns), struct("*").alias("row")
    )
    return unique_df.union(
        exact_duplicates_df.dropDuplicates(list(DOCUMENT_KEY_COLUMNS)).select("row.*")
    )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash: the bits set in over half of the XXH64 hashes of the word shingles.

    Only ASCII letters are lowercased, and every occurrence of a shingle counts. Text with fewer
    than `shingle_words` words is hashed as a single shingle.
    """
    return map_slices(
        partial(_compute_fingerprints, shingle_words), "long", text.cast("binary")
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> list[int]:
    # On bytes, `lower` and `split` only handle ASCII letters and ASCII whitespace.
    return [
        _compute_simhash(text.lower().split(), shingle_words)
        for text in texts.to_pylist()
    ]


def _compute_simhash(words: list[bytes], shingle_words: int) -> int:
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, i, None) for i in range(shingle_size)))
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    while digests := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    majority_bits = 2 * bit_counts > len(words) - shingle_size + 1
    return int.from_bytes(np.packbits(majority_bits).tobytes(), "big", signed=True)
