"""Filter documents using an operator's results.

Results are narrow rows keyed by `doc_id` and `text_hash`, so that documents with a null or
duplicate id can still be distinguished by their text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from farelake.llm.columns import sanitize_text
from farelake.operators.sizes import broadcast_if_small
from farelake.storage.scratch import materialize

DOCUMENT_KEY_COLUMNS = ("doc_id", "text_hash")


def identity(id_column: str, text_column: str) -> list[Column]:
    """Return the columns of a document's composite key: `doc_id` and `text_hash`."""
    text_hash = xxhash64(sanitize_text(text_column))
    return [col(id_column).alias("doc_id"), text_hash.alias("text_hash")]


def exclude_documents(
    docs: DataFrame,
    keys_df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the documents whose key is not in `keys_df`, with all their columns."""
    return _filter_by_document_key(docs, keys_df, id_column, text_column, "left_anti")


def keep_documents(
    docs: DataFrame,
    keys_df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the documents whose key is in `keys_df`, with all their columns."""
    return _filter_by_document_key(docs, keys_df, id_column, text_column, "left_semi")


def _filter_by_document_key(
    docs: DataFrame, keys_df: DataFrame, id_column: str, text_column: str, how: str
) -> DataFrame:
    # Materialize the keys so their size is known. If small, broadcast them to avoid shuffling text.
    lookup_df = broadcast_if_small(
        materialize(keys_df.select(*DOCUMENT_KEY_COLUMNS))
    ).alias("names")
    doc_id, text_hash = identity(f"docs.{id_column}", f"docs.{text_column}")
    join_condition = doc_id.eqNullSafe(col("names.doc_id")) & (
        text_hash == col("names.text_hash")
    )
    return docs.alias("docs").join(lookup_df, join_condition, how)
