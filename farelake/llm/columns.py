"""Column expressions shared by the corpus operators."""

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    split,
    transform,
)
from pyspark.sql.types import ArrayType, DataType, StructType

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def split_nonblank_lines(text: Column) -> Column:
    """Split text into lines, dropping blank ones."""
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once; Spark does not reuse subexpressions in lambdas."""
    return transform(array(value), lambda x: func(x))[0]


def collection_literal(value: list | dict, data_type: DataType | str) -> Column:
    """Build a large array or map from one literal; `lit` would create an expression per element."""
    return from_json(lit(json.dumps(value)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame without starting a Python worker, unlike `createDataFrame`."""
    row_type = StructType.fromDDL(schema)
    records = [dict(zip(row_type.names, row)) for row in rows]
    return spark.range(1, numPartitions=1).select(
        inline(collection_literal(records, ArrayType(row_type)))
    )
