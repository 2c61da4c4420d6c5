"""Helpers for running Arrow UDFs over size-bounded slices of each batch."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_SIZE = 1 << 19

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 4 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, unless the session already sets a limit.

    Each batch is held both off-heap in the JVM and in Python, and neither releases the memory.
    """
    if not spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None):
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _MAX_BATCH_BYTES)


def slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Split strings or lists into slices of about `size` bytes or items, plus at most one value."""
    length_func = (
        pc.list_value_length if hasattr(values, "flatten") else pc.binary_length
    )
    lengths = length_func(values).fill_null(0).to_numpy().astype(np.int64) + 1
    total = max(int(lengths.sum()), 1)
    slice_ids = (np.cumsum(lengths) - lengths) * round(total / size) // total
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def map_slices(
    func: Callable[..., pa.Array | list],
    return_type: str,
    *inputs: Column,
    size: int = SLICE_SIZE,
) -> Column:
    """Apply `func` as an Arrow UDF, slicing each batch by the size of the first input column."""
    limit_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch.flatten()
            for row_slice in slices(arrays[0], size):
                result = func(*(array[row_slice] for array in arrays))
                yield (
                    pa.array(result, arrow_type) if isinstance(result, list) else result
                )

    input_struct = struct(*(column.alias(f"_{i}") for i, column in enumerate(inputs)))
    return arrow_udf(process_batches, spark_type)(input_struct)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)
