"""Exact top-k search by integer inner product, using a bit-sliced index.

A slice is a bitmap that holds one bit of one dimension for every row in a block. Each query sums
shifted slices with bitwise full adders, 64 rows per machine word, then selects the top rows by
scanning the sum from its most significant slice down (Rinfret, O'Neil and O'Neil, 2001). Index
blocks and query blocks are joined pairwise into tiles, so neither side is ever broadcast or fully
loaded into memory.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from farelake.session import get_shuffle_partitions

_INDEX_SCHEMA = (
    "block int, ids array<long>, lowest array<long>, bits int, slices binary"
)
_QUERY_SCHEMA = "query_block int, query_ids array<long>, weights array<long>"
_HIT_SCHEMA = "query_id long, vec_id long, score long"
# Words summed per batch (queries * words per bitmap), sized to fit in the CPU cache.
_WORDS_PER_BATCH = 512


def top_k_search(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int = 20,
    scale: float = 64,
    skip_own: bool = True,
    block_rows: int = 16_384,
    block_queries: int = 1024,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return up to `k` highest-scoring vectors per query as (query_id, rank, vec_id, score).

    Each component x is quantised to floor(scale * x). Ties are broken by ascending id. With
    `skip_own`, the vector with the same id as the query is excluded from its results.

    A row is dropped if its id or vector is null, a component is null or not finite, or its squared
    norm exceeds 2**63, where scores would overflow a long. Rows are deduplicated by id, keeping
    the lexicographically smallest vector. Short and empty vectors are zero-padded. Other columns
    are ignored, and the result is empty if either input is empty.
    """
    quantise = partial(
        _quantise_vectors, id_column=id_column, vector_column=vector_column, scale=scale
    )
    num_index_blocks = max(1, math.ceil(vectors_df.count() / block_rows))
    num_query_blocks = max(1, math.ceil(queries_df.count() / block_queries))
    index_df = (
        quantise(vectors_df, num_index_blocks)
        .groupBy("block")
        .applyInArrow(_build_index_block, _INDEX_SCHEMA)
    )
    query_blocks_df = (
        quantise(queries_df, num_query_blocks)
        .groupBy("block")
        .applyInArrow(_build_query_block, _QUERY_SCHEMA)
    )

    # Tiles are small but CPU-intensive, so set the partition count explicitly, not by data size.
    num_partitions = min(
        num_index_blocks * num_query_blocks,
        4 * get_shuffle_partitions(vectors_df.sparkSession),
    )
    join_keys = ["block", "query_block"]
    index_df = index_df.withColumn(
        "query_block", _explode_range(num_query_blocks)
    ).repartition(num_partitions, *join_keys)
    query_blocks_df = query_blocks_df.withColumn(
        "block", _explode_range(num_index_blocks)
    ).repartition(num_partitions, *join_keys)
    hits_df = index_df.join(query_blocks_df.hint("merge"), join_keys).mapInArrow(
        partial(_search_tiles, k, skip_own), _HIT_SCHEMA
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


@dataclass(frozen=True)
class SlicedBlock:
    """Index block sorted by id. `slices[dim, bit]` is the bitmap of that bit of `value - lowest`."""

    ids: np.ndarray
    lowest: np.ndarray
    slices: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, values: np.ndarray) -> "SlicedBlock":
        min_values = values.min(axis=0)
        deltas = (values - min_values).T
        bit_positions = range(max(1, int(deltas.max()).bit_length()))
        return cls(
            ids,
            min_values,
            np.stack(
                [_pack_bitmaps(deltas >> bit & 1) for bit in bit_positions], axis=1
            ),
        )

    def search(
        self, query_ids: np.ndarray, weights: np.ndarray, k: int, skip_own: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield query ids, row ids and scores of the top `k` rows per query, in query batches."""
        num_dims = min(weights.shape[1], len(self.lowest))
        weights = weights[:, :num_dims]
        slices = self.slices[:num_dims]
        _, num_bits, num_words = slices.shape
        # A negative weight adds the complement, which offsets all of its query's scores equally.
        terms = (
            np.concatenate([slices, ~slices, np.zeros_like(slices[:1])])
            .swapaxes(0, 1)
            .copy()
        )
        score_offsets = weights @ self.lowest[:num_dims] + np.minimum(weights, 0).sum(
            1
        ) * ((1 << num_bits) - 1)
        all_rows_mask = _pack_bitmaps(np.ones((1, len(self.ids)), bool))
        batch_size = max(1, _WORDS_PER_BATCH // num_words)
        for start in range(0, len(weights), batch_size):
            batch_query_ids = query_ids[start : start + batch_size]
            candidate_mask = (
                _pack_bitmaps(self.ids != batch_query_ids[:, None])
                if skip_own
                else all_rows_mask
            )
            sums = _weighted_sums(terms, weights[start : start + batch_size])
            query_idx, row_idx = _select_top_k_rows(
                sums, np.broadcast_to(candidate_mask, sums[0].shape), k
            )
            yield batch_query_ids[query_idx], self.ids[row_idx], _read(
                sums, query_idx, row_idx
            ) + score_offsets[start + query_idx]


def _weighted_sums(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each query's weighted sum over dimensions as bit slices, least significant first.

    `terms[bit]` holds the slice for each dimension, then their complements, then a zero bitmap.
    """
    num_queries, num_dims = weights.shape
    term_idx = np.arange(num_dims) + num_dims * (weights < 0)
    addends = defaultdict(list)
    for weight_bit in range(int(np.abs(weights).max()).bit_length()):
        is_bit_set = np.abs(weights) >> weight_bit & 1
        selected_idx = np.sort(np.where(is_bit_set, term_idx, 2 * num_dims))[
            :, : is_bit_set.sum(1).max()
        ]
        for bit in range(len(terms)):
            addends[weight_bit + bit].append((bit, selected_idx.T))

    sums = []
    carries = [np.zeros((1, num_queries, terms.shape[2]), np.uint64)]
    while carries or len(sums) < len(addends):
        term_bitmaps = [
            terms[bit][selected_idx] for bit, selected_idx in addends.get(len(sums), ())
        ]
        sum_slice, carries = _add_bitmaps(np.concatenate(term_bitmaps + carries))
        sums.append(sum_slice)
    return np.stack(sums)


def _add_bitmaps(bitmaps: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add bitmaps of equal significance in place, three at a time. Return the sum and carries."""
    carries = []
    while num_triples := len(bitmaps) // 3:
        a, b, c = (bitmaps[n * num_triples : (n + 1) * num_triples] for n in range(3))
        carry = a & b
        a ^= b
        carry |= np.bitwise_and(a, c, out=b)
        c ^= a
        carries.append(carry)
        bitmaps = bitmaps[2 * num_triples :]
    if len(bitmaps) == 2:
        carries.append(bitmaps[:1] & bitmaps[1:])
    return np.bitwise_xor.reduce(bitmaps), carries


def _select_top_k_rows(
    sums: np.ndarray, candidate_mask: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and row indices of the `k` highest sums per query."""
    selected = np.zeros_like(candidate_mask)
    tied = candidate_mask
    for bitmap in sums[::-1]:
        greater = tied & bitmap
        within_k = np.bitwise_count(selected | greater).sum(axis=1, keepdims=True) <= k
        selected = np.where(within_k, selected | greater, selected)
        tied = np.where(within_k, tied ^ greater, greater)
    # Rows at the cutoff have equal sums. Break ties by position, since rows are sorted by id.
    remaining_slots = k - np.bitwise_count(selected).sum(axis=1, dtype=np.int64)
    query_idx, row_idx = _find_set_bits(tied)
    tiebreak_mask = (
        np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
        < remaining_slots[query_idx]
    )
    selected_query_idx, selected_row_idx = _find_set_bits(selected)
    return np.append(selected_query_idx, query_idx[tiebreak_mask]), np.append(
        selected_row_idx, row_idx[tiebreak_mask]
    )


def _read(sums: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray) -> np.ndarray:
    """Decode the given rows' sums modulo 2**64, which is safe as the final scores fit in a long."""
    bits = sums[:64, query_idx, row_idx >> 6].view(np.int64) >> (row_idx & 63) & 1
    return (bits << np.arange(len(bits))[:, None]).sum(axis=0)


def _pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    packed = np.zeros((len(flags), 8 * math.ceil(flags.shape[1] / 64)), np.uint8)
    packed[:, : math.ceil(flags.shape[1] / 8)] = np.packbits(
        flags, axis=1, bitorder="little"
    )
    return packed.view("<u8")


def _find_set_bits(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    bitmap_idx, word_idx = np.nonzero(bitmaps)
    bit_idx = np.flatnonzero(
        np.unpackbits(bitmaps[bitmap_idx, word_idx].view(np.uint8), bitorder="little")
    )
    return bitmap_idx[bit_idx >> 6], 64 * word_idx[bit_idx >> 6] + (bit_idx & 63)


def _quantise_vectors(
    rows: DataFrame, blocks: int, id_column: str, vector_column: str, scale: float
) -> DataFrame:
    vectors_df = rows.select(
        col(id_column).cast("long").alias("id"),
        col(vector_column).cast("array<double>").alias("vector"),
    )
    # Null, NaN and infinity all propagate through this sum and fail the comparison.
    squared_norm_bound = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + (F.abs(scale * x) + 1) ** 2
    )
    return (
        vectors_df.filter(col("id").isNotNull() & (squared_norm_bound < 2.0**63))
        .groupBy("id")
        .agg(F.min(transform("vector", lambda x: floor(scale * x))).alias("vector"))
        .withColumn("block", pmod(xxhash64("id"), lit(blocks)).cast("int"))
    )


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def _to_padded_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted ids and their vectors as a zero-padded matrix."""
    lengths = pc.list_value_length(rows["vector"]).to_numpy()
    values = np.zeros((len(rows), max(1, lengths.max())), np.int64)
    values[np.arange(values.shape[1]) < lengths[:, None]] = pc.list_flatten(
        rows["vector"]
    )
    ids, sort_idx = np.unique(rows["id"].to_numpy(), return_index=True)
    return ids, values[sort_idx]


def _build_index_block(rows: pa.Table) -> pa.Table:
    block = SlicedBlock.of(*_to_padded_matrix(rows))
    columns = {
        "block": rows["block"][:1],
        "ids": [block.ids],
        "lowest": [block.lowest],
        "bits": pa.array([block.slices.shape[1]], pa.int32()),
        "slices": [block.slices.tobytes()],
    }
    return pa.table(columns)


def _build_query_block(rows: pa.Table) -> pa.Table:
    ids, values = _to_padded_matrix(rows)
    return pa.table(
        {
            "query_block": rows["block"][:1],
            "query_ids": [ids],
            "weights": [values.ravel()],
        }
    )


def _search_tiles(
    k: int, skip_own: bool, tiles: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in tiles:
        for tile in batch.to_struct_array():
            ids, min_values, query_ids, weights = (
                tile[name].values.to_numpy()
                for name in ("ids", "lowest", "query_ids", "weights")
            )
            slices = np.frombuffer(tile["slices"].as_py(), "<u8")
            block = SlicedBlock(
                ids,
                min_values,
                slices.reshape(len(min_values), tile["bits"].as_py(), -1),
            )
            hits = block.search(
                query_ids, weights.reshape(len(query_ids), -1), k, skip_own
            )
            columns = [np.concatenate(chunks) for chunks in zip(*hits)]
            yield pa.record_batch(columns, names=["query_id", "vec_id", "score"])
