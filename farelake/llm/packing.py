"""Pack tokenised documents into training sequences using first-fit decreasing bin packing.

Documents are split at the sequence length and the pieces are assigned to groups by a seeded hash.
The group count scales with the corpus, so each group fits in one task and is packed independently.
"""

import heapq
import math
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from farelake.llm.batches import limit_arrow_batch_size, slices
from farelake.llm.columns import sanitize_text
from farelake.llm.token_ids import TokenEncoder

_TEXT_BYTES_PER_BATCH = 4 << 20
_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "doc_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
_SALTED_PIECE_SCHEMA = _PIECE_SCHEMA.append(pa.field("salt", pa.int64()))
_PACKED_PIECE_SCHEMA = pa.schema(
    [
        *_PIECE_SCHEMA,
        ("length", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
    ]
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    end_id: int = 0,
    max_padding: float | None = 0.005,
    group_bytes: int = 4 << 20,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise and pack documents into sequences, returning one row per document piece.

    The output columns are doc_id, start, doc_tokens, ids, length, sequence_id and offset.

    A document is encoded as its token ids followed by `end_id`. Each token belongs to exactly one
    piece and is stored in `ids` as a little-endian uint32. The pieces of a sequence are contiguous
    from offset 0 and total at most `capacity` tokens. A document that fits in one sequence is split
    only if its group's padding fraction would otherwise exceed `max_padding`; None disables this.
    Each group holds about `group_bytes` of text. Packing of distinct rows does not depend on input
    order or partitioning.

    Null or empty text is encoded as just `end_id`. Rows with null or duplicate ids are all packed.
    Ties in length are broken by id. Other columns are ignored. Empty input produces empty output.
    """
    limit_arrow_batch_size(docs.sparkSession)
    encoder = TokenEncoder(tokenizer_path)
    texts = docs.select(
        col(id_column).cast("long").alias("doc_id"),
        sanitize_text(text_column).cast("binary").alias("text"),
    )
    # Add a per-row overhead, since a row uses memory even if its text is empty.
    total_bytes = texts.select(zeroifnull(F.sum(F.length("text") + 64))).first()[0]
    num_groups = max(1, math.ceil(total_bytes / group_bytes))
    split_documents = partial(_split_into_pieces, encoder, capacity, end_id)
    piece_hash = xxhash64(lit(seed), *_SALTED_PIECE_SCHEMA.names)
    id_type = encoder.id_type

    def pack(pieces: pa.Table) -> pa.Table:
        return _pack_group(pieces, id_type, capacity, max_padding)

    return (
        texts.mapInArrow(split_documents, from_arrow_schema(_SALTED_PIECE_SCHEMA))
        .withColumn("group", pmod(piece_hash, lit(num_groups)))
        .groupBy("group")
        .applyInArrow(pack, from_arrow_schema(_PACKED_PIECE_SCHEMA))
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence_id, with padded `ids` and `piece_lengths` for attention masks.

    Sequences whose length is a power of two are left unpadded, to be batched by length.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("tokens")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_length = when(bit_count("tokens") == 1, col("tokens")).otherwise(capacity)
    padded_ids = rpad(
        ids, (4 * padded_length).cast("int"), lit(pad_id.to_bytes(4, "little"))
    )
    return sequences.select(
        "sequence_id",
        padded_ids.alias("ids"),
        col("pieces.length").alias("piece_lengths"),
    )


class TournamentTree:
    """Track the free capacity of bins. Each internal node stores the maximum in its subtree."""

    def __init__(self, num_bins: int, capacity: int):
        self._leaves = 1 << (num_bins - 1).bit_length()
        self._room = (
            [0] * self._leaves + [capacity] * num_bins + [0] * (self._leaves - num_bins)
        )
        for node in range(self._leaves - 1, 0, -1):
            self._room[node] = max(self._room[2 * node], self._room[2 * node + 1])

    def most_room(self) -> int:
        return self._room[1]

    def take(self, length: int) -> tuple[int, int]:
        """Allocate `length` in the first bin that fits; return its index and prior free space."""
        free_space, node = self._room, 1
        while node < self._leaves:
            node = 2 * node + (free_space[2 * node] < length)
        allocation = node - self._leaves, free_space[node]
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        return allocation


def first_fit_decreasing(
    lengths: Sequence[int], capacity: int, max_padding: float | None = None
) -> Iterator[tuple[int, int, int, int, int]]:
    """Pack items longest first, yielding (item, offset in item, length, bin, offset in bin).

    `max_padding` limits the number of bins. An item that fits in no bin is split: it fills the bin
    with the most free space and the remainder is requeued.
    """
    num_bins = len(lengths)
    if max_padding is not None:
        min_bins = sum(lengths) / capacity
        num_bins = max(math.ceil(min_bins), math.floor(min_bins / (1 - max_padding)))
    tree = TournamentTree(num_bins, capacity)
    heap = sorted((-length, item, 0) for item, length in enumerate(lengths))
    while heap:
        _, item, item_offset = heapq.heappop(heap)
        length = min(lengths[item] - item_offset, tree.most_room())
        bin_index, free_space = tree.take(length)
        yield item, item_offset, length, bin_index, capacity - free_space
        if remaining := lengths[item] - item_offset - length:
            heapq.heappush(heap, (-remaining, item, item_offset + length))


def _split_into_pieces(
    tokens: TokenEncoder, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    end_token = np.array([end_id], tokens.id_type)
    row_counts = Counter()
    partition_id = TaskContext.get().partitionId()

    def assign_salt(doc_id: int | None, ids: np.ndarray) -> int:
        """Salt duplicate rows, which would otherwise hash to the same group."""
        row_key = doc_id, hash(ids.tobytes())
        row_counts[row_key] += 1
        return (
            0 if row_counts[row_key] == 1 else partition_id << 32 | row_counts[row_key]
        )

    for batch in batches:
        for row_slice in slices(batch["text"], _TEXT_BYTES_PER_BATCH):
            encoded = tokens.encode(batch["text"][row_slice].to_pylist())
            terminated = (np.concatenate([ids, end_token]) for ids in encoded)
            docs = zip(batch["doc_id"][row_slice].to_pylist(), terminated)
            salted = ((doc_id, ids, assign_salt(doc_id, ids)) for doc_id, ids in docs)
            pieces = [
                (doc_id, start, len(ids), ids[start : start + capacity].tobytes(), salt)
                for doc_id, ids, salt in salted
                for start in range(0, len(ids), capacity)
            ]
            yield pa.record_batch(list(zip(*pieces)), schema=_SALTED_PIECE_SCHEMA)
    # Python workers are reused across tasks, so clear the encoder's word cache to free memory.
    tokens.forget()
    pa.default_memory_pool().release_unused()


def _pack_group(
    pieces: pa.Table, id_type: np.dtype, capacity: int, max_padding: float | None
) -> pa.Table:
    pieces = pieces.sort_by([(name, "ascending") for name in _PIECE_SCHEMA.names])
    ids = [np.frombuffer(piece, id_type) for piece in pieces["ids"].to_pylist()]
    placements = list(
        first_fit_decreasing([len(piece) for piece in ids], capacity, max_padding)
    )
    items, item_offsets, lengths, bins, bin_offsets = np.array(placements, np.int64).T
    columns = {
        "doc_id": pieces["doc_id"].take(items),
        "start": pieces["start"].to_numpy()[items] + item_offsets,
        "doc_tokens": pieces["doc_tokens"].take(items),
        "ids": [
            ids[item][start : start + n].astype("<u4").tobytes()
            for item, start, n, _, _ in placements
        ],
        "length": lengths,
        "sequence_id": (pieces["group"][0].as_py() << 32) + bins,
        "offset": bin_offsets,
    }
    return pa.table(columns, schema=_PACKED_PIECE_SCHEMA)
