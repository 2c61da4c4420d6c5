"""Cluster 64-bit fingerprints within a small Hamming distance using multi-index hashing.

Fingerprints within d bits of each other are within d // 2 bits in one of their two halves (Norouzi,
Punjani and Fleet, 2012). Each half keys a hash table. A fingerprint probes the table with every
value in the small Hamming ball around its own half, then checks each candidate's full distance.

Skewed buckets are not searched directly. Instead, the same step is applied to the bits not yet in
the key, which splits them into smaller buckets without losing any matches.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    size,
    xxhash64,
)

from farelake.llm.columns import collection_literal
from farelake.operators.graphs import connected_components
from farelake.operators.sizes import broadcast_if_small
from farelake.storage.scratch import materialize

MAX_BUCKET_ROWS = 2048

_BUCKET_COLUMNS = ["free_at", "key"]
# Number of bits excluded from the key at each level. Last-level buckets have at most 256 entries.
_FREE_BITS = (32, 16, 8)
_SAMPLES_PER_FULL_BUCKET = 64
_EDGES_PER_BATCH = 1 << 20
_EDGE_SCHEMA = "fingerprint long, matches array<long>"


def hamming_components(
    fingerprints: DataFrame, max_distance: int, max_bucket_rows: int = MAX_BUCKET_ROWS
) -> DataFrame:
    """Label each distinct `fingerprint` that has a match with its connected `component`.

    A component is identified by one of its members. Buckets with more than about `max_bucket_rows`
    rows are split, which affects the query plan but not the result.
    """
    probes = fingerprints.selectExpr(
        "fingerprint", "fingerprint AS probe", "0 AS free_at"
    )
    match_dfs = []
    for free_bits in _FREE_BITS:
        probes = _expand_probes(probes, free_bits, max_distance)
        if (
            free_bits == _FREE_BITS[-1]
            or (
                skewed_buckets := _find_skewed_buckets(probes, max_bucket_rows)
            ).isEmpty()
        ):
            match_dfs.append(_matches(probes, max_distance))
            break
        match_dfs.append(
            _matches(
                probes.join(skewed_buckets, _BUCKET_COLUMNS, "left_anti"), max_distance
            )
        )
        probes = materialize(probes.join(skewed_buckets, _BUCKET_COLUMNS, "left_semi"))

    # Sparsify edges within each partition, and again after coalescing, before the iterative joins.
    sparse_edges = materialize(
        reduce(DataFrame.union, match_dfs).mapInArrow(_sparsify_edges, _EDGE_SCHEMA)
    )
    num_partitions = max(1, math.ceil(sparse_edges.count() / _EDGES_PER_BATCH))
    star_edges = sparse_edges.coalesce(num_partitions).mapInArrow(
        _sparsify_edges, _EDGE_SCHEMA
    )
    edges = star_edges.selectExpr("fingerprint AS a", "matches[0] AS b")
    return connected_components(edges).select(
        col("node").alias("fingerprint"), "component"
    )


def _expand_probes(probes: DataFrame, width: int, max_distance: int) -> DataFrame:
    """Extend each key with either half of its free bits, emitting every variant that could match.

    A `probe` is the fingerprint with some key bits flipped. A row with no flipped bits also serves
    as the hash table entry. The `width` bits starting at `free_at` are excluded from the key.
    """
    flip_masks = [
        sum(1 << bit for bit in bits)
        for radius in range(max_distance // 2 + 1)
        for bits in combinations(range(width), radius)
    ]
    flipped = (
        probes.select("*", explode(array(lit(0), lit(width))).alias("half"))
        .select(
            "*", explode(collection_literal(flip_masks, "array<long>")).alias("flips")
        )
        .withColumn("moved", expr("probe ^ shiftleft(flips, free_at + half)"))
    )
    within_distance = (
        expr("bit_count(probe ^ fingerprint) + 2 * bit_count(flips)") <= max_distance
    )
    # Matching is symmetric, so entries in different buckets only need probing in one direction.
    is_canonical_direction = expr("probe != fingerprint OR moved <= probe")
    return (
        flipped.filter(within_distance & is_canonical_direction)
        .selectExpr(
            "fingerprint", "moved AS probe", f"free_at + {width} - half AS free_at"
        )
        .withColumn("key", expr(f"probe & ~shiftleft({(1 << width) - 1}L, free_at)"))
    )


def _find_skewed_buckets(probes: DataFrame, max_bucket_rows: int) -> DataFrame:
    """Return the buckets estimated to exceed `max_bucket_rows`, based on sampled fingerprints."""
    sample_modulus = max(1, max_bucket_rows // _SAMPLES_PER_FULL_BUCKET)
    sampled = probes.filter(pmod(xxhash64("fingerprint"), lit(sample_modulus)) == 0)
    bucket_counts = sampled.groupBy(*_BUCKET_COLUMNS).count()
    skewed_buckets = bucket_counts.filter(
        col("count") * sample_modulus > max_bucket_rows
    ).select(*_BUCKET_COLUMNS)
    return broadcast_if_small(materialize(skewed_buckets))


def _matches(probes: DataFrame, max_distance: int) -> DataFrame:
    """Match probes to other entries in their bucket within `max_distance`; drop unmatched ones."""
    entries = probes.filter("probe = fingerprint").groupBy(*_BUCKET_COLUMNS)
    hash_table = entries.agg(collect_list("fingerprint").alias("entries"))
    fingerprint = col("fingerprint")
    matches = F.filter(
        "entries",
        lambda x: bit_count(x.bitwiseXOR(fingerprint)).between(1, max_distance),
    )
    # Size estimates ignore the rows added by `explode`, so neither side is safe to broadcast.
    candidates = probes.join(hash_table.hint("merge"), _BUCKET_COLUMNS)
    return candidates.select(fingerprint, matches.alias("matches")).filter(
        size("matches") > 0
    )


def _sparsify_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each buffered block of edges with star graphs that preserve its connectivity."""
    edge_buffer, num_edges = [], 0
    for batch in batches:
        sources = batch["fingerprint"].take(pc.list_parent_indices(batch["matches"]))
        edge_buffer.append(
            np.stack([sources.to_numpy(), batch["matches"].flatten().to_numpy()])
        )
        num_edges += len(sources)
        if num_edges >= _EDGES_PER_BATCH:
            yield _build_star_edges(np.hstack(edge_buffer))
            edge_buffer, num_edges = [], 0
    if num_edges:
        yield _build_star_edges(np.hstack(edge_buffer))


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Link each fingerprint to its component's minimum, using union-find with path compression."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(compressed := root[root], root):
            root = compressed
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    leaves = np.flatnonzero(root != np.arange(len(nodes)))
    centres = pa.ListArray.from_arrays(np.arange(len(leaves) + 1), nodes[root[leaves]])
    return pa.record_batch({"fingerprint": nodes[leaves], "matches": centres})
