import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from farelake.llm.bit_sliced import SlicedBlock, top_k_search
from farelake.llm.expected import NEAREST_VECTORS_SQL
from farelake.llm.queries import nearest_vectors
from tests.comparison import (
    assert_same_table,
    count_row_occurrences,
    get_executed_plan,
    run_sql,
)
from tests.llm.corpus import with_conflicting_columns


def make_vectors_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark.createDataFrame(table))


def brute_force_top_k(vectors: dict, queries: dict, k: int) -> Counter:
    def quantised_dot_product(a, b) -> int:
        return sum(math.floor(64 * x) * math.floor(64 * y) for x, y in zip(a, b))

    hits = Counter()
    for query_id, query in queries.items():
        top_k = sorted(
            (-quantised_dot_product(query, vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )[:k]
        hits.update(
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, start=1)
        )
    return hits


@pytest.mark.parametrize("rows", [1, 63, 64, 65, 700])
@pytest.mark.parametrize("largest", [0, 1, 40, 2**29])
def test_block_search_returns_top_k_and_breaks_ties_by_smallest_id(rows, largest):
    rng = np.random.default_rng(rows)
    values, weights = (rng.integers(-largest, largest + 1, (n, 7)) for n in (rows, 60))
    weights[:3] = [[0], [8], [-largest]]
    vec_ids = 2 * np.arange(rows)
    for query_slice in (slice(None), slice(1, 2)):
        query_ids = np.arange(60)[query_slice]
        result_batches = SlicedBlock.of(vec_ids, values).search(
            query_ids, weights[query_slice], 5, skip_own=True
        )
        actual = Counter(hit for columns in result_batches for hit in zip(*columns))
        expected = [
            (query_id, vec_id, -neg_score)
            for query_id in query_ids
            for neg_score, vec_id in sorted(
                x for x in zip(-values @ weights[query_id], vec_ids) if x[1] != query_id
            )[:5]
        ]
        assert actual == Counter(expected)


def test_multi_block_search_with_duplicate_vectors_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = {n - 20: rng.normal(0, 0.05, 4).tolist() for n in range(200)}
    vectors |= dict.fromkeys(range(200, 300), [0.1] * 4)
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 10 == 0}
    queries_df = make_vectors_df(spark, queries.items())
    vectors_df = make_vectors_df(spark, vectors.items())
    result_df = top_k_search(
        vectors_df, queries_df, k=7, block_rows=70, block_queries=12
    )
    assert count_row_occurrences(result_df) == brute_force_top_k(vectors, queries, 7)


def test_search_skips_invalid_vectors_and_deduplicates_ids(spark):
    valid_vectors = {
        1: [0.5, -0.25],
        2: [1e6],
        3: [],
        4: [0.0, -0.001, 7.0],
        5: [0.1, 0.1],
    }
    invalid_vectors = [None, [None, 1.0], [math.nan], [math.inf, 0.0], [-1e300]]
    rows = [
        *valid_vectors.items(),
        (1, valid_vectors[1]),
        (5, [0.9]),
        (None, [1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = make_vectors_df(spark, rows)
    assert count_row_occurrences(
        top_k_search(vectors_df, vectors_df, block_rows=4)
    ) == brute_force_top_k(valid_vectors, valid_vectors, 20)


def test_search_handles_empty_inputs_and_self_matches(spark):
    empty_df = make_vectors_df(spark, [])
    single_df = make_vectors_df(spark, [(1, [1.0])])
    assert all(
        top_k_search(*pair).isEmpty()
        for pair in [
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        ]
    )
    assert count_row_occurrences(
        top_k_search(single_df, single_df, skip_own=False)
    ) == {(1, 1, 1, 4096): 1}


def test_nearest_vectors_matches_reference_sql_without_broadcast_or_cross_join(
    spark, sample_dir
):
    result_df = nearest_vectors(spark, sample_dir)
    assert "Broadcast" not in get_executed_plan(
        result_df
    ) and "Cartesian" not in get_executed_plan(result_df)
    assert_same_table(result_df, run_sql(NEAREST_VECTORS_SQL, sample_dir))
