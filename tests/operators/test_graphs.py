import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from farelake.operators.graphs import connected_components, page_rank
from tests.builders import make_dataframe
from tests.comparison import count_row_occurrences, collect_records

pytestmark = pytest.mark.concurrent


def compute_expected_components(edges: list[tuple]) -> set[frozenset]:
    components = set()
    for edge in (set(edge) for edge in edges if edge[0] != edge[1]):
        overlapping = {component for component in components if component & edge}
        components = components - overlapping | {frozenset(edge.union(*overlapping))}
    return components


@pytest.mark.parametrize("broadcasts", [True, False])
def test_connected_components_on_chain_star_and_random_edges(
    spark, request, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("nothing_is_small")
    rng = random.Random(4)
    edges = [
        *pairwise(range(300)),
        *((leaf, 1000) for leaf in range(1001, 1200)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(2000, 2150), rng.randrange(2000, 2150)) for _ in range(80)
    ] * 2
    components_df = connected_components(make_dataframe(spark, "a int, b int", edges))
    nodes_by_component = defaultdict(list)
    for node, component in count_row_occurrences(components_df).elements():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, compute_expected_components(edges))
    )


def make_clustered_edges_with_hubs() -> list[tuple]:
    rng = random.Random(5)
    node_offsets = [0] * 20 + list(range(20))
    edges = [
        (hub + rng.choice(node_offsets), hub + rng.choice(node_offsets))
        for hub in (0, 20, 40) * 150
    ]
    return [*edges, (3, 25), (25, 41), (7, 60), (61, 0)]


@pytest.mark.parametrize(
    "trips",
    [
        pytest.param(make_clustered_edges_with_hubs(), id="clusters"),
        pytest.param(
            [(0, 1), (1, 2), (2, 0), *((n, 0) for n in range(3, 30))], id="fed cycle"
        ),
        pytest.param(list(pairwise(range(25))), id="chain"),
        pytest.param([(0, 0)], id="one place"),
    ],
)
def test_page_rank_matches_exact_solution_within_tolerance(
    spark, nothing_is_small, trips
):
    num_nodes = 1 + max(map(max, trips))
    adjacency_matrix = np.zeros((num_nodes, num_nodes))
    np.add.at(adjacency_matrix, tuple(zip(*trips)), 1)
    transition_matrix = np.where(
        adjacency_matrix.any(axis=1, keepdims=True), adjacency_matrix, 1
    )
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    expected_scores = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix.T,
        np.full(num_nodes, 0.15 / num_nodes),
    )

    weighted_edges = [(*edge, count) for edge, count in Counter(trips).items()]
    edges_df = make_dataframe(
        spark, "source int, target int, weight int", weighted_edges
    )
    actual = collect_records(page_rank(edges_df).sort("node"))
    assert [row["score"] for row in actual] == pytest.approx(expected_scores, rel=0.001)
    assert sum(row["score"] for row in actual) == pytest.approx(1)
    assert [row["out_weight"] for row in actual] == list(adjacency_matrix.sum(axis=1))
    assert [row["in_weight"] for row in actual] == list(adjacency_matrix.sum(axis=0))
