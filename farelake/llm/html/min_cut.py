"""Minimum-cost binary labelling of graph nodes using maximum flow.

A node's cost for a label is the capacity of its edge to the opposite terminal, and the cost of
giving two nodes different labels is the capacity of the edge between them. A minimum cut then gives
the optimal labelling (Greig, Porteous and Seheult, 1989). The flow is found by Dinic's algorithm.
"""

from collections.abc import Iterable, Sequence


def solve_min_cut(
    scores: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut.

    Each score is a node's sink label cost minus its source label cost. Each edge holds two nodes
    and the cost of labelling them differently. Ties go to the cut with the smallest source side.
    """
    # Residual capacity of each node's terminal edge: from the source if positive, else to the sink.
    excess = list(scores)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    while True:
        levels = _compute_bfs_levels(excess, residual)
        if all(excess[node] >= 0 for node in levels):
            return [node in levels for node in range(len(excess))]
        _push_blocking_flow(excess, residual, levels)


def _compute_bfs_levels(
    excess: list[int], residual: list[dict[int, int]]
) -> dict[int, int]:
    """Return the BFS level of each node reachable from the source in the residual graph."""
    queue = [node for node, supply in enumerate(excess) if supply > 0]
    levels = dict.fromkeys(queue, 0)
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in levels:
                levels[neighbour] = levels[node] + 1
                queue.append(neighbour)
    return levels


def _push_blocking_flow(
    excess: list[int], residual: list[dict[int, int]], levels: dict[int, int]
) -> None:
    level_graph = {
        node: [
            neighbour
            for neighbour in residual[node]
            if levels.get(neighbour) == level + 1
        ]
        for node, level in levels.items()
    }
    for start in levels:
        path = [start]
        while path and excess[start] > 0:
            node = path[-1]
            if excess[node] < 0:
                _augment(excess, residual, path)
                path = [start]
            elif not level_graph[node]:
                path.pop()
                if path:
                    level_graph[path[-1]].pop()
            elif residual[node][level_graph[node][-1]]:
                path.append(level_graph[node][-1])
            else:
                level_graph[node].pop()


def _augment(
    excess: list[int], residual: list[dict[int, int]], path: list[int]
) -> None:
    edges = list(zip(path, path[1:]))
    flow = min(excess[path[0]], -excess[path[-1]], *(residual[u][v] for u, v in edges))
    excess[path[0]] -= flow
    excess[path[-1]] += flow
    for u, v in edges:
        residual[u][v] -= flow
        residual[v][u] += flow
