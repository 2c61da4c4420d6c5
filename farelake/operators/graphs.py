"""Connected components and PageRank, as iterative joins over tables in shared storage."""

from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    least,
    lit,
    stack,
    struct,
    xxhash64,
    zeroifnull,
)

from farelake.operators.joins import lookup_join
from farelake.operators.sizes import SMALL_BYTES, estimate_size_bytes
from farelake.operators.skew import SHARD, HotKeys
from farelake.session import get_shuffle_partitions
from farelake.storage.scratch import cached, materialize, passing_results

_STEPS_PER_CHECK = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (a, b) with a representative node as `component`.

    Nodes with only self-loops are excluded. Uses randomised contraction (Bögeholz, Brand and Todor,
    2020): each node is mapped to the lowest-hashed node among itself and its neighbours, and the
    resulting graph is contracted again. It shrinks by a constant factor per round regardless of
    topology, so a chain of any length takes a logarithmic number of ever smaller rounds. Each hash
    seed is used for two rounds, enough to collapse a star of any size.
    """
    symmetric_edges = edges.select(stack(lit(2), "a", "b", "b", "a").alias("a", "b"))
    with passing_results(edges.sparkSession) as checkpoint:
        edges, mappings = checkpoint(_remove_self_loops(symmetric_edges)), []
        while not mappings or not edges.isEmpty():
            mappings.append(
                checkpoint(_select_representatives(edges, seed=len(mappings) // 2))
            )
            relabelled_df, find_hot = edges, partial(HotKeys.of, edges)
            for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
                mapping_df = mappings[-1].toDF(endpoint, f"new_{endpoint}")
                relabelled_df = lookup_join(
                    relabelled_df,
                    mapping_df,
                    [endpoint],
                    other_endpoint,
                    "inner",
                    find_hot,
                )
            edges = checkpoint(
                _remove_self_loops(
                    relabelled_df.select("new_a", "new_b").toDF("a", "b")
                )
            )

        labels_df = mappings.pop()
        while mappings:
            joined_df = lookup_join(
                mappings.pop(),
                labels_df.toDF("component", "final"),
                ["component"],
                "node",
            )
            labels_df = joined_df.select(
                "node", coalesce("final", "component").alias("component")
            )
            if mappings:
                labels_df = checkpoint(labels_df)
        return materialize(labels_df)


def _remove_self_loops(edges: DataFrame) -> DataFrame:
    return edges.filter("a != b").distinct()


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(endpoint: str) -> Column:
        return struct(
            xxhash64(lit(seed), endpoint).alias("hash"), col(endpoint).alias("node")
        )

    representative = F.min(least(build_sort_key("a"), build_sort_key("b")))["node"]
    return edges.groupBy(col("a").alias("node")).agg(representative.alias("component"))


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute PageRank over distinct weighted edges (source, target, weight).

    Returns node, out_weight, in_weight and score. Dangling nodes distribute their score uniformly
    across all nodes. Scores sum to 1 and each is within the relative `tolerance` of its exact value:
    if an iteration changes no score by more than a fraction f of the teleport term, every relative
    error is at most f, and iteration continues until that holds.
    """
    edges = materialize(edges)
    endpoints = stack(
        lit(2), "source", "weight", lit(None), "target", lit(None), "weight"
    )
    nodes = materialize(
        edges.select(endpoints.alias("node", "out_weight", "in_weight"))
        .groupBy("node")
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("out_weight", "in_weight")
            )
        )
    )
    hot_keys = HotKeys.of(edges, ["source"])
    teleport = 1 - damping
    join_keys = ["source", SHARD] if hot_keys else ["source"]
    transitions_df = hot_keys.deal(
        _build_transition_edges(edges, nodes, damping), "target"
    ).repartition(*join_keys)
    # A hash join avoids sorting the edges, but each partition of nodes must fit in task memory.
    fits_in_memory = estimate_size_bytes(nodes) <= SMALL_BYTES * get_shuffle_partitions(
        edges.sparkSession
    )
    join_hint = "shuffle_hash" if fits_in_memory else "merge"

    def run_iteration(history_df: DataFrame, iteration: int) -> DataFrame:
        """Append the next score to each node's score history (s0, s1, ...)."""
        sources_df = history_df.withColumnRenamed("node", "source")
        previous_scores = (
            expr(f"max(if(is_loop, s{n}, NULL)) AS s{n}") for n in range(iteration + 1)
        )
        incoming_score = F.sum(col("share") * col(f"s{iteration}"))
        return (
            transitions_df.join(
                (hot_keys.copy(sources_df) if hot_keys else sources_df).hint(join_hint),
                join_keys,
            )
            .groupBy(col("target").alias("node"))
            .agg(
                *previous_scores, (teleport + incoming_score).alias(f"s{iteration + 1}")
            )
        )

    scores_df = nodes.select("node", lit(1.0).alias("s0"))
    max_delta = np.inf
    with cached(transitions_df), passing_results(edges.sparkSession) as checkpoint:
        while max_delta > teleport * tolerance / (2 + tolerance):
            history_df = reduce(run_iteration, range(_STEPS_PER_CHECK), scores_df)
            scores_df, max_delta = _extrapolate_scores(checkpoint(history_df))
        scores_df = materialize(scores_df)
    normalised_score = col("s0") / scores_df.select(F.sum("s0")).scalar()
    return nodes.join(scores_df.select("node", normalised_score.alias("score")), "node")


def _build_transition_edges(
    edges: DataFrame, nodes: DataFrame, damping: float
) -> DataFrame:
    """Return edges with damped transition probabilities, plus a zero-weight self-loop per node.

    The self-loop carries a node's score history to the next iteration, even without incoming edges.
    """
    out_weights_df = nodes.select(col("node").alias("source"), "out_weight")
    probability = (damping * col("weight") / col("out_weight")).alias("share")
    joined_df = lookup_join(edges, out_weights_df, ["source"], "target", "inner")
    self_loops_df = nodes.select("node", "node", lit(0.0), lit(True))
    return joined_df.select(
        "source", "target", probability, lit(False).alias("is_loop")
    ).union(self_loops_df)


def _extrapolate_scores(history_df: DataFrame) -> tuple[DataFrame, float]:
    """Return the extrapolated scores as s0, and the maximum score change in the last step.

    Iterations are linear, so their weighted combination is also a valid iteration. Choosing the one
    with the smallest residual (reduced rank extrapolation) roughly halves the passes over the edges.
    If it is no better, the last plain iteration is used instead, so convergence is never slower.
    """
    score_columns = [f"s{n + 1}" for n in range(_STEPS_PER_CHECK)]
    deltas = [f"(s{n + 1} - s{n})" for n in range(_STEPS_PER_CHECK)]
    weights = _least_squares_weights(history_df, deltas)

    def compute_norms(delta: str) -> Column:
        abs_delta = F.abs(expr(delta))
        l1_norm = zeroifnull(F.sum(abs_delta))
        max_norm = zeroifnull(F.max(abs_delta))
        return struct(l1_norm.alias("total"), max_norm.alias("most"))

    plain, extrapolated = history_df.select(
        compute_norms(deltas[-1]), compute_norms(_weighted_sum_sql(weights, deltas))
    ).first()
    if extrapolated.total < plain.total:
        return (
            history_df.selectExpr(
                "node", f"{_weighted_sum_sql(weights, score_columns)} AS s0"
            ),
            extrapolated.most,
        )
    return history_df.selectExpr("node", f"{score_columns[-1]} AS s0"), plain.most


def _least_squares_weights(df: DataFrame, terms: list[str]) -> list[float]:
    """Solve for weights that sum to 1 and minimise the sum of squares of the combined terms."""
    sums = df.selectExpr(
        *(f"zeroifnull(sum({a} * {b}))" for a in terms for b in terms)
    ).first()
    gram = np.reshape(sums, (len(terms), len(terms)))
    regularised_gram = gram / (np.trace(gram) or 1) + 1e-14 * np.eye(len(terms))
    weights = np.linalg.solve(regularised_gram, np.ones(len(terms)))
    return (weights / weights.sum()).tolist()


def _weighted_sum_sql(weights: list[float], terms: list[str]) -> str:
    return " + ".join(f"{weight!r}D * {term}" for weight, term in zip(weights, terms))
