"""Weighted PageRank, iterated to convergence.

If dangling nodes distribute their score uniformly, PageRank is proportional to the solution of
`score = 1 + damping * inflow(score)`, which needs no global aggregate per step. Power iteration
takes over a hundred steps to converge, so each pass is accelerated with reduced rank
extrapolation (Sidi, "Vector extrapolation methods with applications to solution of large systems
of equations and to PageRank computations", 2008).
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from velolake.sources.scratch import materialize

STEPS_PER_PASS = 8


def _build_transitions(edges: DataFrame, damping: float) -> DataFrame:
    """Return each edge's damped transition probability (`share`), plus an `is_own` row per node."""
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outflow"))
    transitions = edges.join(out_weights, "src").selectExpr(
        "src", "dst", f"{damping}D * weight / outflow AS share", "false AS is_own"
    )
    nodes = edges.selectExpr("explode(array(src, dst)) AS node").distinct()
    return transitions.union(nodes.selectExpr("node", "node", "0D", "true"))


def _run_power_iterations(scores: DataFrame, transitions: DataFrame) -> DataFrame:
    """Iterate from `score_0`, adding a score column per step; `is_own` rows retain prior scores."""
    for step in range(STEPS_PER_PASS):
        prior_scores = [
            f"max(IF(is_own, score_{i}, NULL)) AS score_{i}" for i in range(step + 1)
        ]
        next_score = f"1 + sum(share * score_{step}) AS score_{step + 1}"
        scores = (
            scores.join(transitions, expr("node = src"))
            .groupBy(col("dst").alias("node"))
            .agg(*map(expr, [*prior_scores, next_score]))
        )
    return scores


def _compute_convergence_stats(iterates: DataFrame) -> tuple[float, float, np.ndarray]:
    """Return the last step's total score and L1 residual, and the Gram matrix of score deltas."""
    deltas = [f"(score_{i + 1} - score_{i})" for i in range(STEPS_PER_PASS)]
    pairs = list(combinations_with_replacement(range(STEPS_PER_PASS), 2))
    terms = [f"score_{STEPS_PER_PASS}", f"abs({deltas[-1]})"]
    terms += [f"{deltas[i]} * {deltas[j]}" for i, j in pairs]
    totals = iterates.selectExpr(*(f"coalesce(sum({term}), 0)" for term in terms))
    total_score, residual, *inner_products = totals.first()
    gram_matrix = np.empty((STEPS_PER_PASS, STEPS_PER_PASS))
    for (i, j), product in zip(pairs, inner_products):
        gram_matrix[i, j] = gram_matrix[j, i] = product
    return total_score, residual, gram_matrix


def _extrapolated_score(gram_matrix: np.ndarray) -> str:
    """Build SQL for the minimum-residual combination of the iterates, with weights summing to 1."""
    scale = 1 / np.sqrt(gram_matrix.diagonal())
    ridge = 1e-13 * np.eye(len(gram_matrix))
    weights = scale * np.linalg.solve(
        gram_matrix * np.outer(scale, scale) + ridge, scale
    )
    weights /= weights.sum()
    return " + ".join(
        f"{weight}D * score_{i}" for i, weight in enumerate(weights.tolist(), 1)
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Compute each `node`'s PageRank `score` from materialized edges with a positive `weight`.

    Scores sum to 1. Stops when the L1 residual, relative to the total score, is within `tolerance`.
    """
    transitions = materialize(_build_transitions(edges, damping))
    last_score = f"score_{STEPS_PER_PASS}"
    nodes = transitions.filter("is_own").selectExpr("src AS node")
    scores = nodes.withColumn("score_0", lit(1 / (1 - damping)))
    extrapolate = True
    previous_residual = float("inf")
    while True:
        iterates = materialize(_run_power_iterations(scores, transitions))
        total_score, residual, gram_matrix = _compute_convergence_stats(iterates)
        if residual <= tolerance * total_score:
            return iterates.selectExpr(
                "node", f"{last_score} / {total_score}D AS score"
            )
        # Disable extrapolation if it falls behind power iteration's guaranteed convergence rate.
        extrapolate &= residual <= previous_residual * damping**STEPS_PER_PASS
        previous_residual = residual
        score = _extrapolated_score(gram_matrix) if extrapolate else last_score
        scores = iterates.selectExpr("node", f"{score} AS score_0")
