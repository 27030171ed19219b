"""Shared vector search utilities: input cleaning, exact tiled scoring and top-k merging.

An index only decides which *cells* of vectors each query probes. Vectors and queries are both
tables of `vec_id` and `embedding`, and a query never matches the vector with its own id.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, dense_rank, desc, lit

from velolake.llm.arrays import flatten, parent_indices, concat_ranges, run_bounds
from velolake.llm.frames import (
    IntermediateTables,
    replicate_to_tiles,
    map_tiles,
    deduplicate_by_id,
)

# Each side of a cell is shuffled once per block of the other, so blocks are large. They are scored
# in small batches of pairs, so that the matrices fit in the CPU cache.
BLOCK_ROWS = 4096
_PAIRS_PER_BATCH = 1 << 17
_COMPONENTS_PER_BATCH = 1 << 21


class Metric(NamedTuple):
    """A distance or similarity metric and its sort direction.

    `rough_cost` returns a fast, approximate query-by-vector cost matrix (lower is better) and the
    magnitudes that scale its rounding errors. `cost_of` converts scores to these costs, and `exact`
    computes exact row-wise scores.
    """

    score_type: str
    highest_first: bool
    rough_cost: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    cost_of: Callable[[np.ndarray], np.ndarray]
    exact: Callable[[np.ndarray, np.ndarray], np.ndarray]


def _squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix)


def squared_distances(
    queries: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    squared_norm_sums = np.add.outer(_squared_norms(queries), _squared_norms(vectors))
    return squared_norm_sums - 2 * queries @ vectors.T, squared_norm_sums


def _distances(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(queries - vectors).cumsum(axis=1)[:, -1])


def _negated_inner_products(
    queries: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    norm_products = np.outer(
        np.sqrt(_squared_norms(queries)), np.sqrt(_squared_norms(vectors))
    )
    return np.clip(-queries @ vectors.T, -(2.0**63), 2.0**63), norm_products


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    if np.abs(queries * vectors.astype(float)).sum(axis=1).max(initial=0) < 2.0**62:
        return (queries * vectors).sum(axis=1)
    exact_products = (queries.astype(object) * vectors.astype(object)).sum(axis=1)
    return np.clip(exact_products, -(2**63), 2**63 - 1).astype(np.int64)


EUCLIDEAN = Metric("double", False, squared_distances, np.square, _distances)
INTEGER_INNER_PRODUCT = Metric(
    "long", True, _negated_inner_products, np.negative, _inner_products
)


def filter_finite_vectors(embeddings: DataFrame) -> DataFrame:
    """Keep finite vectors with a non-null id, and deduplicate to the minimum vector per id."""
    is_finite = "forall(embedding, x -> abs(CAST(x AS DOUBLE)) < DOUBLE('inf'))"
    finite_vectors = embeddings.filter(is_finite).selectExpr(
        "CAST(vec_id AS BIGINT) AS vec_id", "embedding"
    )
    return deduplicate_by_id(finite_vectors, "vec_id", "embedding")


def get_max_dimensions(*dfs: DataFrame) -> int:
    sizes = (df.agg(F.max(F.size("embedding"))).first()[0] for df in dfs)
    return max(size or 1 for size in sizes)


def as_matrix(
    embeddings: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Convert embeddings to a 64-bit matrix with one row per vector, zero-padding shorter ones."""
    values, bounds = flatten(embeddings)
    lengths = np.diff(bounds)
    dtype = np.int64 if values.dtype.kind == "i" else np.float64
    matrix = np.zeros((len(lengths), width or lengths.max(initial=1)), dtype)
    matrix[parent_indices(bounds), concat_ranges(0, lengths)] = values
    return matrix


def _find_top_k_candidates(
    cost: np.ndarray,
    error: np.ndarray,
    is_eligible: np.ndarray,
    max_cost: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices whose true cost may be among their row's `k` lowest.

    Entries certain to exceed the row's `max_cost` are pruned; a NaN `max_cost` prunes nothing.
    """
    lower_bound = cost - error
    is_candidate = is_eligible & ~(lower_bound > max_cost[:, None])
    rows_over_k = np.flatnonzero(np.count_nonzero(is_candidate, axis=1) > k)
    if len(rows_over_k):
        upper_bound = np.where(
            is_candidate[rows_over_k], cost[rows_over_k] + error[rows_over_k], np.inf
        )
        is_candidate[rows_over_k] &= ~(
            lower_bound[rows_over_k] > np.partition(upper_bound, k - 1)[:, k - 1 : k]
        )
    return np.divmod(np.flatnonzero(is_candidate), cost.shape[1])


def top_k_in_tile(tile: pa.Table, metric: Metric, k: int) -> pa.Table:
    """Return each query's top `k` vectors in a tile, excluding scores worse than its `to_match`."""
    is_query = tile["is_visitor"].to_numpy()
    ids = tile["vec_id"].to_numpy()
    matrix = as_matrix(tile["embedding"])
    query_rows = np.flatnonzero(is_query)
    vector_rows = np.flatnonzero(~is_query)
    vectors = matrix[vector_rows].astype(float, copy=False)
    max_costs = metric.cost_of(tile["to_match"].to_numpy().astype(float))
    relative_error = 4 * (matrix.shape[1] + 2) * np.finfo(float).eps

    def search_batch(
        batch_rows: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        cost, magnitude = metric.rough_cost(
            matrix[batch_rows].astype(float, copy=False), vectors
        )
        is_eligible = np.not_equal.outer(ids[batch_rows], ids[vector_rows])
        rows, columns = _find_top_k_candidates(
            cost, magnitude * relative_error, is_eligible, max_costs[batch_rows], k
        )
        query_idx = batch_rows[rows]
        vector_idx = vector_rows[columns]
        n_chunks = 1 + len(query_idx) * matrix.shape[1] // _COMPONENTS_PER_BATCH
        chunks = zip(
            np.array_split(query_idx, n_chunks), np.array_split(vector_idx, n_chunks)
        )
        scores = np.concatenate(
            [metric.exact(matrix[q_idx], matrix[v_idx]) for q_idx, v_idx in chunks]
        )
        order = np.lexsort(
            (ids[vector_idx], ~scores if metric.highest_first else scores, query_idx)
        )
        top_k = order[concat_ranges(0, np.diff(run_bounds(query_idx))) < k]
        return query_idx[top_k], vector_idx[top_k], scores[top_k]

    query_batches = np.array_split(
        query_rows, 1 + len(query_rows) * len(vector_rows) // _PAIRS_PER_BATCH
    )
    query_idx, vector_idx, scores = map(
        np.concatenate, zip(*map(search_batch, query_batches))
    )
    compare = pc.greater_equal if metric.highest_first else pc.less_equal
    meets_threshold = compare(scores, tile["to_match"].take(query_idx)).fill_null(True)
    candidates = pa.table(
        {"query_id": ids[query_idx], "vec_id": ids[vector_idx], "score": scores}
    )
    return candidates.filter(meets_threshold)


def best_in_cells(
    intermediates: IntermediateTables,
    vectors: DataFrame,
    probes: DataFrame,
    metric: Metric,
    k: int,
    block_rows: int,
) -> DataFrame:
    """Return candidates (`query_id`, `vec_id`, `score`) including the top `k` of each probed `cell`.

    Cells with many vectors or probes are split, so a task holds about `block_rows` of each. If a
    probe has a `to_match` score threshold, worse candidates are dropped within the task.
    """
    columns = ["cell", "vec_id", "embedding"]
    no_threshold = lit(None).cast(metric.score_type)
    threshold = (
        col("to_match")
        if "to_match" in probes.columns
        else no_threshold.alias("to_match")
    )
    combined = probes.select(*columns, threshold, lit(True).alias("is_visitor")).union(
        vectors.select(*columns, no_threshold, lit(False))
    )
    return map_tiles(
        replicate_to_tiles(intermediates, combined, "vec_id", lit(1 / block_rows)),
        lambda tile: top_k_in_tile(tile, metric, k),
        f"query_id long, vec_id long, score {metric.score_type}",
    )


def keep_top_k(metric: Metric, k: int, *candidates: DataFrame) -> DataFrame:
    """Return each query's top `k` distinct candidates with their `rank`; smaller ids win ties."""
    merged, *others = (df.select("query_id", "vec_id", "score") for df in candidates)
    for other in others:
        merged = merged.union(other)
    by_score = desc("score") if metric.highest_first else asc("score")
    # Duplicate candidates share a dense rank. Each task prunes to its top k before the shuffle.
    rank = dense_rank().over(Window.partitionBy("query_id").orderBy(by_score, "vec_id"))
    ranked = merged.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k).distinct()
