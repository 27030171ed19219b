"""Exact maximum inner product search over integer vectors, using a pivot-distance index.

Based on Jagadish et al., "iDistance" (2005). Each vector is keyed by its nearest pivot and its
distance to it. Vectors are sorted by that key and bucketed into *annuli* of equal row counts. By
the triangle inequality, the difference between a query's and a vector's pivot distances is a lower
bound on the distance between them. A query scans the annuli in increasing steps of that bound (the
*gap*), and stops once it exceeds the distance to the current k-th best vector.

Inner products are reduced to distances on the unit sphere, following Bachrach et al. (2014): all
vectors are divided by the maximum norm and augmented with a coordinate that gives them unit norm.
The closer such a point is to the normalized query, the higher their inner product.
"""

import math
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, isnull, lit, transform, when

from velolake.llm.frames import (
    IntermediateTables,
    sample_by_hash,
    store_result,
    with_prefix_sums,
)
from velolake.llm.vectors import (
    BLOCK_ROWS,
    INTEGER_INNER_PRODUCT,
    as_matrix,
    best_in_cells,
    get_max_dimensions,
    filter_finite_vectors,
    keep_top_k,
    squared_distances,
)
from velolake.operators.skew import lookup_join

MAX_PIVOTS = 1024
SAMPLE_PER_PIVOT = 16
# The initial search steps, as fractions of the range from the nearest annulus to the current k-th
# best distance. The next step covers the full range.
EARLY_SEARCH_STEPS = (0.05, 0.3)

_KMEANS_ITERATIONS = 5
_BATCH_ROWS = 256
_DIAMETER = 2.0
# Exceeds the floating-point error of any distance on the unit sphere.
_ROUNDING_TOLERANCE = 1e-5
_NORM = "sqrt(aggregate(embedding, 0D, (total, x) -> total + pow(x, 2)))"


def quantize(embeddings: DataFrame, scale: float) -> DataFrame:
    """Apply `filter_finite_vectors` and quantize to `floor(scale * x)`, clamped to 64 bits."""
    quantized = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return filter_finite_vectors(embeddings).withColumn("embedding", quantized)


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(squared_distances(points, pivots)[0], 0))


def _to_scaled_points(
    embeddings: pa.Array, dimensions: int, max_norm: float
) -> np.ndarray:
    scaled = as_matrix(embeddings, dimensions + 1) / max_norm
    scaled[:, -1] = np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))
    return scaled


def _normalize_queries(embeddings: pa.Array, dimensions: int) -> np.ndarray:
    queries = as_matrix(embeddings, dimensions + 1).astype(float)
    return queries / np.maximum(np.linalg.norm(queries, axis=1, keepdims=True), 1)


def _choose_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Return k-means centroids of the sample, initialized from its first points."""
    pivots = np.resize(sample, (num_pivots, sample.shape[1]))
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(pivots)
        counts = np.zeros((num_pivots, 1))
        for batch in np.array_split(sample, 1 + len(sample) // _BATCH_ROWS):
            nearest = _distances(batch, pivots).argmin(axis=1)
            np.add.at(sums, nearest, batch)
            np.add.at(counts, nearest, 1)
        np.divide(sums, counts, out=pivots, where=counts > 0)
    return pivots


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), _BATCH_ROWS):
            yield batch.slice(offset, _BATCH_ROWS)


def _with_index_key(
    rows: pa.RecordBatch, pivot: np.ndarray, distance: np.ndarray
) -> pa.RecordBatch:
    keyed = rows.append_column("pivot", pa.array(pivot))
    return keyed.append_column("distance", pa.array(distance))


class _PivotIndex:
    """Vectors bucketed by annulus (`cell`), with the `inner` and `outer` radius of each annulus."""

    def __init__(
        self,
        intermediates: IntermediateTables,
        vectors: DataFrame,
        dimensions: int,
        annulus_rows: int,
    ):
        num_vectors, max_norm = vectors.selectExpr(
            "count(*)", f"greatest(max({_NORM}), 1D)"
        ).first()
        num_pivots = min(MAX_PIVOTS, 1 + math.isqrt(4 * num_vectors // annulus_rows))
        sample = sample_by_hash(
            vectors, "vec_id", num_pivots * SAMPLE_PER_PIVOT
        ).toArrow()["embedding"]
        pivots = _choose_pivots(
            _to_scaled_points(sample, dimensions, max_norm), num_pivots
        )

        def assign_pivots(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in _slice_batches(batches):
                distances = _distances(
                    _to_scaled_points(rows["embedding"], dimensions, max_norm), pivots
                )
                yield _with_index_key(
                    rows, distances.argmin(axis=1), distances.min(axis=1)
                )

        keyed = vectors.mapInArrow(
            assign_pivots, f"{vectors.schema.toDDL()}, pivot BIGINT, distance DOUBLE"
        )
        ranked = with_prefix_sums(
            intermediates, keyed, ["pivot"], ["distance", "vec_id"], place=lit(1)
        )
        cell = expr(f"place DIV {annulus_rows} * {num_pivots} + pivot")
        self.members = intermediates.store(ranked.withColumn("cell", cell))
        self._annuli = intermediates.store(
            self.members.groupBy("pivot", "cell").agg(
                F.min("distance").alias("inner"),
                F.max("distance").alias("outer"),
                count("*").alias("rows"),
            )
        )
        self._extents = np.full(num_pivots, -np.inf)
        self._counts = np.zeros(num_pivots)
        pivot_stats = self._annuli.groupBy("pivot").agg(F.max("outer"), F.sum("rows"))
        for pivot, extent, row_count in pivot_stats.collect():
            self._extents[pivot], self._counts[pivot] = extent, row_count
        self._pivots = pivots
        self._dimensions = dimensions
        self._longest = max_norm

    def begin(self, queries: DataFrame, k: int) -> DataFrame:
        """Add each query's `least_gap` and a `radius` guaranteed to contain `k` other vectors."""
        pivots = self._pivots
        extents = self._extents
        dimensions = self._dimensions
        has_enough_vectors = self._counts > k

        def add_search_bounds(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in _slice_batches(batches):
                distances = _distances(
                    _normalize_queries(rows["embedding"], dimensions), pivots
                )
                min_gap = np.maximum((distances - extents).min(axis=1), 0)
                radius = (distances + extents).min(
                    axis=1, where=has_enough_vectors, initial=_DIAMETER
                )
                with_gap = rows.append_column("least_gap", pa.array(min_gap))
                yield with_gap.append_column(
                    "radius", pa.array(radius + _ROUNDING_TOLERANCE)
                )

        schema = f"{queries.schema.toDDL()}, least_gap DOUBLE, radius DOUBLE"
        return queries.mapInArrow(add_search_bounds, schema).filter(
            "least_gap <= radius"
        )

    def visits(self, queries: DataFrame) -> DataFrame:
        """Pair each query with the annuli whose gap is between its `searched` and `reach` values."""
        pivots = self._pivots
        extents = self._extents
        dimensions = self._dimensions

        def find_candidate_pivots(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in _slice_batches(batches):
                distances = _distances(
                    _normalize_queries(rows["embedding"], dimensions), pivots
                )
                query_idx, pivot_idx = np.nonzero(
                    distances - extents <= rows["reach"].to_numpy()[:, None]
                )
                query_rows = rows.drop_columns("embedding").take(query_idx)
                yield _with_index_key(
                    query_rows, pivot_idx, distances[query_idx, pivot_idx]
                )

        schema = (
            "vec_id long, searched double, reach double, pivot long, distance double"
        )
        query_ranges = queries.select("vec_id", "searched", "reach", "embedding")
        pairs = lookup_join(
            query_ranges.mapInArrow(find_candidate_pivots, schema),
            self._annuli,
            ["pivot"],
        )
        gap = expr("greatest(inner - distance, distance - outer, 0D)")
        # Steps overlap slightly because a distance may round differently when recomputed.
        in_range = pairs.filter(
            gap.between(col("searched") - _ROUNDING_TOLERANCE / 50, col("reach"))
        )
        return in_range.select("vec_id", "cell")

    def narrowed(self, queries: DataFrame, top_k: DataFrame, k: int) -> DataFrame:
        """Set each query's k-th best score (`to_match`) and the pruning `radius` that it implies."""
        kth_scores = top_k.filter(col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS to_match"
        )
        # The minimum 64-bit score may have been clamped from a lower value, so it gives no bound.
        cosine = f"try_divide(nullif(to_match, {-(2**63)}), {_NORM} * {self._longest}D)"
        score_radius = (
            expr(f"sqrt(greatest(2 - 2 * coalesce({cosine}, -1), 0))")
            + _ROUNDING_TOLERANCE
        )
        radius = when(isnull("to_match"), col("radius")).otherwise(score_radius)
        return (
            queries.drop("to_match")
            .join(kth_scores, "vec_id", "left")
            .withColumn("radius", radius)
        )


def top_k_inner_products(
    vectors: DataFrame, queries: DataFrame, k: int, annulus_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return each query's exact top `k` vectors by inner product, or all if there are fewer.

    Both inputs have `vec_id` and an integer `embedding`. Returns `query_id`, a one-based `rank`,
    `vec_id` and `score`; ties go to the smaller id. Scores are clamped to the 64-bit range.
    Pivots are chosen from a sample of at most `MAX_PIVOTS * SAMPLE_PER_PIVOT` vectors and only
    affect how much is pruned. Unclustered data allows little pruning, so the search degrades to
    a full scan in blocks of `annulus_rows`.

    Rows with a null id, vector or component are dropped; zero vectors are kept. Duplicate ids
    resolve to the vector that sorts first. Shorter vectors are zero-padded. Other columns are
    ignored.
    """
    vectors = filter_finite_vectors(vectors)
    queries = filter_finite_vectors(queries)
    with IntermediateTables() as intermediates:
        index = _PivotIndex(
            intermediates, vectors, get_max_dimensions(vectors, queries), annulus_rows
        )
        search_state, results = (
            index.begin(queries, k).withColumn("reach", lit(-1.0)),
            [],
        )
        for fraction in chain(EARLY_SEARCH_STEPS, repeat(1)):
            active_queries = search_state.filter("reach < radius").withColumn(
                "searched", col("reach")
            )
            reach = expr(
                f"greatest(reach, radius - {1 - fraction}D * (radius - least_gap))"
            )
            search_state = intermediates.store(
                active_queries.withColumn("reach", reach)
            )
            if results and search_state.isEmpty():
                return results[0]
            probes = intermediates.store(index.visits(search_state)).join(
                search_state, "vec_id"
            )
            candidates = best_in_cells(
                intermediates,
                index.members,
                probes,
                INTEGER_INNER_PRODUCT,
                k,
                annulus_rows,
            )
            results = [
                store_result(keep_top_k(INTEGER_INNER_PRODUCT, k, candidates, *results))
            ]
            search_state = index.narrowed(search_state, results[0], k)
