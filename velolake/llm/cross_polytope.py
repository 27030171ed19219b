"""Approximate nearest neighbour search with cross-polytope locality-sensitive hashing (LSH).

Based on Andoni et al., "Practical and Optimal LSH for Angular Distance" (2015). Each vector is
rotated and hashed to the nearest signed axis. The rotation is approximated by three rounds of
random sign flips and Hadamard transforms. A bucket id concatenates several such hashes, more for
larger datasets. Each query probes its closest buckets, and the candidates are scored exactly.

The number of probes needed depends on the data, so it is calibrated against the exact neighbours
of a sample of the queries.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from velolake.llm.frames import IntermediateTables, sample_by_hash, store_result
from velolake.llm.vectors import (
    BLOCK_ROWS,
    EUCLIDEAN,
    as_matrix,
    best_in_cells,
    get_max_dimensions,
    filter_finite_vectors,
    keep_top_k,
)

BUCKET_ROWS = 256
# Each hash table adds a copy of the vectors to the shuffle, so limit the tables searched per pass.
TABLES_PER_PASS = 3

_MIN_BITS = 4
_SIGN_FLIPS = 3
_MAX_BATCH_ELEMENTS = 1 << 21


def hadamard_transform(vectors: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Hadamard transform to each row. Row length must be a power of two."""
    width = vectors.shape[1]
    for _ in range(width.bit_length() - 1):
        even, odd = vectors[:, 0::2], vectors[:, 1::2]
        vectors = np.hstack([even + odd, even - odd])
    return vectors / math.sqrt(width)


def _top_k_per_row(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's `k` largest values in descending order, and their column indices."""
    columns = np.argsort(-values, kind="stable")[:, :k]
    return np.take_along_axis(values, columns, axis=1), columns


class CrossPolytopeHash:
    """Cross-polytope LSH with `tables` independent hash tables of `2 ** bits` buckets each."""

    def __init__(self, dimensions: int, tables: int, bits: int, seed: int):
        self.width = 1 << (dimensions - 1).bit_length()
        self.tables, self.buckets = tables, 1 << bits
        hash_bits = self.width.bit_length()
        # The last rotation uses fewer axes if needed, so that the total is exactly `bits` bits.
        self._axes = [
            1 << (min(hash_bits, bits - used) - 1) for used in range(0, bits, hash_bits)
        ]
        shape = (tables, len(self._axes), _SIGN_FLIPS, self.width)
        self._signs = np.random.default_rng(seed).choice([-1.0, 1.0], shape)

    def probe(self, embeddings: pa.Array, table: int, probes: int) -> np.ndarray:
        """Return the top `probes` buckets for each vector, starting with the one it hashes to.

        A bucket's score is the sum of the vector's coordinates along the bucket's axes. The norm
        scales all scores equally, so vectors do not need to be normalized.
        """
        vectors = as_matrix(embeddings, self.width)
        scores = np.zeros((len(vectors), 1))
        buckets = np.zeros((len(vectors), 1), np.int64)
        for axes, flips in zip(self._axes, self._signs[table]):
            rotated = vectors
            for signs in flips:
                rotated = hadamard_transform(rotated * signs)
            projections, axis = _top_k_per_row(
                np.hstack([rotated[:, :axes], -rotated[:, :axes]]), probes
            )
            sums = (scores[:, :, None] + projections[:, None, :]).reshape(
                len(vectors), -1
            )
            candidates = (buckets[:, :, None] * 2 * axes + axis[:, None, :]).reshape(
                len(vectors), -1
            )
            scores, top_indices = _top_k_per_row(sums, probes)
            buckets = np.take_along_axis(candidates, top_indices, axis=1)
        return buckets

    def slices(self, rows: pa.RecordBatch | pa.Table, probes: int) -> Iterator:
        """Split the rows into slices that can be probed in bounded memory."""
        size = max(1, _MAX_BATCH_ELEMENTS // (probes * 2 * self.width))
        return (rows.slice(offset, size) for offset in range(0, len(rows), size))


def _assign_buckets(
    vectors: DataFrame, lsh: CrossPolytopeHash, tables: Sequence[int], probes: int
) -> DataFrame:
    """Emit one row per vector, hash table and probe, with the bucket id in `cell`."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (chunk for batch in batches for chunk in lsh.slices(batch, probes)):
            replicated = rows.take(np.repeat(np.arange(len(rows)), probes))
            for table in tables:
                cells = table * lsh.buckets + lsh.probe(
                    rows["embedding"], table, probes
                )
                yield replicated.append_column("cell", pa.array(cells.ravel()))

    return vectors.mapInArrow(assign, f"{vectors.schema.toDDL()}, cell BIGINT")


def _compute_ground_truth(
    intermediates: IntermediateTables,
    vectors: DataFrame,
    sample: DataFrame,
    k: int,
    block_rows: int,
) -> pa.Table:
    """Pair each query vector in a bounded sample with its `k` exact nearest neighbours."""
    single_cell_dfs = (df.withColumn("cell", lit(0)) for df in (vectors, sample))
    top_k = keep_top_k(
        EUCLIDEAN,
        k,
        best_in_cells(intermediates, *single_cell_dfs, EUCLIDEAN, k, block_rows),
    )
    pairs = top_k.join(broadcast(sample.toDF("query_id", "query")), "query_id")
    return vectors.join(broadcast(intermediates.store(pairs)), "vec_id").toArrow()


def _estimate_probes_for_recall(
    lsh: CrossPolytopeHash, ground_truth: pa.Table, recall: float
) -> int:
    """Estimate the minimum number of probes per table needed to reach the target recall."""

    def is_hit(pairs: pa.Table, table: int, probes: int) -> np.ndarray:
        neighbour_buckets = lsh.probe(pairs["embedding"], table, 1)
        return (lsh.probe(pairs["query"], table, probes) == neighbour_buckets).any(
            axis=1
        )

    def count_hits(probes: int) -> int:
        return sum(
            np.any(
                [is_hit(pairs, table, probes) for table in range(lsh.tables)], axis=0
            ).sum()
            for pairs in lsh.slices(ground_truth, probes)
        )

    probes = 1
    while count_hits(probes) < recall * len(ground_truth):
        probes = min(math.ceil(1.25 * probes), lsh.buckets)
    return probes


def approximate_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.97,
    tables: int = 6,
    sample_queries: int = 200,
    seed: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each query by Euclidean distance.

    Both inputs need `vec_id` and `embedding`. Returns `query_id`, a 1-based `rank`, `vec_id` and
    the exact distance as `score`, with ties broken by the smaller id. Every vector is indexed. The
    probe count is calibrated to reach the target `recall` on up to `sample_queries` queries.
    Queries with fewer than `k` results are retried with more probes, so they return every vector
    if fewer than `k` exist.

    Rows are dropped if their id is null, or their vector is null, all zeros, or has a null or
    non-finite component. Duplicate ids keep the minimum vector. Shorter vectors are zero-padded.
    Other columns are ignored.
    """
    if not 0 <= recall <= 1:
        raise ValueError("recall must be a share between 0 and 1")
    vectors, queries = (
        filter_finite_vectors(df).filter("exists(embedding, x -> x <> 0)")
        for df in (vectors, queries)
    )
    bits = max(_MIN_BITS, (vectors.count() // BUCKET_ROWS).bit_length() - 1)
    lsh = CrossPolytopeHash(get_max_dimensions(vectors, queries), tables, bits, seed)
    with IntermediateTables() as intermediates:
        sample = intermediates.store(sample_by_hash(queries, "vec_id", sample_queries))
        ground_truth = _compute_ground_truth(
            intermediates, vectors, sample, k, block_rows
        )
        probes, results = _estimate_probes_for_recall(lsh, ground_truth, recall), []
        while True:
            for table_batch in batched(range(tables), TABLES_PER_PASS):
                bucketed_vectors = _assign_buckets(vectors, lsh, table_batch, 1)
                bucketed_queries = _assign_buckets(queries, lsh, table_batch, probes)
                candidates = best_in_cells(
                    intermediates,
                    bucketed_vectors,
                    bucketed_queries,
                    EUCLIDEAN,
                    k,
                    block_rows,
                )
                results = [store_result(keep_top_k(EUCLIDEAN, k, candidates, *results))]
            completed_ids = (
                results[0].filter(col("rank") == k).selectExpr("query_id AS vec_id")
            )
            queries = intermediates.store(
                queries.join(completed_ids, "vec_id", "left_anti")
            )
            if probes == lsh.buckets or queries.isEmpty():
                return results[0]
            probes = min(8 * probes, lsh.buckets)
