import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import collect_by_id, with_conflicting_columns
from tests.support import assert_same_rows, collect_records
from velolake.llm import pivot_index, queries
from velolake.llm.cross_polytope import (
    CrossPolytopeHash,
    approximate_neighbours,
    hadamard_transform,
)
from velolake.llm.pivot_index import top_k_inner_products, quantize

INVALID_VECTORS = [
    (-1, None),
    (-2, [1.0, None]),
    (-3, [math.nan, 1.0]),
    (-4, [-math.inf]),
    (None, [1.0]),
]


def table(spark, rows):
    df = spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")
    return with_conflicting_columns(df)


def generate_clustered_vectors(count, dimensions, n_clusters):
    rng = np.random.default_rng(count)
    centroids = rng.normal(size=(n_clusters, dimensions))[
        rng.integers(n_clusters, size=count)
    ]
    return dict(
        enumerate((centroids + 0.05 * rng.normal(size=centroids.shape)).tolist())
    )


def reference_top_k(vectors, query_ids, k, score_fn, sign=1):
    for query_id in query_ids:
        candidate_ids = (i for i in vectors if i != query_id)
        costs = sorted(
            (sign * score_fn(vectors[query_id], vectors[i]), i) for i in candidate_ids
        )
        for rank, (cost, vec_id) in enumerate(costs[:k], 1):
            yield query_id, rank, vec_id, sign * cost


def product(one, other):
    inner_product = sum(
        math.floor(64 * a) * math.floor(64 * b) for a, b in zip(one, other)
    )
    return min(max(inner_product, -(2**63)), 2**63 - 1)


def compute_recall(neighbours_df, vectors, query_ids):
    hits_by_query = defaultdict(list)
    for row in sorted(collect_records(neighbours_df), key=lambda row: row["rank"]):
        distance = math.dist(vectors[row["query_id"]], vectors[row["vec_id"]])
        assert row["score"] == pytest.approx(distance, rel=1e-12)
        hits_by_query[row["query_id"]].append((row["score"], row["vec_id"]))
    assert hits_by_query.keys() == set(query_ids)
    assert all(
        len(set(hits)) == 10 and hits == sorted(hits) for hits in hits_by_query.values()
    )
    expected = [
        (query_id, true_id)
        for query_id, _, true_id, _ in reference_top_k(
            vectors, query_ids, 10, math.dist
        )
    ]
    return np.mean(
        [
            any(true_id == vec_id for _, vec_id in hits_by_query[query_id])
            for query_id, true_id in expected
        ]
    )


def test_hadamard_transform_of_identity_is_a_normalized_hadamard_matrix():
    matrix = hadamard_transform(np.eye(16))
    assert np.allclose(np.abs(matrix), 0.25) and np.allclose(
        matrix @ matrix.T, np.eye(16)
    )


def test_probe_sequence_covers_all_buckets_and_is_scale_invariant():
    lsh = CrossPolytopeHash(dimensions=6, tables=2, bits=6, seed=0)
    vectors = np.random.default_rng(0).normal(size=(50, 6))
    probed_buckets = lsh.probe(pa.array(vectors.tolist()), 1, 64)
    assert (np.sort(probed_buckets) == np.arange(64)).all()
    assert (
        lsh.probe(pa.array((8 * vectors).tolist()), 1, 5) == probed_buckets[:, :5]
    ).all()


def test_recall_is_high_with_varying_norms_and_many_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    embeddings = rng.normal(size=(6000, 24)) * rng.uniform(0.5, 2, size=(6000, 1))
    embeddings[::3] = embeddings[0]
    vectors = dict(enumerate(embeddings.tolist()))
    vectors_df = table(spark, vectors.items())
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    neighbours_df = approximate_neighbours(
        vectors_df, queries_df, sample_queries=60, block_rows=300
    )
    assert compute_recall(neighbours_df, vectors, range(0, 6000, 20)) >= 0.9


def test_returns_all_valid_vectors_when_fewer_than_k_exist(spark):
    valid_vectors = {
        0: [1.0, 0.0],
        1: [-1.0, 0.0],
        2: [0.0, 1.0],
        3: [0.0, -1.0],
        4: [1e30, 0.0],
    }
    edge_case_rows = [
        (5, [0.0, 0.0]),
        (6, []),
        (0, [1.0, 0.0]),
        (2, [7.0, 7.0]),
        (7, [1.0]),
    ]
    df = table(spark, [*valid_vectors.items(), *INVALID_VECTORS, *edge_case_rows])
    valid_vectors[7] = [1.0, 0.0]
    assert_same_rows(
        approximate_neighbours(df, df),
        reference_top_k(valid_vectors, valid_vectors, 10, math.dist),
    )


def test_recall_is_high_on_sample_embeddings(spark, sample_dir):
    rows_by_id = collect_by_id(
        queries.read_table(spark, sample_dir, "embeddings"), "vec_id"
    )
    vectors = {
        vec_id: row["embedding"]
        for vec_id, row in rows_by_id.items()
        if row["embedding"]
    }
    query_ids = [vec_id for vec_id in vectors if vec_id % 100 == 0]
    assert (
        compute_recall(
            queries.nearest_neighbours(spark, sample_dir), vectors, query_ids
        )
        >= 0.9
    )


def test_search_on_clustered_vectors_is_exact_and_prunes_most_annuli(
    spark, monkeypatch
):
    probe_counts = []
    original_search = pivot_index.best_in_cells

    def search_spy(steps, members_df, probes_df, *args):
        probe_counts.append(probes_df.count())
        return original_search(steps, members_df, probes_df, *args)

    monkeypatch.setattr(pivot_index, "best_in_cells", search_spy)
    vectors = generate_clustered_vectors(2000, 16, 12)
    quantized_df = quantize(table(spark, vectors.items()), 64)
    top_k_df = top_k_inner_products(
        quantized_df, quantized_df.filter("vec_id % 20 = 0"), 5, annulus_rows=25
    )
    assert_same_rows(
        top_k_df, reference_top_k(vectors, range(0, 2000, 20), 5, product, sign=-1)
    )
    assert sum(probe_counts) < 0.4 * 100 * (2000 / 25)


def test_inner_products_are_exact_when_annuli_exceed_one_scoring_batch(spark):
    embeddings = np.random.default_rng(3).uniform(-1, 1, size=(9000, 12))
    quantized_df = quantize(table(spark, enumerate(embeddings.tolist())), 64)
    quantized_matrix = np.floor(64 * embeddings).astype(np.int64)
    expected = []
    for query_id in range(0, 9000, 20):
        scores = quantized_matrix @ quantized_matrix[query_id]
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ]
        expected += [
            (query_id, rank, vec_id, int(scores[vec_id]))
            for rank, vec_id in enumerate(ranked_ids[:20], 1)
        ]
    assert_same_rows(
        top_k_inner_products(quantized_df, quantized_df.filter("vec_id % 20 = 0"), 20),
        expected,
    )


def test_inner_product_ties_are_broken_by_lowest_id_across_annuli(spark):
    embeddings = np.random.default_rng(2).integers(-1, 2, size=(600, 3)) / 64
    embeddings[::3] = 1 / 64
    vectors = dict(enumerate(embeddings.tolist()))
    quantized_df = quantize(table(spark, vectors.items()), 64)
    top_k_df = top_k_inner_products(
        quantized_df, quantized_df.filter("vec_id % 5 = 0"), 20, annulus_rows=16
    )
    assert_same_rows(
        top_k_df, reference_top_k(vectors, range(0, 600, 5), 20, product, sign=-1)
    )


@pytest.mark.parametrize("k", [2, 20])
def test_inner_products_are_exact_for_edge_case_and_large_magnitude_vectors(spark, k):
    valid_vectors = [
        [0.0, 0.0],
        [],
        [-0.001],
        [3e7, 1 / 64],
        [3e7, 2 / 64],
        [1e12, 1.0],
        [-1e12, 1.0],
    ]
    vectors = dict(enumerate(valid_vectors))
    quantized_df = with_conflicting_columns(
        quantize(table(spark, [*vectors.items()] * 2 + INVALID_VECTORS), 64)
    )
    top_k_df = top_k_inner_products(quantized_df, quantized_df, k, annulus_rows=3)
    assert_same_rows(top_k_df, reference_top_k(vectors, vectors, k, product, sign=-1))


@pytest.mark.parametrize("given", [[], [(0, [1.0])]])
def test_empty_or_single_vector_input_returns_no_neighbours(spark, given):
    vectors_df = table(spark, given)
    assert approximate_neighbours(vectors_df, vectors_df).collect() == []
    assert (
        top_k_inner_products(
            quantize(vectors_df, 64), quantize(vectors_df, 64), 3
        ).collect()
        == []
    )
