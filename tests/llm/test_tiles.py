"""Test top-k scoring within a single tile of vectors against a brute-force reference."""

import math

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from velolake.llm.vectors import EUCLIDEAN, INTEGER_INNER_PRODUCT, top_k_in_tile

SMALL_INTS = st.integers(-3, 3)
LARGE_INTS = st.sampled_from([-(2**45), 2**31, 2**31 + 1, 2**45])


def tiles(components, thresholds):
    """Return a strategy for (vectors, queries), where each query has an optional score threshold.

    Vector and query IDs are their zero-based list indices.
    """
    vector = st.lists(components, min_size=2, max_size=2)
    query = st.tuples(vector, st.none() | thresholds)
    return st.tuples(st.lists(vector, min_size=1), st.lists(query, min_size=1))


def assert_top_k_matches_brute_force(tile, k, metric, score_fn, arrow_type):
    vectors, queries = tile
    sign = -1 if metric.highest_first else 1
    expected = []
    for query_id, (query, threshold) in enumerate(queries):
        costs = [
            (sign * score_fn(query, vector), i)
            for i, vector in enumerate(vectors)
            if i != query_id
        ]
        for cost, vec_id in sorted(costs)[:k]:
            if threshold is None or cost <= sign * threshold:
                expected.append(
                    {"query_id": query_id, "vec_id": vec_id, "score": sign * cost}
                )
    columns = {
        "vec_id": [*range(len(vectors)), *range(len(queries))],
        "embedding": pa.array(
            vectors + [query for query, _ in queries], pa.list_(arrow_type)
        ),
        "to_match": pa.array(
            [None] * len(vectors) + [threshold for _, threshold in queries], arrow_type
        ),
        "is_visitor": [False] * len(vectors) + [True] * len(queries),
    }
    assert top_k_in_tile(pa.table(columns), metric, k).to_pylist() == expected


@settings(max_examples=500, deadline=None)
@given(
    tiles(SMALL_INTS | LARGE_INTS, SMALL_INTS | st.sampled_from([-(2**63), 2**63 - 1])),
    st.integers(1, 4),
)
def test_inner_products_match_brute_force_with_ties_and_int64_overflow(tile, k):
    def saturating_inner_product(a, b):
        return min(max(a[0] * b[0] + a[1] * b[1], -(2**63)), 2**63 - 1)

    assert_top_k_matches_brute_force(
        tile, k, INTEGER_INNER_PRODUCT, saturating_inner_product, pa.int64()
    )


@settings(max_examples=500, deadline=None)
@given(
    tiles(SMALL_INTS | SMALL_INTS.map(lambda x: x + 10**7), st.integers(0, 5)),
    st.integers(1, 4),
)
def test_distances_match_brute_force_with_ties_and_large_coordinates(tile, k):
    def euclidean_distance(a, b):
        return math.sqrt((a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2)

    assert_top_k_matches_brute_force(
        tile, k, EUCLIDEAN, euclidean_distance, pa.float64()
    )
