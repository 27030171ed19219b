from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan
from velolake.llm import near_duplicates, queries
from velolake.llm.arrays import lengths_to_bounds
from velolake.llm.hyperminhash import (
    DENSIFIED_FLAG,
    estimate_jaccard,
    expected_collisions,
    registers_per_band,
    sketch_sets,
)
from velolake.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes


def reference_clusters(docs, threshold_pct):
    """Cluster by brute force, comparing every pair of documents that share a shingle."""
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, doc in sorted(collect_by_id(docs).items()):
        words = tuple((doc["text"] or "").encode().lower().split())
        shingles[doc_id] = {
            words[i : i + 5] for i in range(max(len(words) - 4, bool(words)))
        }
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    roots = {doc_id: doc_id for doc_id in shingles}
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    for (left, right), overlap in overlaps.items():
        low, high = sorted([roots[left], roots[right]])
        if low != high and 100 * overlap >= threshold_pct * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return words


def build_sketches(*hash_sets):
    return sketch_sets(
        np.concatenate(hash_sets),
        lengths_to_bounds([len(hashes) for hashes in hash_sets]),
    )


def test_register_stores_leading_zeros_and_mantissa_of_min_hash():
    bucket_three_hashes = [3 << 56 | 0b1_1000000001 << 39, 3 << 56 | 1 << 51]
    (registers,) = build_sketches(np.array(bucket_three_hashes, np.uint64))
    assert registers[3] == 2 << 10 | 0b1000000001
    assert set(np.delete(registers, 3)) == {registers[3] | DENSIFIED_FLAG}


@pytest.mark.parametrize("size", [40, 1000, 50_000])
def test_jaccard_estimates_are_unbiased(size):
    rng, errors = np.random.default_rng(size), []
    for _ in range(60):
        hashes = rng.integers(2**64, size=size * 5 // 4, dtype=np.uint64)
        left, right = build_sketches(hashes[:size], hashes[-size:])
        errors.append(
            estimate_jaccard(left, size, right[None], np.array([size]))[0][0] - 0.6
        )
    assert abs(np.mean(errors)) < 0.012 and np.std(errors) < 0.04


def test_random_collision_rate_matches_correction_term():
    unrelated_sets = np.random.default_rng(0).integers(
        2**64, size=(400, 2000), dtype=np.uint64
    )
    sketches = build_sketches(*unrelated_sets)
    collisions = [
        np.sum((a == b) & (a < DENSIFIED_FLAG)) for a, b in combinations(sketches, 2)
    ]
    assert np.mean(collisions) == pytest.approx(
        expected_collisions(2000, np.array(2000)), rel=0.08
    )


def test_lower_thresholds_use_fewer_registers_per_band():
    assert [
        registers_per_band(threshold, 1e-4) for threshold in (0.5, 0.8, 0.85, 1.0)
    ] == [3, 6, 8, 256]


@pytest.mark.parametrize(
    "percent, block_shingles", [(85, 1 << 20), (85, 20_000), (80, 20_000), (80, 9000)]
)
def test_clusters_match_brute_force_across_block_sizes(spark, percent, block_shingles):
    rng = Random(percent)
    base = generate_words(rng, 200)
    chain = [generate_words(rng, 150)]
    tree = [generate_words(rng, 150)]
    for _ in range(60):
        chain.append(apply_random_edits(rng, chain[-1], rng.randint(1, 3)))
        tree.append(apply_random_edits(rng, rng.choice(tree), rng.randint(1, 4)))
    prefix = generate_words(rng, 60)
    groups = [
        [apply_random_edits(rng, base, rng.randint(0, 5)) for _ in range(150)],
        [prefix + generate_words(rng, rng.randint(1, 25)) for _ in range(100)],
        [generate_words(rng, rng.randint(1, 80)) for _ in range(100)],
        chain,
        tree,
    ]
    texts = [" ".join(words) for group in groups for words in group]
    docs = documents(
        spark, texts, rng.sample(range(-(2**62), 2**62, 2**40), len(texts))
    )
    actual = near_duplicate_classes(docs, percent / 100, block_shingles=block_shingles)
    assert_same_rows(actual, reference_clusters(docs, percent))


@pytest.mark.parametrize("versions", [1, 3, 3000])
def test_skewed_bucket_requires_linear_work(spark, monkeypatch, versions):
    row_counts = []
    map_tiles = near_duplicates.map_tiles

    def map_tiles_spy(tiles, *args):
        row_counts.append(tiles.count())
        return map_tiles(tiles, *args)

    monkeypatch.setattr(near_duplicates, "map_tiles", map_tiles_spy)
    rng = Random(4)
    prefix = generate_words(rng, 100)
    suffixes = [generate_words(rng, 28) for _ in range(versions)]
    texts = [prefix + suffixes[i % versions] + [f"no{i}"] for i in range(3000)]
    actual = near_duplicate_classes(
        documents(spark, [*map(" ".join, texts)]), block_shingles=10**5
    )
    assert actual.filter("kept").count() == versions
    assert sum(row_counts) < (2.2 if versions == 3 else 1.1) * 3000


@pytest.fixture
def shuffled_shingles(monkeypatch):
    """Record the input row count of each salted join whose only join key is `shingle`."""
    row_counts = []
    salted_join = near_duplicates.salted_join

    def salted_join_spy(df, lookup, keys, how):
        if keys == ["shingle"]:
            row_counts.append(df.count())
        return salted_join(df, lookup, keys, how)

    monkeypatch.setattr(near_duplicates, "salted_join", salted_join_spy)
    return row_counts


def test_split_group_does_not_shuffle_shingles_of_resolved_groups(
    spark, shuffled_shingles
):
    rng = Random(5)
    prefix = generate_words(rng, 60)
    originals = [generate_words(rng, 200) for _ in range(100)]
    split_group = [prefix + generate_words(rng, 12) for _ in range(60)]
    texts = [
        *split_group,
        *originals,
        *(apply_random_edits(rng, words, 1) for words in originals),
    ]
    docs = documents(spark, [*map(" ".join, texts)])
    assert_same_rows(
        near_duplicate_classes(docs, block_shingles=20_000),
        reference_clusters(docs, 80),
    )
    assert 0 < sum(shuffled_shingles) <= sum(map(len, split_group))


def test_candidate_overlaps_are_counted_in_batches_without_losing_matches(
    spark, shuffled_shingles
):
    rng = Random(6)
    prefix = generate_words(rng, 1500)
    texts = [prefix + generate_words(rng, rng.randint(100, 500)) for _ in range(50)]
    docs = documents(spark, [*map(" ".join, texts)])
    assert_same_rows(
        near_duplicate_classes(docs, block_shingles=5000), reference_clusters(docs, 80)
    )
    assert len(shuffled_shingles) == 3 and max(shuffled_shingles) < 0.4 * sum(
        map(len, texts)
    )


def test_skewed_ids_are_partially_deduplicated_before_shuffle(spark):
    deduped_df = drop_near_duplicates(
        documents(spark, ["a", "b", "c"] * 50, [1, 2, 3] * 50)
    )
    assert deduped_df.count() == 3 and "1, Partial" in get_physical_plan(deduped_df)


def test_handles_edge_case_texts_long_texts_and_threshold_boundary(spark):
    rng = Random(2)
    long_doc = generate_words(rng, 200_000)
    at_threshold = generate_words(rng, 104)
    below_threshold = generate_words(rng, 104)
    pairs = [
        long_doc,
        apply_random_edits(rng, long_doc, 500),
        at_threshold,
        at_threshold[:89],
        below_threshold,
        below_threshold[:88],
    ]
    texts = [
        *map(" ".join, pairs),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "two\tWORDS",
        "É",
        "é",
    ]
    docs = documents(spark, texts)
    actual = near_duplicate_classes(with_conflicting_columns(docs), 0.85)
    assert [collect_by_id(actual)[doc_id]["component_id"] for doc_id in (1, 3, 5)] == [
        0,
        2,
        5,
    ]
    assert_same_rows(actual, reference_clusters(docs, 85))


def test_keeps_one_row_per_cluster_and_rows_with_null_id(spark):
    docs = documents(
        spark, ["x", "x", "x", "b", "a", "x", None], [1, 1, 2, 3, 3, None, 4]
    )
    deduped_df = drop_near_duplicates(with_conflicting_columns(docs))
    assert deduped_df.columns == with_conflicting_columns(docs).columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [(1, "x"), (3, "a"), (None, "x"), (4, None)],
    )


def test_empty_input_produces_no_clusters(spark):
    assert near_duplicate_classes(documents(spark, [])).collect() == []


def test_sample_corpus_clusters_match_brute_force(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    assert_same_rows(
        queries.near_duplicates(spark, sample_dir), reference_clusters(docs, 85)
    )
