from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from velolake.llm.arrays import mix64
from velolake.llm.recompression import recompress, find_window_cores
from velolake.llm.repeated_passages import remove_repeated_passages

# Runs and periodic patterns over a small vocabulary are the most likely to expose inconsistent parses.
periodic_patterns = st.tuples(
    st.lists(st.integers(1, 3), min_size=1, max_size=5), st.integers(1, 12)
)
word_hashes = st.lists(periodic_patterns, min_size=1, max_size=12).map(
    lambda patterns: mix64(
        np.concatenate([pattern * repeats for pattern, repeats in patterns]).astype(
            "u8"
        )
    )
)


def assert_equals_brute_force(docs_df, window):
    actual_by_id = collect_by_id(remove_repeated_passages(docs_df, window))
    seen_windows = set()
    docs_by_id = collect_by_id(docs_df)
    assert actual_by_id.keys() == docs_by_id.keys()
    for doc_id, doc in sorted(docs_by_id.items()):
        words, removed_positions = tuple((doc["text"] or "").encode().split()), set()
        for start in range(len(words) - window + 1):
            if words[start : start + window] in seen_windows:
                removed_positions.update(range(start, start + window))
            seen_windows.add(words[start : start + window])
        row = actual_by_id[doc_id]
        assert (row["n_words"], row["n_removed"]) == (
            len(words),
            len(removed_positions),
        )
        assert {
            i for span in row["removed"] for i in range(*span.values())
        } == removed_positions
        expected_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        assert row["text"].encode().split() == expected_words


@settings(deadline=None)
@given(word_hashes)
def test_symbol_name_always_expands_to_the_same_words(words):
    expansion_by_name = {}
    for symbols in recompress(words):
        for name, start, end in zip(symbols.name, symbols.start, symbols.end):
            expansion = words[start:end].tobytes()
            assert expansion_by_name.setdefault(name, expansion) == expansion


@settings(max_examples=500, deadline=None)
@given(word_hashes, word_hashes, word_hashes, st.sampled_from([1, 3, 8, 20, 50]))
def test_equal_windows_have_equal_cores_regardless_of_context(
    shared, left, right, window
):
    core_by_window = {}
    for parts in (
        [shared],
        [left, shared, right],
        [right, shared],
        [shared, left, shared],
    ):
        if len(words := np.concatenate(parts)) >= window:
            for start, (name, position) in enumerate(
                zip(*find_window_cores(words, window))
            ):
                core = name, position - start
                assert (
                    core_by_window.setdefault(
                        words[start : start + window].tobytes(), core
                    )
                    == core
                )


def test_most_adjacent_windows_share_a_core():
    _, positions = find_window_cores(mix64(np.arange(20_000, dtype=np.uint64)), 20)
    assert np.count_nonzero(np.diff(positions)) < len(positions) / 6


@pytest.mark.parametrize("window", [1, 4, 20, 200])
def test_deduplication_matches_brute_force_on_injected_and_periodic_repeats(
    spark, window
):
    rng = Random(window)
    passages = [
        generate_words(rng, size or 1)
        for size in (window - 1, window, window + 1, 3 * window)
    ]
    texts = [
        generate_words(rng, rng.randrange(30))
        + rng.choice(passages)
        + generate_words(rng, i % 9)
        for i in range(150)
    ]
    texts += [
        rng.choices("ab", k=4000),
        ["a"] * 500,
        ["a", "b", "c"] * 300,
        passages[3] * 3,
    ]
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    ids = rng.sample(range(-(2**62), 2**62, 2**40), len(texts))
    assert_equals_brute_force(
        with_conflicting_columns(documents(spark, texts, ids)), window
    )


def test_very_long_text_is_deduplicated_without_truncation(spark):
    words = generate_words(Random(5), 200_000)
    texts = [words[65_500:65_600], words + words[131_060:131_090], words[-20:]]
    assert_equals_brute_force(documents(spark, [*map(" ".join, texts)]), 20)


def test_preserves_remaining_whitespace_and_returns_one_row_per_id(spark):
    texts = ["a b c", "a b c", " x\n\na  b\tc y ", "z", "a b c"]
    deduplicated_df = remove_repeated_passages(
        documents(spark, texts, [1, 1, 2, 2, None]), 3
    )
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [(1, "a b c"), (2, " x\n\ny ")]
    )


@pytest.mark.parametrize("texts", [[], [None]])
def test_removes_nothing_from_empty_input_or_null_text(spark, texts):
    assert_equals_brute_force(documents(spark, texts), 20)
