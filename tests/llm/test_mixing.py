import re
from collections import Counter
from itertools import cycle
from random import Random

import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import collect_records
from velolake.llm import queries
from velolake.llm.frames import IntermediateTables, with_prefix_sums
from velolake.llm.mixing import mix_sources, expand_epochs, assign_cyclic_weights


def count_words(text):
    return len(re.findall(r"[^ \t-\r]+", text or ""))


def reference_targets(docs):
    """Return source sizes and targets, iteratively capping at 3x size and reallocating the rest."""
    sizes = Counter()
    for doc in docs:
        sizes[doc["source"]] += count_words(doc["text"])
    uncapped = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    capped = {}
    while uncapped:
        scale = (sizes.total() - sum(capped.values())) / sum(uncapped.values())
        over_cap = [
            source
            for source in uncapped
            if uncapped[source] * scale > 3 * sizes[source]
        ]
        if not over_cap:
            break
        for source in over_cap:
            capped[source] = 3 * sizes[source]
            del uncapped[source]
    return sizes, capped | {
        source: weight * scale for source, weight in uncapped.items()
    }


def assert_exact_mix(mixed):
    sizes, targets = reference_targets(mixed)
    sampled_words = Counter()
    truncated_docs = Counter()
    for row in mixed:
        source, size = row["source"], row["size"]
        assert (size, row["source_size"]) == (count_words(row["text"]), sizes[source])
        assert row["target"] == pytest.approx(targets[source])
        epochs = int(row["target"] + 0.5) // max(sizes[source], 1)
        assert epochs * size <= row["taken"] <= min(epochs + 1, 3) * size
        sampled_words[source] += row["taken"]
        truncated_docs[source] += bool(size and row["taken"] % size)
    assert all(
        abs(sampled_words[source] - target) <= 0.5001
        for source, target in targets.items()
    )
    assert max(truncated_docs.values()) <= 1


@pytest.fixture
def uneven(spark):
    rng = Random(3)
    sources = (
        ["hot"] * 300
        + ["Zed", "ä", "\uffff", "𝔞", "", None] * 20
        + ["tiny", "small", "small"]
    )
    texts = [" \n".join(generate_words(rng, rng.randint(1, 60))) for _ in sources]
    texts += [*EDGE_CASE_TEXTS, " ".join(generate_words(rng, 100_000)), None]
    sources += ["odd"] * len(EDGE_CASE_TEXTS) + ["hot", "wordless"]
    return documents(spark, texts, [None, *range(1, len(texts))], sources)


@pytest.fixture
def many_ranges(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_prefix_sums_carry_across_range_partitions(spark, many_ranges):
    df = spark.range(3000).selectExpr("id", "CAST(id % 10 = 0 AS INT) AS side")
    with IntermediateTables() as intermediates:
        actual = collect_by_id(
            with_prefix_sums(intermediates, df, ["side"], ["id"], total=col("id")), "id"
        )
    totals = Counter()
    for row_id in range(3000):
        assert actual[row_id]["total"] == totals[actual[row_id]["side"]]
        totals[actual[row_id]["side"]] += row_id


def test_skewed_sources_get_exact_word_budgets(uneven, many_ranges):
    docs = with_conflicting_columns(uneven)
    mixed = collect_records(mix_sources(docs, assign_cyclic_weights(docs, [5, 2, 1])))
    assert len(mixed) == docs.count() and {row["lot"] for row in mixed} == {"mine"}
    assert any(row["taken"] == 3 * row["size"] > 0 for row in mixed)
    assert_exact_mix(mixed)


def test_mix_depends_on_seed_but_not_partitioning(uneven):
    weights = assign_cyclic_weights(uneven, [5, 2, 1])
    baseline = collect_by_id(mix_sources(uneven, weights))
    assert (
        collect_by_id(mix_sources(uneven.repartition(7, "text"), weights)) == baseline
    )
    assert collect_by_id(mix_sources(uneven, weights, seed=1)) != baseline


def test_expanded_epochs_match_sampled_word_counts(uneven):
    mixed = mix_sources(uneven, assign_cyclic_weights(uneven, [5, 2, 1]))
    plan = collect_by_id(mixed)
    word_counts = Counter()
    for row in collect_records(expand_epochs(mixed)):
        assert list(row) == uneven.columns and plan[row["doc_id"]]["text"].startswith(
            row["text"]
        )
        word_counts[row["doc_id"]] += count_words(row["text"])
    assert word_counts == {
        doc_id: row["taken"] for doc_id, row in plan.items() if row["taken"]
    }


def test_duplicate_rows_are_truncated_equally_and_unweighted_sources_are_not_sampled(
    spark,
):
    docs = documents(spark, ["a b c d"] * 3, [1, 1, 2], ["kept", "kept", "unlisted"])
    weights = spark.createDataFrame([("kept", 1.0)], "source string, weight double")
    mixed = collect_records(mix_sources(docs, weights, share=0.5))
    assert sorted((row["doc_id"], row["taken"]) for row in mixed) == [
        (1, 3),
        (1, 3),
        (2, 0),
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_samples_nothing_when_input_has_no_words(spark, texts):
    docs = documents(spark, texts)
    mixed = collect_records(mix_sources(docs, assign_cyclic_weights(docs, [1])))
    assert [(row["target"], row["taken"]) for row in mixed] == [(0, 0)] * len(texts)


def test_sample_corpus_mix_matches_reference_targets(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    mixed = queries.source_mix(spark, sample_dir)
    assert [dtype for _, dtype in mixed.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "double",
        "bigint",
    ]
    assert_exact_mix(collect_records(docs.join(mixed, "doc_id", "left")))
