from collections import Counter, defaultdict
from itertools import product

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from velolake.llm.frames import (
    IntermediateTables,
    sample_by_hash,
    replicate_to_tiles,
    text_or_empty,
)
from velolake.llm.words import find_words

parts = st.sampled_from([*" \n\x0b\x00aé", "long" * 5, "word" * 9])
texts = st.lists(parts, max_size=9).map("".join)


@settings(deadline=None)
@given(st.lists(texts, max_size=5))
def test_word_hashes_are_equal_iff_words_are_equal(batch):
    result = find_words(pa.array(["skipped", *batch], pa.string())[1:])
    words = [text.encode().split() for text in batch]
    assert [*map(len, words)] == (result.bounds[1:] - result.bounds[:-1]).tolist()
    flat_words = sum(words, [])
    hashes = result.hashes().tolist()
    assert len(set(flat_words)) == len(set(hashes)) == len(set(zip(flat_words, hashes)))


def test_replaces_invalid_utf8_bytes(spark):
    # The invalid UTF-8 is synthetic test data.
    df = spark.sql("SELECT explode(array(STRING(X'61FF'), NULL)) AS text")
    assert [row.text for row in df.select(text_or_empty("text")).collect()] == [
        "a\ufffd",
        "",
    ]


def test_skewed_cell_is_split_into_small_tiles_covering_each_pair_once(spark):
    df = spark.range(900).selectExpr("id", "IF(id < 600, 0, id DIV 3) AS cell")
    df = df.withColumn("is_visitor", expr("id % 4 = 0"))
    tiles = defaultdict(lambda: ([], []))
    cells = defaultdict(lambda: ([], []))
    with IntermediateTables() as intermediates:
        for row in replicate_to_tiles(intermediates, df, "id", lit(1 / 50)).collect():
            tiles[row.tile][row.is_visitor].append(row.id)
    for row in df.collect():
        cells[row.cell][row.is_visitor].append(row.id)
    actual_pairs, expected_pairs = (
        Counter(pair for sides in groups.values() for pair in product(*sides))
        for groups in (tiles, cells)
    )
    assert actual_pairs == expected_pairs
    assert max(len(side) for sides in tiles.values() for side in sides) < 75


def test_hash_sample_has_requested_size_and_is_independent_of_partitioning(spark):
    sample_a, sample_b = (
        sample_by_hash(spark.range(0, 50_000, 1, num_partitions), "id", 30)
        for num_partitions in (1, 7)
    )
    assert sample_a.collect() == sample_b.collect() and sample_a.count() == 30
    assert sample_by_hash(spark.range(20), "id", 30).count() == 20
