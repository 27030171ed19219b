import math
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import collect_records
from velolake.llm import queries
from velolake.llm.fragments import read_tokenizer
from velolake.llm.packing import (
    assemble_sequences,
    pack_pieces,
    place_by_sum_of_squares,
)
from velolake.llm.pieces import tokenize_into_chunks


def reference_chunks(docs, tokenizer_path, chunk_size):
    tokenizer = Tokenizer.from_str(read_tokenizer(tokenizer_path))
    for doc in collect_records(docs):
        ids = tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids + [0]
        for chunk_index, start in enumerate(range(0, len(ids), chunk_size)):
            chunk = np.array(ids[start : start + chunk_size], "<u4")
            yield doc["doc_id"], chunk_index, start, len(chunk), chunk.tobytes()


def count_gapless_sequences(packed, capacity) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(packed, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(deadline=None)
@given(st.lists(st.integers(1, 12), max_size=60))
def test_chunk_placement_minimizes_sum_of_squares(lengths):
    def compute_cost(target_bin, length):
        gaps = Counter(
            12 - used - length * (bin_id == target_bin) for bin_id, used in bins.items()
        )
        return sum(count**2 for gap, count in gaps.items() if gap)

    bins = Counter()
    for length, chosen_bin, offset in zip(
        lengths, *place_by_sum_of_squares(lengths, 12)
    ):
        candidates = [bin_id for bin_id, used in bins.items() if used + length <= 12]
        assert chosen_bin in candidates if candidates else chosen_bin == len(bins)
        assert all(
            compute_cost(chosen_bin, length) <= compute_cost(bin_id, length)
            for bin_id in candidates
        )
        assert offset == bins[chosen_bin]
        bins[chosen_bin] += length


@pytest.mark.parametrize(
    "tokenizer", [queries.PACKING_TOKENIZER, queries.COUNTING_TOKENIZER]
)
def test_chunks_and_packs_edge_case_long_and_duplicate_rows(spark, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(generate_words(Random(1), 200_000)),
        "a " * 99,
        "twice",
        "twice",
        "no id",
    ]
    docs = documents(spark, texts, [*range(len(texts) - 3), 99, 99, None])
    chunks = tokenize_into_chunks(
        with_conflicting_columns(docs), tokenizer, 100, end_id=0
    )
    packed = collect_records(pack_pieces(chunks, 100, shard_pieces=500))
    actual = Counter(tuple(row.values())[:5] for row in packed)
    assert actual == Counter(reference_chunks(docs, tokenizer, 100))
    count_gapless_sequences(packed, 100)


def test_packing_preserves_extra_columns_and_drops_zero_or_null_lengths(spark):
    df = with_conflicting_columns(
        spark.createDataFrame([(3,), (3,), (0,), (None,)], "n long")
    )
    packed = collect_records(
        pack_pieces(df.drop("length").withColumnRenamed("n", "length"), 6)
    )
    assert sorted((row["offset"], row["number"], row["a.b"]) for row in packed) == [
        (0, "mine", "mine"),
        (3, "mine", "mine"),
    ]


@pytest.mark.parametrize("length, fewest", [(1, 2), (10, 20), (45, 100), (100, 200)])
def test_merges_partially_filled_sequences_across_shards(spark, length, fewest):
    chunks = spark.range(200, numPartitions=3).selectExpr("id", f"{length} AS length")
    packed = collect_records(pack_pieces(chunks, 100, shard_pieces=25))
    assert sorted(row["id"] for row in packed) == list(range(200))
    assert count_gapless_sequences(packed, 100) == fewest


def test_raises_when_chunk_exceeds_capacity(spark):
    with pytest.raises(ValueError, match="7 tokens"):
        pack_pieces(spark.createDataFrame([(7,)], "length long"), 6)


def test_empty_input_produces_no_sequences(spark):
    assert (
        pack_pieces(queries.build_training_chunks(documents(spark, [])), 2048).collect()
        == []
    )


def test_assembled_sequences_contain_each_chunk_at_its_offset(spark):
    docs = documents(
        spark, [" ".join(generate_words(Random(size), size)) for size in range(40)]
    )
    packed = pack_pieces(
        tokenize_into_chunks(docs, queries.PACKING_TOKENIZER, 64, end_id=0), 64
    )
    sequences = {
        row["sequence_id"]: row for row in collect_records(assemble_sequences(packed))
    }
    for chunk in collect_records(packed):
        sequence = sequences[chunk["sequence_id"]]
        offset = chunk["offset"]
        assert (
            sequence["ids"][4 * offset : 4 * (offset + chunk["length"])] == chunk["ids"]
        )
        assert sequence["doc_ids"][sequence["offsets"].index(offset)] == chunk["doc_id"]


def test_sample_corpus_packing_is_near_optimal(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    packed = collect_records(queries.packed_sequences(spark, sample_dir))
    expected_chunks = reference_chunks(docs, queries.PACKING_TOKENIZER, 2048)
    expected = sorted(
        (*metadata, zlib.crc32(ids)) for *metadata, ids in expected_chunks
    )
    assert sorted(tuple(row.values())[:5] for row in packed) == expected
    min_sequences = math.ceil(sum(row["length"] for row in packed) / 2048)
    assert count_gapless_sequences(packed, 2048) <= 1.005 * min_sequences
