import json
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_records
from velolake.llm import fragments, queries
from velolake.llm.fragments import FragmentCache, split_into_fragments, read_tokenizer
from velolake.llm.token_counts import MergeCounter, count_merges, count_tokens

TOKENIZER_SPEC = read_tokenizer(queries.COUNTING_TOKENIZER)
LIBRARY = Tokenizer.from_str(TOKENIZER_SPEC)
COUNTER = MergeCounter(TOKENIZER_SPEC)

edge_case_chars = " \n\t\r.,'sa1é\u00a0\u2003\u3000\x85\x1c"
edge_case_fragments = st.sampled_from([*edge_case_chars, "<|endoftext|>", "'ll"])
texts = st.lists(edge_case_fragments | st.text(max_size=3), max_size=25).map("".join)


def expected(text):
    return len(LIBRARY.encode(text or "", add_special_tokens=False))


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    assert count_merges("abc", {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    assert count_merges("aaa", {("a", "a"): 0, ("aa", "a"): 1}) == 2
    assert count_merges("aaa", {("a", "a"): 0, ("a", "aa"): 1}) == 1
    assert count_merges("", {}) == count_merges("a", {}) == 0


@settings(max_examples=1000, deadline=None)
@given(st.lists(texts, max_size=3))
def test_fragment_token_counts_sum_to_text_token_count(batch):
    fragmented = split_into_fragments(pa.array(batch, pa.string()))
    for text, start, end in zip(batch, fragmented.bounds, fragmented.bounds[1:]):
        text_fragments = fragmented.distinct.take(
            fragmented.numbers[start:end]
        ).to_pylist()
        assert "".join(text_fragments) == text
        assert sum(map(COUNTER, text_fragments)) == expected(text)


def test_cache_eviction_does_not_change_results(monkeypatch):
    monkeypatch.setattr(fragments, "SLOTS", 8)
    monkeypatch.setattr(fragments, "REMEMBERED_BYTES", 1000)
    length_cache = FragmentCache(lambda words: map(len, words), pa.int32())
    for min_size in range(0, 90, 7):
        words = ["x" * size for size in range(min_size, min_size + 10)]
        assert length_cache(pa.array(words)).to_pylist() == list(
            range(min_size, min_size + 10)
        )


def test_counts_tokens_for_edge_case_long_and_duplicate_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(generate_words(Random(1), 250_000)),
        "twice",
        "twice",
        "nameless",
    ]
    ids = [*range(len(texts) - 3), 99, 99, None]
    docs_df = with_conflicting_columns(documents(spark, texts, ids))
    rows = collect_records(count_tokens(docs_df, queries.COUNTING_TOKENIZER))
    assert len(rows) == len(texts) and list(rows[0]) == docs_df.columns
    assert all(row["n_tokens"] == expected(row["text"]) for row in rows)


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(documents(spark, []), queries.COUNTING_TOKENIZER).collect() == []
    )


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        MergeCounter(
            json.dumps(
                json.loads(TOKENIZER_SPEC) | {"normalizer": {"type": "Lowercase"}}
            )
        )


def test_counts_sample_corpus_tokens_without_a_shuffle(spark, sample_dir):
    counts_df = queries.token_counts(spark, sample_dir)
    plan = get_physical_plan(counts_df)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    counts = collect_by_id(counts_df)
    docs = collect_by_id(queries.read_table(spark, sample_dir, "documents"))
    assert counts.keys() == docs.keys()
    for doc_id, row in counts.items():
        text = docs[doc_id]["text"] or ""
        n_tokens = expected(text)
        assert list(row.values()) == [
            doc_id,
            len(text.encode()),
            n_tokens,
            n_tokens > 512,
        ]
