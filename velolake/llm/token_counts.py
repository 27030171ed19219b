"""Count byte-pair encoding (BPE) tokens without materializing them.

A word starts as one symbol per byte, and each merge combines two symbols into one. Its token count
is therefore its byte count minus its merge count, so no token id lookup is needed.
"""

import json
import re
from collections.abc import Iterator, Mapping
from functools import partial
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import pre_tokenizers

from velolake.llm.arrays import list_sums
from velolake.llm.fragments import (
    FragmentCache,
    split_into_fragments,
    cache_per_worker,
    read_tokenizer,
)
from velolake.llm.frames import text_or_empty
from velolake.llm.words import rebatch_by_bytes


def count_merges(word: str, ranks: Mapping[tuple[str, str], int]) -> int:
    """Count the BPE merges for a word, always merging the lowest-ranked adjacent pair first.

    Symbols are stored in a linked list, and their pairs in a heap ordered by rank, then position.
    Each merge pushes at most two new pairs; stale entries are skipped when popped. This takes
    `O(n log n)` time for a word of `n` symbols.
    """
    get_rank = ranks.get
    # The trailing None is the sentinel for both ends of the list, since index -1 also reads it.
    symbols = [*word, None]
    next_idx = list(range(1, len(symbols) + 1))
    prev_idx = list(range(-1, len(word)))
    pair_ranks = map(get_rank, zip(word, word[1:]))
    heap = [(rank, left) for left, rank in enumerate(pair_ranks) if rank is not None]
    heapify(heap)
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_idx[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        n_merges += 1
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        successor = next_idx[left] = next_idx[right]
        prev_idx[successor] = left
        if (rank := get_rank((symbols[prev_idx[left]], merged))) is not None:
            heappush(heap, (rank, prev_idx[left]))
        if (rank := get_rank((merged, symbols[successor]))) is not None:
            heappush(heap, (rank, left))
    return n_merges


class MergeCounter:
    """Token counter for a plain byte-level BPE tokenizer, built from its JSON definition."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added_tokens = spec["added_tokens"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
            or spec["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(map(model.get, unsupported_options))
            or any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
            or any(re.search(r"[\s,.]", token["content"]) for token in added_tokens)
        ):
            raise ValueError(
                "Tokens can be counted only for a plain byte-level BPE tokenizer"
            )
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self._words = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        longest_first = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")

    def __call__(self, text: str) -> int:
        segments = self._special.split(text)
        n_tokens = len(segments) - 1
        for segment in segments:
            for word, _ in self._words(segment):
                n_tokens += len(word) - count_merges(word, self._ranks)
        return n_tokens


def _build_cached_counter(tokenizer_json: str) -> FragmentCache:
    return FragmentCache(partial(map, MergeCounter(tokenizer_json)), pa.int32())


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `n_tokens`, the number of byte-level BPE tokens in the full `text`.

    BOS and EOS tokens are not added; a special token that appears in the text counts as one token.
    Null and empty texts have zero tokens. Each row is counted independently, regardless of its id
    or any duplicates. Other columns pass through, but an existing `n_tokens` is replaced.
    No shuffle is required.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)
    # Validate on the driver so that an unsupported tokenizer fails fast rather than in every task.
    MergeCounter(tokenizer_json)
    get_counter = cache_per_worker(
        docs.sparkSession, _build_cached_counter, tokenizer_json
    )

    @arrow_udf("long")
    def count_tokens_udf(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = get_counter()
        for texts in text_batches:
            totals = []
            for batch in rebatch_by_bytes([pa.record_batch({"text": texts})], "text"):
                fragments = split_into_fragments(batch["text"])
                counts = counter(fragments.distinct).to_numpy()
                totals.extend(list_sums(counts[fragments.numbers], fragments.bounds))
            yield pa.array(totals, pa.int64())

    return docs.withColumn("n_tokens", count_tokens_udf(text_or_empty("text")))
