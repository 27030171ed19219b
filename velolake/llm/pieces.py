"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from collections.abc import Iterator, Sequence
from itertools import batched, pairwise
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from velolake.llm.arrays import (
    to_binary_column,
    lengths_to_bounds,
    flatten_bytes,
    parent_indices,
    concat_ranges,
)
from velolake.llm.fragments import (
    FragmentCache,
    split_into_fragments,
    cache_per_worker,
    read_tokenizer,
)
from velolake.llm.frames import text_or_empty
from velolake.llm.words import rebatch_by_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")
CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

_WORDS_PER_CALL = 200
_PROBE_TEXT = "It's 10 o'clock.\nCafé: (open)  now,\n\n see 中文 !\n"


def _is_plain_word(fragment: str) -> bool:
    return (
        fragment[0] in " \n"
        and fragment[1:].isalpha()
        and is_normalized("NFKC", fragment)
    )


class _Encoder:
    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.post_processor = None
        self._remembered_ids = FragmentCache(self._fragment_ids, pa.binary())

    def _ids(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, TOKEN_ID_DTYPE).tobytes()

    def _word_ids(self, words: Sequence[str]) -> list[bytes]:
        """Encode all words in one call to amortize call overhead, then split the ids by offset."""
        encoding = self._tokenizer.encode("".join(words), add_special_tokens=False)
        token_starts = [start for start, _ in encoding.offsets]
        byte_offsets = (
            np.searchsorted(token_starts, lengths_to_bounds([*map(len, words)]))
            * TOKEN_ID_DTYPE.itemsize
        )
        ids = np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
        return [ids[start:end] for start, end in pairwise(byte_offsets.tolist())]

    def _fragment_ids(self, fragments: list[str]) -> list[bytes]:
        ids_by_word = {}
        for words in batched(filter(_is_plain_word, fragments), _WORDS_PER_CALL):
            ids_by_word.update(zip(words, self._word_ids(words)))
        return [
            ids_by_word.get(fragment) or self._ids(fragment) for fragment in fragments
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the bounds of each text."""
        fragments = split_into_fragments(texts)
        encoded_fragments = self._remembered_ids(fragments.distinct)
        data, bounds = flatten_bytes(encoded_fragments.take(fragments.numbers))
        return (
            data.view(TOKEN_ID_DTYPE),
            bounds[fragments.bounds] // TOKEN_ID_DTYPE.itemsize,
        )

    def keeps_words_apart(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe = _PROBE_TEXT + " ".join(token.content for token in added_tokens)
        return self.encode(pa.array([probe]))[0].tobytes() == self._ids(probe)


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_path: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each `text` in full, append `end_id`, and split into chunks of up to `max_length`.

    Returns one row per chunk with `doc_id`, the zero-based chunk index (`piece`), the token offset
    in the document (`start`), `length`, and `ids` as little-endian uint32 values. A null or empty
    text yields one chunk containing only `end_id`. Every row is tokenized, including duplicates
    and rows with a null id. Other columns are ignored. No shuffle is required.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)
    if not _Encoder(tokenizer_json).keeps_words_apart():
        raise ValueError(
            f"{tokenizer_path} makes tokens that depend on neighbouring words"
        )
    get_encoder = cache_per_worker(docs.sparkSession, _Encoder, tokenizer_json)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text"):
            ids, bounds = get_encoder().encode(batch["text"])
            token_counts = np.diff(bounds) + 1
            chunk_counts = -(-token_counts // max_length)
            doc_idx = parent_indices(lengths_to_bounds(chunk_counts))
            chunk_idx = concat_ranges(0, chunk_counts)
            lengths = np.minimum(
                token_counts[doc_idx] - chunk_idx * max_length, max_length
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_idx * max_length,
                    "length": lengths,
                    "ids": to_binary_column(
                        np.insert(ids, bounds[1:], end_id), lengths_to_bounds(lengths)
                    ),
                }
            )

    texts = docs.select(docs["doc_id"].cast("long"), text_or_empty("text"))
    return texts.mapInArrow(tokenize_partition, CHUNK_SCHEMA)
