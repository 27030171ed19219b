"""Text splitting and caching, so that each distinct word is tokenized once.

Tokenizers that pre-tokenize with a regex before merging never produce a token that spans from a
visible character into whitespace, or from a letter into a comma or full stop. Texts can be split at
those boundaries into *fragments*, typically a word with its leading space. A fragment's tokens do
not depend on its context, so they can be cached.
"""

import os
from collections.abc import Callable, Iterable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from velolake.llm.arrays import to_binary_column, flatten_bytes
from velolake.llm.words import hash_spans

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# A worker's fragment cache uses 16 MB for slots, and is cleared when its entries exceed the byte limit.
SLOTS = 1 << 22
REMEMBERED_BYTES = 32 << 20


def read_tokenizer(path: str) -> str:
    """Read the JSON text of a `tokenizers` file. Relative paths resolve against `$TOKENIZER_DIR`."""
    tokenizer_dir = os.environ.get(TOKENIZER_DIR_ENV_VAR, "")
    return Path(tokenizer_dir, path).read_text(encoding="utf-8")


def cache_per_worker(
    spark: SparkSession, factory: Callable[[str], object], spec: str
) -> Callable:
    """Return a getter for use in tasks that lazily calls `factory(spec)` and caches it per worker.

    The instance is stored in the worker's copy of a broadcast value, which the worker keeps until
    it runs a task from another job.
    """
    broadcast = spark.sparkContext.broadcast({"spec": spec})

    def get_or_create():
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(broadcast.value["spec"])
        return broadcast.value["built"]

    return get_or_create


class Fragments(NamedTuple):
    """Dictionary-encoded fragments: `numbers` indexes `distinct`; `bounds` has per-text offsets."""

    distinct: pa.Array
    numbers: np.ndarray
    bounds: np.ndarray


def split_into_fragments(texts: pa.Array) -> Fragments:
    """Split the texts wherever the raw bytes guarantee a token boundary."""
    data, text_bounds = flatten_bytes(texts)
    spaces = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev1, prev2, prev3 = (data.take(spaces - lag, mode="clip") for lag in (1, 2, 3))
    # Non-ASCII whitespace is two bytes starting with C2, or three bytes starting with E1 to E3.
    after_visible = (
        (prev1 > ord(" ")) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    punctuation = np.flatnonzero((data == ord(",")) | (data == ord(".")))
    prev_lower = data.take(punctuation - 1, mode="clip") | 0x20
    after_letter = (prev_lower >= ord("a")) & (prev_lower <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[after_visible]] = is_boundary[punctuation[after_letter]] = (
        is_boundary[text_bounds]
    ) = True
    offsets = np.flatnonzero(is_boundary)
    encoded = to_binary_column(data, offsets).view(pa.string()).dictionary_encode()
    return Fragments(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(offsets, text_bounds),
    )


class FragmentCache:
    """A size-bounded cache for a function of fragments whose results have Arrow type `kind`.

    The cache is direct-mapped: each slot points to the last fragment that hashed to it. Fragments
    and results are stored as Arrow arrays, which use a fifth of the memory of Python objects.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable], kind: pa.DataType):
        self._compute, self._kind = compute, kind
        self._forget()

    def _computed(self, fragments: pa.Array) -> pa.RecordBatch:
        texts = fragments.to_numpy(zero_copy_only=False).tolist()
        results = pa.array(list(self._compute(texts)), self._kind)
        return pa.record_batch({"fragment": fragments, "result": results})

    def _forget(self) -> None:
        self._slots, self._known = np.zeros(SLOTS, np.int32), self._computed(
            pa.array([" "])
        )

    def __call__(self, distinct: pa.Array) -> pa.Array:
        if self._known.nbytes > REMEMBERED_BYTES:
            self._forget()
        data, bounds = flatten_bytes(distinct)
        slots = hash_spans(data, bounds[:-1], np.diff(bounds)) % SLOTS
        rows = self._slots[slots]
        is_miss = pc.not_equal(self._known["fragment"].take(rows), distinct)
        misses = np.flatnonzero(is_miss.to_numpy(zero_copy_only=False))
        rows[misses] = self._slots[slots[misses]] = len(self._known) + np.arange(
            len(misses)
        )
        self._known = pa.concat_batches(
            [self._known, self._computed(distinct.take(misses))]
        )
        return self._known["result"].take(rows)
