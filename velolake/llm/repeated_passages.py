"""Remove passages that duplicate an earlier passage in the corpus.

Shuffling every word window would move several times the corpus size. Instead, recompression assigns
each window a *core* symbol, shared with about six neighbouring windows and with every identical
window in the corpus.

1. Count the cores. A window whose core occurs once in the corpus is not a duplicate.
2. Verify the remaining candidates by grouping them on a fingerprint of all their words. The first
   occurrence in each group is not a duplicate either.
3. Remove the words of all other windows.

Both aggregations emit only *cleared* windows, i.e. confirmed non-duplicates. This avoids joining
back on a skewed key: a passage in a third of all documents is reduced to one row per task before
the shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, min_by, pmod

from velolake.llm.arrays import (
    MIX_MULTIPLIERS,
    to_binary_column,
    lengths_to_bounds,
    range_mask,
    flatten,
    flatten_bytes,
    hash_pairs,
    list_sums,
    parent_indices,
    run_bounds,
)
from velolake.llm.frames import (
    IntermediateTables,
    deduplicate_by_id,
    store_result,
    text_or_empty,
)
from velolake.llm.recompression import find_window_cores
from velolake.llm.words import Words, find_words, hash_phrases, rebatch_by_bytes

# Fingerprints use twice as much space in a shuffle as in a table, so they are materialized and
# then aggregated one hash bucket per pass.
VERIFICATION_PASSES = 3

# Number of windows parsed per slice. Cores do not depend on the slice boundaries.
_SLICE_WINDOWS = 1 << 16
# The `stretch` column encodes a span of a document's windows as first * _SPAN_WINDOWS + (count - 1).
_SPAN_WINDOWS = 64

_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long,"
    " removed array<struct<start long, end long>>"
)


def _window_start_mask(words: Words, window: int) -> np.ndarray:
    doc_starts = words.bounds[:-1]
    return range_mask(
        len(words.starts),
        doc_starts,
        np.maximum(words.bounds[1:] - window + 1, doc_starts),
    )


def _find_candidate_windows(words: Words, cleared: pa.Array, window: int) -> np.ndarray:
    """Return the start word index of each window outside its document's `cleared` spans."""
    encoded_spans, bounds = flatten(cleared)
    span_starts, extra_windows = np.divmod(encoded_spans, _SPAN_WINDOWS)
    span_starts += words.bounds[parent_indices(bounds)]
    is_cleared = range_mask(
        len(words.starts), span_starts, span_starts + extra_windows + 1
    )
    return np.flatnonzero(_window_start_mask(words, window) & ~is_cleared)


def _extract_cores(batch: pa.RecordBatch, window: int) -> Iterator[pa.RecordBatch]:
    """Emit one row per span of windows that share an occurrence of a `core`."""
    words = find_words(batch["text"])
    hashes = words.hashes()
    word_to_doc = parent_indices(words.bounds)
    is_window_start = _window_start_mask(words, window)
    for offset in range(0, len(hashes) - window + 1, _SLICE_WINDOWS):
        cores, positions = find_window_cores(
            hashes[offset : offset + _SLICE_WINDOWS + window - 1], window
        )
        valid_idx = np.flatnonzero(is_window_start[offset : offset + len(cores)])
        cores = cores[valid_idx]
        doc_idx = word_to_doc[offset + valid_idx]
        starts = offset + valid_idx - words.bounds[doc_idx]
        span_buckets = (positions[valid_idx] - valid_idx) // _SPAN_WINDOWS
        bounds = run_bounds(
            hash_pairs(
                cores, (span_buckets << 32 | positions[valid_idx]).view(np.uint64)
            )
        )
        first_idx = bounds[:-1]
        yield pa.record_batch(
            {
                "core": cores[first_idx].view(np.int64),
                "doc_id": batch["doc_id"].take(doc_idx[first_idx]),
                "stretch": starts[first_idx] * _SPAN_WINDOWS + np.diff(bounds) - 1,
            }
        )


def _fingerprint_candidates(
    batch: pa.RecordBatch, window: int
) -> Iterator[pa.RecordBatch]:
    """Fingerprint the candidate windows, keeping the first occurrence of each per document."""
    words = find_words(batch["text"])
    hashes = words.hashes()
    starts = _find_candidate_windows(words, batch["cleared"], window)
    doc_idx = parent_indices(words.bounds)[starts]
    fingerprints = hash_phrases(hashes, starts, window)
    first_idx = np.sort(
        np.unique(hash_pairs(fingerprints, doc_idx.view(np.uint64)), return_index=True)[
            1
        ]
    )
    starts = starts[first_idx]
    doc_idx = doc_idx[first_idx]
    yield pa.record_batch(
        {
            "print": fingerprints[first_idx].view(np.int64),
            "proof": hash_phrases(
                hashes, starts, window, base=MIX_MULTIPLIERS[0]
            ).astype(np.int32),
            "doc_id": batch["doc_id"].take(doc_idx),
            "stretch": (starts - words.bounds[doc_idx]) * _SPAN_WINDOWS,
        }
    )


def _remove_candidate_windows(
    batch: pa.RecordBatch, window: int
) -> Iterator[pa.RecordBatch]:
    words = find_words(batch["text"])
    duplicate_starts = _find_candidate_windows(words, batch["cleared"], window)
    is_removed = range_mask(
        len(words.starts), duplicate_starts, duplicate_starts + window
    )
    word_to_doc = parent_indices(words.bounds)
    runs = run_bounds(2 * word_to_doc + is_removed)
    removed_runs = np.flatnonzero(is_removed[runs[:-1]])
    span_starts = runs[removed_runs]
    span_ends = runs[removed_runs + 1]
    doc_idx = word_to_doc[span_starts]

    _, text_bounds = flatten_bytes(batch["text"])
    next_word_starts = np.append(words.starts, len(words.data))[span_ends]
    byte_starts = words.starts[span_starts]
    byte_ends = np.minimum(next_word_starts, text_bounds[doc_idx + 1])
    output_bytes = words.data[~range_mask(len(words.data), byte_starts, byte_ends)]
    span_bounds = np.searchsorted(span_starts, words.bounds)
    output_bounds = (
        text_bounds - lengths_to_bounds(byte_ends - byte_starts)[span_bounds]
    )
    spans = [span_starts - words.bounds[doc_idx], span_ends - words.bounds[doc_idx]]
    yield pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "text": to_binary_column(output_bytes, output_bounds).view(pa.string()),
            "n_words": np.diff(words.bounds),
            "n_removed": list_sums(span_ends - span_starts, span_bounds),
            "removed": pa.ListArray.from_arrays(
                span_bounds.astype(np.int32),
                pa.StructArray.from_arrays(spans, ["start", "end"]),
            ),
        }
    )


def _collect_cleared_spans(cleared: DataFrame) -> DataFrame:
    # Repartition first: map-side partial aggregation would only build single-span lists.
    by_document = (
        cleared.select("doc_id", "stretch").repartition("doc_id").groupBy("doc_id")
    )
    return by_document.agg(collect_list("stretch").alias("cleared"))


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also starts earlier in the corpus.

    Earlier means in a document with a smaller `doc_id`, or at a lower position in the same one.
    Words are split on ASCII whitespace and must match exactly; windows are compared by 96-bit
    fingerprints. Returns one row per `doc_id` with the remaining `text`, the original `n_words`,
    `n_removed`, and the `removed` ranges of word positions. Whitespace following a removed word is
    also removed; all other text is unchanged.

    Null text is treated as empty, and rows with a null id are dropped. Rows are deduplicated by id,
    keeping the minimum text. Other columns are ignored.
    """
    texts = deduplicate_by_id(docs, "doc_id", "text")
    texts = texts.select(texts["doc_id"].cast("long"), text_or_empty("text"))

    def map_batches(df: DataFrame, batch_fn, schema: str) -> DataFrame:
        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_bytes(batches, "text"):
                yield from batch_fn(batch, window)

        return df.mapInArrow(process_partition, schema)

    with IntermediateTables() as intermediates:
        by_core = map_batches(
            texts, _extract_cores, "core long, doc_id long, stretch long"
        ).groupBy("core")
        core_counts = by_core.agg(
            count("*").alias("uses"),
            F.min("doc_id").alias("doc_id"),
            F.min("stretch").alias("stretch"),
        )
        cleared = intermediates.store(
            _collect_cleared_spans(core_counts.filter("uses = 1"))
        )

        schema = "print long, proof int, doc_id long, stretch long"
        candidates = intermediates.store(
            map_batches(
                texts.join(cleared, "doc_id", "left"), _fingerprint_candidates, schema
            )
        )
        for bucket in range(VERIFICATION_PASSES):
            bucket_candidates = candidates.filter(
                pmod("print", VERIFICATION_PASSES) == bucket
            )
            first_occurrences = bucket_candidates.groupBy("print", "proof").agg(
                F.min("doc_id").alias("doc_id"),
                min_by("stretch", "doc_id").alias("stretch"),
            )
            cleared = cleared.union(
                intermediates.store(_collect_cleared_spans(first_occurrences))
            )
        merged_spans = F.flatten(collect_list("cleared")).alias("cleared")
        cleared = store_result(cleared.groupBy("doc_id").agg(merged_spans))
    return map_batches(
        texts.join(cleared, "doc_id", "left"), _remove_candidate_windows, _RESULT_SCHEMA
    )
