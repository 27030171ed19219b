"""Pack document chunks into training sequences using sum-of-squares bin packing.

Based on Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006). Let `open[g]` be
the number of sequences with room for exactly `g` more tokens. Each chunk is placed to minimize the
sum of all `open[g] ** 2`. This keeps many different gap sizes available, so later chunks tend to
find an exact fit.

The original algorithm is online and opens extra sequences for future items. Here all chunks are
known up front, so they are placed longest first and a sequence is opened only when no gap fits.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from velolake.llm.arrays import lengths_to_bounds
from velolake.llm.frames import map_tiles, store_result

# Shards of this many chunks pack to within about 0.01% of the optimal sequence count.
SHARD_PIECES = 20_000


def place_by_sum_of_squares(
    lengths: list[int], capacity: int
) -> tuple[list[int], list[int]]:
    """Assign a bin and an offset to each length, in order. Ties go to the smallest gap."""
    open_bins = np.zeros(capacity + 1, np.int64)
    bins_by_gap = [[] for _ in open_bins]
    bins, offsets, num_bins = [], [], 0
    for length in lengths:
        gaps = length + np.flatnonzero(open_bins[length:])
        if len(gaps):
            # Moving a bin from a gap size with `a` open bins to one with `b` changes the sum by
            # (1 - 2a) + (1 + 2b). A bin that becomes full is closed, so only the first term applies.
            cost_delta = (
                2 * (open_bins[gaps - length] - open_bins[gaps]) + 1 + (gaps > length)
            )
            gap = int(gaps[cost_delta.argmin()])
            bin_id = bins_by_gap[gap].pop()
            open_bins[gap] -= 1
        else:
            gap = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        if gap > length:
            bins_by_gap[gap - length].append(bin_id)
            open_bins[gap - length] += 1
        bins.append(bin_id)
        offsets.append(capacity - gap)
    return bins, offsets


def _select_chunks_to_repack(
    lengths: np.ndarray, bins: np.ndarray, capacity: int
) -> np.ndarray:
    """Return a mask of the chunks in underfilled bins, emptiest first, up to half of all chunks.

    The bin that crosses the limit is included in full, so the emptiest bin always qualifies.
    """
    bin_loads = np.bincount(bins, lengths)
    chunk_counts = np.bincount(bins)
    order = bin_loads.argsort(kind="stable")
    emptiest_bins = order[lengths_to_bounds(chunk_counts[order])[:-1] < len(bins) / 2]
    return np.isin(bins, emptiest_bins) & (bin_loads[bins] < capacity)


def _pack_shards(
    lengths: DataFrame, num_shards: int, capacity: int, first_id: int
) -> DataFrame:
    """Assign each chunk a sequence and offset in its shard; `is_loose` flags it for repacking."""

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), ("number", "ascending")])
        sizes = shard["length"].to_numpy().astype(np.int64)
        bins, offsets = np.array(
            place_by_sum_of_squares(sizes.tolist(), capacity), np.int64
        )
        return pa.table(
            {
                "number": shard["number"],
                "length": sizes,
                "sequence_id": first_id + bins * num_shards + shard["tile"][0].as_py(),
                "offset": offsets,
                "is_loose": _select_chunks_to_repack(sizes, bins, capacity),
            }
        )

    shard_id = pmod(xxhash64("number"), lit(num_shards)).alias("tile")
    schema = "number long, length long, sequence_id long, offset long, is_loose boolean"
    return map_tiles(lengths.select(shard_id, "number", "length"), pack_shard, schema)


def _places(
    lengths: DataFrame, num_chunks: int, capacity: int, shard_pieces: int
) -> DataFrame:
    """Pack in shards, then repack flagged chunks in at most half as many, down to one shard."""
    finalized = []
    first_id = 0
    num_shards = math.ceil(num_chunks / shard_pieces)
    while num_shards > 1:
        placements = store_result(_pack_shards(lengths, num_shards, capacity, first_id))
        finalized.append(placements.filter("NOT is_loose"))
        lengths = placements.filter("is_loose")
        num_chunks, first_id = placements.agg(
            count_if("is_loose"), F.max("sequence_id") + 1
        ).first()
        num_shards = math.ceil(min(num_chunks / shard_pieces, num_shards / 2))
    return reduce(
        DataFrame.union, finalized, _pack_shards(lengths, 1, capacity, first_id)
    )


def pack_pieces(
    chunks: DataFrame, capacity: int, shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Assign each row from `tokenize_into_chunks` a `sequence_id` and an `offset` within it.

    A sequence holds at most `capacity` tokens, contiguous from offset 0. Chunks are hash-partitioned
    into shards of about `shard_pieces`, each packed by one task using only the lengths. The
    emptiest sequences of all shards are then repacked together in progressively fewer shards, so
    that at most one sequence overall is left half empty.

    Duplicate rows and rows with a null `doc_id` are each packed. Rows without a positive `length`
    are dropped; a length above `capacity` raises `ValueError`. Other columns pass through, and
    existing `sequence_id` and `offset` columns are replaced.
    """
    non_empty = chunks.filter("length > 0").drop("sequence_id", "offset")
    # Materialize, because the ids that distinguish duplicate rows must not change on a retry.
    numbered = store_result(
        non_empty.select(
            struct("*").alias("row"), monotonically_increasing_id().alias("number")
        )
    )
    num_chunks, max_length = numbered.agg(count("*"), F.max("row.length")).first()
    if num_chunks and max_length > capacity:
        raise ValueError(
            f"A piece of {max_length} tokens does not fit a sequence of {capacity}"
        )
    placements = _places(
        numbered.select("number", "row.length"), num_chunks, capacity, shard_pieces
    )
    return numbered.join(placements, "number").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each `sequence_id` with its concatenated `ids` and chunk `doc_ids` and `offsets`."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
