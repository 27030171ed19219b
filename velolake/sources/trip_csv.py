"""Read plain and zipped trip CSVs from the drop folder, parsing each with its own header.

A *source* is a `.csv` file or a CSV member of a `.zip` file, named `archive::member`. Sources are
first split into *blocks* of complete records, each with its source's header. Spark distributes the
blocks across the cluster, so even a single huge source is parsed, cast and validated in parallel.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lead,
    lit,
    regexp_count,
    sort_array,
    when,
)

from velolake.layouts import COLUMN_BY_HEADER, HEADERS, TRIP_COLUMNS
from velolake.session import limit_python_batches
from velolake.sources import csv_text, file_tasks
from velolake.sources.drop_folder import (
    SPLIT_BYTES,
    create_file_splits,
    map_file_splits,
    has_file_bytes,
    is_archive,
    is_csv,
    estimate_task_count,
)
from velolake.sources.scratch import materialize
from velolake.tables import to_ddl

BLOCK_BYTES = 256 << 10
_BLOCKS_PER_BATCH = 32

BLOCK_COLUMNS = {
    "file_path": "string",
    "source_file": "string",
    "block_no": "bigint",
    "header": "array<string>",
    "body": "string",
    "problem": "string",
    "error_text": "string",
}
_SOURCE_COLUMNS = ("file_path", "source_file", "problem", "error_text")
_RECORD_COLUMNS = {
    **dict.fromkeys(_SOURCE_COLUMNS, "string"),
    "is_record": "boolean",
    **dict.fromkeys(TRIP_COLUMNS, "string"),
}
_QUOTE_STATE_COLUMNS = {
    "file_path": "string",
    "location": "string",
    "size": "bigint",
    "begin": "bigint",
    "start_if_plain": "bigint",
    "start_if_quoted": "bigint",
    "open_if_plain": "boolean",
    "open_if_quoted": "boolean",
}
_DIGEST_COLUMNS = {
    "source_file": "string",
    "arrived_at": "timestamp_ntz",
    "chunk_no": "bigint",
    "size": "bigint",
    "digest": "binary",
}


def _align_to_records(splits: DataFrame) -> DataFrame:
    """Align the splits of plain CSV files to record boundaries.

    A quoted field may contain newlines. Each split either resets the quote state to a known value,
    or propagates the incoming state, possibly toggled. A split therefore starts inside quotes if
    the toggle count since the last reset is odd, so no task has to scan an entire file.
    """
    file_window = Window.partitionBy("file_path").orderBy("begin")
    preceding = file_window.rowsBetween(Window.unboundedPreceding, -1)
    toggles_at_reset = F.max(expr("IF(open_if_plain = open_if_quoted, flips, 0)")).over(
        preceding
    )
    record_start = expr(
        "CASE WHEN flips_at_fix IS NULL THEN 0"
        " WHEN (flips - flips_at_fix) % 2 = 1 THEN start_if_quoted ELSE start_if_plain END"
    )
    return (
        map_file_splits(splits, file_tasks.quote_states, _QUOTE_STATE_COLUMNS)
        .withColumn("flips", count_if("open_if_plain").over(preceding))
        .withColumn("flips_at_fix", toggles_at_reset)
        .withColumn("start", record_start)
        .filter("start IS NOT NULL")
        .withColumn("end", coalesce(lead("start").over(file_window), "size"))
        .selectExpr("file_path", "location", "size", "start AS begin", "end")
    )


def read_blocks(
    files: DataFrame,
    block_bytes: int = BLOCK_BYTES,
    piece_bytes: int = SPLIT_BYTES,
    *,
    rebalance: bool = True,
) -> DataFrame:
    """Read all sources in `files` as text blocks (see `BLOCK_COLUMNS`).

    An archive member, or a file stored inline in a row, is read by a single task, so its blocks are
    then shuffled across all tasks. Callers that only store or count them can disable `rebalance`.
    """

    def read_splits(splits: DataFrame) -> DataFrame:
        to_blocks = partial(file_tasks.text_blocks, block_bytes=block_bytes)
        return map_file_splits(splits.drop("arrived_at"), to_blocks, BLOCK_COLUMNS)

    def read_unsplittable(unsplittable_files: DataFrame) -> DataFrame:
        blocks = read_splits(create_file_splits(unsplittable_files, piece_bytes))
        return (
            blocks.hint("rebalance", "source_file", "block_no") if rebalance else blocks
        )

    if has_file_bytes(files):
        return read_unsplittable(files.filter(is_csv() | is_archive()))
    # Plain CSVs in storage are read by byte range, so their contents never need a shuffle.
    csv_files = files.filter(is_csv())
    byte_ranges = _align_to_records(create_file_splits(csv_files, piece_bytes))
    byte_ranges = byte_ranges.repartition(
        estimate_task_count(csv_files), "file_path", "begin"
    )
    return read_splits(byte_ranges).unionByName(
        read_unsplittable(files.filter(is_archive()))
    )


def read_records(blocks: DataFrame) -> DataFrame:
    """Parse blocks into one row per data record, mapping raw fields to the trip columns.

    A block with no records yields a placeholder row with `is_record` false, so empty and unreadable
    sources are still accounted for. Missing fields and absent columns are null.
    """
    trip_cells = csv_text.trip_cells

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        null_row = pa.table(dict.fromkeys(TRIP_COLUMNS, pa.nulls(1, pa.string())))
        for batch in batches:
            for offset in range(0, len(batch), _BLOCKS_PER_BATCH):
                chunk = batch.slice(offset, _BLOCKS_PER_BATCH)
                parsed = [
                    *map(
                        trip_cells,
                        chunk["header"].to_pylist(),
                        chunk["body"].to_pylist(),
                    )
                ]
                counts = np.array([len(table) for table in parsed])
                has_records = pa.array(counts > 0)
                metadata = chunk.select(_SOURCE_COLUMNS).append_column(
                    "is_record", has_records
                )
                metadata = metadata.take(
                    np.repeat(np.arange(len(chunk)), np.maximum(counts, 1))
                )
                fields = pa.concat_tables(
                    table if len(table) else null_row for table in parsed
                )
                records = pa.table(
                    [*metadata.columns, *fields.columns], list(_RECORD_COLUMNS)
                )
                yield from records.combine_chunks().to_batches()

    limit_python_batches(blocks.sparkSession)
    return blocks.mapInArrow(parse_batches, to_ddl(_RECORD_COLUMNS))


def scan_raw_trips(blocks: DataFrame) -> DataFrame:
    """Return `source_file` and the raw fields of every data record; empty strings become null."""
    fields = [
        when(col(column) != "", col(column)).alias(column) for column in TRIP_COLUMNS
    ]
    return read_records(blocks).filter("is_record").select("source_file", *fields)


def find_skipped_sources(blocks: DataFrame) -> DataFrame:
    """Return the skipped archives and members with their `problem`: unreadable or no_csv."""
    return blocks.filter("problem IS NOT NULL").select("source_file", "problem")


def _join_sorted(names: Column) -> Column:
    return array_join(sort_array(names), ",")


def summarize_header_layouts(blocks: DataFrame) -> DataFrame:
    """Return one row per header layout, with its unrecognized headers and missing columns."""
    record_count = regexp_count("body", lit(csv_text.RECORD.pattern))
    sources = (
        blocks.filter("header IS NOT NULL")
        .groupBy("source_file", "header")
        .agg(F.sum(record_count).alias("data_rows"))
    )
    unknown_headers = array_except("header", lit(list(COLUMN_BY_HEADER)))
    missing_columns = [
        when(~arrays_overlap("header", lit(list(aliases))), column)
        for column, aliases in HEADERS.items()
    ]
    return sources.groupBy(array_join("header", ",").alias("header_line")).agg(
        count("*").alias("sources"),
        F.min("source_file").alias("first_source"),
        F.sum("data_rows").alias("data_rows"),
        F.min(_join_sorted(unknown_headers)).alias("unknown_headers"),
        F.min(_join_sorted(array(*missing_columns))).alias("missing_columns"),
    )


def find_duplicate_sources(
    files: DataFrame, piece_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Find byte-identical sources and pair each with the earliest delivered copy.

    Sources are compared by a hash of their chunk hashes, so only hashes are shuffled
    and large plain files are hashed in parallel.
    """
    splits = create_file_splits(files.filter(is_csv() | is_archive()), piece_bytes)
    hash_chunks = partial(file_tasks.chunk_digests, chunk_bytes=piece_bytes)
    sources = materialize(
        map_file_splits(splits, hash_chunks, _DIGEST_COLUMNS)
        .groupBy("source_file", "arrived_at")
        .agg(
            F.sum("size").alias("size_bytes"),
            expr("sort_array(collect_list(struct(chunk_no, digest))) AS content"),
        )
        .withColumn("content", expr("sha2(to_json(content), 256)"))
    )
    originals = sources.groupBy("content").agg(
        count("*").alias("copies"),
        expr("min(struct(arrived_at, source_file)).source_file AS original_source"),
    )
    return sources.join(originals.filter("copies > 1"), "content").select(
        "source_file", "size_bytes", "copies", "original_source"
    )
