"""List the drop folder as a DataFrame and distribute file processing across tasks.

A *files* DataFrame has `file_path` (relative to the folder), `arrived_at`, and either

- `location` and `size`, for files in storage: tasks read the bytes directly, so files can be
  any size and large ones are split across tasks; or
- `file_bytes`, for files stored inline in a table.
"""

from collections.abc import Callable, Iterator, Mapping
from functools import reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, octet_length

from velolake.operators.skew import repartition_by_keys
from velolake.session import PYTHON_BATCH_BYTES, limit_python_batches
from velolake.sources import csv_text, file_tasks
from velolake.sources.folder import Folder
from velolake.sources.scratch import materialize
from velolake.tables import to_ddl

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(csv_text)
cloudpickle.register_pickle_by_value(file_tasks)

SPLIT_BYTES = 64 << 20
# Opening a file takes about as long as processing this many bytes.
OPEN_COST_BYTES = 256 << 10
_BATCH_ROWS = 64

_ENTRY_COLUMNS = {
    "file_path": "string",
    "modified_ns": "bigint",
    "location": "string",
    "size": "bigint",
}
_ARROW_TYPES = {
    "array<string>": pa.list_(pa.string()),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def list_drop_folder(spark: SparkSession, location: str) -> DataFrame:
    """Recursively list a folder's current files without reading them; raise if it is missing.

    Only names that start with a dot are skipped. Spark's own listing would also skip empty files
    and names that start with `_`, so tasks list the folders instead, one level at a time.
    """
    root = Folder(spark, location)
    if not root.has(""):
        raise FileNotFoundError(root.uri)
    folders = spark.range(1).select(
        lit("").alias("file_path"), lit(root.uri).alias("location")
    )
    is_folder = expr("endswith(file_path, '/')")
    files_by_level = []
    while not files_by_level or not folders.isEmpty():
        partitioned_folders = (
            repartition_by_keys(folders, "file_path")
            if files_by_level
            else folders.coalesce(1)
        )
        entries = materialize(
            map_file_splits(
                partitioned_folders, file_tasks.folder_entries, _ENTRY_COLUMNS
            )
        )
        files_by_level.append(entries.filter(~is_folder))
        folders = entries.filter(is_folder)
    arrived_at = (
        "CAST(timestamp_micros(modified_ns DIV 1000) AS TIMESTAMP_NTZ) AS arrived_at"
    )
    return reduce(DataFrame.union, files_by_level).selectExpr(
        "file_path", arrived_at, "location", "size"
    )


def is_csv() -> Column:
    return expr("endswith(file_path, '.csv')")


def is_archive() -> Column:
    return expr("endswith(file_path, '.zip')")


def has_file_bytes(files: DataFrame) -> bool:
    return "file_bytes" in files.columns


def estimate_task_count(files: DataFrame) -> int:
    """Estimate the number of tasks needed for each to process about one full split."""
    cost_bytes = files.agg(expr(f"sum(size + {OPEN_COST_BYTES})")).first()[0] or 0
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    return max(
        1, min(parallelism, cost_bytes // OPEN_COST_BYTES), cost_bytes // SPLIT_BYTES
    )


def create_file_splits(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Return one row per byte range `begin`..`end` of each file. Inline files get one split."""
    if has_file_bytes(files):
        size = octet_length("file_bytes")
        return files.withColumns({"size": size, "begin": lit(0), "end": size})
    start_offsets = expr(
        f"explode(sequence(0L, greatest(size - 1, 0), {split_bytes}L))"
    )
    return (
        files.withColumn("begin", start_offsets)
        .withColumn("end", expr(f"least(begin + {split_bytes}L, size)"))
        .repartition(estimate_task_count(files), "file_path", "begin")
    )


def map_file_splits(
    splits: DataFrame,
    task: Callable[[dict], Iterator[dict]],
    columns: Mapping[str, str],
) -> DataFrame:
    """Apply a `file_tasks` function to each split. Columns missing from its output are null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for split in batch.to_pylist()
            for row in task(split)
        )
        for output_rows in file_tasks.iter_batches(
            rows, _BATCH_ROWS, PYTHON_BATCH_BYTES
        ):
            yield pa.RecordBatch.from_pylist(output_rows, schema)

    limit_python_batches(splits.sparkSession)
    return splits.mapInArrow(process_partition, to_ddl(columns))
