"""Intermediate tables on the cluster's shared storage, where they survive executor loss.

Each application uses its own directory under `spark.checkpoint.dir` and deletes it on exit.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from velolake.sources.folder import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_app_folders: dict[str, str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors; local mode falls back to the temp directory."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def _get_scratch_dir(spark: SparkSession) -> str:
    shared_dir = get_shared_folder(spark)
    if shared_dir not in _app_folders:
        _app_folders[shared_dir] = Folder(spark, shared_dir).subfolder_until_exit(
            "velolake"
        )
    return _app_folders[shared_dir]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all scratch data created in this context on exit. Intended for recurring work."""
    with Folder(spark, _get_scratch_dir(spark)).temporary_subfolder(
        "scope"
    ) as scope_dir:
        token = _scope.set(scope_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, cleaned up with the active `scratch_scope` or on application exit."""
    return f"{_scope.get() or _get_scratch_dir(spark)}/{prefix}-{uuid4().hex}"


def _write_and_read(
    rows: DataFrame, path: str, reader: SparkSession, **options: str
) -> DataFrame:
    rows.write.options(**options).parquet(path)
    return reader.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, computing it once and truncating its lineage.

    Unlike a checkpoint, Parquet supports column pruning and gives the optimizer accurate sizes.
    """
    return _write_and_read(
        rows, new_scratch_path(rows.sparkSession, "step"), rows.sparkSession
    )


@contextmanager
def materialized(
    rows: DataFrame, reader: SparkSession | None = None, **options: str
) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files when the context exits. Use for large intermediates.

    The data is read back with the `reader` session, if given. `options` are passed to the writer.
    """
    spark = reader or rows.sparkSession
    with Folder(spark, _get_scratch_dir(spark)).temporary_subfolder("step") as temp_dir:
        yield _write_and_read(rows, f"{temp_dir}/rows", spark, **options)
