"""Extraction of the drop folder's archives into a landing folder."""

from functools import partial

from pyspark.sql import DataFrame

from velolake.sources import file_tasks
from velolake.sources.drop_folder import (
    SPLIT_BYTES,
    create_file_splits,
    map_file_splits,
    is_archive,
)
from velolake.sources.folder import Folder
from velolake.sources.scratch import materialize

MANIFEST_COLUMNS = {
    "archive_path": "string",
    "member_name": "string",
    "status": "string",
    "size_bytes": "bigint",
    "sha256": "string",
    "location": "string",
}


def extract_archives(
    files: DataFrame, landing: str, piece_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Extract each top-level zip archive into its own subfolder of `landing`.

    Returns a manifest with one row per entry (`extracted` or `damaged`) and one `bad_archive` row
    per archive that cannot be opened. Existing files with identical content are not overwritten.
    """
    archives = (
        files.filter(is_archive())
        .filter("NOT contains(file_path, '/')")
        .drop("arrived_at")
    )
    extract = partial(
        file_tasks.extract_entries, landing=Folder(files.sparkSession, landing).uri
    )
    splits = create_file_splits(archives, piece_bytes)
    return materialize(map_file_splits(splits, extract, MANIFEST_COLUMNS))
