"""Warehouse maintenance: compaction and detection of unreferenced data."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit, regexp_extract, substring_index

from velolake.sources.drop_folder import list_drop_folder
from velolake.sources.warehouse import MONTH_COLUMN, Release, Warehouse
from velolake.tables import Table

RETAINED_RELEASES = 10


def count_folders_per_month(release: Release, table: Table) -> Counter:
    """Count the folders (one per write) in each month partition of the table."""
    return Counter(release.parts(table).values())


def compact(warehouse: Warehouse, table: Table, max_folders: int = 1) -> None:
    """Compact each month partition that spans more than `max_folders` folders.

    Row contents are unchanged. Data that was adopted in place is also partitioned by month.
    """
    with warehouse.draft() as draft:
        draft.create(table)
        folder_counts = count_folders_per_month(draft, table)
        fragmented_months = {
            month for month, count in folder_counts.items() if count > max_folders
        }
        if table.time_column is None:
            if fragmented_months:
                draft.replace(table, draft.read(table).hint("rebalance"))
        elif draft.months(table) is None:
            draft.replace(table, draft.read(table))
        elif fragmented_months:
            draft.replace(
                table, draft.read(table, fragmented_months), fragmented_months
            )


def find_unreferenced_folders(
    warehouse: Warehouse, keep_releases: int = RETAINED_RELEASES
) -> DataFrame:
    """List folders that no retained release references: replaced data and failed job output.

    Nothing is deleted, since only an operator knows whether a reader still uses an older release.
    A running job's folders are also listed until it publishes them.
    """
    if keep_releases < 1:
        raise ValueError("At least the newest release must be kept")
    releases = warehouse.releases(keep_releases)
    table_entries = [entry for release in releases for entry in release.tables.items()]
    referenced_folders = [
        (part,) for _, metadata in table_entries for part in metadata["parts"]
    ]
    folder = regexp_extract(
        "file_path", f"^([^/]+/[^/]+(?:/{MONTH_COLUMN}=[^/]+)?)/.*[.]parquet$", 1
    )
    return (
        list_drop_folder(warehouse.spark, warehouse.folder.uri)
        .select(folder.alias("folder"))
        .filter(
            substring_index("folder", "/", 1).isin([name for name, _ in table_entries])
        )
        .subtract(warehouse.spark.createDataFrame(referenced_folders, "folder string"))
        .select(
            concat(lit(f"{warehouse.folder.uri}/"), "folder").alias("unused_folder")
        )
    )
