"""A directory of Parquet tables with atomic multi-table commits.

Jobs only write new directories. A numbered release manifest then lists the directories of each
table, and readers use the latest one. As a result, a failed job changes nothing, a job can read
the table it overwrites, and retries need no cleanup. Only one writer is supported at a time.
"""

import json
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import replace
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, max_by, struct

from velolake.sources.folder import Folder
from velolake.tables import Table, to_ddl

RELEASES_DIR = "_releases"
MONTH_COLUMN = "month"
# A versioned table is compacted once upserts take it past this many directories.
MAX_VERSION_FOLDERS = 32

_LATEST_RELEASE_HINT = f"{RELEASES_DIR}/newest"
_DERIVED_FROM = "derived_from"

# Maps each data directory of a table to its month partition, or to None if unpartitioned.
PartitionVersions = dict[str, int | None]


def month_partition_key(time_column: str) -> Column:
    """Return a row's month partition key, such as 202503; null timestamps map to partition 0."""
    return expr(f"coalesce(year({time_column}) * 100 + month({time_column}), 0)")


def get_month_partitions(table: Table, df: DataFrame) -> set[int] | None:
    """Return the month partitions that `df` touches, or None if `table` is unpartitioned."""
    if table.time_column is None:
        return None
    return {
        month
        for (month,) in df.select(month_partition_key(table.time_column))
        .distinct()
        .collect()
    }


def _release_file_path(number: int) -> str:
    return f"{RELEASES_DIR}/{number:010d}.json"


class Warehouse:
    """A collection of tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)

    def _newest_number(self) -> int:
        """Find the latest release number from a possibly stale hint, or by listing all releases."""
        if not self.folder.has(RELEASES_DIR):
            return 0
        try:
            number = int(self.folder.read_text(_LATEST_RELEASE_HINT))
        except (Py4JJavaError, ValueError):
            names = (
                name
                for name in self.folder.names_in(RELEASES_DIR)
                if name.endswith(".json")
            )
            number = max((int(name.removesuffix(".json")) for name in names), default=0)
        while self.folder.has(_release_file_path(number + 1)):
            number += 1
        return number

    def releases(self, newest: int) -> list["Release"]:
        """Return the last `newest` releases, oldest first."""
        return [
            Release(
                self,
                number,
                json.loads(self.folder.read_text(_release_file_path(number))),
            )
            for number in range(1, self._newest_number() + 1)[-newest:]
        ]

    def latest(self) -> "Release":
        """Return the latest release, a consistent snapshot of all tables."""
        return next(iter(self.releases(newest=1)), Release(self, 0, {}))

    def read(self, table: Table, months: Collection[int] | None = None) -> DataFrame:
        return self.latest().read(table, months)

    def create(self, *tables: Table) -> None:
        """Create any missing tables as empty tables, leaving existing data unchanged."""
        with self.draft() as draft:
            draft.create(*tables)

    @contextmanager
    def draft(self) -> Iterator["Draft"]:
        """Stage changes and commit them as the next release if the context exits without error."""
        base = self.latest()
        draft = Draft(self, base.number + 1, deepcopy(base.tables))
        yield draft
        if draft.tables != base.tables:
            self.folder.create_text(
                _release_file_path(draft.number), json.dumps(draft.tables, indent=1)
            )
            self.folder.write_text(_LATEST_RELEASE_HINT, str(draft.number))

    def write_parts(self, table: Table, df: DataFrame) -> PartitionVersions:
        """Write `df` to a new directory in the table's layout, invisible until committed."""
        output_dir = f"{table.name}/{uuid4().hex}"
        partition_columns = [MONTH_COLUMN] if table.time_column else []
        casts = [
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in table.columns.items()
        ]
        df = df.selectExpr(*casts)
        if partition_columns:
            df = df.withColumn(MONTH_COLUMN, month_partition_key(table.time_column))
        if partition_columns and not table.arrive_by_month:
            # Rebalance to avoid small files while still splitting large months across tasks.
            df = df.hint("rebalance", MONTH_COLUMN)
        if table.sort_by:
            df = df.sortWithinPartitions(*partition_columns, *table.sort_by)
        df.write.partitionBy(*partition_columns).parquet(
            f"{self.folder.uri}/{output_dir}"
        )
        if not partition_columns:
            return {output_dir: None}
        month_dirs = (
            name
            for name in self.folder.names_in(output_dir)
            if name.startswith(f"{MONTH_COLUMN}=")
        )
        return {
            f"{output_dir}/{name}": int(name.partition("=")[2])
            for name in sorted(month_dirs)
        }

    def read_parts(self, columns: Mapping[str, str], parts: Iterable[str]) -> DataFrame:
        """Read warehouse-relative directories or full URIs; return an empty DataFrame if none."""
        paths = [part if ":" in part else f"{self.folder.uri}/{part}" for part in parts]
        if paths:
            return self.spark.read.schema(to_ddl(columns)).parquet(*paths)
        null_columns = [
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in columns.items()
        ]
        return self.spark.range(1).selectExpr(*null_columns).filter("false")


class Release:
    """A snapshot of all tables as of one commit."""

    def __init__(self, warehouse: Warehouse, number: int, tables: dict[str, dict]):
        self.warehouse = warehouse
        self.number = number
        self.tables = tables

    def parts(self, table: Table) -> PartitionVersions:
        """Return the table's data directories; raise on a missing table or incompatible schema.

        Columns added to the schema later are read as null from older directories.
        """
        if table.name not in self.tables:
            raise LookupError(f"No table {table.name} in {self.warehouse.folder.uri}")
        metadata = self.tables[table.name]
        if not metadata["columns"].items() <= table.columns.items():
            raise ValueError(
                f"{table.name} is stored as ({to_ddl(metadata['columns'])})"
            )
        return metadata["parts"]

    def months(self, table: Table) -> set[int] | None:
        """Return the table's month partitions, or None if any of its data is unpartitioned."""
        months = set(self.parts(table).values())
        return None if None in months else months

    def read(self, table: Table, months: Collection[int] | None = None) -> DataFrame:
        """Read the table, pruning partitions to `months` (such as 202503) if given."""
        parts = [
            part
            for part, month in self.parts(table).items()
            if months is None or month is None or month in months
        ]
        df = self.warehouse.read_parts(table.columns, parts)
        if table.version and len(parts) > 1:
            latest_record = max_by(struct(*table.columns), table.version).alias(
                "newest"
            )
            df = df.groupBy(*table.key).agg(latest_record).select("newest.*")
        return (
            df
            if months is None
            else df.filter(month_partition_key(table.time_column).isin(*months))
        )

    def register_views(self) -> None:
        """Register every table as a temporary view of the same name for use in `spark.sql`."""
        for name, metadata in self.tables.items():
            table = Table(name, metadata["columns"], **metadata.get("versioning", {}))
            self.read(table).createOrReplaceTempView(name)


class Draft(Release):
    """An uncommitted release that reads its own writes.

    Different tables may be written concurrently from separate threads.
    """

    def create(self, *tables: Table) -> None:
        """Create any missing tables; existing tables must have no undeclared columns."""
        for table in tables:
            metadata = self.tables.setdefault(table.name, {"columns": {}, "parts": {}})
            self.parts(table)
            metadata["columns"] = dict(table.columns)
            if table.version:
                metadata["versioning"] = {
                    "key": list(table.key),
                    "version": table.version,
                }

    def drop(self, table: Table) -> None:
        """Drop the table from the manifest if it exists. No files are deleted."""
        self.tables.pop(table.name, None)

    def _parts_to_change(self, table: Table) -> PartitionVersions:
        self.create(table)
        self.tables[table.name].pop(_DERIVED_FROM, None)
        return self.parts(table)

    def adopt(self, table: Table, location: str, month: int | None = None) -> None:
        """Register existing Parquet data as part of the table without copying or modifying it.

        If all of its rows belong to one month, pass `month` to enable partition pruning.
        """
        self._parts_to_change(table)[Folder(self.warehouse.spark, location).uri] = month

    def append(
        self, table: Table, df: DataFrame, notes: Sequence[str] = ()
    ) -> DataFrame:
        """Append `df` to the table and return the rows as written.

        `notes` names extra columns, such as the action a job took on each row, that are written and
        returned with the rows but not added to the table schema.
        """
        dtypes = dict(df.dtypes) if notes else {}
        columns = {**table.columns, **{name: dtypes[name] for name in notes}}
        parts = self._parts_to_change(table)
        new_parts = self.warehouse.write_parts(replace(table, columns=columns), df)
        parts.update(new_parts)
        return self.warehouse.read_parts(columns, new_parts)

    def clear(self, table: Table, months: Collection[int] | None = None) -> None:
        """Truncate the table, or drop only the given month partitions. No files are deleted."""
        parts = self._parts_to_change(table)
        if months is not None and None in parts.values():
            raise ValueError(
                f"{table.name} is not stored by month; replace it as a whole"
            )
        for part in [
            part for part, month in parts.items() if months is None or month in months
        ]:
            del parts[part]

    def replace(
        self,
        table: Table,
        df: DataFrame,
        months: Collection[int] | None = None,
        notes: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the whole table, or the given month partitions, with `df` (see `append`)."""
        self.clear(table, months)
        return self.append(table, df, notes)

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Upsert rows by the table's key, rewriting only the affected month partitions."""
        self.create(table)
        if table.version:
            self.append(table, df)
            if len(self.parts(table)) > MAX_VERSION_FOLDERS:
                self.replace(table, self.read(table))
            return
        months = get_month_partitions(table, df)
        unchanged_df = self.read(table, months).join(df, list(table.key), "left_anti")
        self.replace(table, unchanged_df.unionByName(df.select(*table.columns)), months)

    def derive(
        self, table: Table, source: Table, transform: Callable[[DataFrame], DataFrame]
    ) -> bool:
        """Refresh `table` as `transform` of `source`; rows must stay in their month partition.

        The manifest records which source directories were used. Later refreshes rebuild only the
        months whose directories changed, unless the table was otherwise modified in the meantime.
        Returns whether anything was rebuilt.
        """
        self.create(table)
        current = dict(self.parts(source))
        previous = self.tables[table.name].get(_DERIVED_FROM)
        if current == previous:
            return False
        months = None
        if previous is not None:
            changed_months = {month for _, month in current.items() ^ previous.items()}
            months = None if None in changed_months else changed_months
        self.replace(table, transform(self.read(source, months)), months)
        self.tables[table.name][_DERIVED_FROM] = current
        return True
