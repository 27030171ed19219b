"""Load raw trips into staging and quarantine the rejected rows."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, lit

from velolake.operators.normalize import normalize_trips
from velolake.operators.skew import lookup_join
from velolake.operators.validate import (
    SILENT_LOSS_COLUMNS,
    SOURCE_REJECTED,
    RejectScope,
    audit_sources,
    validate_trips,
    filter_validated,
    with_rejection,
)
from velolake.session import run_concurrently
from velolake.sources.scratch import materialize, materialized
from velolake.sources.trip_csv import read_blocks, read_records
from velolake.sources.warehouse import Draft, Release, Warehouse
from velolake.tables import REJECTION_COLUMNS, STAGING, Table

# Small row groups let a load split even one huge source across many tasks without a shuffle.
_LANDING_WRITE_OPTIONS = {
    "parquet.block.size": str(1 << 20),
    "parquet.page.size.row.check.min": "4",
    "parquet.page.size.row.check.max": "16",
}

QUARANTINE = Table(
    "quarantined_trips",
    {"source_file": "string", "loaded_at": "timestamp_ntz", **REJECTION_COLUMNS},
)

# One row per processed source. A file that is listed here is never read again.
LOAD_LOG = Table(
    "load_log",
    {
        "file_path": "string",
        "source_file": "string",
        "run_no": "int",
        "loaded_at": "timestamp_ntz",
        "status": "string",
        "total_rows": "bigint",
        "invalid_rows": "bigint",
        "rows_in_year": "bigint",
        "rows_loaded": "bigint",
        **dict.fromkeys(SILENT_LOSS_COLUMNS, "bigint"),
        "cause": "string",
        "error_text": "string",
    },
)


@dataclass(frozen=True)
class LoadRules:
    """Validation and timestamp settings for a load.

    `load_year` is the latest valid birth year, and the year whose trips the log counts. Pin it and
    `loaded_at` to reproduce a past load; without `loaded_at`, each load uses the current time.
    """

    load_year: int = field(default_factory=lambda: datetime.now().year)
    reject: RejectScope = "source"
    loaded_at: datetime | None = None

    def __post_init__(self):
        if self.reject not in ("source", "row"):
            raise ValueError(f"reject must be 'source' or 'row', not {self.reject!r}")

    def stamp(self) -> dict:
        """Return the `loaded_at` audit column for one load, as a `withColumns` mapping."""
        timestamp = self.loaded_at or datetime.now().replace(microsecond=0)
        return {"loaded_at": expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")}


def next_run_no(release: Release) -> int:
    """Return the last logged run number plus one. Runs that found no sources are not logged."""
    if LOAD_LOG.name not in release.tables or not release.parts(LOAD_LOG):
        return 1
    return (release.read(LOAD_LOG).agg(F.max("run_no")).first()[0] or 0) + 1


def find_new_files(release: Release, files: DataFrame) -> DataFrame:
    """Return the files that are not in the load log yet, comparing by path only."""
    if LOAD_LOG.name not in release.tables or not release.parts(LOAD_LOG):
        return files
    new_paths = files.select("file_path").subtract(
        release.read(LOAD_LOG).select("file_path")
    )
    return lookup_join(files, materialize(new_paths), ["file_path"], "left_semi")


def land_new_files(
    release: Release, files: DataFrame
) -> AbstractContextManager[DataFrame]:
    """Materialize the text of new sources as blocks for the lifetime of the context.

    This is a load's only intermediate dataset, so each file is opened and decompressed once.
    Nothing is extracted into the drop folder, so no archive member is loaded again as its own file.
    """
    blocks = read_blocks(find_new_files(release, files), rebalance=False)
    return materialized(blocks, release.warehouse.spark, **_LANDING_WRITE_OPTIONS)


def load_blocks(
    draft: Draft, landed_df: DataFrame, rules: LoadRules, run_no: int
) -> None:
    """Log each landed source, and route its rows to staging or quarantine.

    The first pass audits the sources. The second routes whole blocks by the audit result and
    writes their rows.
    """
    if landed_df.isEmpty():
        draft.create(STAGING, QUARANTINE, LOAD_LOG)
        return
    audit_cols = rules.stamp()
    source_cols = ["file_path", "source_file"]

    def validate_blocks(blocks: DataFrame) -> DataFrame:
        return validate_trips(read_records(blocks), rules.load_year)

    audit_df = audit_sources(validate_blocks(landed_df), rules.load_year, rules.reject)
    log_df = draft.append(
        LOAD_LOG, audit_df.withColumns(audit_cols | {"run_no": lit(run_no)})
    )
    invalid_sources = log_df.filter("invalid_rows > 0").select(
        *source_cols, "invalid_rows"
    )
    audited_blocks = lookup_join(landed_df, invalid_sources, source_cols, "left")
    is_clean = isnull("invalid_rows")
    accepted_df = normalize_trips(read_records(audited_blocks.filter(is_clean)))
    rejected_df = filter_validated(
        validate_blocks(audited_blocks.filter(~is_clean)), "is_record"
    )
    if rules.reject == "row":
        valid_df = filter_validated(rejected_df, "faults IS NULL").select(
            *accepted_df.columns
        )
        accepted_df, rejected_df = accepted_df.union(valid_df), filter_validated(
            rejected_df, "faults IS NOT NULL"
        )
    rejected_df = with_rejection(rejected_df, SOURCE_REJECTED)
    run_concurrently(
        draft.warehouse.spark,
        lambda: draft.append(
            STAGING, accepted_df.filter("is_record").withColumns(audit_cols)
        ),
        lambda: draft.append(QUARANTINE, rejected_df.withColumns(audit_cols)),
    )


def load_new_files(
    draft: Draft, files: DataFrame, rules: LoadRules, run_no: int
) -> None:
    """Land and load the files that are not in the draft's load log."""
    with land_new_files(draft, files) as landed_df:
        load_blocks(draft, landed_df, rules, run_no)


def load_files(warehouse: Warehouse, files: DataFrame, rules: LoadRules) -> None:
    """Load the drop folder's files that are new to the warehouse.

    Staging, quarantine and the load log are published atomically, so each file is loaded exactly
    once, even if the job is interrupted or rerun.
    """
    with warehouse.draft() as draft:
        load_new_files(draft, files, rules, next_run_no(draft))


def _split_staging_and_quarantine(
    raw_df: DataFrame, rules: LoadRules, source_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the accepted rows for staging and the rejected rows for quarantine."""
    validated_df = validate_trips(raw_df, rules.load_year)
    invalid_df = filter_validated(validated_df, "faults IS NOT NULL")
    if rules.reject == "row":
        accepted_df = filter_validated(validated_df, "faults IS NULL")
        rejected_df = invalid_df
    else:
        invalid_sources = materialize(invalid_df.select(*source_cols).distinct())
        accepted_df = normalize_trips(
            lookup_join(raw_df, invalid_sources, source_cols, "left_anti")
        )
        rejected_df = validate_trips(
            lookup_join(raw_df, invalid_sources, source_cols, "left_semi"),
            rules.load_year,
        )
    audit_cols = rules.stamp()
    return accepted_df.withColumns(audit_cols), with_rejection(
        rejected_df, SOURCE_REJECTED
    ).withColumns(audit_cols)


def load_rows(
    warehouse: Warehouse,
    raw_df: DataFrame,
    rules: LoadRules,
    source_cols: Sequence[str] = ("source_file",),
    staging: Table = STAGING,
    quarantine: Table = QUARANTINE,
) -> None:
    """Load records that are already split into cells; `source_cols` identify their file.

    `raw_df` should be backed by a stored table. It is scanned for each output, which is cheaper
    than materializing a typed copy.
    """
    accepted_df, rejected_df = _split_staging_and_quarantine(raw_df, rules, source_cols)
    with warehouse.draft() as draft:
        run_concurrently(
            warehouse.spark,
            lambda: draft.append(staging, accepted_df),
            lambda: draft.append(quarantine, rejected_df),
        )


def source_ledger_table(staging: Table, source_cols: Sequence[str]) -> Table:
    """Define the table of sources staged by `load_sources_idempotently`, with their run numbers."""
    return Table(
        f"{staging.name}_sources",
        {**dict.fromkeys(source_cols, "string"), "run_no": "int"},
    )


def load_sources_idempotently(
    warehouse: Warehouse,
    raw_df: DataFrame,
    rules: LoadRules,
    run_no: int,
    source_cols: Sequence[str] = ("source_file",),
    staging: Table = STAGING,
    quarantine: Table = QUARANTINE,
) -> None:
    """Load records like `load_rows`, allowing for redelivered and possibly corrected sources.

    Sources staged by an earlier run are skipped. All others are revalidated, and their previously
    quarantined rows are removed in the same release, so no row is stored twice.
    """
    ledger = source_ledger_table(staging, source_cols)
    with warehouse.draft() as draft:
        draft.create(staging, quarantine, ledger)
        incoming_sources = raw_df.select(*source_cols).distinct()
        pending_sources = materialize(
            incoming_sources.join(draft.read(ledger), list(source_cols), "left_anti")
        )
        if pending_sources.isEmpty():
            return
        raw_df = lookup_join(raw_df, pending_sources, source_cols, "left_semi")
        accepted_df, rejected_df = _split_staging_and_quarantine(
            raw_df, rules, source_cols
        )
        retained_df = lookup_join(
            draft.read(quarantine), pending_sources, source_cols, "left_anti"
        )
        quarantine_df = retained_df.unionByName(rejected_df.select(*quarantine.columns))
        staged_df, _ = run_concurrently(
            warehouse.spark,
            lambda: draft.append(staging, accepted_df),
            lambda: draft.replace(quarantine, quarantine_df),
        )
        draft.append(
            ledger,
            staged_df.select(*source_cols).distinct().withColumn("run_no", lit(run_no)),
        )
