"""Command-line interface. Run with `python -m velolake <command>` or through `spark-submit`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from velolake.analytics import queries as analytics_queries
from velolake.models import queries as model_queries
from velolake.operators import queries as operator_queries
from velolake.operators.crosswalk import build_station_crosswalk
from velolake.plans import custom, daily, export, gold, load, repair, reports, upkeep
from velolake.session import build_session
from velolake.sources import queries as source_queries
from velolake.sources.archives import extract_archives
from velolake.sources.drop_folder import list_drop_folder
from velolake.sources.warehouse import Warehouse
from velolake.streaming import trips as streams
from velolake.streaming.files import watch_drop_folder
from velolake.streaming.sink import Sink
from velolake.tables import CROSSWALK, DAILY_FACT, STAGING

_MAX_DISPLAY_ROWS = 50

REPORTS = {
    name: query
    for module in (source_queries, operator_queries, analytics_queries, model_queries)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

STREAMS = {
    DAILY_FACT.name: streams.maintain_daily_fact,
    streams.LIVE_STATIONS.name: streams.maintain_stations,
    streams.DISTINCT_TRIPS.name: streams.maintain_distinct_trips,
    streams.SLIDING_DEPARTURES.name: streams.maintain_sliding_departures,
    streams.BIKE_REGISTER.name: streams.maintain_bike_register,
}

_YEAR_OPTION = {"type": int, "default": date.today().year, "metavar": "YEAR"}
_OPTIONS = {
    "--drop": {"required": True, "help": "folder in which CSV and zip files arrive"},
    "--warehouse": {"required": True, "help": "root folder of the tables"},
    "--landing": {"required": True, "help": "folder to extract into"},
    "--rows": {
        "required": True,
        "help": "Parquet dataset of raw cells, source_file and row_no",
    },
    "--trips": {
        "required": True,
        "help": "folder in which Parquet files of staged trips arrive",
    },
    "--data": {
        "required": True,
        "help": "a warehouse, or a folder of <table>.parquet datasets",
    },
    "--load-year": {
        **_YEAR_OPTION,
        "help": "last birth year that passes (default: this year)",
    },
    "--slice-year": {
        **_YEAR_OPTION,
        "help": "year to publish as a table (default: this year)",
    },
    "--reject": {
        "choices": ["source", "row"],
        "default": "source",
        "help": "what an invalid row takes into quarantine (default: its whole source)",
    },
    "--retry-delay": {
        "type": float,
        "default": daily.RETRY_DELAY_SEC,
        "help": "seconds before a failed step is retried (default: %(default)s)",
    },
    "--full": {
        "action": "store_true",
        "help": "rebuild all months, not only the changed ones",
    },
    "--max-invalid-share": {
        "type": float,
        "default": repair.MAX_INVALID_SHARE,
        "help": "greatest share of invalid rows in a salvaged source (default: %(default)s)",
    },
    "--keep-releases": {
        "type": int,
        "default": upkeep.RETAINED_RELEASES,
        "help": "how many of the newest releases must stay readable (default: %(default)s)",
    },
    "--every": {
        "help": "keep running and look for files this often, such as '5 minutes'"
    },
    "--state-partitions": {
        "type": int,
        "help": "fixed at the first start; about one per core",
    },
    "--output": {
        "help": "new folder for the result as Parquet (default: show the first rows)"
    },
    "name": {
        "choices": sorted(REPORTS),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "table": {"choices": list(STREAMS), "help": "the table to keep up to date"},
    "scripts": {
        "nargs": "+",
        "type": Path,
        "help": "<table name>.sql files of one query each",
    },
    "day": {"type": date.fromisoformat, "help": "the date of the load, as YYYY-MM-DD"},
    "statement": {"help": "a Spark SQL query"},
}


def _execute_sql(warehouse: Warehouse, statement: str) -> DataFrame:
    warehouse.latest().register_views()
    return warehouse.spark.sql(statement)


def _count_table_rows(warehouse: Warehouse, tables: Iterable[str]) -> DataFrame:
    queries = (
        f"SELECT '{name}' AS table_name, count(*) AS rows FROM {name}"
        for name in tables
    )
    return _execute_sql(warehouse, " UNION ALL ".join(queries))


def _daily(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Extract new files, create missing tables, load the trips and publish the gold tables."""
    warehouse = Warehouse(spark, args.warehouse)
    rules = load.LoadRules(args.load_year, args.reject)
    files = list_drop_folder(spark, args.drop)
    daily.run_daily(warehouse, files, rules, args.slice_year, args.retry_delay)
    return reports.run_totals(warehouse.latest())


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the files that have arrived since the last run into staging."""
    warehouse = Warehouse(spark, args.warehouse)
    rules = load.LoadRules(args.load_year, args.reject)
    watch_drop_folder(args.drop, Sink(warehouse, args.every), rules).awaitTermination()
    return reports.run_totals(warehouse.latest())


def _gold(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Refresh the dimension, year slice and daily fact tables in a single release."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.full:
        gold.publish_gold(warehouse, warehouse.read(STAGING), args.slice_year)
    else:
        gold.update_gold(warehouse, args.slice_year)
    return reports.gold_by_station(warehouse.latest(), args.slice_year)


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the results of SQL files as tables in a single release."""
    warehouse = Warehouse(spark, args.warehouse)
    queries = {
        script.stem: script.read_text(encoding="utf-8") for script in args.scripts
    }
    custom.publish_queries(warehouse, queries)
    return _count_table_rows(warehouse, queries)


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep a table up to date from a stream of staged trips."""
    sink = Sink(Warehouse(spark, args.warehouse), args.every, args.state_partitions)
    STREAMS[args.table](
        streams.read_trip_stream(spark, args.trips), sink
    ).awaitTermination()
    return _count_table_rows(sink.warehouse, [args.table])


def _merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Upsert a delivery into staging by ride id, replacing the rows of reissued rides."""
    warehouse = Warehouse(spark, args.warehouse)
    rules = load.LoadRules(args.load_year)
    merged = repair.merge_delivery(warehouse, spark.read.parquet(args.rows), rules)
    return merged.groupBy("action").count()


def _dedupe(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Deduplicate staging, keeping one row per trip."""
    deduplicated = repair.dedupe_staging(Warehouse(spark, args.warehouse))
    return deduplicated.selectExpr(
        "count(*) AS trips_kept", "sum(copies - 1) AS rows_removed"
    )


def _salvage(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Stage the valid rows of rejected sources that are within the invalid-row threshold."""
    warehouse = Warehouse(spark, args.warehouse)
    repair.salvage_sources(warehouse, load.LoadRules(), args.max_invalid_share)
    return reports.salvaged_sources(warehouse.latest())


def _retry(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Reset files with no staged rows so that the next daily run reprocesses them."""
    return repair.reset_failed_files(Warehouse(spark, args.warehouse))


def _undo(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Roll back one day's load from staging and refresh the gold tables."""
    warehouse = Warehouse(spark, args.warehouse)
    repair.undo_load(warehouse, args.day, args.slice_year)
    return _count_table_rows(warehouse, [STAGING.name, DAILY_FACT.name])


def _export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export staging as monthly CSV files and show the output folder."""
    return export.export_trips(Warehouse(spark, args.warehouse))


def _link(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the crosswalk that maps raw station codes to the warehouse's stations."""
    with Warehouse(spark, args.warehouse).draft() as draft:
        crosswalk = build_station_crosswalk(
            spark.read.parquet(args.rows), draft.read(STATIONS)
        )
        return draft.replace(CROSSWALK, crosswalk)


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Reconcile staged rows with the published fact table by month."""
    return reports.fact_reconciliation(
        Warehouse(spark, args.warehouse).latest()
    ).orderBy("trip_month")


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compact the folders appended by loads and list the unreferenced folders."""
    warehouse = Warehouse(spark, args.warehouse)
    for table in (STAGING, load.QUARANTINE, load.LOAD_LOG):
        upkeep.compact(warehouse, table)
    return upkeep.find_unreferenced_folders(warehouse, args.keep_releases)


def _extract(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Extract the drop folder's top-level archives into the landing folder."""
    return extract_archives(list_drop_folder(spark, args.drop), args.landing)


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a built-in report."""
    return REPORTS[args.name](spark, args.data)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Query the published tables."""
    return _execute_sql(Warehouse(spark, args.warehouse), args.statement)


_LOAD_OPTIONS = ("--drop", "--warehouse", "--load-year", "--reject")
_COMMANDS: dict[str, tuple[Callable[..., DataFrame], Sequence[str]]] = {
    "daily": (_daily, (*_LOAD_OPTIONS, "--slice-year", "--retry-delay")),
    "load": (_load, (*_LOAD_OPTIONS, "--every")),
    "gold": (_gold, ("--warehouse", "--slice-year", "--full")),
    "publish": (_publish, ("scripts", "--warehouse")),
    "stream": (
        _stream,
        ("table", "--trips", "--warehouse", "--every", "--state-partitions"),
    ),
    "merge": (_merge, ("--rows", "--warehouse", "--load-year")),
    "dedupe": (_dedupe, ("--warehouse",)),
    "salvage": (_salvage, ("--warehouse", "--max-invalid-share")),
    "retry": (_retry, ("--warehouse",)),
    "undo": (_undo, ("day", "--warehouse", "--slice-year")),
    "export": (_export, ("--warehouse",)),
    "link": (_link, ("--rows", "--warehouse")),
    "reconcile": (_reconcile, ("--warehouse",)),
    "compact": (_compact, ("--warehouse", "--keep-releases")),
    "extract": (_extract, ("--drop", "--landing")),
    "report": (_report, ("name", "--data")),
    "sql": (_sql, ("statement", "--warehouse")),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "velolake", description="A bike-share trip warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in (*options, "--output"):
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("velolake").setLevel(logging.INFO)
    result = args.run(build_session(), args)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
