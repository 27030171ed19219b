"""The daily job: unpack the drop folder, create the tables, load the trips, publish gold."""

import logging
import time
from collections.abc import Callable, Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame

from velolake.plans.gold import update_gold
from velolake.plans.load import (
    LoadRules,
    land_new_files,
    load_blocks,
    next_run_no,
    find_new_files,
)
from velolake.sources.warehouse import Warehouse
from velolake.tables import DAILY_FACT, STAGING, STATIONS

log = logging.getLogger(__name__)

RETRY_DELAY_SEC = 300.0


def create_tables(warehouse: Warehouse) -> None:
    """Create the staging, dimension and fact tables if they do not exist."""
    warehouse.create(STAGING, STATIONS, DAILY_FACT)


def run_steps(steps: Mapping[str, Callable[[], None]], retry_delay_sec: float) -> None:
    """Run the steps in order, retrying a failed step once; a second failure aborts the run."""
    for name, step in steps.items():
        log.info("Starting step: %s", name)
        try:
            step()
        except Exception:
            log.exception(
                "Step %r failed; retrying in %s seconds", name, retry_delay_sec
            )
            time.sleep(retry_delay_sec)
            step()


def run_daily(
    warehouse: Warehouse,
    files: DataFrame,
    rules: LoadRules,
    slice_year: int,
    retry_delay_sec: float = RETRY_DELAY_SEC,
) -> None:
    """Load the drop folder's `files` into the warehouse and publish the gold tables.

    Every step is atomic and skips completed work, so the job is safe to rerun after any failure.
    The unpacked text is removed when the run ends.
    """
    exit_stack, landed_df = ExitStack(), None

    def unpack() -> None:
        nonlocal landed_df
        landed_df = exit_stack.enter_context(land_new_files(warehouse.latest(), files))

    def load() -> None:
        with warehouse.draft() as draft:
            # Recheck the load log, because an earlier attempt may have failed after publishing.
            load_blocks(
                draft, find_new_files(draft, landed_df), rules, next_run_no(draft)
            )

    steps = {
        "unpack": unpack,
        "create tables": lambda: create_tables(warehouse),
        "load": load,
        "build gold": lambda: update_gold(warehouse, slice_year),
    }
    with exit_stack:
        run_steps(steps, retry_delay_sec)
