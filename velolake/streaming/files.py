"""Streaming ingestion of trip files."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from velolake.plans.load import (
    LOAD_LOG,
    QUARANTINE,
    LoadRules,
    load_new_files,
    next_run_no,
)
from velolake.sources.drop_folder import list_drop_folder
from velolake.sources.warehouse import Draft
from velolake.streaming.sink import Sink
from velolake.tables import STAGING


def _make_batch_loader(
    sink: Sink, rules: LoadRules, run_no: int | None
) -> Callable[[Draft, DataFrame], None]:
    sink.warehouse.create(STAGING, QUARANTINE, LOAD_LOG)
    run_no = run_no or next_run_no(sink.warehouse.latest())
    return lambda draft, files: load_new_files(draft, files, rules, run_no)


def load_arriving_files(
    files: DataFrame, sink: Sink, rules: LoadRules, run_no: int | None = None
) -> StreamingQuery:
    """Load each file in a stream exactly once; each query start is one run in the load log.

    A scheduler can pass `run_no`; it defaults to the next number in the log. Replaying a
    committed batch is a no-op because its files are already logged.
    """
    return sink.start("trip_files", files, _make_batch_loader(sink, rules, run_no))


def watch_drop_folder(
    location: str, sink: Sink, rules: LoadRules, run_no: int | None = None
) -> StreamingQuery:
    """Poll a directory and load new files, as in `load_arriving_files`.

    Spark's file source skips empty files and names starting with `_`, so a rate stream serves only
    as a trigger: each batch lists the directory and checks the load log to find new files.
    """
    spark = sink.warehouse.spark
    load_batch = _make_batch_loader(sink, rules, run_no)
    rate_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return sink.start(
        "drop_folder",
        rate_stream,
        lambda draft, _: load_batch(draft, list_drop_folder(spark, location)),
    )
