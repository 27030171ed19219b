"""Spark session configuration and concurrent job execution.

The jobs give the same results on any session; these settings only affect speed and memory.
"""

import re
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

PYTHON_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
PYTHON_BATCH_BYTES = 2 << 20

RECOMMENDED_SETTINGS = {
    # Parsing raw text is CPU-intensive, so keep even small inputs spread across partitions.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Micro-batches and graph iterations reuse more plans than the default 100-entry cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Late trips are always counted, so streaming state is never evicted and must be off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session; `settings` override the recommended defaults."""
    options = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("velolake").config(map=options).getOrCreate()


def limit_python_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to roughly `PYTHON_BATCH_BYTES`.

    Rows containing files or text fill Spark's default 64 MB batch, and a worker keeps several
    copies of each batch. Spark reads the setting at execution time, so it is not restored.
    """
    number, unit = re.match(
        r"\s*(\d+)(\w)", f"{spark.conf.get(PYTHON_BATCH_SETTING)}b"
    ).groups()
    if int(number) * 1024 ** "bkmgtp".index(unit.lower()) > PYTHON_BATCH_BYTES:
        spark.conf.set(PYTHON_BATCH_SETTING, PYTHON_BATCH_BYTES)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent jobs concurrently to make use of idle cores.

    Waits for all jobs, then returns their results or raises the first error in submission order.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
