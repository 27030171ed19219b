"""A `foreachBatch` sink that writes streams to a warehouse."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from velolake.sources.scratch import scratch_scope
from velolake.sources.warehouse import Draft, Warehouse

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class Sink:
    """The target warehouse and trigger settings for streaming queries.

    With an `interval` such as '5 minutes', a query keeps running; without one, it processes the
    available data and stops. Checkpoints and state are stored in the warehouse, next to the tables.

    `state_partitions` cannot change after a query's first start. Every batch commits each state
    partition, so about one per core is best. It defaults to the session's shuffle partition count.
    """

    warehouse: Warehouse
    interval: str | None = None
    state_partitions: int | None = None

    def start(
        self,
        name: str,
        stream: DataFrame,
        process_batch: Callable[[Draft, DataFrame], object],
    ) -> StreamingQuery:
        """Start or resume the query; `process_batch` writes each batch's updates as one release."""

        def commit_batch(batch: DataFrame, _batch_id: int) -> None:
            with scratch_scope(self.warehouse.spark), self.warehouse.draft() as draft:
                process_batch(draft, batch)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode("update")
            .option(
                "checkpointLocation", f"{self.warehouse.folder.uri}/_streams/{name}"
            )
            .trigger(**trigger)
            .foreachBatch(commit_batch)
        )
        # A query copies the session config at startup and has no per-query option for this setting.
        conf = stream.sparkSession.conf
        original_partitions = conf.get(_SHUFFLE_PARTITIONS_CONF)
        conf.set(_SHUFFLE_PARTITIONS_CONF, self.state_partitions or original_partitions)
        try:
            return writer.start()
        finally:
            conf.set(_SHUFFLE_PARTITIONS_CONF, original_partitions)
