"""DataFrame utilities shared by several operators."""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from velolake.operators.skew import lookup_join, repartition_by_keys
from velolake.sources.scratch import materialize, materialized

# Applied while materializing: clean up shuffle files on completion and send Python small batches.
_LOW_FOOTPRINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}


def text_or_empty(column: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit("")).alias(column)


def deduplicate_by_id(df: DataFrame, id_column: str, value_column: str) -> DataFrame:
    """Select the id and value columns, dropping null ids and keeping the minimum value per id.

    The ids are checked first, so the values are only shuffled if there are duplicates.
    """
    non_null_df = df.filter(col(id_column).isNotNull()).select(id_column, value_column)
    if non_null_df.groupBy(id_column).count().filter("count > 1").isEmpty():
        return non_null_df
    return non_null_df.groupBy(id_column).agg(F.min(value_column).alias(value_column))


def sample_by_hash(df: DataFrame, key: str, size: int) -> DataFrame:
    """Return a deterministic sample of at most `size` rows, based on the hash of a unique key.

    Only about `2 * size` rows are sorted, regardless of the row and partition counts.
    """
    key_hash = xxhash64(key)
    fraction = (2 * size + 50) / max(df.count(), 1)
    return (
        df.filter(key_hash <= (2 * fraction - 1) * 2.0**63)
        .orderBy(key_hash, key)
        .limit(size)
    )


@contextmanager
def _use_low_footprint_conf(spark: SparkSession) -> Iterator[None]:
    with ExitStack() as stack:
        for name, value in _LOW_FOOTPRINT_CONF.items():
            stack.callback(spark.conf.set, name, spark.conf.get(name))
            spark.conf.set(name, value)
        yield


def store_result(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame in the shared scratch directory and clean up its shuffle files."""
    with _use_low_footprint_conf(df.sparkSession):
        return materialize(df)


class IntermediateTables(ExitStack):
    """A job's intermediate tables in the shared scratch directory, deleted on context exit."""

    def store(self, df: DataFrame) -> DataFrame:
        with _use_low_footprint_conf(df.sparkSession):
            return self.enter_context(materialized(df))


def with_prefix_sums(
    intermediates: IntermediateTables,
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    **exprs: Column
) -> DataFrame:
    """Add a column for each named expression with its exclusive prefix sum within the group.

    Rows are range-partitioned, so groups can be arbitrarily large. Each partition sums its own rows
    and adds the totals of the preceding partitions. The partitions are materialized because their
    boundaries are sampled and would change if a lost task were recomputed. Group keys must not be
    null.
    """
    partition_keys = ["range", *group_by]
    partitioned_df = intermediates.store(
        df.repartitionByRange(*group_by, *order_by).withColumns(
            {"range": spark_partition_id(), **exprs}
        )
    )

    def sum_preceding(name: str, window: Window) -> Column:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(name).over(preceding), lit(0))

    range_window = Window.partitionBy(*group_by).orderBy("range")
    row_window = Window.partitionBy(*partition_keys).orderBy(*order_by)
    totals = partitioned_df.groupBy(*partition_keys).agg(
        *(F.sum(name).alias(name) for name in exprs)
    )
    offsets = struct(
        *(sum_preceding(name, range_window).alias(name) for name in exprs)
    ).alias("carried")
    return (
        partitioned_df.join(totals.select(*partition_keys, offsets), partition_keys)
        .withColumns(
            {
                name: col("carried")[name] + sum_preceding(name, row_window)
                for name in exprs
            }
        )
        .drop("range", "carried")
    )


def replicate_to_tiles(
    intermediates: IntermediateTables,
    df: DataFrame,
    id_column: str,
    block_fraction: Column,
) -> DataFrame:
    """Replicate rows into bounded-size tiles that cover the cross join of each `cell`'s two sides.

    The boolean `is_visitor` identifies a row's side, and `block_fraction` is the fraction of a
    block it occupies. Each side of a cell is split into blocks, and a `tile` pairs one block from
    each side, so any two rows on opposite sides of a cell share exactly one tile. Cells with only
    one side produce no tiles, and `is_split` flags cells with multiple tiles.
    """
    is_visitor = col("is_visitor")
    grid_sizes = df.groupBy("cell").agg(
        ceil(F.sum(when(is_visitor, block_fraction))).alias("across"),
        ceil(F.sum(when(~is_visitor, block_fraction))).alias("down"),
    )

    def explode_block_ids(count_column: str, is_own_side: Column) -> Column:
        own_block = array(pmod(xxhash64(id_column), count_column))
        return explode(
            when(is_own_side, own_block).otherwise(
                sequence(lit(0), col(count_column) - 1)
            )
        )

    return (
        lookup_join(df, intermediates.store(grid_sizes.dropna()), ["cell"])
        .withColumn("is_split", expr("across * down > 1"))
        .withColumn("across", explode_block_ids("across", is_visitor))
        .withColumn("down", explode_block_ids("down", ~is_visitor))
        .select(*df.columns, "is_split", struct("cell", "across", "down").alias("tile"))
    )


def map_tiles(tiles: DataFrame, func, schema: str) -> DataFrame:
    """Apply `func` to each tile as an Arrow table."""
    return (
        repartition_by_keys(tiles, "tile")
        .groupBy("tile")
        .applyInArrow(lambda tile: func(tile), schema)
    )
