"""Skew-aware running aggregates over each key's rows in time order.

A plain window sorts all rows of a key in one task. Here the rows of a hot key are split into range
partitions of about equal size that are sorted independently. Only one summary row per partition is
ordered across the key, to carry the aggregate between partitions. Other keys use a plain window.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
)

from velolake.functions.ordering import nulls_last
from velolake.operators.skew import MAX_HOT_KEYS, repartition_by_range
from velolake.sources.scratch import materialize

HOT_KEY_ROWS = 20_000

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


class Timeline:
    """Window operations that detect and split the hot keys of a non-null integer key column.

    In every method, `order_by` names the sort columns, nulls last. Together they must uniquely
    identify each row within a key.
    """

    def __init__(self, rows: DataFrame, key: str, busy_rows: int = HOT_KEY_ROWS):
        hot_key_counts = rows.groupBy(key).count().filter(f"count > {busy_rows}")
        hot_keys = hot_key_counts.orderBy(desc("count")).limit(MAX_HOT_KEYS).collect()
        key_literals = ", ".join(f"{row[key]}L" for row in hot_keys)
        self._key = key
        self._is_busy = expr(f"{key} IN ({key_literals})") if hot_keys else None

    def distinct(self, rows: DataFrame) -> DataFrame:
        """Deduplicate rows. Without hot keys, all later windows reuse the same shuffle."""
        if self._is_busy is None:
            rows = rows.repartition(self._key)
        return rows.distinct()

    def with_previous(
        self, rows: DataFrame, order_by: Sequence[str], name: str, fields: Sequence[str]
    ) -> DataFrame:
        """Add a struct of the previous row's `fields`, null in a key's first row."""
        value = struct(*fields)
        last_in_partition = max_by(value, nulls_last(order_by))
        return self._over_earlier(
            rows, order_by, name, last, value, last_in_partition, coalesce
        )

    def with_earlier_max(
        self, rows: DataFrame, order_by: Sequence[str], name: str, value: str
    ) -> DataFrame:
        """Add the maximum `value` over the preceding rows, null in a key's first row."""
        return self._over_earlier(
            rows, order_by, name, F.max, col(value), F.max(value), greatest
        )

    def with_earlier_count(
        self, rows: DataFrame, order_by: Sequence[str], name: str, condition: str
    ) -> DataFrame:
        """Add the number of preceding rows that meet the condition."""
        value = expr(f"IF({condition}, 1, 0)")

        def null_safe_add(local_count: Column, offset: Column) -> Column:
            return coalesce(local_count + offset, local_count, offset)

        counted_df = self._over_earlier(
            rows, order_by, name, F.sum, value, F.sum(value), null_safe_add
        )
        return counted_df.fillna(0, [name])

    def _over_earlier(
        self,
        rows: DataFrame,
        order_by: Sequence[str],
        name: str,
        aggregate: Callable[[Column], Column],
        value: Column,
        partition_summary: Column,
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        sort_cols = [asc_nulls_last(column) for column in order_by]
        key_window = Window.partitionBy(self._key).rowsBetween(*_PRECEDING_ROWS)
        if self._is_busy is None:
            return rows.withColumn(
                name, aggregate(value).over(key_window.orderBy(*sort_cols))
            )

        partition_cols = [self._key, "stretch"]
        partitioned_df = repartition_by_range(
            rows.filter(self._is_busy), self._key, *sort_cols
        )
        # Materialize, because the range boundaries are sampled and must not change between reads.
        hot_df = materialize(partitioned_df.withColumn("stretch", spark_partition_id()))
        rows = hot_df.unionByName(
            rows.filter(~self._is_busy).withColumn("stretch", lit(0))
        )
        carry_df = (
            hot_df.groupBy(*partition_cols)
            .agg(partition_summary.alias("summary"))
            .withColumn(
                "carried", aggregate(col("summary")).over(key_window.orderBy("stretch"))
            )
            .drop("summary")
        )
        partition_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_cols)
            .rowsBetween(*_PRECEDING_ROWS)
        )
        return (
            rows.withColumn(name, aggregate(value).over(partition_window))
            .join(carry_df, partition_cols, "left")
            .withColumn(name, combine(col(name), col("carried")))
            .drop("stretch", "carried")
        )
