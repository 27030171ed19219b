"""Exact medians of integers, for groups of any size.

The built-in `median` buffers an entire group in one task's memory. Here each group is first
aggregated to a count per value, then to a count per bucket of values. The bucket counts identify
the bucket containing the median, so at most `BUCKET_WIDTH` value counts are sorted together.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

BUCKET_WIDTH = 4096

_LOWER_RANK = "(sample_size + 1) DIV 2"
_UPPER_RANK = "sample_size DIV 2 + 1"


def compute_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the medians of the non-null values in `value_col`, grouped by `keys`.

    `group_size` counts all rows and `sample_size` counts non-null values. For an even sample size,
    `lower_median` is the lower of the two middle values and `median` is their mean. Keys must not
    be null, but a struct of nullable columns is allowed.
    """
    histogram = (
        df.groupBy(*keys, col(value_col).alias("value"))
        .agg(count("*").alias("rows"))
        .withColumn("n", expr("IF(value IS NULL, 0, rows)"))
        .withColumn("band", expr(f"coalesce(value DIV {BUCKET_WIDTH}, 0)"))
    )
    group_window = Window.partitionBy(*keys)
    median_buckets = (
        histogram.groupBy(*keys, "band")
        .agg(F.sum("n").alias("in_band"), F.sum("rows").alias("rows"))
        .withColumn("through_band", F.sum("in_band").over(group_window.orderBy("band")))
        .withColumn("below_band", expr("through_band - in_band"))
        .withColumn("sample_size", F.sum("in_band").over(group_window))
        .withColumn("group_size", F.sum("rows").over(group_window))
        .filter(f"through_band >= {_LOWER_RANK} AND below_band < {_UPPER_RANK}")
        .select(*keys, "band", "group_size", "sample_size", "below_band")
    )
    bucket_window = Window.partitionBy(*keys, "band").orderBy("value")
    return (
        histogram.join(median_buckets, [*keys, "band"])
        .withColumn("last_rank", col("below_band") + F.sum("n").over(bucket_window))
        .groupBy(*keys, "group_size", "sample_size")
        .agg(
            expr(
                f"min(value) FILTER (WHERE last_rank >= {_LOWER_RANK}) AS lower_median"
            ),
            expr(
                f"min(value) FILTER (WHERE last_rank >= {_UPPER_RANK}) AS upper_median"
            ),
        )
        .withColumn("median", expr("lower_median / 2 + upper_median / 2"))
        .drop("upper_median")
    )
