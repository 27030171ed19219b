"""Pre-aggregated training sets that stay small regardless of trip volume."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count

from velolake.sources.scratch import materialize


def build_weighted_examples(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame | None:
    """Materialize one example per distinct `keys`, with its row count as `weight`.

    The input is scanned once, so training iterations read only the aggregated examples. Returns
    None if there are no examples.
    """
    examples = materialize(
        df.groupBy(*keys).agg(count("*").alias("weight"), *agg_exprs)
    )
    return None if examples.isEmpty() else examples
