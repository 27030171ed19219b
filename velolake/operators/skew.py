"""Data skew handling: joins that tolerate hot keys, and repartitioning ahead of row fan-out."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, desc, expr, xxhash64
from pyspark.sql.types import BinaryType, StringType

BROADCAST_BYTES = 32 << 20
# Any key outside the MAX_HOT_KEYS most frequent accounts for less than 1/MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000
ROWS_PER_SALT = 100_000
_SAMPLED_PER_SALT = 100
_BYTES_PER_FIELD = 16


def _get_partition_count(rows: DataFrame) -> int:
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_by_range(rows: DataFrame, *order_cols: Column | str) -> DataFrame:
    """Range-partition the rows by `order_cols` into roughly equal partitions, one per task."""
    return rows.repartitionByRange(_get_partition_count(rows), *order_cols)


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by `keys` with an explicit partition count, ahead of a row fan-out.

    Adaptive query execution sizes partitions by input bytes and would coalesce them into too few.
    """
    return rows.repartition(_get_partition_count(rows), *keys)


def fits_broadcast(lookup: DataFrame, broadcast_bytes: int = BROADCAST_BYTES) -> bool:
    """Return whether a flat-schema DataFrame is small enough to broadcast. Triggers a Spark job."""
    length_exprs = [
        f"coalesce(octet_length({field.name}), 0)"
        for field in lookup.schema
        if isinstance(field.dataType, StringType | BinaryType)
    ]
    row_size = " + ".join([f"{_BYTES_PER_FIELD * len(lookup.columns)}L", *length_exprs])
    return (lookup.selectExpr(f"sum({row_size})").first()[0] or 0) <= broadcast_bytes


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Shuffle join that salts hot keys and replicates their lookup rows for every salt value.

    Hot keys are detected from a small sample, which only affects partitioning. The salt is derived
    from the input partition id, which also separates identical rows and, unlike a random salt, is
    stable across task retries. In an anti join, rows with a null key skip the shuffle.
    """
    key_hash = xxhash64(*keys).alias("key_hash")
    sample_fraction = min(1.0, _SAMPLED_PER_SALT / rows_per_salt)
    hot_keys = (
        rows.sample(sample_fraction, seed=0)
        .groupBy(key_hash)
        .agg(
            expr(
                f"CAST(ceil(count(*) / {sample_fraction * rows_per_salt}) AS INT) AS salts"
            )
        )
        .filter("salts > 1")
        .orderBy(desc("salts"), "key_hash")
        .limit(MAX_HOT_KEYS)
    )
    # Collect to the driver, because both sides of the join must use the same sample.
    broadcast_hot_keys = broadcast(
        rows.sparkSession.createDataFrame(hot_keys.toArrow())
    )

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        with_salts = df.select("*", key_hash).join(
            broadcast_hot_keys, "key_hash", "left"
        )
        return with_salts.withColumn("salt", expr(salt_sql)).drop("key_hash", "salts")

    def join_with_salt(df: DataFrame) -> DataFrame:
        salted_df = add_salt(df, "pmod(spark_partition_id(), coalesce(salts, 1))")
        replicated_lookup = add_salt(
            lookup, "explode(sequence(0, coalesce(salts, 1) - 1))"
        )
        return salted_df.join(replicated_lookup, [*keys, "salt"], how).drop("salt")

    if how != "left_anti":
        return join_with_salt(rows)
    has_null_key = expr(" OR ".join(f"{key} IS NULL" for key in keys))
    return join_with_salt(rows.filter(~has_null_key)).unionByName(
        rows.filter(has_null_key)
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Inner, left, semi or anti join to a lookup table with a flat schema and few rows per key.

    The lookup's size is measured first, so it should be materialized or cheap to compute. A small
    lookup is broadcast to avoid shuffling `rows`; otherwise the join is salted.
    """
    if fits_broadcast(lookup, broadcast_bytes):
        return rows.join(broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how)
