"""Hot key detection, so that only keys too large for one task incur the overhead of skew handling.

Detection affects only the execution path: every row is processed, and both paths produce the same result.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountlens.operators.joins import skew_join, shuffle_partitions
from accountlens.sources.scratch import materialize

# Maximum rows per key that one task should sort or join, and the sample fraction used to estimate key counts.
MAX_KEY_ROWS = 100_000
PROBED_SHARE = 0.01

# Salt buckets can hash to the same partition. Using many small buckets balances the load.
SALTS_PER_TASK = 8

MAX_KEYS_IN_MEMORY = 10_000
MERGE_SALT_BUCKETS = 512


def find_frequent_keys(
    df: DataFrame, key: str, threshold: float, weight: str | None = None
) -> DataFrame | None:
    """Return the non-null keys with more than ``threshold`` rows, or None if there are none.

    ``shares`` is the key's row count divided by ``threshold``, rounded up. Rows are weighted by the ``weight`` column
    if given. A small result is collected and broadcast; a larger one is materialized in full.
    """
    row_count = F.count("*") if weight is None else F.sum(weight)
    key_sizes = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.ceil(row_count / threshold).alias("shares"))
    )
    frequent_keys = key_sizes.filter(F.col("shares") > 1)
    collected = frequent_keys.limit(MAX_KEYS_IN_MEMORY + 1).toArrow()
    if collected.num_rows > MAX_KEYS_IN_MEMORY:
        return materialize(frequent_keys)
    return (
        F.broadcast(df.sparkSession.createDataFrame(collected))
        if collected.num_rows
        else None
    )


def find_hot_keys(df: DataFrame, key: str) -> DataFrame | None:
    """Find keys with more than about ``MAX_KEY_ROWS`` rows by sampling, at roughly the cost of a key column scan."""
    return find_frequent_keys(
        df.select(key).sample(PROBED_SHARE, seed=0), key, MAX_KEY_ROWS * PROBED_SHARE
    )


def split_by_keys(
    df: DataFrame, keys_df: DataFrame | None, key: str
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into (unmatched, matched) rows against ``keys_df``; return ``(df, None)`` if ``keys_df`` is None."""
    if keys_df is None:
        return df, None
    return skew_join(df, keys_df, key, "left_anti"), skew_join(
        df, keys_df, key, "left_semi"
    )


def apply_with_skew_split(
    df: DataFrame, key: str, transform: Callable[[DataFrame, bool], DataFrame]
) -> DataFrame:
    """Apply ``transform(df, hot)`` separately to regular and hot keys. It must process each key independently.

    Regular keys are repartitioned once here, so groupings and windows by ``key`` in ``transform`` need no further
    shuffle. Hot keys are not repartitioned, and ``transform`` must not move a hot key's rows into a single partition.
    """
    regular_df, hot_df = split_by_keys(df, find_hot_keys(df, key), key)
    result = transform(regular_df.repartition(key), False)
    return result if hot_df is None else result.unionByName(transform(hot_df, True))


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, hot_keys: DataFrame | None
) -> DataFrame:
    """Inner join ``df`` to ``lookup_df``, salting the keys from ``find_hot_keys`` to spread them across tasks.

    Only the hot keys' rows in ``lookup_df`` are replicated, once per salt value.
    """
    if hot_keys is None:
        return df.join(lookup_df, key)
    num_tasks = F.least("shares", F.lit(shuffle_partitions(df)))
    num_salts = F.when(
        F.col("shares").isNotNull(), num_tasks * SALTS_PER_TASK
    ).otherwise(1)
    # Hashing the partition ID spreads even exact duplicates. Unlike a random salt, it is stable across task retries.
    salt = F.when(
        num_salts > 1,
        F.pmod(F.xxhash64(F.spark_partition_id(), *df.columns), num_salts),
    ).otherwise(0)
    salted = df.join(hot_keys, key, "left").withColumn("_salt", salt).drop("shares")
    replicated = lookup_df.join(hot_keys, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [key, "_salt"]).drop("_salt", "shares")


def merge_salt() -> Column:
    """Return a salt to group by in the first stage of a sketch merge, so no single task merges every partial sketch."""
    return F.pmod(F.spark_partition_id(), F.lit(MERGE_SALT_BUCKETS)).alias("_lane")
