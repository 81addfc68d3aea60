"""Joins and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT_COLUMN = "_copy"
MAX_COPIES_IN_PLACE = 256
COPIES_PER_CHUNK = 4096


def skew_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` with few rows per key.

    The join is null-safe: null keys match, as in ``groupBy``. Filter them out of ``lookup_df`` if they must not match.

    Adaptive query execution splits a skewed partition only if both sides of the join read directly from a shuffle.
    A plain join to an aggregate reuses the aggregate's partitioning, so it is never split. The null-safe comparison
    requires its own partitioning, which forces that shuffle on both sides. Spark's size threshold still decides
    whether to broadcast ``lookup_df`` instead.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    aliases = {key: f"_lookup_{key}" for key in join_keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_columns_of(df: DataFrame, other: DataFrame) -> DataFrame:
    """Add the columns of ``other`` that are missing from ``df``, filled with nulls."""
    missing_fields = (field for field in other.schema if field.name not in df.columns)
    return df.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing_fields}
    )


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition ``df`` round-robin, regardless of its size, ahead of a step that is expensive per row."""
    return df.repartition(shuffle_partitions(df))


def replicate_without_shuffle(df: DataFrame, num_copies: Column) -> DataFrame:
    """Replicate each row, numbering the copies in ``SALT_COLUMN``. ``num_copies`` must be small and at least 1."""
    return df.withColumn(SALT_COLUMN, F.explode(F.sequence(F.lit(1), num_copies)))


def replicate_with_shuffle(df: DataFrame, num_copies: Column) -> DataFrame:
    """Like ``replicate_without_shuffle`` for large counts; repartitions in chunks so no task writes every copy."""
    chunks = df.withColumn(
        "_last", F.explode(F.sequence(num_copies, F.lit(1), F.lit(-COPIES_PER_CHUNK)))
    )
    copy_numbers = F.sequence(
        F.greatest(F.col("_last") - COPIES_PER_CHUNK, F.lit(0)) + 1, "_last"
    )
    return (
        repartition_evenly(chunks)
        .withColumn(SALT_COLUMN, F.explode(copy_numbers))
        .drop("_last")
    )


def replicate_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    """Replicate each row, shuffling only rows with many copies. ``df`` is read twice and should be cheap to compute."""
    has_few_copies = num_copies <= MAX_COPIES_IN_PLACE
    return replicate_without_shuffle(df.filter(has_few_copies), num_copies).unionByName(
        replicate_with_shuffle(df.filter(~has_few_copies), num_copies)
    )
