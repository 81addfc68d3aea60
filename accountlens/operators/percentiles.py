"""Exact percentiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountlens.functions.numbers import magnitude_band
from accountlens.operators.running import Running, Span, with_running_aggregates


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the ``count``, ``max`` and interpolated ``quantiles`` of the non-null values in each group.

    Spark's ``percentile`` holds all of a group's distinct values in one task's memory. This instead counts each value,
    computes cumulative counts in blocks, and selects the values at the target ranks.
    """
    value_counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_count"))
    )
    cumulative_counts = with_running_aggregates(
        value_counts,
        keys,
        [value_col],
        magnitude_band(F.col(value_col)),
        _reached=Running(F.sum, F.col("_count"), Span.THROUGH),
        _total=Running(F.sum, F.col("_count"), Span.WHOLE),
    )

    def value_at(rank: Column) -> Column:
        return F.min(F.when(F.col("_reached") > rank, F.col(value_col))).cast("double")

    def percentile(quantile: float) -> Column:
        rank = (F.col("_total") - 1) * quantile
        lower = value_at(F.floor(rank))
        upper = value_at(F.ceil(rank))
        return lower + (upper - lower) * F.max(rank - F.floor(rank))

    return cumulative_counts.groupBy(*keys).agg(
        F.max("_total").alias("count"),
        *(percentile(quantile).alias(name) for name, quantile in quantiles.items()),
        F.max(value_col).alias("max"),
    )
