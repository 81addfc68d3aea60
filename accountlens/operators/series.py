"""Monthly time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accountlens.functions.dates import month_diff


def fill_missing_months(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fill gaps in monthly ``totals`` with zeros; ``idle_months`` counts the months since the last input row.

    ``totals`` has one row per ``keys`` and ``month``, so each window partition is bounded by the number of months.
    """
    next_month = F.lead("month").over(Window.partitionBy(*keys).orderBy("month"))
    gaps = totals.withColumn(
        "_gap", F.coalesce(month_diff("month", next_month) - 1, F.lit(0))
    )
    idle_months = F.col("idle_months")
    value_cols = [column for column in totals.columns if column not in (*keys, "month")]
    return gaps.withColumn(
        "idle_months", F.explode(F.sequence(F.lit(0), "_gap"))
    ).select(
        *keys,
        F.add_months("month", idle_months).alias("month"),
        *(
            F.when(idle_months == 0, F.col(column)).otherwise(0).alias(column)
            for column in value_cols
        ),
        idle_months,
    )
