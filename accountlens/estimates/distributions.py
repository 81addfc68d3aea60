"""Distribution statistics for the experiment extract: age quantiles and heavy-hitter projects."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accountlens.config import REPORT_TIME
from accountlens.functions.dates import timestamp_literal, whole_days
from accountlens.functions.predicates import is_started
from accountlens.operators.skew import merge_salt
from accountlens.sources.extracts import Extracts
from accountlens.sources.schemas import EXPERIMENTS

GROUP_COLUMNS = ("status", "experiment_type")
AGE_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}

# This many counters keeps the count error below 0.03% of the rows, so a 0.15% threshold includes every project with
# at least 0.2% and none below 0.1%. Fewer than 1,000 projects can reach it, so the result is never truncated.
MAX_TRACKED_PROJECTS = 10_000
HEAVY_HITTER_SHARE = 0.0015
MAX_HEAVY_PROJECTS = 1000


def approx_experiment_age_quantiles(
    spark: SparkSession, source: str, *, report_time: datetime = REPORT_TIME
) -> DataFrame:
    """Compute age quantiles of started experiments in whole days, by status and type.

    Uses a histogram with one bin per day. Its size is bounded by the date range, and it merges by summing counts.
    """
    age = whole_days("created_gae", timestamp_literal(report_time)).alias("age")
    window = Window.partitionBy(*GROUP_COLUMNS)
    histogram_df = (
        Extracts(spark, source)[EXPERIMENTS]
        .filter(is_started() & F.col("created_gae").isNotNull())
        .groupBy(*GROUP_COLUMNS, age)
        .agg(F.count_distinct("experiment_id").alias("count"))
        .withColumns(
            {
                "reached": F.sum("count").over(window.orderBy("age")),
                "experiments": F.sum("count").over(window),
            }
        )
    )
    quantile_exprs = (
        F.min(
            F.when(F.col("reached") >= F.col("experiments") * quantile, F.col("age"))
        ).alias(name)
        for name, quantile in AGE_QUANTILES.items()
    )
    return histogram_df.groupBy(*GROUP_COLUMNS, "experiments").agg(*quantile_exprs)


def approx_heavy_projects(spark: SparkSession, source: str) -> DataFrame:
    """Find each year's heavy-hitter projects: all with at least 0.2% of its experiment rows, and none below 0.1%.

    Uses one frequent-items sketch per year, which takes a single scan and avoids shuffling per-project counts.
    """
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", F.col("account_id"), F.lit(MAX_TRACKED_PROJECTS)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(MAX_TRACKED_PROJECTS)
    )
    frequent_items = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(MAX_HEAVY_PROJECTS)
    )
    return (
        Extracts(spark, source)[EXPERIMENTS]
        .filter(F.col("created_gae").isNotNull())
        .groupBy(F.year("created_gae").alias("year"), merge_salt())
        .agg(F.count("*").alias("rows"), partial_sketch.alias("sketch"))
        .groupBy("year")
        .agg(F.sum("rows").alias("year_rows"), merged_sketch.alias("sketch"))
        .select(
            "year",
            "year_rows",
            F.inline(frequent_items).alias("account_id", "estimated_rows"),
        )
        .filter(F.col("estimated_rows") >= F.col("year_rows") * HEAVY_HITTER_SHARE)
        .select("year", "account_id", "year_rows", "estimated_rows")
    )
