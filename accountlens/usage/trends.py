"""Usage trends over time.

Experiments are aggregated by day or month before any window function runs, so each account number's partition size is
bounded by the date range, regardless of its experiment count.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accountlens.config import AGE_BUCKET_DAYS, AGE_BUCKETS, REPORT_TIME
from accountlens.functions.dates import days, timestamp_literal
from accountlens.functions.numbers import sum_where
from accountlens.operators.joins import skew_join
from accountlens.operators.running import with_position
from accountlens.operators.series import fill_missing_months
from accountlens.plans.accounts import billed_accounts
from accountlens.plans.experiments import (
    distinct_experiments,
    get_account_project_pairs,
    count_monthly_experiments,
    select_started_experiments,
    sum_by_account_number,
)
from accountlens.sources.extracts import Extracts
from accountlens.sources.schemas import EXPERIMENTS

ACTIVITY_WINDOWS = {"active_1_day": 1, "active_7_days": 7, "active_31_days": 31}

# Drop detection compares the latest two age buckets with the previous four, so a quarter of the count is half the rate.
RECENT_DAYS = 2 * AGE_BUCKET_DAYS
EARLIER_DAYS = AGE_BUCKETS * AGE_BUCKET_DAYS
DROP_FACTOR = 4
MIN_EARLIER_EXPERIMENTS = 4


def account_monthly_usage(spark: SparkSession, source: str) -> DataFrame:
    """Return gap-filled monthly experiment counts per account number, with trailing and running totals."""
    monthly_counts = count_monthly_experiments(
        Extracts(spark, source), F.col("created").isNotNull()
    )
    account_window = Window.partitionBy("account_number").orderBy("month")
    return fill_missing_months(monthly_counts, ["account_number"]).select(
        *monthly_counts.columns,
        F.sum("experiments")
        .over(account_window.rowsBetween(-2, 0))
        .alias("trailing_3_months"),
        F.sum("experiments")
        .over(account_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("running_total"),
        "idle_months",
    )


def rolling_active_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact daily counts of distinct account numbers that created an experiment in the last 1, 7 and 31 days.

    Each account number is attributed only to its most recent active day. This turns distinct counts over sliding
    windows into sums, so only the daily totals need to be exploded across the dates they cover.
    """
    extracts = Extracts(spark, source)
    project_days = select_started_experiments(extracts[EXPERIMENTS]).select(
        "project_id", F.col("created").cast("date").alias("day")
    )
    account_activity = skew_join(
        get_account_project_pairs(extracts),
        project_days.dropna().distinct(),
        "project_id",
        "inner",
    )
    next_active_day = F.lead("day").over(
        Window.partitionBy("account_number").orderBy("day")
    )
    days_since_active = F.col("days_since")
    return (
        account_activity.select("account_number", "day")
        .distinct()
        .withColumn(
            "covered",
            F.least(
                F.datediff(next_active_day, "day"),
                F.lit(max(ACTIVITY_WINDOWS.values())),
            ),
        )
        .groupBy("day", "covered")
        .count()
        .withColumn("days_since", F.explode(F.sequence(F.lit(0), F.col("covered") - 1)))
        .groupBy(F.date_add("day", days_since_active).alias("day"))
        .agg(
            *(
                sum_where(days_since_active < window_days, "count").alias(name)
                for name, window_days in ACTIVITY_WINDOWS.items()
            )
        )
    )


def usage_drop_alerts(
    spark: SparkSession, source: str, *, report_time: datetime = REPORT_TIME
) -> DataFrame:
    """Return paying accounts whose experiment creation rate has at least halved, ranked by MRR for each owner."""
    extracts = Extracts(spark, source)

    def is_older_than(age_days: int) -> Column:
        return F.col("created") <= timestamp_literal(report_time) - days(age_days + 1)

    period_conditions = {
        "recent_experiments": ~is_older_than(RECENT_DAYS),
        "earlier_experiments": is_older_than(RECENT_DAYS),
    }
    project_counts = (
        distinct_experiments(extracts, is_older_than(0) & ~is_older_than(EARLIER_DAYS))
        .groupBy("project_id")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in period_conditions.items()
            )
        )
    )
    threshold = F.greatest(
        F.col("recent_experiments") * DROP_FACTOR, F.lit(MIN_EARLIER_EXPERIMENTS)
    )
    account_counts = sum_by_account_number(
        project_counts, get_account_project_pairs(extracts), list(period_conditions)
    )
    usage_drops = account_counts.filter(F.col("earlier_experiments") >= threshold)
    alerts = skew_join(
        billed_accounts(extracts).filter(~F.col("churned")),
        usage_drops,
        "account_number",
        "inner",
    )
    columns = ["account_id", "owner_id", "mrr", *period_conditions]
    mrr = F.col("mrr")
    ranked = with_position(
        alerts.select(*columns), ["owner_id"], [mrr.isNull(), -mrr, F.col("account_id")]
    )
    return ranked.select(*columns, F.col("position").cast("int").alias("priority"))
