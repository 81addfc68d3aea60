"""Retention, survival and revenue over time.

Accounts are pre-aggregated by day or month, so window partition sizes depend on the date range rather than
the number of accounts.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accountlens.config import REPORT_TIME
from accountlens.functions.dates import timestamp_literal, month_diff, period_start
from accountlens.functions.numbers import sum_amounts, sum_where
from accountlens.operators.series import fill_missing_months
from accountlens.plans.accounts import deduplicate_accounts
from accountlens.plans.lifetimes import lifetimes, observed_lifetimes
from accountlens.sources.extracts import Extracts


def retention_triangle(
    spark: SparkSession, source: str, *, report_time: datetime = REPORT_TIME
) -> DataFrame:
    """Compute the monthly retention rate of each start-month cohort, up to the report month."""
    horizon = month_diff("start_month", timestamp_literal(report_time))
    cohorts = (
        lifetimes(Extracts(spark, source))
        .groupBy(
            period_start("start_date", "month").alias("start_month"),
            month_diff("start_date", "end_date").alias("months_kept"),
        )
        .count()
        .filter(horizon >= 0)
    )
    is_retained = F.col("months_kept").isNull() | (
        F.col("months_kept") > F.col("months_since")
    )
    return (
        cohorts.withColumn("months_since", F.explode(F.sequence(F.lit(0), horizon)))
        .groupBy("start_month", "months_since")
        .agg(
            F.sum("count").alias("accounts"),
            sum_where(is_retained, "count").alias("retained"),
        )
        .withColumn("retention", F.col("retained") / F.col("accounts"))
    )


def survival_curve(
    spark: SparkSession, source: str, *, report_time: datetime = REPORT_TIME
) -> DataFrame:
    """Estimate Kaplan-Meier survival by region, censoring accounts that are still customers at ``report_time``."""
    extracts = Extracts(spark, source)
    durations = (
        observed_lifetimes(extracts, report_time)
        .join(deduplicate_accounts(extracts), "account_id")
        .groupBy("region", "days")
        .agg(F.count("*").alias("accounts"), F.count_if("churned").alias("churned"))
    )
    region_window = Window.partitionBy("region")
    survival = F.product(1 - F.col("churned") / F.col("at_risk")).over(
        region_window.orderBy("days")
    )
    return (
        durations.withColumn(
            "at_risk", F.sum("accounts").over(region_window.orderBy(F.desc("days")))
        )
        .filter(F.col("churned") > 0)
        .select("region", "days", "at_risk", "churned", survival.alias("survival"))
    )


def mrr_bridge_monthly(spark: SparkSession, source: str) -> DataFrame:
    """Compute the accounts and monthly recurring revenue (MRR) gained and lost each month, with the closing balance."""
    extracts = Extracts(spark, source)
    is_new = F.col("movement") == "start_date"
    mrr = F.col("mrr")
    movements = (
        lifetimes(extracts)
        .join(deduplicate_accounts(extracts), "account_id")
        .unpivot("mrr", ["start_date", "end_date"], "movement", "at")
        .filter(F.col("at").isNotNull())
        .groupBy(period_start("at", "month").alias("month"))
        .agg(
            F.count_if(is_new).alias("new_accounts"),
            sum_amounts(F.when(is_new, mrr)).alias("new_mrr"),
            F.count_if(~is_new).alias("lost_accounts"),
            sum_amounts(F.when(~is_new, mrr)).alias("lost_mrr"),
        )
    )
    balance = F.sum(F.col("new_mrr") - F.col("lost_mrr")).over(Window.orderBy("month"))
    return fill_missing_months(movements, []).select(
        *movements.columns, balance.cast("decimal(28,2)").alias("closing_mrr")
    )
