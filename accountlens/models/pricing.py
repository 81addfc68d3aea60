"""Regression of monthly recurring revenue (MRR) on usage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.operators.joins import skew_join
from accountlens.plans.accounts import deduplicate_accounts
from accountlens.plans.experiments import with_usage
from accountlens.sources.extracts import Extracts
from accountlens.sources.scratch import materialize


def mrr_usage_model(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each account's MRR from usage and industry. A ``price_ratio`` below 1 means it pays less than expected.

    Fits a least-squares regression of ln(mrr) on ln(1 + experiments) per industry, in a single aggregation.
    """
    extracts = Extracts(spark, source)
    paying_accounts = with_usage(
        deduplicate_accounts(extracts).filter(F.col("mrr") > 0), extracts
    )
    accounts = materialize(
        paying_accounts.select("account_id", "industry_id", "mrr", "experiments")
    )

    mrr = F.col("mrr").cast("double")
    log_usage = F.log1p("experiments")
    slope = F.when(
        F.min("experiments") < F.max("experiments"), F.regr_slope(F.log(mrr), log_usage)
    ).otherwise(0.0)
    industry_coefficients = accounts.groupBy("industry_id").agg(
        slope.alias("slope"),
        (F.avg(F.log(mrr)) - slope * F.avg(log_usage)).alias("intercept"),
    )
    expected_mrr = F.exp(F.col("intercept") + F.col("slope") * log_usage)
    return skew_join(accounts, industry_coefficients, "industry_id").select(
        *accounts.columns,
        expected_mrr.alias("expected_mrr"),
        (mrr / expected_mrr).alias("price_ratio")
    )
