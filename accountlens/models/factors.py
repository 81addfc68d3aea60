"""Regression models of the factors associated with churn and shorter customer lifetimes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.config import REPORT_TIME
from accountlens.models.likelihood import fit_logistic, fit_weibull
from accountlens.plans.accounts import (
    billed_accounts,
    deduplicate_accounts,
    with_csm_flag,
)
from accountlens.plans.experiments import with_usage
from accountlens.plans.lifetimes import observed_lifetimes
from accountlens.sources.extracts import Extracts
from accountlens.sources.literals import create_small_dataframe
from accountlens.sources.scratch import materialize

RIDGE_PENALTY = 0.005


def churn_driver_model(spark: SparkSession, source: str) -> DataFrame:
    """Fit a ridge logistic regression of churn on projects, experiments, multivariate use and CSM coverage.

    Features are not standardised. Returns the coefficients, or no rows unless both classes are present.
    """
    extracts = Extracts(spark, source)
    features = {
        "log_projects": F.log1p("projects"),
        "log_experiments": F.log1p("experiments"),
        "multivariate": F.col("multivariate") > 0,
        "has_csm": F.col("has_csm"),
    }
    accounts = with_usage(
        with_csm_flag(billed_accounts(extracts), extracts), extracts
    ).withColumns(features)
    coefficients = fit_logistic(
        materialize(accounts.select("churned", *features)),
        "churned",
        list(features),
        RIDGE_PENALTY,
    )
    return create_small_dataframe(
        spark, coefficients.items(), "term string, coefficient double"
    )


def time_to_churn_model(
    spark: SparkSession, source: str, *, report_time: datetime = REPORT_TIME
) -> DataFrame:
    """Fit a Weibull regression of account lifetime on CSM coverage and MRR. Current customers are right-censored."""
    extracts = Extracts(spark, source)
    accounts = observed_lifetimes(extracts, report_time).join(
        deduplicate_accounts(extracts), "account_id"
    )
    observations = with_csm_flag(accounts, extracts).select(
        (F.col("days") + 1).alias("lifetime"),
        "churned",
        "has_csm",
        F.log1p(F.greatest("mrr", F.lit(0))).alias("log_mrr"),
    )
    estimates = fit_weibull(
        materialize(observations), "lifetime", "churned", ["has_csm", "log_mrr"]
    )
    return create_small_dataframe(
        spark, estimates.items(), "term string, estimate double"
    )
