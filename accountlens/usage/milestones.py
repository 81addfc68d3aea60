"""Usage metrics relative to an account's first contract and renewals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.functions.dates import whole_days
from accountlens.plans.accounts import deduplicate_accounts
from accountlens.plans.experiments import (
    get_account_project_pairs,
    select_started_experiments,
)
from accountlens.plans.lifetimes import account_dates
from accountlens.plans.renewals import renewal_decisions, with_prior_usage
from accountlens.plans.timelines import NOW, Timelines, count_between, earliest_from
from accountlens.sources.extracts import Extracts
from accountlens.sources.schemas import EXPERIMENTS, OPPORTUNITIES
from accountlens.sources.scratch import materialize


def time_to_first_experiment(spark: SparkSession, source: str) -> DataFrame:
    """Compute the days from each account's first contract to its next experiment, and its pre-contract experiment count."""
    extracts = Extracts(spark, source)
    start_dates = materialize(
        deduplicate_accounts(extracts)
        .join(account_dates(extracts[OPPORTUNITIES]), "account_id")
        .filter(F.col("start_date").isNotNull())
        .select("account_id", "account_number", F.col("start_date").alias("at"))
    )
    experiments = select_started_experiments(extracts[EXPERIMENTS]).withColumn(
        "arrival", F.struct("created", "experiment_id")
    )
    usage = Timelines(
        get_account_project_pairs(extracts), experiments, distinct=True
    ).around(
        start_dates,
        trial_experiments=count_between(None, NOW),
        first=earliest_from("arrival", NOW),
    )
    return usage.select(
        "account_id",
        F.col("at").alias("start_date"),
        "trial_experiments",
        F.col("first.experiment_id").alias("first_experiment_id"),
        F.col("first.created").alias("first_created"),
        whole_days("at", "first.created").alias("days_to_first"),
    )


def usage_before_renewal(spark: SparkSession, source: str) -> DataFrame:
    """Count the account's experiments in each of the two 93-day periods preceding every won or lost renewal."""
    extracts = Extracts(spark, source)
    return with_prior_usage(renewal_decisions(extracts), extracts).withColumnRenamed(
        "at", "close_date"
    )
