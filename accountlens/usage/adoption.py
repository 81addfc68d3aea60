"""Adoption metrics for advanced product features, particularly multivariate tests."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accountlens.functions.dates import days, period_start, whole_days
from accountlens.functions.predicates import FEATURES, null_as_false
from accountlens.operators.joins import skew_join, union_all
from accountlens.plans.accounts import deduplicate_accounts, with_owner, with_vertical
from accountlens.plans.experiments import (
    get_account_project_pairs,
    count_experiments_by_number,
    count_experiments_by_project,
    select_started_experiments,
)
from accountlens.plans.timelines import JUST_AFTER, Timelines, earliest_from
from accountlens.sources.extracts import Extracts
from accountlens.sources.schemas import EXPERIMENTS
from accountlens.sources.scratch import materialize

REPEAT_WITHIN_DAYS = 93


def feature_adoption_by_vertical(spark: SparkSession, source: str) -> DataFrame:
    """Compute adoption rate and mean share of experiments by vertical and feature, among accounts with experiments."""
    extracts = Extracts(spark, source)
    adopter_count = F.count_if(F.col("uses") > 0)
    return (
        _accounts_with_experiments(extracts)
        .unpivot(["vertical", "experiments"], list(FEATURES), "feature", "uses")
        .groupBy("vertical", "feature")
        .agg(
            F.count("*").alias("accounts"),
            adopter_count.alias("adopters"),
            (adopter_count / F.count("*")).alias("adoption_rate"),
            F.avg(F.col("uses") / F.col("experiments")).alias("mean_share"),
        )
    )


def top_multivariate_accounts(
    spark: SparkSession, source: str, *, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` accounts by multivariate test count in each vertical, with their owners.

    Spark applies the limit on ``place`` in each task before the shuffle, so no task receives all of a large vertical.
    """
    extracts = Extracts(spark, source)
    rank_window = Window.partitionBy("vertical").orderBy(
        F.desc("multivariate"), "account_id"
    )
    top_accounts = (
        _accounts_with_experiments(extracts)
        .filter(F.col("multivariate") > 0)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
    )
    return with_owner(top_accounts, extracts).select(
        "vertical",
        "place",
        "account_id",
        "account_name",
        "user_name",
        F.col("multivariate").alias("multivariate_experiments"),
        "experiments",
    )


def multivariate_adoption_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Count account numbers that went on to try and repeat a multivariate test, by quarter of their first A/B test.

    The full set of account-project pairs is joined only once. The lookups for first and repeat use are limited to
    projects with a multivariate test, and to account numbers whose last such test came after they entered the funnel.
    """
    extracts = Extracts(spark, source)
    ab_test_counts = count_experiments_by_project(
        select_started_experiments(
            extracts[EXPERIMENTS].filter(F.col("experiment_type") == "ab")
        )
    )
    multivariate_tests = select_started_experiments(
        extracts[EXPERIMENTS].filter(F.col("experiment_type") == "multivariate")
    )
    test_times = materialize(multivariate_tests.select("project_id", "created"))
    last_tests = test_times.groupBy("project_id").agg(
        F.max("created").alias("last_test")
    )
    project_times = union_all(
        [ab_test_counts.select("project_id", "first_created"), last_tests]
    )
    account_projects = materialize(
        skew_join(
            get_account_project_pairs(extracts), project_times, "project_id", "inner"
        )
    )
    timelines = Timelines(
        account_projects.filter(F.col("last_test").isNotNull()), test_times
    )
    next_test = earliest_from("created", JUST_AFTER)

    funnel_entries = materialize(
        account_projects.groupBy("account_number")
        .agg(
            F.min("first_created").alias("entered_at"),
            F.max("last_test").alias("last_test"),
        )
        .dropna(subset="entered_at")
    )
    has_tried = null_as_false(F.col("last_test") > F.col("entered_at"))
    adopter_entries = funnel_entries.filter(has_tried).select(
        "account_number", F.col("entered_at").alias("at")
    )
    first_uses = timelines.around(adopter_entries, tried_at=next_test).toDF(
        "account_number", "entered_at", "at"
    )
    return (
        union_all(
            [
                timelines.around(materialize(first_uses), repeated_at=next_test),
                funnel_entries.filter(~has_tried),
            ]
        )
        .withColumnRenamed("at", "tried_at")
        .groupBy(period_start("entered_at", "quarter").alias("quarter"))
        .agg(
            F.count("*").alias("entered"),
            F.count("tried_at").alias("tried"),
            F.count_if(
                F.col("repeated_at") <= F.col("tried_at") + days(REPEAT_WITHIN_DAYS)
            ).alias("repeated"),
            # An exact median is cheap here: it keeps one count per distinct value, and day counts have low cardinality.
            F.median(whole_days("entered_at", "tried_at")).alias("median_days_to_try"),
        )
    )


def _accounts_with_experiments(extracts: Extracts) -> DataFrame:
    accounts = skew_join(
        deduplicate_accounts(extracts),
        count_experiments_by_number(extracts),
        "account_number",
        "inner",
    )
    return with_vertical(accounts, extracts)
