"""Product usage, rolled up from experiments to web projects to account numbers.

Experiments are by far the largest extract and can be heavily skewed toward a single project. They are therefore
projected down to a few flags and pre-aggregated per project before any join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountlens.functions.dates import period_start
from accountlens.functions.predicates import (
    FEATURES,
    all_not_null,
    is_running,
    is_started,
    is_web_project,
    uses_feature,
)
from accountlens.operators.joins import skew_join
from accountlens.sources.extracts import Extracts
from accountlens.sources.schemas import EXPERIMENTS, PROJECTS

FLAGS = ("running", *FEATURES)
COUNTS = ("experiments", *FLAGS)


def select_started_experiments(experiments: DataFrame) -> DataFrame:
    """Select started experiments as ``experiment_id``, ``project_id``, ``created`` and ``FLAGS``; streaming-safe."""
    return experiments.filter(is_started()).select(
        "experiment_id",
        F.col("account_id").alias("project_id"),
        F.col("created_gae").alias("created"),
        is_running().alias("running"),
        *(uses_feature(feature).alias(feature) for feature in FEATURES),
    )


def distinct_experiments(
    extracts: Extracts, condition: Column | None = None
) -> DataFrame:
    """Deduplicate started experiments by ID. ``condition`` is applied first to allow predicate pushdown."""
    df = select_started_experiments(extracts[EXPERIMENTS])
    return (df if condition is None else df.filter(condition)).dropDuplicates(
        ["experiment_id"]
    )


def web_project_rows(extracts: Extracts) -> DataFrame:
    """Return web project rows with non-null keys, renaming the keys to ``project_id`` and ``account_number``."""
    df = extracts[PROJECTS].filter(
        is_web_project() & all_not_null("account_id", "admin_account_id")
    )
    return df.withColumnsRenamed(
        {"account_id": "project_id", "admin_account_id": "account_number"}
    )


def get_account_project_pairs(extracts: Extracts) -> DataFrame:
    """Return the distinct (account number, web project) pairs."""
    return web_project_rows(extracts).select("account_number", "project_id").distinct()


def count_experiments_by_project(experiments: DataFrame) -> DataFrame:
    """Aggregate ``select_started_experiments`` rows to per-project ``COUNTS`` and first and last creation times."""
    return experiments.groupBy("project_id").agg(
        F.count("*").alias("experiments"),
        *(F.count_if(flag).alias(flag) for flag in FLAGS),
        F.min("created").alias("first_created"),
        F.max("created").alias("last_created"),
    )


def sum_by_account_number(
    per_project: DataFrame,
    account_projects: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Sum per-project ``columns`` by account number and ``by``. A shared project counts toward each of its numbers."""
    joined_df = skew_join(account_projects, per_project, "project_id", "inner")
    return joined_df.groupBy("account_number", *by).agg(
        *(F.sum(column).alias(column) for column in columns)
    )


def count_experiments_by_number(extracts: Extracts) -> DataFrame:
    """Return ``COUNTS`` of distinct experiments for each account number with at least one experiment."""
    return sum_by_account_number(
        count_experiments_by_project(distinct_experiments(extracts)),
        get_account_project_pairs(extracts),
        COUNTS,
    )


def count_monthly_experiments(extracts: Extracts, condition: Column) -> DataFrame:
    """Count distinct experiments matching ``condition`` by account number and creation month, omitting empty months."""
    per_project = (
        distinct_experiments(extracts, condition)
        .groupBy("project_id", period_start("created", "month").alias("month"))
        .agg(F.count("*").alias("experiments"))
    )
    return sum_by_account_number(
        per_project, get_account_project_pairs(extracts), ["experiments"], by=["month"]
    )


def with_usage(accounts: DataFrame, extracts: Extracts) -> DataFrame:
    """Add distinct ``projects``, ``COUNTS``, ``first_created`` and ``last_created``, joined on account number."""
    per_number = (
        skew_join(
            get_account_project_pairs(extracts),
            count_experiments_by_project(distinct_experiments(extracts)),
            "project_id",
        )
        .groupBy("account_number")
        .agg(
            F.count("*").alias("projects"),
            *(F.sum(column).alias(column) for column in COUNTS),
            F.min("first_created").alias("first_created"),
            F.max("last_created").alias("last_created"),
        )
    )
    return skew_join(accounts, per_number, "account_number").fillna(
        0, ["projects", *COUNTS]
    )
