"""Project and experiment counts for a cohort, matching the reports' join semantics.

If k cohort rows share an account number, the reports count each of its project rows k times and each experiment row
k squared times, duplicates included. Materializing that join fan-out would be cubic for a widely shared account
number, so the multiplicities are applied as weights to per-project aggregates.
"""

from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountlens.config import AGE_BUCKET_DAYS, AGE_BUCKETS
from accountlens.operators.joins import skew_join
from accountlens.plans.experiments import (
    COUNTS,
    count_experiments_by_project,
    select_started_experiments,
    web_project_rows,
)
from accountlens.plans.timelines import JUST_AFTER, Measure, Timelines, count_between
from accountlens.sources.extracts import Extracts
from accountlens.sources.schemas import EXPERIMENTS

# Maps each feature to the report column that counts the experiments using it.
FEATURE_COLUMNS = {
    "conditional": "conditionally_activated_experiments",
    "manual": "manually_activated_experiments",
    "multivariate": "multivariate_experiments",
    "multipage": "multipage_experiments",
}
# Despite their names, these columns count started experiments of any status, by age.
BUCKET_COLUMNS = tuple(
    f"number_of_active_experiments_{bucket}" for bucket in range(1, AGE_BUCKETS + 1)
)


def count_holders_by_number(cohort: DataFrame, *group_cols: str) -> DataFrame:
    """Count cohort rows as ``holders``, grouped by non-null account number and ``group_cols``."""
    non_null_df = cohort.filter(F.col("account_number").isNotNull())
    return non_null_df.groupBy("account_number", *group_cols).agg(
        F.count("*").alias("holders")
    )


def get_cohort_projects(cohort: DataFrame, extracts: Extracts) -> DataFrame:
    """Aggregate the cohort's web projects by account number and project, with the source row count in ``copies``."""
    return (
        skew_join(
            web_project_rows(extracts),
            count_holders_by_number(cohort),
            "account_number",
            "inner",
        )
        .groupBy("account_number", "holders", "project_id")
        .agg(
            F.count("*").alias("copies"),
            F.count_if(F.col("project_status") == "Active").alias("active_copies"),
            F.max("snippet_revision").alias("snippet_revision"),
            F.max("js_file_size").alias("js_file_size"),
            F.sum("usage_cumulative").alias("usage_cumulative"),
        )
    )


def project_activity(extracts: Extracts) -> DataFrame:
    """Return ``COUNTS`` of started experiments per project, including duplicates and independent of any cohort."""
    return count_experiments_by_project(
        select_started_experiments(extracts[EXPERIMENTS])
    ).select("project_id", *COUNTS)


def aggregate_usage_by_number(
    cohort_projects: DataFrame, activity: DataFrame
) -> DataFrame:
    """Compute report metrics per account number from ``get_cohort_projects`` and ``project_activity``.

    Unlike the other counts, ``number_of_experiments`` uses each project's total weight, including the weight
    contributed by other account numbers that share the project.
    """
    holders = F.col("holders")
    weight = holders * holders * F.col("copies")
    project_weights = cohort_projects.groupBy("project_id").agg(
        F.sum(weight).alias("project_weight")
    )
    return (
        skew_join(
            cohort_projects, project_weights.join(activity, "project_id"), "project_id"
        )
        .groupBy("account_number")
        .agg(
            F.sum(holders * F.col("copies")).alias("number_of_web_projects"),
            F.sum(holders * F.col("active_copies")).alias(
                "number_of_active_web_projects"
            ),
            F.max("snippet_revision").alias("max_snippet_revisions"),
            F.max("js_file_size").alias("max_js_size"),
            F.sum(holders * F.col("usage_cumulative")).alias("usage_cumulative"),
            F.sum(F.col("project_weight") * F.col("experiments")).alias(
                "number_of_experiments"
            ),
            F.sum(weight * F.col("running")).alias("number_of_active_experiments"),
            *(
                F.sum(weight * F.col(feature)).alias(name)
                for feature, name in FEATURE_COLUMNS.items()
            ),
        )
    )


def bucket_measures() -> dict[str, Measure]:
    """Map ``BUCKET_COLUMNS`` to measures that count experiments created in successive periods before an as-of time."""
    # An experiment is older than n whole days if it was created at least n + 1 days before the as-of time.
    edges = [
        JUST_AFTER - timedelta(days=edge * AGE_BUCKET_DAYS + 1)
        for edge in range(AGE_BUCKETS + 1)
    ]
    return {
        name: count_between(since, until)
        for name, (until, since) in zip(BUCKET_COLUMNS, pairwise(edges))
    }


def count_by_age_bucket(
    cohort: DataFrame, cohort_projects: DataFrame, experiments: DataFrame
) -> DataFrame:
    """Compute ``BUCKET_COLUMNS`` per account number, measuring experiment age at each cohort row's end date."""
    holders = F.col("holders")
    weighted_projects = cohort_projects.withColumn("copies", holders * F.col("copies"))
    return (
        Timelines(weighted_projects, experiments)
        .around(
            count_holders_by_number(cohort, "end_date").withColumnRenamed(
                "end_date", "at"
            ),
            **bucket_measures(),
        )
        .groupBy("account_number")
        .agg(*(F.sum(holders * F.col(name)).alias(name) for name in BUCKET_COLUMNS))
    )
