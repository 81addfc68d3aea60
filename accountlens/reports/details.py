"""Project and experiment detail rows for the churn report, replicated to match its counts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.config import AGE_BUCKET_DAYS, DEFAULT_RULES, REPORT_TIME, CohortRules
from accountlens.functions.dates import micros_between, whole_days
from accountlens.functions.predicates import is_started, is_web_project
from accountlens.operators.joins import (
    SALT_COLUMN,
    MAX_COPIES_IN_PLACE,
    skew_join,
    replicate_without_shuffle,
    replicate_rows,
    replicate_with_shuffle,
)
from accountlens.operators.running import with_position
from accountlens.operators.skew import find_hot_keys, salted_join
from accountlens.plans.cohort_usage import get_cohort_projects, count_holders_by_number
from accountlens.plans.cohorts import territory_cohort
from accountlens.sources.extracts import Extracts
from accountlens.sources.schemas import COLUMNS, EXPERIMENTS, PROJECTS
from accountlens.sources.scratch import materialize


def cohort_projects(
    spark: SparkSession, source: str, *, rules: CohortRules = DEFAULT_RULES
) -> DataFrame:
    """Return the territory cohort's web project rows, once per cohort row with a matching account number."""
    extracts = Extracts(spark, source)
    holder_counts = count_holders_by_number(
        territory_cohort(extracts, rules, REPORT_TIME)
    ).toDF("admin_account_id", "holders")
    projects = skew_join(
        extracts[PROJECTS].filter(is_web_project()),
        materialize(holder_counts),
        "admin_account_id",
        "inner",
    )
    return replicate_rows(projects, F.col("holders")).select(*COLUMNS[PROJECTS])


def cohort_experiments(
    spark: SparkSession,
    source: str,
    *,
    report_time: datetime = REPORT_TIME,
    rules: CohortRules = DEFAULT_RULES
) -> DataFrame:
    """Return the territory cohort's started experiments, with their age at each matching cohort row's end date.

    Most experiments have a low fan-out and are replicated without a shuffle after the join. A widely shared account
    number can expand a tiny input into millions of rows, so those experiments are repartitioned at each replication.
    """
    extracts = Extracts(spark, source)
    cohort = materialize(
        territory_cohort(extracts, rules, report_time).select(
            "account_number", "end_date"
        )
    )
    holders = F.col("holders")
    copies = F.col("copies")
    projects = get_cohort_projects(cohort, extracts).withColumnRenamed(
        "project_id", "account_id"
    )
    projects = materialize(
        projects.select(
            "account_id", "account_number", holders, (copies * holders).alias("copies")
        )
    )
    experiments = extracts[EXPERIMENTS].filter(is_started())
    hot_keys = find_hot_keys(experiments, "account_id")
    is_low_fanout = copies * holders <= MAX_COPIES_IN_PLACE

    project_end_dates = (
        projects.filter(is_low_fanout)
        .drop("holders")
        .join(count_holders_by_number(cohort, "end_date"), "account_number")
    )
    replicated = replicate_without_shuffle(
        salted_join(experiments, project_end_dates, "account_id", hot_keys),
        copies * holders,
    )
    if not projects.filter(~is_low_fanout).isEmpty():
        high_fanout_cohort = skew_join(
            cohort,
            projects.filter(~is_low_fanout).select("account_number").distinct(),
            "account_number",
            "inner",
        )
        numbered = with_position(
            high_fanout_cohort,
            ["account_number"],
            [F.col("end_date"), F.monotonically_increasing_id()],
        )
        per_holder = replicate_with_shuffle(
            salted_join(
                experiments, projects.filter(~is_low_fanout), "account_id", hot_keys
            ),
            holders,
        )
        with_end_dates = skew_join(
            per_holder,
            numbered.withColumnRenamed("position", SALT_COLUMN),
            ["account_number", SALT_COLUMN],
        )
        replicated = replicated.unionByName(
            replicate_with_shuffle(with_end_dates, copies)
        )
    return replicated.select(
        *COLUMNS[EXPERIMENTS],
        micros_between("created_gae", "end_date").alias("age_micros"),
        (whole_days("created_gae", "end_date") / AGE_BUCKET_DAYS).alias(
            "age_in_months"
        ),
        F.col("account_number").alias("admin_account_id"),
    )
