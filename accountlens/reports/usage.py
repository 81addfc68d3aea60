"""The usage report: started experiment counts by type for each active account."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.config import DEFAULT_RULES, REPORT_TIME, CohortRules
from accountlens.operators.changes import to_upserts, diff_snapshots
from accountlens.operators.joins import skew_join
from accountlens.plans.billing import apply_customer_changes
from accountlens.plans.cohort_usage import (
    FEATURE_COLUMNS,
    get_cohort_projects,
    aggregate_usage_by_number,
    project_activity,
)
from accountlens.plans.cohorts import with_account_number_struct, worldwide_cohort
from accountlens.sources.extracts import Extracts
from accountlens.sources.schemas import CUSTOMER_CHANGES, CUSTOMERS
from accountlens.sources.scratch import materialize, output_folder
from accountlens.sources.tables import KeyedTable, time_folder_name


def usage_report(
    spark: SparkSession,
    source: str,
    *,
    report_time: datetime = REPORT_TIME,
    rules: CohortRules = DEFAULT_RULES,
    number_as_record: bool = False,
) -> DataFrame:
    """Count started, conditional, manual, multivariate and multipage experiments for each active account worldwide.

    With ``number_as_record``, ``account_number`` holds the full cohort row as a struct.
    """
    extracts = Extracts(spark, source)
    return build_usage_rows(
        extracts,
        rules,
        report_time,
        project_activity(extracts),
        number_as_record=number_as_record,
    )


def usage_report_refresh(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    report_time: datetime = REPORT_TIME,
    rules: CohortRules = DEFAULT_RULES,
) -> DataFrame:
    """Refresh the stored usage report from the billing change feed and report added, removed and updated accounts.

    The feed must contain all changes since the customer extract's snapshot time.

    The result is the diff of the report before and after applying the feed. It is independent of the stored table, so
    reruns and retries return the same rows. If ``output`` has no report for this time yet, the pre-change report is
    written first. Only accounts that differ from the stored rows are upserted. Billing changes do not affect a
    project's experiments, so these are counted once and reused for both snapshots.
    """
    extracts = Extracts(spark, source)
    updated_extracts = extracts.with_table(
        CUSTOMERS,
        apply_customer_changes(extracts[CUSTOMERS], extracts[CUSTOMER_CHANGES]),
    )
    activity = materialize(project_activity(extracts))
    old_df, new_df = (
        materialize(build_usage_rows(snapshot, rules, report_time, activity))
        for snapshot in (extracts, updated_extracts)
    )

    table = usage_report_table(spark, output_folder(spark, output), report_time)
    if not table.exists():
        table.replace(old_df)
    table.upsert(
        to_upserts(diff_snapshots(table.read(), new_df, table.keys), table.keys)
    )
    return diff_snapshots(old_df, new_df, table.keys).select(
        "account_id",
        "outcome",
        F.col("old.number_of_experiments").alias("old_experiments"),
        F.col("new.number_of_experiments").alias("new_experiments"),
    )


def usage_report_table(
    spark: SparkSession, output: str, report_time: datetime = REPORT_TIME
) -> KeyedTable:
    """Return the table that ``usage_report_refresh`` maintains under ``output`` for the given report time."""
    return KeyedTable(
        spark,
        f"{output}/current_usage_report/{time_folder_name(report_time)}",
        ["account_id"],
    )


def build_usage_rows(
    extracts: Extracts,
    rules: CohortRules,
    report_time: datetime,
    activity: DataFrame,
    *,
    number_as_record: bool = False,
) -> DataFrame:
    """Build the usage report rows from the output of ``project_activity``."""
    cohort = materialize(worldwide_cohort(extracts, rules, report_time))
    count_cols = ["number_of_experiments", *FEATURE_COLUMNS.values()]
    totals = aggregate_usage_by_number(
        get_cohort_projects(cohort, extracts), activity
    ).select("account_number", *count_cols)
    report_df = skew_join(cohort, totals, "account_number").fillna(0, count_cols)
    return (
        with_account_number_struct(report_df) if number_as_record else report_df
    ).drop("mrr")
