"""Scheduled job that validates the extracts and publishes the churn and usage reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.config import (
    DEFAULT_RULES,
    DEFAULT_TOP_CODES,
    REPORT_TIME,
    CohortRules,
    TopCodeLimits,
)
from accountlens.functions.dates import timestamp_literal
from accountlens.operators.joins import union_all
from accountlens.plans.cohort_usage import project_activity
from accountlens.reports.churn import account_features, format_churn_report
from accountlens.reports.usage import build_usage_rows
from accountlens.sources.extracts import Extracts
from accountlens.sources.scratch import output_folder
from accountlens.sources.tables import Table, time_folder_name


def published_report_table(
    spark: SparkSession,
    output: str,
    report_name: str,
    report_time: datetime = REPORT_TIME,
) -> Table:
    """Return the ``churn_report`` or ``usage_report`` table under ``output`` for the given report time."""
    return Table(spark, f"{output}/{report_name}/{time_folder_name(report_time)}")


def run_reports(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    report_time: datetime = REPORT_TIME,
    rules: CohortRules = DEFAULT_RULES,
    top_codes: TopCodeLimits = DEFAULT_TOP_CODES,
) -> DataFrame:
    """Validate the extracts, publish both reports for one report time, and return a summary of the published rows.

    Nothing is written if validation fails. Each report is published atomically and replaces an earlier version only
    if it has the same report time and different contents, so an interrupted run can safely be retried.
    """
    extracts = Extracts(spark, source).check()
    reports = {
        "churn_report": format_churn_report(
            account_features(extracts, rules, report_time), extracts, top_codes
        ),
        "usage_report": build_usage_rows(
            extracts, rules, report_time, project_activity(extracts)
        ),
    }

    output_path = output_folder(spark, output)
    published = []
    for name, report_df in reports.items():
        table = published_report_table(spark, output_path, name, report_time)
        table.replace(report_df)
        stored_df = table.read().select("status", "account_id", "number_of_experiments")
        published.append(stored_df.withColumn("report", F.lit(name)))
    return (
        union_all(published)
        .groupBy(
            "report", "status", timestamp_literal(report_time).alias("report_time")
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("account_id").alias("accounts"),
            F.sum("number_of_experiments").alias("experiments"),
        )
    )
