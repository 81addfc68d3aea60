"""The churn report: tenure, project and experiment features of the territory's active and churned accounts."""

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
from accountlens.functions.dates import calendar_months
from accountlens.functions.numbers import format_amount, monthly_rate, top_code
from accountlens.operators.joins import (
    SALT_COLUMN,
    MAX_COPIES_IN_PLACE,
    skew_join,
    replicate_without_shuffle,
    replicate_rows,
)
from accountlens.plans.accounts import ACTIVE, CHURN
from accountlens.plans.cohort_usage import (
    BUCKET_COLUMNS,
    FEATURE_COLUMNS,
    count_by_age_bucket,
    bucket_measures,
    get_cohort_projects,
    aggregate_usage_by_number,
)
from accountlens.plans.cohorts import territory_cohort, with_account_number_struct
from accountlens.plans.experiments import (
    count_experiments_by_project,
    select_started_experiments,
    with_usage,
)
from accountlens.plans.timelines import distinct_timelines
from accountlens.sources.extracts import Extracts
from accountlens.sources.schemas import CUSTOMERS, EXPERIMENTS
from accountlens.sources.scratch import materialize

PROJECTS_COLUMN = "number_of_web_projects"
RATE_COLUMN = "average_number_of_experiments_per_month"
DISABLED_COLUMNS = ("number_of_active_web_projects", "usage_cumulative")


def churn_features(
    spark: SparkSession,
    source: str,
    *,
    report_time: datetime = REPORT_TIME,
    rules: CohortRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the churn report rows before top-coding, with numeric MRR and all project metrics populated."""
    extracts = Extracts(spark, source)
    return _replicate_per_billing_row(
        account_features(extracts, rules, report_time), extracts
    ).drop(SALT_COLUMN)


def churn_report(
    spark: SparkSession,
    source: str,
    *,
    report_time: datetime = REPORT_TIME,
    rules: CohortRules = DEFAULT_RULES,
    top_codes: TopCodeLimits = DEFAULT_TOP_CODES,
    number_as_record: bool = False,
    all_metrics: bool = False,
) -> DataFrame:
    """Return top-coded tenure, project and experiment features for the territory's active and churned accounts.

    Rows are sorted by status, name and age. Active web projects and cumulative usage are disabled (always 1) unless
    ``all_metrics`` is set. With ``number_as_record``, ``account_number`` holds the full cohort row as a struct.
    """
    extracts = Extracts(spark, source)
    features = account_features(extracts, rules, report_time)
    return format_churn_report(
        features,
        extracts,
        top_codes,
        number_as_record=number_as_record,
        all_metrics=all_metrics,
    )


def churn_feature_histograms(
    spark: SparkSession,
    source: str,
    *,
    report_time: datetime = REPORT_TIME,
    rules: CohortRules = DEFAULT_RULES,
    top_codes: TopCodeLimits = DEFAULT_TOP_CODES,
) -> DataFrame:
    """Return active and churned account counts and the churn rate for each value of the top-coded features."""
    top_coded = _apply_top_codes(
        account_features(Extracts(spark, source), rules, report_time), top_codes
    )
    feature_cols = [
        F.col(name).cast("bigint").alias(name) for name in _count_limits(top_codes)
    ]
    churned_count = F.count_if(F.col("status") == CHURN)
    return (
        top_coded.unpivot("status", feature_cols, "feature", "feature_value")
        .groupBy("feature", "feature_value")
        .agg(
            F.count_if(F.col("status") == ACTIVE).alias("active_accounts"),
            churned_count.alias("churned_accounts"),
            (churned_count / F.count("*")).alias("churn_rate"),
        )
    )


def top_code_impact(
    spark: SparkSession,
    source: str,
    *,
    report_time: datetime = REPORT_TIME,
    rules: CohortRules = DEFAULT_RULES,
    top_codes: TopCodeLimits = DEFAULT_TOP_CODES,
) -> DataFrame:
    """Count the accounts above each top-code limit and compare the means before and after top-coding.

    ``limited_mean`` is the mean of the reported values, counting each account once per status.
    """
    limits = _count_limits(top_codes)
    reported_values = {
        name: top_code(F.col(name), limit) for name, limit in limits.items()
    }
    limits["mrr"] = top_codes.mrr
    reported_values["mrr"] = F.when(
        F.col("mrr") > top_codes.mrr, float(top_codes.mrr_label)
    ).otherwise(F.col("mrr"))
    struct_type = (
        "struct<feature string, top_code_limit int, value double, shown double>"
    )
    features = [
        F.struct(F.lit(name), F.lit(limits[name]), name, reported_values[name]).cast(
            struct_type
        )
        for name in limits
    ]
    value = F.col("value")
    limit = F.col("top_code_limit")
    return (
        account_features(Extracts(spark, source), rules, report_time)
        .select("status", F.inline(F.array(*features)))
        .filter(value.isNotNull())
        .groupBy("feature", "status", limit)
        .agg(
            F.count("*").alias("accounts"),
            F.count_if(value > limit).alias("top_coded_accounts"),
            F.max(value).alias("largest"),
            F.avg(value).alias("true_mean"),
            F.avg("shown").alias("limited_mean"),
        )
    )


def churn_features_distinct(
    spark: SparkSession,
    source: str,
    *,
    report_time: datetime = REPORT_TIME,
    rules: CohortRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the churn report counts over deduplicated accounts, projects and experiments, for fair comparisons.

    Shared account numbers do not inflate the counts, and experiment ages use only the account's own end date.
    """
    extracts = Extracts(spark, source)
    cohort = materialize(territory_cohort(extracts, rules, report_time))
    end_dates = cohort.select(
        "account_id", "status", "account_number", F.col("end_date").alias("at")
    )
    buckets = (
        distinct_timelines(extracts)
        .around(end_dates, **bucket_measures())
        .drop("account_number")
    )
    return (
        with_usage(cohort, extracts)
        .join(buckets, ["account_id", "status"])
        .withColumn("age", calendar_months("start_date", "end_date").cast("double"))
        .select(
            *cohort.columns,
            "age",
            F.col("projects").alias(PROJECTS_COLUMN),
            F.col("experiments").alias("number_of_experiments"),
            monthly_rate(F.col("experiments"), F.col("age")).alias(RATE_COLUMN),
            F.col("running").alias("number_of_active_experiments"),
            *(F.col(feature).alias(name) for feature, name in FEATURE_COLUMNS.items()),
            *BUCKET_COLUMNS,
        )
    )


def account_features(
    extracts: Extracts, rules: CohortRules, report_time: datetime
) -> DataFrame:
    """Return one feature row per territory cohort row, with ``billing_rows`` set only when it exceeds 1.

    Experiments are scanned once, filtered to the cohort's projects and pruned to a timestamp and a few flags.
    """
    cohort = materialize(territory_cohort(extracts, rules, report_time))
    projects = materialize(get_cohort_projects(cohort, extracts))
    started_experiments = select_started_experiments(extracts[EXPERIMENTS]).drop(
        "experiment_id"
    )
    experiments = materialize(
        skew_join(
            started_experiments,
            projects.select("project_id"),
            "project_id",
            "left_semi",
        )
    )
    totals = aggregate_usage_by_number(
        projects, count_experiments_by_project(experiments)
    )
    metrics_by_number = (
        count_by_age_bucket(cohort, projects, experiments)
        .join(totals, "account_number", "left")
        .join(_find_duplicate_billing_codes(extracts), "account_number", "left")
    )

    experiment_count_cols = [
        "number_of_active_experiments",
        *FEATURE_COLUMNS.values(),
        *BUCKET_COLUMNS,
    ]
    project_count_cols = [PROJECTS_COLUMN, "number_of_active_web_projects"]
    return (
        skew_join(cohort, metrics_by_number, "account_number")
        .fillna(
            0, [*project_count_cols, "number_of_experiments", *experiment_count_cols]
        )
        .withColumn("age", calendar_months("start_date", "end_date").cast("double"))
        .select(
            *cohort.columns,
            "age",
            *project_count_cols,
            "max_snippet_revisions",
            "max_js_size",
            "usage_cumulative",
            "number_of_experiments",
            monthly_rate(F.col("number_of_experiments"), F.col("age")).alias(
                RATE_COLUMN
            ),
            *experiment_count_cols,
            "billing_rows",
        )
    )


def format_churn_report(
    features: DataFrame,
    extracts: Extracts,
    top_codes: TopCodeLimits,
    *,
    number_as_record: bool = False,
    all_metrics: bool = False,
) -> DataFrame:
    """Replicate, top-code and sort ``account_features`` rows to produce the ``churn_report`` output."""
    replicated = _replicate_per_billing_row(features, extracts)
    top_coded = _apply_top_codes(
        with_account_number_struct(replicated) if number_as_record else replicated,
        top_codes,
    )
    if not all_metrics:
        top_coded = top_coded.withColumns(dict.fromkeys(DISABLED_COLUMNS, F.lit(1)))
    # The last two keys break all ties, so the sort can split duplicate names and replicated rows across partitions.
    sort_keys = map(
        F.asc_nulls_last, ("status", "account_name", "age", "account_id", SALT_COLUMN)
    )
    return top_coded.orderBy(*sort_keys).drop(SALT_COLUMN)


def _count_limits(limits: TopCodeLimits) -> dict[str, int]:
    return {RATE_COLUMN: limits.monthly_rate} | dict.fromkeys(
        (PROJECTS_COLUMN, *BUCKET_COLUMNS), limits.count
    )


def _apply_top_codes(features: DataFrame, limits: TopCodeLimits) -> DataFrame:
    mrr = F.col("mrr")
    return features.withColumns(
        {
            "mrr": F.when(mrr > limits.mrr, limits.mrr_label).otherwise(
                format_amount(mrr)
            ),
            **{
                name: top_code(F.col(name), limit)
                for name, limit in _count_limits(limits).items()
            },
        }
    )


def _find_duplicate_billing_codes(extracts: Extracts) -> DataFrame:
    code_counts = (
        extracts[CUSTOMERS]
        .groupBy("customer_id")
        .count()
        .toDF("account_number", "billing_rows")
    )
    return code_counts.filter(F.col("billing_rows") > 1)


def _replicate_per_billing_row(features: DataFrame, extracts: Extracts) -> DataFrame:
    """Emit each account once per billing row whose code matches its account number, and at least once."""
    copies = F.coalesce("billing_rows", F.lit(1))
    if (
        _find_duplicate_billing_codes(extracts)
        .filter(copies > MAX_COPIES_IN_PLACE)
        .isEmpty()
    ):
        return replicate_without_shuffle(features, copies).drop("billing_rows")
    return replicate_rows(materialize(features), copies).drop("billing_rows")
