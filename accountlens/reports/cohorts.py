"""Report cohorts and the rule results that include or exclude each account."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.config import DEFAULT_RULES, REPORT_TIME, CohortRules
from accountlens.functions.dates import to_naive_utc, timestamp_literal
from accountlens.plans.accounts import CHURN
from accountlens.plans.billing import apply_customer_changes
from accountlens.plans.cohorts import (
    RULE_FLAGS,
    evaluate_cohort_rules,
    territory_cohort,
    with_account_number_struct,
    worldwide_cohort,
)
from accountlens.sources.extracts import Extracts
from accountlens.sources.schemas import CUSTOMER_CHANGES, CUSTOMERS

MONTH_LATER = REPORT_TIME + timedelta(days=31)


def active_cohort(
    spark: SparkSession,
    source: str,
    *,
    report_time: datetime = REPORT_TIME,
    rules: CohortRules = DEFAULT_RULES,
) -> DataFrame:
    """Return paying accounts on covered plans worldwide, with owner, vertical, first contract date and MRR."""
    return worldwide_cohort(Extracts(spark, source), rules, report_time)


def emea_cohort(
    spark: SparkSession,
    source: str,
    *,
    report_time: datetime = REPORT_TIME,
    rules: CohortRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the territory's active and churned accounts, one row per account and status."""
    return territory_cohort(Extracts(spark, source), rules, report_time)


def emea_cohort_as_of(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = MONTH_LATER,
    extract_time: datetime = REPORT_TIME,
    rules: CohortRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the territory cohort after replaying the billing change feed up to ``as_of``.

    Changes cannot be rolled back, so ``as_of`` must not precede ``extract_time``, the customer extract's snapshot time.
    """
    if to_naive_utc(as_of) < to_naive_utc(extract_time):
        raise ValueError(
            f"billing as of {as_of} cannot be rebuilt from an extract of {extract_time}"
        )
    extracts = Extracts(spark, source)
    changes = extracts[CUSTOMER_CHANGES].filter(
        F.col("changed_at") <= timestamp_literal(as_of)
    )
    return territory_cohort(
        extracts.with_table(
            CUSTOMERS, apply_customer_changes(extracts[CUSTOMERS], changes)
        ),
        rules,
        as_of,
    )


def churn_cohort(
    spark: SparkSession, source: str, *, rules: CohortRules = DEFAULT_RULES
) -> DataFrame:
    """Return the territory's churned accounts with their start and churn dates."""
    return emea_cohort(spark, source, rules=rules).filter(F.col("status") == CHURN)


def cohort_records(
    spark: SparkSession,
    source: str,
    *,
    report_time: datetime = REPORT_TIME,
    rules: CohortRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each active account's full cohort row as a struct, for consumers that expect it in ``account_number``."""
    cohort = active_cohort(spark, source, report_time=report_time, rules=rules)
    return with_account_number_struct(cohort).select("account_id", "account_number")


def cohort_rule_flags(
    spark: SparkSession, source: str, *, rules: CohortRules = DEFAULT_RULES
) -> DataFrame:
    """Return one flag per cohort rule, showing why each account is included in or excluded from the reports."""
    return evaluate_cohort_rules(Extracts(spark, source), rules).select(
        "account_id", *RULE_FLAGS
    )
