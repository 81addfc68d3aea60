"""Cohort definitions that classify accounts as active or churned for the reports."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountlens.config import CohortRules, Territory
from accountlens.functions.dates import timestamp_literal
from accountlens.functions.numbers import round_amount
from accountlens.functions.predicates import (
    has_covered_plan_code,
    has_territory_role,
    null_as_false,
    is_external_customer,
    is_flagged_subscriber,
    is_on_covered_plan,
)
from accountlens.plans.accounts import (
    ACTIVE,
    CHURN,
    account_billing,
    normalize_accounts,
    success_managers,
    with_owner,
    with_vertical,
)
from accountlens.plans.lifetimes import account_dates
from accountlens.sources.extracts import Extracts
from accountlens.sources.schemas import CUSTOMERS, OPPORTUNITIES, PLANS, USERS

COHORT_COLUMNS = (
    "account_id",
    "account_name",
    "user_name",
    "status",
    "account_number",
    "start_date",
    "end_date",
    "vertical",
    "mrr",
)
RULE_FLAGS = (
    "billed_active",
    "billed_churned",
    "flagged_subscriber",
    "plan_code_ok",
    "type_ok",
    "emea_team",
    "emea_owner",
)


def is_active() -> Column:
    """Match accounts whose ``RULE_FLAGS`` mark them as subscribers, based on billing or the CRM flag."""
    return F.col("billed_active") | F.col("flagged_subscriber")


def in_territory() -> Column:
    """Match accounts whose ``RULE_FLAGS`` assign them to the territory, by team or by owner."""
    return F.col("emea_team") | F.col("emea_owner")


def evaluate_cohort_rules(extracts: Extracts, rules: CohortRules) -> DataFrame:
    """Return every account with ``RULE_FLAGS``, evaluating each cohort rule independently."""
    accounts = normalize_accounts(extracts).withColumns(
        {
            "plan_code_ok": has_covered_plan_code(rules),
            "type_ok": is_external_customer(rules),
        }
    )
    return _with_territory_flags(
        _with_billing_flags(accounts, extracts, rules), extracts, rules.territory
    )


def worldwide_cohort(
    extracts: Extracts, rules: CohortRules, report_time: datetime
) -> DataFrame:
    """Return the active accounts across all territories for the usage report."""
    members = _candidates(extracts, rules).filter(is_active())
    return _select_cohort_columns(
        members.withColumn("status", F.lit(ACTIVE)), extracts, report_time
    )


def territory_cohort(
    extracts: Extracts, rules: CohortRules, report_time: datetime
) -> DataFrame:
    """Return the territory's active and churned accounts for the churn report.

    Both statuses are computed in one pass over the extracts. An account that qualifies for both gets a row for each.
    """
    statuses = F.array(
        F.when(is_active(), ACTIVE), F.when(F.col("billed_churned"), CHURN)
    )
    members = (
        _with_territory_flags(_candidates(extracts, rules), extracts, rules.territory)
        .filter(in_territory())
        .withColumn("status", F.explode(statuses))
        .filter(F.col("status").isNotNull())
    )
    return _select_cohort_columns(members, extracts, report_time)


def with_account_number_struct(df: DataFrame) -> DataFrame:
    """Replace ``account_number`` with a struct of the full cohort row, for consumers that expect that schema."""
    return df.withColumn("account_number", F.struct(*COHORT_COLUMNS))


def _candidates(extracts: Extracts, rules: CohortRules) -> DataFrame:
    eligible = normalize_accounts(extracts).filter(
        has_covered_plan_code(rules) & is_external_customer(rules)
    )
    return _with_billing_flags(eligible, extracts, rules)


def _with_billing_flags(
    accounts: DataFrame, extracts: Extracts, rules: CohortRules
) -> DataFrame:
    """Deduplicate ``accounts`` and add the owner and the three subscription-based flags."""
    covered_customers = (
        extracts[CUSTOMERS]
        .filter(is_on_covered_plan(rules))
        .join(
            extracts[PLANS],
            F.col("current_subscription_id") == F.col("subscription_id"),
            "left_semi",
        )
    )
    billing = account_billing(extracts.with_table(CUSTOMERS, covered_customers))
    # Fall back to the CRM flag only when a billing lookup is impossible: no subscription, or one without an ID.
    billing_unavailable = F.coalesce("unidentified", F.lit(True))
    flags = {
        "billed_active": null_as_false("paying"),
        "billed_churned": null_as_false("has_churned"),
        "flagged_subscriber": is_flagged_subscriber() & billing_unavailable,
    }
    flagged = (
        accounts.dropDuplicates(["account_id"])
        .join(billing, "account_id", "left")
        .withColumns(flags)
    )
    return with_owner(flagged, extracts)


def _with_territory_flags(
    accounts: DataFrame, extracts: Extracts, territory: Territory
) -> DataFrame:
    """Add flags for territory membership via a success manager's team record and via the account owner."""
    has_role = has_territory_role(territory)
    teams = (
        success_managers(extracts)
        .join(extracts[USERS], "user_id", "left")
        .groupBy("account_id")
        .agg(F.bool_or(has_role).alias("manager_has_role"))
    )
    return accounts.join(teams, "account_id", "left").withColumns(
        {
            "emea_team": F.col("manager_has_role").isNotNull()
            & (F.col("manager_has_role") | has_role),
            "emea_owner": null_as_false(
                (F.col("user_id") == territory.owner_id)
                & (F.col("region") == territory.region)
            ),
        }
    )


def _select_cohort_columns(
    members: DataFrame, extracts: Extracts, report_time: datetime
) -> DataFrame:
    """Return ``COHORT_COLUMNS`` for each member, using ``report_time`` as the end date of active accounts."""
    members_with_dates = members.join(
        account_dates(extracts[OPPORTUNITIES]), "account_id", "left"
    )
    end_date = F.when(
        F.col("status") == ACTIVE, timestamp_literal(report_time)
    ).otherwise(F.col("end_date"))
    return (
        with_vertical(members_with_dates, extracts)
        .withColumns({"end_date": end_date, "mrr": round_amount(F.col("mrr"))})
        .select(*COHORT_COLUMNS)
    )
