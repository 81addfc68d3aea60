"""CRM accounts with their billing state, owner, vertical and success managers.

Subscriptions and team members are aggregated to one row per account before they are joined to accounts, which
avoids join fan-out.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountlens.functions.predicates import (
    null_as_false,
    is_churned,
    is_paying,
    is_success_manager,
)
from accountlens.operators.joins import skew_join
from accountlens.sources.extracts import Extracts
from accountlens.sources.schemas import (
    ACCOUNTS,
    CUSTOMERS,
    INDUSTRIES,
    SUBSCRIPTIONS,
    TEAM_MEMBERS,
    USERS,
)

ACTIVE = "active"
CHURN = "churn"


def normalize_accounts(extracts: Extracts) -> DataFrame:
    """Return accounts with revenue renamed to ``mrr`` and a null ``account_number`` filled from the billing code."""
    return (
        extracts[ACCOUNTS]
        .withColumn(
            "account_number", F.coalesce("account_number", "recurly_account_code")
        )
        .withColumnRenamed("monthly_recurring_revenue", "mrr")
    )


def deduplicate_accounts(extracts: Extracts) -> DataFrame:
    """Deduplicate normalized accounts by ``account_id``; rows that share an ID are assumed to be identical."""
    return normalize_accounts(extracts).dropDuplicates(["account_id"])


def account_billing(extracts: Extracts) -> DataFrame:
    """Return billing status flags for each account that has a subscription.

    ``paying`` and ``has_churned`` are true if any of its billing customers is in that state. ``unknown_code`` flags a
    subscription that references a missing billing customer, and ``unidentified`` flags a null ``subscription_id``.
    """
    customer_states = (
        extracts[CUSTOMERS]
        .filter(F.col("customer_id").isNotNull())
        .groupBy(F.col("customer_id").alias("account_code"))
        .agg(
            F.bool_or(is_paying()).alias("paying"),
            F.bool_or(is_churned()).alias("has_churned"),
        )
        .withColumn("known", F.lit(True))
    )
    return (
        skew_join(extracts[SUBSCRIPTIONS], customer_states, "account_code")
        .groupBy("account_id")
        .agg(
            F.bool_or(null_as_false("paying")).alias("paying"),
            F.bool_or(null_as_false("has_churned")).alias("has_churned"),
            F.bool_or(
                F.col("account_code").isNotNull() & F.col("known").isNull()
            ).alias("unknown_code"),
            F.bool_or(F.col("subscription_id").isNull()).alias("unidentified"),
        )
    )


def billed_accounts(extracts: Extracts) -> DataFrame:
    """Return paying or churned accounts on any plan. An account with any paying subscription is not ``churned``."""
    billing_status = account_billing(extracts).filter(
        F.col("paying") | F.col("has_churned")
    )
    return deduplicate_accounts(extracts).join(
        billing_status.select("account_id", (~F.col("paying")).alias("churned")),
        "account_id",
    )


def success_managers(extracts: Extracts) -> DataFrame:
    """Return the ``account_id`` and ``user_id`` of each success manager assignment, including duplicates."""
    return (
        extracts[TEAM_MEMBERS]
        .filter(is_success_manager())
        .select("account_id", "user_id")
    )


def with_csm_flag(accounts: DataFrame, extracts: Extracts) -> DataFrame:
    """Add ``has_csm``: whether the account has a customer success manager."""
    managed_accounts = (
        success_managers(extracts)
        .select("account_id")
        .distinct()
        .withColumn("has_csm", F.lit(True))
    )
    return accounts.join(managed_accounts, "account_id", "left").withColumn(
        "has_csm", null_as_false("has_csm")
    )


def with_owner(accounts: DataFrame, extracts: Extracts) -> DataFrame:
    """Add the owner's ``user_id``, ``user_name`` and ``user_role_id``, or nulls if no user matches."""
    return accounts.join(extracts[USERS], F.col("owner_id") == F.col("user_id"), "left")


def with_vertical(accounts: DataFrame, extracts: Extracts) -> DataFrame:
    """Add ``vertical``: the account's industry name, or null if no industry matches."""
    return accounts.join(
        extracts[INDUSTRIES].withColumnRenamed("industry_name", "vertical"),
        "industry_id",
        "left",
    )
