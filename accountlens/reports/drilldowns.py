"""Cohort rule drilldowns that explain why an account is included in or excluded from a report."""

from itertools import accumulate
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.config import DEFAULT_RULES, CohortRules
from accountlens.functions.numbers import sum_amounts
from accountlens.functions.predicates import (
    first_matching_label,
    has_covered_plan_code,
    has_territory_role,
    is_churned,
    is_closed_lost,
    is_external_customer,
    is_loss,
    is_on_covered_plan,
    is_paying,
    is_renewal,
    is_win,
)
from accountlens.operators.joins import skew_join
from accountlens.plans.accounts import deduplicate_accounts, success_managers
from accountlens.plans.billing import PLAN_AND_STATE
from accountlens.plans.cohorts import in_territory, is_active, evaluate_cohort_rules
from accountlens.sources.extracts import Extracts
from accountlens.sources.schemas import (
    COLUMNS,
    CUSTOMERS,
    OPPORTUNITIES,
    PLANS,
    SUBSCRIPTIONS,
    USERS,
)


def cohort_rule_waterfall(
    spark: SparkSession, source: str, *, rules: CohortRules = DEFAULT_RULES
) -> DataFrame:
    """Return the account count and MRR left after each successive cohort rule, from the full CRM to the churn report."""
    conditions = {
        "all_accounts": F.lit(True),
        "customer_type": F.col("type_ok"),
        "plan_code": F.col("plan_code_ok"),
        "billing": is_active() | F.col("billed_churned"),
        "territory": in_territory(),
    }
    steps = [
        F.struct(
            F.lit(step).alias("step"),
            F.lit(rule).alias("rule"),
            F.count_if(passed).alias("accounts"),
            sum_amounts(F.when(passed, F.col("mrr"))).alias("mrr"),
        )
        for step, (rule, passed) in enumerate(
            zip(conditions, accumulate(conditions.values(), and_))
        )
    ]
    return (
        evaluate_cohort_rules(Extracts(spark, source), rules)
        .agg(F.array(*steps).alias("steps"))
        .select(F.inline("steps"))
    )


def plan_code_coverage(
    spark: SparkSession, source: str, *, rules: CohortRules = DEFAULT_RULES
) -> DataFrame:
    """Return the external customer count, MRR and first matching pattern for each plan code.

    Plan codes are free text, so a new spelling silently drops accounts from the reports. Use this to find such codes.
    """
    plan_code = F.col("recurly_plan_code")
    return (
        deduplicate_accounts(Extracts(spark, source))
        .filter(is_external_customer(rules))
        .groupBy(plan_code)
        .agg(F.count("*").alias("accounts"), sum_amounts(F.col("mrr")).alias("mrr"))
        .select(
            plan_code.alias("plan_code"),
            has_covered_plan_code(rules).alias("covered"),
            first_matching_label(
                {
                    pattern: plan_code.like(pattern)
                    for pattern in rules.plan_code_patterns
                }
            ).alias("pattern"),
            "accounts",
            "mrr",
        )
    )


def account_staff(
    spark: SparkSession, source: str, *, rules: CohortRules = DEFAULT_RULES
) -> DataFrame:
    """List each account's success managers with its owner, and show whose role places it in the territory."""
    extracts = Extracts(spark, source)
    staff = extracts[USERS].select(
        "user_id", "user_name", has_territory_role(rules.territory)
    )
    owners = deduplicate_accounts(extracts).select("account_id", "owner_id")
    in_territory_by = first_matching_label(
        {"manager": F.col("manager_has_role"), "owner": F.col("owner_has_role")}
    )
    return (
        skew_join(
            success_managers(extracts).distinct().toDF("account_id", "manager_id"),
            owners,
            "account_id",
            "inner",
        )
        .join(
            staff.toDF("manager_id", "manager_name", "manager_has_role"),
            "manager_id",
            "left",
        )
        .join(
            staff.toDF("owner_id", "owner_name", "owner_has_role"), "owner_id", "left"
        )
        .select(
            "account_id",
            "manager_id",
            "manager_name",
            "owner_id",
            "owner_name",
            in_territory_by.alias("in_territory_by"),
        )
    )


def subscription_standings(
    spark: SparkSession, source: str, *, rules: CohortRules = DEFAULT_RULES
) -> DataFrame:
    """Join subscriptions to billing rows and plans, labelling each with its first failed check or billing status."""
    extracts = Extracts(spark, source)
    billing = (
        extracts[CUSTOMERS]
        .filter(F.col("customer_id").isNotNull())
        .distinct()
        .join(
            extracts[PLANS].toDF("listed_plan"),
            F.col("current_subscription_id") == F.col("listed_plan"),
            "left",
        )
        .withColumn("account_code", F.col("customer_id"))
    )
    conditions = {
        "no_code": F.col("account_code").isNull(),
        "unknown_code": F.col("customer_id").isNull(),
        "unknown_plan": F.col("listed_plan").isNull(),
        "uncovered_plan": ~is_on_covered_plan(rules),
        "paying": is_paying(),
        "churned": is_churned(),
    }
    return skew_join(
        extracts[SUBSCRIPTIONS].distinct(), billing, "account_code"
    ).select(
        *COLUMNS[SUBSCRIPTIONS],
        *PLAN_AND_STATE,
        first_matching_label(conditions, "other_state").alias("standing")
    )


def opportunity_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Count opportunities by stage and classification: contract start, contract end, or the reason for exclusion.

    A lost renewal without a loss reason or churn category does not end a contract, and misspelt stages are ignored.
    """
    is_lost_renewal = is_closed_lost() & is_renewal()
    conditions = {
        "undated_win": is_win() & F.col("subscription_start_date").isNull(),
        "win": is_win(),
        "undated_loss": is_loss() & F.col("close_date").isNull(),
        "loss": is_loss(),
        "unexplained_lost_renewal": is_lost_renewal
        & (F.col("lost_reason").isNull() | F.col("churn_category").isNull()),
        "excused_lost_renewal": is_lost_renewal,
    }
    return (
        Extracts(spark, source)[OPPORTUNITIES]
        .groupBy(
            "stage_name", first_matching_label(conditions, "ignored").alias("verdict")
        )
        .agg(
            F.count("*").alias("opportunities"),
            F.count_distinct("account_id").alias("accounts"),
        )
    )
