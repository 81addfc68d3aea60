"""Reconciliation checks across CRM, billing and product data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.functions.predicates import (
    null_as_false,
    is_flagged_subscriber,
    is_paying,
)
from accountlens.operators.joins import skew_join
from accountlens.plans.accounts import account_billing, deduplicate_accounts
from accountlens.plans.cohort_usage import count_holders_by_number
from accountlens.plans.experiments import (
    distinct_experiments,
    get_account_project_pairs,
    count_experiments_by_project,
    select_started_experiments,
    web_project_rows,
)
from accountlens.sources.extracts import Extracts
from accountlens.sources.schemas import CUSTOMERS, EXPERIMENTS
from accountlens.sources.scratch import materialize


def crm_billing_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per account and CRM/billing mismatch. These accounts end up in the wrong cohort or in both."""
    extracts = Extracts(spark, source)
    paying = null_as_false("paying")
    checks = {
        "unknown_code": F.col("unknown_code"),
        "flag_without_billing": is_flagged_subscriber() & ~paying,
        "billing_without_flag": paying & ~is_flagged_subscriber(),
        "active_and_churned": paying & F.col("has_churned"),
        "paying_without_revenue": paying & ~null_as_false(F.col("mrr") > 0),
    }
    findings = F.array(*(F.when(condition, name) for name, condition in checks.items()))
    return (
        deduplicate_accounts(extracts)
        .join(account_billing(extracts), "account_id", "left")
        .select("account_id", F.explode(findings).alias("finding"), "owner_id", "mrr")
        .filter(F.col("finding").isNotNull())
    )


def shared_number_inflation(spark: SparkSession, source: str) -> DataFrame:
    """Compare actual project and experiment counts with the reports' inflated counts for each shared account number."""
    extracts = Extracts(spark, source)
    per_project = (
        select_started_experiments(extracts[EXPERIMENTS])
        .groupBy("project_id")
        .agg(
            F.count_distinct("experiment_id").alias("experiments"),
            F.count("*").alias("experiment_rows"),
        )
    )
    account_projects = (
        web_project_rows(extracts)
        .groupBy("account_number", "project_id")
        .agg(F.count("*").alias("copies"))
    )
    per_number = (
        skew_join(account_projects, per_project, "project_id")
        .groupBy("account_number")
        .agg(
            F.count("*").alias("web_projects"),
            F.sum("experiments").alias("experiments"),
            F.sum("copies").alias("project_rows"),
            F.sum(F.col("copies") * F.col("experiment_rows")).alias("hits"),
        )
    )
    holders = F.col("holders")
    return (
        count_holders_by_number(deduplicate_accounts(extracts))
        .filter(holders > 1)
        .join(per_number, "account_number", "left")
        .fillna(0)
        .select(
            "account_number",
            holders.alias("accounts"),
            "web_projects",
            "experiments",
            (holders * F.col("project_rows")).alias("inflated_projects"),
            (holders * holders * F.col("hits")).alias("inflated_experiments"),
        )
    )


def contested_projects(spark: SparkSession, source: str) -> DataFrame:
    """Find web projects shared by several account numbers. Totals by account number overcount their experiments."""
    extracts = Extracts(spark, source)
    shared_df = materialize(
        get_account_project_pairs(extracts)
        .groupBy("project_id")
        .agg(
            F.count("*").alias("account_numbers"),
            F.min("account_number").alias("first_number"),
            F.max("account_number").alias("last_number"),
        )
        .filter(F.col("account_numbers") > 1)
    )
    counts = (
        skew_join(
            select_started_experiments(extracts[EXPERIMENTS]),
            shared_df.select("project_id"),
            "project_id",
            "left_semi",
        )
        .groupBy("project_id")
        .agg(F.count_distinct("experiment_id").alias("experiments"))
    )
    overcount = F.col("experiments") * (F.col("account_numbers") - 1)
    return (
        shared_df.join(counts, "project_id", "left")
        .fillna(0)
        .withColumn("overcounted_experiments", overcount)
    )


def unbilled_usage(spark: SparkSession, source: str) -> DataFrame:
    """Find account numbers with running experiments but no paying billing customer.

    An account number is billed if it matches a paying customer's code or belongs to a paying account.
    """
    extracts = Extracts(spark, source)
    per_project = count_experiments_by_project(
        distinct_experiments(extracts, F.col("running"))
    )
    active_usage = (
        skew_join(
            get_account_project_pairs(extracts), per_project, "project_id", "inner"
        )
        .groupBy("account_number")
        .agg(
            F.sum("experiments").alias("running_experiments"),
            F.count("*").alias("projects"),
            F.max("last_created").alias("last_created"),
        )
    )
    paying_codes = (
        extracts[CUSTOMERS]
        .filter(is_paying())
        .select("customer_id")
        .toDF("account_number")
        .distinct()
    )
    crm_numbers = (
        deduplicate_accounts(extracts)
        .join(account_billing(extracts), "account_id", "left")
        .groupBy("account_number")
        .agg(F.bool_or(null_as_false("paying")).alias("billed"))
    )
    return (
        active_usage.join(paying_codes, "account_number", "left_anti")
        .join(crm_numbers, "account_number", "left")
        .filter(~null_as_false("billed"))
        .select(*active_usage.columns, F.col("billed").isNotNull().alias("in_crm"))
    )
