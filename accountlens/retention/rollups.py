"""Churn aggregated by segment, success manager and loss reason."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accountlens.functions.dates import period_start
from accountlens.functions.numbers import sum_amounts, sum_where
from accountlens.functions.predicates import all_not_null, is_loss
from accountlens.operators.joins import skew_join
from accountlens.plans.accounts import (
    billed_accounts,
    success_managers,
    with_csm_flag,
    with_vertical,
)
from accountlens.sources.extracts import Extracts
from accountlens.sources.schemas import OPPORTUNITIES, USERS
from accountlens.sources.scratch import materialize

CUBE_DIMENSIONS = ("region", "vertical", "has_csm")


def churn_rate_cube(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate account and revenue churn by region, vertical and success-manager coverage, with all subtotals.

    ``level`` is the grouping id (4, 2 and 1 for the rolled-up dimensions). It distinguishes subtotals from real nulls.
    """
    extracts = Extracts(spark, source)
    segment_totals = (
        with_vertical(with_csm_flag(billed_accounts(extracts), extracts), extracts)
        .groupBy(*CUBE_DIMENSIONS, "churned")
        .agg(F.count("*").alias("accounts"), F.sum("mrr").alias("mrr"))
    )
    churned = F.col("churned")
    churned_accounts = sum_where(churned, "accounts")
    aggregates = {
        "accounts": F.sum("accounts"),
        "churned_accounts": churned_accounts,
        "churn_rate": churned_accounts / F.sum("accounts"),
        "mrr": sum_amounts(F.col("mrr")),
        "churned_mrr": sum_amounts(F.when(churned, F.col("mrr"))),
    }
    return (
        segment_totals.cube(*CUBE_DIMENSIONS)
        .agg(
            F.grouping_id().cast("int").alias("level"),
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        .select("level", *CUBE_DIMENSIONS, *aggregates)
    )


def csm_portfolio(spark: SparkSession, source: str) -> DataFrame:
    """Accounts, churn and revenue per customer success manager; an account's managers share its revenue equally."""
    extracts = Extracts(spark, source)
    assignments = success_managers(extracts).distinct()
    accounts = billed_accounts(extracts).join(
        assignments.groupBy("account_id").count(), "account_id"
    )
    mrr_share = (F.greatest("mrr", F.lit(0)).cast("double") / F.col("count")).alias(
        "share"
    )
    churned = F.col("churned")
    aggregates = {
        "active_accounts": F.count_if(~churned),
        "churned_accounts": F.count_if(churned),
        "owned_accounts": F.count_if(F.col("owner_id") == F.col("user_id")),
        "active_mrr": sum_where(~churned, "share"),
        "churned_mrr": sum_where(churned, "share"),
    }
    return (
        skew_join(
            assignments,
            accounts.select("account_id", "owner_id", churned, mrr_share),
            "account_id",
            "inner",
        )
        .groupBy("user_id")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .join(extracts[USERS], "user_id", "left")
        .select("user_id", "user_name", *aggregates)
    )


def loss_reason_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank loss reasons within each quarter by distinct account count.

    Reasons are free text, so their cardinality can approach the number of losses. Ranks are therefore computed over
    the distinct count values (at most about sqrt(2n) for n losses) and joined back.
    """
    normalized_reason = F.translate(
        F.trim("lost_reason"), ascii_uppercase, ascii_lowercase
    )
    losses = (
        Extracts(spark, source)[OPPORTUNITIES]
        .filter(is_loss() & all_not_null("account_id", "close_date"))
        .select(
            period_start("close_date", "quarter").alias("quarter"),
            F.coalesce(F.nullif(normalized_reason, F.lit("")), F.lit("unknown")).alias(
                "reason"
            ),
            "account_id",
        )
    )
    grouped_losses = losses.groupingSets(
        [["quarter", "reason"], ["quarter"]], "quarter", "reason"
    )
    counts = materialize(
        grouped_losses.agg(F.count_distinct("account_id").alias("accounts"))
    )
    reason_counts = counts.filter(F.col("reason").isNotNull())
    quarter_totals = counts.filter(F.col("reason").isNull()).select(
        "quarter", F.col("accounts").alias("lost_accounts")
    )

    cumulative_count = F.sum("count").over(
        Window.partitionBy("quarter").orderBy(F.desc("accounts"))
    )
    ranks = (
        reason_counts.groupBy("quarter", "accounts")
        .count()
        .join(quarter_totals, "quarter")
        .select(
            "quarter",
            "accounts",
            (F.col("accounts") / F.col("lost_accounts")).alias("share"),
            (cumulative_count - F.col("count") + 1).cast("int").alias("reason_rank"),
        )
    )
    return skew_join(reason_counts, ranks, ["quarter", "accounts"])
