"""Historical renewal rates by usage tier and risk estimates for upcoming renewals."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.config import MAX_LIGHT_EXPERIMENTS_PER_MONTH, REPORT_TIME
from accountlens.functions.dates import timestamp_literal
from accountlens.functions.predicates import first_matching_label, is_open, is_renewal
from accountlens.operators.joins import union_all
from accountlens.plans.accounts import deduplicate_accounts
from accountlens.plans.renewals import (
    LOOKBACK_MONTHS,
    renewal_decisions,
    with_prior_usage,
)
from accountlens.sources.extracts import Extracts
from accountlens.sources.schemas import OPPORTUNITIES
from accountlens.sources.scratch import materialize

TIERS = {"earlier_usage": "earlier_experiments", "recent_usage": "recent_experiments"}


def renewal_rate_by_usage(spark: SparkSession, source: str) -> DataFrame:
    """Compute the renewal win rate by the account's usage tier in each of the two preceding periods."""
    extracts = Extracts(spark, source)
    return _compute_renewal_rates(_with_tiers(renewal_decisions(extracts), extracts))


def renewal_watchlist(
    spark: SparkSession, source: str, *, report_time: datetime = REPORT_TIME
) -> DataFrame:
    """Return each account's next open renewal, with MRR at risk estimated from past renewals in the same usage tiers.

    Usage is measured as of ``report_time``. The rate and MRR at risk are null if no past renewal has matching tiers.
    """
    extracts = Extracts(spark, source)
    report_ts = timestamp_literal(report_time)
    upcoming = (
        extracts[OPPORTUNITIES]
        .filter(is_renewal() & is_open() & (F.col("close_date") >= report_ts))
        .groupBy("account_id", report_ts.alias("at"))
        .agg(F.min("close_date").alias("due_date"))
    )
    historical = renewal_decisions(extracts).filter(F.col("at") < report_ts)
    renewals = materialize(_with_tiers(union_all([historical, upcoming]), extracts))
    rates = materialize(
        _compute_renewal_rates(renewals.filter(F.col("due_date").isNull()))
    )
    mrr_at_risk = F.greatest("mrr", F.lit(0)) * (1 - F.col("renewal_rate"))
    return (
        renewals.filter(F.col("due_date").isNotNull())
        .join(rates, list(TIERS), "left")
        .join(deduplicate_accounts(extracts), "account_id")
        .select(
            "account_id",
            "owner_id",
            "due_date",
            "mrr",
            *TIERS,
            "renewal_rate",
            mrr_at_risk.alias("mrr_at_risk")
        )
    )


def _with_tiers(renewals: DataFrame, extracts: Extracts) -> DataFrame:
    def assign_tier(experiment_count: Column) -> Column:
        max_light_count = MAX_LIGHT_EXPERIMENTS_PER_MONTH * LOOKBACK_MONTHS
        return first_matching_label(
            {
                "idle": experiment_count == 0,
                "light": experiment_count <= max_light_count,
            },
            "heavy",
        )

    return with_prior_usage(renewals, extracts).withColumns(
        {name: assign_tier(F.col(count_col)) for name, count_col in TIERS.items()}
    )


def _compute_renewal_rates(decisions: DataFrame) -> DataFrame:
    return (
        decisions.groupBy(*TIERS)
        .agg(F.count("*").alias("renewals"), F.count_if("renewed").alias("won"))
        .withColumn("renewal_rate", F.col("won") / F.col("renewals"))
    )
