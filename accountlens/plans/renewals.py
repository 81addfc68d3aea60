"""Renewal outcomes and pre-renewal product usage."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountlens.config import AGE_BUCKET_DAYS
from accountlens.functions.predicates import is_closed_lost, is_closed_won, is_renewal
from accountlens.operators.joins import skew_join
from accountlens.plans.accounts import deduplicate_accounts
from accountlens.plans.timelines import (
    NOW,
    count_between,
    distinct_timelines,
    latest_before,
)
from accountlens.sources.extracts import Extracts
from accountlens.sources.schemas import OPPORTUNITIES
from accountlens.sources.scratch import materialize

LOOKBACK_MONTHS = 3
LOOKBACK = timedelta(days=LOOKBACK_MONTHS * AGE_BUCKET_DAYS)


def renewal_decisions(extracts: Extracts) -> DataFrame:
    """Group closed renewals by account and close time (``at``), setting ``renewed`` if any of them was won."""
    return (
        extracts[OPPORTUNITIES]
        .filter(
            is_renewal()
            & (is_closed_won() | is_closed_lost())
            & F.col("close_date").isNotNull()
        )
        .groupBy("account_id", F.col("close_date").alias("at"))
        .agg(F.bool_or(is_closed_won()).alias("renewed"))
    )


def with_prior_usage(observations: DataFrame, extracts: Extracts) -> DataFrame:
    """Add experiment counts for the two ``LOOKBACK`` periods before ``at``, and the latest prior creation time.

    The latest creation time has no lookback limit. The rows of ``observations`` must be distinct. Rows whose
    ``account_id`` is not in the CRM are dropped.
    """
    account_numbers = deduplicate_accounts(extracts).select(
        "account_id", "account_number"
    )
    usage = distinct_timelines(extracts).around(
        materialize(skew_join(observations, account_numbers, "account_id", "inner")),
        recent_experiments=count_between(-LOOKBACK, NOW),
        earlier_experiments=count_between(-2 * LOOKBACK, -LOOKBACK),
        last_created=latest_before("created", NOW),
    )
    return usage.drop("account_number")
