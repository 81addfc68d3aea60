"""Account start and churn dates derived from opportunities."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountlens.functions.dates import timestamp_literal, whole_days
from accountlens.functions.predicates import null_as_false, is_loss, is_win
from accountlens.sources.extracts import Extracts
from accountlens.sources.schemas import OPPORTUNITIES


def account_dates(opportunities: DataFrame, *aggregates: Column) -> DataFrame:
    """Return ``start_date``, ``end_date`` and ``lost`` for each account with a win or a loss; streaming-safe.

    The start date comes from the earliest dated win and the end date from the latest loss. If any loss has a null
    close date, the end date is null, since that loss could be the latest. Additional ``aggregates`` over the wins and
    losses are computed in the same pass.
    """
    loss = null_as_false(is_loss())
    all_losses_dated = ~F.bool_or(loss & F.col("close_date").isNull())
    return (
        opportunities.filter(F.col("account_id").isNotNull() & (is_win() | is_loss()))
        .groupBy("account_id")
        .agg(
            F.min(F.when(is_win(), F.col("subscription_start_date"))).alias(
                "start_date"
            ),
            F.when(all_losses_dated, F.max(F.when(loss, F.col("close_date")))).alias(
                "end_date"
            ),
            F.bool_or(loss).alias("lost"),
            *aggregates,
        )
    )


def lifetimes(extracts: Extracts) -> DataFrame:
    """Return accounts with valid dates: a ``start_date``, and either no loss or an ``end_date`` on or after it."""
    has_valid_dates = F.col("start_date").isNotNull() & (
        ~F.col("lost") | (F.col("end_date") >= F.col("start_date"))
    )
    return account_dates(extracts[OPPORTUNITIES]).filter(has_valid_dates).drop("lost")


def observed_lifetimes(extracts: Extracts, report_time: datetime) -> DataFrame:
    """Return each account's tenure in whole ``days`` and its ``churned`` flag as of ``report_time``."""
    as_of = timestamp_literal(report_time)
    return (
        lifetimes(extracts)
        .filter(F.col("start_date") <= as_of)
        .select(
            "account_id",
            whole_days("start_date", F.least("end_date", as_of)).alias("days"),
            null_as_false(F.col("end_date") <= as_of).alias("churned"),
        )
    )
