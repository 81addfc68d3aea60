"""Account tenure and subscription periods."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.config import REPORT_TIME
from accountlens.functions.dates import (
    calendar_months,
    timestamp_literal,
    time_slot,
    whole_days,
)
from accountlens.functions.predicates import (
    all_not_null,
    null_as_false,
    is_loss,
    is_win,
)
from accountlens.operators.running import Running, Span, with_running_aggregates
from accountlens.operators.skew import apply_with_skew_split
from accountlens.plans.accounts import deduplicate_accounts
from accountlens.plans.lifetimes import account_dates
from accountlens.sources.extracts import Extracts
from accountlens.sources.schemas import OPPORTUNITIES


def account_tenure(
    spark: SparkSession, source: str, *, report_time: datetime = REPORT_TIME
) -> DataFrame:
    """Return each account's first contract date, latest loss date and reason, and tenure in months and days.

    For accounts without a loss, tenure is measured up to ``report_time``.
    """
    extracts = Extracts(spark, source)
    report_ts = timestamp_literal(report_time)
    close_date = F.col("close_date")
    lost_reason = F.col("lost_reason")
    # Nulls sort first, so an undated loss counts as the most recent. Ties go to the first non-null reason in sort order.
    sort_key = F.struct(
        (report_ts - close_date).alias("time_ago"),
        lost_reason.isNull().alias("unexplained"),
        lost_reason,
    )
    latest_reason = F.min(F.when(is_loss(), sort_key))["lost_reason"].alias(
        "lost_reason"
    )
    return (
        deduplicate_accounts(extracts)
        .join(
            account_dates(extracts[OPPORTUNITIES], latest_reason), "account_id", "left"
        )
        .withColumn(
            "end_date", F.when(F.col("lost"), F.col("end_date")).otherwise(report_ts)
        )
        .select(
            "account_id",
            "start_date",
            "end_date",
            null_as_false("lost").alias("lost"),
            "lost_reason",
            calendar_months("start_date", "end_date").cast("bigint").alias("age"),
            whole_days("start_date", "end_date").alias("days"),
        )
    )


def subscription_spells(spark: SparkSession, source: str) -> DataFrame:
    """Return each account's spells (continuous subscription periods) and the gap in days before each win-back.

    A win starts a spell unless one is already open, and the next strictly later loss ends it. Wins can therefore be
    grouped into spells by their next loss, which avoids iterating over each account's events.
    """
    event_time = F.when(is_win(), F.col("subscription_start_date")).otherwise(
        F.col("close_date")
    )
    events = (
        Extracts(spark, source)[OPPORTUNITIES]
        .filter(is_win() | is_loss())
        .select(
            "account_id", event_time.alias("at"), null_as_false(is_win()).alias("won")
        )
        .filter(all_not_null("account_id", "at"))
    )
    return apply_with_skew_split(events, "account_id", _build_spells)


def _build_spells(events: DataFrame, hot: bool) -> DataFrame:
    won, event_time = F.col("won"), F.col("at")
    window_args = (["account_id"], ["at"], time_slot(event_time) if hot else None)
    event_flags = events.groupBy("account_id", event_time).agg(
        F.bool_or(won).alias("won"), F.bool_or(~won).alias("lost")
    )
    spells = (
        with_running_aggregates(
            event_flags,
            *window_args,
            keep=won,
            end_date=Running(F.min, F.when(F.col("lost"), event_time), Span.AFTER),
        )
        .groupBy("account_id", "end_date")
        .agg(F.min(event_time).alias("at"))
    )
    numbered_spells = with_running_aggregates(
        spells,
        *window_args,
        spell=Running(F.sum, F.lit(1), Span.THROUGH),
        previous_end=Running(F.max, F.col("end_date"), Span.BEFORE),
    )
    return numbered_spells.select(
        "account_id",
        F.col("spell").cast("int"),
        event_time.alias("start_date"),
        "end_date",
        whole_days("previous_end", event_time).alias("days_away"),
    )
