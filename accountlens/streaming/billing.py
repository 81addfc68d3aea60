"""Streaming jobs over the billing change data capture (CDC) feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.config import DEFAULT_RULES, CohortRules
from accountlens.functions.dates import month_number
from accountlens.functions.predicates import is_churned, is_on_covered_plan, is_paying
from accountlens.operators.changes import REMOVED_COLUMN, get_latest_per_key
from accountlens.operators.joins import skew_join, union_all
from accountlens.operators.running import Running, Span, aggregate_as_of
from accountlens.plans.accounts import deduplicate_accounts, with_owner
from accountlens.plans.billing import PLAN_AND_STATE, latest_changes
from accountlens.sources.schemas import CUSTOMER_CHANGES, CUSTOMERS, SUBSCRIPTIONS
from accountlens.sources.scratch import Scratch, materialize
from accountlens.sources.tables import KeyedTable, Table
from accountlens.streaming.feeds import BATCHES, Feed, months_within

ALERT_COLUMNS = (
    "change_id",
    "account_id",
    "customer_id",
    "changed_at",
    "user_name",
    "mrr",
)
REACTIVATION_WINDOW = timedelta(days=31)


def stream_churn_alerts(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    batches: int = BATCHES,
    rules: CohortRules = DEFAULT_RULES,
) -> DataFrame:
    """Alert each affected account's owner once for every change that puts a covered plan in the churned state.

    A change with no matching account still produces one alert, with null account columns.
    """
    feed = Feed(spark, source, output, "churn_alerts")
    alerts_table = Table(spark, f"{feed.folder}/alerts")
    account_customers = feed.extracts[SUBSCRIPTIONS].select(
        "account_id", F.col("account_code").alias("customer_id")
    )
    owners = with_owner(deduplicate_accounts(feed.extracts), feed.extracts).select(
        "account_id", "user_name", "mrr"
    )
    recipients = materialize(
        skew_join(account_customers.dropna().distinct(), owners, "account_id", "inner")
    )

    def append_alerts(changes: DataFrame, batch_id: int) -> None:
        # Unlike an outer join, an inner join can broadcast a small batch and split a skewed customer_id across tasks.
        matched = skew_join(recipients, changes, "customer_id", "inner")
        unmatched = changes.join(
            matched.select("change_id").distinct(), "change_id", "left_anti"
        )
        alerts_table.append(
            union_all([matched, unmatched]).select(*ALERT_COLUMNS), batch_id
        )

    should_alert = ~F.col("is_deleted") & is_churned() & is_on_covered_plan(rules)
    churn_events = (
        feed.stream(CUSTOMER_CHANGES, batches)
        .filter(should_alert)
        .select("change_id", "customer_id", "changed_at")
    )
    feed.run(churn_events.dropDuplicates(["change_id"]), append_alerts)
    return alerts_table.read()


def stream_plan_state_counts(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Incrementally maintain billing customer counts by plan and state.

    The state store holds each customer's latest change, so an older change that arrives late has no effect. Each batch
    decrements the counts for its customers' previous plan and state and increments the counts for their current ones.
    """
    feed = Feed(spark, source, output, "plan_state_counts")
    counts_table = Table(spark, f"{feed.folder}/counts")
    customers_table = KeyedTable(spark, f"{feed.folder}/customers", ["customer_id"])

    def to_count_deltas(customers: DataFrame, delta: int) -> DataFrame:
        return customers.select(*PLAN_AND_STATE, F.lit(delta).alias("customers"))

    def sum_counts(*dfs: DataFrame) -> DataFrame:
        totals = (
            union_all(dfs)
            .groupBy(*PLAN_AND_STATE)
            .agg(F.sum("customers").alias("customers"))
        )
        return totals.filter(F.col("customers") > 0)

    def apply_changes(changes: DataFrame, batch_id: int) -> None:
        previous_rows = customers_table.read_keys(changes)
        current_rows = changes.filter(~F.col("is_deleted"))
        # Commit the counts first, so a replay that has to recompute them can still read the previous customer rows.
        counts_table.replace(
            sum_counts(
                counts_table.read(),
                to_count_deltas(previous_rows, -1),
                to_count_deltas(current_rows, 1),
            ),
            batch_id + 1,
        )
        customers_table.upsert(
            changes.select(
                "customer_id",
                *PLAN_AND_STATE,
                F.col("is_deleted").alias(REMOVED_COLUMN),
            ),
            batch_id + 1,
        )

    customers_table.replace(feed.extracts[CUSTOMERS].distinct(), 0)
    counts_table.replace(sum_counts(to_count_deltas(customers_table.read(), 1)), 0)
    feed.run(latest_changes(feed.stream(CUSTOMER_CHANGES, batches)), apply_changes)
    return counts_table.read()


def stream_reactivations(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Match each cancellation to the customer's first reactivation within 31 days, to separate lapses from real churn.

    Events can arrive out of order, so both types are stored. A stream-stream join would pair each of a customer's
    cancellations with every reactivation, so each batch instead runs an as-of lookup over the time range it can affect.
    """
    feed = Feed(spark, source, output, "reactivations")
    events_table = KeyedTable(
        spark,
        f"{feed.folder}/cancellations_and_returns",
        ["change_id"],
        partition_by=["month"],
    )

    def upsert_matches(changes: DataFrame, batch_id: int) -> None:
        candidates = changes.distinct()
        if events_table.exists():
            months = months_within(changes, "changed_at", REACTIVATION_WINDOW)
            candidates = _union_nearby_changes(
                changes,
                events_table.read().filter(F.col("month").isin(months)).drop("month"),
            )
        with Scratch(spark) as scratch:
            events_table.upsert(
                _match_reactivations(scratch.store(candidates)).withColumn(
                    "month", month_number("changed_at")
                ),
                batch_id,
            )

    event_stream = (
        feed.stream(CUSTOMER_CHANGES, batches)
        .filter(~F.col("is_deleted") & (is_churned() | is_paying()))
        .select(
            "change_id",
            "customer_id",
            "changed_at",
            is_paying().alias("is_return"),
            F.lit(None)
            .cast("struct<changed_at timestamp_ntz, change_id bigint>")
            .alias("first_return"),
            F.lit(True).alias("is_new"),
        )
    )
    feed.run(event_stream, upsert_matches)
    return (
        events_table.read()
        .filter(~F.col("is_return"))
        .select(
            "change_id",
            "customer_id",
            F.col("changed_at").alias("cancelled_at"),
            F.col("first_return.change_id").alias("return_change_id"),
            F.col("first_return.changed_at").alias("returned_at"),
        )
    )


def _union_nearby_changes(changes: DataFrame, stored_changes: DataFrame) -> DataFrame:
    """Union new changes with stored ones in reactivation range, keeping the stored row for a duplicate ``change_id``."""
    time_bounds = changes.groupBy("customer_id").agg(
        (F.min("changed_at") - REACTIVATION_WINDOW).alias("earliest"),
        (F.max("changed_at") + REACTIVATION_WINDOW).alias("latest"),
    )
    is_in_range = F.col("changed_at").between(F.col("earliest"), F.col("latest"))
    stored_in_range = (
        skew_join(stored_changes, time_bounds, "customer_id", "inner")
        .filter(is_in_range)
        .select(*stored_changes.columns)
    )
    combined = (
        stored_in_range.withColumn("is_new", F.lit(False))
        .unionByName(changes)
        .withColumn("is_stored", ~F.col("is_new"))
    )
    return get_latest_per_key(combined, ["change_id"], ["is_stored"]).drop("is_stored")


def _match_reactivations(changes: DataFrame) -> DataFrame:
    """Match cancellations to their first reactivation, returning new rows and stored rows whose match changed."""
    next_reactivation = Running(F.min, F.struct("changed_at", "change_id"), Span.AFTER)
    is_reactivation = F.col("is_return")
    matches = aggregate_as_of(
        changes.filter(~is_reactivation),
        changes.filter(is_reactivation),
        "customer_id",
        "changed_at",
        found=next_reactivation,
    )
    is_within_window = ~is_reactivation & (
        F.col("found.changed_at") <= F.col("changed_at") + REACTIVATION_WINDOW
    )
    first_reactivation = F.least(
        "first_return", F.when(is_within_window, F.col("found"))
    )
    return (
        skew_join(changes, matches, ["customer_id", "changed_at"])
        .filter(F.col("is_new") | ~first_reactivation.eqNullSafe(F.col("first_return")))
        .withColumn("first_return", first_reactivation)
        .drop("found", "is_new")
    )
