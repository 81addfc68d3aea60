"""Change data capture (CDC) from the billing feed into the customer dimension."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountlens.functions.dates import time_slot
from accountlens.operators.changes import get_latest_per_key
from accountlens.operators.joins import skew_join
from accountlens.operators.running import Running, Span, with_running_aggregates
from accountlens.operators.skew import apply_with_skew_split
from accountlens.sources.scratch import materialize

PLAN_AND_STATE = ("current_subscription_id", "current_subscription_state_id")
# Changes can arrive out of order. They are applied in event-time order, with the change ID as the tiebreaker.
CHANGE_ORDER = ("changed_at", "change_id")


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each customer, including deletes. Also supports streaming DataFrames."""
    return get_latest_per_key(
        changes.drop("received_at"), ["customer_id"], CHANGE_ORDER
    )


def apply_customer_changes(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply each customer's latest change to the customer dimension as an upsert or delete."""
    latest = latest_changes(changes)
    unchanged = skew_join(customers, latest, "customer_id", "left_anti")
    return unchanged.unionByName(
        latest.filter(~F.col("is_deleted")).select(*customers.columns)
    )


def build_scd2_history(changes: DataFrame, value: Column) -> DataFrame:
    """Build SCD Type 2 history with one row per run of a customer's consecutive changes with the same ``value``.

    Each row has a ``version`` number and is valid from ``valid_from`` to ``valid_to``, when ``next_value`` takes effect.
    A null value closes the current version without opening a new one. Only the last change per timestamp is used.
    """
    return apply_with_skew_split(
        changes.select("customer_id", *CHANGE_ORDER, value.alias("value")),
        "customer_id",
        _build_versions,
    )


def _build_versions(changes: DataFrame, hot: bool) -> DataFrame:
    deduplicated = get_latest_per_key(
        changes, ["customer_id", "changed_at"], ["change_id"]
    ).drop("change_id")
    window_args = (
        ["customer_id"],
        ["changed_at"],
        time_slot("changed_at") if hot else None,
    )
    value = F.col("value")
    change = F.struct("changed_at", "value")
    with_previous = with_running_aggregates(
        deduplicated, *window_args, previous=Running(F.max, change, Span.BEFORE)
    )
    transitions = with_previous.filter(~value.eqNullSafe(F.col("previous.value"))).drop(
        "previous"
    )
    versions = with_running_aggregates(
        materialize(transitions) if hot else transitions,
        *window_args,
        keep=value.isNotNull(),
        version=Running(F.sum, value.isNotNull().cast("int"), Span.THROUGH),
        following=Running(F.min, change, Span.AFTER),
    )
    return versions.select(
        "customer_id",
        "version",
        value,
        F.col("changed_at").alias("valid_from"),
        F.col("following.changed_at").alias("valid_to"),
        F.col("following.value").alias("next_value"),
    )
