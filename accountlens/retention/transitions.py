"""Customer billing state transitions, including churn and reactivation."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.config import STATE_NAMES
from accountlens.functions.dates import timestamp_literal, whole_days
from accountlens.functions.predicates import first_matching_label
from accountlens.operators.joins import union_all
from accountlens.plans.billing import build_scd2_history
from accountlens.sources.extracts import Extracts
from accountlens.sources.schemas import CUSTOMER_CHANGES, CUSTOMERS


def billing_state_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Count the change feed's transitions per pair of billing states, with the mean days spent in the prior state.

    A customer's initial state comes from the customer extract, or is ``conflicting`` if its rows there disagree. The
    time spent in that state is unknown, so the first transition is excluded from the mean. Customers missing from the
    extract start at their first change.
    """
    extracts = Extracts(spark, source)
    sentinel_ts = timestamp_literal(datetime.min)
    state_conditions = {
        name: F.col("current_subscription_state_id") == code
        for code, name in STATE_NAMES.items()
    }
    state = first_matching_label(state_conditions, "unknown")
    resolved_state = F.when(F.min(state) == F.max(state), F.min(state)).otherwise(
        "conflicting"
    )
    initial_states = (
        extracts[CUSTOMERS]
        .groupBy("customer_id")
        .agg(resolved_state.alias("state"), sentinel_ts.alias("changed_at"))
    )
    changes = extracts[CUSTOMER_CHANGES].withColumn(
        "state", F.when(F.col("is_deleted"), "deleted").otherwise(state)
    )
    return (
        build_scd2_history(union_all([initial_states, changes]), F.col("state"))
        .filter(F.col("valid_to").isNotNull())
        .groupBy(
            F.col("value").alias("from_state"), F.col("next_value").alias("to_state")
        )
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("customer_id").alias("customers"),
            F.avg(whole_days(F.nullif("valid_from", sentinel_ts), "valid_to")).alias(
                "mean_days_before"
            ),
        )
    )
