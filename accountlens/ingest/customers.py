"""Jobs that apply the billing change feed (CDC) to the current customer dimension and its SCD Type 2 history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.operators.changes import (
    to_upserts,
    diff_snapshots,
    filter_new_or_updated,
)
from accountlens.operators.joins import skew_join, with_columns_of
from accountlens.plans.billing import (
    CHANGE_ORDER,
    PLAN_AND_STATE,
    latest_changes,
    build_scd2_history,
)
from accountlens.sources.extracts import Extracts
from accountlens.sources.schemas import CUSTOMER_CHANGES, CUSTOMERS
from accountlens.sources.scratch import materialize, output_folder
from accountlens.sources.tables import KeyedTable, Table


def get_customers_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the customer dimension table with the change feed applied. Soft deletes are flagged ``is_deleted``."""
    return KeyedTable(spark, f"{output}/customers", ["customer_id"])


def get_customer_history_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the SCD Type 2 table of each customer's plan and state."""
    return KeyedTable(spark, f"{output}/customer_history", ["customer_id", "version"])


def customer_upsert(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Upsert the billing change feed into a copy of the customer dimension and return the current customers.

    Each stored row, including tombstones, records its last applied change and is replaced only by a newer one.
    Late-arriving changes therefore cannot overwrite or restore a customer, and batches can be replayed or applied
    out of order.
    """
    extracts = Extracts(spark, source)
    table = get_customers_table(spark, output_folder(spark, output))
    latest_df = materialize(latest_changes(extracts[CUSTOMER_CHANGES]))
    if not table.exists():
        snapshot_df = (
            extracts[CUSTOMERS].distinct().withColumn("is_deleted", F.lit(False))
        )
        table.replace(with_columns_of(snapshot_df, latest_df))
    applied_df = (
        table.read_keys(latest_df).select("customer_id", *CHANGE_ORDER).dropna()
    )
    table.upsert(filter_new_or_updated(latest_df, applied_df, table.keys, CHANGE_ORDER))
    return (
        table.read()
        .filter(~F.col("is_deleted"))
        .select("customer_id", *PLAN_AND_STATE, "change_id", "changed_at")
    )


def customer_history(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Update and return the SCD Type 2 history of each billing customer's plan and state.

    Late-arriving changes cannot be applied from the history alone, so all changes are kept in a log. Customers with
    new changes are rebuilt from the log, and only changed periods are written. The log is appended last, so an
    interrupted run reprocesses the same changes on retry.
    """
    output_dir = output_folder(spark, output)
    history_table = get_customer_history_table(spark, output_dir)
    log_table = Table(spark, f"{output_dir}/customer_change_log")
    changes_df = Extracts(spark, source)[CUSTOMER_CHANGES]
    if log_table.exists():
        changes_df = materialize(log_table.missing(changes_df, "change_id"))
        changed_ids_df = changes_df.select("customer_id").distinct()
        logged_df, existing_df = (
            skew_join(table.read(), changed_ids_df, "customer_id", "left_semi")
            for table in (log_table, history_table)
        )
        rebuilt_df = build_validity_periods(logged_df.unionByName(changes_df))
        history_table.upsert(
            to_upserts(
                diff_snapshots(existing_df, rebuilt_df, history_table.keys),
                history_table.keys,
            )
        )
    else:
        history_table.replace(build_validity_periods(changes_df))
    log_table.append(changes_df)
    return history_table.read()


def build_validity_periods(changes_df: DataFrame) -> DataFrame:
    """Collapse each customer's consecutive changes with the same plan and state into one validity period.

    A deletion closes the current period without opening a new one.
    """
    periods_df = build_scd2_history(
        changes_df, F.when(~F.col("is_deleted"), F.struct(*PLAN_AND_STATE))
    )
    is_current = F.col("valid_to").isNull().alias("is_current")
    return periods_df.select(
        "customer_id", "version", "value.*", "valid_from", "valid_to", is_current
    )
