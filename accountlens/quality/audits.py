"""Column profiling, duplicate key detection and change feed latency for the extracts."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accountlens.functions.dates import whole_days
from accountlens.functions.hashing import row_fingerprint
from accountlens.functions.numbers import sum_where
from accountlens.operators.joins import union_all
from accountlens.sources.extracts import Extracts
from accountlens.sources.literals import create_small_dataframe
from accountlens.sources.schemas import (
    ACCOUNTS,
    COLUMNS,
    CUSTOMER_CHANGES,
    CUSTOMERS,
    EXPERIMENTS,
    PROJECTS,
    REPORT_TABLES,
    SUBSCRIPTIONS,
)

# The expected primary key of each table.
KEYS = {
    ACCOUNTS: "account_id",
    SUBSCRIPTIONS: "subscription_id",
    CUSTOMERS: "customer_id",
    PROJECTS: "account_id",
    EXPERIMENTS: "experiment_id",
}


def source_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return row, null, blank and exact distinct counts for every column of the report's extracts.

    A string is blank if it is empty, only spaces, or the literal ``null``. Fails if a table or column is missing or
    a column has the wrong type.
    """
    extracts = Extracts(spark, source).check()
    columns = [(table, column) for table in REPORT_TABLES for column in COLUMNS[table]]
    dfs_by_type = defaultdict(list)
    for index, (table, column) in enumerate(columns):
        values_df = extracts[table].select(
            F.lit(index).alias("place"), F.col(column).alias("value")
        )
        dfs_by_type[COLUMNS[table][column]].append(values_df)

    indexed_columns = [(index, *names) for index, names in enumerate(columns)]
    return (
        create_small_dataframe(
            spark, indexed_columns, "place int, table_name string, column_name string"
        )
        .join(
            union_all(_profile_columns(union_all(dfs)) for dfs in dfs_by_type.values()),
            "place",
            "left",
        )
        .fillna(0)
        .drop("place")
    )


def source_key_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate keys and report whether their rows are exact duplicates or conflicting versions."""
    extracts = Extracts(spark, source)
    return union_all(
        _find_duplicate_keys(extracts[table], table, key) for table, key in KEYS.items()
    )


def change_feed_lateness(spark: SparkSession, source: str) -> DataFrame:
    """Count billing changes by arrival delay in whole days, to show how long figures take to become final."""
    cumulative_window = Window.orderBy("days_late")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    change_count = F.count_distinct("change_id")
    return (
        Extracts(spark, source)[CUSTOMER_CHANGES]
        .groupBy(whole_days("changed_at", "received_at").alias("days_late"))
        .agg(
            change_count.alias("changes"),
            (F.count("*") - change_count).alias("redeliveries"),
        )
        # Unpartitioned windows are safe here: there is one row per day of delay, regardless of input size.
        .withColumn(
            "share_arrived",
            F.sum("changes").over(cumulative_window)
            / F.sum("changes").over(total_window),
        )
    )


def _profile_columns(df: DataFrame) -> DataFrame:
    """Compute counts per column index (``place``). Same-typed columns share a shuffle of one narrow row per value."""
    value = F.col("value")
    is_blank = (
        (F.trim(value) == "") | (value == "null")
        if dict(df.dtypes)["value"] == "string"
        else F.lit(False)
    )
    return (
        df.groupBy("place", value)
        .count()
        .groupBy("place")
        .agg(
            F.sum("count").alias("row_count"),
            sum_where(value.isNull(), "count").alias("null_count"),
            sum_where(is_blank, "count").alias("blank_count"),
            F.count(value).alias("distinct_count"),
        )
    )


def _find_duplicate_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    """Count rows and versions per duplicate key, comparing fingerprints to avoid shuffling wide rows."""
    versions = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key, *row_fingerprint(*df.columns))
        .count()
    )
    return (
        versions.groupBy(key)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("version_count"))
        .filter(F.col("row_count") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.col(key).cast("string").alias("key_value"),
            "row_count",
            "version_count",
            (F.col("version_count") > 1).alias("conflicting"),
        )
    )
