"""Referential integrity checks for orphan rows, which have no parent and are silently dropped by the reports' joins."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.operators.joins import skew_join, union_all
from accountlens.plans.accounts import normalize_accounts
from accountlens.sources.extracts import Extracts
from accountlens.sources.literals import create_small_dataframe
from accountlens.sources.schemas import (
    ACCOUNTS,
    COLUMNS,
    CUSTOMERS,
    EXPERIMENTS,
    INDUSTRIES,
    OPPORTUNITIES,
    PLANS,
    PROJECTS,
    SUBSCRIPTIONS,
    TEAM_MEMBERS,
    USERS,
)
from accountlens.sources.scratch import materialize, output_folder
from accountlens.sources.tables import Table


class ForeignKey(NamedTuple):
    """A child column whose values should all exist in a column of the parent table."""

    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


FOREIGN_KEYS = (
    ForeignKey(ACCOUNTS, "owner_id", USERS, "user_id"),
    ForeignKey(ACCOUNTS, "industry_id", INDUSTRIES, "industry_id"),
    ForeignKey(TEAM_MEMBERS, "account_id", ACCOUNTS, "account_id"),
    ForeignKey(TEAM_MEMBERS, "user_id", USERS, "user_id"),
    ForeignKey(SUBSCRIPTIONS, "account_id", ACCOUNTS, "account_id"),
    ForeignKey(SUBSCRIPTIONS, "account_code", CUSTOMERS, "customer_id"),
    ForeignKey(CUSTOMERS, "current_subscription_id", PLANS, "subscription_id"),
    ForeignKey(OPPORTUNITIES, "account_id", ACCOUNTS, "account_id"),
    ForeignKey(PROJECTS, "admin_account_id", ACCOUNTS, "account_number"),
    ForeignKey(EXPERIMENTS, "account_id", PROJECTS, "account_id"),
)


def source_reference_audit(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Count the orphan rows for each of ``FOREIGN_KEYS`` and write them to a quarantine table for repair.

    Only key counts are shuffled to find the orphaned keys. Full rows are then fetched for those keys alone.
    """
    extracts = Extracts(spark, source)
    child_counts = materialize(_count_child_rows(extracts))
    orphans = union_all(
        _find_orphans(extracts, fk, child_counts) for fk in FOREIGN_KEYS
    )
    _quarantine_table(spark, output_folder(spark, output)).replace(orphans)

    row_count = F.col("rows")
    totals = child_counts.groupBy("link").agg(
        F.sum(row_count).alias("row_count"),
        F.sum(F.when(F.col("is_null"), row_count)).alias("null_rows"),
        F.sum(F.when(F.col("orphan_key").isNotNull(), row_count)).alias("orphan_rows"),
        F.count("orphan_key").alias("orphan_keys"),
    )
    fk_rows = [
        (index, fk.child_table, fk.child_column)
        for index, fk in enumerate(FOREIGN_KEYS)
    ]
    fk_df = create_small_dataframe(
        spark, fk_rows, "link int, child_table string, child_column string"
    )
    return fk_df.join(totals, "link", "left").fillna(0).drop("link")


def read_quarantined_orphans(
    spark: SparkSession, output: str, child_table: str, child_column: str
) -> DataFrame:
    """Read the ``child_table`` rows that the last audit quarantined for an orphaned ``child_column`` value."""
    quarantined_df = _quarantine_table(spark, output).read()
    matches_fk = (F.col("child_table") == child_table) & (
        F.col("child_column") == child_column
    )
    return quarantined_df.filter(matches_fk).select(f"{child_table}.*")


def _quarantine_table(spark: SparkSession, output: str) -> Table:
    """Return the quarantine table, partitioned by foreign key. Each orphan is a struct named after its source table."""
    return Table(
        spark,
        f"{output}/quarantined_orphans",
        partition_by=["child_table", "child_column"],
    )


def _count_child_rows(extracts: Extracts) -> DataFrame:
    """Count child ``rows`` per foreign key: one count per orphaned key, one for nulls and one for all matched rows."""
    parents = {fk.parent_table: extracts[fk.parent_table] for fk in FOREIGN_KEYS} | {
        ACCOUNTS: normalize_accounts(extracts)
    }

    def select_keys(
        df: DataFrame, column: str, fk: ForeignKey, is_parent: bool
    ) -> DataFrame:
        keys = df.select(
            F.lit(FOREIGN_KEYS.index(fk)),
            F.col(column).cast("string"),
            F.lit(is_parent),
        )
        return keys.toDF("link", "key", "is_parent")

    child_keys = [
        select_keys(extracts[fk.child_table], fk.child_column, fk, False)
        for fk in FOREIGN_KEYS
    ]
    parent_keys = [
        select_keys(parents[fk.parent_table], fk.parent_column, fk, True)
        for fk in FOREIGN_KEYS
    ]
    key = F.col("key")
    return (
        union_all(child_keys + parent_keys)
        .groupBy("link", key)
        .agg(
            F.count_if(~F.col("is_parent")).alias("rows"),
            F.bool_or("is_parent").alias("has_parent"),
        )
        .groupBy(
            "link",
            F.when(~F.col("has_parent"), key).alias("orphan_key"),
            key.isNull().alias("is_null"),
        )
        .agg(F.sum("rows").alias("rows"))
    )


def _find_orphans(
    extracts: Extracts, fk: ForeignKey, child_counts: DataFrame
) -> DataFrame:
    table, column = fk.child_table, fk.child_column
    orphan_keys = child_counts.filter(
        (F.col("link") == FOREIGN_KEYS.index(fk)) & F.col("orphan_key").isNotNull()
    )
    typed_keys = orphan_keys.select(
        F.col("orphan_key").try_cast(COLUMNS[table][column]).alias(column)
    )
    return skew_join(extracts[table], typed_keys, column, "left_semi").select(
        F.lit(table).alias("child_table"),
        F.lit(column).alias("child_column"),
        F.struct("*").alias(table),
    )
