"""Graph of accounts linked by a shared code: an account number, a billing code or a subscription's account code.

Accounts that share a code connect to a single hub rather than pairwise, so edges grow linearly with account-code pairs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.functions.numbers import sum_amounts
from accountlens.operators.graphs import connected_components, find_nearest_sources
from accountlens.operators.joins import skew_join
from accountlens.plans.accounts import billed_accounts, deduplicate_accounts
from accountlens.sources.extracts import Extracts
from accountlens.sources.schemas import ACCOUNTS, SUBSCRIPTIONS
from accountlens.sources.scratch import materialize

# Prefixes prevent ID collisions between account nodes and code nodes in the same graph.
ACCOUNT_NODE_PREFIX = "a"
CODE_NODE_PREFIX = "c"


def account_identity_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group accounts that are transitively linked by shared codes, so that each customer can be counted once."""
    extracts = Extracts(spark, source)
    edges_df = find_shared_codes(extracts).select(
        F.col("account_id").alias("node"), F.col("first_holder").alias("neighbour")
    )
    members_df = materialize(
        deduplicate_accounts(extracts)
        .join(
            connected_components(edges_df).toDF("account_id", "component"),
            "account_id",
            "left",
        )
        .select(
            "account_id",
            "mrr",
            F.coalesce("component", "account_id").alias("component"),
        )
    )
    groups_df = members_df.groupBy("component").agg(
        F.min("account_id").alias("group_id"),
        F.count("*").alias("group_size"),
        sum_amounts(F.col("mrr")).alias("group_mrr"),
    )
    return skew_join(members_df, groups_df, "component").drop("mrr", "component")


def churn_exposure_hops(spark: SparkSession, source: str) -> DataFrame:
    """Find the nearest churned account and its hop count for each active account connected to one by shared codes."""
    extracts = Extracts(spark, source)

    def build_node_id(prefix: str, column: str) -> Column:
        return F.concat(F.lit(prefix), column)

    # Edge lengths are in half hops: two accounts sharing a code connect directly, and more connect via a code node.
    is_pair = F.col("holders") == 2
    edges_df = (
        find_shared_codes(extracts)
        .filter(~is_pair | (F.col("account_id") != F.col("first_holder")))
        .select(
            build_node_id(ACCOUNT_NODE_PREFIX, "account_id").alias("node"),
            F.when(is_pair, build_node_id(ACCOUNT_NODE_PREFIX, "first_holder"))
            .otherwise(build_node_id(CODE_NODE_PREFIX, "code"))
            .alias("neighbour"),
            F.when(is_pair, 2).otherwise(1).alias("length"),
        )
        .distinct()
    )
    accounts_df = materialize(billed_accounts(extracts).select("account_id", "churned"))
    accounts_df = accounts_df.withColumn(
        "node", build_node_id(ACCOUNT_NODE_PREFIX, "account_id")
    )
    return (
        accounts_df.filter(~F.col("churned"))
        .join(find_nearest_sources(edges_df, accounts_df.filter("churned")), "node")
        .select(
            "account_id",
            (F.col("distance") / 2).cast("int").alias("hops"),
            F.substr("source", F.lit(len(ACCOUNT_NODE_PREFIX) + 1)).alias(
                "nearest_churned_id"
            ),
        )
    )


def find_shared_codes(extracts: Extracts) -> DataFrame:
    """Return one row per ``account_id`` and shared ``code``.

    ``holders`` is the number of accounts with that code, and ``first_holder`` is their minimum account ID.
    """
    accounts_df = extracts[ACCOUNTS]
    account_codes_df = accounts_df.select(
        "account_id",
        F.explode(F.array("account_number", "recurly_account_code")).alias("code"),
    )
    subscriptions_df = skew_join(
        extracts[SUBSCRIPTIONS],
        accounts_df.select("account_id").distinct(),
        "account_id",
        "left_semi",
    )
    all_codes_df = account_codes_df.union(
        subscriptions_df.select("account_id", "account_code")
    )
    deduplicated_df = materialize(all_codes_df.filter(F.col("code") != "").distinct())
    code_stats_df = deduplicated_df.groupBy("code").agg(
        F.count("*").alias("holders"), F.min("account_id").alias("first_holder")
    )
    return skew_join(
        deduplicated_df, code_stats_df.filter(F.col("holders") > 1), "code", "inner"
    )
