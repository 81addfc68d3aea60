"""Comparisons between churned and active accounts."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.functions.numbers import magnitude_band
from accountlens.functions.predicates import FEATURES
from accountlens.operators.joins import skew_join
from accountlens.operators.running import Running, Span, with_running_aggregates
from accountlens.plans.accounts import billed_accounts
from accountlens.plans.experiments import with_usage
from accountlens.sources.extracts import Extracts
from accountlens.sources.scratch import materialize

MATCH_KEYS = ("region", "industry_id")


def churn_usage_contrast(spark: SparkSession, source: str) -> DataFrame:
    """Compare churned and active accounts using Welch's t-test on ln(1 + count) of each usage metric."""
    extracts = Extracts(spark, source)

    def sample_stddev(values: Column) -> Column:
        # Force exactly 0 for constant values, since merging partial aggregates introduces floating-point error.
        return F.stddev_samp(values) * (F.min(values) < F.max(values)).cast("int")

    def compute_t_test(feature: str) -> Column:
        active, churned = (
            F.when(F.col("churned") == outcome, F.log1p(feature))
            for outcome in (False, True)
        )
        standard_error = F.sqrt(
            sum(
                sample_stddev(group) ** 2 / F.count(group)
                for group in (active, churned)
            )
        )
        return F.struct(
            F.lit(feature).alias("feature"),
            F.avg(active).alias("active_mean"),
            F.avg(churned).alias("churned_mean"),
            sample_stddev(active).alias("active_sd"),
            sample_stddev(churned).alias("churned_sd"),
            F.try_divide(F.avg(churned) - F.avg(active), standard_error).alias(
                "t_value"
            ),
        )

    contrasts = F.array(
        *map(compute_t_test, ("projects", "experiments", *FEATURES))
    ).alias("contrasts")
    return (
        with_usage(billed_accounts(extracts), extracts)
        .agg(contrasts)
        .select(F.inline("contrasts"))
    )


def feature_set_churn_lift(spark: SparkSession, source: str) -> DataFrame:
    """Compute the lift for each combination of product features: its users' churn rate divided by the overall rate."""
    extracts = Extracts(spark, source)
    feature_sets = [
        features
        for size in range(1, len(FEATURES) + 1)
        for features in combinations(sorted(FEATURES), size)
    ]

    def count_accounts(features: tuple[str, ...]) -> Column:
        uses_all = F.least(F.lit(1), *features) > 0
        return F.struct(
            F.lit("+".join(features)).alias("features"),
            F.count_if(uses_all).alias("accounts"),
            F.count_if(uses_all & F.col("churned")).alias("churned_accounts"),
        )

    overall_rate = F.avg(F.col("churned").cast("int")).alias("overall_rate")
    return (
        with_usage(billed_accounts(extracts), extracts)
        .agg(F.array(*map(count_accounts, feature_sets)).alias("sets"), overall_rate)
        .select(F.inline("sets"), "overall_rate")
        .filter(F.col("accounts") > 0)
        .withColumn(
            "lift",
            F.try_divide(F.col("churned_accounts") / F.col("accounts"), "overall_rate"),
        )
        .drop("overall_rate")
    )


def matched_controls(spark: SparkSession, source: str) -> DataFrame:
    """Match each churned account to the active account with the nearest MRR in the same region and industry.

    Only the closest active MRR values below and above are candidates, so running aggregates over each segment's
    distinct MRR values avoid a pairwise comparison. Ties are broken by the smallest account id.
    """
    accounts = materialize(
        billed_accounts(Extracts(spark, source)).select(
            "account_id", *MATCH_KEYS, "mrr", "churned"
        )
    )
    mrr = F.col("mrr")
    distinct_mrr = (
        accounts.filter(mrr.isNotNull())
        .groupBy(*MATCH_KEYS, "mrr")
        .agg(
            F.min(F.when(~F.col("churned"), F.col("account_id"))).alias("id"),
            F.bool_or("churned").alias("wanted"),
        )
    )
    candidate = F.when(F.col("id").isNotNull(), F.struct(mrr, "id"))
    neighbours = with_running_aggregates(
        distinct_mrr,
        MATCH_KEYS,
        ["mrr"],
        magnitude_band(mrr),
        keep=F.col("wanted"),
        below=Running(F.max, candidate, Span.THROUGH),
        above=Running(F.min, candidate, Span.ONWARD),
    )

    def with_distance(neighbour: Column) -> Column:
        distance = F.abs(neighbour["mrr"] - mrr).alias("gap")
        return F.when(
            neighbour.isNotNull(),
            F.struct(
                distance,
                neighbour["id"].alias("control_id"),
                neighbour["mrr"].alias("control_mrr"),
            ),
        )

    nearest = F.least(
        with_distance(F.col("below")), with_distance(F.col("above"))
    ).alias("nearest")
    matched = skew_join(
        accounts.filter("churned"),
        neighbours.select(*MATCH_KEYS, mrr, nearest),
        [*MATCH_KEYS, "mrr"],
    )
    return matched.select(
        "account_id", "mrr", "nearest.control_id", "nearest.control_mrr"
    )
