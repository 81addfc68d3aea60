"""Confidence intervals for the churned share of revenue, which is dominated by a few large accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.functions.hashing import hash_uniform, poisson_draw
from accountlens.operators.joins import repartition_evenly
from accountlens.plans.accounts import billed_accounts
from accountlens.sources.extracts import Extracts

REPLICATES = 1000
CONFIDENCE_INTERVAL = {"low": 0.025, "high": 0.975}


def churned_mrr_intervals(spark: SparkSession, source: str) -> DataFrame:
    """Compute the churned share of revenue per region, with a 95% bootstrap confidence interval.

    Uses the Poisson bootstrap (Chamandy et al., "Estimating Uncertainty for Massive Data Streams"). Each replicate
    assigns each account its own hash-derived weight. Weighted revenue is aggregated map-side, so each task shuffles
    only one row per region and replicate.
    """
    # Whole cents sum exactly even as doubles, so the result does not depend on row order.
    mrr_cents = (F.col("mrr") * 100).cast("double")
    accounts_df = (
        billed_accounts(Extracts(spark, source))
        .filter(F.col("mrr") > 0)
        .select(
            "region",
            F.xxhash64("account_id").alias("seed"),
            mrr_cents.alias("revenue"),
            F.when(F.col("churned"), mrr_cents).otherwise(0).alias("lost"),
        )
    )
    is_original_sample = F.col("replicate") == 0
    weight = F.col("weight")
    replicates_df = (
        repartition_evenly(accounts_df)
        .withColumn("replicate", F.explode(F.sequence(F.lit(0), F.lit(REPLICATES))))
        .withColumn("chance", hash_uniform("seed", "replicate"))
        .withColumn(
            "weight",
            F.when(is_original_sample, 1).otherwise(poisson_draw(F.col("chance"))),
        )
        .groupBy("region", "replicate")
        .agg(
            F.count("*").alias("accounts"),
            F.try_divide(
                F.sum(weight * F.col("lost")), F.sum(weight * F.col("revenue"))
            ).alias("share"),
        )
    )
    resampled_share = F.when(~is_original_sample, F.col("share"))
    return replicates_df.groupBy("region").agg(
        F.max("accounts").alias("accounts"),
        F.max(F.when(is_original_sample, F.col("share"))).alias("churned_share"),
        *(
            F.percentile(resampled_share, quantile).alias(name)
            for name, quantile in CONFIDENCE_INTERVAL.items()
        ),
    )
