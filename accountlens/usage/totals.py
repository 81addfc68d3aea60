"""All-time usage metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.functions.predicates import is_web_project
from accountlens.operators.percentiles import exact_percentiles
from accountlens.operators.running import Running, Span, with_position
from accountlens.plans.accounts import deduplicate_accounts
from accountlens.plans.experiments import FLAGS, count_experiments_by_number, with_usage
from accountlens.sources.extracts import Extracts
from accountlens.sources.schemas import PROJECTS

SCRIPT_OPTIONS = ("include_jquery", "include_geotargeting")
SIZE_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def account_usage_distinct(spark: SparkSession, source: str) -> DataFrame:
    """Count distinct web projects and started experiments per account, without the duplicate counting in the reports."""
    extracts = Extracts(spark, source)
    return with_usage(deduplicate_accounts(extracts), extracts).select(
        "account_id",
        F.col("projects").alias("web_projects"),
        "experiments",
        *(F.col(flag).alias(f"{flag}_experiments") for flag in FLAGS),
        "first_created",
        "last_created",
    )


def usage_concentration(spark: SparkSession, source: str) -> DataFrame:
    """Rank account numbers by experiment count and compute the cumulative share to measure usage concentration."""
    experiment_count = F.col("experiments")
    ranked = with_position(
        count_experiments_by_number(Extracts(spark, source)).select(
            "account_number", experiment_count
        ),
        [],
        [-experiment_count, F.col("account_number")],
        cumulative_experiments=Running(F.sum, experiment_count, Span.THROUGH),
        total=Running(F.sum, experiment_count, Span.WHOLE),
    )
    return ranked.withColumn(
        "cumulative_share", F.col("cumulative_experiments") / F.col("total")
    ).drop("total")


def snippet_size_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact percentiles of web projects' JavaScript snippet sizes for each combination of script options."""
    web_projects = Extracts(spark, source)[PROJECTS].filter(is_web_project())
    snippets = web_projects.select(
        "account_id", *SCRIPT_OPTIONS, "js_file_size"
    ).distinct()
    percentiles = exact_percentiles(
        snippets, SCRIPT_OPTIONS, "js_file_size", SIZE_PERCENTILES
    )
    return percentiles.withColumnsRenamed({"count": "snippets", "max": "max_js_size"})
