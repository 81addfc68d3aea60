"""Approximate distinct project counts per period, using theta sketches.

A theta sketch retains the smallest hashes of its input. Sketches support union and intersection, and the result of
a union does not depend on row order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.functions.dates import period_start
from accountlens.operators.skew import merge_salt
from accountlens.plans.experiments import select_started_experiments
from accountlens.sources.extracts import Extracts
from accountlens.sources.schemas import EXPERIMENTS
from accountlens.sources.scratch import materialize, output_folder
from accountlens.sources.tables import Table

# 2 ** 14 hashes: exact up to 16,384 projects, with a standard error of 0.8% above that.
LOG_SKETCH_SIZE = 14
GRAINS = ("month", "quarter", "year")


def get_sketches_table(spark: SparkSession, output: str) -> Table:
    """Return the table that stores one ``sketch`` of active projects per ``month``."""
    return Table(spark, f"{output}/monthly_project_sketches")


def approx_active_projects(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Estimate the number of distinct projects that started an experiment in each month, quarter and year.

    Stores one sketch per month and rolls those up to each grain without rescanning the experiments.
    """
    table = get_sketches_table(spark, output_folder(spark, output))
    table.replace(build_monthly_sketches(Extracts(spark, source)))
    periods = F.array(
        *(F.struct(F.lit(grain), period_start("month", grain)) for grain in GRAINS)
    )
    return (
        table.read()
        .select(F.inline(periods).alias("grain", "period_start"), "sketch")
        .groupBy("grain", "period_start")
        .agg(
            F.theta_sketch_estimate(F.theta_union_agg("sketch", LOG_SKETCH_SIZE)).alias(
                "projects"
            )
        )
    )


def approx_project_retention(spark: SparkSession, source: str) -> DataFrame:
    """Estimate, for each quarter and each later quarter, how many projects started experiments in both.

    Intersects quarterly sketches instead of self-joining projects, so the join size depends only on the date range.
    """
    quarterly_sketches_df = materialize(
        build_monthly_sketches(Extracts(spark, source))
        .groupBy(period_start("month", "quarter").alias("quarter"))
        .agg(F.theta_union_agg("sketch", LOG_SKETCH_SIZE).alias("sketch"))
    )
    quarter_pairs_df = (
        quarterly_sketches_df.agg(F.collect_list("quarter").alias("calendar"))
        .select(F.explode("calendar").alias("first_quarter"), "calendar")
        .select("first_quarter", F.explode("calendar").alias("later_quarter"))
        .filter(F.col("first_quarter") < F.col("later_quarter"))
    )
    return (
        quarter_pairs_df.join(
            quarterly_sketches_df.toDF("first_quarter", "first"), "first_quarter"
        )
        .join(quarterly_sketches_df.toDF("later_quarter", "later"), "later_quarter")
        .select(
            "first_quarter",
            "later_quarter",
            F.theta_sketch_estimate("first").alias("first_projects"),
            F.theta_sketch_estimate(F.theta_intersection("first", "later")).alias(
                "retained_projects"
            ),
        )
    )


def build_monthly_sketches(extracts: Extracts) -> DataFrame:
    """Build a theta ``sketch`` of the projects that started an experiment in each ``month``."""
    return (
        select_started_experiments(extracts[EXPERIMENTS])
        .filter(F.col("created").isNotNull())
        .groupBy(period_start("created", "month").alias("month"), merge_salt())
        .agg(F.theta_sketch_agg("project_id", LOG_SKETCH_SIZE).alias("sketch"))
        .groupBy("month")
        .agg(F.theta_union_agg("sketch", LOG_SKETCH_SIZE).alias("sketch"))
    )
