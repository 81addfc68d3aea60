"""Twelve-month revenue retention and lift for paying accounts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accountlens.config import REPORT_MONTH
from accountlens.functions.dates import month_number, month_start
from accountlens.functions.numbers import sum_amounts
from accountlens.operators.joins import skew_join
from accountlens.operators.skew import apply_with_skew_split
from accountlens.plans.accounts import deduplicate_accounts
from accountlens.plans.experiments import (
    get_account_project_pairs,
    count_experiments_by_project,
    select_started_experiments,
)
from accountlens.plans.revenue import future_mrr_map, mrr_in, paid_months
from accountlens.sources.extracts import Extracts
from accountlens.sources.schemas import EXPERIMENTS, REVENUE_ENTRIES

MONTHS_PER_YEAR = 12


def net_revenue_retention(
    spark: SparkSession, source: str, *, last_month: date = REPORT_MONTH
) -> DataFrame:
    """Compute twelve-month net and gross revenue retention for each base month, per cohort and overall.

    ``cohort`` is the accounts' first paid month, and is null in the overall rows. Net retention includes expansion;
    gross retention does not. Base months less than twelve months before ``last_month`` are excluded.
    """
    opening_mrr = F.col("mrr")
    closing_mrr = F.col("closing")
    cohort = F.min("month").over(Window.partitionBy("account_id").orderBy("month"))
    window_columns = {
        "cohort": cohort,
        "closing": mrr_in(
            future_mrr_map(MONTHS_PER_YEAR, MONTHS_PER_YEAR),
            F.col("month") + MONTHS_PER_YEAR,
        ),
    }
    entries = Extracts(spark, source)[REVENUE_ENTRIES]
    # Selecting each month's effective entry and evaluating the windows share a single shuffle by account.
    totals = (
        apply_with_skew_split(
            entries,
            "account_id",
            lambda df, _hot: paid_months(df).withColumns(window_columns),
        )
        .filter(F.col("month") + MONTHS_PER_YEAR <= month_number(F.lit(last_month)))
        .groupingSets([["cohort", "month"], ["month"]], "cohort", "month")
        .agg(
            F.count("*").alias("accounts"),
            F.count_if(closing_mrr == 0).alias("churned_accounts"),
            sum_amounts(opening_mrr).alias("opening_mrr"),
            sum_amounts(
                F.when(closing_mrr > opening_mrr, closing_mrr - opening_mrr)
            ).alias("expansion_mrr"),
            sum_amounts(
                F.when(
                    (closing_mrr > 0) & (closing_mrr < opening_mrr),
                    opening_mrr - closing_mrr,
                )
            ).alias("contraction_mrr"),
            sum_amounts(F.when(closing_mrr == 0, opening_mrr)).alias("churned_mrr"),
            sum_amounts(closing_mrr).alias("closing_mrr"),
        )
    )
    retained_mrr = F.col("closing_mrr") - F.col("expansion_mrr")
    return totals.withColumns(
        {
            "cohort": month_start("cohort"),
            "month": month_start("month"),
            "net_retention": F.col("closing_mrr").cast("double") / F.col("opening_mrr"),
            "gross_retention": retained_mrr.cast("double") / F.col("opening_mrr"),
        }
    ).withColumnRenamed("month", "base_month")


def multivariate_revenue_lift(
    spark: SparkSession, source: str, *, last_month: date = REPORT_MONTH
) -> DataFrame:
    """Estimate revenue lift in the month of an account's first multivariate test and each of the next twelve.

    Each month's adopters are compared with a control group of accounts that had not adopted by the observed month.
    The baseline is the month before adoption, and both groups include only accounts that paid in it. ``expected_mrr``
    applies the control group's growth to the adopters' baseline. No pairwise join is needed: each account contributes
    to the aggregates of the thirteen comparisons for each baseline month.
    """
    extracts = Extracts(spark, source)
    test_counts = count_experiments_by_project(
        select_started_experiments(
            extracts[EXPERIMENTS].filter(F.col("experiment_type") == "multivariate")
        )
    )
    tests_by_account = skew_join(
        get_account_project_pairs(extracts), test_counts, "project_id", "inner"
    ).groupBy("account_number")
    adoptions = tests_by_account.agg(
        month_number(F.min("first_created")).alias("adopted")
    )
    accounts = skew_join(
        deduplicate_accounts(extracts), adoptions, "account_number"
    ).select("account_id", "adopted")

    adoption_month = F.col("adopted")
    start_month = F.col("month") + 1
    observed_month = start_month + F.col("months_since")
    group_conditions = {
        "adopter": adoption_month == start_month,
        "control": adoption_month.isNull() | (adoption_month > observed_month),
    }
    comparisons = (
        paid_months(extracts[REVENUE_ENTRIES])
        .withColumn("following", future_mrr_map(1, MONTHS_PER_YEAR + 1))
        .join(accounts, "account_id")
        .withColumn(
            "months_since", F.explode(F.sequence(F.lit(0), F.lit(MONTHS_PER_YEAR)))
        )
        .withColumn("later", mrr_in("following", observed_month))
        .filter(observed_month <= month_number(F.lit(last_month)))
        .groupBy("month", "months_since")
        .agg(
            F.count_if(group_conditions["adopter"]).alias("adopters"),
            *(
                F.sum(F.when(is_member, F.col(amount_column))).alias(
                    f"{group}_{amount_column}"
                )
                for group, is_member in group_conditions.items()
                for amount_column in ("mrr", "later")
            ),
        )
        .dropna()
    )
    expected_mrr = F.sum(
        F.col("adopter_mrr").cast("double")
        * F.col("control_later")
        / F.col("control_mrr")
    )
    return comparisons.groupBy("months_since").agg(
        F.sum("adopters").alias("adopters"),
        sum_amounts(F.col("adopter_mrr")).alias("base_mrr"),
        sum_amounts(F.col("adopter_later")).alias("actual_mrr"),
        expected_mrr.alias("expected_mrr"),
        F.try_divide(F.sum("adopter_later"), expected_mrr).alias("lift"),
    )
