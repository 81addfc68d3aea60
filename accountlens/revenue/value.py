"""Two-year revenue forecast for each paying account."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.functions.dates import timestamp_literal, month_number, month_start
from accountlens.functions.numbers import sum_amounts
from accountlens.operators.joins import skew_join
from accountlens.plans.accounts import deduplicate_accounts
from accountlens.plans.experiments import count_monthly_experiments
from accountlens.plans.revenue import paid_months
from accountlens.sources.extracts import Extracts
from accountlens.sources.schemas import REVENUE_ENTRIES
from accountlens.sources.scratch import materialize

CUTOFF = date(2023, 7, 1)
HORIZON_MONTHS = 24
GROWTH_MONTHS = (1, 3, 12)
USAGE_MONTHS = (3, 12, 24)
RIDGE_PENALTY = 0.02
# Cap the training label, because an entry recorded far too low inflates the account's apparent growth.
MAX_TRAINING_FACTOR = 4.0


def customer_value_forecast(
    spark: SparkSession, source: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Return the 24-month ``forecast`` and ``actual`` revenue for each account that is paying at ``cutoff``.

    The cutoff is truncated to the start of its month. A ridge regression on size, tenure, recent growth and usage
    predicts a factor that adjusts the baseline (24 times the current ``mrr``) for churn and growth. It is trained on
    account snapshots from 24 months earlier, excluding data recorded or created on or after the cutoff to prevent
    leakage. Without training data, the factor is 1.
    """
    extracts = Extracts(spark, source)
    cutoff = timestamp_literal(cutoff.replace(day=1))
    entries = extracts[REVENUE_ENTRIES]
    cutoff_month = month_number(cutoff)
    accounts = deduplicate_accounts(extracts).select("account_id", "account_number")
    usage = materialize(count_monthly_experiments(extracts, F.col("created") < cutoff))

    def build_dataset(start_month: Column, outcome_entries: DataFrame) -> DataFrame:
        mrr_history = paid_months(
            entries.filter(
                F.col("recorded_at") < month_start(start_month).cast("timestamp_ntz")
            )
        )
        horizon_mrr = paid_months(outcome_entries).filter(
            F.col("month").between(start_month, start_month + HORIZON_MONTHS - 1)
        )
        actuals = horizon_mrr.groupBy("account_id").agg(
            sum_amounts(F.col("mrr")).alias("actual")
        )
        return (
            _build_features(mrr_history, accounts, usage, start_month)
            .join(actuals, "account_id", "left")
            .fillna(0, "actual")
        )

    baseline_revenue = F.col("mrr").cast("double") * HORIZON_MONTHS
    label = F.least(F.col("actual") / baseline_revenue, F.lit(MAX_TRAINING_FACTOR))
    training_data = build_dataset(
        cutoff_month - HORIZON_MONTHS, entries.filter(F.col("recorded_at") < cutoff)
    )
    factor = _fit_value_factor(
        materialize(training_data.select("features", label.alias("label")))
    )
    return build_dataset(cutoff_month, entries).select(
        "account_id", "mrr", "actual", (baseline_revenue * factor).alias("forecast")
    )


def _build_features(
    mrr_history: DataFrame, accounts: DataFrame, usage: DataFrame, start_month: Column
) -> DataFrame:
    """Return ``mrr`` and ``features`` as of the month before ``start_month`` for the ``accounts`` that paid in it."""
    months_ago = start_month - F.col("month")

    def lagged_mrr(months: int) -> Column:
        return F.max(F.when(months_ago == months + 1, F.col("mrr")))

    def compute_growth(months: int) -> Column:
        return F.coalesce(
            F.tanh(F.log(lagged_mrr(0)) - F.log(lagged_mrr(months))), F.lit(0.0)
        )

    tenure = F.max(months_ago)
    revenue_features = F.array(
        F.log1p(lagged_mrr(0)),
        F.log(tenure),
        F.count("*") / tenure,
        *map(compute_growth, GROWTH_MONTHS)
    )
    account_revenue = (
        mrr_history.filter(months_ago > 0)
        .groupBy("account_id")
        .agg(lagged_mrr(0).alias("mrr"), revenue_features.alias("history"))
    )

    usage_months_ago = start_month - month_number("month")
    experiment_counts = (
        F.sum(F.when(usage_months_ago <= months, F.col("experiments")).otherwise(0))
        for months in USAGE_MONTHS
    )
    account_usage = (
        usage.filter(usage_months_ago > 0)
        .groupBy("account_number")
        .agg(F.array(*map(F.log1p, experiment_counts)).alias("usage"))
    )
    features = F.concat(
        "history", F.coalesce("usage", F.lit([0.0] * len(USAGE_MONTHS)))
    )
    enriched_accounts = skew_join(
        account_revenue.dropna().join(accounts, "account_id"),
        account_usage,
        "account_number",
    )
    return enriched_accounts.select("account_id", "mrr", features.alias("features"))


def _fit_value_factor(training_data: DataFrame) -> Column:
    if training_data.isEmpty():
        return F.lit(1.0)
    regression = LinearRegression(solver="normal", regParam=RIDGE_PENALTY)
    model = regression.fit(
        training_data.withColumn("features", array_to_vector("features"))
    )
    terms = (
        F.col("features")[index] * weight
        for index, weight in enumerate(model.coefficients.toArray().tolist())
    )
    return F.greatest(sum(terms) + model.intercept, F.lit(0.0))
