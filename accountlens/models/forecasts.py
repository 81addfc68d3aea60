"""Per-customer usage forecasts."""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.functions.dates import month_diff
from accountlens.functions.numbers import sum_where
from accountlens.plans.experiments import count_monthly_experiments
from accountlens.sources.extracts import Extracts
from accountlens.sources.scratch import materialize

QUARTER_MONTHS = 3
TRAILING_MONTHS = {
    "previous_month": 1,
    "previous_quarter": 3,
    "previous_half": 6,
    "previous_year": 12,
}
FORECAST_PENALTY = 0.001


def usage_forecast(
    spark: SparkSession, source: str, *, first_month: date = date(2025, 4, 1)
) -> DataFrame:
    """Return forecast and actual experiment counts per account number for the three months starting at ``first_month``.

    A linear regression on log-transformed values is trained to predict the last quarter from earlier history, then
    applied one quarter later. Data from ``first_month`` onwards is excluded from both training and features.
    """
    history = _build_history_features(
        count_monthly_experiments(
            Extracts(spark, source), F.col("created").isNotNull()
        ),
        first_month,
    )
    log_features = {
        f"log_{name}": F.log1p(name)
        for name in (*TRAILING_MONTHS, "so_far", "idle_months", "age_months")
    }
    features = log_features | {
        f"squared_log_{name}": F.log1p(name) ** 2 for name in TRAILING_MONTHS
    }
    features_df = materialize(history).withColumns(
        {**features, "label": F.log1p("actual")}
    )
    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(features_df)
    train_df, scoring_df = (
        assembled_df.filter(F.col("quarters_back") == quarters) for quarters in (1, 0)
    )

    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        # The training labels have no variance, so fall back to a naive forecast that repeats the previous quarter.
        forecasts = scoring_df.withColumn(
            "forecast", F.col("previous_quarter").cast("double")
        )
    else:
        model = LinearRegression(solver="normal", regParam=FORECAST_PENALTY).fit(
            train_df
        )
        clipped_prediction = F.least(
            F.greatest("prediction", F.lit(0.0)),
            F.greatest("log_so_far", F.lit(max_label)),
        )
        forecasts = model.transform(scoring_df).withColumn(
            "forecast", F.expm1(clipped_prediction)
        )
    return forecasts.select("account_number", "previous_quarter", "actual", "forecast")


def _build_history_features(monthly_counts: DataFrame, first_month: date) -> DataFrame:
    """Build features and the next quarter's ``actual`` per account number, at ``first_month`` and a quarter earlier."""
    months_ago = F.col("months_ago")
    is_past = months_ago > 0

    def sum_experiments(condition: Column) -> Column:
        return sum_where(condition, "experiments")

    return (
        monthly_counts.withColumn("quarters_back", F.explode(F.lit([0, 1])))
        .withColumn(
            "months_ago",
            month_diff("month", F.lit(first_month))
            - F.col("quarters_back") * QUARTER_MONTHS,
        )
        .groupBy("account_number", "quarters_back")
        .agg(
            sum_experiments(~is_past & (months_ago > -QUARTER_MONTHS)).alias("actual"),
            *(
                sum_experiments(is_past & (months_ago <= months)).alias(name)
                for name, months in TRAILING_MONTHS.items()
            ),
            sum_experiments(is_past).alias("so_far"),
            F.min(F.when(is_past, months_ago - 1)).alias("idle_months"),
            F.max(months_ago).alias("age_months"),
        )
        .filter(F.col("so_far") > 0)
    )
