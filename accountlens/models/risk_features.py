"""Point-in-time customer features and one-year churn labels."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountlens.functions.dates import days, timestamp_literal, whole_days
from accountlens.functions.predicates import FEATURES, null_as_false, is_loss
from accountlens.operators.joins import skew_join
from accountlens.plans.accounts import deduplicate_accounts
from accountlens.plans.experiments import (
    distinct_experiments,
    get_account_project_pairs,
)
from accountlens.plans.lifetimes import account_dates
from accountlens.sources.extracts import Extracts
from accountlens.sources.schemas import OPPORTUNITIES

RECENT_DAYS = {
    f"experiments_last_{num_days}_days": num_days for num_days in (31, 93, 186, 365)
}
FEATURE_USAGE_COLUMNS = {f"{feature}_experiments": feature for feature in FEATURES}
# Model features, grouped by theme for churn explanations.
FEATURE_GROUPS = {
    "tenure": ("tenure_days",),
    "activity": ("idle_days", *RECENT_DAYS),
    "activation_modes": ("conditional_experiments", "manual_experiments"),
    "experiment_types": ("multivariate_experiments", "multipage_experiments"),
}
RISK_FEATURES = tuple(
    feature for features in FEATURE_GROUPS.values() for feature in features
)


def build_customer_features(extracts: Extracts, cutoff: datetime) -> DataFrame:
    """Build ``RISK_FEATURES`` as of ``cutoff`` and the ``churned`` label for the following year.

    Includes only accounts won and not yet lost before ``cutoff``. For an account with no experiments, ``idle_days``
    equals ``tenure_days``.
    """
    cutoff_ts = timestamp_literal(cutoff)
    first_loss = F.min(F.when(is_loss(), F.col("close_date"))).alias("first_loss")
    customers = (
        account_dates(extracts[OPPORTUNITIES], first_loss)
        .filter(
            (F.col("start_date") < cutoff_ts)
            & ~null_as_false(F.col("first_loss") < cutoff_ts)
        )
        .join(deduplicate_accounts(extracts), "account_id")
    )

    conditions = {
        name: F.col("created") >= cutoff_ts - days(num_days)
        for name, num_days in RECENT_DAYS.items()
    } | FEATURE_USAGE_COLUMNS
    project_usage = (
        distinct_experiments(extracts, F.col("created") < cutoff_ts)
        .groupBy("project_id")
        .agg(
            F.max("created").alias("last_created"),
            *(F.count_if(cond).alias(name) for name, cond in conditions.items()),
        )
    )
    account_usage = (
        skew_join(
            get_account_project_pairs(extracts), project_usage, "project_id", "inner"
        )
        .groupBy("account_number")
        .agg(
            F.max("last_created").alias("last_created"),
            *(F.sum(name).alias(name) for name in conditions),
        )
    )
    return (
        skew_join(customers, account_usage, "account_number")
        .fillna(0, list(conditions))
        .select(
            "account_id",
            "owner_id",
            null_as_false(
                F.col("first_loss") < cutoff_ts + F.make_ym_interval(F.lit(1))
            ).alias("churned"),
            whole_days("start_date", cutoff_ts).alias("tenure_days"),
            whole_days(F.coalesce("last_created", "start_date"), cutoff_ts).alias(
                "idle_days"
            ),
            *conditions,
        )
    )
