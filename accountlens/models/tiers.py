"""Markov chain model of account numbers' monthly transitions between usage tiers."""

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accountlens.config import MAX_LIGHT_EXPERIMENTS_PER_MONTH, REPORT_TIME
from accountlens.functions.dates import timestamp_literal, month_diff, period_start
from accountlens.plans.experiments import count_monthly_experiments
from accountlens.sources.extracts import Extracts
from accountlens.sources.literals import create_small_dataframe

TIERS = ("idle", "light", "heavy")
# Each account number's last transition is from its current tier to ``END``, so those counts are the current tier sizes.
IDLE, LIGHT, HEAVY, END = range(len(TIERS) + 1)


def usage_tier_projection(
    spark: SparkSession,
    source: str,
    *,
    report_time: datetime = REPORT_TIME,
    months: int = 24
) -> DataFrame:
    """Project monthly counts of idle, light and heavy account numbers from historical tier transitions.

    Transition probabilities are pooled over all pairs of consecutive months through the report month. A tier with no
    observed outgoing transitions is treated as an absorbing state.
    """
    next_month = F.add_months(period_start(timestamp_literal(report_time), "month"), 1)
    monthly_counts = count_monthly_experiments(
        Extracts(spark, source), F.col("created") < next_month.cast("timestamp_ntz")
    )
    count_matrix = np.zeros((len(TIERS), len(TIERS) + 1))
    for from_tier, to_tier, count in _count_transitions(
        monthly_counts, next_month
    ).collect():
        count_matrix[from_tier, to_tier] = count

    transition_counts = count_matrix[:, :END]
    tier_sizes = count_matrix[:, END]
    row_totals = transition_counts.sum(axis=1, keepdims=True)
    transition_matrix = np.divide(
        transition_counts, row_totals, out=np.eye(len(TIERS)), where=row_totals > 0
    )
    rows = [
        (months_ahead, tier, expected)
        for months_ahead in range(months + 1)
        for tier, expected in zip(
            TIERS, tier_sizes @ np.linalg.matrix_power(transition_matrix, months_ahead)
        )
    ]
    return create_small_dataframe(
        spark, rows, "months_ahead int, tier string, expected_accounts double"
    )


def _count_transitions(monthly_counts: DataFrame, end_month: Column) -> DataFrame:
    """Count the transitions between each pair of tiers, returning at most twelve rows.

    Idle months have no rows in ``monthly_counts``. They are inferred from the gaps between active months.
    """
    window = Window.partitionBy("account_number").orderBy("month")
    tier = F.when(
        F.col("experiments") > MAX_LIGHT_EXPERIMENTS_PER_MONTH, HEAVY
    ).otherwise(LIGHT)
    intervals = monthly_counts.select(
        tier.alias("first"),
        F.lead(tier, default=END).over(window).alias("last"),
        (
            month_diff("month", F.coalesce(F.lead("month").over(window), end_month)) - 1
        ).alias("idle_months"),
    )

    def transition(
        from_tier: Column, to_tier: Column, count: Column | int = 1
    ) -> Column:
        return F.struct(
            from_tier.alias("old"), to_tier.alias("new"), F.lit(count).alias("times")
        )

    first = F.col("first")
    last = F.col("last")
    idle = F.lit(IDLE)
    idle_months = F.col("idle_months")
    direct = F.array(transition(first, last))
    via_idle = F.array(
        transition(first, idle),
        transition(idle, idle, idle_months - 1),
        transition(idle, last),
    )
    transitions = intervals.select(
        F.inline(F.when(idle_months == 0, direct).otherwise(via_idle))
    )
    return transitions.groupBy("old", "new").sum("times")
