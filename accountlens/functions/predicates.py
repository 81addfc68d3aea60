"""Business rules as row-level predicates on the extracts. String comparisons are exact and case-sensitive."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from accountlens.config import CHURNED_STATES, PAYING_STATES, CohortRules, Territory

# Maps each product feature to the experiment column in which its name appears as a value.
FEATURES = {
    "conditional": "activation_mode",
    "manual": "activation_mode",
    "multivariate": "experiment_type",
    "multipage": "experiment_type",
}


def null_as_false(condition: Column | str) -> Column:
    """Return ``condition`` with nulls coalesced to false."""
    return F.coalesce(condition, F.lit(False))


def all_not_null(*columns: str) -> Column:
    """Match rows where all ``columns`` are non-null. Unlike ``dropna``, this is pushed down to the scan."""
    return reduce(operator.and_, (F.col(column).isNotNull() for column in columns))


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``default`` if none is true."""
    labels = (F.when(condition, label) for label, condition in conditions.items())
    return F.coalesce(*labels, F.lit(default).cast("string"))


def _like_any(column: Column, patterns: Iterable[str]) -> Column:
    return reduce(
        operator.or_, (column.like(pattern) for pattern in patterns), F.lit(False)
    )


def has_covered_plan_code(rules: CohortRules) -> Column:
    """Match accounts whose plan code is null or identifies a plan covered by the reports."""
    plan_code = F.col("recurly_plan_code")
    return plan_code.isNull() | _like_any(plan_code, rules.plan_code_patterns)


def is_external_customer(rules: CohortRules) -> Column:
    """Match accounts that are not marked as internal or as a partner."""
    return ~null_as_false(
        _like_any(F.col("customer_type"), rules.excluded_type_patterns)
    )


def is_flagged_subscriber() -> Column:
    """Match accounts flagged as subscribers in the CRM, regardless of billing state."""
    return null_as_false(F.col("recurly_subscriber") == "Y")


def has_territory_role(territory: Territory) -> Column:
    """Match staff members with one of the territory's roles."""
    return null_as_false(F.col("user_role_id").isin(*territory.role_ids))


def is_success_manager() -> Column:
    """A team row that assigns a customer success manager."""
    return F.col("team_member_role") == "Customer Success Manager"


def is_paying() -> Column:
    """Match billing customers or change records in a paying state."""
    return F.col("current_subscription_state_id").isin(*PAYING_STATES)


def is_churned() -> Column:
    """Match billing customers or change records in the churned state."""
    return F.col("current_subscription_state_id").isin(*CHURNED_STATES)


def is_on_covered_plan(rules: CohortRules) -> Column:
    """Match billing customers or change records on a plan covered by the reports."""
    return F.col("current_subscription_id").isin(*rules.covered_plans)


def is_closed_won() -> Column:
    """Match opportunities that were won."""
    return F.col("stage_name") == "Closed Won"


def is_closed_lost() -> Column:
    """Match opportunities that were lost."""
    return F.col("stage_name") == "Closed Lost"


def is_open() -> Column:
    """Match opportunities in an open pipeline stage."""
    return F.col("stage_name").isin("Prospecting", "Proposal", "Negotiation")


def is_renewal() -> Column:
    """Match opportunities of any renewal type."""
    return F.col("opportunity_type").contains("enewal")


def is_win() -> Column:
    """Match won opportunities that start a contract: new business or an expansion into another vertical."""
    return is_closed_won() & (
        (F.col("opportunity_type") == "New")
        | (F.col("bookings_type") == "Vertical Expansion")
    )


def is_loss() -> Column:
    """Match opportunities that end a contract: cancellations, or lost renewals with a recorded, valid loss reason."""
    has_valid_reason = (F.col("lost_reason") != "Duplicate") & (
        F.col("churn_category") != "Gap churn"
    )
    return (F.col("stage_name") == "Cancelled") | (
        is_closed_lost() & is_renewal() & has_valid_reason
    )


def is_web_project() -> Column:
    """Match web-only projects."""
    return F.col("project_platforms") == "web"


def is_started() -> Column:
    """Match experiments that have been started. A null status does not match."""
    return F.col("status") != "Not started"


def is_running() -> Column:
    """Match experiments that are currently running."""
    return F.col("status") == "Running"


def uses_feature(feature: str) -> Column:
    """Match experiments that use ``feature``, which must be a key of ``FEATURES``."""
    return null_as_false(F.col(FEATURES[feature]) == feature)
