"""Retention analysis: account tenure, churn reasons and revenue impact."""

from accountlens.retention.comparisons import (
    churn_usage_contrast,
    feature_set_churn_lift,
    matched_controls,
)
from accountlens.retention.curves import (
    mrr_bridge_monthly,
    retention_triangle,
    survival_curve,
)
from accountlens.retention.renewals import renewal_rate_by_usage, renewal_watchlist
from accountlens.retention.rollups import (
    churn_rate_cube,
    csm_portfolio,
    loss_reason_ranking,
)
from accountlens.retention.tenure import account_tenure, subscription_spells
from accountlens.retention.transitions import billing_state_transitions

__all__ = [
    "account_tenure",
    "billing_state_transitions",
    "churn_rate_cube",
    "churn_usage_contrast",
    "csm_portfolio",
    "feature_set_churn_lift",
    "loss_reason_ranking",
    "matched_controls",
    "mrr_bridge_monthly",
    "renewal_rate_by_usage",
    "renewal_watchlist",
    "retention_triangle",
    "subscription_spells",
    "survival_curve",
]
