"""Product usage metrics computed over deduplicated projects and experiments."""

from accountlens.usage.adoption import (
    feature_adoption_by_vertical,
    multivariate_adoption_funnel,
    top_multivariate_accounts,
)
from accountlens.usage.milestones import time_to_first_experiment, usage_before_renewal
from accountlens.usage.snapshots import usage_snapshot_backfill
from accountlens.usage.totals import (
    account_usage_distinct,
    snippet_size_percentiles,
    usage_concentration,
)
from accountlens.usage.trends import (
    account_monthly_usage,
    rolling_active_accounts,
    usage_drop_alerts,
)

__all__ = [
    "account_monthly_usage",
    "account_usage_distinct",
    "feature_adoption_by_vertical",
    "multivariate_adoption_funnel",
    "rolling_active_accounts",
    "snippet_size_percentiles",
    "time_to_first_experiment",
    "top_multivariate_accounts",
    "usage_before_renewal",
    "usage_concentration",
    "usage_drop_alerts",
    "usage_snapshot_backfill",
]
