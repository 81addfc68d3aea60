"""Approximate metrics with small, known error, computed from bounded-size summaries."""

from accountlens.estimates.bootstrap import churned_mrr_intervals
from accountlens.estimates.distributions import (
    approx_experiment_age_quantiles,
    approx_heavy_projects,
)
from accountlens.estimates.projects import (
    approx_active_projects,
    approx_project_retention,
)

__all__ = [
    "approx_active_projects",
    "approx_experiment_age_quantiles",
    "approx_heavy_projects",
    "approx_project_retention",
    "churned_mrr_intervals",
]
