"""Churn, usage and pricing models, fitted on all accounts."""

from accountlens.models.factors import churn_driver_model, time_to_churn_model
from accountlens.models.forecasts import usage_forecast
from accountlens.models.pricing import mrr_usage_model
from accountlens.models.risk import churn_explanations, churn_risk_scores
from accountlens.models.segments import usage_segments
from accountlens.models.tiers import usage_tier_projection

__all__ = [
    "churn_driver_model",
    "churn_explanations",
    "churn_risk_scores",
    "mrr_usage_model",
    "time_to_churn_model",
    "usage_forecast",
    "usage_segments",
    "usage_tier_projection",
]
