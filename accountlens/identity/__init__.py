"""Identity resolution for accounts linked by shared account numbers or billing codes."""

from accountlens.identity.links import account_identity_groups, churn_exposure_hops

__all__ = ["account_identity_groups", "churn_exposure_hops"]
