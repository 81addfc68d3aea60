"""Data quality checks on the extracts that help explain unexpected report figures."""

from accountlens.quality.audits import (
    change_feed_lateness,
    source_column_profile,
    source_key_audit,
)
from accountlens.quality.orphans import source_reference_audit
from accountlens.quality.reconciliation import (
    contested_projects,
    crm_billing_reconciliation,
    shared_number_inflation,
    unbilled_usage,
)

__all__ = [
    "change_feed_lateness",
    "contested_projects",
    "crm_billing_reconciliation",
    "shared_number_inflation",
    "source_column_profile",
    "source_key_audit",
    "source_reference_audit",
    "unbilled_usage",
]
