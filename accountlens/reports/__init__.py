"""Churn and usage reports, their intermediate stages, and report publishing."""

from accountlens.reports.churn import (
    churn_feature_histograms,
    churn_features,
    churn_features_distinct,
    churn_report,
    top_code_impact,
)
from accountlens.reports.cohorts import (
    active_cohort,
    churn_cohort,
    cohort_records,
    cohort_rule_flags,
    emea_cohort,
    emea_cohort_as_of,
)
from accountlens.reports.details import cohort_experiments, cohort_projects
from accountlens.reports.drilldowns import (
    account_staff,
    cohort_rule_waterfall,
    opportunity_verdicts,
    plan_code_coverage,
    subscription_standings,
)
from accountlens.reports.export import account_list_export
from accountlens.reports.publishing import run_reports
from accountlens.reports.usage import usage_report, usage_report_refresh

__all__ = [
    "account_list_export",
    "account_staff",
    "active_cohort",
    "churn_cohort",
    "churn_feature_histograms",
    "churn_features",
    "churn_features_distinct",
    "churn_report",
    "cohort_experiments",
    "cohort_projects",
    "cohort_records",
    "cohort_rule_flags",
    "cohort_rule_waterfall",
    "emea_cohort",
    "emea_cohort_as_of",
    "opportunity_verdicts",
    "plan_code_coverage",
    "run_reports",
    "subscription_standings",
    "top_code_impact",
    "usage_report",
    "usage_report_refresh",
]
