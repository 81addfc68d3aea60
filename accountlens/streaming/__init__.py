"""Streaming jobs that update result tables incrementally.

Each job processes the data received since its last run in micro-batches, updates a table in its output directory and
returns that table. Late and duplicate rows may arrive after any delay, so no job sets a watermark.
"""

from accountlens.streaming.billing import (
    stream_churn_alerts,
    stream_plan_state_counts,
    stream_reactivations,
)
from accountlens.streaming.experiments import (
    stream_usage_counters,
    stream_weekly_experiments,
)
from accountlens.streaming.opportunities import stream_account_dates
from accountlens.streaming.sessions import stream_editing_sessions

__all__ = [
    "stream_account_dates",
    "stream_churn_alerts",
    "stream_editing_sessions",
    "stream_plan_state_counts",
    "stream_reactivations",
    "stream_usage_counters",
    "stream_weekly_experiments",
]
