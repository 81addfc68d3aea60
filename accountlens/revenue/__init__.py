"""Monthly recurring revenue (MRR) movements, retention and forecasts."""

from accountlens.revenue.growth import multivariate_revenue_lift, net_revenue_retention
from accountlens.revenue.ledger import revenue_month_close
from accountlens.revenue.value import customer_value_forecast

__all__ = [
    "customer_value_forecast",
    "multivariate_revenue_lift",
    "net_revenue_retention",
    "revenue_month_close",
]
