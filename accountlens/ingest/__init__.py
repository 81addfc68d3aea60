"""Ingestion jobs that load the nightly experiment files and the billing change feed into tables."""

from accountlens.ingest.customers import customer_history, customer_upsert
from accountlens.ingest.experiments import experiment_delta_load, experiment_upsert

__all__ = [
    "customer_history",
    "customer_upsert",
    "experiment_delta_load",
    "experiment_upsert",
]
