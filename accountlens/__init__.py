"""Spark jobs for churn and product usage analytics over CRM, billing and product extracts.

Every job is a function ``job(spark, source, ...)`` that reads the extracts from the ``source`` directory
and returns a DataFrame. Run ``python -m accountlens --help`` to list the jobs.
"""

__version__ = "0.1.0"
