"""Registry of all jobs, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from accountlens import (
    estimates,
    identity,
    ingest,
    models,
    quality,
    reports,
    retention,
    revenue,
    streaming,
    usage,
)

PACKAGES = (
    reports,
    quality,
    ingest,
    retention,
    revenue,
    usage,
    identity,
    estimates,
    models,
    streaming,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name) for package in PACKAGES for name in package.__all__
}
