"""Check each job's output against its reference SQL definition."""

from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from accountlens.catalog import JOBS
from accountlens.definitions import load_sql_definitions
from accountlens.operators import skew
from accountlens.plans import timelines
from tests.support import assert_tables_equal, run_sql_definition, session_settings

JOBS_WITH_SQL = [name for name in JOBS if name in load_sql_definitions()]
# Jobs that use a separate code path for hot keys.
SKEW_AWARE_JOBS = [
    "billing_state_transitions",
    "churn_features",
    "churn_features_distinct",
    "cohort_experiments",
    "customer_history",
    "multivariate_adoption_funnel",
    "subscription_spells",
    "time_to_first_experiment",
    "usage_before_renewal",
]


def get_selected_jobs(request: pytest.FixtureRequest) -> Iterable[str]:
    """Return the job names of the selected tests that use the requesting fixture."""
    items = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    return dict.fromkeys(item.callspec.params["name"] for item in items)


@contextmanager
def running(
    spark: SparkSession, source: str, names: Iterable[str]
) -> Iterator[dict[str, Future]]:
    """Run jobs concurrently, since each uses only one core on small extracts."""
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            name: pool.submit(lambda job=JOBS[name]: job(spark, source).toArrow())
            for name in names
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="class", params=["sample", "messy", "empty"])
def source(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="class")
def results(
    request: pytest.FixtureRequest, spark: SparkSession, source: str
) -> Iterator[dict[str, Future]]:
    with running(spark, source, get_selected_jobs(request)) as futures:
        yield futures


@pytest.fixture(scope="class")
def results_as_at_scale(
    request: pytest.FixtureRequest, spark: SparkSession, messy: str
) -> Iterator[dict[str, Future]]:
    """Run jobs with the plans used for large extracts by lowering hot-key thresholds and disabling auto-broadcast."""
    with (
        patch.multiple(skew, MAX_KEY_ROWS=25, PROBED_SHARE=1.0, MAX_KEYS_IN_MEMORY=1),
        patch.object(timelines, "MAX_PAIRED_MOMENTS", 2),
        session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        running(spark, messy, get_selected_jobs(request)) as futures,
    ):
        yield futures


class TestJobs:
    @pytest.mark.parametrize("name", JOBS_WITH_SQL)
    def test_matches_sql_definition(self, name, source, results):
        assert_tables_equal(results[name].result(), run_sql_definition(source, name))


class TestHotKeyRoutes:
    @pytest.mark.parametrize("name", SKEW_AWARE_JOBS)
    def test_matches_sql_definition(self, name, messy, results_as_at_scale):
        assert_tables_equal(
            results_as_at_scale[name].result(), run_sql_definition(messy, name)
        )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_sql_definition_returns_rows_for_test_extracts(name, sample, messy):
    assert run_sql_definition(sample, name).num_rows
    assert run_sql_definition(messy, name).num_rows
