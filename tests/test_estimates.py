"""Test that estimates match the exact values within their stated error bounds."""

from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest

from accountlens import estimates
from accountlens.config import REPORT_TIME
from accountlens.estimates.projects import get_sketches_table
from accountlens.sources import schemas
from tests.support import (
    make_billing_row,
    run_sql_definition,
    query,
    rows_of,
    session_settings,
)

PERIOD_MONTHS = {"month": 1, "quarter": 3, "year": 12}
STARTED_EXPERIMENTS_SQL = (
    "FROM cust_gae_experiment WHERE status <> 'Not started' AND created_gae IS NOT NULL"
)


@pytest.fixture(params=["large_sample", "messy", "empty"])
def source(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


def active_projects(source: str, grain: str) -> dict[date, set[int]]:
    project_months = query(
        source,
        f"SELECT DISTINCT year(created_gae), month(created_gae), account_id {STARTED_EXPERIMENTS_SQL}",
    )
    projects = defaultdict(set)
    for year, month, project in rows_of(project_months):
        projects[date(year, month - (month - 1) % PERIOD_MONTHS[grain], 1)].add(project)
    return projects


def test_active_projects_use_one_stored_sketch_per_month(spark, source, output):
    estimated = {
        row[:2]: row[2]
        for row in rows_of(
            estimates.approx_active_projects(spark, source, output=output)
        )
    }
    exact = {
        (grain, day): len(ids)
        for grain in PERIOD_MONTHS
        for day, ids in active_projects(source, grain).items()
    }
    assert estimated == pytest.approx(exact, rel=0.03)
    assert get_sketches_table(spark, output).read().count() == sum(
        grain == "month" for grain, _ in exact
    )


def test_project_retention(spark, source):
    projects = active_projects(source, "quarter")
    rows = rows_of(estimates.approx_project_retention(spark, source))
    assert [row[:2] for row in rows] == list(combinations(sorted(projects), 2))
    for first_quarter, later_quarter, first_projects, retained in rows:
        first_ids = projects[first_quarter]
        later_ids = projects[later_quarter]
        assert first_projects == pytest.approx(len(first_ids), rel=0.03)
        assert retained == pytest.approx(
            len(first_ids & later_ids), abs=0.03 * len(first_ids | later_ids)
        )


def test_age_quantiles(spark, source):
    experiments = query(
        source,
        f"SELECT DISTINCT status, experiment_type, created_gae, experiment_id {STARTED_EXPERIMENTS_SQL}",
    )
    ages = defaultdict(list)
    for status, experiment_type, created, _ in rows_of(experiments):
        ages[status, experiment_type].append(
            int((REPORT_TIME - created).total_seconds() / 86_400)
        )
    expected = {
        group: (
            len(values),
            *np.quantile(values, [0.5, 0.9, 0.99], method="inverted_cdf"),
        )
        for group, values in ages.items()
    }
    assert {
        row[:2]: row[2:]
        for row in rows_of(estimates.approx_experiment_age_quantiles(spark, source))
    } == expected


def test_heavy_projects(spark, source):
    sql = "SELECT year(created_gae), account_id, count(*) FROM cust_gae_experiment GROUP BY ALL"
    exact = {
        (year, project): count
        for year, project, count in rows_of(query(source, sql))
        if year
    }
    totals = Counter()
    for (year, _), count in exact.items():
        totals[year] += count

    actual = rows_of(estimates.approx_heavy_projects(spark, source))
    assert {key for key, count in exact.items() if count >= 0.002 * totals[key[0]]} <= {
        row[:2] for row in actual
    }
    for year, project, year_rows, estimated_rows in actual:
        assert year_rows == totals[year]
        assert exact[year, project] >= 0.001 * year_rows
        assert estimated_rows == pytest.approx(
            exact[year, project], abs=0.001 * year_rows
        )


def test_intervals_match_local_bootstrap(spark, source):
    regions = defaultdict(list)
    columns = ("region", "monthly_recurring_revenue", "churned")
    for region, mrr, churned in rows_of(
        run_sql_definition(source, "billed_accounts"), *columns
    ):
        if mrr and mrr > 0:
            regions[region].append((float(mrr), float(mrr) * churned))

    rows = rows_of(estimates.churned_mrr_intervals(spark, source))
    assert {row[:2] for row in rows} == {
        (region, len(accounts)) for region, accounts in regions.items()
    }
    for region, count, share, low, high in rows:
        revenue, churned_revenue = np.array(regions[region]).T
        assert share == pytest.approx(churned_revenue.sum() / revenue.sum())
        assert 0 <= low <= high <= 1
        if count >= 100:
            sample_indices = np.random.default_rng(0).integers(
                count, size=(4000, count)
            )
            bootstrap_shares = churned_revenue[sample_indices].sum(axis=1) / revenue[
                sample_indices
            ].sum(axis=1)
            assert 0.005 <= np.mean(bootstrap_shares < low) <= 0.06
            assert 0.94 <= np.mean(bootstrap_shares < high) <= 0.995


def test_two_dominant_accounts_are_resampled_independently(spark, extracts_of):
    names = [f"A{number}" for number in range(400)]
    churned = {*names[::5], "A133"}
    revenue = dict.fromkeys(names, Decimal(100)) | dict.fromkeys(
        ["A133", "A142"], Decimal(1_000_000)
    )
    tables = {
        schemas.ACCOUNTS: [
            {"account_id": name, "monthly_recurring_revenue": revenue[name]}
            for name in names
        ],
        schemas.SUBSCRIPTIONS: [
            {"account_id": name, "account_code": name} for name in names
        ],
        schemas.CUSTOMERS: [
            make_billing_row(name, 2 if name in churned else 1) for name in names
        ],
    }
    interval = estimates.churned_mrr_intervals(spark, extracts_of(tables)).first()
    assert 0.002 <= interval.low <= 0.004 and 0.984 <= interval.high <= 0.992


@pytest.mark.parametrize(
    "job", [estimates.approx_active_projects, estimates.churned_mrr_intervals]
)
def test_estimates_do_not_depend_on_partitioning(spark, large_sample, job):
    baseline = rows_of(job(spark, large_sample))
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.files.minPartitionNum": "1"},
    ):
        assert rows_of(job(spark, large_sample)) == baseline
