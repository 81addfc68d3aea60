"""Tests for the adoption funnel's results and shuffle volume, using handcrafted experiments."""

from datetime import date, datetime, timedelta

from accountlens import usage
from accountlens.sources.schemas import EXPERIMENTS, PROJECTS
from tests.support import AT_SCALE_SETTINGS, rows_of, session_settings, shuffled_rows


def make_tables(
    projects: list[tuple], experiments: list[tuple]
) -> dict[str, list[dict]]:
    """Build web projects from ``(account code, project)`` and running experiments from ``(project, type, days into 2024)``."""
    return {
        PROJECTS: [
            {
                "admin_account_id": account_code,
                "account_id": project,
                "project_platforms": "web",
            }
            for account_code, project in projects
        ],
        EXPERIMENTS: [
            {
                "experiment_id": experiment_id,
                "account_id": project,
                "status": "Running",
                "experiment_type": experiment_type,
                "created_gae": (
                    None if day is None else datetime(2024, 1, 1) + timedelta(days=day)
                ),
            }
            for experiment_id, (project, experiment_type, day) in enumerate(experiments)
        ],
    }


def test_funnel_handles_ties_duplicates_nulls_and_shared_projects(spark, extracts_of):
    projects_by_account = {
        "repeats": (1, 2, 3),
        "too late": (1, 2, 4),
        "tied": (1, 5),
        "undated": (1, 6),
        "never in": (2, 6),
    }
    ab_days = {1: (10, 12, None), 6: (None,)}
    multivariate_days = {
        2: (5, 20, 20),
        3: (113,),
        4: (113.001,),
        5: (9, 10),
        6: (None,),
        7: (11,),
        None: (11,),
    }
    tables = make_tables(
        [
            (account_code, project)
            for account_code, projects in (projects_by_account | {None: (1, 2)}).items()
            for project in (*projects, None)
        ],
        [
            (project, experiment_type, day)
            for experiment_type, days_by_project in (
                ("ab", ab_days),
                ("multivariate", multivariate_days),
                (None, {1: (0, 11)}),
            )
            for project, days in days_by_project.items()
            for day in days
        ],
    )
    source = extracts_of({table: rows * 2 for table, rows in tables.items()})
    assert rows_of(usage.multivariate_adoption_funnel(spark, source)) == [
        (date(2024, 1, 1), 4, 2, 1, 10.0)
    ]


def test_projects_without_multivariate_experiments_are_excluded_from_lookups(
    spark, extracts_of
):
    projects = [(f"N{project % 2}", project) for project in range(2000)]
    experiments = [(project, "ab", 0) for _, project in projects] + [
        (0, "multivariate", 3),
        (2, "multivariate", 4),
    ]
    source = extracts_of(make_tables(projects, experiments))
    with session_settings(spark, AT_SCALE_SETTINGS), shuffled_rows(
        spark
    ) as shuffle_counts:
        funnel = rows_of(usage.multivariate_adoption_funnel(spark, source))
    assert funnel == [(date(2024, 1, 1), 2, 1, 1, 3.0)]
    # Project rows and A/B experiments are each shuffled once for aggregation and once for the join.
    assert sum(shuffle_counts) < 4.1 * len(projects)
