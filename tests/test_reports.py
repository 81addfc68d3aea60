"""Tests for building and publishing the churn and usage reports, using handcrafted rows."""

import csv
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from accountlens import reports
from accountlens.config import REPORT_TIME, CohortRules, Territory, TopCodeLimits
from accountlens.reports.publishing import published_report_table
from accountlens.reports.usage import usage_report_table
from accountlens.sources import schemas
from accountlens.sources.extracts import ExtractError
from tests.messy import generate_messy_tables
from tests.support import (
    CSM_ROLE,
    assert_tables_equal,
    make_billing_row,
    run_sql_definition,
    rows_of,
    session_settings,
    stopped_after,
    make_subscriber,
)

LOST_AT = datetime(2025, 5, 1)


@pytest.fixture
def shared_number(extracts_of) -> str:
    """An active and a churned account sharing an account number with one web project and three started experiments."""
    experiments = [
        {
            "status": "Running",
            "created_gae": REPORT_TIME - timedelta(days=1),
            "experiment_type": "multivariate",
        },
        {
            "status": "Paused",
            "created_gae": LOST_AT - timedelta(days=31),
            "activation_mode": "manual",
        },
        {"status": "Paused"},
        {"status": "Not started", "created_gae": LOST_AT},
        {"status": None, "created_gae": LOST_AT},
    ]
    won_deal = {
        "stage_name": "Closed Won",
        "opportunity_type": "New",
        "subscription_start_date": datetime(2024, 10, 1),
    }
    return extracts_of(
        {
            schemas.USERS: [{"user_id": "U7", "user_name": "Owner"}],
            schemas.PLANS: [{"subscription_id": 14}],
            schemas.ACCOUNTS: [
                make_subscriber(
                    "kept",
                    account_number="N",
                    monthly_recurring_revenue=Decimal("10000.50"),
                ),
                make_subscriber(
                    "lost",
                    recurly_account_code="N",
                    monthly_recurring_revenue=Decimal("99.49"),
                ),
            ],
            schemas.SUBSCRIPTIONS: [
                {"account_id": "lost", "account_code": "N", "subscription_id": "S"}
            ],
            schemas.CUSTOMERS: [make_billing_row("N", state=2)],
            schemas.OPPORTUNITIES: [
                {"account_id": "kept", **won_deal},
                {
                    "account_id": "lost",
                    "stage_name": "Cancelled",
                    "close_date": LOST_AT,
                },
            ],
            schemas.PROJECTS: [
                {
                    "account_id": 1,
                    "admin_account_id": "N",
                    "project_platforms": "web",
                    "js_file_size": 5,
                },
                {
                    "account_id": 2,
                    "admin_account_id": "N",
                    "project_platforms": "ios",
                    "js_file_size": 9,
                },
            ],
            schemas.EXPERIMENTS: [
                {"experiment_id": i, "account_id": 1, **columns}
                for i, columns in enumerate(experiments)
            ],
        }
    )


def test_shared_account_number_doubles_projects_and_quadruples_experiments(
    spark, shared_number
):
    active, churned = reports.churn_report(spark, shared_number).collect()
    assert (active.status, active.end_date, active.mrr, active.age) == (
        "active",
        REPORT_TIME,
        "11000",
        8,
    )
    assert (churned.status, churned.end_date, churned.mrr, churned.age) == (
        "churn",
        LOST_AT,
        "     99",
        None,
    )
    assert [
        row.average_number_of_experiments_per_month for row in (active, churned)
    ] == [2, 0]
    for row in (active, churned):
        assert (
            row.number_of_web_projects,
            row.max_js_size,
            row.max_snippet_revisions,
        ) == (2, 5, None)
        assert (
            row.number_of_experiments,
            row.number_of_active_experiments,
            row.multivariate_experiments,
        ) == (12, 4, 4)
        assert [
            row[f"number_of_active_experiments_{bucket}"] for bucket in range(1, 7)
        ] == [4, 0, 2, 0, 0, 0]


def test_report_time_top_codes_and_metrics_are_configurable(spark, shared_number):
    report_time = datetime(2026, 10, 1)
    limits = TopCodeLimits(count=0)
    report = reports.churn_report(
        spark,
        shared_number,
        report_time=report_time,
        top_codes=limits,
        all_metrics=True,
    )
    active, _ = report.collect()
    assert (active.end_date, active.age, active.number_of_web_projects) == (
        report_time,
        24,
        1,
    )
    assert (active.number_of_active_web_projects, active.usage_cumulative) == (0, None)


@pytest.mark.parametrize(
    ("report", "cohort"),
    [("churn_report", "emea_cohort"), ("usage_report", "active_cohort")],
)
def test_number_as_record_returns_cohort_row_as_struct(
    spark, shared_number, report, cohort
):
    result = getattr(reports, report)(spark, shared_number, number_as_record=True)
    assert_tables_equal(
        result.select("account_number.*"), run_sql_definition(shared_number, cohort)
    )
    flattened_df = result.withColumn(
        "account_number", result["account_number.account_number"]
    )
    assert_tables_equal(flattened_df, run_sql_definition(shared_number, report))


def test_territory_membership_rules(spark, extracts_of):
    teams = {
        "owner_and_any_manager": ("insider", "unlisted", CSM_ROLE),
        "owner_alone": ("insider", "insider", "Account Executive"),
        "manager": ("outsider", "insider", CSM_ROLE),
        "outsiders": ("outsider", "outsider", CSM_ROLE),
    }
    source = extracts_of(
        {
            schemas.USERS: [
                {"user_id": "insider", "user_role_id": "R0"},
                {"user_id": "outsider", "user_role_id": "R9"},
                {"user_id": "U7"},
            ],
            schemas.ACCOUNTS: [
                make_subscriber("named_owner"),
                make_subscriber("named_owner_abroad", region="APAC"),
                *(
                    make_subscriber(account, owner_id=owner)
                    for account, (owner, _, _) in teams.items()
                ),
            ],
            schemas.TEAM_MEMBERS: [
                {"account_id": account, "user_id": user, "team_member_role": role}
                for account, (_, user, role) in teams.items()
            ],
        }
    )

    def get_cohort_ids(rules: CohortRules) -> set[str]:
        return {
            row.account_id
            for row in reports.emea_cohort(spark, source, rules=rules).collect()
        }

    assert get_cohort_ids(CohortRules()) == {
        "owner_and_any_manager",
        "manager",
        "named_owner",
    }
    apac_rules = CohortRules(
        territory=Territory(role_ids=("R9",), owner_id="U7", region="APAC")
    )
    assert get_cohort_ids(apac_rules) == {"manager", "outsiders", "named_owner_abroad"}


def test_cohort_as_of_ignores_later_changes(spark, extracts_of):
    tables = generate_messy_tables(seed=2)
    as_of = REPORT_TIME + timedelta(hours=1)
    prior_changes = [
        change
        for change in tables[schemas.CUSTOMER_CHANGES]
        if change["changed_at"] <= as_of
    ]
    customers = run_sql_definition(
        extracts_of(tables | {schemas.CUSTOMER_CHANGES: prior_changes}),
        "customer_upsert",
    ).to_pylist()
    expected = reports.emea_cohort(
        spark, extracts_of(tables | {schemas.CUSTOMERS: customers}), report_time=as_of
    )
    assert_tables_equal(
        reports.emea_cohort_as_of(spark, extracts_of(tables), as_of=as_of), expected
    )


def test_cohort_as_of_rejects_time_before_extract(spark, messy):
    with pytest.raises(ValueError, match="cannot be rebuilt"):
        reports.emea_cohort_as_of(
            spark, messy, as_of=REPORT_TIME - timedelta(seconds=1)
        )


def test_churn_report_is_sorted_with_nulls_last(spark, messy):
    rows = reports.churn_report(spark, messy).collect()
    sort_keys = [
        [(value is None, value) for value in (row.status, row.account_name, row.age)]
        for row in rows
    ]
    assert sort_keys == sorted(sort_keys)


def test_run_reports_writes_nothing_on_invalid_extract(spark, shared_number, output):
    pq.write_table(
        pa.table({"industry_id": ["I1"]}),
        f"{shared_number}/{schemas.INDUSTRIES}.parquet",
    )
    with pytest.raises(ExtractError, match="industry_name"):
        reports.run_reports(spark, shared_number, output=output)
    assert not Path(output).exists()


def test_rerun_completes_interrupted_run_and_preserves_other_report_times(
    spark, shared_number, output
):
    previous_report = published_report_table(
        spark, output, "churn_report", datetime(2025, 5, 31)
    )
    previous_report.replace(spark.range(1))
    with stopped_after(1):
        reports.run_reports(spark, shared_number, output=output)
    assert not published_report_table(spark, output, "usage_report").exists()

    assert_tables_equal(
        reports.run_reports(spark, shared_number, output=output),
        run_sql_definition(shared_number, "run_reports"),
    )
    for report in ("churn_report", "usage_report"):
        assert_tables_equal(
            published_report_table(spark, output, report).read(),
            run_sql_definition(shared_number, report),
        )
    assert rows_of(previous_report.read()) == [(0,)]


def test_direct_parquet_read_returns_single_version_or_fails(
    spark, shared_number, output
):
    table = published_report_table(spark, output, "churn_report")
    for _ in range(2):
        reports.run_reports(spark, shared_number, output=output)
        assert_tables_equal(
            spark.read.parquet(table.path).drop("commit"),
            run_sql_definition(shared_number, "churn_report"),
        )
    assert table.expirable() == []

    reports.run_reports(
        spark, shared_number, output=output, top_codes=TopCodeLimits(count=0)
    )
    with pytest.raises(Exception, match="CONFLICTING_PARTITION_COLUMN_NAMES"):
        spark.read.parquet(table.path)
    assert rows_of(table.read(), "number_of_web_projects") == [(1,), (1,)]
    assert table.expirable() == [table.commits()[0].path]


def test_refresh_stores_new_report_and_returns_diff(spark, extracts_of, output):
    tables = generate_messy_tables(seed=3)
    source = extracts_of(tables)
    updated_source = extracts_of(
        tables
        | {schemas.CUSTOMERS: run_sql_definition(source, "customer_upsert").to_pylist()}
    )
    report_versions = (
        run_sql_definition(path, "usage_report").to_pylist()
        for path in (source, updated_source)
    )
    old_rows, new_rows = (
        {row["account_id"]: row for row in rows} for rows in report_versions
    )

    def build_expected_diff(account_id: str) -> tuple:
        old = old_rows.get(account_id)
        new = new_rows.get(account_id)
        change_type = (
            "added"
            if not old
            else "removed" if not new else "same" if old == new else "changed"
        )
        return (
            account_id,
            change_type,
            *(row and row["number_of_experiments"] for row in (old, new)),
        )

    with stopped_after(2):
        reports.usage_report_refresh(spark, source, output=output)
    diff_rows = rows_of(reports.usage_report_refresh(spark, source, output=output))
    assert diff_rows == list(map(build_expected_diff, sorted(old_rows | new_rows)))
    assert {row[1] for row in diff_rows} == {"added", "removed", "same", "changed"}

    report_table = usage_report_table(spark, output)
    commits = report_table.commits()
    assert (
        rows_of(reports.usage_report_refresh(spark, source, output=output)) == diff_rows
    )
    reports.usage_report_refresh(
        spark, source, output=output, report_time=datetime(2025, 7, 31)
    )
    assert report_table.commits() == commits
    assert_tables_equal(
        report_table.read(), run_sql_definition(updated_source, "usage_report")
    )


def test_export_writes_standard_csv_ordered_by_position(spark, messy, output):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        reports.account_list_export(spark, messy, output=output)
    files = sorted(Path(output).rglob("*.csv"))
    rows = []
    for path in files:
        with path.open(encoding="utf-8", newline="") as file:
            rows += [
                (int(row["position"]), row["account_name"])
                for row in csv.DictReader(file)
            ]
    expected = rows_of(
        run_sql_definition(messy, "account_list_export"), "position", "account_name"
    )
    assert len(files) > 1
    assert rows == [(position, name or "") for position, name in expected]


def test_export_preserves_special_characters_in_names(spark, extracts_of):
    names = [None, "", " ", '"', '""', '\\"', "\\N", "\r", "\n", "a\rb", "\t", ",", "#"]
    names += ["\0", "a\0b", "\ufeffx", "\u2028"]
    accounts = [
        {"account_id": f"A{i}", "account_name": name} for i, name in enumerate(names)
    ]
    source = extracts_of(
        {
            schemas.ACCOUNTS: accounts,
            schemas.SUBSCRIPTIONS: [
                account | {"account_code": "C"} for account in accounts
            ],
            schemas.CUSTOMERS: [make_billing_row("C", state=1)],
        }
    )
    assert_tables_equal(
        reports.account_list_export(spark, source),
        run_sql_definition(source, "account_list_export"),
    )
