"""Test the report diagnostic jobs on small synthetic inputs with hand-computed results."""

from datetime import datetime, timedelta
from decimal import Decimal

from accountlens import quality, reports, retention
from accountlens.config import REPORT_TIME
from accountlens.sources import schemas
from tests.support import CSM_ROLE, make_billing_row, rows_of, make_subscriber

JULY = datetime(2025, 7, 1)
LOOKUP_TABLES = {
    schemas.USERS: [{"user_id": "U7", "user_name": "Owner"}],
    schemas.PLANS: [{"subscription_id": 14}],
}


def make_paying_account(account_id: str, mrr: int, **columns) -> dict:
    return make_subscriber(
        account_id, monthly_recurring_revenue=Decimal(mrr), **columns
    )


def make_change(
    change_id: int, code: str, state: int | None, day: int, late: float = 0
) -> dict:
    """Build a change record for ``day`` of July, received ``late`` days later. A ``None`` state marks a delete."""
    changed_at = JULY.replace(day=day)
    timestamps = {
        "changed_at": changed_at,
        "received_at": changed_at + timedelta(days=late),
    }
    return (
        make_billing_row(code, state)
        | {"change_id": change_id, "is_deleted": state is None}
        | timestamps
    )


def make_project(project_id: int, account_number: str, platform: str = "web") -> dict:
    return {
        "account_id": project_id,
        "admin_account_id": account_number,
        "project_platforms": platform,
    }


def make_experiment(
    experiment_id: int,
    project_id: int,
    created: datetime | None = None,
    status: str = "Running",
) -> dict:
    return {
        "experiment_id": experiment_id,
        "account_id": project_id,
        "created_gae": created,
        "status": status,
    }


def make_renewal(
    account_id: str, stage: str, close_date: datetime | None, **columns
) -> dict:
    row = {
        "account_id": account_id,
        "stage_name": stage,
        "close_date": close_date,
        "opportunity_type": "Renewal",
    }
    return row | columns


def test_account_staff(spark, extracts_of):
    users = [
        {"user_id": "in", "user_name": "In", "user_role_id": "R0"},
        {"user_id": "out", "user_name": "Out"},
    ]
    team = [
        *[("a", "in", CSM_ROLE)] * 2,
        ("a", "out", CSM_ROLE),
        ("b", "gone", CSM_ROLE),
        ("b", "in", "Other"),
    ]
    tables = {
        schemas.USERS: users,
        schemas.ACCOUNTS: [
            make_subscriber("a", owner_id="out"),
            make_subscriber("b", owner_id="in"),
        ],
        schemas.TEAM_MEMBERS: [
            dict(zip(schemas.COLUMNS[schemas.TEAM_MEMBERS], row)) for row in team
        ],
    }
    assert rows_of(reports.account_staff(spark, extracts_of(tables))) == [
        ("a", "in", "In", "out", "Out", "manager"),
        ("a", "out", "Out", "out", "Out", None),
        ("b", "gone", None, "in", "In", "owner"),
    ]


def test_billing_state_transitions(spark, extracts_of):
    active = [make_billing_row(code, 1) for code in ("a", "a", "b", "torn", "quiet")]
    tables = {
        schemas.CUSTOMERS: [*active, make_billing_row("torn", 3)],
        schemas.CUSTOMER_CHANGES: [
            make_change(1, "a", 2, day=5),
            make_change(2, "b", 1, day=2),
            make_change(3, "torn", None, day=3),
            make_change(5, "new", 1, day=1),
            make_change(4, "new", 2, day=11),
        ],
    }
    assert rows_of(retention.billing_state_transitions(spark, extracts_of(tables))) == [
        ("active", "churned", 2, 2, 10),
        ("conflicting", "deleted", 1, 1, None),
    ]


def test_change_feed_lateness(spark, extracts_of):
    changes = [
        make_change(change_id, "a", 1, day=1, late=delay)
        for change_id, delay in enumerate([0, 0.5, 0.99, 3])
    ]
    source = extracts_of({schemas.CUSTOMER_CHANGES: changes + changes[-1:]})
    assert rows_of(quality.change_feed_lateness(spark, source)) == [
        (0, 3, 0, 0.75),
        (3, 1, 1, 1),
    ]


def test_churn_features_distinct(spark, extracts_of):
    experiments = [
        make_experiment(days, 1, REPORT_TIME - timedelta(days=days))
        for days in (1, 1, 31, 32)
    ]
    tables = {
        schemas.ACCOUNTS: [
            make_subscriber(account, account_number="N") for account in "ab"
        ],
        schemas.PROJECTS: [make_project(1, "N")] * 2,
        schemas.EXPERIMENTS: experiments,
    }
    result = reports.churn_features_distinct(spark, extracts_of(LOOKUP_TABLES | tables))
    bucket_columns = [f"number_of_active_experiments_{bucket}" for bucket in (1, 2, 3)]
    count_columns = ["number_of_web_projects", "number_of_experiments", *bucket_columns]
    assert rows_of(result, "account_id", *count_columns) == [
        ("a", 1, 3, 2, 1, 0),
        ("b", 1, 3, 2, 1, 0),
    ]


def test_cohort_rule_waterfall_and_plan_code_coverage(spark, extracts_of):
    accounts = [
        make_paying_account("internal", 1, customer_type="Internal"),
        make_paying_account("bronze", 2, recurly_plan_code="bronze"),
        make_paying_account("unbilled", 4, recurly_subscriber="N"),
        make_paying_account("abroad", 8, region="APAC", recurly_plan_code="Enterprise"),
        *[make_paying_account("reported", 16, recurly_plan_code="Enterprise")] * 2,
    ]
    source = extracts_of(LOOKUP_TABLES | {schemas.ACCOUNTS: accounts})
    assert rows_of(reports.cohort_rule_waterfall(spark, source)) == [
        (0, "all_accounts", 5, 31),
        (1, "customer_type", 4, 30),
        (2, "plan_code", 3, 28),
        (3, "billing", 2, 24),
        (4, "territory", 1, 16),
    ]
    assert rows_of(reports.plan_code_coverage(spark, source)) == [
        (None, True, None, 1, 4),
        ("Enterprise", True, "%nterprise%", 2, 24),
        ("bronze", False, None, 1, 2),
    ]


def test_contested_projects(spark, extracts_of):
    tables = {
        schemas.PROJECTS: [
            *(make_project(1, number) for number in "aabc"),
            make_project(2, "a"),
            make_project(2, "b", "ios"),
        ],
        schemas.EXPERIMENTS: [
            *(make_experiment(n, 1) for n in (1, 1, 2)),
            make_experiment(3, 1, None, "Not started"),
        ],
    }
    assert rows_of(quality.contested_projects(spark, extracts_of(tables))) == [
        (1, 3, "a", "c", 2, 4)
    ]


def test_emea_cohort_as_of(spark, extracts_of):
    tables = {
        schemas.ACCOUNTS: [make_subscriber(account) for account in "abc"],
        schemas.SUBSCRIPTIONS: [
            {"account_id": x, "account_code": x, "subscription_id": x} for x in "abc"
        ],
        schemas.CUSTOMERS: [make_billing_row(code, 1) for code in "abc"],
        schemas.CUSTOMER_CHANGES: [
            make_change(1, "a", 2, day=10),
            make_change(2, "b", 2, day=11),
            make_change(3, "c", None, day=2),
        ],
    }
    as_of = JULY.replace(day=10)
    cohort = reports.emea_cohort_as_of(
        spark, extracts_of(LOOKUP_TABLES | tables), as_of=as_of
    )
    assert rows_of(cohort, "account_id", "status", "end_date") == [
        ("a", "churn", None),
        ("b", "active", as_of),
    ]


def test_opportunity_verdicts(spark, extracts_of):
    opportunities = [
        make_renewal(
            "a",
            "Closed Won",
            JULY,
            opportunity_type="New",
            subscription_start_date=JULY,
        ),
        make_renewal("a", "Closed Won", JULY, opportunity_type="New"),
        make_renewal("a", "Closed Won", JULY),
        *[
            make_renewal(
                "a",
                "Closed Lost",
                JULY,
                lost_reason="Price",
                churn_category="Voluntary",
            )
        ]
        * 2,
        make_renewal(
            "a",
            "Closed Lost",
            JULY,
            lost_reason="Duplicate",
            churn_category="Voluntary",
        ),
        make_renewal("a", "Closed Lost", JULY, lost_reason="Price"),
        make_renewal("a", "Cancelled", None),
    ]
    assert rows_of(
        reports.opportunity_verdicts(
            spark, extracts_of({schemas.OPPORTUNITIES: opportunities})
        )
    ) == [
        ("Cancelled", "undated_loss", 1, 1),
        ("Closed Lost", "excused_lost_renewal", 1, 1),
        ("Closed Lost", "loss", 2, 1),
        ("Closed Lost", "unexplained_lost_renewal", 1, 1),
        ("Closed Won", "ignored", 1, 1),
        ("Closed Won", "undated_win", 1, 1),
        ("Closed Won", "win", 1, 1),
    ]


def test_renewal_rates_and_watchlist(spark, extracts_of):
    closed_at = datetime(2024, 1, 1)
    due_at = datetime(2025, 9, 1)
    tables = {
        schemas.ACCOUNTS: [
            make_paying_account(account, 100, account_number=account)
            for account in ("idle", "lost", "busy")
        ],
        schemas.PROJECTS: [make_project(1, "busy")],
        schemas.EXPERIMENTS: [
            make_experiment(n, 1, closed_at - timedelta(days=n)) for n in range(1, 11)
        ]
        + [make_experiment(11, 1, REPORT_TIME - timedelta(days=100))],
        schemas.OPPORTUNITIES: [
            *(
                make_renewal(account, "Closed Won", closed_at)
                for account in ("idle", "busy")
            ),
            make_renewal("lost", "Closed Lost", closed_at),
            *(
                make_renewal(account, "Proposal", due_at)
                for account in ("idle", "busy")
            ),
            make_renewal("idle", "Proposal", due_at + timedelta(days=365)),
            make_renewal("lost", "Proposal", closed_at),
        ],
    }
    source = extracts_of(tables)
    expected_rates = [("idle", "heavy", 1, 1, 1), ("idle", "idle", 2, 1, 0.5)]
    assert rows_of(retention.renewal_rate_by_usage(spark, source)) == expected_rates
    assert rows_of(retention.renewal_watchlist(spark, source)) == [
        ("busy", "U7", due_at, 100, "light", "idle", None, None),
        ("idle", "U7", due_at, 100, "idle", "idle", 0.5, 50),
    ]


def test_subscription_standings(spark, extracts_of):
    billing = {"paying": (4, 14), "churned": (2, 14), "other_state": (3, 14)}
    billing |= {"uncovered_plan": (1, 3), "unknown_plan": (1, 9)}
    expected = {name: name for name in (*billing, "unknown_code")} | {None: "no_code"}
    tables = {
        schemas.PLANS: [{"subscription_id": 14}, {"subscription_id": 3}],
        schemas.CUSTOMERS: [
            make_billing_row(code, *state_and_plan)
            for code, state_and_plan in billing.items()
        ]
        * 2,
        schemas.SUBSCRIPTIONS: [
            {"account_id": "a", "account_code": code} for code in expected
        ]
        * 2,
    }
    actual = rows_of(
        reports.subscription_standings(spark, extracts_of(tables)),
        "account_code",
        "standing",
    )
    assert dict(actual) == expected and len(actual) == len(expected)


def test_top_code_impact_means_match_churn_report(spark, extracts_of):
    tables = {
        schemas.ACCOUNTS: [
            make_paying_account("large", 50_000, account_number="N"),
            make_paying_account("small", 1000),
        ],
        schemas.PROJECTS: [make_project(project_id, "N") for project_id in range(30)],
    }
    source = extracts_of(LOOKUP_TABLES | tables)
    impact = {
        row[0]: row[1:] for row in rows_of(reports.top_code_impact(spark, source))
    }
    assert impact["mrr"] == ("active", 10_000, 2, 1, 50_000, 25_500, 6000)
    assert impact["number_of_web_projects"] == ("active", 20, 2, 1, 30, 15, 10.5)
    report = reports.churn_report(spark, source).collect()
    assert {name: row[-1] for name, row in impact.items()} == {
        name: sum(float(row[name]) for row in report) / 2 for name in impact
    }
