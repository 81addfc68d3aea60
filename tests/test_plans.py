"""Query plan tests for column pruning, predicate pushdown and shuffles."""

import re
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountlens import ingest, reports, retention
from accountlens.functions.dates import days, timestamp_literal
from accountlens.operators.running import Running, Span, aggregate_as_of
from accountlens.plans.timelines import NOW, Timelines, count_between
from accountlens.sources import schemas
from accountlens.sources.extracts import Extracts
from accountlens.usage.snapshots import age_snapshots
from tests.support import (
    AT_SCALE_SETTINGS,
    make_billing_row,
    executed_plans,
    rows_of,
    session_settings,
    shuffled_rows,
    make_subscriber,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def experiment_scans(plan: str) -> list[str]:
    """Return the details of each experiments table scan, excluding duplicates from the initial AQE plan."""
    node_ids = tuple(
        re.findall(r"Scan parquet +(\(\d+\))", plan.partition("== Initial Plan ==")[0])
    )
    scans = (
        node for node in map(str.strip, plan.split("\n\n")) if node.startswith(node_ids)
    )
    return [scan for scan in scans if "cust_gae_experiment.parquet" in scan]


def test_usage_report_scans_four_experiment_columns_once(spark, sample, plan_of):
    (scan,) = experiment_scans(plan_of(reports.usage_report(spark, sample)))
    assert (
        "struct<account_id:bigint,activation_mode:string,status:string,experiment_type:string>"
        in scan
    )
    assert "Not(EqualTo(status,Not started))" in scan


def test_churn_report_avoids_python_udfs_and_large_text_columns(spark, sample, plan_of):
    plan = plan_of(reports.churn_report(spark, sample))
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|SinglePartition|audiences", plan
    )


def test_snapshots_push_down_date_filter(spark, sample, plan_of):
    snapshots = age_snapshots(Extracts(spark, sample), [date(2025, 6, 1)])
    (scan,) = experiment_scans(plan_of(snapshots))
    assert "LessThan(created_gae,2025-06-01T00:00)" in scan


def test_subscription_spells_shuffle_once_without_skew(spark, sample, plan_of):
    plan = plan_of(retention.subscription_spells(spark, sample))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1


def test_aggregate_as_of_builds_timeline_once(spark, sample, capsys):
    changes = Extracts(spark, sample)[schemas.CUSTOMER_CHANGES]
    aggregates = {
        "so_far": Running(F.sum, F.lit(1), Span.BEFORE),
        "next_change": Running(F.min, F.col("change_id"), Span.ONWARD),
    }
    result = aggregate_as_of(
        changes.where("is_deleted"), changes, "customer_id", "changed_at", **aggregates
    )
    result.collect()
    result.explain()
    final_plan, _ = capsys.readouterr().out.split("== Initial Plan ==")
    assert final_plan.count("Union") == 1


def test_churn_report_scans_experiments_once_across_all_queries(spark, sample):
    with executed_plans(spark) as plans:
        reports.churn_report(spark, sample).collect()
    assert sum(len(experiment_scans(plan)) for plan in plans) == 1


@pytest.mark.parametrize(
    ("numbers", "projects", "experiments", "moments"),
    [(8, 2000, 10_000, 2000), (9, 2000, 10_000, 2000), (2000, 1, 10_000, 2000)],
)
def test_timeline_shuffle_size_is_linear_in_input_size(
    spark, numbers, projects, experiments, moments
):
    """Every project maps to every account number. The first number has many lookup times; the others have one each."""
    row_id = F.col("id")
    start = timestamp_literal(date(2000, 1, 1))
    projects_df = spark.range(numbers * projects).select(
        (row_id % numbers).cast("string"), F.floor(row_id / numbers)
    )
    events_df = spark.range(experiments).select(
        row_id % projects, start + days(1) * row_id
    )
    lookups_df = spark.range(moments + numbers - 1).select(
        F.greatest(row_id - moments + 1, F.lit(0))
        .cast("string")
        .alias("account_number"),
        (start + days(1) * row_id).alias("at"),
        row_id,
    )
    with session_settings(spark, AT_SCALE_SETTINGS), shuffled_rows(spark) as shuffled:
        timelines = Timelines(
            projects_df.toDF("account_number", "project_id"),
            events_df.toDF("project_id", "created"),
        )
        actual = rows_of(
            timelines.around(lookups_df, earlier=count_between(None, NOW)),
            "id",
            "earlier",
        )
    assert actual == [(day, day) for day in range(moments + numbers - 1)]
    assert max(shuffled) <= 3 * (numbers * projects + experiments + moments)


def test_widely_shared_account_number_does_not_skew_partitions(spark, extracts_of):
    accounts = [f"A{i}" for i in range(40)]
    churned_at = {
        account: datetime(2025, 1, 1) + timedelta(days=i // 2)
        for i, account in enumerate(accounts)
    }
    web_project = {"admin_account_id": "N", "project_platforms": "web"}
    running = {"status": "Running", "created_gae": datetime(2025, 1, 1)}
    source = extracts_of(
        {
            schemas.USERS: [{"user_id": "U7"}],
            schemas.PLANS: [{"subscription_id": 14}],
            schemas.ACCOUNTS: [
                make_subscriber(account, account_number="N") for account in accounts
            ],
            schemas.SUBSCRIPTIONS: [
                {"account_id": x, "account_code": "C", "subscription_id": "S"}
                for x in accounts
            ],
            schemas.CUSTOMERS: [make_billing_row("C", state=2)],
            schemas.OPPORTUNITIES: [
                {
                    "account_id": x,
                    "stage_name": "Cancelled",
                    "close_date": churned_at[x],
                }
                for x in accounts
            ],
            schemas.PROJECTS: [
                web_project | {"account_id": project_id} for project_id in range(10)
            ],
            schemas.EXPERIMENTS: [
                running | {"experiment_id": n, "account_id": n % 10} for n in range(50)
            ],
        }
    )
    with session_settings(spark, AT_SCALE_SETTINGS):
        result = reports.cohort_experiments(spark, source)
        partition_ids, ages = zip(
            *rows_of(
                result.select(
                    F.spark_partition_id(), F.round(F.col("age_in_months") * 31)
                )
            )
        )
    assert Counter(ages) == dict.fromkeys(range(20), 50 * 40 * 2)
    assert max(Counter(partition_ids).values()) < len(partition_ids) / 4


@pytest.mark.parametrize("name", ["experiment_upsert", "customer_upsert"])
def test_small_upsert_does_not_shuffle_target_table(spark, extracts_of, output, name):
    ts = datetime(2025, 7, 1)
    tables = {
        schemas.EXPERIMENTS: [
            {"experiment_id": i, "account_id": 1} for i in range(50_000)
        ],
        schemas.CUSTOMERS: [make_billing_row(f"C{i}", state=1) for i in range(50_000)],
    }
    feeds = {
        schemas.EXPERIMENT_LINES: [
            {"line_id": 1, "exported_at": ts, "raw_line": "7\t2" + "\t\\N" * 8}
        ],
        schemas.CUSTOMER_CHANGES: [
            make_billing_row("C7", 2)
            | {"change_id": 1, "is_deleted": False, "changed_at": ts}
        ],
    }
    job = getattr(ingest, name)
    before = job(spark, extracts_of(tables), output=output)
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}
    ), shuffled_rows(spark) as shuffled:
        after = job(spark, extracts_of(tables | feeds), output=output)
    assert after.subtract(before).count() == 1
    assert max(shuffled) < 10
