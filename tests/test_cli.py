"""Tests for the command-line interface."""

from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from accountlens import cli, reports
from accountlens.catalog import JOBS
from accountlens.config import CohortRules, Territory, TopCodeLimits, load_top_codes
from tests.support import assert_tables_equal

SETTINGS = """
[cohort]
covered_plans = [3, 5]

[territory]
role_ids = ["R9"]

[top_codes]
count = 5
"""


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


@pytest.fixture
def settings_file(tmp_path) -> str:
    path = tmp_path / "settings.toml"
    path.write_text(SETTINGS)
    return str(path)


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_passes_options_to_job_and_saves_result(spark, messy, output, settings_file):
    cli.main(
        [
            "emea_cohort",
            messy,
            "--report-time",
            "2025-01-31T08:00",
            "--rules",
            settings_file,
            "--save",
            output,
        ]
    )
    rules = CohortRules(covered_plans=(3, 5), territory=Territory(role_ids=("R9",)))
    expected = reports.emea_cohort(
        spark, messy, report_time=datetime(2025, 1, 31, 8), rules=rules
    )
    assert_tables_equal(spark.read.parquet(output), expected)


def test_report_time_accepts_now():
    options = cli.build_parser().parse_args(
        ["churn_report", "extracts", "--report-time", "now"]
    )
    assert abs(options.report_time.replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(
        minutes=1
    )


def test_limits_missing_from_config_use_defaults(settings_file):
    assert load_top_codes(settings_file) == TopCodeLimits(count=5)


def test_invalid_extract_schema_exits_with_error_message(extracts_of):
    source = extracts_of({})
    pq.write_table(pa.table({"industry_id": ["I1"]}), f"{source}/dim_industry.parquet")
    with pytest.raises(SystemExit, match="dim_industry.industry_name is missing"):
        cli.main(["active_cohort", source])


def test_run_reports_exits_with_error_message_on_missing_extracts(tmp_path):
    with pytest.raises(SystemExit, match="cust_sf_account cannot be read"):
        cli.main(["run_reports", str(tmp_path), "--report-time", "now"])


def test_run_reports_requires_report_time(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run_reports", "extracts"])
    assert "required: --report-time" in capsys.readouterr().err
