"""Edge case tests for the column expressions."""

from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from accountlens.config import DEFAULT_RULES
from accountlens.functions import dates, hashing, numbers, predicates


@pytest.fixture
def check(spark):
    """Return a helper that checks an expression on ``(*inputs, expected)`` cases, with inputs matching ``schema``."""

    def assert_cases(expression: Column, schema: str, cases: list[tuple]) -> None:
        inputs = [case[:-1] for case in cases]
        results = spark.createDataFrame(inputs, schema).select(expression).collect()
        assert [
            (*input_row, value) for input_row, (value,) in zip(inputs, results)
        ] == cases

    return assert_cases


def apply_to_time_range(function) -> Column:
    return function(
        F.col("start").cast("timestamp_ntz"), F.col("end").cast("timestamp_ntz")
    )


def test_calendar_months_counts_only_complete_months(check):
    cases = [
        ("2024-01-31", "2024-02-29", 0),
        ("2024-02-29", "2024-01-31", 0),
        ("2024-01-31", "2024-03-30", 1),
        ("2022-01-31", "2024-02-29", 24),
        ("2024-01-15 12:00:00", "2024-02-15 11:59:59.999999", 0),
        ("2024-01-15 12:00:00", "2024-02-15 12:00:00", 1),
        ("2024-05-10", "2024-01-11", -3),
        ("2024-05-10", None, None),
        (None, "2024-05-10", None),
    ]
    check(apply_to_time_range(dates.calendar_months), "start string, end string", cases)


def test_whole_days_truncates_toward_zero_and_ignores_dst(check):
    cases = [
        ("2024-01-01 12:00:00", "2024-01-02 11:59:59", 0),
        ("2024-01-03 12:00:00", "2024-01-01 13:00:00", -1),
        ("2018-11-03 12:00:00", "2018-11-04 12:00:00", 1),
        ("0001-01-01", "9999-12-31", 3_652_058),
        (None, "2024-01-01", None),
    ]
    check(apply_to_time_range(dates.whole_days), "start string, end string", cases)


def test_micros_between_is_exact_over_full_timestamp_range(check):
    cases = [
        ("2024-01-01 00:00:00.000001", "2024-01-01", -1),
        ("0001-01-01", "9999-12-31 23:59:59.999999", 315_537_897_599_999_999),
    ]
    check(apply_to_time_range(dates.micros_between), "start string, end string", cases)


def test_timestamp_literal_converts_aware_datetime_to_utc(spark):
    aware_time = datetime(2025, 6, 30, 14, tzinfo=timezone(timedelta(hours=2)))
    assert spark.range(1).select(dates.timestamp_literal(aware_time)).first()[
        0
    ] == datetime(2025, 6, 30, 12)


def test_amounts_round_half_away_from_zero_and_pad_to_seven_characters(check):
    cases = [
        (Decimal("10000.49"), "  10000"),
        (Decimal("2.50"), "      3"),
        (Decimal("-0.40"), "      0"),
        (Decimal("-12.50"), "    -13"),
        (Decimal("-999999.49"), "-999999"),
        (Decimal("-999999.50"), "-######"),
        (Decimal("1000000.00"), " ######"),
        (None, None),
    ]
    check(
        numbers.format_amount(numbers.round_amount(F.col("amount"))),
        "amount decimal(18,2)",
        cases,
    )


def test_monthly_rate_rounds_half_to_even(check):
    cases = [
        (1, 2.0, 0),
        (3, 2.0, 2),
        (5, 2.0, 2),
        (5, -2.0, -2),
        (7, 0.0, 0),
        (7, None, 0),
    ]
    check(
        numbers.monthly_rate(F.col("count"), F.col("months")),
        "count bigint, months double",
        cases,
    )


def test_top_code_caps_only_values_above_limit(check):
    check(
        numbers.top_code(F.col("value"), 20),
        "value bigint",
        [(20, 20), (21, 21), (300, 21), (-5, -5), (None, None)],
    )


def test_age_buckets_start_at_one_day(check):
    cases = [
        (-1, None),
        (0, None),
        (1, 1),
        (31, 1),
        (32, 2),
        (186, 6),
        (187, 7),
        (None, None),
    ]
    check(numbers.age_bucket(F.col("days")), "days int", cases)


def test_covered_plan_codes(check):
    covered = [
        None,
        "null",
        "gold_d12xm",
        "gold_d_m",
        "Enterprise",
        "enterprise",
        "Platinum",
    ]
    uncovered = ["", "NULL", "goldd12xm", "x_dm", "ENTERPRISE", "bronze"]
    cases = [(code, code in covered) for code in covered + uncovered]
    check(
        predicates.has_covered_plan_code(DEFAULT_RULES),
        "recurly_plan_code string",
        cases,
    )


def test_external_customers(check):
    cases = [
        (None, True),
        ("Customer", True),
        ("INTERNAL", True),
        ("internal", False),
        ("Channel Partner", False),
    ]
    check(predicates.is_external_customer(DEFAULT_RULES), "customer_type string", cases)


def test_lost_renewal_counts_as_loss_only_with_qualifying_reason(check):
    cases = [
        ("Cancelled", None, "Duplicate", None, True),
        ("Closed Lost", "Early renewal", "Price", "Voluntary", True),
        ("Closed Lost", "Renewal", None, "Voluntary", False),
        ("Closed Lost", "Renewal", "Price", None, False),
        ("Closed Lost", "Renewal", "Duplicate", "Voluntary", False),
        ("Closed Lost", "Renewal", "Price", "Gap churn", False),
        ("Closed Lost", "New", "Price", "Voluntary", False),
    ]
    schema = "stage_name string, opportunity_type string, lost_reason string, churn_category string"
    check(predicates.null_as_false(predicates.is_loss()), schema, cases)


def test_poisson_draws_have_unit_mean_and_variance(spark):
    draw = hashing.poisson_draw(F.col("chance"))
    uniform_df = spark.range(200_000).select(hashing.hash_uniform("id").alias("chance"))
    assert tuple(uniform_df.agg(F.avg(draw), F.var_pop(draw)).first()) == pytest.approx(
        (1, 1), abs=0.02
    )


def test_fingerprints_distinguish_null_positions_and_column_boundaries(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
    ]
    duplicated_df = spark.createDataFrame(rows * 2, "one string, other string")
    assert duplicated_df.select(
        *hashing.row_fingerprint("one", "other")
    ).distinct().count() == len(rows)
