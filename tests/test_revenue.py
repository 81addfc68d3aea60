"""Tests for the revenue ledger, retention and forecasts, including incremental loads, interruptions and reruns."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from accountlens import revenue
from accountlens.operators import skew
from accountlens.revenue.ledger import quarantined_entries, revenue_ledger
from accountlens.sources.extracts import ExtractError
from accountlens.sources.schemas import (
    ACCOUNTS,
    COLUMNS,
    EXPERIMENTS,
    PROJECTS,
    REVENUE_ENTRIES,
)
from tests.messy import generate_messy_tables
from tests.support import (
    assert_tables_equal,
    run_sql_definition,
    query,
    rows_of,
    shuffled_rows,
    stopped_after,
)


def make_entry(
    entry_id: int,
    account_id: str | None,
    month: str,
    amount: int | None,
    recorded: str = "2025-06-01",
) -> dict:
    timestamps = datetime.fromisoformat(f"{month}-15"), datetime.fromisoformat(recorded)
    values = (
        entry_id,
        account_id,
        timestamps[0],
        None if amount is None else Decimal(amount),
        timestamps[1],
    )
    return dict(zip(COLUMNS[REVENUE_ENTRIES], values))


def test_late_correction_updates_all_affected_movements(spark, extracts_of, output):
    def run_close(*entries: dict, last_month: int = 6) -> list[tuple]:
        source = extracts_of({REVENUE_ENTRIES: list(entries)})
        ledger = revenue.revenue_month_close(
            spark, source, output=output, last_month=date(2025, last_month, 1)
        )
        return [(month.month, *rest) for _, month, *rest in rows_of(ledger)]

    invalid_entry = make_entry(9, "A", "2025-03", None)
    valid_entries = [
        make_entry(1, "A", "2025-03", 10),
        make_entry(2, "A", "2025-04", 30),
        make_entry(3, "A", "2025-05", 20),
    ]
    assert run_close(*valid_entries, invalid_entry, invalid_entry, last_month=5) == [
        (3, "new", 0, 10, 1),
        (4, "expansion", 10, 30, 2),
        (5, "contraction", 30, 20, 3),
    ]
    assert run_close()[-1] == (6, "churn", 20, 0, None)
    stale_entry = make_entry(6, "A", "2025-05", 99, recorded="2025-05-01")
    assert run_close(
        make_entry(4, "A", "2025-01", 5),
        make_entry(5, "A", "2025-04", 10),
        stale_entry,
        invalid_entry,
    ) == [
        (1, "new", 0, 5, 4),
        (2, "churn", 5, 0, None),
        (3, "reactivation", 0, 10, 1),
        (5, "expansion", 10, 20, 3),
        (6, "churn", 20, 0, None),
    ]
    assert rows_of(quarantined_entries(spark, output).read()) == [
        tuple(invalid_entry.values())
    ]


def test_out_of_order_repeated_and_interrupted_loads_produce_same_ledger(
    spark, extracts_of, output
):
    entries = generate_messy_tables(seed=4)[REVENUE_ENTRIES]
    loads = [extracts_of({REVENUE_ENTRIES: entries[start::3]}) for start in (2, 0, 1)]
    for load, commits in zip(loads, (3, 2, 1)):
        with stopped_after(commits):
            revenue.revenue_month_close(spark, load, output=output)
        revenue.revenue_month_close(spark, load, output=output)
    written_paths = sorted(Path(output).glob("*/*"))
    ledger = revenue.revenue_month_close(spark, loads[0], output=output)
    assert sorted(Path(output).glob("*/*")) == written_paths
    assert_tables_equal(
        ledger,
        run_sql_definition(
            extracts_of({REVENUE_ENTRIES: entries}), "revenue_month_close"
        ),
    )
    assert_tables_equal(revenue_ledger(spark, output).read(), ledger)


def test_month_close_fails_on_type_mismatch_before_writing(spark, extracts_of, output):
    path = f"{extracts_of({})}/{REVENUE_ENTRIES}.parquet"
    pq.write_table(
        pq.read_table(path)
        .drop_columns("amount")
        .append_column("amount", pa.array([], pa.float64())),
        path,
    )
    with pytest.raises(ExtractError, match="amount is double"):
        revenue.revenue_month_close(spark, str(Path(path).parent), output=output)
    assert not Path(output).exists()


def test_retention_breaks_down_year_over_year_change(spark, extracts_of):
    amounts = {
        "grows": (100, 150),
        "shrinks": (100, 80),
        "leaves": (200, -5),
        "joins": (0, 999),
    }
    rows = [
        (name, month, x)
        for name, pair in amounts.items()
        for month, x in zip(("2024-06", "2025-06"), pair)
    ]
    source = extracts_of(
        {
            REVENUE_ENTRIES: [
                make_entry(entry_id, *row) for entry_id, row in enumerate(rows)
            ]
        }
    )
    metrics = (date(2024, 6, 1), 3, 1, 400, 50, 20, 200, 230, 0.575, 0.45)
    assert rows_of(revenue.net_revenue_retention(spark, source)) == [
        (None, *metrics),
        (date(2024, 6, 1), *metrics),
    ]


@pytest.mark.parametrize("corrections", [0, 5000])
def test_retention_shuffles_entries_once_and_preaggregates_hot_keys(
    spark, extracts_of, corrections
):
    base_rows = [
        (f"A{account}", month, 10)
        for account in range(500)
        for month in ("2024-06", "2025-06")
    ]
    rows = base_rows + [("A0", "2024-06", amount) for amount in range(corrections)]
    source = extracts_of(
        {
            REVENUE_ENTRIES: [
                make_entry(entry_id, *row) for entry_id, row in enumerate(rows)
            ]
        }
    )
    with patch.object(skew, "MAX_KEY_ROWS", 1000), shuffled_rows(spark) as shuffled:
        result = revenue.net_revenue_retention(spark, source).toArrow()
    assert_tables_equal(result, run_sql_definition(source, "net_revenue_retention"))
    assert sum(shuffled) < 1.1 * len(base_rows)


@pytest.mark.parametrize("max_key_rows", [2, 100])
def test_retention_handles_duplicates_ties_and_nulls_with_and_without_skew(
    spark, extracts_of, max_key_rows
):
    entries = [
        make_entry(1, "A", "2024-06", 70),
        make_entry(2, "A", "2024-06", 100),
        make_entry(3, "A", "2024-06", 999, recorded="2024-07-01"),
        make_entry(4, "A", "2024-06", None),
        make_entry(5, "A", "2024-06", 999) | {"revenue_month": None},
        make_entry(6, "A", "2024-05", 999),
        make_entry(7, "A", "2024-05", -1),
        make_entry(8, "A", "2025-06", 50),
        make_entry(9, None, "2024-06", 999),
        make_entry(10, "", "2024-06", 100),
    ]
    with patch.multiple(skew, MAX_KEY_ROWS=max_key_rows, PROBED_SHARE=1.0):
        result = revenue.net_revenue_retention(
            spark, extracts_of({REVENUE_ENTRIES: entries * 2})
        )
    metrics = (date(2024, 6, 1), 2, 1, 200, 0, 50, 100, 50, 0.25, 0.25)
    assert rows_of(result) == [(None, *metrics), (date(2024, 6, 1), *metrics)]


def test_late_adopter_is_in_control_group_only_until_adoption(spark, extracts_of):
    amounts = {
        "early": (100, 150, 180),
        "late": (100, 100, 500),
        "never": (100, 140, 150),
    }
    rows = [
        (name, f"2025-0{4 + offset}", x)
        for name, series in amounts.items()
        for offset, x in enumerate(series)
    ]
    experiment = {"status": "Running", "experiment_type": "multivariate"}
    tables = {
        REVENUE_ENTRIES: [
            make_entry(entry_id, *row) for entry_id, row in enumerate(rows)
        ],
        ACCOUNTS: [{"account_id": name, "account_number": name} for name in amounts],
        PROJECTS: [
            {"account_id": month, "admin_account_id": name, "project_platforms": "web"}
            for month, name in ((5, "early"), (6, "late"))
        ],
        EXPERIMENTS: [
            experiment
            | {"experiment_id": n, "account_id": n, "created_gae": datetime(2025, n, 9)}
            for n in (5, 6)
        ],
    }
    counterfactual_mrr = 100 * 240 / 200 + 100 * 150 / 140
    assert rows_of(revenue.multivariate_revenue_lift(spark, extracts_of(tables))) == [
        (
            0,
            2,
            200,
            650,
            pytest.approx(counterfactual_mrr),
            pytest.approx(650 / counterfactual_mrr),
        ),
        (1, 1, 100, 180, 150, 1.2),
    ]


def test_forecast_beats_constant_mrr_baseline_and_approximates_actual_total(
    spark, large_sample
):
    result = (
        revenue.customer_value_forecast(spark, large_sample)
        .toPandas()
        .set_index("account_id")
        .astype(float)
    )
    monthly = run_sql_definition(large_sample, "monthly_revenue").to_pandas()
    future_revenue = (
        monthly[monthly.month.between(date(2023, 7, 1), date(2025, 6, 1))]
        .groupby("account_id")
        .mrr.sum()
    )
    assert np.allclose(
        result.actual, future_revenue.astype(float).reindex(result.index, fill_value=0)
    )

    def normalized_rmse(forecast) -> float:
        return np.sqrt(np.mean(((forecast - result.actual) / result.mrr) ** 2))

    assert len(result) > 5000 and result.forecast.min() >= 0
    assert normalized_rmse(result.forecast) < 0.96 * normalized_rmse(24 * result.mrr)
    assert result.forecast.sum() == pytest.approx(result.actual.sum(), rel=0.05)


def test_forecast_does_not_leak_future_data(spark, sample, extracts_of):
    filters = {
        ACCOUNTS: "true",
        PROJECTS: "true",
        EXPERIMENTS: "created_gae < '2023-07-01'",
        REVENUE_ENTRIES: "recorded_at < '2023-07-01'",
    }
    pre_cutoff = extracts_of(
        {
            name: query(sample, f"FROM {name} WHERE {predicate}").to_pylist()
            for name, predicate in filters.items()
        }
    )
    assert_tables_equal(
        *(
            revenue.customer_value_forecast(spark, source).drop("actual")
            for source in (pre_cutoff, sample)
        )
    )


@pytest.mark.parametrize(("paid_two_years_before", "forecast"), [(0, 2400), (50, 200)])
def test_forecast_handles_sparse_history(
    spark, extracts_of, paid_two_years_before, forecast
):
    entries = [
        make_entry(1, "A", "2021-06", paid_two_years_before, recorded="2021-06-30"),
        make_entry(2, "A", "2023-06", 100, recorded="2023-06-30"),
        make_entry(3, "unlisted", "2023-06", 1, recorded="2023-06-30"),
        make_entry(4, "A", "2023-06", 7),
        make_entry(5, "A", "2025-06", 40),
    ]
    source = extracts_of({ACCOUNTS: [{"account_id": "A"}], REVENUE_ENTRIES: entries})
    assert rows_of(revenue.customer_value_forecast(spark, source)) == [
        ("A", 100, 40, pytest.approx(forecast))
    ]
