"""Test the models against small local reference fits and on held-out data."""

from collections import defaultdict
from datetime import datetime
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from accountlens import models
from accountlens.config import REPORT_TIME
from accountlens.models import likelihood
from accountlens.models.risk import (
    TRAINING_CUTOFF,
    load_risk_model,
    get_risk_metrics_table,
)
from accountlens.models.risk_features import (
    RISK_FEATURES,
    FEATURE_GROUPS,
    build_customer_features,
)
from accountlens.models.segments import SHARE_COLUMNS, get_segments_table
from accountlens.sources import schemas
from accountlens.sources.extracts import Extracts
from tests.messy import generate_messy_tables
from tests.support import (
    assert_tables_equal,
    run_sql_definition,
    rows_of,
    session_settings,
)


@pytest.fixture(params=["sample", "messy"])
def source(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def trained(spark, large_sample, tmp_path_factory) -> tuple[pd.DataFrame, str]:
    """Train the risk model on the large sample and return its held-out scores and model directory."""
    model_dir = str(tmp_path_factory.mktemp("risk"))
    return (
        models.churn_risk_scores(spark, large_sample, output=model_dir).toPandas(),
        model_dir,
    )


def join_account_definitions(
    source: str, left_name: str, right_name: str
) -> pd.DataFrame:
    """Join the results of two SQL definitions on ``account_id`` and add a ``has_csm`` flag."""
    left, right, managers = (
        run_sql_definition(source, name).to_pandas()
        for name in (left_name, right_name, "success_managers")
    )
    accounts = left.merge(right, on="account_id")
    return accounts.assign(has_csm=accounts.account_id.isin(managers.account_id))


def until(tables: dict[str, list[dict]], cutoff: datetime) -> dict[str, list[dict]]:
    """Return the extracts with experiments filtered to those created before ``cutoff``."""
    prior_experiments = [
        row
        for row in tables[schemas.EXPERIMENTS]
        if row["created_gae"] and row["created_gae"] < cutoff
    ]
    return tables | {schemas.EXPERIMENTS: prior_experiments}


def squared_error(points: np.ndarray, weights: np.ndarray, labels: np.ndarray) -> float:
    cluster_masks = [labels == label for label in set(labels)]
    residuals = [
        points[mask] - np.average(points[mask], axis=0, weights=weights[mask])
        for mask in cluster_masks
    ]
    return sum(
        weights[mask] @ (residual**2).sum(axis=1)
        for mask, residual in zip(cluster_masks, residuals)
    )


def least_squared_error(points: np.ndarray, weights: np.ndarray) -> float:
    """Return the lowest weighted squared error over random restarts of Lloyd's algorithm with k=4."""
    rng, errors = np.random.default_rng(0), []
    for _ in range(200):
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(20):
            labels = (
                ((points[:, np.newaxis] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            )
            centroids = [
                np.average(points, axis=0, weights=weights * (labels == label))
                for label in set(labels)
            ]
        errors.append(squared_error(points, weights, labels))
    return min(errors)


@pytest.mark.parametrize(
    "name", sorted(set(models.__all__) - {"usage_tier_projection"})
)
def test_empty_input_returns_no_rows(spark, empty, name):
    assert getattr(models, name)(spark, empty).isEmpty()


def test_churn_coefficients_minimise_penalised_log_loss(spark, source):
    accounts = join_account_definitions(source, "billed_accounts", "account_usage")
    terms = {
        "intercept": np.ones(len(accounts)),
        "log_projects": np.log1p(accounts.projects),
        "log_experiments": np.log1p(accounts.experiments),
        "multivariate": accounts.multivariate > 0,
        "has_csm": accounts.has_csm,
    }
    design = np.column_stack(list(terms.values())).astype(float)
    churned = accounts.churned.to_numpy(float)
    penalty = np.diag([0, 1, 1, 1, 1]) * 0.01 * len(accounts)
    weights = np.zeros(len(terms))
    for _ in range(25):
        probability = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T * (probability * (1 - probability)) @ design + penalty
        weights -= np.linalg.solve(
            hessian, design.T @ (probability - churned) + penalty @ weights
        )
    assert dict(rows_of(models.churn_driver_model(spark, source))) == pytest.approx(
        dict(zip(terms, weights)), abs=1e-7
    )


def test_churn_coefficients_require_both_classes(spark, extracts_of):
    tables = generate_messy_tables(seed=6)
    paying = [
        row | {"current_subscription_state_id": 1} for row in tables[schemas.CUSTOMERS]
    ]
    assert models.churn_driver_model(
        spark, extracts_of(tables | {schemas.CUSTOMERS: paying})
    ).isEmpty()


def test_lifetime_estimates_maximise_likelihood(spark, source):
    accounts = join_account_definitions(
        source, "observed_lifetimes", "numbered_accounts"
    )
    revenue = accounts.monthly_recurring_revenue.astype(float).fillna(0).clip(lower=0)

    def log_likelihood(
        shape: float, intercept: float, has_csm: float, log_mrr: float
    ) -> float:
        residual = (
            np.log(accounts.days + 1)
            - intercept
            - has_csm * accounts.has_csm
            - log_mrr * np.log1p(revenue)
        )
        return (
            accounts.churned * (np.log(shape) + shape * residual)
            - np.exp(shape * residual)
        ).sum()

    fitted = dict(rows_of(models.time_to_churn_model(spark, source)))
    perturbed = [
        fitted | {term: value + step}
        for term, value in fitted.items()
        for step in (-1e-5, 1e-5)
    ]
    assert log_likelihood(**fitted) > max(
        log_likelihood(**params) for params in perturbed
    )


@pytest.mark.parametrize(
    "flaw", ["no_managers", "equal_revenue", "managed_accounts_never_leave"]
)
def test_lifetime_model_returns_no_rows_without_unique_mle(spark, extracts_of, flaw):
    tables = generate_messy_tables(seed=7)
    churned = {
        account
        for (account,) in rows_of(
            run_sql_definition(extracts_of(tables), "losses"), "account_id"
        )
    }
    overrides = {
        "no_managers": {schemas.TEAM_MEMBERS: []},
        "equal_revenue": {
            schemas.ACCOUNTS: [
                row | {"monthly_recurring_revenue": Decimal(9)}
                for row in tables[schemas.ACCOUNTS]
            ]
        },
        "managed_accounts_never_leave": {
            schemas.TEAM_MEMBERS: [
                row
                for row in tables[schemas.TEAM_MEMBERS]
                if row["account_id"] not in churned
            ]
        },
    }
    assert models.time_to_churn_model(
        spark, extracts_of(tables | overrides[flaw])
    ).isEmpty()


def test_fit_raises_when_not_converged(spark, messy, monkeypatch):
    monkeypatch.setattr(likelihood, "MAX_STEPS", 2)
    with pytest.raises(ArithmeticError, match="not settled"):
        models.time_to_churn_model(spark, messy)


def test_segments_are_near_optimal_and_centroids_are_stored(spark, source, output):
    assignments = models.usage_segments(spark, source, output=output).toPandas()
    counts = (
        run_sql_definition(source, "stream_usage_counters")
        .to_pandas()
        .merge(assignments, on="account_number", how="outer")
    )
    assert np.allclose(
        counts.manual_share,
        counts.manually_activated_experiments / counts.number_of_experiments,
    )
    assert np.allclose(
        counts.multipage_share,
        counts.multipage_experiments / counts.number_of_experiments,
    )

    distinct = assignments.value_counts([*SHARE_COLUMNS, "segment"]).reset_index()
    points, weights, labels = (
        distinct[columns].to_numpy()
        for columns in (list(SHARE_COLUMNS), "count", "segment")
    )
    assert not distinct.duplicated(list(SHARE_COLUMNS)).any()
    assert set(labels) == {0, 1, 2, 3}
    assert squared_error(points, weights, labels) <= 1.03 * least_squared_error(
        points, weights
    )

    stored = get_segments_table(spark, output).read().toPandas().sort_values("segment")
    assert list(stored.accounts) == list(assignments.groupby("segment").size())
    assert np.allclose(
        stored[list(SHARE_COLUMNS)],
        assignments.groupby("segment")[list(SHARE_COLUMNS)].mean(),
    )


def test_segments_do_not_depend_on_partitioning(spark, sample):
    baseline = rows_of(models.usage_segments(spark, sample))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert rows_of(models.usage_segments(spark, sample)) == baseline


@pytest.mark.parametrize("kinds", [1, 3, 4])
def test_few_distinct_points_each_get_a_segment(spark, extracts_of, kinds):
    variants = [
        {},
        {"activation_mode": "manual"},
        {"experiment_type": "multipage"},
        {"activation_mode": "conditional"},
    ]
    tables = {
        schemas.PROJECTS: [
            {"account_id": n, "admin_account_id": f"N{n}", "project_platforms": "web"}
            for n in range(8)
        ],
        schemas.EXPERIMENTS: [
            {"experiment_id": n, "account_id": n, "status": "Running"}
            | variants[n % kinds]
            for n in range(8)
        ],
    }
    segments = models.usage_segments(spark, extracts_of(tables))
    assert set(rows_of(segments, "segment")) == {(segment,) for segment in range(kinds)}


@pytest.mark.parametrize("size", ["sample", "large_sample"])
def test_forecast_beats_previous_quarter_baseline(spark, request, size):
    forecasts = models.usage_forecast(spark, request.getfixturevalue(size)).toPandas()
    model_rmsle, baseline_rmsle = (
        np.sqrt(np.mean((np.log1p(predicted) - np.log1p(forecasts.actual)) ** 2))
        for predicted in (forecasts.forecast, forecasts.previous_quarter)
    )
    assert model_rmsle <= 0.95 * baseline_rmsle


def test_forecast_has_correct_counts_and_no_data_leakage(spark, extracts_of):
    tables = generate_messy_tables(seed=8)
    cutoff = datetime(2025, 4, 1)
    source = extracts_of(tables)
    creation_times = defaultdict(list)
    for account_number, created in rows_of(
        run_sql_definition(source, "number_experiments"), "number", "created"
    ):
        creation_times[account_number] += [created] if created else []
    quarters = [(datetime(2025, 1, 1), cutoff), (cutoff, datetime(2025, 7, 1))]
    expected = [
        (
            account_number,
            *(sum(start <= ts < end for ts in created) for start, end in quarters),
        )
        for account_number, created in creation_times.items()
        if created and min(created) < cutoff
    ]

    forecasts = models.usage_forecast(spark, source)
    assert (
        rows_of(forecasts, "account_number", "previous_quarter", "actual") == expected
    )
    assert all(0 <= forecast < np.inf for (forecast,) in rows_of(forecasts, "forecast"))
    cutoff_forecasts = models.usage_forecast(spark, extracts_of(until(tables, cutoff)))
    assert_tables_equal(cutoff_forecasts.drop("actual"), forecasts.drop("actual"))


def test_risk_is_scored_for_customers_active_at_cutoff(spark, messy):
    def get_account_ids(
        definition: str, time_column: str, before: datetime
    ) -> set[str]:
        return {
            account
            for account, ts in rows_of(
                run_sql_definition(messy, definition), "account_id", time_column
            )
            if ts and ts < before
        }

    customers = get_account_ids("wins", "won_at", TRAINING_CUTOFF) - get_account_ids(
        "losses", "lost_at", TRAINING_CUTOFF
    )
    churned = get_account_ids("losses", "lost_at", datetime(2025, 7, 1))
    scores = rows_of(models.churn_risk_scores(spark, messy))
    assert [row[:2] for row in scores] == [
        (account, account in churned) for account in sorted(customers - {"unlisted"})
    ]
    assert all(0 <= risk <= 1 for _, _, risk in scores)


def test_risk_features_have_no_data_leakage(spark, extracts_of):
    tables = generate_messy_tables(seed=9)
    full, truncated = (
        Extracts(spark, extracts_of(dataset))
        for dataset in (tables, until(tables, TRAINING_CUTOFF))
    )
    assert_tables_equal(
        build_customer_features(truncated, TRAINING_CUTOFF),
        build_customer_features(full, TRAINING_CUTOFF),
    )


def test_held_out_risk_is_calibrated_and_ranks_churners_higher(spark, trained):
    scores, model_dir = trained
    n_churned = scores.churned.sum()
    n_retained = (~scores.churned).sum()
    auc = (
        scores.risk.rank()[scores.churned].sum() - n_churned * (n_churned + 1) / 2
    ) / (n_churned * n_retained)
    assert auc >= 0.62
    assert scores.risk.mean() == pytest.approx(scores.churned.mean(), rel=0.05)
    assert get_risk_metrics_table(
        spark, model_dir
    ).read().first().held_out_auc == pytest.approx(auc, abs=1e-12)


def test_saved_model_explains_highest_risk_accounts(spark, sample, trained):
    reasons = models.churn_explanations(
        spark, sample, model_folder=trained[1]
    ).toPandas()
    assert (
        0
        < reasons.account_id.nunique()
        < len(run_sql_definition(sample, "lifetimes")) / 4
    )
    assert set(reasons.feature) <= set(RISK_FEATURES)
    assert (reasons.contribution > 0).all()
    for _, account_reasons in reasons.sort_values("reason_rank").groupby("account_id"):
        assert list(account_reasons.reason_rank) == [1, 2, 3][: len(account_reasons)]
        assert account_reasons.contribution.is_monotonic_decreasing
        assert account_reasons.theme.is_unique


def test_contributions_sum_log_odds_effects_per_feature_group(spark, sample, trained):
    customers = (
        build_customer_features(Extracts(spark, sample), REPORT_TIME)
        .toPandas()
        .set_index("account_id")
    )
    log_features = np.log1p(customers[list(RISK_FEATURES)])
    effects = (log_features - log_features.mean()) * load_risk_model(
        spark, trained[1]
    ).coefficients.toArray()
    for reason in models.churn_explanations(
        spark, sample, model_folder=trained[1]
    ).collect():
        group_effects = effects.loc[
            reason.account_id, list(FEATURE_GROUPS[reason.theme])
        ]
        assert (reason.contribution, reason.feature) == (
            pytest.approx(group_effects.sum()),
            group_effects.idxmax(),
        )
