"""Newton's method solvers for low-dimensional regressions where the coefficients are the output of interest.

Each iteration is one aggregation, and about six reach full precision, whereas MLlib's solvers take dozens and are less
precise. The iterations also detect when the likelihood has no unique maximum.
"""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_STEPS = 80
TOLERANCE = 1e-7
MAX_CONDITION_NUMBER = 1e12
# A large step with negligible gain means the likelihood only approaches its supremum as the coefficients diverge.
LARGE_STEP_THRESHOLD = 0.1
GAIN_TOLERANCE = 1e-10

# The value, gradient and negative Hessian of a concave function at one point.
Derivatives = tuple[float, np.ndarray, np.ndarray]
RowDerivatives = tuple[Column, Column, Column]


def fit_logistic(
    df: DataFrame, label_col: str, covariates: Sequence[str], penalty: float
) -> dict[str, float]:
    """Fit a logistic regression that minimises mean log loss plus ``penalty`` times the sum of squared coefficients.

    Returns the unpenalised ``intercept`` and the coefficients, or an empty dict unless both classes are present.
    """
    positives, negatives = df.agg(
        F.count_if(label_col), F.count_if(~F.col(label_col))
    ).first()
    if not positives or not negatives:
        return {}
    terms = [F.lit(1.0), *(F.col(name).cast("double") for name in covariates)]
    label = F.col(label_col).cast("double")
    ridge = (
        2 * penalty * (positives + negatives) * np.diag([0, *np.ones(len(covariates))])
    )

    def row_derivatives(log_odds: Column) -> RowDerivatives:
        probability = 1 / (1 + F.exp(-log_odds))
        return (
            label * log_odds - F.log1p(F.exp(log_odds)),
            label - probability,
            probability * (1 - probability),
        )

    def objective(params: np.ndarray) -> Derivatives:
        value, gradient, neg_hessian = _sum_derivatives(
            df, terms, params, row_derivatives
        )
        return (
            value - params @ ridge @ params / 2,
            gradient - ridge @ params,
            neg_hessian + ridge,
        )

    solution = _maximise(
        objective, np.array([np.log(positives / negatives), *np.zeros(len(covariates))])
    )
    return dict(zip(("intercept", *covariates), solution))


def fit_weibull(
    df: DataFrame, duration_col: str, event_col: str, covariates: Sequence[str]
) -> dict[str, float]:
    """Estimate the Weibull ``shape`` and the ``intercept`` and coefficients of ln(scale) by maximum likelihood.

    The model is parameterised by the shape k and k times the coefficients, which makes the log cumulative hazard
    linear and the log-likelihood concave. Returns an empty dict if there is no unique maximum.
    """
    exposure, num_events = df.agg(F.sum(duration_col), F.count_if(event_col)).first()
    if not num_events:
        return {}
    terms = [
        F.log(duration_col),
        F.lit(-1.0),
        *(-F.col(name).cast("double") for name in covariates),
    ]
    event = F.col(event_col).cast("double")

    def row_derivatives(log_hazard: Column) -> RowDerivatives:
        hazard = F.exp(log_hazard)
        return event * log_hazard - hazard, event - hazard, hazard

    def objective(params: np.ndarray) -> Derivatives:
        value, gradient, neg_hessian = _sum_derivatives(
            df, terms, params, row_derivatives
        )
        if params[0] <= 0:
            return -np.inf, gradient, neg_hessian
        gradient[0] += num_events / params[0]
        neg_hessian[0, 0] += num_events / params[0] ** 2
        return value + num_events * np.log(params[0]), gradient, neg_hessian

    solution = _maximise(
        objective,
        np.array([1.0, np.log(exposure / num_events), *np.zeros(len(covariates))]),
    )
    if not solution:
        return {}
    shape, *scaled_coefs = solution
    return {"shape": shape} | {
        name: value / shape
        for name, value in zip(("intercept", *covariates), scaled_coefs)
    }


def _sum_derivatives(
    df: DataFrame,
    terms: list[Column],
    params: np.ndarray,
    row_derivatives: Callable[[Column], RowDerivatives],
) -> Derivatives:
    """Sum the value, gradient and negative Hessian over ``df``, using ``terms`` weighted by ``params`` as predictor."""
    term_cols = [f"term_{i}" for i in range(len(terms))]
    linear_predictor = sum(
        term * weight for term, weight in zip(terms, params.tolist())
    )
    derivatives_df = df.select(*row_derivatives(linear_predictor), *terms).toDF(
        "value", "slope", "bend", *term_cols
    )
    gradient_sums = F.array(
        *(F.sum(F.col("slope") * F.col(name)) for name in term_cols)
    )
    upper_indices = np.triu_indices(len(terms))
    neg_hessian_sums = F.array(
        *(
            F.sum(F.col("bend") * F.col(term_cols[i]) * F.col(term_cols[j]))
            for i, j in zip(*upper_indices)
        )
    )
    value, gradient, upper_triangle = derivatives_df.agg(
        F.sum("value"), gradient_sums, neg_hessian_sums
    ).first()
    neg_hessian = np.zeros((len(terms), len(terms)))
    neg_hessian[upper_indices] = neg_hessian.T[upper_indices] = upper_triangle
    return value, np.array(gradient), neg_hessian


def _maximise(
    objective: Callable[[np.ndarray], Derivatives], start: np.ndarray
) -> list[float]:
    """Return the maximiser of a concave ``objective``, or an empty list if it has no unique, finite maximiser.

    Reaching ``MAX_STEPS`` is inconclusive and raises ``ArithmeticError``.
    """
    params = start
    step = np.zeros(len(start))
    best_value = -np.inf
    for _ in range(MAX_STEPS):
        value, gradient, neg_hessian = objective(params + step)
        if not np.isfinite(
            [value, *neg_hessian.flat]
        ).all() or value < best_value - TOLERANCE * abs(best_value):
            step = step / 2
            continue
        if _is_ill_conditioned(neg_hessian):
            return []
        params = params + step
        step = np.linalg.solve(neg_hessian, gradient)
        best_value = value
        if np.all(np.abs(step) <= TOLERANCE * (1 + np.abs(params))):
            return (params + step).tolist()
        if (
            np.abs(step).max() >= LARGE_STEP_THRESHOLD
            and gradient @ step <= GAIN_TOLERANCE
        ):
            return []
    raise ArithmeticError(f"the fit has not settled after {MAX_STEPS} steps")


def _is_ill_conditioned(neg_hessian: np.ndarray) -> bool:
    scale = np.sqrt(np.diag(neg_hessian))
    return (
        not scale.all()
        or np.linalg.cond(neg_hessian / np.outer(scale, scale)) > MAX_CONDITION_NUMBER
    )
