"""L2-regularised logistic regression on a bounded sample, for any linear operator from weights to margins."""

from collections import deque
from collections.abc import Callable

import numpy as np

LinearOperator = Callable[[np.ndarray], np.ndarray]

LBFGS_HISTORY_SIZE = 20
RELATIVE_TOLERANCE = 1e-9
SUFFICIENT_DECREASE = 1e-4


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic(
    matvec: LinearOperator,
    rmatvec: LinearOperator,
    labels: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Find the weights that minimise the logistic loss of ``matvec(weights)`` against 0/1 ``labels``, using L-BFGS.

    ``rmatvec`` applies the transpose of ``matvec``. Each weight has a positive L2 penalty, so the minimum is unique and
    the optimisation always terminates.
    """

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = matvec(weights)
        log_normaliser = np.logaddexp(0, margins)
        loss = (log_normaliser - labels * margins).sum() + (
            penalties * weights**2
        ).sum() / 2
        return (
            loss,
            rmatvec(np.exp(margins - log_normaliser) - labels) + penalties * weights,
        )

    weights, history = np.zeros(len(penalties)), deque(maxlen=LBFGS_HISTORY_SIZE)
    loss, gradient = compute_loss_and_gradient(weights)
    while True:
        step = -_lbfgs_direction(gradient, history)
        while (trial := compute_loss_and_gradient(weights + step))[
            0
        ] > loss + SUFFICIENT_DECREASE * (gradient @ step):
            step /= 2
        if not loss - trial[0] > RELATIVE_TOLERANCE * loss:
            return weights + step
        history.append((step, trial[1] - gradient))
        weights, (loss, gradient) = weights + step, trial


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian approximated from ``history``, using the two-loop recursion."""
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
