"""L2-regularised logistic regression using Newton's method, independent of where the loss is aggregated."""

import logging
from collections.abc import Callable

import numpy as np

log = logging.getLogger(__name__)

MAX_STEPS = 200

# (loss, gradient, Hessian)
Derivatives = tuple[float, np.ndarray, np.ndarray]


def log_loss(
    inputs: np.ndarray,
    actual: np.ndarray,
    weights: np.ndarray,
    coefficients: np.ndarray,
) -> Derivatives:
    """Return the weighted sum of log losses with its gradient and Hessian. Results are additive across partitions."""
    logits = inputs @ coefficients
    predicted = np.exp(-np.logaddexp(0, -logits))
    hessian = (inputs.T * (weights * predicted * (1 - predicted))) @ inputs
    return (
        weights @ (np.logaddexp(0, logits) - actual * logits),
        inputs.T @ (weights * (predicted - actual)),
        hessian,
    )


def minimise(
    loss_fn: Callable[[np.ndarray], Derivatives],
    penalties: np.ndarray,
    start: np.ndarray,
    last_step: float,
) -> np.ndarray:
    """Return the coefficients that minimise the loss plus an L2 penalty weighted by ``penalties``.

    ``last_step`` is the convergence tolerance on the step size. Logs a warning if the fit does not converge.
    """

    def regularised_loss(point: np.ndarray) -> Derivatives:
        loss, gradient, hessian = loss_fn(point)
        return (
            loss + penalties @ point**2,
            gradient + 2 * penalties * point,
            hessian + np.diag(2 * penalties),
        )

    coefficients, (loss, gradient, hessian) = start, regularised_loss(start)
    for _ in range(MAX_STEPS):
        step = np.linalg.solve(hessian, gradient)
        while (
            np.abs(step).max() >= last_step
            and (trial := regularised_loss(coefficients - step))[0] > loss
        ):
            step /= 2
        coefficients = coefficients - step
        if np.abs(step).max() < last_step:
            return coefficients
        loss, gradient, hessian = trial
    log.warning("The fit has not converged after %d Newton steps", MAX_STEPS)
    return coefficients
