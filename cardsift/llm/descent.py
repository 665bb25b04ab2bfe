"""Gradient descent for small linear models fitted on bounded samples."""

from collections.abc import Callable

import numpy as np


def minimise_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    rate: float,
) -> np.ndarray:
    """Minimise with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero so the last steps converge."""
    params = initial_params.copy()
    first_moment = np.zeros_like(initial_params)
    second_moment = np.zeros_like(initial_params)
    for step in range(1, steps + 1):
        gradient = gradient_fn(params)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        params -= rate * (1 - step / steps) * direction
    return params
