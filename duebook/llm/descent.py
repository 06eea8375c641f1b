"""Adam optimizer for small models that are fitted in memory."""

from collections.abc import Callable

import numpy as np


def minimize(
    grad_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    steps: int,
    rate: float,
) -> np.ndarray:
    """Minimize an objective with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero."""
    weights = initial_weights.astype(float)
    first_moment = np.zeros(initial_weights.shape)
    second_moment = np.zeros(initial_weights.shape)
    for step in range(1, steps + 1):
        grad = grad_fn(weights)
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.05 * (grad**2 - second_moment)
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        weights -= rate * (1 - (step - 1) / steps) * update
    return weights
