"""Batched Newton's method for small convex problems that share each pass over the data."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

MAX_PASSES = 100
MAX_STEP_SIZE = 16.0


class ConvergenceError(ArithmeticError):
    """Raised when the solver does not converge. Its weights must not be saved as a model."""


class TaylorExpansion(NamedTuple):
    """Loss, gradient and Hessian at a point. The first axis of each array indexes the problems."""

    loss: np.ndarray
    gradient: np.ndarray
    hessian: np.ndarray

    def newton_steps(self) -> np.ndarray:
        return -np.linalg.solve(self.hessian, self.gradient[..., None])[..., 0]


def minimize(
    objective: Callable[[np.ndarray, np.ndarray], TaylorExpansion],
    start: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Return one row of optimised parameters per problem. Each call to ``objective`` runs one Spark job.

    A step that increases the loss is halved. A problem converges once its next step's predicted decrease is at most
    ``tolerance`` times its loss. ``objective`` receives the parameters and a mask of converged problems.
    Those are no longer updated, so their Hessians can be any non-singular matrix.
    """
    best_params = start.astype(float)
    steps = np.zeros(start.shape)
    best_loss = np.full(len(start), np.inf)
    converged = np.zeros(len(start), bool)
    for _ in range(MAX_PASSES):
        trial = objective(best_params + steps, converged)
        improved = ~converged & (trial.loss <= best_loss)
        best_params[improved] += steps[improved]
        best_loss[improved] = trial.loss[improved]
        steps[~converged] /= 2
        full_steps = trial.newton_steps()
        steps[improved] = _clip_steps(
            full_steps, MAX_STEP_SIZE + np.abs(best_params).max(axis=1)
        )[improved]
        predicted_decrease = -(trial.gradient * full_steps).sum(axis=1) / 2
        converged |= improved & (predicted_decrease <= tolerance * best_loss)
        if converged.all():
            return best_params + steps
    raise ConvergenceError(f"Newton's method did not converge in {MAX_PASSES} passes")


def _clip_steps(steps: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Scale each step down so that its infinity norm does not exceed its limit.

    Where the loss is nearly linear, a full Newton step is so large that backtracking would take dozens of passes.
    """
    return steps / np.maximum(np.abs(steps).max(axis=1) / limits, 1)[:, None]
