"""Logistic regression on a bounded sample of sparse rows.

Error-correcting output codes and classifier chains each need dozens of small fits. Since the sample
is already bounded, fitting in NumPy takes less time than launching a Spark job per optimiser step.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from starloom.llm.words import Lists

_TOLERANCE = 1e-4
_LBFGS_HISTORY_SIZE = 8


@dataclass(frozen=True)
class SparseRows:
    """A CSR-style sparse matrix with ``width`` columns, stored as each row's column indices and values."""

    columns: Lists
    values: np.ndarray
    width: int

    def dot(self, coefficients: np.ndarray) -> np.ndarray:
        products = (
            coefficients.astype(np.float32, copy=False)[self.columns.values]
            * self.values
        )
        return Lists(products, self.columns.offsets).sums().astype(np.float64)

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns.values,
            np.repeat(row_weights, self.columns.sizes) * self.values,
            self.width,
        )

    def occurrences(self) -> "SparseRows":
        """Return a matrix counting the occurrences of each column index in each row."""
        return SparseRows(self.columns, np.float32(1), self.width)

    def compact(self) -> tuple[np.ndarray, "SparseRows"]:
        """Return the indices of the used columns and a matrix with the unused columns dropped."""
        is_used = np.bincount(self.columns.values, minlength=self.width) > 0
        reindexed = self.columns.look_up(np.cumsum(is_used) - 1)
        return np.flatnonzero(is_used), SparseRows(
            reindexed, self.values, int(is_used.sum())
        )


@dataclass(frozen=True)
class SparseProduct:
    """The lazy product ``left @ right``. It is never materialised, so each row of ``right`` is stored only once."""

    left: SparseRows
    right: SparseRows

    @property
    def width(self) -> int:
        return self.right.width

    def dot(self, coefficients: np.ndarray) -> np.ndarray:
        return self.left.dot(self.right.dot(coefficients))

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        return self.right.column_sums(self.left.column_sums(row_weights))

    def occurrences(self) -> "SparseProduct":
        return SparseProduct(self.left.occurrences(), self.right.occurrences())


Sparse = SparseRows | SparseProduct


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic(
    sparse: Sparse,
    dense: np.ndarray,
    is_positive: np.ndarray,
    weights: np.ndarray,
    l2_penalty: float,
    power: int = 1,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a logistic regression and return the ``sparse`` and ``dense`` coefficients. Zero-weight rows are ignored.

    Each sparse column is first scaled by the log ratio of its frequencies in the two classes (Wang
    and Manning, 2012), so ``l2_penalty`` shrinks rare but discriminative features less than the rest.
    The log ratio is raised to ``power``; higher values strengthen this effect.
    """
    scale = (
        _log_ratios(sparse, is_positive & (weights > 0), ~is_positive & (weights > 0))
        ** power
    )
    signs = np.where(is_positive, 1.0, -1.0)

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        margins = signs * (
            sparse.dot(params[: sparse.width] * scale) + dense @ params[sparse.width :]
        )
        errors = -signs * weights * sigmoid(-margins)
        gradient = (
            np.concatenate([sparse.column_sums(errors) * scale, errors @ dense])
            + l2_penalty * params
        )
        return (
            _inner_product(weights, np.logaddexp(0, -margins))
            + l2_penalty * _inner_product(params, params) / 2,
            gradient,
        )

    solution = _minimise(loss_and_gradient, np.zeros(sparse.width + dense.shape[1]))
    return solution[: sparse.width] * scale, solution[sparse.width :]


def _log_ratios(
    sparse: Sparse, is_positive: np.ndarray, is_negative: np.ndarray
) -> np.ndarray:
    """Return each column's log frequency ratio between positive and negative rows, smoothed towards 0 if rare."""
    occurrences = sparse.occurrences()
    counts = [occurrences.column_sums(mask) for mask in (is_positive, is_negative)]
    totals = [count.sum() + 1 for count in counts]
    smoothing = 2 / sum(totals)
    return np.log(counts[0] / totals[0] + smoothing) - np.log(
        counts[1] / totals[1] + smoothing
    )


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex function with L-BFGS until the relative loss reduction is within tolerance."""
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    while gradient.any():
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * _inner_product(
            gradient, step
        ):
            step /= 2
        if loss - trial[0] <= _TOLERANCE * loss:
            return params + step
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply ``gradient`` by the inverse Hessian approximated from ``history`` (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / np.sqrt(_inner_product(gradient, gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(
            _inner_product(step, direction) / _inner_product(step, grad_delta)
        )
        direction -= alphas[-1] * grad_delta
    direction *= _inner_product(*history[-1]) / _inner_product(
        history[-1][1], history[-1][1]
    )
    for step, grad_delta in history:
        direction += step * (
            alphas.pop()
            - _inner_product(grad_delta, direction) / _inner_product(step, grad_delta)
        )
    return direction


def _inner_product(a: np.ndarray, b: np.ndarray) -> float:
    """Compute the inner product without BLAS, whose result depends on the number of threads."""
    return float(np.einsum("i,i", a, b))
