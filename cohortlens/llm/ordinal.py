"""Cumulative-link ordinal regression on sparse binary features.

A row's score is the sum of its feature weights. Its grade exceeds ``g`` with probability
``sigmoid(score - thresholds[g])``: all grades share the weights and differ only in their ordered thresholds.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

MAX_STEPS = 20_000

_THRESHOLD_RIDGE = 1e-3
_MIN_THRESHOLD_GAP = 1e-3
# Convergence tolerance: the relative loss reduction still expected from a unit projected gradient step.
_TOLERANCE = 1e-7
_LOSS_HISTORY_SIZE = 10


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model with one weight per feature and an ascending threshold for each grade but the last."""

    weights: np.ndarray
    thresholds: np.ndarray

    def chances_above(self, scores: np.ndarray) -> np.ndarray:
        """Return P(grade > g) for each score and each grade g but the last. Each row sums to the expected grade."""
        return _sigmoid(scores[:, None] - self.thresholds)


def fit_ordinal(
    rows: np.ndarray,
    features: np.ndarray,
    grades: np.ndarray,
    n_features: int,
    penalty: float,
) -> OrdinalModel:
    """Fit a maximum-likelihood model with non-negative weights and a ridge ``penalty`` on them.

    Row ``rows[i]`` has feature ``features[i]``, out of ``n_features`` in total. Grades are zero-based.
    A much weaker ridge penalty keeps the thresholds finite when a grade has no rows.
    """
    n_thresholds = max(int(grades.max(initial=0)), 1)
    ridge = np.append(
        np.full(n_features, penalty), np.full(n_thresholds, _THRESHOLD_RIDGE)
    )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        # Parameter layout: the weights, the first threshold, then the gaps between consecutive thresholds.
        weights, increments = np.split(params, [n_features])
        edges = np.concatenate([[-np.inf], np.cumsum(increments), [np.inf]])
        scores = np.bincount(rows, weights[features], len(grades))
        logit_above = scores - edges[grades + 1]
        logit_below = edges[grades] - scores
        gaps = np.diff(edges)[grades]
        neg_log_likelihood = (
            np.logaddexp(0, logit_above)
            + np.logaddexp(0, logit_below)
            - np.log(-np.expm1(-gaps))
        )
        p_above = _sigmoid(logit_above)
        p_below = _sigmoid(logit_below)
        gap_term = np.exp(-gaps) / -np.expm1(-gaps)
        weight_grad = np.bincount(features, (p_above - p_below)[rows], n_features)
        lower_terms, upper_terms = (
            np.bincount(grades, p + gap_term, n_thresholds + 1)
            for p in (p_below, p_above)
        )
        threshold_grad = lower_terms[1:] - upper_terms[:-1]
        loss = neg_log_likelihood.sum() + (ridge * params) @ params / 2
        return (
            loss,
            np.append(weight_grad, np.cumsum(threshold_grad[::-1])[::-1])
            + ridge * params,
        )

    lower_bounds = np.concatenate(
        [np.zeros(n_features), [-np.inf], np.full(n_thresholds - 1, _MIN_THRESHOLD_GAP)]
    )
    support = np.append(
        np.bincount(features, minlength=n_features),
        [(grades >= grade).sum() for grade in range(n_thresholds)],
    )
    initial_params = np.append(np.zeros(n_features), np.ones(n_thresholds))
    weights, increments = np.split(
        _minimise(
            loss_and_gradient, initial_params, lower_bounds, 1 / (support + ridge + 1)
        ),
        [n_features],
    )
    return OrdinalModel(weights, np.cumsum(increments))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _minimise(
    objective: Callable, params: np.ndarray, lower_bounds: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Minimise a convex function subject to ``lower_bounds`` by spectral projected gradient (Birgin et al., 2000)."""
    loss, gradient = objective(params)
    recent_losses = deque([loss], _LOSS_HISTORY_SIZE)
    step_size = 1.0
    for _ in range(MAX_STEPS):
        if gradient @ (
            params - np.maximum(params - scale * gradient, lower_bounds)
        ) <= _TOLERANCE * (1 + loss):
            return params
        step = np.maximum(params - step_size * scale * gradient, lower_bounds) - params
        while (trial := objective(params + step))[0] > max(recent_losses) + 1e-4 * (
            gradient @ step
        ):
            step /= 2
        curvature = step @ (trial[1] - gradient)
        step_size = (step @ (step / scale)) / curvature if curvature > 0 else 1.0
        params, gradient = params + step, trial[1]
        recent_losses.append(trial[0])
    raise ArithmeticError(f"The fit did not converge in {MAX_STEPS} steps.")
