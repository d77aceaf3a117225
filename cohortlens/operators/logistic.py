"""Ridge logistic regression on categorical features, one of which may have unbounded cardinality."""

import sys
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from cohortlens.functions.literals import literal_list
from cohortlens.operators.grid import Grid
from cohortlens.operators.joins import lookup_join
from cohortlens.operators.newton import build_group_vectors, minimise
from cohortlens.session import checkpoint

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_GROUP_STEPS = 200
_GROUP_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LogisticModel:
    """Fitted model whose log-odds are the sum of a per-cell offset and a per-group effect."""

    grid: Grid
    offsets: tuple[float, ...]
    group: str
    effects: DataFrame

    def score(self, df: DataFrame) -> DataFrame:
        """Add a predicted ``probability`` column. Groups not seen in training get an effect of zero."""
        log_odds = f"array({literal_list(self.offsets)})[{self.grid.position}] + coalesce(_effect, 0)"
        with_effects = lookup_join(df, self.effects, [self.group])
        return with_effects.selectExpr(
            *df.columns, f"1 / (1 + exp(-({log_odds}))) AS probability"
        )


def fit_logistic(
    df: DataFrame,
    grid: Grid,
    group_column: str,
    trials: str,
    successes: str,
    group_penalty: float = 1.0,
    intercept_penalty: float = 0.0,
) -> LogisticModel:
    """Fit an intercept, an effect per value of each grid dimension, and an effect per value of ``group_column``.

    ``trials`` and ``successes`` are SQL expressions, so rows may be single observations or aggregated
    counts. The objective is the total log loss plus an L2 term of ``penalty * parameter ** 2 / 2`` for
    each parameter. The penalty for grid effects is fixed at 1.
    """
    group_vectors = checkpoint(
        build_group_vectors(
            df, [group_column], grid, trials=trials, successes=successes
        )
    )
    design = np.column_stack([np.ones(len(grid)), grid.indicators()])
    penalties = np.r_[intercept_penalty, np.ones(design.shape[1] - 1)]
    loss_terms_fn = partial(_compute_loss_terms, design, group_penalty)
    offsets = design @ minimise(
        group_vectors.select("trials", "successes"), loss_terms_fn, penalties
    )

    def solve_groups(batches):
        for batch in batches:
            counts = (
                batch[name].flatten().to_numpy().reshape(len(batch), -1)
                for name in ("trials", "successes")
            )
            yield pa.record_batch(
                {
                    group_column: batch[group_column],
                    "_effect": _fit_group_effects(offsets, *counts, group_penalty),
                }
            )

    effects = group_vectors.mapInArrow(
        solve_groups,
        f"{group_column} {dict(group_vectors.dtypes)[group_column]}, _effect double",
    )
    return LogisticModel(
        grid, tuple(offsets.tolist()), group_column, checkpoint(effects)
    )


def _compute_loss_terms(
    design: np.ndarray,
    penalty: float,
    parameters: np.ndarray,
    trials: np.ndarray,
    successes: np.ndarray,
) -> tuple:
    """Return the loss, gradient, gradient scale and Hessian for a batch of groups, with group effects profiled out."""
    offsets = design @ parameters
    effects = _fit_group_effects(offsets, trials, successes, penalty)
    log_odds = offsets + effects[:, None]
    failure_errors, success_errors, variances = _compute_errors_and_variances(
        log_odds, trials, successes
    )
    losses = (trials - successes) * np.logaddexp(
        0, log_odds
    ) + successes * np.logaddexp(0, -log_odds)
    # Each group's effect absorbs part of any change in the offsets, which reduces the curvature (Schur complement).
    hessian_correction = variances.T @ (
        variances / (variances.sum(axis=1, keepdims=True) + penalty)
    )
    return (
        losses.sum() + penalty * (effects @ effects) / 2,
        (failure_errors - success_errors).sum(axis=0) @ design,
        (failure_errors + success_errors).sum(axis=0) @ design,
        design.T @ (np.diag(variances.sum(axis=0)) - hessian_correction) @ design,
    )


def _fit_group_effects(
    offsets: np.ndarray, trials: np.ndarray, successes: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit each group's effect by Newton's method. Damping a step d to log(1 + |d|) prevents overshoot on this loss."""
    effects = np.zeros(len(trials))
    for _ in range(_MAX_GROUP_STEPS):
        failure_errors, success_errors, variances = _compute_errors_and_variances(
            offsets + effects[:, None], trials, successes
        )
        steps = ((failure_errors - success_errors).sum(axis=1) + penalty * effects) / (
            variances.sum(axis=1) + penalty
        )
        effects -= np.sign(steps) * np.log1p(np.abs(steps))
        if np.abs(steps).max() < _GROUP_TOLERANCE:
            return effects
    raise ArithmeticError(
        f"The effects of some groups did not converge in {_MAX_GROUP_STEPS} steps."
    )


def _compute_errors_and_variances(
    log_odds: np.ndarray, trials: np.ndarray, successes: np.ndarray
) -> tuple:
    """Return each cell's total absolute prediction error on failures and on successes, and its binomial variance."""
    odds = np.exp(log_odds)
    p_success = odds / (1 + odds)
    p_failure = 1 / (1 + odds)
    return (
        (trials - successes) * p_success,
        successes * p_failure,
        trials * p_success * p_failure,
    )
