"""Fit models with a few shared parameters and one additional parameter per group.

The number of groups is unbounded, so per-group parameters stay on the executors. Each group is
one row of per-cell sums. Each task solves for its groups' parameters given the current shared
parameters, and Spark aggregates the resulting loss, gradient and Hessian, which have a small, fixed size.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.grid import Grid

# Convergence is quadratic: the error after a Newton step is roughly the square of the step size.
STEP_TOLERANCE = 1e-6
MAX_ITERATIONS = 200
_MAX_STEP = 4.0
# Relative floating-point error tolerated in a sum of doubles.
_NOISE_TOLERANCE = 1e-13


class LossTerms(NamedTuple):
    """A convex loss and its derivatives. ``mass`` is the magnitude of the terms that cancel in the gradient."""

    loss: float
    gradient: np.ndarray
    mass: np.ndarray
    hessian: np.ndarray


def build_group_vectors(
    df: DataFrame, keys: Sequence[str], grid: Grid, **measures: str
) -> DataFrame:
    """Aggregate to one row per group, with an array per keyword holding its SQL expression summed per grid cell."""
    indexed_df = df.withColumn("_cell", F.expr(grid.position))
    vector_exprs = (
        f"array({', '.join(f'double(sum(IF(_cell = {i}, {sql}, 0)))' for i in range(len(grid)))}) AS {name}"
        for name, sql in measures.items()
    )
    return indexed_df.groupBy(*keys).agg(*map(F.expr, vector_exprs))


def minimise(
    groups_df: DataFrame, loss_fn: Callable[..., tuple], penalties: np.ndarray
) -> np.ndarray:
    """Return the shared parameters that minimise a convex loss, using damped Newton's method.

    ``loss_fn(parameters, *columns)`` receives a batch of ``groups_df`` as one NumPy array per column and
    returns that batch's contribution to the four ``LossTerms`` fields. ``penalties`` holds a ridge penalty
    for each parameter. Every iteration scans ``groups_df``, so pass a stored or checkpointed DataFrame.
    """

    def compute_penalised_terms(point: np.ndarray) -> LossTerms:
        loss, gradient, mass, hessian = _aggregate_loss_terms(groups_df, loss_fn, point)
        ridge_grad = penalties * point
        return LossTerms(
            loss + ridge_grad @ point / 2,
            gradient + ridge_grad,
            mass + penalties,
            hessian + np.diag(penalties),
        )

    parameters = np.zeros(len(penalties))
    terms = compute_penalised_terms(parameters)
    damping = 1.0
    for _ in range(MAX_ITERATIONS):
        step = _compute_newton_step(terms)
        if np.abs(step).max() <= STEP_TOLERANCE:
            return parameters + step
        candidate = parameters + damping * step
        candidate_terms = compute_penalised_terms(candidate)
        if candidate_terms.loss <= terms.loss + _NOISE_TOLERANCE * (
            abs(terms.loss) + terms.mass.sum()
        ):
            parameters = candidate
            terms = candidate_terms
            damping = 1.0
        else:
            damping /= 2
    raise ArithmeticError(f"The fit did not converge in {MAX_ITERATIONS} passes.")


def _compute_newton_step(terms: LossTerms) -> np.ndarray:
    """Compute the Newton step, clipped along each eigenvector of the scaled Hessian and zero where the loss is flat."""
    scale = 1 / np.sqrt(np.where(terms.mass > 0, terms.mass, 1))
    curvatures, directions = np.linalg.eigh(terms.hessian * np.outer(scale, scale))
    directions *= scale[:, None]
    slopes = terms.gradient @ directions
    slopes[np.abs(slopes) <= _NOISE_TOLERANCE * terms.mass @ np.abs(directions)] = 0
    max_steps = _MAX_STEP / np.abs(directions).max(axis=0)
    return directions @ np.clip(
        -slopes / np.maximum(curvatures, _NOISE_TOLERANCE), -max_steps, max_steps
    )


def _aggregate_loss_terms(
    groups_df: DataFrame, loss_fn: Callable[..., tuple], parameters: np.ndarray
) -> LossTerms:
    num_params = len(parameters)
    num_slots = 1 + 2 * num_params + num_params * num_params

    def to_numpy(column: pa.Array) -> np.ndarray:
        if pa.types.is_list(column.type):
            return column.flatten().to_numpy().reshape(len(column), -1)
        return column.to_numpy()

    def sum_partition(batches):
        total = np.zeros(num_slots)
        for batch in batches:
            terms = loss_fn(parameters, *map(to_numpy, batch.columns))
            total += np.concatenate([np.ravel(term) for term in terms])
        yield pa.record_batch({"slot": np.arange(num_slots), "value": total})

    sums_df = (
        groups_df.mapInArrow(sum_partition, "slot long, value double")
        .groupBy("slot")
        .sum("value")
    )
    total = np.zeros(num_slots)
    for slot, value in sums_df.collect():
        total[slot] = value
    loss, gradient, mass, hessian = np.split(
        total, [1, 1 + num_params, 1 + 2 * num_params]
    )
    return LossTerms(
        loss.item(), gradient, mass, hessian.reshape(num_params, num_params)
    )
