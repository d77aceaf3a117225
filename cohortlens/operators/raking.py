"""Raking: compute weights that make a sample match several population margins at once."""

import sys
from functools import partial

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.literals import literal_list
from cohortlens.operators.grid import Grid
from cohortlens.operators.newton import build_group_vectors, minimise
from cohortlens.session import checkpoint

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def rake(
    cells_df: DataFrame,
    samples: Grid,
    group_col: str,
    margins: Grid,
    count_col: str,
    target_col: str,
) -> DataFrame:
    """Add a ``weight`` column: the product of a group factor and one factor per dimension of ``margins``.

    ``cells_df`` must have at most one row per sample, group and cell of ``margins``, with positive
    ``count_col`` and ``target_col`` values. It is read three times. Each sample is weighted independently:
    its total count is preserved, and its distribution over every margin and over the groups matches the target.

    The weights equal those of iterative proportional fitting (IPF), but Newton's method converges
    in a few passes even when sparse cells would make IPF take thousands.
    """
    sample_cols = list(samples.dimensions)
    groups_df = build_group_vectors(
        cells_df,
        [*sample_cols, group_col],
        margins,
        counts=count_col,
        targets=target_col,
    )
    groups_df = checkpoint(
        groups_df.selectExpr(f"{samples.position} AS sample", "counts", "targets")
    )
    design = np.array(margins.indicators())
    parameters = minimise(
        groups_df,
        partial(_compute_loss_terms, design),
        penalties=np.zeros(len(samples) * design.shape[1]),
    )
    factors = np.exp(parameters.reshape(len(samples), -1) @ design.T).ravel()

    index_expr = f"{samples.position} * {len(margins)} + {margins.position}"
    factor = F.expr(f"array({literal_list(factors.tolist())})[{index_expr}]")
    group_window = Window.partitionBy(*sample_cols, group_col)
    group_factor = F.sum(target_col).over(group_window) / F.sum(
        factor * F.col(count_col)
    ).over(group_window)
    # Small enough to broadcast: one row per cell of the sample grid.
    rates_df = F.broadcast(
        cells_df.groupBy(*sample_cols).agg(
            F.expr(f"sum({count_col}) / sum({target_col}) AS _rate")
        )
    )
    return cells_df.join(rates_df, sample_cols).select(
        *cells_df.columns, (F.col("_rate") * group_factor * factor).alias("weight")
    )


def _compute_loss_terms(
    design: np.ndarray,
    parameters: np.ndarray,
    samples: np.ndarray,
    counts: np.ndarray,
    targets: np.ndarray,
) -> tuple:
    """Compute a batch's loss terms. With each group scaled to its target, the gradient is the residual on the other margins."""
    num_levels = design.shape[1]
    loss = 0.0
    gradient = np.zeros_like(parameters)
    mass = np.zeros_like(parameters)
    hessian = np.zeros((len(parameters), len(parameters)))
    for sample in np.unique(samples):
        param_slice = slice(sample * num_levels, (sample + 1) * num_levels)
        row_mask = samples == sample
        log_factors = design @ parameters[param_slice]
        weighted = counts[row_mask] * np.exp(log_factors)
        shares = weighted / weighted.sum(axis=1, keepdims=True)
        group_targets = targets[row_mask].sum(axis=1)
        cell_targets = targets[row_mask].sum(axis=0)
        fitted = shares * group_targets[:, None]
        loss += (
            group_targets @ np.log(weighted.sum(axis=1)) - cell_targets @ log_factors
        )
        gradient[param_slice] = (fitted.sum(axis=0) - cell_targets) @ design
        mass[param_slice] = cell_targets @ design
        hessian[param_slice, param_slice] = (
            design.T @ (np.diag(fitted.sum(axis=0)) - fitted.T @ shares) @ design
        )
    return loss, gradient, mass, hessian
