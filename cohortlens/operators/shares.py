"""Compute sums alongside their totals without running a window function over a large partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.literals import literal_columns
from cohortlens.operators.grid import Grid
from cohortlens.operators.reshape import expand_rows


def sum_with_group_totals(
    df: DataFrame, by: Sequence[str], grid: Grid, measures: Sequence[str]
) -> DataFrame:
    """Sum ``measures`` per group and grid cell, adding each group's total as ``total_<measure>``.

    Rows outside the grid are ignored. A cell is returned if at least one measure is non-null in it;
    measures with no values stay null. For inputs combined with ``union_all``, this aligns them
    like a null-safe full outer join, using a single aggregation.
    """
    indexed_df = df.withColumn("_cell", F.expr(grid.position)).filter(
        "_cell IS NOT NULL"
    )
    sum_exprs = [
        f"sum(IF(_cell = {i}, {measure}, NULL)) AS {measure}_{i}"
        for measure in measures
        for i in range(len(grid))
    ]
    total_exprs = [f"sum({measure}) AS total_{measure}" for measure in measures]
    wide_df = indexed_df.groupBy(*by).agg(*map(F.expr, sum_exprs + total_exprs))
    row_exprs = (
        literal_columns(**cell) | {measure: f"{measure}_{i}" for measure in measures}
        for i, cell in enumerate(grid.cells)
    )
    cells_df = expand_rows(
        wide_df, [*by, *(f"total_{measure}" for measure in measures)], row_exprs
    )
    return cells_df.filter(
        " OR ".join(f"{measure} IS NOT NULL" for measure in measures)
    )


def sum_by(df: DataFrame, keys: Sequence[str], *measures: str) -> DataFrame:
    """Sum each measure per key, preserving its column name."""
    return df.groupBy(*keys).agg(
        *(F.expr(f"sum({measure}) AS {measure}") for measure in measures)
    )


def grand_total(df: DataFrame, measure: str) -> Column:
    """Return the sum of ``measure`` over all rows as a scalar subquery. This adds another scan of ``df``."""
    return df.agg(F.sum(measure)).scalar()
