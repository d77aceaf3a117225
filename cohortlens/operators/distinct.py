"""Exact distinct counts at multiple grains with a single shuffle of the detail rows.

Distinct counts are not additive, so each grain normally needs its own shuffle. Instead, each
member's rows are aggregated into a bigint bitmask (the ``footprint`` column) with one bit per grid
cell the member appears in, and members are then counted by bitmask. A member belongs to a group
of cells if its bitmask overlaps the group's mask, so every distinct count is a simple sum over
the small table of counts. Every step uses map-side partial aggregation, so neither a hot member
nor a hot group overloads a single task.

For example, with the cells young-F, young-M, old-F and old-M as bits 0 to 3, a woman who appears
in both age groups has the bitmask 0b0101. It overlaps "young" (0b0011) and "old" (0b1100), so she
is counted once in each. It overlaps "F" (0b0101) on two bits, but she is still counted only once.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.literals import Constant, literal, literal_columns
from cohortlens.operators.grid import Grid
from cohortlens.operators.reshape import expand_rows

MAX_CELLS = 63

Grain = Sequence[str]


def build_cell_bitmasks(df: DataFrame, keys: Sequence[str], grid: Grid) -> DataFrame:
    """Return one row per ``keys`` value with its cell bitmask in ``footprint``. ``keys`` must include the member."""
    return df.groupBy(*keys).agg(F.bit_or(_cell_bit(grid)).alias("footprint"))


def explode_cell_bitmasks(member_bitmasks: DataFrame, grid: Grid) -> DataFrame:
    """Explode each bitmask into one row per cell, recovering the deduplicated input of ``build_cell_bitmasks``."""
    cells = (
        literal_columns(**cell) | {"_mask": f"{grid.mask_of(cell)}L"}
        for cell in grid.groups(grid.dimensions)
    )
    candidates = expand_rows(member_bitmasks, member_bitmasks.columns, cells)
    return candidates.filter(touches("_mask")).drop("footprint", "_mask")


def build_subset_bitmasks(
    df: DataFrame,
    keys: Sequence[str],
    grid: Grid,
    label_column: str,
    subsets: Mapping[Constant, Column],
) -> DataFrame:
    """Build cell bitmasks for several, possibly overlapping, subsets of the rows in a single aggregation.

    ``subsets`` maps each value of the new ``label_column`` to the filter condition for that subset.
    """
    with_bits = df.withColumn("_bit", _cell_bit(grid))
    aggregated = with_bits.groupBy(*keys).agg(
        *(
            F.bit_or(F.when(condition, F.col("_bit"))).alias(f"_in_{i}")
            for i, condition in enumerate(subsets.values())
        )
    )
    projections = (
        {label_column: literal(name), "footprint": f"_in_{i}"}
        for i, name in enumerate(subsets)
    )
    return expand_rows(aggregated, keys, projections).filter("footprint IS NOT NULL")


def count_members_by_bitmask(
    member_bitmasks: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Count the ``members`` with each bitmask, grouped by the ``by`` columns."""
    return member_bitmasks.groupBy(*by, "footprint").agg(F.expr("count(*) AS members"))


def count_distinct_by_grains(
    bitmask_counts: DataFrame,
    by: Sequence[str],
    grid: Grid,
    grains: Sequence[Grain],
    name: str,
    **parent_grains: Grain,
) -> DataFrame:
    """Return the distinct member count of every non-empty group, in the column ``name``.

    ``grains`` are grouping sets of grid labels; labels outside a row's grouping set are null. Each
    keyword argument adds a column with the distinct count of the row's parent group at that grain.
    """
    labels = list(dict.fromkeys(label for grain in grains for label in grain))
    groups = [
        literal_columns(**dict.fromkeys(labels) | group)
        | {
            f"{metric}_mask": f"{grid.mask_of(group, metric_grain)}L"
            for metric, metric_grain in {name: grain, **parent_grains}.items()
        }
        for grain in grains
        for group in grid.groups(grain)
    ]
    mask_columns = {metric: f"{metric}_mask" for metric in (name, *parent_grains)}
    counts = (
        expand_rows(bitmask_counts, [*by, "footprint", "members"], groups)
        .filter(" OR ".join(map(touches, mask_columns.values())))
        .groupBy(*by, *labels)
        .agg(
            *(
                count_members_in_mask(mask).alias(metric)
                for metric, mask in mask_columns.items()
            )
        )
    )
    return counts.filter(f"{name} > 0") if parent_grains else counts


def count_members_in_mask(mask: int | str) -> Column:
    """Return an aggregate over bitmask counts that gives the number of distinct members in the cells of ``mask``."""
    return F.expr(f"sum(IF({touches(mask)}, members, 0))")


def count_overlapping_groups(grid: Grid, grain: Grain) -> Column:
    """Count the groups at ``grain`` that overlap a row's ``footprint`` bitmask."""
    return F.expr(
        " + ".join(
            f"bigint({touches(grid.mask_of(group))})" for group in grid.groups(grain)
        )
    )


def touches(mask: int | str) -> str:
    """Return a SQL predicate that tests whether a row's ``footprint`` bitmask overlaps ``mask``."""
    return f"(footprint & {mask}) != 0"


def _cell_bit(grid: Grid) -> Column:
    if len(grid) > MAX_CELLS:
        raise ValueError(
            f"A footprint holds at most {MAX_CELLS} cells, but the grid has {len(grid)}."
        )
    return F.expr(f"shiftleft(1L, {grid.position})")
