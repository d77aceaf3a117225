"""Distinct student counts per year and region, at every age and gender grain that a mart needs.

This is the only step in which the marts shuffle enrolments. Its result, ``headcounts``, counts
the students of each year and region by a bitmask of the age and gender combinations in which
they appear. It is about as small as a mart, and every mart is computed from it.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.operators import distinct
from cohortlens.operators.grid import Grid
from cohortlens.vocabulary import (
    STUDENT_TO_POPULATION_BAND,
    STUDENT_BANDS,
    STUDENT_GENDERS,
)

YEAR_REGION_KEYS = ("year", "region")
DEMOGRAPHIC_GRID = Grid(
    {"age_group": STUDENT_BANDS, "gender": STUDENT_GENDERS},
    rollups={"age_group_insee": ("age_group", STUDENT_TO_POPULATION_BAND)},
)


def build_student_bitmasks(accepted: DataFrame) -> DataFrame:
    """Build each student's age and gender bitmask (``footprint``) per year and region.

    This matches the first step of ``count_students``, so Spark reuses the cached result there while it is persisted.
    """
    return distinct.build_cell_bitmasks(
        with_year_column(accepted), ["user_id", *YEAR_REGION_KEYS], DEMOGRAPHIC_GRID
    )


def count_students(staged: DataFrame) -> DataFrame:
    """Compute headcounts from staged enrolments. Duplicate rows do not affect the result."""
    bitmasks = distinct.build_cell_bitmasks(
        with_year_column(staged), ["user_id", *YEAR_REGION_KEYS], DEMOGRAPHIC_GRID
    )
    return distinct.count_members_by_bitmask(bitmasks, YEAR_REGION_KEYS)


def count_students_with_total(accepted: DataFrame) -> DataFrame:
    """Compute headcounts and, in the same pass, a distinct student total in a row with a null ``footprint``."""
    bitmasks = distinct.build_cell_bitmasks(
        with_year_column(accepted), ["user_id", *YEAR_REGION_KEYS], DEMOGRAPHIC_GRID
    )
    group_keys = [*YEAR_REGION_KEYS, "footprint"]
    group_counts = bitmasks.groupingSets(
        [group_keys, ["user_id"]], *group_keys, "user_id"
    ).agg(F.count("*").alias("members"))
    return group_counts.groupBy(*group_keys).agg(
        F.expr("sum(IF(footprint IS NULL, 1, members)) AS members")
    )


def count_students_by_version(
    accepted: DataFrame, version_filters: Mapping[str, Column]
) -> DataFrame:
    """Compute headcounts per ``version`` in a single pass. Each version is defined by a filter on the enrolments."""
    bitmasks = distinct.build_subset_bitmasks(
        with_year_column(accepted),
        ["user_id", *YEAR_REGION_KEYS],
        DEMOGRAPHIC_GRID,
        "version",
        version_filters,
    )
    return distinct.count_members_by_bitmask(bitmasks, ["version", *YEAR_REGION_KEYS])


def count_distinct_students_by(
    headcounts: DataFrame, *dimensions: str, **coarser_grains: Sequence[str]
) -> DataFrame:
    """Count distinct students per year, region and ``dimensions``, as ``nb_etudiants``.

    Each keyword argument adds a column of that name with the distinct count at a coarser grain.
    """
    return distinct.count_distinct_by_grains(
        headcounts,
        YEAR_REGION_KEYS,
        DEMOGRAPHIC_GRID,
        [dimensions],
        "nb_etudiants",
        **coarser_grains
    )


def with_year_column(df: DataFrame) -> DataFrame:
    """Rename ``year_path_started`` to ``year`` to match the population schema."""
    return df.withColumnRenamed("year_path_started", "year")
