"""Student-level analyses: distinct student counts, retention and regional trends.

``staged_enrolments`` may or may not be deduplicated.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.literals import literal, literal_list
from cohortlens.functions.numbers import ratio
from cohortlens.operators import distinct
from cohortlens.operators.checks import count_rows
from cohortlens.operators.grid import Grid
from cohortlens.operators.ranking import rank_by_count
from cohortlens.operators.reshape import expand_rows, union_all
from cohortlens.plans.headcounts import (
    DEMOGRAPHIC_GRID,
    YEAR_REGION_KEYS,
    with_year_column,
)
from cohortlens.plans.marts import CELL_KEYS
from cohortlens.plans.staging import clean_enrolments
from cohortlens.vocabulary import MEN, UNDECLARED, WOMEN, YEARS

START_YEAR_GRID = Grid({"year_path_started": YEARS})
YEAR_MASKS = {
    year: START_YEAR_GRID.mask_of({"year_path_started": year}) for year in YEARS
}


def count_enrolments(enrolments: DataFrame) -> DataFrame:
    """Count raw records per cleaned cell for the study years, with no other filtering or deduplication."""
    cleaned = with_year_column(clean_enrolments(enrolments))
    return count_rows(
        cleaned.filter(f"year IN ({literal_list(YEARS)})"), CELL_KEYS, "nb_enrolments"
    )


def distinct_students_cube(staged_enrolments: DataFrame) -> DataFrame:
    """Count distinct students for all 16 grouping sets of year, region, age band and gender; null means all.

    A plain cube would shuffle each row 16 times. Only region has no fixed list of values,
    so each row is shuffled twice, with and without it, and bitmasks cover the other dimensions.
    """
    region_projections = [{"region": "region"}, {"region": "NULL"}]
    expanded = expand_rows(
        staged_enrolments,
        ["user_id", "year_path_started", *DEMOGRAPHIC_GRID.dimensions],
        region_projections,
    )
    year_filters = {year: F.col("year_path_started") == year for year in YEARS} | {
        None: F.lit(True)
    }
    student_bitmasks = distinct.build_subset_bitmasks(
        expanded, ["user_id", "region"], DEMOGRAPHIC_GRID, "year", year_filters
    )
    grains = [
        grain
        for size in range(3)
        for grain in combinations(DEMOGRAPHIC_GRID.dimensions, size)
    ]
    # Add a zero-count row so that the grand total is present even when there are no students.
    zero_count_row = staged_enrolments.sparkSession.sql(
        "SELECT 1L AS footprint, 0L AS members"
    )
    bitmask_counts = union_all(
        [
            distinct.count_members_by_bitmask(student_bitmasks, YEAR_REGION_KEYS),
            zero_count_row,
        ]
    )
    counts = distinct.count_distinct_by_grains(
        bitmask_counts, YEAR_REGION_KEYS, DEMOGRAPHIC_GRID, grains, "nb_etudiants"
    )
    is_grand_total = " AND ".join(f"{name} IS NULL" for name in CELL_KEYS)
    return counts.filter(f"nb_etudiants > 0 OR ({is_grand_total})")


def find_students_in_multiple_cells(staged_enrolments: DataFrame) -> DataFrame:
    """Return students who appear in multiple cells in a year, with their region, age band and gender counts."""
    student_year_keys = ["user_id", "year_path_started"]
    per_region = distinct.build_cell_bitmasks(
        staged_enrolments, [*student_year_keys, "region"], DEMOGRAPHIC_GRID
    )
    per_year = per_region.groupBy(*student_year_keys).agg(
        F.sum(F.bit_count("footprint")).alias("nb_cells"),
        F.count("*").alias("nb_regions"),
        F.bit_or("footprint").alias("footprint"),
    )
    return per_year.filter("nb_cells > 1").select(
        *student_year_keys,
        "nb_cells",
        "nb_regions",
        distinct.count_overlapping_groups(DEMOGRAPHIC_GRID, ["age_group"]).alias(
            "nb_age_groups"
        ),
        distinct.count_overlapping_groups(DEMOGRAPHIC_GRID, ["gender"]).alias(
            "nb_genders"
        ),
    )


def gender_nonresponse(profile: DataFrame) -> DataFrame:
    """Compute the undeclared gender share per year and region, with lower and upper bounds on the share of women."""
    genders = {"nb_women": WOMEN, "nb_men": MEN, "nb_unknown": UNDECLARED}
    counts = (
        with_year_column(profile)
        .groupBy(*YEAR_REGION_KEYS)
        .agg(
            *(
                F.expr(
                    f"sum(IF(gender = {literal(gender)}, nb_etudiants, 0)) AS {name}"
                )
                for name, gender in genders.items()
            )
        )
    )
    women, men, unknown = map(F.col, genders)
    total = women + men + unknown
    return counts.withColumns(
        {
            "unknown_share": unknown / total,
            "women_share_declared": ratio(women, women + men),
            "women_share_min": women / total,
            "women_share_max": (women + unknown) / total,
        }
    )


def build_active_year_bitmasks(staged_enrolments: DataFrame) -> DataFrame:
    """Return one row per student, with a ``footprint`` bitmask of the years in which they started a course."""
    return distinct.build_cell_bitmasks(staged_enrolments, ["user_id"], START_YEAR_GRID)


def count_returning_students(staged_enrolments: DataFrame) -> DataFrame:
    """Group students into cohorts by first year, and count those who start a course in that year and each later one."""
    active_conditions = {
        year: distinct.touches(mask) for year, mask in YEAR_MASKS.items()
    }
    first_year = F.expr(
        f"CASE {' '.join(f'WHEN {condition} THEN {year}' for year, condition in active_conditions.items())} END"
    )
    cohorts = distinct.count_members_by_bitmask(
        build_active_year_bitmasks(staged_enrolments), []
    ).groupBy(first_year.alias("first_year"))
    counts = cohorts.agg(
        F.sum("members").alias("cohort_size"), *_build_yearly_count_columns()
    )
    year_projections = (
        {
            "year": literal(year),
            "cohort_size": "cohort_size",
            "nb_active": f"students_{year}",
        }
        for year in YEARS
    )
    retention = expand_rows(counts, ["first_year"], year_projections).filter(
        "year >= first_year"
    )
    return retention.withColumn("active_share", F.expr("nb_active / cohort_size"))


def count_yearly_students(staged_enrolments: DataFrame) -> DataFrame:
    """Return one row per region, with each year's distinct student count in ``students_<year>``."""
    student_bitmasks = distinct.build_cell_bitmasks(
        staged_enrolments, ["user_id", "region"], START_YEAR_GRID
    )
    return (
        distinct.count_members_by_bitmask(student_bitmasks, ["region"])
        .groupBy("region")
        .agg(*_build_yearly_count_columns())
    )


def _build_yearly_count_columns() -> list[Column]:
    return [
        distinct.count_members_in_mask(mask).alias(f"students_{year}")
        for year, mask in YEAR_MASKS.items()
    ]


def regional_growth(yearly_counts: DataFrame) -> DataFrame:
    """Compute each region's yearly student count, year-over-year change and rank. ``yearly_counts`` is read twice."""
    year_projections = (
        {
            "year": literal(year),
            "nb_etudiants": f"students_{year}",
            "earlier": f"students_{year - 1}" if year - 1 in YEARS else "NULL",
        }
        for year in YEARS
    )
    return rank_by_count(
        expand_rows(yearly_counts, ["region"], year_projections),
        ["year"],
        "nb_etudiants",
        "year_rank",
    ).selectExpr(
        "region",
        "year",
        "nb_etudiants",
        "nb_etudiants - earlier AS yearly_change",
        "try_divide(100 * (nb_etudiants - earlier), earlier) AS growth_pct",
        "year_rank",
    )
