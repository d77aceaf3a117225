"""Build the marts: student counts and population per cell, and comparisons of the two.

A *cell* is one combination of year, region, age band and gender. ``headcounts`` is the result of
``headcounts.count_students``, and ``population`` is the result of ``population_by_region_age``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.labels import population_band
from cohortlens.functions.literals import literal, literal_columns
from cohortlens.functions.numbers import (
    gap_points,
    rounded_gap_points,
    rounded_ratio,
    share,
)
from cohortlens.operators.grid import Grid
from cohortlens.operators.joins import sort_merge_join, lookup_join, label_match_status
from cohortlens.operators.reshape import expand_rows, union_all
from cohortlens.operators.shares import sum_with_group_totals, sum_by
from cohortlens.plans.headcounts import YEAR_REGION_KEYS, count_distinct_students_by
from cohortlens.plans.staging import (
    get_population_count_columns,
    filter_declared_genders,
    harmonise_population,
)
from cohortlens.vocabulary import (
    CATEGORY,
    DECLARED_GENDERS,
    ALL_GENDERS,
    MATCH_STATUSES,
    WOMEN,
)

CELL_KEYS = ("year", "region", "age_group", "gender")
MEASURES = ("nb_etudiants", "population_insee")
GENDER_GRID = Grid({"gender": DECLARED_GENDERS})
EXPORT_ORDER = ("-year", "region", "age_group", "gender")

_JOIN_KEYS = ["year", "region", "age_group_insee", "gender"]
_POPULATION_CELL_KEYS = ["year", "insee_region", "insee_age_group", "insee_gender"]
_CATEGORY_EXPR = f"{literal(CATEGORY)} AS path_category_name"


def cohort_profile(headcounts: DataFrame) -> DataFrame:
    """Count distinct students per cell, including undeclared gender. A student may be in several cells."""
    return count_distinct_students_by(headcounts, "age_group", "gender").selectExpr(
        "year AS year_path_started",
        "region",
        "age_group",
        "gender",
        _CATEGORY_EXPR,
        "nb_etudiants",
    )


def population_by_region_age(population_wide: DataFrame) -> DataFrame:
    """Sum the staged population per cell. ``nb_departments`` counts the cell's region codes.

    Rows are aggregated in wide format first, so only the aggregates are unpivoted.
    """
    count_columns = get_population_count_columns()
    harmonised = harmonise_population(population_wide).withColumnRenamed(
        "region_name_standardized", "region"
    )
    sums_by_region_code = sum_by(
        harmonised,
        [*YEAR_REGION_KEYS, "region_code"],
        *(name for names in count_columns.values() for name in names),
    )
    cell_exprs = (
        literal_columns(age_group=band, gender=gender)
        | {"population": _null_safe_sum_sql(columns)}
        for (band, gender), columns in count_columns.items()
    )
    gender_label_expr = (
        f"IF(gender = {literal(ALL_GENDERS)}, 'Ensemble', gender) AS gender_label"
    )
    return (
        expand_rows(sums_by_region_code, [*YEAR_REGION_KEYS, "region_code"], cell_exprs)
        .filter("population IS NOT NULL")
        .groupBy(*CELL_KEYS)
        .agg(
            F.sum("population").alias("population_insee"),
            F.count("region_code").alias("nb_departments"),
        )
        .selectExpr(*CELL_KEYS, gender_label_expr, "population_insee", "nb_departments")
    )


def _null_safe_sum_sql(columns: Sequence[str]) -> str:
    """Build SQL that adds columns with the null semantics of ``sum``: null only if every input is null."""
    sum_expr = " + ".join(f"coalesce({column}, 0)" for column in columns)
    return f"IF(coalesce({', '.join(columns)}) IS NULL, NULL, {sum_expr})"


def reconcile_cohort(
    staged: DataFrame, headcounts: DataFrame, population: DataFrame
) -> DataFrame:
    """Join each staged enrolment to its population cell, and append the cells that have no students.

    A full outer join would be skewed, sending all students of a cell to one task, so this unions a left join
    and an anti join. The matched keys come from the headcounts, so the students are joined only once.
    """
    students = join_students_to_population(staged, population)
    student_cells = (
        count_distinct_students_by(headcounts, "age_group_insee", "gender")
        .select(*_JOIN_KEYS)
        .toDF(*_POPULATION_CELL_KEYS)
    )
    return students.unionByName(
        find_unmatched_population_cells(population, student_cells, students.dtypes)
    )


def join_students_to_population(staged: DataFrame, population: DataFrame) -> DataFrame:
    """Left join enrolments to their population cells. Pass a stored or checkpointed ``population``."""
    students = staged.withColumn("age_group_insee", population_band(F.col("age_group")))
    joined = lookup_join(
        students.withColumn("year", F.col("year_path_started")),
        _prepare_population_for_join(population),
        _JOIN_KEYS,
    )
    return joined.withColumn(
        "match_status",
        label_match_status("user_id", "population_insee", MATCH_STATUSES),
    ).selectExpr(
        *students.columns,
        *(
            f"IF(population_insee IS NULL, NULL, {key}) AS {name}"
            for name, key in zip(_POPULATION_CELL_KEYS, _JOIN_KEYS)
        ),
        "population_insee",
        "nb_departments",
        "match_status",
    )


def find_unmatched_population_cells(
    population: DataFrame, student_cells: DataFrame, dtypes: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return the population cells missing from ``student_cells``, aligned to the schema in ``dtypes``.

    ``dtypes`` is the schema of the ``join_students_to_population`` result, which can also serve as ``student_cells``.
    """
    population_cells = population.withColumnsRenamed(
        dict(zip(CELL_KEYS, _POPULATION_CELL_KEYS))
    )
    unmatched = sort_merge_join(
        population_cells,
        student_cells.select(*_POPULATION_CELL_KEYS).distinct(),
        _POPULATION_CELL_KEYS,
        "left_anti",
    )
    unmatched = unmatched.withColumn(
        "match_status", F.lit(MATCH_STATUSES.population_only)
    )
    return unmatched.selectExpr(
        *(
            name if name in unmatched.columns else f"CAST(NULL AS {dtype}) AS {name}"
            for name, dtype in dtypes
        )
    )


def _prepare_population_for_join(population: DataFrame) -> DataFrame:
    return population.withColumnRenamed("age_group", "age_group_insee").drop(
        "gender_label"
    )


def compare_within_regions(
    students: DataFrame, population: DataFrame, grid: Grid
) -> DataFrame:
    """Compare student and population shares of their regional totals, per year, region and cell of ``grid``.

    A cell missing from one side counts as 0 there, so a region without women still gets a share and a gap.
    """
    return (
        sum_with_group_totals(
            union_all([students, population]), YEAR_REGION_KEYS, grid, MEASURES
        )
        .withColumn("join_scope", label_match_status(*MEASURES, MATCH_STATUSES))
        .fillna(0, list(MEASURES))
        .select(
            *YEAR_REGION_KEYS,
            *grid.dimensions,
            "join_scope",
            *MEASURES,
            share("nb_etudiants", "total_nb_etudiants").alias("part_etudiants"),
            share("population_insee", "total_population_insee").alias("part_insee"),
        )
        .withColumn("ecart_points", gap_points("part_etudiants", "part_insee"))
    )


def gender_summary(headcounts: DataFrame, population: DataFrame) -> DataFrame:
    """Compare the gender split of distinct students with that of the population of all ages, per year and region."""
    return compare_within_regions(
        count_distinct_students_by(headcounts, "gender"), population, GENDER_GRID
    )


def unified_mart(headcounts: DataFrame, population: DataFrame) -> DataFrame:
    """Return each declared-gender cell with its population, regional totals, and parity and representation gaps.

    Two published definitions are easy to misread. ``total_insee_region`` adds a population band
    once for every five-year band in it that has students, so it is not the region's population.
    ``part_oc`` divides students of any gender by women plus men, so it can exceed 1.
    Neither caveat applies to ``representation.adult_representation``.
    """
    students = count_distinct_students_by(
        headcounts,
        "age_group",
        "age_group_insee",
        "gender",
        nb_inscrits_tous_genres=["age_group"],
    )
    cells = sort_merge_join(
        filter_declared_genders(students),
        _prepare_population_for_join(population),
        _JOIN_KEYS,
        "left",
    )
    regional_sum_exprs = {
        "total_etu_region": "nb_etudiants",
        "total_insee_region": "population_insee",
        "women_students": f"IF(gender = {literal(WOMEN)}, nb_etudiants, 0)",
        "women_inhabitants": f"IF(gender = {literal(WOMEN)}, coalesce(population_insee, 0), 0)",
    }
    with_totals = cells.selectExpr(
        *YEAR_REGION_KEYS,
        "age_group",
        "age_group_insee",
        "gender",
        _CATEGORY_EXPR,
        "nb_etudiants",
        "nb_inscrits_tous_genres",
        "population_insee",
        "nb_departments",
        *(
            f"sum({sql}) OVER (PARTITION BY year, region) AS {name}"
            for name, sql in regional_sum_exprs.items()
        ),
    )
    women_student_ratio = ("women_students", "total_etu_region")
    women_population_ratio = ("women_inhabitants", "total_insee_region")
    band_student_ratio = ("nb_inscrits_tous_genres", "total_etu_region")
    cell_population_ratio = ("population_insee", "total_insee_region")
    metrics = {
        "pct_femmes_etu": rounded_ratio(*women_student_ratio, places=2, factor=100),
        "pct_femmes_insee": rounded_ratio(
            *women_population_ratio, places=2, factor=100
        ),
        "gap_femmes_pct": rounded_gap_points(
            women_student_ratio, women_population_ratio, places=2
        ),
        "part_oc": rounded_ratio(*band_student_ratio, places=6),
        "part_insee": rounded_ratio(*cell_population_ratio, places=6),
        "ecart_representation": rounded_gap_points(
            band_student_ratio, cell_population_ratio, places=2
        ),
    }
    return with_totals.withColumns(metrics).drop("women_students", "women_inhabitants")


def filter_mart(mart: DataFrame, **filters: Sequence | None) -> DataFrame:
    """Filter each named column to the given values. ``None`` leaves that column unfiltered."""
    for column, values in filters.items():
        if values is not None:
            mart = mart.filter(F.col(column).isin(*values))
    return mart
