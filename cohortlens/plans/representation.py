"""Measure how representative the cohort is of the population, counting every inhabitant exactly once.

``adult_cells`` is the result of ``adult_representation``. The functions that take it read it more
than once, so pass a stored or checkpointed table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.labels import population_band
from cohortlens.functions.literals import literal
from cohortlens.functions.numbers import exact_product, rounded_ratio
from cohortlens.operators.grid import Grid
from cohortlens.operators.joins import sort_merge_join
from cohortlens.operators.raking import rake
from cohortlens.operators.ranking import get_top_n_per_group
from cohortlens.operators.reshape import expand_rows, union_all
from cohortlens.operators.shares import sum_with_group_totals, sum_by
from cohortlens.plans.headcounts import YEAR_REGION_KEYS, count_distinct_students_by
from cohortlens.plans.marts import CELL_KEYS, MEASURES, compare_within_regions
from cohortlens.plans.reports import with_representation
from cohortlens.vocabulary import ADULT_BANDS, DECLARED_GENDERS, ALL_GENDERS, YEARS

_ADULT_GRID = Grid({"age_group": ADULT_BANDS, "gender": DECLARED_GENDERS})


def compute_penetration_by_region(
    headcounts: DataFrame, population: DataFrame
) -> DataFrame:
    """Compute distinct students of any gender per 100 inhabitants of any age, by year and region."""
    regional_population = sum_by(
        population.filter(F.col("gender") == ALL_GENDERS),
        YEAR_REGION_KEYS,
        "population_insee",
    )
    return sort_merge_join(
        count_distinct_students_by(headcounts),
        regional_population,
        YEAR_REGION_KEYS,
        "left",
    ).withColumn("penetration_pct", _penetration_rate())


def adult_representation(headcounts: DataFrame, population: DataFrame) -> DataFrame:
    """Compute penetration, shares and gap at the finest grain both sources share: adult age band and declared gender."""
    students = count_distinct_students_by(
        headcounts, "age_group_insee", "gender"
    ).withColumnRenamed("age_group_insee", "age_group")
    return compare_within_regions(students, population, _ADULT_GRID).select(
        *CELL_KEYS,
        *MEASURES,
        _penetration_rate().alias("penetration_pct"),
        "part_etudiants",
        "part_insee",
        "ecart_points",
    )


def compute_age_representation(profile: DataFrame, population: DataFrame) -> DataFrame:
    """Compare each adult age band's share of the students with its share of adults, across all years and regions."""
    students = profile.withColumn("age_group", population_band(F.col("age_group")))
    combined = union_all([students, population.filter(F.col("gender") == ALL_GENDERS)])
    return with_representation(
        sum_with_group_totals(combined, [], Grid({"age_group": ADULT_BANDS}), MEASURES)
    ).select(
        "age_group",
        *MEASURES,
        "part_oc",
        "part_insee",
        "ecart_points",
        "surrepresentation",
    )


def filter_populated_cells(adult_cells: DataFrame) -> DataFrame:
    """Return the counts of the adult cells with a positive population. Only these can be compared or weighted."""
    return adult_cells.filter("population_insee > 0").select(*CELL_KEYS, *MEASURES)


def recruitment_targets(adult_cells: DataFrame, top_n: int) -> DataFrame:
    """Return each year's ``top_n`` cells by shortfall against the student count expected from their population."""
    cells = _with_yearly_totals(filter_populated_cells(adult_cells))
    # Scale the expected and actual counts by the year's population to keep them integers, so ties are exact.
    scaled_expected = exact_product("all_students", "population_insee")
    shortfalls = cells.withColumn(
        "scaled_shortfall",
        F.expr(f"{scaled_expected} - {exact_product('nb_etudiants', 'all_adults')}"),
    )
    sort_keys = ["-scaled_shortfall", "region", "age_group", "gender"]
    return get_top_n_per_group(
        shortfalls.filter("scaled_shortfall > 0"),
        ["year"],
        sort_keys,
        top_n,
        "priority",
    ).selectExpr(
        "year",
        "priority",
        *CELL_KEYS[1:],
        *MEASURES,
        f"double({scaled_expected}) / all_adults AS expected_students",
        "double(scaled_shortfall) / all_adults AS shortfall",
    )


def compute_representativeness_index(adult_cells: DataFrame) -> DataFrame:
    """Compute the dissimilarity index and chi-square of students against adults, per year and dimension.

    The index is the share of students who would have to change group for the two distributions to match.
    """
    cells = _with_yearly_totals(filter_populated_cells(adult_cells)).filter(
        "all_students > 0"
    )
    dimension_exprs = (
        {"dimension": literal(name), "label": name}
        for name in ("region", "age_group", "gender")
    )
    yearly_columns = ["year", "all_students", "all_adults"]
    group_sums = sum_by(
        expand_rows(cells, [*yearly_columns, *MEASURES], dimension_exprs),
        [*yearly_columns, "dimension", "label"],
        *MEASURES,
    )
    return (
        group_sums.withColumn(
            "expected", F.expr("all_students * (population_insee / all_adults)")
        )
        .groupBy("year", "dimension")
        .agg(
            F.expr("count(*) AS nb_groups"),
            F.expr(
                "sum(abs(nb_etudiants - expected) / all_students) / 2 AS dissimilarity"
            ),
            F.expr("sum(pow(nb_etudiants - expected, 2) / expected) AS chi_square"),
        )
    )


def rake_student_weights(adult_cells: DataFrame) -> DataFrame:
    """Compute raking weights that fit each year's students to the adult marginals for region, age and gender."""
    cells = filter_populated_cells(adult_cells).filter("nb_etudiants > 0")
    return rake(cells, Grid({"year": YEARS}), "region", _ADULT_GRID, *MEASURES)


def _penetration_rate() -> Column:
    return rounded_ratio(*MEASURES, places=2, factor=100)


def _with_yearly_totals(cells: DataFrame) -> DataFrame:
    totals = cells.groupBy("year").agg(
        F.sum("nb_etudiants").alias("all_students"),
        F.sum("population_insee").alias("all_adults"),
    )
    # Safe to broadcast: staging keeps only the study years, and there is at most one row per year.
    return cells.join(F.broadcast(totals), "year")
