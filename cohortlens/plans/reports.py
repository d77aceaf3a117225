"""Analyst reports computed from the marts.

``profile`` is ``marts.cohort_profile`` and ``population`` is ``marts.population_by_region_age``.
Student counts here are sums over cells, so a student in two cells is counted twice, and
the population includes children. Rows are sorted only on output, by ``in_order``.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.labels import report_region
from cohortlens.functions.literals import literal, literal_columns
from cohortlens.functions.numbers import gap_points, ratio, share
from cohortlens.operators.grid import Grid
from cohortlens.operators.joins import label_match_status
from cohortlens.operators.ranking import CategoricalSortKey, sort_by
from cohortlens.operators.reshape import expand_rows, union_all
from cohortlens.operators.shares import sum_with_group_totals, grand_total, sum_by
from cohortlens.plans.headcounts import YEAR_REGION_KEYS, with_year_column
from cohortlens.plans.marts import CELL_KEYS, GENDER_GRID, MEASURES
from cohortlens.plans.staging import filter_declared_genders
from cohortlens.session import checkpoint
from cohortlens.vocabulary import DECLARED_GENDERS, MERGE_STATUSES, STUDENT_BANDS, WOMEN

# Report labels are written without accents.
UNKNOWN_GENDER = "Non renseigne"
_REPORTED_GENDERS = (*DECLARED_GENDERS, UNKNOWN_GENDER)
OVER_REPRESENTED = "Sur-representee"
UNDER_REPRESENTED = "Sous-representee"
NEUTRAL = "Neutre"

_AGE_GRID = Grid({"age_group": STUDENT_BANDS})
_BAND_COLUMNS = {
    band: "_".join(["age", *re.findall(r"\d+|plus", band)]) for band in STUDENT_BANDS
}


def with_report_regions(mart: DataFrame) -> DataFrame:
    """Map regions to their report labels. Rows that end up with the same label are not merged."""
    return mart.withColumn("region", report_region(F.col("region")))


def clean_report_cells(profile: DataFrame, population: DataFrame) -> DataFrame:
    """Union the cells of both marts, with ``side`` and ``headcount`` columns and report region labels."""
    cohort_cells = with_year_column(profile).selectExpr(
        "'cohort' AS side", *CELL_KEYS, "nb_etudiants AS headcount"
    )
    population_cells = population.selectExpr(
        "'population' AS side", *CELL_KEYS, "population_insee AS headcount"
    )
    return with_report_regions(cohort_cells.unionByName(population_cells))


def cohort_by_year(profile: DataFrame) -> DataFrame:
    """Count students per start year."""
    return sum_by(profile, ["year_path_started"], "nb_etudiants")


def cohort_by_year_gender(profile: DataFrame) -> DataFrame:
    """Count students per start year and gender, including undeclared gender."""
    return sum_by(profile, ["year_path_started", "gender"], "nb_etudiants")


def cohort_by_year_region(profile: DataFrame) -> DataFrame:
    """Count students per start year and region, using report region labels."""
    return sum_by(
        with_report_regions(profile), ["year_path_started", "region"], "nb_etudiants"
    )


def cohort_by_age(profile: DataFrame) -> DataFrame:
    """Count students per age band across all years."""
    return sum_by(profile, ["age_group"], "nb_etudiants")


def cohort_by_region(profile: DataFrame) -> DataFrame:
    """Count students per region across all years, using report region labels."""
    return sum_by(with_report_regions(profile), ["region"], "nb_etudiants")


def cohort_by_gender(profile: DataFrame) -> DataFrame:
    """Count women and men, with their shares of the students who declared a gender."""
    return _compute_student_shares(profile, [], GENDER_GRID, "part_oc")


def cohort_by_gender_with_unknown(profile: DataFrame) -> DataFrame:
    """Count women, men and students of unknown gender, with their shares of all students."""
    gender = F.when(F.col("gender").isin(*DECLARED_GENDERS), F.col("gender")).otherwise(
        UNKNOWN_GENDER
    )
    gender_grid = Grid({"gender": _REPORTED_GENDERS})
    return _compute_student_shares(
        profile.withColumn("gender", gender), [], gender_grid, "share"
    )


def gender_share_by_year(profile: DataFrame) -> DataFrame:
    """Count women and men per year, with their shares of that year's students who declared a gender."""
    return _compute_student_shares(
        profile, ["year_path_started"], GENDER_GRID, "part_genre"
    )


def age_share_by_year(profile: DataFrame) -> DataFrame:
    """Count students per year and age band, with each band's share of the yearly total."""
    return _compute_student_shares(
        profile, ["year_path_started"], _AGE_GRID, "part_age"
    )


def build_age_share_matrix(profile: DataFrame) -> DataFrame:
    """Pivot age bands into yearly counts and percentages. Like the unified mart, this covers only women and men."""
    declared = filter_declared_genders(with_year_column(profile))
    band_sum_exprs = (
        f"sum(nb_etudiants) FILTER (WHERE age_group = {literal(band)}) AS {name}"
        for band, name in _BAND_COLUMNS.items()
    )
    matrix = declared.groupBy("year").agg(
        F.sum("nb_etudiants").alias("total"), *map(F.expr, band_sum_exprs)
    )
    count_exprs = literal_columns(measure="count") | {
        name: f"double({name})" for name in _BAND_COLUMNS.values()
    }
    percentage_exprs = literal_columns(measure="pct") | {
        name: f"100 * {name} / total" for name in _BAND_COLUMNS.values()
    }
    return expand_rows(matrix, ["year"], [count_exprs, percentage_exprs])


def population_by_year_gender(population: DataFrame) -> DataFrame:
    """Sum the population of women and men per year, across all regions and ages."""
    return sum_by(
        filter_declared_genders(population), ["year", "gender"], "population_insee"
    )


def gender_comparison(profile: DataFrame, population: DataFrame) -> DataFrame:
    """Compare cohort and population gender shares per year and region. Unlike in the mart, a missing side stays null."""
    return compare_genders(clean_report_cells(profile, population), YEAR_REGION_KEYS)


def compare_genders(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the shares of women and men for each ``side`` of ``cells``, grouped by the ``by`` columns."""
    sums = sum_with_group_totals(
        _pivot_headcounts_by_side(cells), by, GENDER_GRID, MEASURES
    )
    return sums.select(
        *by,
        "gender",
        "nb_etudiants",
        F.expr(
            "IF(nb_etudiants IS NULL, NULL, total_nb_etudiants) AS total_etu_region_annee"
        ),
        share("nb_etudiants", "total_nb_etudiants").alias("part_etudiants"),
        share("population_insee", "total_population_insee").alias("part_insee"),
        label_match_status(*MEASURES, MERGE_STATUSES).alias("_merge"),
    ).withColumn("ecart_points", gap_points("part_etudiants", "part_insee"))


def women_share_vs_population(profile: DataFrame, population: DataFrame) -> DataFrame:
    """Compute the national share of women in the cohort and the population, for each year with women students."""
    sums = sum_with_group_totals(
        union_all([with_year_column(profile), population]),
        ["year"],
        GENDER_GRID,
        MEASURES,
    )
    women = sums.filter(
        f"gender = {literal(WOMEN)} AND nb_etudiants IS NOT NULL"
    ).selectExpr(
        "year",
        "gender",
        "nb_etudiants AS value_oc",
        "total_nb_etudiants AS total_oc",
        "population_insee AS value_insee",
        "total_population_insee AS total_insee",
    )
    return women.withColumns(
        {
            f"part_f_{side}": share(f"value_{side}", f"total_{side}")
            for side in ("oc", "insee")
        }
    )


def gender_gap_overall(profile: DataFrame, population: DataFrame) -> DataFrame:
    """Compare each gender's share of the students with its share of the population, across all years."""
    sums = sum_with_group_totals(
        union_all([profile, population]), [], GENDER_GRID, MEASURES
    )
    return with_representation(sums).selectExpr(
        "gender", "nb_etudiants", "part_oc", "part_insee", "ecart_points AS ecart_pts"
    )


def region_representation(profile: DataFrame, population: DataFrame) -> DataFrame:
    """Compare each region's share of the students with its share of the population, across all years.

    As published, ``population_insee`` adds the all-genders subtotals to the cells for women and men. This
    double-counts the population, but does not affect the shares.
    """
    regional_sums = checkpoint(
        sum_by(
            _pivot_headcounts_by_side(clean_report_cells(profile, population)),
            ["region"],
            *MEASURES,
        )
    )
    sums = regional_sums.withColumns(
        {
            f"total_{measure}": grand_total(regional_sums, measure)
            for measure in MEASURES
        }
    )
    return with_representation(sums).select(
        "region",
        "nb_etudiants",
        "part_oc",
        "part_insee",
        "population_insee",
        "ecart_points",
        "surrepresentation",
    )


def with_representation(sums: DataFrame) -> DataFrame:
    """Add the student and population shares, their gap, and whether the group is over- or under-represented."""
    gap = F.col("ecart_points")
    representation_label = (
        F.when(gap > 0, OVER_REPRESENTED)
        .when(gap < 0, UNDER_REPRESENTED)
        .otherwise(NEUTRAL)
    )
    return (
        sums.withColumn("part_oc", ratio("nb_etudiants", "total_nb_etudiants"))
        .withColumn("part_insee", ratio("population_insee", "total_population_insee"))
        .withColumn("ecart_points", gap_points("part_oc", "part_insee"))
        .withColumn("surrepresentation", representation_label)
    )


def summary_by_year(summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``marts.gender_summary`` per year.

    The gaps of women and men cancel out, so the mean gap is a sanity check that should be 0.
    """
    return summary.groupBy(*by, "year").agg(
        F.sum("nb_etudiants").alias("nb_etudiants"),
        F.sum("population_insee").alias("population_insee"),
        F.round(F.avg("ecart_points"), 6).alias("ecart_points_moyen"),
    )


def women_gap_by_year(comparison: DataFrame) -> DataFrame:
    """Compute the unweighted mean of the women's gap across regions, per year."""
    return _compute_mean_gap(
        comparison.filter(F.col("gender") == WOMEN),
        ["year"],
        F.col("ecart_points"),
        "ecart_points",
    )


def absolute_gap_by_year(comparison: DataFrame) -> DataFrame:
    """Compute the mean absolute gap across regions and genders, per year."""
    return _compute_mean_gap(comparison, ["year"], F.abs("ecart_points"), "ecart_abs")


def gap_by_region_gender(comparison: DataFrame) -> DataFrame:
    """Compute the mean gap per region and gender, ignoring years with a null gap."""
    return _compute_mean_gap(
        comparison, ["region", "gender"], F.col("ecart_points"), "ecart_points"
    )


_REPORT_SORT_ORDER = {
    cohort_by_year: ("year_path_started",),
    cohort_by_year_gender: ("year_path_started", "gender"),
    cohort_by_year_region: ("year_path_started", "-nb_etudiants", "region"),
    cohort_by_age: ("-nb_etudiants", "age_group"),
    cohort_by_region: ("-nb_etudiants", "region"),
    cohort_by_gender: ("-nb_etudiants", "gender"),
    cohort_by_gender_with_unknown: (CategoricalSortKey("gender", _REPORTED_GENDERS),),
    gender_share_by_year: ("year_path_started", "gender"),
    age_share_by_year: ("year_path_started", "age_group"),
    population_by_year_gender: ("year", "gender"),
    women_share_vs_population: ("year",),
    region_representation: ("-ecart_points", "region"),
    summary_by_year: ("year",),
    women_gap_by_year: ("year",),
    absolute_gap_by_year: ("year",),
}


def in_order(report_fn: Callable[..., DataFrame], *inputs: DataFrame) -> DataFrame:
    """Compute a report and apply its sort order, if one is defined."""
    report = report_fn(*inputs)
    sort_keys = _REPORT_SORT_ORDER.get(report_fn, ())
    # A multi-partition sort computes its input twice, first to sample the range boundaries. Only per-region reports
    # grow with the data: the others have one row per year, age band or gender, so sort them in a single partition.
    return sort_by(
        report.coalesce(1) if sort_keys and "region" not in report.columns else report,
        *sort_keys,
    )


def _pivot_headcounts_by_side(cells: DataFrame) -> DataFrame:
    """Pivot ``headcount`` into one column per side. A null headcount becomes 0, so its side still counts as present."""
    return cells.selectExpr(
        "*",
        "IF(side = 'cohort', coalesce(headcount, 0), NULL) AS nb_etudiants",
        "IF(side = 'population', coalesce(headcount, 0), NULL) AS population_insee",
    )


def _compute_student_shares(
    profile: DataFrame, by: Sequence[str], grid: Grid, name: str
) -> DataFrame:
    return sum_with_group_totals(profile, by, grid, ["nb_etudiants"]).select(
        *by,
        *grid.dimensions,
        "nb_etudiants",
        share("nb_etudiants", "total_nb_etudiants").alias(name),
    )


def _compute_mean_gap(
    comparison: DataFrame, by: Sequence[str], gap: Column, name: str
) -> DataFrame:
    return (
        comparison.filter("ecart_points IS NOT NULL")
        .groupBy(*by)
        .agg(F.avg(gap).alias(name))
    )
