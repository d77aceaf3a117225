"""Mart audits: headcounts and join coverage between the student and population data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.labels import population_band
from cohortlens.functions.literals import literal
from cohortlens.functions.text import contains_ignoring_case
from cohortlens.operators.checks import count_rows
from cohortlens.operators.fuzzy import find_nearest_labels
from cohortlens.operators.joins import sort_merge_join
from cohortlens.operators.profiling import find_spellings
from cohortlens.operators.reshape import expand_rows, union_all, union_labelled
from cohortlens.operators.shares import sum_by
from cohortlens.plans.headcounts import (
    YEAR_REGION_KEYS,
    count_students_with_total,
    with_year_column,
)
from cohortlens.plans.marts import CELL_KEYS, MEASURES, cohort_profile
from cohortlens.plans.staging import filter_declared_genders
from cohortlens.session import checkpoint, checkpoint_all
from cohortlens.vocabulary import MERGE_STATUSES, UNDECLARED


def cohort_headcount(accepted_df: DataFrame) -> DataFrame:
    """Return one row with the cohort mart's size, coverage, summed cell counts and distinct student count."""
    counts_df = checkpoint(count_students_with_total(accepted_df))
    profile_df = cohort_profile(counts_df.filter("footprint IS NOT NULL"))
    total_df = counts_df.filter("footprint IS NULL").selectExpr("members AS people")
    return union_all([profile_df, total_df]).selectExpr(
        "count(nb_etudiants) AS mart_rows",
        "coalesce(sum(nb_etudiants), 0) AS summed_students",
        "coalesce(sum(people), 0) AS distinct_users",
        "count(DISTINCT region) AS region_count",
        "sort_array(collect_set(year_path_started)) AS years",
    )


def region_presence(
    accepted_df: DataFrame, population: DataFrame, search_term: str
) -> DataFrame:
    """Find the regions containing ``search_term`` in three marts, derived from distinct region and gender pairs alone."""
    students_df, population_df = checkpoint_all(
        *(df.select("region", "gender").distinct() for df in (accepted_df, population))
    )
    models = {
        "cohort_profile": students_df,
        "population_by_region_age": population_df,
        "gender_summary": filter_declared_genders(students_df.union(population_df)),
    }
    return union_labelled(
        "model",
        {
            name: find_spellings(df, "region", search_term)
            for name, df in models.items()
        },
    )


def join_coverage(
    summary: DataFrame, comparison: DataFrame, search_term: str
) -> DataFrame:
    """Count rows per match status in ``summary`` (overall and per region containing ``search_term``) and ``comparison``."""
    flagged_df = summary.withColumn(
        "sought", contains_ignoring_case(F.col("region"), search_term)
    )
    overall = {"region": "NULL", "listed": "true"}
    by_region = {"region": "region", "listed": "sought"}
    scopes_df = expand_rows(
        flagged_df, ["join_scope AS status"], [overall, by_region]
    ).filter("listed")
    merge_counts_df = comparison.selectExpr(
        *(f"count_if(_merge = {literal(name)}) AS `{name}`" for name in MERGE_STATUSES)
    )
    counts_by_model = {
        "gender_summary": count_rows(scopes_df, ["region", "status"]),
        "gender_comparison": merge_counts_df.unpivot([], None, "status", "nb_rows"),
    }
    return union_labelled("model", counts_by_model)


def summarise_reconciliation_by_region(
    profile: DataFrame, population: DataFrame
) -> DataFrame:
    """Count the rows of ``marts.reconcile_cohort`` per year and region, by match outcome and mismatch reason.

    All students in a cell share the same outcome, so this compares cells instead of joining the enrolments.
    """
    students_df = with_year_column(profile).withColumn(
        "age_group", population_band(F.col("age_group"))
    )
    cells_df = sum_by(union_all([students_df, population]), CELL_KEYS, *MEASURES)
    outcomes = {
        "nb_matched": "population_insee IS NOT NULL",
        "nb_unknown_gender": f"gender = {literal(UNDECLARED)}",
        "nb_no_population": f"gender != {literal(UNDECLARED)} AND population_insee IS NULL",
    }
    return cells_df.groupBy(*YEAR_REGION_KEYS).agg(
        *(
            F.expr(f"sum(IF({condition}, coalesce(nb_etudiants, 0), 0)) AS {name}")
            for name, condition in outcomes.items()
        ),
        F.expr("count_if(nb_etudiants IS NULL) AS nb_unused_cells"),
    )


def suggest_region_aliases(
    profile: DataFrame, population: DataFrame, max_distance: int
) -> DataFrame:
    """Return student regions missing from the population data, each with its closest fuzzy match."""
    student_regions_df, known_regions_df = checkpoint_all(
        profile.groupBy("region").agg(F.sum("nb_etudiants").alias("nb_rows")),
        population.select("region").distinct(),
    )
    unmatched_df = sort_merge_join(
        student_regions_df, known_regions_df, ["region"], "left_anti"
    )
    return sort_merge_join(
        unmatched_df,
        find_nearest_labels(unmatched_df, known_regions_df, "region", max_distance),
        ["region"],
        "left",
    )
