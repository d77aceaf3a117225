"""Stage the enrolment and population sources: harmonise their labels and filter them to the study scope."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import labels
from cohortlens.functions.literals import literal, literal_columns, literal_list
from cohortlens.operators.checks import count_rows
from cohortlens.operators.distinct import explode_cell_bitmasks
from cohortlens.operators.reshape import expand_rows, union_all
from cohortlens.plans.headcounts import DEMOGRAPHIC_GRID, build_student_bitmasks
from cohortlens.schemas import ENROLMENT_FIELDS
from cohortlens.vocabulary import (
    BAND_SUFFIXES,
    CATEGORY,
    DECLARED_GENDERS,
    GENDER_PREFIXES,
    STUDENT_BANDS,
    YEARS,
)

STAGED_COLUMNS = tuple(ENROLMENT_FIELDS)

# Conditions that a cleaned enrolment must satisfy, in priority order, keyed by rejection reason.
_SCOPE_CONDITIONS = {
    "missing_user": "user_id IS NOT NULL",
    "other_category": f"path_category_name = {literal(CATEGORY)}",
    "bad_age_group": f"age_group IN ({literal_list(STUDENT_BANDS)})",
    "missing_region": "region IS NOT NULL",
    "bad_year": f"year_path_started IN ({literal_list(YEARS)})",
}
_IN_SCOPE = " AND ".join(_SCOPE_CONDITIONS.values())
# A raw-value prefilter implied by those conditions. Unlike them, it can be pushed down to skip whole row groups.
_MAY_BE_IN_SCOPE = f"user_id IS NOT NULL AND region IS NOT NULL AND contains(path_category_name, {literal(CATEGORY)})"


def clean_enrolments(enrolments: DataFrame) -> DataFrame:
    """Harmonise the six text columns of every raw row. Other columns pass through unchanged."""
    return enrolments.withColumns(
        {
            "user_id": F.trim("user_id"),
            "path_category_name": F.trim("path_category_name"),
            "age_group": labels.student_age_band(F.col("age_group")),
            "gender": labels.student_gender(F.col("gender")),
            "region": labels.student_region(F.col("region")),
            "year_path_started": labels.parse_start_year(F.col("year_path_started")),
        }
    )


def is_rejected() -> Column:
    """Return whether a cleaned row is out of scope. A condition that evaluates to null counts as failed."""
    return F.expr(f"({_IN_SCOPE}) IS NOT TRUE")


def get_accepted_enrolments(enrolments: DataFrame) -> DataFrame:
    """Return the cleaned, in-scope rows, including duplicates."""
    return clean_enrolments(enrolments.filter(_MAY_BE_IN_SCOPE)).filter(_IN_SCOPE)


def stage_enrolments(enrolments: DataFrame) -> DataFrame:
    """Clean the enrolments, filter them to the study scope and deduplicate them.

    Deduplication uses the same aggregation as the first step of the headcounts, so both can share one shuffle.
    """
    # The bitmasks are lossless: accepted rows have a single category, and only the grid's age bands and genders.
    deduplicated = explode_cell_bitmasks(
        build_student_bitmasks(get_accepted_enrolments(enrolments)), DEMOGRAPHIC_GRID
    )
    restored_columns = {
        "path_category_name": F.lit(CATEGORY),
        "year_path_started": F.col("year"),
    }
    return deduplicated.withColumns(restored_columns).select(*STAGED_COLUMNS)


def filter_declared_genders(df: DataFrame) -> DataFrame:
    """Keep the rows for women and men, dropping undeclared students and the population's all-genders subtotal."""
    return df.filter(f"gender IN ({literal_list(DECLARED_GENDERS)})")


def get_rejected_enrolments(enrolments: DataFrame) -> DataFrame:
    """Return the raw rows that staging rejects, unchanged, with the first applicable reason as ``outcome``."""
    cleaned = clean_enrolments(enrolments.withColumn("raw", F.struct("*"))).filter(
        is_rejected()
    )
    when_clauses = (
        f"WHEN ({condition}) IS NOT TRUE THEN {literal(outcome)}"
        for outcome, condition in _SCOPE_CONDITIONS.items()
    )
    return cleaned.selectExpr("raw.*", f"CASE {' '.join(when_clauses)} END AS outcome")


def staging_funnel(accepted: DataFrame, rejected: DataFrame) -> DataFrame:
    """Count raw rows by outcome: kept, duplicate, or one of the rejection reasons."""
    accepted_counts = count_rows(accepted, STAGED_COLUMNS).selectExpr(
        "count(*) AS kept", "coalesce(sum(nb_rows - 1), 0) AS duplicate"
    )
    rejected_counts = rejected.selectExpr(
        *(
            f"count_if(outcome = {literal(name)}) AS {name}"
            for name in _SCOPE_CONDITIONS
        )
    )
    return union_all(
        counts.unpivot([], None, "outcome", "nb_rows")
        for counts in (accepted_counts, rejected_counts)
    )


def harmonise_population(population_wide: DataFrame) -> DataFrame:
    """Add ``region_name_standardized`` to the wide population table and keep the in-scope rows."""
    region = labels.normalize_population_region(F.col("region_name"), F.col("is_drom"))
    return population_wide.withColumn("region_name_standardized", region).filter(
        f"year IN ({literal_list(YEARS)}) AND region_name_standardized IS NOT NULL"
    )


def get_population_count_columns() -> dict[tuple[str, str], list[str]]:
    """Map each population age band and gender to its source columns in the wide table."""
    return {
        (band, gender): [f"{prefix}_{suffix}" for suffix in suffixes]
        for gender, prefix in GENDER_PREFIXES.items()
        for band, suffixes in BAND_SUFFIXES.items()
    }


def stage_population(population_wide: DataFrame) -> DataFrame:
    """Unpivot the wide table to one row per count. Nothing is aggregated, so identical rows are not duplicates."""
    count_exprs = (
        literal_columns(age_group_insee=band, gender_insee=gender)
        | {"population": column}
        for (band, gender), columns in get_population_count_columns().items()
        for column in columns
    )
    id_columns = ["year", "region_code", "region_name", "region_name_standardized"]
    overseas_columns = ["is_drom", "drom_group"]
    population_long = expand_rows(
        harmonise_population(population_wide),
        id_columns + overseas_columns,
        count_exprs,
    ).filter("population IS NOT NULL")
    return population_long.select(
        *id_columns, "age_group_insee", "gender_insee", "population", *overseas_columns
    )
