"""Data quality checks declared for each model, also applied to raw and external data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from cohortlens.functions.literals import literal_columns
from cohortlens.operators import checks
from cohortlens.operators.checks import (
    UniqueKeyCheck,
    accepted_values,
    not_null,
    row_contract,
)
from cohortlens.operators.reshape import expand_rows, union_labelled
from cohortlens.plans.marts import CELL_KEYS
from cohortlens.plans.staging import STAGED_COLUMNS
from cohortlens.vocabulary import (
    AGE_SUFFIXES,
    CATEGORY,
    DECLARED_GENDERS,
    ALL_GENDERS,
    GENDER_PREFIXES,
    MATCH_STATUSES,
    POPULATION_BANDS,
    POPULATION_GENDERS,
    STUDENT_BANDS,
    STUDENT_GENDERS,
    YEARS,
)

_ACCEPTED_STUDENT_LABELS = {
    "path_category_name": [CATEGORY],
    "age_group": STUDENT_BANDS,
    "gender": STUDENT_GENDERS,
}
_ENROLMENT_INTEGRITY_CHECKS = [
    *not_null(*STAGED_COLUMNS),
    UniqueKeyCheck(STAGED_COLUMNS),
]
_RAW_LABEL_CHECKS = accepted_values(
    **_ACCEPTED_STUDENT_LABELS, year_path_started=[str(year) for year in YEARS]
)

GEOGRAPHY_KEY_CHECKS = not_null("department_code", "region_name")
EXPORT_ROW_CHECKS = [
    *not_null(*CELL_KEYS, "nb_etudiants"),
    *accepted_values(gender=DECLARED_GENDERS),
]

DECLARED_CHECKS = {
    "stage_enrolments": [
        *_ENROLMENT_INTEGRITY_CHECKS,
        *accepted_values(**_ACCEPTED_STUDENT_LABELS, year_path_started=YEARS),
    ],
    "stage_population": [
        *not_null(
            "year",
            "region_name_standardized",
            "age_group_insee",
            "gender_insee",
            "population",
        ),
        *accepted_values(
            year=YEARS,
            age_group_insee=POPULATION_BANDS,
            gender_insee=POPULATION_GENDERS,
        ),
    ],
    "reconcile_cohort": [
        *not_null("match_status"),
        *accepted_values(match_status=MATCH_STATUSES),
    ],
    "cohort_profile": not_null(
        "year_path_started", "region", "age_group", "gender", "nb_etudiants"
    ),
    "population_by_region_age": not_null(*CELL_KEYS, "population_insee"),
    "gender_summary": [
        *not_null(
            "year", "region", "gender", "join_scope", "nb_etudiants", "population_insee"
        ),
        *accepted_values(gender=DECLARED_GENDERS, join_scope=MATCH_STATUSES),
    ],
    "unified_mart": [*EXPORT_ROW_CHECKS, row_contract(EXPORT_ROW_CHECKS)],
}


def check_models(models: Mapping[str, DataFrame], **sum_cols: str) -> DataFrame:
    """Run all declared checks on the given models and return the results.

    Each keyword adds a column sum computed in the same scan: 0 for an empty model, null if it lacks the column.
    """
    results = {}
    for model, df in models.items():
        sum_exprs = {
            name: f"coalesce(sum({column}), 0)"
            for name, column in sum_cols.items()
            if column in df.columns
        }
        results[model] = checks.run_checks(df, DECLARED_CHECKS[model], **sum_exprs)
    return union_labelled("model", results)


def check_raw_enrolments(enrolments_df: DataFrame) -> DataFrame:
    """Run the staged enrolment checks against the raw rows."""
    return checks.run_checks(
        enrolments_df, [*_ENROLMENT_INTEGRITY_CHECKS, *_RAW_LABEL_CHECKS]
    )


def unexpected_labels(enrolments_df: DataFrame) -> DataFrame:
    """Return the raw values that do not exactly match an accepted value, with their frequencies."""
    return checks.find_invalid_values(enrolments_df, _RAW_LABEL_CHECKS)


def check_population_totals(population_wide_df: DataFrame) -> DataFrame:
    """Return one row per stored subtotal that differs from the sum of its parts. Comparisons with nulls are skipped."""
    all_genders_prefix = GENDER_PREFIXES[ALL_GENDERS]
    band_sums = [
        (
            "band_sum",
            f"{prefix}_total",
            [f"{prefix}_{suffix}" for suffix in AGE_SUFFIXES],
        )
        for prefix in GENDER_PREFIXES.values()
    ]
    gender_sums = [
        (
            "gender_sum",
            f"{all_genders_prefix}_{suffix}",
            [f"{GENDER_PREFIXES[gender]}_{suffix}" for gender in DECLARED_GENDERS],
        )
        for suffix in (*AGE_SUFFIXES, "total")
    ]
    sum_checks = [
        literal_columns(rule=rule, column_name=column)
        | {"stated": column, "expected": " + ".join(parts)}
        for rule, column, parts in band_sums + gender_sums
    ]
    inconsistent_df = population_wide_df.filter(
        " OR ".join(f"{check['stated']} != {check['expected']}" for check in sum_checks)
    )
    return expand_rows(inconsistent_df, ["year", "department_code"], sum_checks).filter(
        "stated != expected"
    )
