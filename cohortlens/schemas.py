"""Table schemas, as mappings of column name to Spark SQL type, in stored column order."""

from collections.abc import Mapping

from cohortlens.vocabulary import AGE_SUFFIXES, GENDER_PREFIXES

ENROLMENT_FIELDS = dict.fromkeys(
    (
        "user_id",
        "path_category_name",
        "age_group",
        "gender",
        "region",
        "year_path_started",
    ),
    "string",
)
DEPARTMENT_FIELDS = {"department_code": "string", "department_name": "string"}
REGION_FIELDS = {
    "region_code": "string",
    "region_name": "string",
    "is_drom": "int",
    "drom_group": "string",
}
COUNT_FIELDS = {
    f"{prefix}_{suffix}": "bigint"
    for prefix in GENDER_PREFIXES.values()
    for suffix in (*AGE_SUFFIXES, "total")
}

ENROLMENTS = {**ENROLMENT_FIELDS, "recorded_at": "timestamp"}
GEOGRAPHY = {**DEPARTMENT_FIELDS, **REGION_FIELDS}
ESTIMATE_FIELDS = {"year": "int", **DEPARTMENT_FIELDS, **COUNT_FIELDS}
POPULATION_WIDE = {**ESTIMATE_FIELDS, **REGION_FIELDS}
POPULATION_REVISIONS = {
    "revision_id": "bigint",
    "published_at": "timestamp",
    **ESTIMATE_FIELDS,
}
DELIVERY_LINES = {"file_name": "string", "line_no": "bigint", "line_text": "string"}
REPORT_FILES = {"workspace": "string", "file_path": "string", "file_bytes": "binary"}
DEPARTMENT_SHEET = {
    "year": "int",
    **DEPARTMENT_FIELDS,
    "region_code": "string",
    "population": "bigint",
    "part_femmes": "double",
}

STAGED_ENROLMENTS = {**ENROLMENT_FIELDS, "year_path_started": "int"}
COHORT_PROFILE = {
    "year_path_started": "int",
    **dict.fromkeys(("region", "age_group", "gender", "path_category_name"), "string"),
    "nb_etudiants": "bigint",
}

RAW_TABLES = {
    "enrolments": ENROLMENTS,
    "population_wide": POPULATION_WIDE,
    "geography": GEOGRAPHY,
    "population_revisions": POPULATION_REVISIONS,
    "enrolment_csv": DELIVERY_LINES,
    "geography_csv": DELIVERY_LINES,
    "population_csv": DELIVERY_LINES,
    "resent_csv": {"delivery": "string", **DELIVERY_LINES},
    "report_files": REPORT_FILES,
    "workspace_files": REPORT_FILES,
}

# The columns expected to uniquely identify a row in each source. Uniqueness is not enforced.
INTENDED_GRAINS = {
    "enrolments": tuple(ENROLMENT_FIELDS),
    "population_wide": ("year", "department_code"),
    "geography": ("department_code",),
}


def to_ddl(fields: Mapping[str, str]) -> str:
    """Format a schema as a DDL string for Spark's readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
