"""Data quality audits of the CSV files in analysts' workspaces, run before the files are used for reporting.

``files`` has one row per workspace and file_path, with the whole file in file_bytes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN
from cohortlens.functions.text import contains_ignoring_case, map_lookup
from cohortlens.operators.checks import count_rows, find_invalid_rows
from cohortlens.operators.profiling import count_surplus
from cohortlens.operators.reshape import expand_rows
from cohortlens.plans.checks import EXPORT_ROW_CHECKS
from cohortlens.plans.marts import CELL_KEYS
from cohortlens.plans.workspaces import filter_ready_workspace_exports
from cohortlens.sources import workspaces
from cohortlens.sources.workspaces import (
    COHORT_FILE,
    EXPORTS_DIR,
    POPULATION_FILE,
    STUDENTS_FILE,
    SUMMARY_FILE,
    UNIFIED_FILE,
)

_FILE_KEYS = ["workspace", "file_path"]

# The columns expected to uniquely identify a row in each mart export.
_EXPORT_GRAINS = {
    EXPORTS_DIR + COHORT_FILE: ("YEAR_PATH_STARTED", "REGION", "AGE_GROUP", "GENDER"),
    EXPORTS_DIR + POPULATION_FILE: ("YEAR", "REGION", "AGE_GROUP", "GENDER"),
    EXPORTS_DIR + SUMMARY_FILE: ("YEAR", "REGION", "GENDER"),
}
_REGION_HEADERS = ("REGION", "INSEE_REGION")


def profile_files(files: DataFrame) -> DataFrame:
    """Infer the narrowest type and count the missing values for each column of each CSV file."""
    value = F.col("value")
    type_checks = {
        "empty": value.isNull(),
        "integer": value.rlike(INTEGER_PATTERN),
        "decimal": value.rlike(DECIMAL_PATTERN),
    }
    types_by_rank = dict(enumerate([*type_checks, "text"]))
    type_rank = F.coalesce(
        *(
            F.when(condition, rank)
            for rank, condition in enumerate(type_checks.values())
        ),
        F.lit(len(type_checks)),
    )
    by_column = workspaces.read_fields(workspaces.filter_csv_files(files)).groupBy(
        *_FILE_KEYS, "column_no", "column_name"
    )
    return by_column.agg(
        map_lookup(F.max(type_rank), types_by_rank).alias("inferred_type"),
        (F.max("row_count") - F.count(value)).alias("missing_count"),
    )


def check_export_rows(files: DataFrame) -> DataFrame:
    """Return the raw rows that fail the mart's row checks, across all copies of the unified export."""
    unified_exports = files.filter(F.col("file_path").endswith(f"/{UNIFIED_FILE}"))
    rows = workspaces.read_columns(
        unified_exports, {name: name.upper() for name in (*CELL_KEYS, "nb_etudiants")}
    )
    return find_invalid_rows(rows, EXPORT_ROW_CHECKS)


def count_duplicates(files: DataFrame) -> DataFrame:
    """Count exact duplicate rows and duplicate keys in each non-empty mart export.

    ``surplus_at_grain`` is null for a file that is missing any of its key columns.
    """
    grain = F.split(
        map_lookup(
            F.col("file_path"),
            {path: ",".join(names) for path, names in _EXPORT_GRAINS.items()},
        ),
        ",",
    )
    records = workspaces.read_records(_filter_mart_exports(files)).withColumn(
        "grain", grain
    )
    keyed = records.selectExpr(
        *_FILE_KEYS,
        "size(array_except(grain, header)) = 0 AS has_grain",
        "transform(grain, name -> get(record, int(array_position(header, name)) - 1)) AS cell",
        "record",
    )
    counts = count_surplus(keyed, ["cell"], by=[*_FILE_KEYS, "has_grain"])
    return counts.withColumn(
        "surplus_at_grain", F.expr("IF(has_grain, surplus_at_grain, NULL)")
    ).drop("has_grain")


def audit_headcounts(files: DataFrame) -> DataFrame:
    """Return the row count, student total, region count and year range of each non-empty cohort export."""
    cohort_exports = files.filter(F.col("file_path") == EXPORTS_DIR + COHORT_FILE)
    headers = {
        "year": "YEAR_PATH_STARTED",
        "region": "REGION",
        "students": "NB_ETUDIANTS",
    }
    rows = workspaces.read_columns(
        cohort_exports, headers, years=["year"], numbers=["students"]
    )
    return rows.groupBy("workspace").agg(
        F.expr("count(*) AS mart_rows"),
        F.expr("coalesce(sum(students), 0) AS summed_students"),
        F.expr("count(DISTINCT region) AS region_count"),
        F.expr("min(year) AS first_year"),
        F.expr("max(year) AS last_year"),
    )


def audit_region_presence(files: DataFrame, search_term: str) -> DataFrame:
    """List the region spellings containing ``search_term`` in each mart export, or the reason there are none."""
    region_header = workspaces.find_first_header(_REGION_HEADERS)
    rows = workspaces.read_with_headers(
        _filter_mart_exports(files), {"region": region_header}
    )
    matched_region = F.when(
        contains_ignoring_case(F.col("region"), search_term), F.col("region")
    )
    # Each group collects only the distinct labels of a single file.
    matches = (
        rows.filter((F.col("row_no") <= 1) | matched_region.isNotNull())
        .groupBy(*_FILE_KEYS)
        .agg(
            F.max("row_no").alias("last_row"),
            F.max(region_header).alias("column"),
            F.sort_array(F.collect_set(matched_region)).alias("spellings"),
        )
    )
    status = (
        F.when(F.col("last_row") == 0, "empty")
        .when(F.col("column").isNull(), "no_region_column")
        .when(F.size("spellings") == 0, "not_found")
        .otherwise("found")
    )
    return matches.select(*_FILE_KEYS, status.alias("status"), "spellings")


def students_against_cells(files: DataFrame) -> DataFrame:
    """Reconcile the cohort export's student total with the distinct users in the student-level export.

    Covers each ready workspace with cohort data. ``files`` may hold whole files or file splits.
    """
    exports = filter_ready_workspace_exports(files, COHORT_FILE, STUDENTS_FILE)
    headers = {"user_id": "USER_ID", "students": "NB_ETUDIANTS"}
    rows = workspaces.read_with_headers(exports, headers, ["students"], spread=True)
    is_cohort = F.col("file_path") == EXPORTS_DIR + COHORT_FILE
    is_data = F.col("row_no") > 0
    totals = rows.groupBy("workspace").agg(
        F.count_if(is_cohort & is_data).alias("cohort_lines"),
        F.bool_or(
            F.when(~is_cohort, F.array_contains("header", "USER_ID").eqNullSafe(True))
        ).alias("has_ids"),
        F.zeroifnull(F.sum(F.when(is_cohort, F.col("students")))).alias(
            "summed_students"
        ),
        F.sum(F.when(~is_cohort, is_data.cast("bigint"))).alias("student_lines"),
        F.count_distinct(F.when(~is_cohort, F.col("user_id"))).alias("people"),
    )
    return totals.filter("cohort_lines > 0").selectExpr(
        "workspace",
        "CASE has_ids WHEN true THEN 'counted' WHEN false THEN 'no_user_column' ELSE 'no_file' END AS status",
        "summed_students",
        "student_lines",
        "IF(has_ids, people, NULL) AS distinct_users",
        "IF(has_ids, summed_students - people, NULL) AS overcount",
    )


def audit_join_scopes(files: DataFrame, search_term: str) -> DataFrame:
    """Count each ready workspace's summary rows by join_scope, overall and per region containing ``search_term``."""
    headers = {"region": "REGION", "join_scope": "JOIN_SCOPE"}
    rows = workspaces.read_with_headers(
        filter_ready_workspace_exports(files, SUMMARY_FILE), headers
    )
    rows_with_scope = rows.filter(
        (F.col("row_no") > 0) & F.array_contains("header", "JOIN_SCOPE")
    )
    is_match = (
        contains_ignoring_case(F.col("region"), search_term)
        & F.col("join_scope").isNotNull()
    )
    projections = [
        {"region": "NULL", "listed": "true"},
        {"region": "region", "listed": "is_sought"},
    ]
    expanded = expand_rows(
        rows_with_scope.withColumn("is_sought", is_match),
        ["workspace", "join_scope"],
        projections,
    ).filter("listed")
    return count_rows(expanded, ["workspace", "region", "join_scope"])


def _filter_mart_exports(files: DataFrame) -> DataFrame:
    return files.filter(F.col("file_path").isin(*_EXPORT_GRAINS))
