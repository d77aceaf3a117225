"""Reports built directly from the CSV exports in analysts' workspaces, for all workspaces at once.

``files`` has one row per workspace and file_path, with the whole file in file_bytes.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.labels import report_gender, report_region
from cohortlens.functions.literals import literal, literal_columns
from cohortlens.functions.numbers import gap_points, parse_whole_int, ratio, share
from cohortlens.functions.text import map_lookup, strip_white_space
from cohortlens.operators.joins import lookup_join
from cohortlens.operators.reshape import expand_rows
from cohortlens.operators.shares import sum_by
from cohortlens.plans.reports import compare_genders, summary_by_year
from cohortlens.session import checkpoint
from cohortlens.sources.workspaces import (
    COHORT_FILE,
    EXPORTS_DIR,
    POPULATION_FILE,
    SUMMARY_FILE,
    UNIFIED_FILE,
    UNIFIED_FOLDERS,
    filter_csv_files,
    is_utf8_with_header,
    read_columns,
    read_with_headers,
)
from cohortlens.vocabulary import DECLARED_GENDERS

_FILE_ROLES = {
    COHORT_FILE: "required",
    POPULATION_FILE: "required",
    SUMMARY_FILE: "optional",
}
_SIDE_BY_PATH = {
    EXPORTS_DIR + COHORT_FILE: "cohort",
    EXPORTS_DIR + POPULATION_FILE: "population",
}
_YEAR_HEADERS = {"cohort": "YEAR_PATH_STARTED", "population": "YEAR"}
_COUNT_HEADERS = {"cohort": "NB_ETUDIANTS", "population": "POPULATION_INSEE"}
_LABEL_HEADERS = {"region": "REGION", "age_group": "AGE_GROUP", "gender": "GENDER"}


def check_expected_inputs(files: DataFrame) -> DataFrame:
    """Return each expected file's role and presence per workspace, and whether all required files are present."""
    presence_sql = {
        name: f"bool_or(file_path = {literal(EXPORTS_DIR + name)})"
        for name in _FILE_ROLES
    }
    ready_sql = " AND ".join(
        presence_sql[name] for name, role in _FILE_ROLES.items() if role == "required"
    )
    presence = files.groupBy("workspace").agg(
        F.expr(f"array({', '.join(presence_sql.values())}) AS has"),
        F.expr(f"{ready_sql} AS ok"),
    )
    projections = (
        literal_columns(file_name=name, role=role)
        | {"present": f"has[{i}]", "ready": "ok"}
        for i, (name, role) in enumerate(_FILE_ROLES.items())
    )
    return expand_rows(presence, ["workspace"], projections)


def input_manifest(files: DataFrame) -> DataFrame:
    """Extend ``check_expected_inputs`` with any other CSV files directly under a workspace's exports folder."""
    expected = checkpoint(check_expected_inputs(files))
    file_name = F.substr("file_path", F.lit(len(EXPORTS_DIR) + 1))
    other_files = (
        filter_csv_files(files)
        .filter(
            F.col("file_path").startswith(EXPORTS_DIR)
            & ~file_name.contains("/")
            & ~file_name.isin(*_FILE_ROLES)
        )
        .select(
            "workspace",
            file_name.alias("file_name"),
            F.lit("other").alias("role"),
            F.lit(True).alias("present"),
        )
    )
    readiness = expected.filter(F.col("file_name") == COHORT_FILE).select(
        "workspace", "ready"
    )
    return expected.unionByName(lookup_join(other_files, readiness, ["workspace"]))


def clean_files(files: DataFrame) -> DataFrame:
    """Parse and clean the cohort and population exports of the workspaces that have both."""
    exports = filter_ready_workspace_exports(files, COHORT_FILE, POPULATION_FILE)
    tagged_exports = exports.withColumn(
        "side", map_lookup(F.col("file_path"), _SIDE_BY_PATH)
    ).drop("file_path")
    side = F.col("side")
    headers = {
        "year": map_lookup(side, _YEAR_HEADERS),
        **_LABEL_HEADERS,
        "headcount": map_lookup(side, _COUNT_HEADERS),
    }
    return read_columns(
        tagged_exports, headers, years=["year"], numbers=["headcount"]
    ).withColumns(
        {
            "region": report_region(F.col("region")),
            "age_group": strip_white_space(F.col("age_group")),
            "gender": report_gender(F.col("gender")),
        }
    )


def gender_comparison(cleaned: DataFrame) -> DataFrame:
    """Build each workspace's gender comparison from the output of ``clean_files``. Null regions form their own group."""
    return compare_genders(
        cleaned.filter("year IS NOT NULL"), ["workspace", "year", "region"]
    )


def compute_summary_trend(files: DataFrame) -> DataFrame:
    """Aggregate each ready workspace's optional summary export by year. Missing counts are treated as 0.

    If a file has no gap column, the gaps are derived from its counts of women and men per region.
    """
    count_cols = ["nb_etudiants", "population_insee"]
    headers = {
        name: name.upper()
        for name in ("year", "region", "gender", *count_cols, "ecart_points")
    }
    rows = read_with_headers(
        filter_ready_workspace_exports(files, SUMMARY_FILE),
        headers,
        [*count_cols, "ecart_points"],
    )
    rows_with_year = rows.withColumn(
        "year", parse_whole_int(strip_white_space(F.col("year")))
    ).filter("year IS NOT NULL")
    is_declared = report_gender(F.col("gender")).isin(*DECLARED_GENDERS)
    # Each window partition is bounded by the rows of a single file.
    region_window = Window.partitionBy(
        "workspace", "year", report_region(F.col("region"))
    )
    totals = {
        f"total_{name}": F.sum(F.when(is_declared, F.col(name))).over(region_window)
        for name in count_cols
    }
    shares = {f"share_{name}": share(name, f"total_{name}") for name in count_cols}
    has_gap_column = F.array_contains("header", "ECART_POINTS")
    gap = F.when(has_gap_column, F.col("ecart_points")).when(
        is_declared, gap_points(*shares)
    )
    gaps = (
        rows_with_year.fillna(0, count_cols)
        .withColumns(totals)
        .withColumns(shares)
        .withColumn("ecart_points", gap)
    )
    return summary_by_year(gaps, by=["workspace"])


def compute_age_shares(files: DataFrame) -> DataFrame:
    """Compute each age band's percentage of the yearly total, from each workspace's first readable unified export.

    Both copies are checked for readability and aggregated in a single scan; one is selected after aggregation.
    """
    paths = [folder + UNIFIED_FILE for folder in UNIFIED_FOLDERS]
    readable_exports = files.filter(
        F.col("file_path").isin(*paths) & is_utf8_with_header()
    )
    headers = {name: name.upper() for name in ("year", "age_group", "nb_etudiants")}
    rows = read_with_headers(readable_exports, headers, ["nb_etudiants"]).fillna(
        0, ["nb_etudiants"]
    )
    keys = ["workspace", "file_path", "year", "age_group"]
    age_totals = sum_by(
        rows.withColumn("year", parse_whole_int(strip_white_space(F.col("year")))),
        keys,
        "nb_etudiants",
    )
    # Each partition of these windows is bounded by the distinct labels of at most two files.
    priority = map_lookup(F.col("file_path"), {path: i for i, path in enumerate(paths)})
    selected = age_totals.withColumn(
        "is_first", priority == F.min(priority).over(Window.partitionBy("workspace"))
    ).filter("is_first")
    year_total = F.sum("nb_etudiants").over(Window.partitionBy("workspace", "year"))
    return (
        selected.drop("is_first")
        .dropna(subset=keys)
        .withColumn("pct", ratio(100 * F.col("nb_etudiants"), year_total))
    )


def filter_ready_workspace_exports(files: DataFrame, *file_names: str) -> DataFrame:
    """Return the named exports from workspaces that have all required files. Readiness depends only on file paths."""
    incomplete_workspaces = (
        check_expected_inputs(files)
        .filter(~F.col("ready") & (F.col("file_name") == COHORT_FILE))
        .select("workspace")
    )
    exports = files.filter(
        F.col("file_path").isin(*(EXPORTS_DIR + name for name in file_names))
    )
    return lookup_join(
        exports, checkpoint(incomplete_workspaces), ["workspace"], "left_anti"
    )
