"""Jobs that process the hand-edited CSV files across all analyst workspaces."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.joins import lookup_join
from cohortlens.plans import workspace_audits, workspaces
from cohortlens.schemas import DEPARTMENT_SHEET
from cohortlens.session import checkpoint, run_concurrently
from cohortlens.sources.sheets import read_sheets
from cohortlens.sources.tables import read_in_splits, read_table
from cohortlens.sources.warehouse import Warehouse
from cohortlens.sources.workspaces import SHEETS_DIR, filter_csv_files, decode_files

REJECTED_SHEETS = "refused_sheets"

logger = logging.getLogger(__name__)


def input_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each workspace's CSV exports, its missing inputs, and whether a report can be built."""
    return workspaces.input_manifest(_files(spark, data_dir))


def decode_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every CSV file as UTF-8, falling back to Latin-1, and record the encoding used."""
    return decode_files(filter_csv_files(_files(spark, data_dir)))


def profile_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the name, inferred type and missing values of every column in every CSV file."""
    return workspace_audits.profile_files(_files(spark, data_dir))


def count_file_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows and duplicate cells in each workspace's mart exports."""
    return workspace_audits.count_duplicates(_files(spark, data_dir))


def audit_file_headcounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and coverage of each workspace's cohort export: rows, students, regions and years."""
    return workspace_audits.audit_headcounts(_files(spark, data_dir))


def audit_file_regions(
    spark: SparkSession, data_dir: str, sought: str = "corse"
) -> DataFrame:
    """Check each workspace's mart exports for a region name containing ``sought`` and list its spellings."""
    return workspace_audits.audit_region_presence(_files(spark, data_dir), sought)


def clean_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the cohort and population exports into clean, typed rows, regardless of encoding and header."""
    return workspaces.clean_files(_files(spark, data_dir))


def summary_trend_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute students, population and mean gap per year for workspaces that have the optional summary."""
    return workspaces.compute_summary_trend(_files(spark, data_dir))


def age_shares_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly age shares from each workspace's unified export, or its fallback copy if it is unreadable."""
    return workspaces.compute_age_shares(_files(spark, data_dir))


def check_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows with a missing key or an unexpected gender in distributed copies of the unified export."""
    return workspace_audits.check_export_rows(_files(spark, data_dir))


def report_from_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each workspace's gender comparison from its own exports and write it as Parquet and CSV.

    The cleaned inputs are also exported. A workspace missing a required file is skipped and
    listed with that file in ``skipped_workspaces``.
    """
    warehouse = Warehouse(spark, output_dir)
    files = _files(spark, data_dir)
    missing_inputs = workspaces.check_expected_inputs(files).filter(
        "role = 'required' AND NOT present"
    )
    cleaned, _ = run_concurrently(
        spark,
        lambda: checkpoint(workspaces.clean_files(files)),
        lambda: warehouse.publish(
            "skipped_workspaces", missing_inputs.select("workspace", "file_name")
        ),
    )
    comparison, _ = run_concurrently(
        spark,
        lambda: warehouse.publish(
            "workspace_comparison", workspaces.gender_comparison(cleaned)
        ),
        lambda: warehouse.export("workspace_inputs_csv", cleaned),
    )
    warehouse.export("workspace_comparison_csv", comparison)
    return comparison


def count_file_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the students in each workspace's student-level export and the overcount from summing cohort cells."""
    return workspace_audits.students_against_cells(
        read_in_splits(spark, data_dir, "workspace_files")
    )


def audit_file_join_scope(
    spark: SparkSession, data_dir: str, sought: str = "corse"
) -> DataFrame:
    """Count matched and unmatched rows in each workspace's summary export, overall and in the ``sought`` regions."""
    return workspace_audits.audit_join_scopes(
        read_table(spark, data_dir, "workspace_files"), sought
    )


def load_department_sheets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    separator: str = ";",
    columns: Mapping[str, str] = DEPARTMENT_SHEET,
) -> DataFrame:
    """Load the spreadsheets in each workspace's data folder with an explicit schema to preserve leading zeros.

    If a value cannot be cast to its column's numeric type, the whole file is rejected and listed in ``refused_sheets``.
    """
    sheets = filter_csv_files(read_table(spark, data_dir, "workspace_files")).filter(
        F.col("file_path").startswith(SHEETS_DIR)
    )
    rows = checkpoint(read_sheets(sheets, separator, columns))
    file_keys = ["workspace", "file_path"]
    parse_errors = (
        rows.filter("bad_column IS NOT NULL")
        .groupBy(*file_keys)
        .agg(
            F.count("*").alias("nb_bad"),
            F.min("row_no").alias("first_bad_row"),
            F.min_by("bad_column", "row_no").alias("bad_column"),
        )
    )
    with Warehouse(spark, output_dir).together() as pending:
        rejected_files = pending.publish(REJECTED_SHEETS, parse_errors)
        if not rejected_files.isEmpty():
            logger.warning("Some sheets were not loaded; see %s.", REJECTED_SHEETS)
        valid_rows = lookup_join(
            rows.drop("bad_column"),
            rejected_files.select(*file_keys),
            file_keys,
            "left_anti",
        )
        return pending.publish("department_sheets", valid_rows)


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_files")
