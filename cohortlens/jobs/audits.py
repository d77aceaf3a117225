"""Data quality audits of the raw tables and the marts built from them. Findings never fail a run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.jobs.inputs import (
    Source,
    read_accepted,
    read_marts,
    read_population,
    read_profile,
)
from cohortlens.operators.checks import (
    count_rows,
    find_invalid_rows,
    find_duplicate_keys,
)
from cohortlens.operators.profiling import count_surplus, profile_columns
from cohortlens.operators.ranking import sort_by
from cohortlens.operators.reshape import union_labelled
from cohortlens.plans import audits, checks, geography, intake, reports, staging
from cohortlens.schemas import GEOGRAPHY, INTENDED_GRAINS
from cohortlens.sources.tables import read_for_grouping, read_table
from cohortlens.sources.warehouse import Warehouse
from cohortlens.vocabulary import OVERSEAS_DEPARTMENTS


def check_raw_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the staging checks on the raw enrolments to show how much cleaning they need."""
    return checks.check_raw_enrolments(read_for_grouping(spark, data_dir, "enrolments"))


def unexpected_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw categories, age bands, genders and years outside the accepted values, most frequent first."""
    return sort_by(
        checks.unexpected_labels(read_table(spark, data_dir, "enrolments")),
        "-nb_rows",
        "raw_value",
    )


def duplicate_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate enrolments with identical raw values."""
    return find_duplicate_keys(
        read_for_grouping(spark, data_dir, "enrolments"), INTENDED_GRAINS["enrolments"]
    )


def staging_funnel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise the staging outcomes of raw enrolments, and quarantine rejected rows with their rejection reason."""
    enrolments_df = read_for_grouping(spark, data_dir, "enrolments")
    rejected_df = Warehouse(spark, output_dir).publish(
        "quarantined_enrolments", staging.get_rejected_enrolments(enrolments_df)
    )
    return staging.staging_funnel(
        staging.get_accepted_enrolments(enrolments_df), rejected_df
    )


def geography_duplicate_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate department codes in the geography lookup table."""
    return find_duplicate_keys(
        read_table(spark, data_dir, "geography"), INTENDED_GRAINS["geography"]
    )


def geography_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find geography lookup rows with a missing department code or region name."""
    return find_invalid_rows(
        read_table(spark, data_dir, "geography"), checks.GEOGRAPHY_KEY_CHECKS
    )


def preview_geography(spark: SparkSession, data_dir: str, rows: int = 20) -> DataFrame:
    """Return the first rows of the geography lookup, ordered by department code, to spot-check a load."""
    return sort_by(read_table(spark, data_dir, "geography"), *GEOGRAPHY).limit(rows)


def audit_population_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count population rows by overseas flag."""
    return sort_by(
        count_rows(read_table(spark, data_dir, "population_wide"), ["is_drom"]),
        "is_drom",
    )


def audit_overseas_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the names and flags of the five overseas departments in the population table."""
    population_wide_df = read_table(spark, data_dir, "population_wide")
    overseas_df = population_wide_df.filter(
        F.col("department_code").isin(*OVERSEAS_DEPARTMENTS)
    )
    # Adding the file row index to the sort key lets Spark split a skewed department code across partitions.
    sorted_df = sort_by(overseas_df, "department_code", "_metadata.row_index")
    return sorted_df.select(
        "department_code", "department_name", "region_name", "is_drom", "drom_group"
    )


def check_population_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored population subtotals that do not match the sum of their age bands or genders."""
    return checks.check_population_totals(
        read_table(spark, data_dir, "population_wide")
    )


def audit_population_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find departments that distort yearly regional populations: missing, duplicated or inconsistent with the lookup."""
    population_wide_df, geography_df = (
        read_table(spark, data_dir, name) for name in ("population_wide", "geography")
    )
    return geography.find_coverage_issues(population_wide_df, geography_df)


def flag_intake_anomalies(
    spark: SparkSession, data_dir: str, weeks: int = 8, limit: float = 4.0
) -> DataFrame:
    """Flag weeks in which a region's enrolments deviate sharply from the baseline of the preceding weeks."""
    return intake.detect_weekly_anomalies(read_accepted(spark, data_dir), weeks, limit)


def profile_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the three source tables: size, column types and null counts, listing columns with the most nulls first."""
    profiles = {
        name: profile_columns(read_table(spark, data_dir, name))
        for name in INTENDED_GRAINS
    }
    return sort_by(
        union_labelled("table_name", profiles), "table_name", "-null_count", "column_no"
    )


def count_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates in the three source tables, both by full row and by each table's expected unique key."""
    duplicate_counts = {
        name: count_surplus(read_for_grouping(spark, data_dir, name), grain)
        for name, grain in INTENDED_GRAINS.items()
    }
    return union_labelled("table_name", duplicate_counts)


def audit_cohort_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the cohort mart's rows, regions and years, and compare summed headcounts with distinct students."""
    return audits.cohort_headcount(read_accepted(spark, data_dir))


def audit_region_presence(
    spark: SparkSession, data_dir: str, sought: str = "corse"
) -> DataFrame:
    """Report whether each mart has a region name containing ``sought``, and which spelling it uses."""
    return audits.region_presence(
        read_accepted(spark, data_dir), read_population(spark, data_dir), sought
    )


def audit_join_coverage(
    spark: SparkSession, source: Source, sought: str = "corse"
) -> DataFrame:
    """Count matched and unmatched rows in both gender comparisons, overall and for regions containing ``sought``."""
    profile_df, population_df, summary_df = read_marts(spark, source)
    return audits.join_coverage(
        summary_df, reports.gender_comparison(profile_df, population_df), sought
    )


def reconciliation_by_region(spark: SparkSession, source: Source) -> DataFrame:
    """Count students matched to a population cell by year and region, with the reasons for unmatched students."""
    return audits.summarise_reconciliation_by_region(
        read_profile(spark, source), read_population(spark, source)
    )


def suggest_region_aliases(
    spark: SparkSession, source: Source, max_distance: int = 3
) -> DataFrame:
    """List student region names with no population match, suggesting the closest known region within ``max_distance``."""
    return audits.suggest_region_aliases(
        read_profile(spark, source), read_population(spark, source), max_distance
    )
